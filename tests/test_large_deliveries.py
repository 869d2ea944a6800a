from datetime import date

import pytest

from pedalcast.operators import joins
from pedalcast.sources.folders import store
from tests.support import assert_same_rows, create_df


def count_shuffled_rows(plan) -> int:
    """Return the total number of shuffle records written by an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_selective_join_limits_shuffle_when_batch_is_too_large_to_broadcast(
    spark, no_broadcasts, how
):
    df = spark.range(40_000).selectExpr(
        "nullif(id % 20000, 0) AS site", "string(id % 2) AS way", "id"
    )
    batch_df = store(
        spark.range(600).selectExpr(
            "nullif(id % 300 * 81, 0) AS site", "string(id % 2) AS way", "id AS new"
        )
    )
    joined_df = joins.selective_join(df, batch_df, ["site", "way"], how, max_bytes=4096)
    assert_same_rows(joined_df, df.join(batch_df, ["site", "way"], how))
    assert (
        0 < count_shuffled_rows(joined_df._jdf.queryExecution().executedPlan()) < 4000
    )


def test_selective_join_matches_keys_of_different_types(spark):
    batch_df = spark.range(5).selectExpr("int(id) AS id")
    assert (
        joins.selective_join(
            spark.range(9), batch_df, ["id"], "left_semi", max_bytes=0
        ).count()
        == 5
    )
