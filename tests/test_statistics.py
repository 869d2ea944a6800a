import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pedalcast.operators.profile import (
    compute_approximate_quartiles,
    describe,
    compute_exact_quantiles,
)
from pedalcast.operators.ranking import with_row_numbers, top_n_per_group
from pedalcast.operators.sampling import stratified_sample
from pedalcast.plans import building_sql, mining
from tests.support import collect_sorted_rows, create_df

QUANTILE_PROBABILITIES = [0.0, 0.25, 0.5, 0.98, 1.0]


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.floats(-1e9, 1e9) | st.sampled_from([0.0, 0.1, 7.0]), min_size=1, max_size=60
    )
)
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame(pa.table({"x": [*values, None, float("nan")]}))
    assert compute_exact_quantiles(df, ["x"], QUANTILE_PROBABILITIES)[
        "x"
    ] == pytest.approx(np.quantile(values, QUANTILE_PROBABILITIES), abs=1e-6)


def test_exact_quantiles_converge_over_multiple_passes(spark):
    rng = np.random.default_rng(0)
    columns = {
        "skewed": rng.lognormal(0, 4, 5000),
        "crowded": np.maximum(rng.normal(size=5000), 0),
    }
    quantiles = compute_exact_quantiles(
        spark.createDataFrame(pa.table(columns)),
        list(columns),
        QUANTILE_PROBABILITIES,
        bins=16,
    )
    for name, values in columns.items():
        assert quantiles[name] == pytest.approx(
            np.quantile(values, QUANTILE_PROBABILITIES), rel=1e-12
        )


def test_exact_quantiles_with_infinite_values(spark):
    df = create_df(spark, [(-np.inf,), (1.0,), (2.0,), (4.0,), (np.inf,)], "x double")
    assert compute_exact_quantiles(df, ["x"], [0.0, 0.375, 0.75, 1.0]) == {
        "x": [-np.inf, 1.5, 4.0, np.inf]
    }


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 3, 10], [4, 4, pytest.approx(4.082483), 1, 1.75, 2.5, 4.75, 10]),
        ([5], [1, 5, None, 5, 5, 5, 5, 5]),
        ([], [0, *[None] * 7]),
    ],
)
def test_describe(spark, values, expected):
    profile = dict(
        describe(
            create_df(spark, [(value,) for value in values], "x int"), ["x"]
        ).collect()
    )
    assert profile == dict(
        zip(["count", "mean", "std", "min", "25%", "50%", "75%", "max"], expected)
    )


def test_approximate_quartiles_stay_within_rank_error_bound(spark, tables):
    clean_gold = tables.frame(building_sql.CLEAN_GOLD)
    quartiles = mining.approx_profile_quartiles(spark, tables.folder).collect()
    assert len(quartiles) == 30
    for variable, statistic, row_count, value in quartiles:
        probability = int(statistic.rstrip("%")) / 100
        assert row_count == len(clean_gold)
        assert (clean_gold[variable] < value).mean() <= probability + 0.001
        assert (clean_gold[variable] <= value).mean() >= probability - 0.001
    assert compute_approximate_quartiles(spark.range(0), ["id"]).isEmpty()


def test_sample_includes_duplicate_rows_proportionally(spark):
    df = spark.range(30_000).select(
        F.when(F.col("id") < 10_000, -1).otherwise(F.col("id")).alias("value")
    )
    df = df.withColumn("kind", F.lit("all"))
    sampled_rows = collect_sorted_rows(stratified_sample(df, 900, ["kind"]), "value")
    values = np.array(sampled_rows).ravel()
    assert len(values) == 900
    assert (values == -1).sum() == pytest.approx(300, abs=50)
    assert len(set(values[values >= 0])) == (values >= 0).sum()
    assert (
        collect_sorted_rows(
            stratified_sample(df.repartition(5), 900, ["kind"]), "value"
        )
        == sampled_rows
    )


def test_sample_distinguishes_rows_by_null_position(spark):
    df = create_df(
        spark, [("all", 1, None), ("all", None, 1)], "kind string, left int, right int"
    )
    assert collect_sorted_rows(stratified_sample(df, 2, ["kind"]), "left", "right") == [
        (1, None),
        (None, 1),
    ]


def test_sample_keeps_all_rows_of_small_stratum(spark):
    df = create_df(
        spark,
        [("few", 1), ("few", 1), ("few", None), *[("many", 2)] * 9],
        "kind string, value int",
    )
    expected = [
        ("few", 1, 1.0),
        ("few", 1, 1.0),
        ("few", None, 1.0),
        *[("many", 2, 2.25)] * 4,
    ]
    assert collect_sorted_rows(stratified_sample(df, 4, ["kind"])) == expected


def test_row_numbers_are_consecutive_across_range_partitions_of_large_group(spark):
    df = spark.range(400_000).selectExpr(
        "IF(id % 10 < 9, 0, id % 7) AS kind", "id", "sha2(string(id), 256) AS text"
    )
    numbered = with_row_numbers(df, [F.desc("text")], ["kind"]).toArrow().to_pandas()
    expected = numbered.groupby("kind").text.rank(ascending=False)
    assert len(numbered) == 400_000 and (numbered.position == expected).all()


def test_top_n_overall_and_per_group(spark):
    df = spark.range(7).selectExpr("id % 2 AS kind", "id")
    assert collect_sorted_rows(
        top_n_per_group(df, 2, [F.desc("id")]), "rank", "id"
    ) == [(1, 6), (2, 5)]
    assert collect_sorted_rows(top_n_per_group(df, 1, [F.desc("id")], ["kind"])) == [
        (0, 6, 1),
        (1, 5, 1),
    ]
