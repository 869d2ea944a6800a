import numpy as np

from pedalcast.operators.profile import describe
from tests.support import with_read_counter, create_df


def test_describe_reuses_min_and_max_for_quartiles(spark):
    df, read_counter = with_read_counter(spark.range(101))
    assert (
        dict(describe(df, ["id"]).collect())["75%"] == 75
        and read_counter.value == 2 * 101
    )


def test_wide_table_aggregation_uses_whole_stage_codegen(spark, monkeypatch, capsys):
    df = spark.range(101).selectExpr(
        *(f"id * {factor} AS times_{factor}" for factor in range(17))
    )
    original_first = type(df).first

    def explain_first(stats_df):
        stats_df.collect()
        stats_df.explain()
        return original_first(stats_df)

    monkeypatch.setattr(type(df), "first", explain_first)
    profile = {
        statistic: values for statistic, *values in describe(df, df.columns).collect()
    }
    assert profile["mean"] == profile["50%"] == [50 * factor for factor in range(17)]
    final_plans = (
        plan.partition("Initial Plan")[0]
        for plan in capsys.readouterr().out.split("Final Plan")[1:]
    )
    aggregate_nodes = [
        line
        for plan in final_plans
        for line in plan.splitlines()
        if "HashAggregate" in line
    ]
    assert aggregate_nodes and all("*(" in node for node in aggregate_nodes)


def test_describe_computes_quartiles_with_non_finite_values(spark):
    rows = zip(
        [1.0, 2.0, 3.0, 4.0, 5.0],
        [-np.inf, 2.0, 3.0, 4.0, np.inf],
        [1.0, 2.0, 3.0, np.nan, None],
    )
    profile = describe(
        create_df(spark, rows, "a double, b double, c double"), list("abc")
    )
    assert profile.filter("statistic = '75%'").first()[1:] == (4, 4, 2.5)
