"""Tests for the physical plan properties that determine whether a job scales to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcast.operators.joins import (
    can_broadcast,
    find_hot_keys,
    look_up,
    skewed_lookup_join,
)
from pedalcast.operators.sampling import sample_by_key, stratified_sample
from pedalcast.operators.selection import Selection
from pedalcast.plans import building, dashboard, loading, network, quality, studies
from tests.support import assert_same_rows, collect_sorted_rows


def get_query_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "job, expected_shuffles",
    [
        (loading.enrich_counts, 0),
        (quality.nearest_pixel, 0),
        (building.current_gold, 1),
        (dashboard.filter_gold, 1),
        (studies.hourly_counts_with_weather, 1),
        (network.daily_traffic, 2),
        (network.top_directions, 2),
        (quality.counter_outages, 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_jobs_have_expected_shuffle_count_and_no_cross_joins(
    spark, tables, capsys, job, expected_shuffles
):
    plan = get_query_plan(job(spark, tables.folder), capsys)
    assert count_shuffles(plan) == expected_shuffles
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


def test_panel_query_pushes_down_filters_and_prunes_columns(spark, tables, capsys):
    plan = get_query_plan(network.rain_bin_summary(spark, tables.folder), capsys)
    assert (
        "In(file_name, [data-2024-01.csv" in plan and "EqualTo(type,FIETSERS)" in plan
    )
    assert "ReadSchema: struct<pixel_id:bigint,day:date,precip_quantity:double>" in plan
    assert "end_ts" not in plan and "name_site" not in plan


def test_selection_is_pushed_down_to_gold_table_scan(spark, odd_tables, capsys):
    gold = building.build_gold(spark, odd_tables.folder)
    plan = get_query_plan(
        Selection(
            "North", start_date=date(2024, 5, 1), end_date=date(2024, 5, 9)
        ).apply(gold),
        capsys,
    )
    assert (
        "EqualTo(district,North)" in plan
        and "GreaterThanOrEqual(date,2024-05-01)" in plan
    )


def test_lookup_too_large_to_broadcast_uses_equivalent_salted_join(
    spark, capsys, no_broadcasts
):
    fact_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id > 50 THEN id % 40 END AS site_id"
    )
    lookup_df = spark.range(40).selectExpr("id % 30 AS site_id", "string(id) AS name")
    salted_df = skewed_lookup_join(fact_df, lookup_df, ["site_id"], max_bytes=100)
    assert re.search(
        r"hashpartitioning\(site_id#\d+L, key_salt#", get_query_plan(salted_df, capsys)
    )
    assert_same_rows(salted_df, look_up(fact_df, lookup_df, ["site_id"]))
    assert collect_sorted_rows(
        find_hot_keys(fact_df.groupBy("site_id").count(), ["site_id"], tasks=8)
    ) == [(7, 3)]


def test_gold_facts_are_shuffled_three_times_when_broadcast_is_disabled(
    spark, tables, no_broadcasts
):
    def count_shuffles_per_fact_scan(node) -> list[int]:
        children = [node.children().apply(i) for i in range(node.children().size())]
        shuffle_counts = [
            count for child in children for count in count_shuffles_per_fact_scan(child)
        ]
        shuffle_counts += [0] * (
            not children and "start_ts" in node.schema().fieldNames()
        )
        return [count + (node.nodeName() == "Exchange") for count in shuffle_counts]

    plan = (
        building.current_gold(spark, tables.folder)._jdf.queryExecution().executedPlan()
    )
    assert count_shuffles_per_fact_scan(plan.executedPlan()) == [3]


def test_sample_by_key_filters_without_shuffling(spark, capsys):
    df = spark.range(30_000)
    sample = sample_by_key(df, 900, 30_000, F.xxhash64("id"))
    plan = get_query_plan(sample, capsys)
    assert count_shuffles(plan) == 0 and "Filter" in plan
    assert collect_sorted_rows(sample, "id") == collect_sorted_rows(
        df.orderBy(F.xxhash64("id")).limit(900)
    )


def test_can_broadcast_accounts_for_string_and_array_sizes(spark):
    df = spark.range(10)
    assert can_broadcast(df, 1000)
    assert not can_broadcast(df.withColumn("text", F.repeat(F.lit("x"), 100)), 1000)
    assert not can_broadcast(df.withColumn("list", F.array_repeat("id", 20)), 1000)


@pytest.mark.parametrize(
    "nested",
    [
        "named_struct('a.b', text)",
        "array(NULL, text)",
        "map(id, text)",
        "array(struct(array(array(text)) AS element))",
    ],
)
def test_can_broadcast_accounts_for_nested_strings(spark, nested):
    def create_nested_df(string_length: int) -> DataFrame:
        text_df = spark.range(10).withColumn(
            "text", F.repeat(F.lit("x"), string_length)
        )
        return text_df.selectExpr(f"IF(id > 0, {nested}, NULL) AS total")

    assert can_broadcast(create_nested_df(1), 5000)
    assert not can_broadcast(create_nested_df(1000), 5000)


def test_stratified_sample_shuffles_full_rows_only_after_sampling(spark, capsys):
    df = spark.range(30_000).selectExpr(
        "id % 3 AS kind", "sha2(string(id), 256) AS text"
    )
    sample = stratified_sample(df, 10, ["kind"])
    plan_tree = get_query_plan(sample, capsys).partition("\n\n")[0]
    assert plan_tree.rindex("- Exchange") < plan_tree.index(
        "BroadcastHashJoin LeftSemi"
    )
    assert sample.distinct().count() == 30
