from datetime import date

import pytest
from pyspark.sql import functions as F

from pedalcast.functions.labels import anomaly_label, clip_r2
from pedalcast.notices import NoInputError
from pedalcast.operators import panels
from pedalcast.operators.cleaning import (
    coerce_types,
    get_numeric_columns,
    prepare_for_views,
)
from pedalcast.operators.selection import Selection, apply_selections
from pedalcast.plans import dashboard, dashboard_sql, exploring, stages
from pedalcast.plans.building import current_gold
from pedalcast.schemas import GOLD, MEASURES, SELECTIONS
from pedalcast.session import materialize
from tests import odd_tables as odd
from tests.support import assert_same_rows, collect_sorted_rows, create_df

SATURDAY = date(2024, 1, 6)


@pytest.fixture(scope="module")
def gold(spark, odd_tables):
    return materialize(current_gold(spark, odd_tables.folder))


def test_selection_filter_matches_broadcast_and_shuffle_joins(spark, gold):
    selections_df = create_df(spark, odd.SELECTIONS, SELECTIONS)
    joined_df = materialize(apply_selections(gold, selections_df))
    assert_same_rows(
        apply_selections(gold, selections_df, broadcast_bytes=0), joined_df
    )
    for selection_id, *filters, _ in odd.SELECTIONS:
        expected_df = joined_df.filter(F.col("selection_id") == selection_id).drop(
            "selection_id"
        )
        assert_same_rows(Selection(*filters).apply(gold), expected_df)


def test_ignores_filters_on_missing_columns(spark, gold):
    filters = ("Nowhere", "Nowhere", "Nowhere", "Weekend", SATURDAY, SATURDAY)
    projected_df = gold.select("site_id", "amount")
    assert Selection(*filters).apply(projected_df).count() == projected_df.count()
    assert (
        apply_selections(
            projected_df, create_df(spark, [(1, *filters)], SELECTIONS)
        ).count()
        == projected_df.count()
    )
    assert apply_selections(gold, create_df(spark, [], SELECTIONS)).isEmpty()


def test_snapshot_stores_map_and_scatter_and_reports_empty_selections(
    spark, odd_tables, gold, outputs, caplog
):
    outputs.gold.write(gold)
    dashboard.dashboard_snapshot(spark, odd_tables.folder, outputs.folder.path)
    assert_same_rows(
        outputs.dashboard_stations.read(),
        odd_tables.query(dashboard_sql.SELECTION_STATIONS),
    )
    assert_same_rows(
        outputs.dashboard_scatter.read(),
        odd_tables.query(dashboard_sql.SELECTION_SCATTER),
    )
    assert "Selections that pick nothing (3)" in caplog.text


def test_snapshot_requires_gold_but_tolerates_missing_columns(
    spark, odd_tables, gold, outputs, caplog
):
    with pytest.raises(NoInputError):
        stages.snapshot_stored(spark, odd_tables.folder, outputs.folder.path)
    outputs.gold.write(gold.drop("name_site", "direction_name", *MEASURES))
    snapshot_df = stages.snapshot_stored(spark, odd_tables.folder, outputs.folder.path)
    panel_names = {row.panel for row in snapshot_df.collect()}
    assert panel_names == {
        "traffic_kpis",
        "daily_traffic",
        "monthly_totals",
        "weekday_totals",
        "day_type_average",
    }
    assert all(
        name in caplog.text
        for name in (
            "station map",
            "weather scatter",
            "top_directions",
            "rain_bin_summary",
        )
    )


def test_stored_gold_panels_prune_partitions_to_selected_months(spark, gold, outputs):
    outputs.gold.write(gold)
    selection = Selection(
        council="Ashby", start_date=date(2024, 5, 20), end_date=date(2024, 6, 10)
    )
    for name, panel in exploring.GOLD_PANELS.items():
        result = exploring.panel_stored(spark, outputs.folder.path, name, selection)
        assert {path.split("/")[-2][-7:] for path in result.inputFiles()} == {
            "2024-05",
            "2024-06",
        }
        assert_same_rows(result, panel(selection.apply(prepare_for_views(gold))))


def test_coerces_string_columns(spark):
    rows = [
        ("2024-01-06 10:00:00", text, text)
        for text in ("3", "3.0", "x", "NaN", "", None)
    ]
    raw_df = create_df(spark, rows, "date string, amount string, pressure string")
    assert (
        collect_sorted_rows(coerce_types(raw_df))
        == [(SATURDAY, 3, 3.0)] * 2 + [(SATURDAY, None, None)] * 4
    )
    calendar_values = (1, "January", 5, "Saturday", 1, "Weekend")
    expected = [(SATURDAY, 0, None, *calendar_values)] * 4 + [
        (SATURDAY, 3, 3.0, *calendar_values)
    ] * 2
    assert collect_sorted_rows(prepare_for_views(raw_df)) == expected
    assert get_numeric_columns(coerce_types(raw_df), exclude=["amount"]) == ["pressure"]


def test_rain_summary_includes_upper_bounds_and_keeps_empty_bins(spark):
    observations = [
        (0.0, 10),
        (0.0, 20),
        (1 + 1e-12, 30),
        (1.01, 40),
        (12.0, 50),
        (None, 60),
    ]
    rows = [
        (date(2024, 1, day), *values)
        for day, values in enumerate(observations, start=1)
    ]
    df = create_df(spark, rows, "date date, precip_quantity double, amount bigint")
    summary_df = panels.rain_bin_summary(panels.aggregate_by_date(df))
    assert collect_sorted_rows(
        summary_df, "bin_order", "avg_daily_cyclists", "days"
    ) == [
        (1, 15, 2),
        (2, 30, 1),
        (3, 40, 1),
        (4, None, 0),
        (5, 50, 1),
    ]


def test_panels_handle_empty_input(spark):
    empty_df = create_df(spark, [], GOLD)
    assert collect_sorted_rows(panels.kpis(empty_df)) == [
        (0, 0, 0, None, None, None, None)
    ]
    assert panels.rain_bin_summary(panels.aggregate_by_date(empty_df)).isEmpty()
    assert panels.weather_correlation(panels.aggregate_by_date(empty_df)).isEmpty()


def test_labels_return_null_for_unknown_values(spark):
    df = create_df(
        spark, [(-1, -5.0), (0, None), (1, 0.3)], "anomaly_flag int, r2_score double"
    )
    assert collect_sorted_rows(df.select(anomaly_label(), clip_r2())) == [
        ("Anomaly", -0.1),
        ("Normal", 0.3),
        (None, None),
    ]
