from datetime import date

from pedalcast.operators.gold import (
    enrich_daily_totals,
    make_gold_builder,
    build_gold_rows,
)
from pedalcast.operators.joins import look_up
from pedalcast.operators.nearest import assign_nearest_cell
from pedalcast.schemas import DIRECTIONS, GRID_WEATHER, PIXELS, SITES
from pedalcast.sources.folders import store
from tests.support import collect_sorted_rows, create_df


def test_gold_builder_matches_plain_joins_without_shuffling_dimension_tables(
    spark, capsys, no_broadcasts
):
    days = [date(2024, 5, 1), date(2024, 5, 2), date(2024, 6, 1), None]
    daily_rows = [(site, "IN", day, 5) for site in (1, 2, 3, 4, None) for day in days]
    totals = create_df(
        spark, daily_rows, "site_id bigint, direction string, date date, amount bigint"
    )
    # Site 1 has three rows at two locations, site 3 has no coordinates and site 4 is missing from the sites table.
    site_rows = [
        (1, 1, 4.0, 50.0, "a"),
        (1, 1, 4.0, 50.0, "b"),
        (1, 1, 5.0, 51.0, "c"),
        (2, 2, 5.0, 51.0),
        (3,),
        (None,),
    ]
    sites = store(create_df(spark, site_rows, SITES))
    pixels = create_df(spark, [(7, 4.0, 50.0), (8, 5.0, 51.0)], PIXELS)
    directions = create_df(
        spark, [(1, "IN", "x"), (1, "IN", "y"), (2, "OUT", "z")], DIRECTIONS
    )
    readings = [
        (cell, day, float(i))
        for i, cell in enumerate((7, 7, 8, 9, None))
        for day in (days[i % 3], None)
    ]
    weather = create_df(spark, readings + readings[:1], GRID_WEATHER)
    sites_with_cell = assign_nearest_cell(sites, pixels)

    weather_by_date = weather.withColumnRenamed("day", "date")
    expected = look_up(
        enrich_daily_totals(totals, directions, sites_with_cell),
        weather_by_date,
        ["pixel_id", "date"],
    )
    actual = make_gold_builder(directions, sites, pixels, weather)(totals)
    actual.explain("formatted")
    shuffles = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange\n" in node
    ]
    assert shuffles and not any(
        "name_site" in node or "direction_name" in node for node in shuffles
    )
    assert actual.dtypes == expected.dtypes
    assert (
        collect_sorted_rows(actual)
        == collect_sorted_rows(expected)
        == collect_sorted_rows(
            build_gold_rows(totals, directions, sites_with_cell, weather)
        )
    )
