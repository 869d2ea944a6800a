from datetime import date

import numpy as np
import pytest

from pedalcast.notices import NoInputError
from pedalcast.operators.annual import estimate_annual_means
from pedalcast.operators.donors import find_nearest_donors
from pedalcast.operators.weather_gaps import impute_weather
from pedalcast.periods import STUDY_WINDOW
from pedalcast.plans import quality
from pedalcast.plans.building import current_gold
from pedalcast.schemas import COUNTS_WITH_FILE_NAME, GRID_WEATHER, PIXELS, SITES
from tests.odd_tables import count
from tests.support import collect_sorted_rows, create_df

METRES_PER_DEGREE = 111_319.49079


def test_donor_search_matches_brute_force_with_gaps_ties_skew_and_outliers(
    spark, no_broadcasts
):
    rng = np.random.default_rng(0)
    donor_coords = [(5000.0 * i, 5000.0 * j) for i in range(45) for j in range(45)] + [
        (0.0, 0.0)
    ] * 900
    # Half of the grid has no data on day 1. Bit 4 is set for only a few donors, and bit 8 is never set.
    donors = [
        (day, int(donor), x, y, int(rng.integers(4)) + 4 * (rng.random() < 0.002))
        for day in (0, 1)
        for donor, (x, y) in zip(
            rng.permutation(len(donor_coords) + 1), [*donor_coords, (-9e6, 2e7)]
        )
        if day == 0 or x > 1e5
    ]
    query_coords = {
        *map(tuple, (2500.0 * rng.integers(-10, 100, (80, 2))).tolist()),
        (1.9e7, -2e8),
        (-8e6, 1.9e7),
    }
    queries = [
        (day, x, y, wanted_mask)
        for day in (0, 1, 2)
        for x, y in query_coords
        for wanted_mask in (1, 4, 6, 8)
    ]

    days, ids, xs, ys, offered_masks = map(np.array, zip(*donors))
    expected = []
    for day, x, y, wanted_mask in queries:
        eligible = (days == day) & (offered_masks & wanted_mask != 0)
        if eligible.any():
            squared_distance, donor = min(
                zip(
                    ((xs - x) ** 2 + (ys - y) ** 2)[eligible].tolist(),
                    ids[eligible].tolist(),
                )
            )
            expected.append((day, x, y, wanted_mask, donor, squared_distance))
    queries_df = create_df(spark, queries, "day int, x double, y double, wanted long")
    donors_df = create_df(
        spark, donors, "day int, donor long, x double, y double, offered long"
    )
    assert collect_sorted_rows(
        find_nearest_donors(queries_df, donors_df, ["day"])
    ) == sorted(expected)
    assert find_nearest_donors(queries_df, donors_df.limit(0), ["day"]).isEmpty()


def test_imputes_each_measure_from_nearest_cell_with_same_day_value(spark):
    day = date(2024, 5, 1)
    no_data_day = date(2024, 5, 2)
    pre_window_day = date(2023, 5, 1)
    rows = [
        (1, day, 1, None, None),
        (2, day, 1, 3.0, None),
        (3, no_data_day, 1),
        (4, pre_window_day, 1),
        (5, day, None),
    ]
    gold = create_df(
        spark,
        rows,
        "id int, date date, pixel_id long, temp_max double, temp_min double",
    )
    pixels = create_df(
        spark, [(1, 0.1, 0.0), (3, 1.0, 0.0), (2, -1.0, 0.0), (4, None, 0.0)], PIXELS
    )
    readings = [
        (1, day, None, 5.0),
        (2, day, 10.0, 0.0),
        (2, day, 20.0),
        (3, day, 99.0),
        (4, day, 7.0),
        (2, pre_window_day, 1.0),
    ]
    gold_at_origin = gold.selectExpr("*", "0D AS longitude", "0D AS latitude")
    imputed_df = impute_weather(
        gold_at_origin, pixels, create_df(spark, readings, GRID_WEATHER), STUDY_WINDOW
    )
    assert collect_sorted_rows(
        imputed_df, "id", "temp_max", "temp_min", "filled_measures", "max_distance_m"
    ) == [
        (1, 15.0, 5.0, 2, pytest.approx(METRES_PER_DEGREE)),
        (2, 3.0, 5.0, 1, pytest.approx(METRES_PER_DEGREE / 10)),
        *((row_id, None, None, 0, None) for row_id in (3, 4, 5)),
    ]


def test_repaired_table_preserves_columns_and_does_not_overwrite_gold(
    spark, odd_tables, outputs
):
    with pytest.raises(NoInputError):
        quality.fill_weather_gaps(spark, odd_tables.folder, outputs.folder.path)
    gold = outputs.gold.write(current_gold(spark, odd_tables.folder))
    for _ in range(2):
        quality.fill_weather_gaps(spark, odd_tables.folder, outputs.folder.path)
    repaired_df = outputs.repaired_gold.read()
    assert (
        repaired_df.columns[:-2] == gold.columns and repaired_df.count() == gold.count()
    )
    assert (
        len(outputs.repaired_gold.superseded()) == 1 and not outputs.gold.superseded()
    )


def test_control_site_is_nearest_permanent_site_with_overlapping_day(spark):
    amounts = {
        1: {"01-01": 10, "12-31": 30, "05-05": -4},
        2: {"02-01": 1, "02-02": 1, "02-03": 1, "01-01": 0},
        3: {"12-31": 60, "03-01": 90, "03-02": 150},
        4: {"01-01": 5, "12-31": 5, "03-02": 5},
        5: {"01-01": 8},
        6: {"07-07": 9},
    }
    rows = [
        count(site, None, f"2024-{day} 08:00", n)
        for site, days in amounts.items()
        for day, n in days.items()
    ]
    sites = create_df(
        spark,
        [
            (site, 0, x, 51.0)
            for site, x in [(1, 4.0), (2, 4.1), (3, 4.2), (4, 4.2), (6, 4.0)]
        ],
        SITES,
    )
    assert collect_sorted_rows(
        estimate_annual_means(
            create_df(spark, rows, COUNTS_WITH_FILE_NAME), sites, permanent_days=3
        )
    ) == [
        (1, 2024, 2, 20.0, 3, 1, 50.0),
        (2, 2024, 3, 1.0, None, None, 1.0),
        (3, 2024, 3, 100.0, None, None, 100.0),
        (4, 2024, 3, 5.0, None, None, 5.0),
        (5, 2024, 1, 8.0, None, None, None),
        (6, 2024, 1, 9.0, None, None, None),
    ]


@pytest.mark.parametrize("task_spots, task_askers", [(24, 1000), (1000, 7)])
def test_donor_search_is_exact_when_locations_or_queries_exceed_task_limit(
    spark, task_spots, task_askers
):
    rng = np.random.default_rng(1)
    donor_coords = [(5000.0 * i, 5000.0 * j) for i in range(20) for j in range(20)] + [
        (-9e6, 2e7)
    ]
    donors = [
        (0, int(donor), *coords, int(rng.integers(4)))
        for donor, coords in zip(rng.permutation(401), donor_coords)
    ]
    query_coords = {
        *map(tuple, (2500.0 * rng.integers(-10, 50, (40, 2))).tolist()),
        (-8e6, 1.9e7),
    }
    queries = [
        (0, x, y, wanted_mask) for x, y in query_coords for wanted_mask in (1, 3)
    ]

    def reference_nearest_donor(_, x, y, wanted_mask):
        return min(
            ((x - donor_x) ** 2 + (y - donor_y) ** 2, donor)
            for _, donor, donor_x, donor_y, mask in donors
            if mask & wanted_mask
        )[::-1]

    queries_df = create_df(
        spark, [*queries, (0, 0.0, 0.0, 4)], "day int, x double, y double, wanted long"
    )
    donors_df = create_df(
        spark, donors, "day int, donor long, x double, y double, offered long"
    )
    nearest_df = find_nearest_donors(
        queries_df, donors_df, ["day"], task_spots, task_askers
    )
    assert collect_sorted_rows(nearest_df) == sorted(
        (*query, *reference_nearest_donor(*query)) for query in queries
    )


def test_donor_search_avoids_window_ranking_when_locations_fit_in_one_task(
    spark, capsys
):
    grid_df = spark.range(2500).selectExpr(
        "0 AS day", "id AS donor", "id % 50 * 5e3 AS x", "id DIV 50 * 5e3 AS y"
    )
    queries_df = create_df(
        spark, [(0, 5100.0, 0.0, 1)], "day int, x double, y double, wanted long"
    )
    nearest_df = find_nearest_donors(
        queries_df, grid_df.selectExpr("*", "1L AS offered"), ["day"]
    )
    nearest_df.explain()
    assert "Window" not in capsys.readouterr().out
    assert collect_sorted_rows(nearest_df, "donor", "squared") == [(1, 10_000.0)]
