import numpy as np
import pyarrow.parquet as pq
import pytest

from pedalcast.operators.nearest import (
    MAX_BROADCAST_CELLS,
    assign_nearest_cell,
    find_nearest_cells,
)
from pedalcast.plans.quality_sql import NEAREST_CELLS
from pedalcast.schemas import PIXELS
from tests.support import Dataset, assert_same_rows, collect_sorted_rows, create_df

SITES_SCHEMA = "site_id bigint, longitude double, latitude double"
PARAMETRIZE_SEARCH_STRATEGY = pytest.mark.parametrize(
    "broadcast_cells", [MAX_BROADCAST_CELLS, 0], ids=["broadcast", "tree"]
)


@PARAMETRIZE_SEARCH_STRATEGY
def test_search_matches_brute_force_on_dense_and_sparse_points(
    spark, tmp_path, broadcast_cells
):
    rng = np.random.default_rng(0)
    dense_points = rng.normal([4, 51], 0.001, (900, 2))
    global_points = rng.uniform([-180, -89.9], [180, 89.9], (260, 2))
    regional_points = rng.uniform([2, 50], [6, 52], (2400, 2))
    cell_coords = np.vstack(
        [
            dense_points[:600],
            regional_points[:2000],
            global_points[:10],
            np.tile(regional_points[0], (50, 1)),
        ]
    )
    site_coords = np.vstack(
        [
            dense_points[600:],
            regional_points[2000:],
            global_points[10:],
            np.zeros((400, 2)),
            regional_points[:5],
            [[4, 89.9999999]],
        ]
    )
    sites = create_df(
        spark,
        [(i, *coords) for i, coords in enumerate(site_coords.tolist())],
        SITES_SCHEMA,
    )
    pixels = create_df(
        spark, [(-i, *coords) for i, coords in enumerate(cell_coords.tolist())], PIXELS
    )
    pq.write_table(sites.toArrow(), tmp_path / "count_sites.parquet")
    pq.write_table(pixels.toArrow(), tmp_path / "grid_pixels.parquet")

    expected = Dataset(tmp_path).query(NEAREST_CELLS)
    assert_same_rows(
        find_nearest_cells(sites, pixels, broadcast_cells).drop(
            "longitude", "latitude"
        ),
        expected,
        1e-7,
    )
    assigned = assign_nearest_cell(sites, pixels, broadcast_cells).select(
        "site_id", "pixel_id"
    )
    assert_same_rows(
        assigned, expected.filter(expected["chosen"]).select(["site_id", "pixel_id"])
    )


@PARAMETRIZE_SEARCH_STRATEGY
def test_search_handles_ties_map_distances_and_invalid_coordinates(
    spark, broadcast_cells
):
    invalid_rows = [
        (3, None, 51.0),
        (4, 4.0, float("nan")),
        (5, 4.0, 90.0),
        (6, 180.5, 0.0),
    ]
    sites = create_df(
        spark, [(1, 0.0, 0.0), (2, 4.0, 51.0), *invalid_rows], SITES_SCHEMA
    )
    # Cell 13 is closer to site 2 in degrees, but cell 12 is closer by map distance.
    pixels = create_df(
        spark,
        [
            (11, -1.0, 0.0),
            (10, 1.0, 0.0),
            (12, 4.1, 51.0),
            (13, 4.0, 51.08),
            *invalid_rows,
        ],
        PIXELS,
    )
    matches = find_nearest_cells(sites, pixels, broadcast_cells)
    assert collect_sorted_rows(matches, "site_id", "pixel_id", "chosen") == [
        (1, 10, True),
        (1, 11, False),
        (2, 12, True),
    ]
    assigned = collect_sorted_rows(
        assign_nearest_cell(sites, pixels, broadcast_cells), "site_id", "pixel_id"
    )
    assert assigned == [(1, 10), (2, 12), (3, None), (4, None), (5, None), (6, None)]


def test_sites_are_preserved_when_grid_is_empty(spark):
    sites = create_df(spark, [(1, 4.35, 50.85)], SITES_SCHEMA)
    pixels = create_df(spark, [], PIXELS)
    assert collect_sorted_rows(assign_nearest_cell(sites, pixels)) == [
        (1, 4.35, 50.85, None)
    ]
    assert find_nearest_cells(sites, pixels).isEmpty()
