"""Match sites to the nearest weather cell by planar distance in Web Mercator, with no distance limit.

Both search strategies are exact and return the same result. A grid within the broadcast limit is broadcast
and searched on the executors without a shuffle. A larger grid is searched by joining down a tree of tiles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.functions.geo import is_projectable, mercator_x, mercator_y
from pedalcast.session import materialize

MAX_BROADCAST_CELLS = 100_000
MAX_DISTANCES_PER_BATCH = 20_000

# Tile tree: the root tile covers every projectable point, and each level splits a tile into 4 x 4 children.
ROOT_TILE_SIZE_M = 2.0**30
SPLITS_PER_LEVEL = 4
TREE_LEVELS = 17
CENTRES_PER_LEAF = 32
MAX_BROADCAST_TILES = 500_000


def find_nearest_cells(
    sites: DataFrame, pixels: DataFrame, broadcast_limit: int = MAX_BROADCAST_CELLS
) -> DataFrame:
    """Return one row per site and nearest cell, including ties. Sites without valid coordinates are dropped.

    Adds the site's `x` and `y`, `pixel_id`, `distance_m`, and `chosen`, which flags the lowest id among ties.
    """
    cells = _project_cells(pixels)
    matched = _with_nearest_match(sites, cells, broadcast_limit)
    return (
        matched.select("*", F.inline("match.centres"))
        .join(cells, ["cell_x", "cell_y"])
        .select(
            *sites.columns,
            "pixel_id",
            "x",
            "y",
            F.sqrt(_squared_distance()).alias("distance_m"),
            (F.col("pixel_id") == F.col("match.pixel_id")).alias("chosen"),
        )
    )


def assign_nearest_cell(
    sites: DataFrame, pixels: DataFrame, broadcast_limit: int = MAX_BROADCAST_CELLS
) -> DataFrame:
    """Add the nearest cell's `pixel_id`, breaking ties by lowest id. It is null for sites without valid coordinates."""
    return _with_nearest_match(sites, _project_cells(pixels), broadcast_limit).select(
        *sites.columns, "match.pixel_id"
    )


def _project_cells(pixels: DataFrame) -> DataFrame:
    return pixels.filter(
        F.isnotnull("pixel_id") & is_projectable("pixel_lon_center", "pixel_lat_center")
    ).select(
        "pixel_id",
        mercator_x("pixel_lon_center").alias("cell_x"),
        mercator_y("pixel_lat_center").alias("cell_y"),
    )


def _with_nearest_match(
    sites: DataFrame, cells: DataFrame, broadcast_limit: int
) -> DataFrame:
    """Add `x`, `y` and a `match` struct with the lowest `pixel_id` and distinct `centres` of the nearest cells."""
    has_location = is_projectable("longitude", "latitude")
    points = sites.withColumns(
        {
            "x": F.when(has_location, mercator_x("longitude")),
            "y": F.when(has_location, mercator_y("latitude")),
        }
    )
    grid = cells.limit(broadcast_limit + 1).toArrow()
    if len(grid) <= broadcast_limit:
        return _search_broadcast_grid(points, grid)
    return points.join(_search_tree(points, cells), ["x", "y"], "left")


def _search_broadcast_grid(points: DataFrame, cells: pa.Table) -> DataFrame:
    unique_cells = cells.group_by(["cell_x", "cell_y"]).aggregate([("pixel_id", "min")])
    grid = (
        np.array([unique_cells["cell_x"], unique_cells["cell_y"]]),
        unique_cells["pixel_id_min"].to_numpy(),
    )
    broadcast_grid = points.sparkSession.sparkContext.broadcast(grid)

    @F.arrow_udf(
        "struct<pixel_id: bigint, centres: array<struct<cell_x: double, cell_y: double>>>"
    )
    def find_matches(x: pa.Array, y: pa.Array) -> pa.Array:
        centres, min_pixel_ids = broadcast_grid.value
        coords = np.array([column.to_numpy(zero_copy_only=False) for column in (x, y)])
        matches = [None] * len(x)
        search_indices = np.flatnonzero(np.isfinite(coords).all(axis=0)), np.arange(
            len(min_pixel_ids)
        )
        for point_idx, nearest_idx in _find_nearest_centres(
            coords, centres, *search_indices
        ):
            matches[point_idx] = min_pixel_ids[nearest_idx].min(), list(
                zip(*centres[:, nearest_idx].tolist())
            )
        centre_type = pa.struct([("cell_x", pa.float64()), ("cell_y", pa.float64())])
        return pa.array(
            matches,
            pa.struct([("pixel_id", pa.int64()), ("centres", pa.list_(centre_type))]),
        )

    return points.withColumn("match", find_matches("x", "y"))


def _find_nearest_centres(
    points: np.ndarray,
    centres: np.ndarray,
    point_idx: np.ndarray,
    centre_idx: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each index in `point_idx` with the indices of its nearest centres among `centre_idx`.

    Both index the columns of (x, y) arrays. The points are bisected until the distance matrix is small enough,
    and each half keeps only the centres that could be nearest to some location in its bounding box.
    """
    if not len(point_idx) or not len(centre_idx):
        return
    queries = points.take(point_idx, axis=1)
    candidates = centres.take(centre_idx, axis=1)
    if (
        len(point_idx) == 1
        or len(point_idx) * len(centre_idx) <= MAX_DISTANCES_PER_BATCH
    ):
        sq_dist = ((queries[:, :, None] - candidates[:, None, :]) ** 2).sum(axis=0)
        yield from zip(
            point_idx,
            (
                centre_idx[mask]
                for mask in sq_dist == sq_dist.min(axis=1, keepdims=True)
            ),
        )
        return
    low = queries.min(axis=1, keepdims=True)
    high = queries.max(axis=1, keepdims=True)
    lower_bounds = ((candidates.clip(low, high) - candidates) ** 2).sum(axis=0)
    upper_bounds = (np.maximum(high - candidates, candidates - low) ** 2).sum(axis=0)
    remaining_idx = centre_idx[lower_bounds <= upper_bounds.min()]
    for half_idx in np.array_split(
        point_idx[queries[(high - low).argmax()].argsort()], 2
    ):
        yield from _find_nearest_centres(points, centres, half_idx, remaining_idx)


def _search_tree(points: DataFrame, cells: DataFrame) -> DataFrame:
    """Find the `match` for each distinct point using branch and bound.

    At each level, tiles whose minimum distance to a point exceeds the distance to a known centre are pruned.
    This leaves a few tiles per point, even for points far outside the grid. Points and centres are
    deduplicated first, so repeated coordinates are processed only once.
    """
    centres = materialize(
        cells.groupBy("cell_x", "cell_y").agg(F.min("pixel_id").alias("pixel_id"))
    )
    # Each tile stores the bounding box of its centres, and its westernmost centre to give a distance upper bound.
    tiles = materialize(
        centres.withColumn("level", F.explode(F.lit(list(range(1, TREE_LEVELS + 1)))))
        .groupBy("level", *_tile_columns(F.col("level")))
        .agg(
            F.count("*").alias("centres"),
            *(F.min(f"cell_{axis}").alias(f"low_{axis}") for axis in "xy"),
            *(F.max(f"cell_{axis}").alias(f"high_{axis}") for axis in "xy"),
            F.min_by("cell_y", "cell_x").alias("cell_y"),
        )
        .withColumn("cell_x", F.col("low_x"))
    )
    gap_x, gap_y = (
        F.greatest(
            F.col(f"low_{axis}") - F.col(axis),
            F.col(axis) - F.col(f"high_{axis}"),
            F.lit(0.0),
        )
        for axis in "xy"
    )
    point_window = Window.partitionBy("x", "y")

    frontier = (
        points.select("x", "y")
        .dropna()
        .distinct()
        .withColumns({"square_x": F.lit(0), "square_y": F.lit(0)})
    )
    for level, count, max_centres in sorted(
        tiles.groupBy("level").agg(F.count("*"), F.max("centres")).collect()
    ):
        children = (
            tiles.filter(F.col("level") == level)
            .withColumnsRenamed({"square_x": "child_x", "square_y": "child_y"})
            .withColumns(
                {
                    f"square_{axis}": F.floor(F.col(f"child_{axis}") / SPLITS_PER_LEVEL)
                    for axis in "xy"
                }
            )
        )
        frontier = (
            frontier.join(
                F.broadcast(children) if count <= MAX_BROADCAST_TILES else children,
                ["square_x", "square_y"],
            )
            .withColumn("at_least", gap_x * gap_x + gap_y * gap_y)
            .withColumn("at_most", F.min(_squared_distance()).over(point_window))
            .filter(F.col("at_least") <= F.col("at_most"))
            .select(
                "x",
                "y",
                F.col("child_x").alias("square_x"),
                F.col("child_y").alias("square_y"),
            )
        )
        if max_centres <= CENTRES_PER_LEAF:
            break

    return (
        frontier.join(
            centres.select("*", *_tile_columns(F.lit(level))), ["square_x", "square_y"]
        )
        .withColumn("least", F.min(_squared_distance()).over(point_window))
        .filter(_squared_distance() == F.col("least"))
        .groupBy("x", "y")
        .agg(
            F.min("pixel_id").alias("pixel_id"),
            F.collect_list(F.struct("cell_x", "cell_y")).alias("centres"),
        )
        .select("x", "y", F.struct("pixel_id", "centres").alias("match"))
    )


def _tile_columns(level: Column) -> list[Column]:
    size_m = F.lit(ROOT_TILE_SIZE_M) / F.pow(F.lit(SPLITS_PER_LEVEL), level)
    return [
        F.floor((F.col(f"cell_{axis}") + ROOT_TILE_SIZE_M / 2) / size_m).alias(
            f"square_{axis}"
        )
        for axis in "xy"
    ]


def _squared_distance() -> Column:
    return F.expr("(x - cell_x) * (x - cell_x) + (y - cell_y) * (y - cell_y)")
