"""Matching points to the nearest donor that has what they need, however far it is, without comparing all pairs.

What is needed and what is on offer are sets of up to 63 things, such as measures or days, held as the bits of a number.
The search is branch and bound down a tree of squares. A square knows the bounding box of its donors and what any and
all of them offer, and an asker keeps only the squares that could beat the distance that some square guarantees.
Joins descend only as far as squares that fit a task. Below those, where the candidates far outnumber the askers, the
task goes on by the same rule, so they are never shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pedalcast.operators.joins import broadcast_if_small
from pedalcast.operators.nearest import SPLITS_PER_LEVEL, TREE_LEVELS, ROOT_TILE_SIZE_M
from pedalcast.session import get_task_count
from pedalcast.sources.folders import store

# The search starts at a level with at most this many squares.
FAN_OUT = 24
# A task searches among at most so many spots, for about so many askers.
MAX_DONOR_LOCATIONS_PER_TASK = 250_000
MAX_RECIPIENTS_PER_TASK = 250_000
RECIPIENT_BATCH_SIZE = 1024
TILE_KEY = ["square_x", "square_y"]


def find_nearest_donors(
    askers: DataFrame,
    donors: DataFrame,
    by: Sequence[str],
    task_spots: int = MAX_DONOR_LOCATIONS_PER_TASK,
    task_askers: int = MAX_RECIPIENTS_PER_TASK,
) -> DataFrame:
    """Add to each asker the nearest `donor` that offers any bit of `wanted`, and the `squared` distance to it.

    Both tables have `x` and `y` in Web Mercator and the columns `by`, in which they must agree. `askers` are distinct
    rows. `donors` have an id, `donor`, and the bits `offered`. Ties go to the lowest id, and an asker without any donor
    is left out.
    """
    offers = store(
        donors.groupBy(
            *by, F.col("x").alias("donor_x"), F.col("y").alias("donor_y"), "offered"
        )
        .agg(F.min("donor").alias("donor"))
        .filter(F.col("offered") != 0)
    )
    frontier = askers.withColumns(dict.fromkeys(TILE_KEY, F.lit(0).cast("long")))
    above = 0
    for level in _get_branching_levels(offers, task_spots):
        squares = offers.groupBy(
            *by, *_tile_columns(above, "square"), *_tile_columns(level, "child")
        ).agg(
            *(F.min(f"donor_{axis}").alias(f"low_{axis}") for axis in "xy"),
            *(F.max(f"donor_{axis}").alias(f"high_{axis}") for axis in "xy"),
            F.bit_or("offered").alias("by_any"),
            F.bit_and("offered").alias("by_all"),
        )
        at_least, at_most = _squared_distance_bounds()
        frontier = (
            frontier.join(squares, [*by, *TILE_KEY])
            .filter(_has_required_bits("by_any"))
            .select(
                *askers.columns,
                "child_x",
                "child_y",
                at_least.alias("at_least"),
                at_most.alias("at_most"),
            )
            .withColumn(
                "guaranteed", F.min("at_most").over(Window.partitionBy(askers.columns))
            )
            .filter(F.col("at_least") <= F.col("guaranteed"))
            .select(
                *askers.columns,
                F.col("child_x").alias("square_x"),
                F.col("child_y").alias("square_y"),
            )
        )
        above = level
    placed = offers.select("*", *_tile_columns(above, "square"))
    found = _find_nearest_in_tile(
        store(frontier.dropna(subset=["x", "y", "wanted"])),
        placed,
        [*by, *TILE_KEY],
        task_askers,
    )
    if not above:
        return found.drop(*TILE_KEY)
    nearest = found.groupBy(askers.columns).agg(
        F.min(F.struct("squared", "donor")).alias("nearest")
    )
    return nearest.select(*askers.columns, "nearest.donor", "nearest.squared")


def _find_nearest_in_tile(
    askers: DataFrame, offers: DataFrame, square: list[str], task_askers: int
) -> DataFrame:
    """Each asker's nearest donor within its square. A crowd of askers is dealt to lanes, which all get the offers."""

    def search(asking: pa.Table, offering: pa.Table) -> pa.Table:
        asker, offer, squared = _search_nearest_donors(asking, offering)
        found = asking.take(asker).append_column("donor", offering["donor"].take(offer))
        return found.drop_columns("lane").append_column("squared", pa.array(squared))

    lanes = broadcast_if_small(
        store(
            askers.groupBy(square).agg(
                F.ceil(F.count("*") / task_askers).alias("lanes")
            )
        )
    )
    dealt = askers.join(lanes, square).withColumn(
        "lane", F.pmod(F.xxhash64(*askers.columns), "lanes")
    )
    repeated = offers.join(lanes, square).selectExpr(
        "*", "explode(sequence(0L, lanes - 1)) AS lane"
    )
    lane = [*square, "lane"]
    tasks = get_task_count(askers.sparkSession)
    left, right = (
        side.drop("lanes").repartition(tasks, *lane).groupBy(lane)
        for side in (dealt, repeated)
    )
    result = [
        *askers.schema,
        offers.schema["donor"],
        StructField("squared", DoubleType()),
    ]
    return left.cogroup(right).applyInArrow(search, StructType(result))


def _search_nearest_donors(asking: pa.Table, offering: pa.Table) -> list[np.ndarray]:
    """The rows of the askers that have a fitting offer, the rows of their nearest ones, and the squared distances."""
    found = [(np.empty(0, np.intp), np.empty(0, np.intp), np.empty(0))]
    points = np.array([asking[axis].to_numpy() for axis in "xy"])
    wanted = asking["wanted"].to_numpy()
    (order, levels), ids = (
        _build_bounding_box_tree(offering),
        offering["donor"].to_numpy(),
    )
    for first in range(0, len(asking), RECIPIENT_BATCH_SIZE) if len(offering) else ():
        asker = np.arange(first, min(first + RECIPIENT_BATCH_SIZE, len(asking)))
        box = np.zeros_like(asker)
        for low, high, offered in levels:
            asker = asker.repeat(SPLITS_PER_LEVEL)
            box = (
                box[:, None] * SPLITS_PER_LEVEL + np.arange(SPLITS_PER_LEVEL)
            ).ravel()
            fits = (box < len(offered)) & (
                offered.take(box, mode="clip") & wanted.take(asker) != 0
            )
            asker, box = asker[fits], box[fits]
            own = points.take(asker, axis=1)
            before = low.take(box, axis=1) - own
            beyond = own - high.take(box, axis=1)
            at_least = (np.maximum(before, beyond).clip(0) ** 2).sum(axis=0)
            guaranteed = np.full(RECIPIENT_BATCH_SIZE, np.inf)
            np.minimum.at(
                guaranteed, asker - first, (np.minimum(before, beyond) ** 2).sum(axis=0)
            )
            contends = at_least <= guaranteed.take(asker - first)
            asker = asker[contends]
            box = box[contends]
            squared = at_least[contends]
        by_id = np.lexsort((ids[order[box]], asker))
        lowest = by_id[np.unique(asker[by_id], return_index=True)[1]]
        found.append((asker[lowest], order[box[lowest]], squared[lowest]))
    return list(map(np.concatenate, zip(*found)))


def _build_bounding_box_tree(offering: pa.Table) -> tuple[np.ndarray, list[tuple]]:
    """An order of the offers, cut along x and y by turns, and per level the corners and the bits of its runs.

    Each run is cut into `CUTS` runs of the next level, and those of the last are single offers.
    """
    spots = np.array([offering[f"donor_{axis}"].to_numpy() for axis in "xy"])
    offered = offering["offered"].to_numpy()
    order, levels, sizes = np.arange(len(offering)), [], [1]
    while sizes[0] * SPLITS_PER_LEVEL < len(order):
        sizes.insert(0, sizes[0] * SPLITS_PER_LEVEL)
    for level, size in enumerate(sizes):
        order = order[
            np.lexsort(
                (
                    spots[level % 2, order],
                    np.arange(len(order)) // (size * SPLITS_PER_LEVEL),
                )
            )
        ]
        starts = np.arange(0, len(order), size)
        corners = (
            pick.reduceat(spots.take(order, axis=1), starts, axis=1)
            for pick in (np.minimum, np.maximum)
        )
        levels.append((*corners, np.bitwise_or.reduceat(offered[order], starts)))
    return order, levels


def _get_branching_levels(offers: DataFrame, task_spots: int) -> list[int]:
    """The levels worth a step: those at which squares split, down to the first whose squares fit a task."""
    spots = (
        offers.select("donor_x", "donor_y")
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {TREE_LEVELS})) AS level")
    )
    sizes = spots.groupBy("level", *_tile_columns(F.col("level"), "square")).count()
    levels, fewer = [], 1
    for level, squares, fullest in sorted(
        sizes.groupBy("level").agg(F.count("*"), F.max("count")).collect()
    ):
        if squares > fewer:
            levels = [level] if squares <= FAN_OUT else [*levels, level]
            fewer = squares
        if fullest <= task_spots:
            break
    return levels


def _tile_columns(level: Column | int, name: str) -> list[Column]:
    side = F.lit(ROOT_TILE_SIZE_M) / F.pow(F.lit(SPLITS_PER_LEVEL), level)
    return [
        F.floor((F.col(f"donor_{axis}") + ROOT_TILE_SIZE_M / 2) / side).alias(
            f"{name}_{axis}"
        )
        for axis in "xy"
    ]


def _squared_distance_bounds() -> tuple[Column, Column]:
    """How far the nearest fitting donor in a box can be at least and at most, squared.

    Every edge of a bounding box touches a donor. So if all fit, one is no further than the far end of a near edge.
    """
    edges = [
        (F.col(axis) - F.col(f"low_{axis}"), F.col(axis) - F.col(f"high_{axis}"))
        for axis in "xy"
    ]
    gaps = (F.greatest(-low, high, F.lit(0.0)) for low, high in edges)
    (near_x, near_y), (far_x, far_y) = (
        [pick(*map(F.abs, pair)) for pair in edges] for pick in (F.least, F.greatest)
    )
    along_an_edge = F.least(_squared_norm(near_x, far_y), _squared_norm(far_x, near_y))
    return _squared_norm(*gaps), F.when(
        _has_required_bits("by_all"), along_an_edge
    ).otherwise(_squared_norm(far_x, far_y))


def _has_required_bits(bits: str) -> Column:
    return F.col(bits).bitwiseAND(F.col("wanted")) != 0


def _squared_norm(across: Column, up: Column) -> Column:
    return across * across + up * up
