"""Descriptive statistics, with exact quantiles at any scale or approximate quantiles in a single pass."""

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
HISTOGRAM_BINS = 4096
# Sketch size for a rank error of 1 / 2000.
SKETCH_ACCURACY = 2000
# Spark skips codegen for aggregations with over 100 buffer fields, and each column needs 8. Two passes are faster.
COLUMNS_PER_AGGREGATION = 12


@dataclass(frozen=True)
class _RankSearch:
    """Search state for the value at zero-based `rank` among the values of `column` between `low` and `high`."""

    column: str
    low: float
    high: float
    rank: int


def compute_exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    bins: int = HISTOGRAM_BINS,
    known: Mapping[str, Row] | None = None,
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles of each column's non-null values, or None if it has none.

    Spark's exact `percentile` collects all distinct values in one task. Here each pass builds an equal-width
    histogram and narrows the search to the bin containing the target rank, until that bin holds a single
    distinct value. This takes two to four passes at any practical size, so `df` should be cheap to scan.
    The first pass is skipped for columns with precomputed statistics in `known`.
    """
    values = df.select(
        *(
            F.nanvl(F.col(name).cast("double"), F.lit(None)).alias(name)
            for name in columns
        )
    )
    stats = dict(known or {})
    stats |= _aggregate_by_column(
        values, [name for name in columns if name not in stats], _column_stats
    )
    positions = {
        name: [p * (stats[name].size - 1) for p in probabilities]
        for name in columns
        if stats[name].size
    }
    searches = {
        (name, rank): _init_search(name, stats[name], rank)
        for name, target_positions in positions.items()
        for position in target_positions
        for rank in (math.floor(position), math.ceil(position))
    }
    while pending := {
        key: search for key, search in searches.items() if search.low < search.high
    }:
        searches.update(
            zip(pending, _narrow_searches(values, list(pending.values()), bins))
        )

    def interpolate(name: str, position: float) -> float:
        lower = searches[name, math.floor(position)].low
        upper = searches[name, math.ceil(position)].low
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    return {
        name: (
            [interpolate(name, pos) for pos in positions[name]]
            if name in positions
            else [None] * len(probabilities)
        )
        for name in columns
    }


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return eight summary rows: count, mean, sample standard deviation, minimum, exact quartiles and maximum.

    The input is scanned several times.
    """
    values = df.select(*(F.col(name).cast("double") for name in columns))
    aggregates = {
        "count": F.count,
        "mean": F.avg,
        "std": F.stddev_samp,
        "min": F.min,
        "max": F.max,
    }
    summaries = _aggregate_by_column(
        values,
        columns,
        lambda name: F.array(*(agg(name) for agg in aggregates.values())),
    )
    finite_stats = {
        name: Row(size=int(size), below=0, finite=int(size), low=low, high=high)
        for name, (size, _, _, low, high) in summaries.items()
        if not size or (math.isfinite(low) and math.isfinite(high))
    }
    quartiles = compute_exact_quantiles(
        values, columns, list(QUARTILES.values()), known=finite_stats
    )

    statistics = ["count", "mean", "std", "min", *QUARTILES, "max"]
    profile = {"statistic": pa.array(statistics)}
    for name in columns:
        stat_values = dict(
            zip([*aggregates, *QUARTILES], [*summaries[name], *quartiles[name]])
        )
        profile[name] = pa.array(
            [stat_values[statistic] for statistic in statistics], pa.float64()
        )
    return df.sparkSession.createDataFrame(pa.table(profile)).coalesce(1)


def compute_approximate_quartiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column and quartile, estimated from mergeable sketches in a single pass."""
    sketches = (
        F.struct(
            F.lit(name).alias("variable"),
            F.count(name).alias("row_count"),
            F.percentile_approx(
                F.col(name).cast("double"), list(QUARTILES.values()), SKETCH_ACCURACY
            ).alias("values"),
        )
        for name in columns
    )
    return (
        df.agg(F.inline(F.array(*sketches)))
        .select(
            "variable",
            "row_count",
            F.explode(F.map_from_arrays(F.lit(list(QUARTILES)), "values")),
        )
        .select("variable", F.col("key").alias("statistic"), "row_count", "value")
    )


def _aggregate_by_column(
    df: DataFrame, columns: Sequence[str], aggregate: Callable[[str], Column]
) -> dict:
    batches = batched(columns, COLUMNS_PER_AGGREGATION)
    return dict(
        zip(
            columns,
            (
                result
                for batch in batches
                for result in df.agg(*map(aggregate, batch)).first()
            ),
        )
    )


def _column_stats(name: str) -> Column:
    finite = f"FILTER (WHERE abs({name}) < double('inf'))"
    return F.expr(
        f"struct(count({name}) AS size, count_if({name} = double('-inf')) AS below, count({name}) {finite} AS finite,"
        f" min({name}) {finite} AS low, max({name}) {finite} AS high) AS {name}"
    )


def _init_search(name: str, stats: Row, rank: int) -> _RankSearch:
    """Initialise the search for `rank`. Infinite values cannot be binned, so their ranks resolve immediately."""
    if stats.below <= rank < stats.below + stats.finite:
        return _RankSearch(name, stats.low, stats.high, rank - stats.below)
    value = -math.inf if rank < stats.below else math.inf
    return _RankSearch(name, value, value, 0)


def _narrow_searches(
    df: DataFrame, searches: list[_RankSearch], bins: int
) -> list[_RankSearch]:
    """Narrow all searches in one pass. `bins` bounds the rows collected to the driver per distinct range."""
    ranges = list(
        dict.fromkeys((search.column, search.low, search.high) for search in searches)
    )
    # A column's ranges are bins from the previous pass, so each value falls in at most one.
    cases = defaultdict(list)
    for range_idx, (name, low, high) in enumerate(ranges):
        bin_expr = f"{range_idx * (bins + 1)} + floor(({name} - {low!r}D) / {high - low!r}D * {bins})"
        cases[name].append(
            f"WHEN {name} BETWEEN {low!r}D AND {high!r}D THEN {bin_expr}"
        )
    stack_args = ", ".join(
        f"CASE {' '.join(when_clauses)} END, {name}"
        for name, when_clauses in cases.items()
    )
    histograms = (
        df.selectExpr(f"stack({len(cases)}, {stack_args}) AS (cell, value)")
        .filter(F.isnotnull("cell"))
        .groupBy("cell")
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .toArrow()
        .sort_by("cell")
    )
    bin_ids, counts, low, high = (
        histograms[name].to_numpy() for name in ("cell", "size", "low", "high")
    )

    narrowed = []
    for search in searches:
        range_rows = np.flatnonzero(
            bin_ids // (bins + 1)
            == ranges.index((search.column, search.low, search.high))
        )
        offsets = np.cumsum(counts[range_rows]) - counts[range_rows]
        idx = np.searchsorted(offsets, search.rank, side="right") - 1
        row = range_rows[idx]
        narrowed.append(
            _RankSearch(
                search.column,
                float(low[row]),
                float(high[row]),
                int(search.rank - offsets[idx]),
            )
        )
    return narrowed
