"""Row numbering and top-N selection that avoid processing a large group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.operators.joins import broadcast_if_small
from pedalcast.session import materialize
from pedalcast.sources.folders import store


def top_n_per_group(
    df: DataFrame,
    limit: int,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the first `limit` rows per group, numbered from 1. Each task applies the limit before the shuffle."""
    if not by:
        return (
            df.orderBy(*order)
            .limit(limit)
            .withColumn(name, F.row_number().over(Window.orderBy(*order)))
        )
    ranked = df.withColumn(
        name, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(name) <= limit)


def with_row_numbers(
    df: DataFrame,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add one-based row numbers within each group, for groups of any size. The `by` columns must not be null.

    The rows are range-partitioned. Each partition is numbered independently and offset by the group's row count
    in the preceding partitions.
    """
    # Range boundaries are sampled, so materialize to disk to give both downstream branches the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*by, *order).withColumn("range", F.spark_partition_id())
    )
    cumulative_window = Window.partitionBy(*by).orderBy("range")
    offsets = (
        partitioned.groupBy(*by, "range")
        .agg(F.count("*").alias("size"))
        .select(
            *by,
            "range",
            (F.sum("size").over(cumulative_window) - F.col("size")).alias("offset"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*by, "range").orderBy(*order)
    )
    return partitioned.join(offsets, [*by, "range"]).select(
        *df.columns, (F.col("offset") + local_row_number).cast("int").alias(name)
    )


def with_running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add each named expression's sum over the group's preceding rows, and its group total as `<name>_total`.

    Like `with_row_numbers`, this range-partitions to handle groups of any size. The `by` columns must not be null.
    """
    partitioned = store(
        df.repartitionByRange(*by, *order).withColumn("range", F.spark_partition_id())
    )
    with_offsets = _with_range_offsets(partitioned, by, exprs)
    window = (
        Window.partitionBy(*by, "range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        name: F.col(f"{name}_shift") + F.sum(expr).over(window) - expr
        for name, expr in exprs.items()
    }
    return with_offsets.withColumns(running_sums).select(
        *df.columns, *exprs, *(f"{name}_total" for name in exprs)
    )


def with_positions(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add each row's zero-based 64-bit `position` in its group, and the group size as `position_total`.

    The rows are shuffled only once. The group total of each named expression is added as `<name>_total`. The `by`
    columns must not be null.
    """
    id_cols = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    partitioned = store(
        df.repartitionByRange(*by, *order)
        .sortWithinPartitions(*by, *order)
        .withColumns(id_cols)
    )
    with_offsets = _with_range_offsets(
        partitioned,
        by,
        {"position": F.lit(1), **exprs},
        F.min("serial").alias("first_serial"),
    )
    position = F.col("position_shift") + F.col("serial") - F.col("first_serial")
    total_cols = (f"{name}_total" for name in ["position", *exprs])
    return with_offsets.select(*df.columns, position.alias("position"), *total_cols)


def _with_range_offsets(
    df: DataFrame, by: Sequence[str], exprs: Mapping[str, Column], *extra_aggs: Column
) -> DataFrame:
    """Add each expression's sum over the group's preceding ranges, its group total, and per-range `extra_aggs`."""
    sum_exprs = (F.sum(expr).alias(f"{name}_sum") for name, expr in exprs.items())
    sums = df.groupBy(*by, "range").agg(*sum_exprs, *extra_aggs)
    window = Window.partitionBy(*by)
    for name in exprs:
        range_sum = F.col(f"{name}_sum")
        offset = F.sum(range_sum).over(window.orderBy("range")) - range_sum
        total = F.sum(range_sum).over(window)
        sums = sums.withColumns({f"{name}_shift": offset, f"{name}_total": total})
    return df.join(broadcast_if_small(materialize(sums)), [*by, "range"])
