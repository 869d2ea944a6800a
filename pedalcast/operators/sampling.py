"""Deterministic fixed-size sampling, independent of partitioning and row order.

Each row gets an exponentially distributed arrival time from a hash of its values, and the earliest are sampled.
Duplicate rows share a hash, so k duplicates are grouped under it and their arrival times follow the order
statistics of k draws, with spacings of Exp(1) / k, Exp(1) / (k - 1), and so on.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalcast.operators.joins import broadcast_if_small
from pedalcast.operators.ranking import top_n_per_group
from pedalcast.session import materialize

SEED = 42


def sample_by_key(
    df: DataFrame, size: int, row_count: int, key_hash: Column
) -> DataFrame:
    """Sample up to `size` of the `row_count` rows uniformly without replacement, numbered by `draw`.

    No shuffle is needed: a filter keeps slightly more than `size` rows, and those with the lowest `key_hash`,
    a 64-bit hash of their key, are selected. Rows with the same hash are sampled together.
    """
    fraction = F.try_divide(_count_upper_bound(F.lit(size)), F.lit(row_count))
    candidates = df.withColumn("lot", key_hash).filter(
        F.col("lot") / 2.0**64 + 0.5 <= fraction
    )
    return top_n_per_group(candidates, size, ["lot"], name="draw").select(
        *df.columns, "draw"
    )


def stratified_sample(
    df: DataFrame,
    size: int,
    by: Sequence[str],
    hash_cols: Sequence[str] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Sample up to `size` rows per group, adding `weight`, the number of input rows each one represents.

    Only the hashes are shuffled to count duplicates; the few sampled rows are then looked up by hash.
    The `by` columns must not be null. Use `hash_cols` to hash a subset of columns when the others are derived
    from them and may have floating-point error.
    """
    # The hash function skips nulls, so hash a null indicator for each column too.
    hash_inputs = (
        expr for name in hash_cols or df.columns for expr in (F.isnull(name), name)
    )
    hashed = df.withColumn("lot", F.xxhash64(F.lit(seed), *hash_inputs))
    key = [*by, "lot"]
    group_sizes = broadcast_if_small(
        materialize(df.groupBy(*by).agg(F.count("*").alias("population")))
    )
    hash_counts = (
        hashed.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .join(group_sizes, list(by))
    )
    sampled_keys = broadcast_if_small(
        materialize(_sample_per_group(hash_counts, size, by).select(*key, "population"))
    )
    sampled_rows = (
        hashed.join(sampled_keys, key, "left_semi")
        .dropDuplicates(key)
        .join(sampled_keys, key)
    )
    return sampled_rows.select(
        *df.columns, F.greatest(F.col("population") / size, F.lit(1.0)).alias("weight")
    )


def _sample_per_group(
    hash_counts: DataFrame, size: int, by: Sequence[str]
) -> DataFrame:
    """Select the `size` earliest arrivals per group, pre-filtering so that only slightly more rows are ranked."""

    def interarrival_time(copy_idx: Column) -> Column:
        random_bits = F.shiftrightunsigned(F.xxhash64("lot", copy_idx), 11)
        return -F.log((random_bits + 1) / 2.0**53) / (F.col("copies") - copy_idx)

    fraction = F.try_divide(_count_upper_bound(F.lit(size)), "population")
    max_copies = F.least("copies", _count_upper_bound(F.col("copies") * fraction)).cast(
        "int"
    )
    arrivals = (
        hash_counts.filter(-F.expm1(-interarrival_time(F.lit(0))) <= fraction)
        .withColumn("copy", F.explode(F.sequence(F.lit(0), max_copies - 1)))
        .withColumn(
            "wait",
            F.sum(interarrival_time(F.col("copy"))).over(
                Window.partitionBy(*by, "lot").orderBy("copy")
            ),
        )
    )
    return top_n_per_group(arrivals, size, ["wait"], by)


def _count_upper_bound(expected: Column) -> Column:
    """Return an upper bound that a count with mean `expected` exceeds with probability below 1e-15."""
    return expected + 9 * F.sqrt(expected) + 40
