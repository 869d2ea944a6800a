"""Left joins to lookup tables, and the size check that guards every broadcast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from pedalcast.schemas import quoted
from pedalcast.session import materialize, get_task_count
from pedalcast.sources.folders import store

BROADCAST_BYTES = 128 * 2**20
# A Bloom filter is stored as one row per page. Per page: number of 64-bit words, target key count and maximum bytes.
PAGE_WORDS, PAGE_KEYS, PAGE_BYTES = 16, 64, 256


def can_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> bool:
    """Return whether the estimated size of `df`, including strings and nested values, is within `max_bytes`."""
    size_exprs = (
        _variable_size_sql(quoted(field.name), field.dataType) for field in df.schema
    )
    row_size_sql = " + ".join(
        [f"{8 * len(df.columns) + 32}L", *filter(None, size_exprs)]
    )
    return df.selectExpr(f"nvl(sum({row_size_sql}), 0)").collect()[0][0] <= max_bytes


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if `df` is small enough; otherwise return it unchanged for a shuffle join."""
    return F.broadcast(df) if can_broadcast(df) else df


def look_up(
    rows: DataFrame, register: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `register` and append its non-key columns. Null keys never match, and duplicate keys multiply rows."""
    lookup_columns = [name for name in register.columns if name not in key]
    return rows.join(register, list(key), how).selectExpr(
        *map(quoted, [*rows.columns, *lookup_columns])
    )


def skewed_lookup_join(
    rows: DataFrame,
    register: DataFrame,
    key: Sequence[str],
    how: str = "left",
    max_bytes: int = BROADCAST_BYTES,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run `look_up` where `rows` is much larger than the lookup table `register` and may have skewed join keys.

    A lookup table within `max_bytes` is broadcast, so `rows` is not shuffled. Otherwise only the hot keys are
    salted: their rows are spread over several tasks, and their lookup rows are replicated for each salt.
    Pass `key_counts`, a precomputed `count` of rows per key, to avoid an extra scan of `rows`.
    """
    if can_broadcast(register, max_bytes):
        return look_up(rows, F.broadcast(register), key, how)
    num_tasks = get_task_count(rows.sparkSession)
    hot_keys_df = F.broadcast(
        find_hot_keys(
            rows.groupBy(*key).count() if key_counts is None else key_counts,
            key,
            num_tasks,
        )
    )
    # Rows with a null join key never match, so they can be spread across all tasks.
    has_null_key = F.expr(" OR ".join(f"{quoted(name)} IS NULL" for name in key))
    num_salts = F.coalesce("key_salts", F.lit(1))
    row_hash = F.xxhash64(
        *(quoted(name) for name, dtype in rows.dtypes if "map<" not in dtype)
    )
    salt = F.pmod(row_hash, F.when(has_null_key, num_tasks).otherwise(num_salts)).cast(
        "int"
    )
    salted_df = (
        look_up(rows, hot_keys_df, key).withColumn("key_salt", salt).drop("key_salts")
    )
    replicated_df = look_up(register, hot_keys_df, key).withColumn(
        "key_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return look_up(
        salted_df, replicated_df.drop("key_salts"), [*key, "key_salt"], how
    ).drop("key_salt")


def selective_join(
    rows: DataFrame,
    right_df: DataFrame,
    key: Sequence[str],
    how: str,
    max_bytes: int | None = None,
) -> DataFrame:
    """Run a `left`, `left_semi` or `left_anti` join where `right_df` matches only a small fraction of `rows`.

    `right_df` is broadcast if it fits in `max_bytes` (default `BROADCAST_BYTES`). Otherwise a Bloom filter of its keys,
    capped at that size, is broadcast, and only rows that pass the filter are shuffled for the exact join.
    Both inputs are scanned several times.
    """
    key = list(key)
    max_bytes = BROADCAST_BYTES if max_bytes is None else max_bytes
    right_df = right_df if how == "left" else right_df.select(key)
    if can_broadcast(right_df, max_bytes):
        return rows.join(F.broadcast(right_df), key, how)
    if rows.select(key).dtypes != right_df.select(key).dtypes:
        # Skip the Bloom filter: equal values of different types hash differently.
        return rows.join(right_df, key, how)
    num_pages = min(right_df.count() // PAGE_KEYS, max_bytes // PAGE_BYTES) or 1
    key_hash = F.xxhash64(*key)
    page_index = F.shiftrightunsigned(key_hash, 24) % num_pages
    word_index = F.shiftrightunsigned(key_hash, 18) % PAGE_WORDS
    bit_positions = (
        (F.shiftrightunsigned(key_hash, shift) % 64).cast("int") for shift in (0, 6, 12)
    )
    mask = reduce(
        lambda left, right: left.bitwiseOR(right), map(_bit_mask, bit_positions)
    )
    words = F.array(
        *(
            F.bit_or(F.when(F.col("word") == i, F.col("bits")))
            for i in range(PAGE_WORDS)
        )
    )
    masks_df = right_df.select(
        page_index.alias("key_page"), word_index.alias("word"), mask.alias("bits")
    )
    # Repartition first: keys are scattered across pages, so partial aggregates would shuffle more data than the raw masks.
    bloom_df = store(
        masks_df.repartition("key_page")
        .groupBy("key_page")
        .agg(words.alias("key_words"))
    )
    probed_df = rows.join(
        F.broadcast(bloom_df), page_index == F.col("key_page"), "left"
    )
    might_match = (
        F.get("key_words", word_index.cast("int")).bitwiseAND(mask).eqNullSafe(mask)
    )
    candidates_df, unmatched_df = (
        probed_df.filter(condition).drop(*bloom_df.columns)
        for condition in (might_match, ~might_match)
    )
    joined_df = candidates_df.join(right_df, key, how)
    return (
        joined_df
        if how == "left_semi"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def find_hot_keys(key_counts: DataFrame, key: Sequence[str], tasks: int) -> DataFrame:
    """Return the keys holding more than `1 / tasks` of the rows, with the salt count (`key_salts`) that balances each.

    There are fewer than `tasks` such keys, so the result can always be broadcast.
    """
    row_fraction = F.col("count") / key_counts.agg(F.sum("count")).scalar()
    salt_counts_df = key_counts.select(
        *key, F.ceil(row_fraction * tasks).cast("int").alias("key_salts")
    )
    return materialize(salt_counts_df.filter(F.col("key_salts") > 1))


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _variable_size_sql(expr: str, data_type: DataType) -> str | None:
    """Build SQL for the size of `expr` in bytes beyond its fixed 8-byte slot; return None for fixed-width types."""
    match data_type:
        case StringType() | BinaryType():
            return f"nvl(octet_length({expr}), 0)"
        case StructType():
            field_sizes = (
                _variable_size_sql(f"{expr}.{quoted(field.name)}", field.dataType)
                for field in data_type
            )
            return " + ".join([f"{8 * len(data_type)}L", *filter(None, field_sizes)])
        case ArrayType() if element_size := _variable_size_sql(
            "element", data_type.elementType
        ):
            return f"nvl(aggregate({expr}, 0L, (total, element) -> total + 8 + {element_size}), 0)"
        case ArrayType():
            return f"8L * nvl(array_size({expr}), 0)"
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _variable_size_sql(f"map_entries({expr})", ArrayType(entry_type))
    return None
