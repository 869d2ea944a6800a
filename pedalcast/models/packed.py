"""Helpers to serialize blocks of arrays into binary columns and apply Python functions to the resulting rows."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import attrgetter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from pedalcast.session import ARROW_BATCH_BYTES

Row = SimpleNamespace
ROW_BYTES = 1024


def serialize(obj) -> bytes:
    """Pickle arrays and plain values. The bytes are only passed between stages of one job and are never published."""
    return pickle.dumps(obj, pickle.HIGHEST_PROTOCOL)


def deserialize(payload: bytes):
    return pickle.loads(payload)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Downcast `values` to the smallest lossless unsigned type, or return them unchanged if there is none."""
    if not 0 <= values.min(initial=0) <= values.max(initial=0) < 2**32:
        return values
    downcast = values.astype(np.min_scalar_type(int(values.max(initial=0))))
    return downcast if np.array_equal(downcast, values) else values


def flat_map_rows(
    df: DataFrame, func: Callable[[Row], Iterable[tuple]], schema: StructType | str
) -> DataFrame:
    """Flat-map `func` over the rows. Each task holds one input row and a few megabytes of output at a time."""
    return _map_partitions(
        df, lambda rows: (record for row in rows for record in func(row)), schema
    )


def flat_map_column(
    func: Callable[[Row], Iterable[tuple]], columns: Sequence[str], schema: StructType
) -> Column:
    """Return `flat_map_rows` over `columns` as an expression, which is pickled once and reusable across plans."""
    arrow_type = pa.list_(pa.struct(to_arrow_schema(schema)))

    @F.arrow_udf(ArrayType(schema))
    def apply(rows: pa.Array) -> pa.Array:
        return pa.array([list(func(Row(**row.as_py()))) for row in rows], arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not evaluate it a second time to check for empty results.
    return F.inline(apply.asNondeterministic()(F.struct(*columns)))


def flat_map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[Iterator[Row]], Iterable[tuple]],
    schema: StructType | str,
    num_partitions: int,
) -> DataFrame:
    """Flat-map `func` over each group, streaming rows sorted by `order_by` without holding the group in memory."""

    def apply(rows: Iterator[Row]) -> Iterator[tuple]:
        return (
            record
            for _, group in groupby(rows, attrgetter(*keys))
            for record in func(group)
        )

    return _map_partitions(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys, *order_by),
        apply,
        schema,
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Row]:
    return (Row(**row.as_py()) for batch in batches for row in batch.to_struct_array())


def _map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[Row]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for record in func(iter_rows(batches)):
            buffer.append(record)
            buffer_bytes += ROW_BYTES + sum(
                len(value) for value in record if isinstance(value, bytes)
            )
            if buffer_bytes >= ARROW_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return df.mapInArrow(process_partition, schema)
