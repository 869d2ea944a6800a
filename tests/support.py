"""Helpers for building test tables and comparing Spark results with DuckDB results."""

from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pedalcast.schemas import LINES


class Dataset:
    """A directory of Parquet tables, each registered as a DuckDB view of the same name."""

    def __init__(self, folder: str | Path):
        self.folder = str(folder)
        # Use a single thread to make DuckDB query execution deterministic.
        self._connection = duckdb.connect(config={"threads": 1})
        for table_path in Path(folder).glob("*.parquet"):
            self._connection.read_parquet(str(table_path)).create_view(table_path.stem)

    def query(self, sql: str) -> pa.Table:
        return self._connection.sql(sql).to_arrow_table()

    def frame(self, sql: str) -> pd.DataFrame:
        return self.query(sql).to_pandas()


def create_arrow_table(rows: Iterable[tuple | dict], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Omitted trailing values and missing keys become null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator counting rows read across all actions."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def make_line_rows(files: Mapping[str, list[str]]) -> list[tuple]:
    file_lines = [(name, line) for name, content in files.items() for line in content]
    return [
        (line_id, name, line)
        for line_id, (name, line) in enumerate(file_lines, start=1)
    ]


def lines(spark: SparkSession, files: Mapping[str, list[str]]) -> DataFrame:
    """Build a DataFrame of raw lines from a mapping of file names to their contents."""
    return create_df(spark, make_line_rows(files), LINES)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls last."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-8) -> None:
    """Assert that schemas and rows match, ignoring row order and comparing floats within `tolerance`."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.schema == expected.schema
    assert len(actual) == len(expected)
    for name in expected.column_names:
        if pa.types.is_floating(expected[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name],
                expected[name],
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_table(table: DataFrame | pa.Table | pd.DataFrame) -> pa.Table:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    elif isinstance(table, pd.DataFrame):
        table = pa.Table.from_pandas(table, preserve_index=False)
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    rounded_keys = [
        f'round("{field.name}", 5)'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    return (
        duckdb.from_arrow(table)
        .order(", ".join(exact_keys + rounded_keys))
        .to_arrow_table()
    )
