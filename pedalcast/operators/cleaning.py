"""Type coercion and missing-value handling for the tables used by views and models."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from pedalcast.functions.calendar import calendar_columns
from pedalcast.schemas import MEASURES, quoted, require_columns, require_measures


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column so that missing values are represented consistently."""
    return _transform_columns(
        df, {name: "nanvl({}, NULL)" for name, dtype in df.dtypes if dtype == "double"}
    )


def coerce_types(df: DataFrame) -> DataFrame:
    """Cast `date` to date, `amount` to bigint and the measures to double, where present.

    Non-numeric amounts and measures become null.
    """
    casts = {
        "date": "date({})",
        **dict.fromkeys(MEASURES, "nanvl(try_cast({} AS DOUBLE), NULL)"),
    }
    if ("amount", "bigint") not in df.dtypes:
        casts["amount"] = "try_cast(try_cast({} AS DOUBLE) AS BIGINT)"
    return _transform_columns(df, casts)


def prepare_for_views(gold: DataFrame) -> DataFrame:
    """Prepare the gold table for the dashboard: coerce types, fill null amounts with 0 and add calendar columns."""
    require_columns(gold, ["date", "amount"])
    return coerce_types(gold).withColumns(
        {"amount": F.zeroifnull("amount"), **calendar_columns()}
    )


def filter_clean_rows(gold: DataFrame) -> DataFrame:
    """Keep rows valid for modelling: amount >= 0 and no nulls in the date, district or available measure columns."""
    require_columns(gold, ["date", "district", "amount"])
    is_complete = " AND ".join(
        f"{name} IS NOT NULL" for name in ["date", "district", *require_measures(gold)]
    )
    return coerce_types(gold).filter(is_complete).filter(F.col("amount") >= 0)


def get_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """List numeric columns as candidate features for tables whose measures differ from the standard nine."""
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType) and field.name not in excluded
    ]


def _transform_columns(df: DataFrame, templates: Mapping[str, str]) -> DataFrame:
    """Apply SQL templates to columns, preserving column order. `{}` is the placeholder for the column."""
    if not templates:
        return df
    column_templates = (
        (quoted(name), templates.get(name, "{}")) for name in df.columns
    )
    return df.selectExpr(
        *(f"{template.format(name)} AS {name}" for name, template in column_templates)
    )
