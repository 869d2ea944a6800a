"""Parse text fields into typed values. Malformed input becomes null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# Accepted formats. Spark's casts alone are more lenient: they parse "2024" as a date and "1d" as a number.
INTEGER_PATTERN = r"^-?\d+(\.0)?\z"
NUMBER_PATTERN = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*\z"
DATE_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"^(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d+)?\z"

QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse `text` as `data_type`. Empty strings and NaN become null; integers may end in `.0`."""
    if isinstance(data_type, StringType):
        return F.nullif(text, F.lit(""))
    if isinstance(data_type, IntegralType):
        return F.when(
            text.rlike(INTEGER_PATTERN),
            F.substring_index(text, ".", 1).try_cast(data_type),
        )
    pattern = {
        DoubleType: NUMBER_PATTERN,
        DateType: DATE_PATTERN,
        TimestampNTZType: TIMESTAMP_PATTERN,
    }[type(data_type)]
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def split_quoted(line: Column | str, quoted_empty: str = "") -> Column:
    """Split a CSV line into fields. Fields may be quoted, with embedded quotes escaped by doubling.

    An empty quoted field becomes `quoted_empty`.
    """
    tokens = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf",({QUOTED_FIELD_PATTERN}(?=,|\z)|[^,]*)")
    )

    def unquote(token: Column) -> Column:
        inner = F.substring(token, 2, F.length(token) - 2)
        text = F.when(inner == "", quoted_empty).otherwise(
            F.replace(inner, F.lit('""'), F.lit('"'))
        )
        return F.when(token.rlike(rf"^{QUOTED_FIELD_PATTERN}\z"), text).otherwise(token)

    return F.when(F.contains(line, F.lit('"')), F.transform(tokens, unquote)).otherwise(
        F.split(line, ",")
    )


def prevent_inlining(value: Column) -> Column:
    """Wrap `value` so that the optimizer does not inline and recompute it in every downstream filter."""
    return F.explode(F.array(value))
