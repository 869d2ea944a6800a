"""Dashboard selections: filters on district, town, station, day type and dates.

`All` or null disables a filter, a missing start or end date disables the date range filter, and a filter on
a missing column is ignored. Strings are matched exactly.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.functions.calendar import day_type
from pedalcast.operators.joins import BROADCAST_BYTES, skewed_lookup_join
from pedalcast.operators.ranking import with_row_numbers
from pedalcast.periods import Period
from pedalcast.schemas import SELECTIONS, quoted, require_measures
from pedalcast.session import materialize

ALL_OPTION = "All"
# Drill-down hierarchy from the whole network to one station, mapping level name to column.
LOCATION_LEVELS = {"district": "district", "council": "council", "station": "name_site"}
LOCATION_COLUMNS = tuple(LOCATION_LEVELS.values())
FILTER_COLUMNS = (*LOCATION_COLUMNS, "day_type", "start_date", "end_date")


@dataclass(frozen=True)
class Selection:
    """A set of dashboard filter values and the measure to plot."""

    district: str | None = None
    council: str | None = None
    name_site: str | None = None
    day_type: str | None = None
    start_date: date | None = None
    end_date: date | None = None
    weather_measure: str | None = None

    @property
    def period(self) -> Period | None:
        """The selected date range, or None if either bound is missing."""
        return (
            Period(self.start_date, self.end_date)
            if self.start_date and self.end_date
            else None
        )

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter `df` to this selection, using simple predicates that can be pushed down to the scan."""
        for column in LOCATION_COLUMNS:
            if column in df.columns and getattr(self, column) not in (None, ALL_OPTION):
                df = df.filter(F.col(column) == getattr(self, column))
        if "date" in df.columns and self.day_type not in (None, ALL_OPTION):
            df = df.filter(day_type("date") == self.day_type)
        if "date" in df.columns and self.period:
            df = df.filter(self.period.covers("date"))
        return df

    def with_measure(self, df: DataFrame) -> DataFrame:
        """Add the `weather_variable` to plot and each row's `weather_value`."""
        return with_selected_measure(
            df.withColumn("weather_measure", F.lit(self.weather_measure).cast("string"))
        )

    def as_saved(self, spark: SparkSession) -> DataFrame:
        """Return this selection as a single-row DataFrame with the saved selections schema."""
        values = {"selection_id": 0, **vars(self)}
        columns = (
            F.lit(values[field.name]).cast(field.dataType).alias(field.name)
            for field in SELECTIONS
        )
        return spark.range(1, numPartitions=1).select(*columns)


def apply_selections(
    df: DataFrame,
    selections: DataFrame,
    carry: Sequence[str] = (),
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return one row per saved selection and matching row, adding `selection_id` and the `carry` columns.

    A bitmask encodes each selection's active location filters. Each row is looked up once per distinct mask,
    at most eight times, so this is a hash join whose cost does not depend on the number of selections.
    """
    loc_cols = [col for col in LOCATION_COLUMNS if col in df.columns]
    mask_expr = " + ".join(
        [
            "0",
            *(
                f"IF({col} <> '{ALL_OPTION}', {2**bit}, 0)"
                for bit, col in enumerate(loc_cols)
            ),
        ]
    )
    masks = sorted(
        row[0] for row in selections.selectExpr(mask_expr).distinct().collect()
    )
    filters = _with_lookup_key(selections, loc_cols, F.expr(mask_expr)).selectExpr(
        "lookup_key",
        "selection_id",
        *carry,
        *(
            f"nullif({name}, '{ALL_OPTION}') AS wanted_{name}"
            for name in [*loc_cols, "day_type"]
        ),
        "start_date AS wanted_start",
        "end_date AS wanted_end",
    )
    probes = _with_lookup_key(df, loc_cols, F.explode(F.lit(masks or [0])))
    matched = skewed_lookup_join(
        probes, filters, ["lookup_key"], "inner", broadcast_bytes
    )

    # The hashed join key only finds candidates, so compare the actual values to confirm each match.
    for col in loc_cols:
        matched = matched.filter(f"wanted_{col} IS NULL OR wanted_{col} = {col}")
    if "date" in df.columns:
        matched = matched.filter(
            "wanted_start IS NULL OR wanted_end IS NULL OR date BETWEEN wanted_start AND wanted_end"
        )
        matched = matched.filter(
            F.isnull("wanted_day_type") | (F.col("wanted_day_type") == day_type("date"))
        )
    return matched.selectExpr(*map(quoted, ["selection_id", *carry, *df.columns]))


def selected_measure(df: DataFrame) -> Column:
    """Return `weather_measure` if `df` has that measure, otherwise its first measure, normally `temp_max`."""
    measures = require_measures(df)
    return F.when(
        F.col("weather_measure").isin(measures), F.col("weather_measure")
    ).otherwise(measures[0])


def with_selected_measure(df: DataFrame) -> DataFrame:
    """Add each row's `selected_measure` as `weather_variable`, and its value as `weather_value`."""
    measures = require_measures(df)
    cases = " ".join(f"WHEN '{name}' THEN {name}" for name in measures)
    value = F.expr(f"CASE weather_measure {cases} ELSE {measures[0]} END")
    return df.withColumns(
        {"weather_variable": selected_measure(df), "weather_value": value}
    )


def build_cascading_options(locations: DataFrame, selections: DataFrame) -> DataFrame:
    """Build the numbered filter options per selection and `level`. Each level is filtered only by those above it."""
    locations = materialize(locations.select(*LOCATION_COLUMNS).distinct())
    level_dfs = []
    for depth, (level, column) in enumerate(LOCATION_LEVELS.items()):
        options = (
            locations.select(*LOCATION_COLUMNS[:depth], F.col(column).alias("value"))
            .filter(F.isnotnull("value"))
            .distinct()
        )
        matched = apply_selections(options, selections).select(
            "selection_id", F.lit(level).alias("level"), "value"
        )
        level_dfs.append(matched)
    return with_row_numbers(
        reduce(DataFrame.union, level_dfs).distinct(),
        ["value"],
        by=["selection_id", "level"],
    )


def _with_lookup_key(df: DataFrame, loc_cols: Sequence[str], mask: Column) -> DataFrame:
    """Add a `lookup_key` combining `mask` (one bit per location column) with a hash of the columns it selects."""
    hashes = (
        f"xxhash64({bit}, {col}) AS hash_{bit}" for bit, col in enumerate(loc_cols)
    )
    combined_hash = " ^ ".join(
        [
            "0L",
            *(f"(hash_{bit} * bit_get(shape, {bit}))" for bit in range(len(loc_cols))),
        ]
    )
    key = F.expr(f"shiftleft({combined_hash}, {len(loc_cols)}) | shape")
    return (
        df.selectExpr("*", *hashes)
        .withColumn("shape", mask)
        .withColumn("lookup_key", key)
    )
