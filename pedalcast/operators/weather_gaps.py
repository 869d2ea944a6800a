"""Impute missing weather in the gold table from the nearest cell with a value on the same day."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.geo import is_projectable, projected
from pedalcast.operators.donors import find_nearest_donors
from pedalcast.operators.joins import broadcast_if_small, look_up
from pedalcast.periods import Period
from pedalcast.schemas import quoted, require_measures
from pedalcast.sources.folders import store

LOCATION_DATE_KEY = ["longitude", "latitude", "date"]


def impute_weather(
    gold: DataFrame, pixels: DataFrame, weather: DataFrame, period: Period
) -> DataFrame:
    """Impute null measures for gold rows in `period` with an assigned cell, if any cell has a value on that date.

    Each measure uses the daily mean of its own donor: the cell with a value that is nearest to the site, with ties
    broken by lowest id. Adds `filled_measures`, the number imputed, and `max_distance_m`, the distance to the
    furthest donor used. The search runs once per location, date and measure, however many rows share them.
    """
    bits = {name: 2**i for i, name in enumerate(require_measures(gold))}
    is_imputable = (
        period.covers("date")
        & F.isnotnull("pixel_id")
        & is_projectable("longitude", "latitude")
    )
    missing_mask = F.when(is_imputable, _build_bitmask(bits, F.isnull)).otherwise(0)
    gaps = (
        gold.filter(missing_mask != 0)
        .groupBy(LOCATION_DATE_KEY)
        .agg(F.bit_or(missing_mask).alias("lacking"))
    )
    recipients = (
        gaps.withColumn("wanted", F.explode(F.lit(list(bits.values()))))
        .filter("lacking & wanted != 0")
        .select(*LOCATION_DATE_KEY, "wanted", *projected("longitude", "latitude"))
    )

    days = weather.filter(period.covers("day")).groupBy(
        F.col("pixel_id").alias("donor"), F.col("day").alias("date")
    )
    daily_means = store(days.agg(*(F.avg(name).alias(name) for name in bits)))
    centre_cols = "pixel_lon_center", "pixel_lat_center"
    cells = pixels.filter(is_projectable(*centre_cols)).select(
        F.col("pixel_id").alias("donor"), *projected(*centre_cols)
    )
    availability = daily_means.select(
        "donor", "date", _build_bitmask(bits, F.isnotnull).alias("offered")
    )
    donors = availability.join(broadcast_if_small(cells), "donor")

    def build_fill_struct(name: str) -> Column:
        value, sq_dist = (
            F.max(F.when(F.col("wanted") == bits[name], F.col(column)))
            for column in (name, "squared")
        )
        return F.struct(value.alias("value"), F.sqrt(sq_dist).alias("distance")).alias(
            name
        )

    matched = find_nearest_donors(recipients, donors, ["date"]).join(
        daily_means, ["donor", "date"]
    )
    fills = matched.groupBy(LOCATION_DATE_KEY).agg(
        F.struct(*map(build_fill_struct, bits)).alias("donated")
    )
    fill_cols = {
        name: F.when(is_imputable & F.isnull(name), F.col("donated")[name])
        for name in bits
    }
    distances = F.array_compact(
        F.array(*(fill["distance"] for fill in fill_cols.values()))
    )
    # Join only the rows that need imputation to avoid shuffling the rest.
    joined = look_up(gold.filter(missing_mask != 0), fills, LOCATION_DATE_KEY)
    return joined.unionByName(
        gold.filter(missing_mask == 0), allowMissingColumns=True
    ).select(
        *(
            (
                F.coalesce(name, fill_cols[name]["value"]).alias(name)
                if name in fill_cols
                else quoted(name)
            )
            for name in gold.columns
        ),
        F.size(distances).alias("filled_measures"),
        F.array_max(distances).alias("max_distance_m"),
    )


def _build_bitmask(
    bits: Mapping[str, int], predicate: Callable[[str], Column]
) -> Column:
    return sum(F.when(predicate(name), bit).otherwise(0) for name, bit in bits.items())
