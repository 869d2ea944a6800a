"""Build the gold table from interval counts: daily totals enriched with site attributes and weather.

Counts are aggregated before any join, so the only shuffle of the large table carries partial sums and
high-volume sites do not cause skew. All enrichment joins are left joins: null keys never match, and
duplicate keys multiply rows. A lookup table is broadcast only if it is below Spark's threshold or has
been measured to fit. For shuffle joins, Spark splits skewed partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcast.functions.calendar import to_wall_clock_date
from pedalcast.operators.joins import can_broadcast, look_up, skewed_lookup_join
from pedalcast.operators.nearest import assign_nearest_cell
from pedalcast.schemas import DAILY_KEY, MEASURES, quoted
from pedalcast.session import materialize

# The value of `type` that marks cyclists.
CYCLIST_TYPE = "FIETSERS"
DIRECTION_KEY = ("site_id", "direction")


def total(column: Column | str = "amount") -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def sum_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Group by `key` and sum every other column with `total`."""
    return df.groupBy(*key).agg(
        *(total(name).alias(name) for name in df.columns if name not in key)
    )


def filter_cyclists(counts: DataFrame) -> DataFrame:
    return counts.filter(F.col("type") == CYCLIST_TYPE)


def filter_cyclists_with_date(counts: DataFrame) -> DataFrame:
    """Keep cyclist rows with a non-null site, direction and start time, and add the start `date`."""
    valid_counts = filter_cyclists(counts).filter(
        "site_id IS NOT NULL AND direction IS NOT NULL AND start_ts IS NOT NULL"
    )
    return valid_counts.withColumn("date", to_wall_clock_date("start_ts"))


def aggregate_daily_counts(counts: DataFrame) -> DataFrame:
    """Sum cyclist counts by site, direction and day."""
    return (
        filter_cyclists_with_date(counts)
        .groupBy(*DAILY_KEY)
        .agg(total().alias("amount"))
    )


def enrich_daily_totals(
    totals: DataFrame, directions: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add the direction name and site attributes to daily totals.

    Both joins use only the site as the join key, so they share one shuffle when neither lookup table can be broadcast.
    Matching the direction with `between` keeps it out of the key; Spark evaluates it on each site's few rows.
    """
    renamed_directions = directions.withColumnsRenamed(
        {name: f"named_{name}" for name in DIRECTION_KEY}
    )
    direction = F.col("named_direction")
    join_condition = (F.col("site_id") == F.col("named_site_id")) & F.col(
        "direction"
    ).between(direction, direction)
    return look_up(
        totals.join(renamed_directions, join_condition, "left").drop(
            "named_site_id", "named_direction"
        ),
        sites,
        ["site_id"],
    )


def enrich_interval_counts(
    counts: DataFrame, directions: DataFrame, sites: DataFrame
) -> DataFrame:
    """Add the direction name and site attributes to interval counts, which may be heavily skewed by site."""
    return skewed_lookup_join(
        skewed_lookup_join(counts, directions, DIRECTION_KEY), sites, ["site_id"]
    )


def join_weather(df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the weather measures for each row's grid cell and date. Missing weather is not imputed.

    The join key is a hash of cell and month; the exact cell and date are matched as in `enrich_daily_totals`.
    One key sorts faster than two, and each site's days stay together, which improves downstream compression.
    """
    weather_lookup = weather.selectExpr(
        "pixel_id AS weather_cell", "day AS weather_day", *MEASURES
    )
    left_cols = ("pixel_id", "date")
    right_cols = ("weather_cell", "weather_day")
    left_hash, right_hash = (
        F.xxhash64(F.col(cell).cast("long"), F.trunc(day, "month"))
        for cell, day in (left_cols, right_cols)
    )
    same_cell, same_day = (
        F.col(left).between(F.col(right), F.col(right))
        for left, right in zip(left_cols, right_cols)
    )
    keyed_df = df.withColumn("cell_month", left_hash)
    weather_lookup = weather_lookup.withColumn("weather_month", right_hash)
    join_condition = (
        (F.col("cell_month") == F.col("weather_month")) & same_day & same_cell
    )
    return keyed_df.join(weather_lookup, join_condition, "left").drop(
        "cell_month", "weather_month", *right_cols
    )


def attach_pixel_id(daily: DataFrame, sites: DataFrame, pixels: DataFrame) -> DataFrame:
    """Add `pixel_id` to rows with coordinates from `sites`. The nearest-cell search runs per site, not per row."""
    location_key = ["site_id", "longitude", "latitude"]
    site_cells = assign_nearest_cell(sites.select(location_key).distinct(), pixels)
    return look_up(
        daily,
        (
            F.broadcast(site_cells)
            if can_broadcast(sites.select(location_key))
            else site_cells
        ),
        location_key,
    )


def build_gold_rows(
    totals: DataFrame,
    directions: DataFrame,
    located_sites: DataFrame,
    weather: DataFrame,
    broadcast: bool = False,
) -> DataFrame:
    """Build gold rows from daily totals and sites already processed by `assign_nearest_cell`.

    Set `broadcast` only if the lookup tables are known to fit. This shuffles just the unenriched totals and the
    weather for referenced cells, and adds the lookup columns last, at the cost of reading the sites three times.
    """
    if not broadcast:
        return join_weather(
            enrich_daily_totals(totals, directions, located_sites), weather
        )
    site_cells = located_sites.select("site_id", "pixel_id").distinct()
    filtered_weather = weather.join(
        F.broadcast(site_cells.select("pixel_id")), "pixel_id", "left_semi"
    )
    with_weather = join_weather(
        look_up(totals, F.broadcast(site_cells), ["site_id"]), filtered_weather
    )
    sites = F.broadcast(located_sites.withColumnRenamed("pixel_id", "site_cell"))
    # If a site is listed at multiple locations, pair each record only with the weather for its own cell.
    enriched = enrich_daily_totals(with_weather, F.broadcast(directions), sites).filter(
        "site_cell <=> pixel_id"
    )
    return enriched.select(
        *map(quoted, enrich_daily_totals(totals, directions, located_sites).columns),
        *MEASURES,
    )


def make_gold_builder(
    directions: DataFrame, sites: DataFrame, pixels: DataFrame, weather: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Return a function applying `build_gold_rows` to totals. Cell assignment and size checks run only once."""
    located_sites = materialize(assign_nearest_cell(sites, pixels))
    use_broadcast = can_broadcast(located_sites) and can_broadcast(directions)
    return lambda totals: build_gold_rows(
        totals, directions, located_sites, weather, use_broadcast
    )
