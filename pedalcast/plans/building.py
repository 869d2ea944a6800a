"""Build the daily table and the gold table, which is the source for all views and models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcast.notices import require_non_empty
from pedalcast.operators.gold import (
    attach_pixel_id,
    aggregate_daily_counts,
    enrich_daily_totals,
    make_gold_builder,
    build_gold_rows,
    join_weather,
)
from pedalcast.operators.nearest import assign_nearest_cell
from pedalcast.periods import STUDY_WINDOW, Period
from pedalcast.plans import loading
from pedalcast.session import materialize, run_concurrently
from pedalcast.sources.inputs import Inputs, open_inputs
from pedalcast.sources.outputs import Outputs


def current_gold(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Return gold as a lazy plan over the inputs, so that one-off queries benefit from column pruning."""
    inputs = open_inputs(spark, data_dir)
    return build_gold_rows(
        aggregate_daily_counts(inputs.monthly_counts(window)),
        inputs.directions(),
        assign_nearest_cell(inputs.sites(), inputs.pixels()),
        inputs.grid_weather().filter(window.covers("day")),
    )


def build_gold_for_storage(
    spark: SparkSession, data_dir: str, window: Period = STUDY_WINDOW
) -> DataFrame:
    """Build the `current_gold` rows for jobs that write them, where sizing the dimension tables first pays off."""
    inputs = open_inputs(spark, data_dir)
    weather = inputs.grid_weather().filter(window.covers("day"))
    gold_builder = make_gold_builder(
        inputs.directions(), inputs.sites(), inputs.pixels(), weather
    )
    return gold_builder(aggregate_daily_counts(inputs.monthly_counts(window)))


def build_gold_after_window(
    inputs: Inputs, daily_totals: DataFrame, window: Period
) -> DataFrame:
    """Build gold rows for the daily totals dated after the window."""
    return build_gold_rows(
        daily_totals.filter(F.col("date") > window.end),
        inputs.directions(),
        assign_nearest_cell(inputs.sites(), inputs.pixels()),
        inputs.grid_weather().filter(F.col("day") > window.end),
    )


def resolve_gold_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None, window: Period
) -> Outputs:
    """Return the `Outputs` from which a job reads the stored gold table.

    If `output_dir` is given, it is used as is. Otherwise, gold is built from the inputs into a temporary directory.
    """
    outputs = Outputs(spark, output_dir)
    if output_dir is None:
        outputs.gold.write(build_gold_for_storage(spark, data_dir, window))
    return outputs


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cyclist totals per site, direction and day across all count files, regardless of the study window."""
    return aggregate_daily_counts(open_inputs(spark, data_dir).counts())


def build_daily(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write cyclist totals per site, direction and day from the window's files, with direction and site attributes."""
    inputs = open_inputs(spark, data_dir)
    return write_daily(
        Outputs(spark, output_dir),
        load_window_counts(inputs, window),
        inputs.directions(),
        inputs.sites(),
    )


def build_gold(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Write the daily table, then the gold table, which adds the weather from each site's nearest grid cell."""
    inputs = open_inputs(spark, data_dir)
    outputs = Outputs(spark, output_dir)
    sites = inputs.sites()
    daily = write_daily(
        outputs, load_window_counts(inputs, window), inputs.directions(), sites
    )
    return write_gold(
        outputs,
        daily,
        sites,
        inputs.pixels(),
        loading.filter_weather_to_window(inputs.grid_weather(), window),
    )


def gold_from_text_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
) -> DataFrame:
    """Build and write the combined counts, daily and gold tables using only the raw text files."""
    outputs = Outputs(spark, output_dir)
    counts, directions, sites, pixels, weather = run_concurrently(
        spark,
        [
            lambda: loading.ingest_count_files(
                spark, data_dir, outputs.folder.path, window
            ),
            lambda: loading.read_direction_file(spark, data_dir),
            lambda: materialize(loading.read_site_file(spark, data_dir)),
            lambda: loading.read_pixel_files(spark, data_dir),
            lambda: materialize(
                loading.read_grid_weather_files(spark, data_dir, window)
            ),
        ],
    )
    return write_gold(
        outputs, write_daily(outputs, counts, directions, sites), sites, pixels, weather
    )


def load_window_counts(inputs: Inputs, window: Period) -> DataFrame:
    """Load the counts from the window's monthly files, raising an error if there are none."""
    return require_non_empty(
        inputs.monthly_counts(window), f"no count file of {window} has rows"
    )


def write_daily(
    outputs: Outputs, counts: DataFrame, directions: DataFrame, sites: DataFrame
) -> DataFrame:
    """Overwrite the daily table with the enriched daily totals of `counts`."""
    return outputs.daily.write(
        enrich_daily_totals(aggregate_daily_counts(counts), directions, sites)
    )


def write_gold(
    outputs: Outputs,
    daily: DataFrame,
    sites: DataFrame,
    pixels: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """Overwrite the gold table with `daily` joined to `weather`."""
    return outputs.gold.write(
        join_weather(attach_pixel_id(daily, sites, pixels), weather)
    )
