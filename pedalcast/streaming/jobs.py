"""Streaming job entry points. Each reads a file source and incrementally updates a table in `output_dir`.

`every` is the trigger interval. Without it, a job processes the available files and returns the table; the next
run resumes from the checkpoint. With an interval such as "1 minute", the job keeps running.
"""

from pyspark.sql import DataFrame, SparkSession

from pedalcast.models.analysis import AnalysisModel
from pedalcast.periods import STUDY_WINDOW, Period
from pedalcast.plans.mining import analyze_current_gold
from pedalcast.session import limit_listing_tasks
from pedalcast.sources.inputs import open_inputs
from pedalcast.sources.outputs import Outputs
from pedalcast.sources.stored import PartitionGranularity
from pedalcast.streaming import live_tables, live_weather
from pedalcast.streaming.feeds import Feed
from pedalcast.streaming.ingest import CountIngest
from pedalcast.streaming.running_totals import IncrementalAggregator
from pedalcast.streaming.widening import SchemaEvolvingTable


def stream_ingest_counts(
    spark: SparkSession,
    lines: Feed,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Parse and validate incoming count lines into an interval table and a quarantine table."""
    return CountIngest(
        lines.of_lines(spark), Outputs(spark, output_dir).folder / "live_ingest"
    ).run(every)


def stream_daily_counts(
    spark: SparkSession,
    counts: Feed,
    output_dir: str | None = None,
    every: str | None = None,
    grain: PartitionGranularity | None = None,
) -> DataFrame:
    """Incrementally update the daily cyclist totals per site and direction."""
    table = live_tables.build_daily_counts(counts.of_counts(spark))
    return IncrementalAggregator(
        table, Outputs(spark, output_dir).folder / "live_daily_counts", every, grain
    ).run()


def stream_gold(
    spark: SparkSession,
    counts: Feed,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
    every: str | None = None,
    grain: PartitionGranularity | None = None,
) -> DataFrame:
    """Incrementally update the gold table from incoming counts and the reference and weather data in `data_dir`."""
    table = live_tables.gold(
        counts.of_counts(spark), open_inputs(spark, data_dir), window
    )
    return IncrementalAggregator(
        table, Outputs(spark, output_dir).folder / "live_gold", every, grain
    ).run()


def stream_district_traffic(
    spark: SparkSession,
    counts: Feed,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    grain: PartitionGranularity | None = None,
) -> DataFrame:
    """Incrementally update cyclist totals and active station counts per district and day."""
    table = live_tables.build_district_traffic(
        counts.of_counts(spark), open_inputs(spark, data_dir).sites()
    )
    return IncrementalAggregator(
        table, Outputs(spark, output_dir).folder / "live_district_traffic", every, grain
    ).run()


def stream_hourly_weather(
    spark: SparkSession,
    counts: Feed,
    site_weather: Feed,
    output_dir: str | None = None,
    every: str | None = None,
    grain: PartitionGranularity | None = None,
) -> DataFrame:
    """Incrementally combine each site's hourly cyclist totals with its weather, regardless of arrival order."""
    table = live_tables.build_hourly_weather(
        counts.of_counts(spark), site_weather.of_site_weather(spark)
    )
    return IncrementalAggregator(
        table, Outputs(spark, output_dir).folder / "live_hourly_weather", every, grain
    ).run()


def stream_anomaly_flags(
    spark: SparkSession,
    counts: Feed,
    data_dir: str,
    output_dir: str | None = None,
    window: Period = STUDY_WINDOW,
    every: str | None = None,
    grain: PartitionGranularity | None = None,
) -> DataFrame:
    """Flag anomalies on days after `window` as their counts arrive, using models that are fitted once and persisted."""
    outputs = Outputs(spark, output_dir)
    if not outputs.analysis_model.exists():
        outputs.analysis_model.write(
            analyze_current_gold(spark, data_dir, window).model().to_table(spark)
        )
    model = AnalysisModel.from_table(outputs.analysis_model.read())
    table = live_tables.build_anomaly_flags(
        counts.of_counts(spark), open_inputs(spark, data_dir), model, window
    )
    return IncrementalAggregator(
        table, outputs.folder / "live_anomaly_flags", every, grain
    ).run()


def stream_weather_deliveries(
    spark: SparkSession,
    lines: Feed,
    output_dir: str | None = None,
    every: str | None = None,
    grain: PartitionGranularity | None = None,
) -> DataFrame:
    """Upsert weather by grid cell and day as files arrive, applying revisions and adding any new columns."""
    weather_stream = live_weather.grid_weather(lines.of_files(spark), lines.line_order)
    return SchemaEvolvingTable(
        weather_stream,
        Outputs(spark, output_dir).folder / "live_grid_weather",
        every,
        grain,
    ).run()


def stream_site_weather(
    spark: SparkSession,
    lines: Feed,
    output_dir: str | None = None,
    every: str | None = None,
    grain: PartitionGranularity | None = None,
) -> DataFrame:
    """Append site weather files as they arrive, evolving the schema to include the columns of every file."""
    limit_listing_tasks(spark)
    weather_stream = live_weather.site_weather(lines.of_small_files(spark))
    return SchemaEvolvingTable(
        weather_stream,
        Outputs(spark, output_dir).folder / "live_site_weather",
        every,
        grain,
    ).run()
