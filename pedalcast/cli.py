"""Command-line interface: `python -m pedalcast JOB ...`, with one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

import pedalcast
from pedalcast.operators.selection import Selection
from pedalcast.periods import Period
from pedalcast.plans import (
    backfill,
    building,
    dashboard,
    delivery,
    exploring,
    loading,
    mining,
    network,
    quality,
    refresh,
    regression,
    stages,
    studies,
    updates,
)
from pedalcast.session import session_builder
from pedalcast.settings import Settings, configured
from pedalcast.streaming import jobs as streams
from pedalcast.streaming.feeds import Feed

JOBS = (
    refresh.full_refresh,
    exploring.panel_stored,
    exploring.explore_stored,
    stages.compare_stored,
    stages.analyze_stored,
    stages.snapshot_stored,
    stages.rank_stored,
    stages.cluster_summary_stored,
    stages.anomaly_counts_stored,
    stages.top_anomalies_stored,
    loading.load_counts,
    loading.enrich_counts,
    loading.load_site_weather,
    loading.load_all_site_weather,
    loading.ingest_manifest,
    loading.ingest_count_files,
    loading.quarantine_count_lines,
    loading.read_site_file,
    loading.read_direction_file,
    loading.read_pixel_files,
    loading.read_grid_weather_files,
    loading.export_full_history,
    backfill.backfill_failed_months,
    building.daily_history,
    building.build_daily,
    building.build_gold,
    building.gold_from_text_files,
    network.traffic_kpis,
    network.station_totals,
    network.top_directions,
    network.preview_gold,
    network.calendar_features,
    network.daily_traffic,
    network.monthly_totals,
    network.weekday_totals,
    network.day_type_average,
    network.daily_weather,
    network.weather_impact,
    network.weather_correlation,
    network.rain_bin_summary,
    network.lowess_trend,
    network.approx_row_trend,
    dashboard.filter_gold,
    dashboard.filter_options,
    dashboard.selection_kpis,
    dashboard.selection_station_totals,
    dashboard.selection_weather_trend,
    dashboard.dashboard_rollup,
    dashboard.dashboard_snapshot,
    studies.district_weather_correlation,
    studies.district_rain_effect,
    studies.district_lowess_trend,
    studies.site_year_over_year,
    studies.approx_active_stations,
    studies.hourly_profile,
    studies.hourly_counts_with_weather,
    quality.nearest_pixel,
    quality.join_key_audit,
    quality.late_row_report,
    quality.reconcile_stage_totals,
    quality.weather_coverage,
    quality.counter_outages,
    quality.fill_counter_gaps,
    quality.fill_weather_gaps,
    quality.annualize_short_counts,
    quality.site_vs_grid_weather,
    regression.clean_model_rows,
    regression.district_eligibility,
    regression.design_matrix,
    regression.linear_regression,
    regression.ridge_regression,
    regression.poisson_regression,
    regression.random_forest,
    regression.gradient_boosting,
    regression.baseline_metrics,
    regression.ridge_weather_effects,
    regression.weather_adjusted_growth,
    regression.score_new_days,
    regression.model_comparison,
    regression.model_leaderboard,
    regression.clipped_r2_comparison,
    regression.backtest_monthly_retraining,
    regression.publish_boosted_models,
    regression.score_boosted_stored,
    regression.forest_out_of_bag_audit,
    mining.descriptive_statistics,
    mining.approx_profile_quartiles,
    mining.standard_scale,
    mining.kmeans_clusters,
    mining.cluster_profiles,
    mining.pca_projection,
    mining.pca_explained_variance,
    mining.isolation_anomalies,
    mining.anomalous_days,
    mining.build_analyzed,
    mining.analyze_discovered_features,
    mining.filter_analyzed,
    mining.cluster_summary,
    mining.anomaly_counts,
    mining.top_anomalies,
    mining.pca_scatter_sample,
    updates.merge_monthly_counts,
    updates.upsert_count_corrections,
    updates.upsert_site_register,
    updates.refresh_gold_weather,
    delivery.apply_delivery_to_gold,
    streams.stream_ingest_counts,
    streams.stream_daily_counts,
    streams.stream_gold,
    streams.stream_district_traffic,
    streams.stream_hourly_weather,
    streams.stream_anomaly_flags,
    streams.stream_weather_deliveries,
    streams.stream_site_weather,
)


def _period(text: str) -> Period:
    return Period(*map(date.fromisoformat, text.split(":")))


def _selection(text: str) -> Selection:
    filters = json.loads(text)
    dates = {
        name: date.fromisoformat(filters[name])
        for name in ("start_date", "end_date")
        if name in filters
    }
    return Selection(**{**filters, **dates})


OPTIONS = {
    "data_dir": {
        "help": "folder with the inputs, as Parquet tables or as delivered CSV files"
    },
    "output_dir": {
        "help": "folder of the stored tables; without it they are built for this run only"
    },
    "delivery_dir": {
        "help": "folder with the newly delivered files (default: the data folder)"
    },
    "window": {
        "type": _period,
        "metavar": "START:END",
        "help": "dates to study (default: %(default)s)",
    },
    "year": {"type": int, "help": "read only the files named after this year"},
    "site_id": {"type": int, "help": "the site whose file to read"},
    "panel": {"choices": list(exploring.PANELS)},
    "selection": {
        "type": _selection,
        "metavar": "JSON",
        "help": 'filters, such as {"day_type": "Weekend"}',
    },
    "districts": {"nargs": "*", "help": "districts to keep (default: all)"},
    "exclude": {
        "nargs": "*",
        "help": "columns that are not features (default: %(default)s)",
    },
    "counts": {
        "type": Feed,
        "help": "where counts arrive: a folder of Parquet files or a .csv pattern",
    },
    "lines": {
        "type": Feed,
        "help": "where text lines arrive: a folder of Parquet files or a .csv pattern",
    },
    "site_weather": {
        "type": Feed,
        "help": "where weather arrives: a folder of Parquet files or a .csv pattern",
    },
    "every": {
        "help": "keep running and look for input at this interval, such as '1 minute'"
    },
    "grain": {
        "choices": ["month", "day"],
        "help": "the partitions that a batch rewrites; fixed by the first run",
    },
}


def build_parser(
    jobs: Sequence[Callable] = JOBS,
    options: Mapping[str, dict] = OPTIONS,
    package: ModuleType = pedalcast,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=package.__name__, description=package.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in jobs:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{name.replace('_', '-')}", **kwargs, **options[name]
            )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result to this new folder as Parquet",
        )
        for setting in fields(Settings) if package is pedalcast else ():
            subparser.add_argument(
                f"--{setting.name.replace('_', '-')}", help=setting.metadata["about"]
            )
    return parser


def run_job(args: argparse.Namespace) -> DataFrame:
    """Run the job selected by the parsed arguments, then save its result or show its first rows."""
    options = dict(vars(args))
    job = options.pop("job")
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pedalcast").setLevel(logging.INFO)

    spark = session_builder(f"pedalcast {job.__name__}").getOrCreate()
    settings = {
        setting.name: value
        for setting in fields(Settings)
        if (value := options.pop(setting.name, None))
    }
    if options.get("output_dir") and not Settings.of(spark).findings_dir:
        settings.setdefault("findings_dir", f"{options['output_dir']}/findings")
    with configured(spark, **settings):
        result = job(spark, **options)
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(truncate=40)
    return result


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Returns 1 if a stage of a full refresh failed."""
    args = build_parser().parse_args(argv)
    result = run_job(args)
    return int(
        args.job is refresh.full_refresh
        and not result.filter("status = 'failed'").isEmpty()
    )
