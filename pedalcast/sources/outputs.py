"""The tables that jobs write to an output folder."""

from pyspark.sql import SparkSession

from pedalcast.sources.folders import Folder
from pedalcast.sources.stored import CsvTable, DatePartitionedTable, ParquetTable


class Outputs:
    """The tables in an output folder. Defaults to a scratch folder that lasts for the lifetime of the application."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = folder = (
            Folder.scratch(spark) if path is None else Folder(spark, path)
        )

        self.combined_counts = ParquetTable(folder / "combined_counts")
        self.combined_counts_csv = CsvTable(folder / "combined_counts_csv")
        self.daily = ParquetTable(folder / "daily")
        self.gold = DatePartitionedTable(folder / "gold", dated_by="date")
        self.repaired_gold = DatePartitionedTable(
            folder / "repaired_gold", dated_by="date"
        )

        self.history_status = ParquetTable(folder / "history_status")
        self.history_counts = CsvTable(folder / "history_counts", gzipped=True)
        self.history_export = CsvTable(folder / "history_export", gzipped=True)
        self.quarantine = ParquetTable(folder / "quarantine")

        self.model_metrics = CsvTable(folder / "model_metrics")
        self.ridge_models = ParquetTable(folder / "ridge_models")
        self.boosted_models = ParquetTable(folder / "boosted_models")
        self.boosted_metrics = CsvTable(folder / "boosted_metrics")
        self.out_of_bag_rows = ParquetTable(folder / "out_of_bag_rows")
        self.out_of_bag_metrics = CsvTable(folder / "out_of_bag_metrics")
        self.profile = CsvTable(folder / "profile")
        self.analyzed = DatePartitionedTable(folder / "analyzed", dated_by="date")
        self.discovered_profile = CsvTable(folder / "discovered_profile")
        self.discovered_analyzed = ParquetTable(folder / "discovered_analyzed")
        self.analysis_model = ParquetTable(folder / "analysis_model")

        self.dashboard_panels = ParquetTable(folder / "dashboard_panels")
        self.dashboard_stations = ParquetTable(folder / "dashboard_stations")
        self.dashboard_scatter = ParquetTable(folder / "dashboard_scatter")
        self.dashboard_rollup = ParquetTable(folder / "dashboard_rollup")

        self.counts = DatePartitionedTable(folder / "counts", dated_by="start_ts")
        self.site_register = ParquetTable(folder / "site_register")
        self.direction_register = ParquetTable(folder / "direction_register")
        self.pixel_register = ParquetTable(folder / "pixel_register")
        self.grid_weather = DatePartitionedTable(
            folder / "grid_weather", dated_by="day"
        )
        self.merged_daily = DatePartitionedTable(
            folder / "merged_daily", dated_by="date"
        )
        self.merged_files = ParquetTable(folder / "merged_files")

    def history_month(self, month: str) -> ParquetTable:
        """Return the table that stores the count file for `month` (YYYY-MM)."""
        return ParquetTable(self.folder / "history" / month)
