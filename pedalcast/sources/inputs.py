"""Input readers for a data folder containing either Parquet tables or raw CSV files."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pedalcast import schemas
from pedalcast.functions import file_names
from pedalcast.functions.file_names import source_file_in_period, file_matches
from pedalcast.operators.cleaning import nans_to_nulls
from pedalcast.periods import Period
from pedalcast.session import materialize
from pedalcast.settings import Settings
from pedalcast.sources.count_files import parse_readable_files, load_months
from pedalcast.sources.folders import Folder
from pedalcast.sources.lines import read_files, read_lines
from pedalcast.sources.register_files import parse_directions, parse_pixels, parse_sites
from pedalcast.sources.stored import CSV_READ_OPTIONS
from pedalcast.sources.weather_files import parse_grid_weather, parse_site_weather


class Inputs(ABC):
    """Base class for reading the input tables defined in `pedalcast.schemas`. NaN is read as null."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.spark = folder.spark
        self.settings = Settings.of(folder.spark)

    @abstractmethod
    def counts(self, pattern: str | None = None) -> DataFrame:
        """Read interval counts with their `file_name` from all files, or only those matching `pattern`."""

    @abstractmethod
    def monthly_counts(self, window: Period) -> DataFrame:
        """Read interval counts with their `file_name` from the monthly files in `window`."""

    @abstractmethod
    def sites(self) -> DataFrame:
        """Read the site register."""

    @abstractmethod
    def directions(self) -> DataFrame:
        """Read the direction names for each site."""

    @abstractmethod
    def pixels(self) -> DataFrame:
        """Read the centre coordinates of the weather grid cells."""

    @abstractmethod
    def grid_weather(self) -> DataFrame:
        """Read daily weather per grid cell."""

    @abstractmethod
    def site_weather(
        self, pattern: str = file_names.SITE_WEATHER_FILE_PATTERN
    ) -> DataFrame:
        """Read hourly weather with its `file_name` from the per-site files matching `pattern`."""

    @abstractmethod
    def selections(self) -> DataFrame:
        """Read the filter settings saved by dashboard users."""

    @abstractmethod
    def count_lines(self) -> DataFrame:
        """Read the raw lines of the count files."""

    @abstractmethod
    def register_lines(self) -> DataFrame:
        """Read the raw lines of the site, direction and grid cell files."""

    def weather_lines(self) -> DataFrame:
        """Read the raw lines of the grid weather files, from `weather_dir` if it is configured."""
        if self.settings.weather_dir:
            return self._numbered_lines(
                self.settings.weather_files or "*", self.settings.weather_dir
            )
        return self._own_weather_lines()

    @abstractmethod
    def _own_weather_lines(self) -> DataFrame:
        """Read the raw lines of the grid weather files in the data folder."""

    def _numbered_lines(self, pattern: str, folder: str | None = None) -> DataFrame:
        """Read and checkpoint lines to keep line IDs stable: one job detects the headers and the next skips them."""
        return materialize(read_lines(self.spark, folder or self.folder.path, pattern))


class ParquetInputs(Inputs):
    """Reader for a folder with one `<table>.parquet` per input. Explicit schemas avoid schema inference."""

    def counts(self, pattern: str | None = None) -> DataFrame:
        counts_df = self._table("traffic_counts", schemas.COUNTS_WITH_FILE_NAME)
        return counts_df if pattern is None else counts_df.filter(file_matches(pattern))

    def monthly_counts(self, window: Period) -> DataFrame:
        return self.counts().filter(source_file_in_period(window))

    def sites(self) -> DataFrame:
        return self._table("count_sites", schemas.SITES)

    def directions(self) -> DataFrame:
        return self._table("site_directions", schemas.DIRECTIONS)

    def pixels(self) -> DataFrame:
        return self._table("grid_pixels", schemas.PIXELS)

    def grid_weather(self) -> DataFrame:
        return self._table("grid_weather", schemas.GRID_WEATHER)

    def site_weather(
        self, pattern: str = file_names.SITE_WEATHER_FILE_PATTERN
    ) -> DataFrame:
        return self._table("site_weather", schemas.SITE_WEATHER_WITH_FILE_NAME).filter(
            file_matches(pattern)
        )

    def selections(self) -> DataFrame:
        return self._table("saved_selections", schemas.SELECTIONS)

    def count_lines(self) -> DataFrame:
        return self._table("count_lines", schemas.LINES)

    def register_lines(self) -> DataFrame:
        return self._table("register_lines", schemas.LINES)

    def _own_weather_lines(self) -> DataFrame:
        return self._table("weather_lines", schemas.LINES).filter(
            file_matches(self.settings.weather_files or "*")
        )

    def _table(self, name: str, schema: StructType) -> DataFrame:
        return nans_to_nulls(
            self.spark.read.schema(schema).parquet(
                (self.folder / f"{name}.parquet").path
            )
        )


class CsvInputs(Inputs):
    """Reader for a folder of raw CSV files, which are discovered recursively and identified by file name."""

    def counts(self, pattern: str | None = None) -> DataFrame:
        return parse_readable_files(
            read_lines(
                self.spark, self.folder.path, pattern or file_names.COUNT_FILE_PATTERN
            )
        )

    def monthly_counts(self, window: Period) -> DataFrame:
        return load_months(self.count_lines(), window)

    def sites(self) -> DataFrame:
        return parse_sites(self.register_lines()).select(schemas.SITES.names)

    def directions(self) -> DataFrame:
        return parse_directions(self.register_lines()).select(schemas.DIRECTIONS.names)

    def pixels(self) -> DataFrame:
        return parse_pixels(self.register_lines()).select(schemas.PIXELS.names)

    def grid_weather(self) -> DataFrame:
        return parse_grid_weather(self.weather_lines()).select(
            schemas.GRID_WEATHER.names
        )

    def site_weather(
        self, pattern: str = file_names.SITE_WEATHER_FILE_PATTERN
    ) -> DataFrame:
        reader = self.spark.read.options(
            pathGlobFilter=pattern, recursiveFileLookup=True
        )
        return parse_site_weather(read_files(reader, self.folder.path))

    def selections(self) -> DataFrame:
        reader = self.spark.read.schema(schemas.SELECTIONS).options(**CSV_READ_OPTIONS)
        return reader.csv(
            (self.folder / "saved_selections.csv").path,
            header=True,
            enforceSchema=False,
        )

    def count_lines(self) -> DataFrame:
        return read_lines(self.spark, self.folder.path, file_names.COUNT_FILE_PATTERN)

    def register_lines(self) -> DataFrame:
        return self._register_lines

    def _own_weather_lines(self) -> DataFrame:
        return self._numbered_lines(self.settings.weather_files or "grid_*.csv")

    @cached_property
    def _register_lines(self) -> DataFrame:
        patterns = (
            self.settings.site_file,
            self.settings.direction_file,
            self.settings.pixel_files,
        )
        return self._numbered_lines(f"{{{','.join(patterns)}}}")


def open_inputs(spark: SparkSession, data_dir: str) -> Inputs:
    """Return `ParquetInputs` if `data_dir` contains Parquet tables, otherwise `CsvInputs`."""
    folder = Folder(spark, data_dir)
    has_parquet = any(name.endswith(".parquet") for name in folder.names())
    return ParquetInputs(folder) if has_parquet else CsvInputs(folder)
