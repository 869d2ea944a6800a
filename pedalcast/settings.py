"""Session-wide job settings. Each maps to the Spark config key `spark.pedalcast.<name>`."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, fields, replace

from pyspark.sql import SparkSession

CONFIG_PREFIX = "spark.pedalcast."


def _setting_field(default: str, description: str):
    return field(default=default, metadata={"about": description})


@dataclass(frozen=True)
class Settings:
    """Session-wide settings. File name patterns may contain one `*` wildcard."""

    site_file: str = _setting_field("sites.csv", "name of the site register")
    direction_file: str = _setting_field(
        "richtingen.csv", "name of the list of direction names"
    )
    pixel_files: str = _setting_field(
        "pixel_metadata*", "name of the files with the centres of the weather cells"
    )
    weather_files: str = _setting_field(
        "",
        "name of the grid weather files (default: grid_*.csv, or all in a weather dir)",
    )
    weather_dir: str = _setting_field(
        "", "a folder that holds only grid weather, in place of that in the data folder"
    )
    quoted_counts: str = _setting_field(
        "false", "true if the fields of count files may stand in double quotes"
    )
    findings_dir: str = _setting_field(
        "",
        "folder for the full lists of what jobs leave out (default: by the checkpoints)",
    )

    @classmethod
    def of(cls, spark: SparkSession) -> "Settings":
        return cls(
            *(
                spark.conf.get(CONFIG_PREFIX + setting.name, setting.default)
                for setting in fields(cls)
            )
        )


@contextmanager
def configured(spark: SparkSession, **settings: str) -> Iterator[None]:
    """Temporarily override settings for jobs started inside the `with` block."""
    previous_settings = Settings.of(spark)
    try:
        for name, value in vars(replace(previous_settings, **settings)).items():
            spark.conf.set(CONFIG_PREFIX + name, value)
        yield
    finally:
        for name, value in vars(previous_settings).items():
            spark.conf.set(CONFIG_PREFIX + name, value)
