"""Tests for ingesting raw files from a directory. The deliberately corrupted lines are synthetic test data."""

from datetime import date, datetime
from pathlib import Path

import pytest

from pedalcast import cli
from pedalcast.notices import NoInputError
from pedalcast.periods import Period
from pedalcast.plans import building, building_sql, dashboard, loading, loading_sql
from pedalcast.settings import configured
from pedalcast.sources.count_files import validate_count_lines
from pedalcast.sources.lines import read_lines
from pedalcast.sources.register_files import parse_directions
from pedalcast.streaming import jobs
from pedalcast.streaming.feeds import Feed
from tests import odd_tables as odd
from tests.support import assert_same_rows, lines, collect_sorted_rows

OUT_OF_RANGE_WINDOW = Period(date(2001, 1, 1), date(2001, 3, 31))


def write_files(folder: Path, files: dict[str, list[str]], ending: str = "\n") -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes("".join(line + ending for line in content).encode())
    return str(folder)


@pytest.fixture(scope="module")
def delivery(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("delivery")
    write_files(folder / "counts", odd.COUNT_FILES, ending="\r\n")
    return write_files(folder, {**odd.REGISTER_FILES, **odd.WEATHER_FILES})


@pytest.mark.parametrize(
    "job, sql",
    [
        (loading.ingest_manifest, loading_sql.MANIFEST),
        (building.gold_from_text_files, building_sql.GOLD_FROM_RAW),
        (building.build_gold, building_sql.GOLD_FROM_RAW),
        (building.current_gold, building_sql.GOLD_FROM_RAW),
    ],
    ids=["manifest", "from_text", "stored", "current"],
)
def test_file_input_matches_raw_line_table_input(spark, delivery, odd_tables, job, sql):
    assert_same_rows(job(spark, delivery), odd_tables.query(sql))


def test_logs_all_skipped_input(spark, odd_tables, outputs, caplog):
    building.gold_from_text_files(spark, odd_tables.folder, outputs.folder.path)
    for message in (
        "data-2024-01.csv, which is missing",
        "data-2024-07.csv, which is unreadable",
        "too many fields (1): file_name='sites.csv'",
        "too many fields (1): file_name='richtingen.csv'",
        "pixel_metadata_2.csv",
        "units.csv",
        "bad day (1)",
    ):
        assert message in caplog.text
    assert (
        outputs.combined_counts_csv.exists()
        and outputs.daily.exists()
        and outputs.gold.exists()
    )


@pytest.mark.parametrize(
    "job",
    [
        loading.ingest_count_files,
        loading.read_grid_weather_files,
        building.build_daily,
        building.build_gold,
    ],
)
def test_window_without_input_raises(spark, odd_tables, job):
    with pytest.raises(NoInputError):
        job(spark, odd_tables.folder, window=OUT_OF_RANGE_WINDOW)


def test_build_gold_writes_daily_table_before_failing_on_missing_weather(
    spark, odd_tables, outputs
):
    with pytest.raises(NoInputError, match="weather"):
        building.build_gold(
            spark,
            odd_tables.folder,
            outputs.folder.path,
            Period(date(2025, 2, 11), date(2025, 2, 11)),
        )
    assert outputs.daily.exists() and not outputs.gold.exists()


def test_load_counts_filters_year_by_file_name(spark, tmp_path):
    late_record = '1,"IN,OUT",FIETSERS,2023-12-31 23:45:00.0,2024-01-01 00:00:00,3.0'
    files = {
        "data-2024-01.csv": [late_record, "x,,,soon", '2,"",,""'],
        "data-2025-01.csv": [late_record],
        "data.txt": ["1"],
    }
    folder = write_files(tmp_path, files, ending="\r\n")
    with configured(spark, quoted_counts="true"):
        assert collect_sorted_rows(loading.load_counts(spark, folder, 2024)) == [
            (
                1,
                "IN,OUT",
                "FIETSERS",
                datetime(2023, 12, 31, 23, 45),
                datetime(2024, 1, 1),
                3,
            ),
            (2, "", *[None] * 4),
            (None,) * 6,
        ]
        assert loading.load_counts(spark, folder).count() == 4
    with pytest.raises(NoInputError):
        loading.load_counts(spark, folder, 2023)


def test_site_weather_is_parsed_using_each_header_and_file_name(
    spark, tmp_path, caplog
):
    with pytest.raises(NoInputError):
        loading.load_all_site_weather(spark, str(tmp_path))
    files = {
        "weather_site_12.csv": [
            "time,temperature,wind_speed",
            "2024-03-31T02:00,4.5,NaN",
        ],
        "weather_site_old_012.csv": ["Wind_Speed,time", "3,2024-03-31 03:00:00"],
        "weather_site_12_copy.csv": ["time,temperature", "2024-03-31T02:00,99"],
    }
    folder = write_files(tmp_path, files)
    primary_file_row = (datetime(2024, 3, 31, 2), 4.5, None, None)
    assert collect_sorted_rows(loading.load_site_weather(spark, folder, 12)) == [
        primary_file_row
    ]
    old_file_row = (datetime(2024, 3, 31, 3), None, None, 3)
    assert collect_sorted_rows(loading.load_all_site_weather(spark, folder)) == [
        (12, *primary_file_row),
        (12, *old_file_row),
    ]
    assert "weather_site_12_copy.csv" in caplog.text
    with pytest.raises(NoInputError):
        loading.load_site_weather(spark, folder, 13)


def test_site_weather_merges_schemas_across_files(spark, tmp_path):
    files = {
        "weather_site_1.csv": [
            "time,Snow.cm,sky,file_name",
            '2024-01-01T00:00,1.5,"low, grey",a',
            ",,,",
        ],
        "weather_site_2.csv": [
            "sky,temperature,snow.cm,time",
            "7,3,NaN,2024-01-02 00:00:00",
        ],
    }
    weather_df = loading.load_all_site_weather(
        spark, write_files(tmp_path, files)
    ).drop("precipitation", "wind_speed")
    assert weather_df.dtypes[3:] == [
        ("own_file_name", "string"),
        ("sky", "string"),
        ("snow.cm", "double"),
    ]
    assert collect_sorted_rows(weather_df) == [
        (1, datetime(2024, 1, 1), None, "a", "low, grey", 1.5),
        (1, *[None] * 5),
        (2, datetime(2024, 1, 2), 3.0, None, "7", None),
    ]


def test_pixel_file_pattern_and_weather_dir_are_configurable(
    spark, odd_tables, tmp_path
):
    register_files = {
        name.replace("pixel_metadata", "cells"): content
        for name, content in odd.REGISTER_FILES.items()
    }
    data_dir = write_files(tmp_path / "data", {**odd.COUNT_FILES, **register_files})
    weather_dir = write_files(
        tmp_path / "meteo",
        {f"x{name}.txt": content for name, content in odd.WEATHER_FILES.items()},
    )
    args = [
        "--pixel-files",
        "cells_*",
        "--weather-dir",
        weather_dir,
        "--output-dir",
        str(tmp_path / "out"),
    ]
    cli.main(
        ["build_gold", "--data-dir", data_dir, *args, "--save", str(tmp_path / "gold")]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "gold")),
        odd_tables.query(building_sql.GOLD_FROM_RAW),
    )
    assert any((tmp_path / "out" / "findings").iterdir())


def test_streaming_line_ids_increase_across_file_splits(spark, tmp_path):
    content = [
        f"{site_id},IN,FIETSERS,2024-01-01 08:00:00,2024-01-01 08:15:00,1"
        for site_id in range(40_000)
    ]
    folder = write_files(
        tmp_path, {"data-2024-01.csv": content, "data-2024-02.csv": content[:5]}
    )
    intervals = (
        jobs.stream_ingest_counts(spark, Feed(f"{folder}/data-*.csv"))
        .toArrow()
        .to_pandas()
    )
    assert len(intervals) == intervals.line_id.nunique() == 40_005
    assert (
        intervals.sort_values("line_id")
        .groupby("file_name")
        .site_id.is_monotonic_increasing.all()
    )


def test_reads_saved_selections_from_csv(spark, tmp_path):
    header = "selection_id,district,council,name_site,day_type,start_date,end_date,weather_measure"
    files = {**odd.COUNT_FILES, **odd.REGISTER_FILES, **odd.WEATHER_FILES}
    folder = write_files(
        tmp_path,
        {
            **files,
            "saved_selections.csv": [header, "1,All,,Mill,,2024-06-01,2024-06-30,"],
        },
    )
    assert collect_sorted_rows(dashboard.selection_kpis(spark, folder)) == [
        (1, 14, 1, 1, None, None)
    ]


def test_preserves_line_order_across_file_splits(spark, tmp_path):
    folder = write_files(
        tmp_path, {"long.csv": [str(number) for number in range(400_000)]}
    )
    lines_df = read_lines(spark, folder, "*.csv")
    assert lines_df.rdd.getNumPartitions() > 1
    ordered_values = (
        lines_df.orderBy("line_id").selectExpr("int(raw_line)").toArrow().column(0)
    )
    assert ordered_values.to_pylist() == list(range(400_000))


def test_invalid_count_lines_report_first_rejection_reason(spark):
    start = "2024-01-01 08:00:00"
    end = "2024-01-01 08:15:00.25"
    expected_reasons = {
        f"1,IN,FIETSERS,{start},{end},3,": "field_count",
        f" 1,,FIETSERS,{start},{end},3": "bad_site",
        f"99999999999999999999,IN,FIETSERS,{start},{end},3": "bad_site",
        f"1,IN,,never,{end},3": "missing_label",
        f"1,IN,FIETSERS,2024-01-01,{end},3": "bad_start",
        f"1,IN,FIETSERS,2024-01-01 08:00:60,{end},3": "bad_start",
        f"1,IN,FIETSERS,{end},{start},err": "bad_end",
        f"1,IN,FIETSERS,{start},{end},3.00": "bad_amount",
        f"1,IN,FIETSERS,{start},{end},nan": "bad_amount",
        f"-1.0, , ,{start},{end},-0": None,
    }
    validated_df = validate_count_lines(
        lines(spark, {"data-2024-01.csv": [*expected_reasons, ""]})
    )
    assert (
        dict(collect_sorted_rows(validated_df, "raw_line", "reason"))
        == expected_reasons
    )


def test_parses_quoted_fields_of_any_length(spark):
    long_name = 'x, "y" ' * 20_000
    content = [
        '1,"","a ""b"", c"',
        '2,I"N,"open',
        '3,IN,"' + long_name.replace('"', '""') + '"',
    ]
    parsed_df = parse_directions(lines(spark, {"richtingen.csv": content})).drop(
        "line_id"
    )
    assert collect_sorted_rows(parsed_df) == [
        (1, None, 'a "b", c'),
        (2, 'I"N', '"open'),
        (3, "IN", long_name),
    ]
