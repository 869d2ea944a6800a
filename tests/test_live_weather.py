"""Tests for streaming weather files with differing headers. All readings are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pedalcast.plans.loading import load_all_site_weather
from pedalcast.schemas import LINES
from pedalcast.streaming import jobs, live_weather, live_weather_sql
from pedalcast.streaming.feeds import Feed
from pedalcast.streaming.widening import SchemaEvolvingTable
from tests.odd_tables import WEATHER_FILES
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_line_rows,
    collect_sorted_rows,
)

SITE_FILES = {
    "weather_site_1.csv": "time,temperature,precipitation,wind_speed\n2024-05-01T08:00,9.5,0,2\n,1,NaN,\n",
    "weather_site_2.csv": "Snow.cm,TIME,temperature,sky\r\n3,2024-06-01 08:00,-1,4\r\n3,2024-06-01 08:00,-1,4\r\n",
    "weather_site_3.csv": 'sky,time,stored_month\n"grey, low",2024-05-01T09:00,x\n',
    "weather_site_4.csv": "time,only_named\n",
}


@pytest.mark.parametrize("runs", [[[2], [0, 1, 0]], [[1, 2], [0]]])
def test_upsert_keeps_last_source_line_regardless_of_arrival_order(
    spark, odd_tables, tmp_path, outputs, caplog, runs
):
    input_dir = tmp_path / "arrivals"
    file_names = list(WEATHER_FILES)
    input_dir.mkdir()
    for run in runs:
        for file_index in run:
            lines = create_arrow_table(
                (
                    row
                    for row in make_line_rows(WEATHER_FILES)
                    if row[1] == file_names[file_index]
                ),
                LINES,
            )
            pq.write_table(
                lines, input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
            )
        weather_df = jobs.stream_weather_deliveries(
            spark, Feed(str(input_dir), files_per_batch=1), outputs.folder.path
        )
    assert_same_rows(
        weather_df.drop("other"), odd_tables.query(live_weather_sql.LATEST_GRID_WEATHER)
    )
    assert (
        weather_df.columns[-1] == "other"
        and "units.csv" in caplog.text
        and "bad cell or day (2)" in caplog.text
    )


def test_new_column_evolves_schema_without_rewriting_other_partitions(
    spark, tmp_path, outputs
):
    def ingest_file(name: str, content: str):
        (tmp_path / name).write_text(content)
        return jobs.stream_weather_deliveries(
            spark, Feed(f"{tmp_path}/grid_*.csv"), outputs.folder.path
        )

    before_df = ingest_file(
        "grid_b.csv",
        "pixel_id;day;temp_max\n1;2025-01-01;5\n1;2025-02-01;6\n1;2025-02-01;7\n",
    )
    after_df = ingest_file(
        "grid_a.csv",
        "DAY;PIXEL_ID;uv;sky\n2025-02-01;1;9;old\n2025-02-02;1;2.5;clear\n",
    )
    assert after_df.dtypes[len(before_df.columns) :] == [
        ("sky", "string"),
        ("uv", "double"),
    ]
    assert collect_sorted_rows(after_df, "day", "temp_max", "uv", "sky") == [
        (date(2025, 1, 1), 5, None, None),
        (date(2025, 2, 1), 7, None, None),
        (date(2025, 2, 2), None, 2.5, "clear"),
    ]
    assert len(set(before_df.inputFiles()) & set(after_df.inputFiles())) == 1


def test_streamed_site_weather_matches_batch_load_after_restart(
    spark, tmp_path, outputs, monkeypatch
):
    def write_then_fail(*args):
        original_write(*args)
        raise InterruptedError

    input_dir, (first_file, *remaining_files) = tmp_path / "arrivals", SITE_FILES
    input_dir.mkdir()
    (input_dir / first_file).write_text(SITE_FILES[first_file])
    source = Feed(f"{input_dir}/*.csv", files_per_batch=1)
    live_table = SchemaEvolvingTable(
        live_weather.site_weather(source.of_files(spark)),
        outputs.folder / "live_site_weather",
    )
    original_write = live_table.rows.replace_partitions
    monkeypatch.setattr(live_table.rows, "replace_partitions", write_then_fail)
    with pytest.raises(StreamingQueryException):
        live_table.run()
    for name in remaining_files:
        (input_dir / name).write_text(SITE_FILES[name])
    streamed_df = jobs.stream_site_weather(spark, source, outputs.folder.path)
    batch_df = load_all_site_weather(spark, str(input_dir))
    assert (
        streamed_df.dtypes == batch_df.dtypes
        and collect_sorted_rows(streamed_df) == collect_sorted_rows(batch_df)
        and streamed_df.count() == 5
    )


def test_hourly_stream_parses_each_site_file_with_its_own_header(spark, tmp_path):
    for name, content in SITE_FILES.items():
        (tmp_path / name).write_text(content, encoding="utf-8-sig")
    hours = {
        1: datetime(2024, 5, 1, 8),
        2: datetime(2024, 6, 1, 8),
        3: datetime(2024, 5, 1, 9),
    }
    lines = (
        f"{site},IN,FIETSERS,{hour},{hour.replace(minute=15)},4\n"
        for site, hour in hours.items()
    )
    (tmp_path / "data-2024-06.csv").write_text("".join(lines))
    joined_df = jobs.stream_hourly_weather(
        spark, Feed(f"{tmp_path}/data-*.csv"), Feed(f"{tmp_path}/weather_site_*.csv")
    )
    measures = {1: (9.5, 0, 2), 2: (-1, None, None), 3: (None, None, None)}
    assert collect_sorted_rows(joined_df) == [
        (site, hour, 4, *measures[site]) for site, hour in hours.items()
    ]
