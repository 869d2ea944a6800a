"""Tests for whole-file reads of site weather CSVs. All readings are synthetic."""

import pytest

from pedalcast.sources import lines
from pedalcast.sources.folders import store
from pedalcast.sources.inputs import open_inputs
from pedalcast.sources.weather_files import parse_site_weather
from tests.support import collect_sorted_rows

FILES = {
    "weather_site_1.csv": "\N{BYTE ORDER MARK}TIME,temperature\r\n2024-05-01T08:00,9.5\r\n\r\n,\r2024-05-01T09:00,NaN",
    "weather_site_[old] {a,b}%_2.csv": "Snow.cm,time,sky\n"
    + '3,2024-06-01 08:00,"grey, low"\n' * 5,
    "weather_site_3.csv": "zenith,time,snow.cm\n1,2024-05-01T09:00,4\n",
    "weather_site_4.csv": "day,unheard_of\n2024-05-01,1\n",
    "weather_site_5.csv": "\ntime\n2024-05-01T09:00\n",
    "weather_site_6.csv": "",
}


@pytest.fixture
def folder(tmp_path) -> str:
    for name, content in FILES.items():
        (tmp_path / name).write_bytes(content.encode())
    return str(tmp_path)


@pytest.mark.parametrize("whole_file_bytes", [0, 100, 10_000])
def test_whole_file_read_matches_line_based_read(
    spark, folder, monkeypatch, caplog, whole_file_bytes
):
    monkeypatch.setattr(lines, "WHOLE_FILE_BYTES", whole_file_bytes)
    actual = open_inputs(spark, folder).site_weather()
    assert "lack one of time (2)" in caplog.text
    expected = parse_site_weather(store(lines.read_lines(spark, folder, "*.csv")))
    assert (
        actual.dtypes == expected.dtypes
        and collect_sorted_rows(actual) == collect_sorted_rows(expected)
        and actual.count() == 9
    )


def test_small_files_are_parsed_without_materialization_or_joins(spark, folder, capsys):
    open_inputs(spark, folder).site_weather().explain()
    plan = capsys.readouterr().out
    assert "binaryFile" in plan and "Join" not in plan and "ExistingRDD" not in plan
