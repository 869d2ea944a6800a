"""Tests for the append-only site weather stream. All readings are synthetic."""

from pedalcast.streaming import jobs, widening
from pedalcast.streaming.feeds import Feed
from tests.support import collect_sorted_rows


def test_appends_preserve_existing_files_until_month_needs_compaction(
    spark, tmp_path, outputs, monkeypatch
):
    def ingest_site_file(site_id: int):
        (tmp_path / f"weather_site_{site_id}.csv").write_text(
            f"time,temperature\n2024-05-01T08:00,{site_id}\n"
        )
        return jobs.stream_site_weather(
            spark, Feed(f"{tmp_path}/*.csv"), outputs.folder.path
        )

    monkeypatch.setattr(widening, "MAX_PIECES", 2, raising=False)
    first, second, third = map(ingest_site_file, (1, 2, 3))
    assert (
        set(first.inputFiles()) < set(second.inputFiles())
        and len(third.inputFiles()) == 1
    )
    assert collect_sorted_rows(second, "temperature") == [
        (1,),
        (2,),
    ] and collect_sorted_rows(third, "temperature") == [(1,), (2,), (3,)]


def test_batch_without_site_files_appends_no_rows(spark, tmp_path):
    (tmp_path / "other.csv").write_text("time\n2024-05-01T08:00\n")
    assert jobs.stream_site_weather(spark, Feed(f"{tmp_path}/*.csv")).isEmpty()
