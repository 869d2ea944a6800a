"""Tests for failed-file handling, using synthetic counts and deliberately corrupted files."""

from datetime import date
from pathlib import Path

import pytest

from pedalcast.notices import NoInputError
from pedalcast.periods import Period
from pedalcast.plans import loading
from pedalcast.plans.backfill import backfill_failed_months
from pedalcast.settings import configured
from pedalcast.sources.stored import ParquetTable
from tests.support import collect_sorted_rows

FIRST_HALF_2024 = Period(date(2024, 1, 1), date(2024, 6, 30))
INTERVAL_TIMESTAMPS = "2024-01-05 08:00:00,2024-01-05 09:00:00"
LINES_PER_FILE = 300


def write_monthly_file(
    folder: Path, month: int, ending: bytes = b"", readable: bool = True
) -> None:
    """Write a count file with `month` as every amount. If not `readable`, it fails Hadoop's checksum on read."""
    name = f"data-2024-{month:02d}.csv"
    folder.mkdir(exist_ok=True)
    (folder / name).write_bytes(
        f"1,IN,FIETSERS,{INTERVAL_TIMESTAMPS},{month}\n".encode() * LINES_PER_FILE
        + ending
    )
    (folder / f".{name}.crc").unlink(missing_ok=True)
    if not readable:
        (folder / f".{name}.crc").write_bytes(b"crc\0" + (512).to_bytes(4) + b"fake")


@pytest.fixture
def files(tmp_path) -> Path:
    folder = tmp_path / "the files"
    write_monthly_file(folder, 1)
    write_monthly_file(folder, 2, ending=b"1,IN,\xe9\n")
    write_monthly_file(folder, 3, readable=False)
    write_monthly_file(
        folder, 4, ending=f"1,IN,FIETSERS,{INTERVAL_TIMESTAMPS},41,IN\n".encode()
    )
    write_monthly_file(folder, 6)
    return folder


def collect_loaded_months(df, *extra_columns: str) -> list[tuple]:
    row_counts = collect_sorted_rows(df.groupBy("amount", *extra_columns).count())
    assert {row[-1] for row in row_counts} == {LINES_PER_FILE}
    return [row[:-1] for row in row_counts]


def test_loaders_skip_whole_files_that_cannot_be_decoded_or_read(spark, files, caplog):
    assert collect_loaded_months(
        loading.ingest_count_files(spark, str(files), window=FIRST_HALF_2024)
    ) == [(1,), (6,)]
    assert (
        "Could not read data-2024-03.csv: org.apache.hadoop.fs.ChecksumException"
        in caplog.text
    )
    assert "Skipped data-2024-02.csv, which is unreadable" in caplog.text
    assert collect_loaded_months(loading.load_counts(spark, str(files))) == [(1,), (6,)]
    statuses = [
        row[2]
        for row in collect_sorted_rows(
            loading.ingest_manifest(spark, str(files), FIRST_HALF_2024)
        )
    ]
    assert statuses == [
        "loaded",
        "unreadable",
        "unreadable",
        "unreadable",
        "missing",
        "loaded",
    ]


def test_backfill_retries_only_failed_or_missing_months_and_is_idempotent(
    spark, files, outputs
):
    def run_backfill():
        return collect_loaded_months(
            backfill_failed_months(
                spark, str(files), outputs.folder.path, FIRST_HALF_2024
            ),
            "loaded_in_run",
        )

    assert run_backfill() == [(1, 1), (6, 1)]
    _, statuses, causes, _ = zip(*collect_sorted_rows(outputs.history_status.read()))
    assert statuses == ("loaded", "failed", "failed", "failed", "missing", "loaded")
    assert all(
        fragment in cause
        for fragment, cause in zip(
            ["UTF-8", "Checksum", "ran together", "no such file"], causes[1:]
        )
    )

    for month in range(1, 7):
        write_monthly_file(files, month, readable=month not in (1, 6))
    assert run_backfill() == [(1, 1), (2, 2), (3, 2), (4, 2), (5, 2), (6, 1)]
    assert [
        row[1::2] for row in collect_sorted_rows(outputs.history_status.read())
    ] == [("loaded", n) for n in (1, 2, 2, 2, 2, 1)]
    output_paths = set(Path(outputs.folder.path).rglob("*"))
    assert (
        len(run_backfill()) == 6
        and set(Path(outputs.folder.path).rglob("*")) == output_paths
    )


def test_interrupted_backfill_resumes_without_data_loss_or_duplicates(
    spark, files, outputs, monkeypatch
):
    def write_failing_on_june(table, df):
        if table.folder.path.endswith("2024-06"):
            raise InterruptedError
        return original_write(table, df)

    original_write = ParquetTable.write
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ParquetTable, "write", write_failing_on_june)
        backfill_failed_months(spark, str(files), outputs.folder.path, FIRST_HALF_2024)
    assert (
        outputs.history_month("2024-01").exists()
        and not outputs.history_status.exists()
    )
    history = backfill_failed_months(
        spark, str(files), outputs.folder.path, FIRST_HALF_2024
    )
    assert collect_loaded_months(history, "loaded_in_run") == [(1, 1), (6, 1)]


def test_backfill_raises_and_records_failure_when_no_month_is_loaded(
    spark, files, outputs
):
    with pytest.raises(NoInputError):
        backfill_failed_months(
            spark,
            str(files),
            outputs.folder.path,
            Period(date(2024, 2, 1), date(2024, 2, 2)),
        )
    assert collect_sorted_rows(
        outputs.history_status.read(), "source_month", "status", "run"
    ) == [("2024-02", "failed", 1)]


def test_preserves_single_line_and_multiline_quoted_values(spark, tmp_path):
    directions = {1: ' é, "in" ', 2: "two\r\nlines\n", 3: "not\ndecodable"}
    for month, direction in directions.items():
        content = f'7,"{direction.replace('"', '""')}","",{INTERVAL_TIMESTAMPS},5\r\n,,,,,\n'.encode()
        (tmp_path / f"data-2024-0{month}.csv").write_bytes(
            content + b"\xff" * (month == 3)
        )
    with configured(spark, quoted_counts="true"):
        history = backfill_failed_months(spark, str(tmp_path), window=FIRST_HALF_2024)
    assert collect_sorted_rows(
        history, "source_month", "site_id", "direction", "type", "amount"
    ) == [
        ("2024-01", 7, directions[1], None, 5),
        ("2024-01", None, None, None, None),
        ("2024-02", 7, directions[2], None, 5),
        ("2024-02", None, None, None, None),
    ]
