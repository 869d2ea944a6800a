from datetime import date

import pytest

from pedalcast import cli
from pedalcast.operators.selection import Selection
from tests.support import collect_sorted_rows


def test_every_job_has_help(capsys):
    for args in [[], *([job.__name__] for job in cli.JOBS)]:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([*args, "--help"])
        assert exc_info.value.code == 0
    assert "--data-dir" in capsys.readouterr().out


def test_parses_selection_from_json():
    filters = '{"council": "Ashby", "start_date": "2024-05-01"}'
    args = [
        "panel_stored",
        "--output-dir",
        "out",
        "--panel",
        "preview",
        "--selection",
        filters,
    ]
    assert cli.build_parser().parse_args(args).selection == Selection(
        council="Ashby", start_date=date(2024, 5, 1)
    )


def test_saves_result_for_given_window(spark, odd_tables, tmp_path):
    output_path = str(tmp_path / "months")
    args = [
        "--data-dir",
        odd_tables.folder,
        "--window",
        "2025-03-01:2025-04-30",
        "--save",
        output_path,
    ]
    assert cli.main(["monthly_totals", *args]) == 0
    assert collect_sorted_rows(spark.read.parquet(output_path), "month") == [(3,), (4,)]


def test_stages_run_individually_on_stored_tables(spark, odd_tables, outputs, capsys):
    output_args = ["--output-dir", outputs.folder.path]
    cli.main(["build_gold", "--data-dir", odd_tables.folder, *output_args])
    cli.main(["compare_stored", *output_args])
    cli.main(["analyze_stored", *output_args])
    capsys.readouterr()
    cli.main(["rank_stored", *output_args, "--districts", "North"])
    stdout = capsys.readouterr().out
    assert stdout.count("North") == 5 and "Zero" not in stdout
    assert outputs.analyzed.exists()
