from __future__ import annotations

import pytest

from gridloom.catalog import COMMANDS
from gridloom.cli import main
from tests.builders import march_date, make_source_state, write_tables
from tests.compare import collect_sorted_rows


def test_list_prints_every_job_with_summary(capsys):
    main(["list"])
    summaries = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(summaries) == list(COMMANDS)
    assert all(summary.endswith(".") for summary in summaries.values())


def test_describe_prints_job_output_description(capsys):
    main(["describe", "daily_peaks"])
    assert "One row per source and day" in capsys.readouterr().out


def test_run_passes_options_to_job(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", ingest_state=[make_source_state(1, "3/1/2024")]
    )
    main(
        [
            "run",
            "plan_pending_days",
            "--data-dir",
            data_dir,
            "--run-date",
            "2024-03-04",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "report_date"
    ) == [(march_date(2),), (march_date(3),)]


def test_run_rejects_unsupported_option(capsys):
    with pytest.raises(SystemExit):
        main(["run", "daily_peaks", "--data-dir", "data", "--landing-dir", "landing"])
    assert "daily_peaks takes no --landing-dir" in capsys.readouterr().err
