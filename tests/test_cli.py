"""Tests for the command-line interface."""

import subprocess
import sys
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from cashtally.catalog import discover_jobs
from cashtally.cli import main
from tests.support.compare import collect_sorted_rows
from tests.support.tables import at, request


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize(
    "launch", [["-m", "cashtally"], ["submit.py"]], ids=["module", "script"]
)
def test_entry_point_runs_in_subprocess(launch):
    command = [sys.executable, *launch, "daily_run", "--help"]
    assert b"--run-date" in subprocess.check_output(
        command, cwd=Path(__file__).parents[1]
    )


def test_options_and_profile_are_passed_to_job(spark, source, out_dir, tmp_path):
    profile = tmp_path / "profile.toml"
    profile.write_text('aggregator = "AGG_B"\nplaceholders = ["-"]\n')
    location = source(
        request_log=[request(amount=7, time=at(days=1), agg_id="AGG_B"), request()]
    )
    options = [
        "--report-date",
        "2022-07-16",
        "--profile",
        str(profile),
        "--out",
        out_dir,
    ]
    assert main(["request_log_summary", location, *options]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/request_log_summary"), "amount"
    ) == [(7,)]


def test_reads_catalog_tables_and_writes_output_under_job_name(spark, source, out_dir):
    location = source(request_log=[request()])
    log_df = spark.read.parquet(f"{location}/request_log.parquet")
    log_df.createOrReplaceGlobalTempView("request_log")
    options = ["--amount-limit", "99.99", "--out", out_dir]
    assert main(["card_limit_breaches", "catalog:global_temp", *options]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/card_limit_breaches"), "breach"
    ) == [("amount",)]


def test_report_defaults_to_yesterday_and_overwrites_or_appends_to_catalog_table(
    spark, source
):
    now = datetime.now(UTC).replace(tzinfo=None)
    location = source(
        request_log=[request(time=now - timedelta(days=1)), request(time=now)]
    )
    command = ["request_log_summary", location, "--table", "latest_requests"]
    for options, expected_count in ([], 1), (["--append"], 2), ([], 1):
        assert main([*command, *options]) == 0
        assert spark.table("latest_requests").count() == expected_count


def test_date_range_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["transaction_reconciliation", "anywhere", "--last-date", "yesterday"])
    assert "required: --first-date" in capsys.readouterr().err


def test_missing_statement_is_reported_in_one_line(spark, source, out_dir, capsys):
    assert (
        main(["daily_run", source(), "--run-date", "2022-08-09", "--out", out_dir]) == 1
    )
    assert "no statement for 2022-08-08 came on 2022-08-09" in capsys.readouterr().err


def test_invalid_option_is_rejected_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["card_limit_replay", "anywhere", "--amount-limit", "plenty"])
    assert "invalid amount value" in capsys.readouterr().err


@pytest.mark.parametrize("job", ["daily_run", "stream_request_summary"])
def test_stateful_job_requires_output_directory(job, capsys):
    with pytest.raises(SystemExit):
        main([job, "anywhere"])
    assert "required: --out" in capsys.readouterr().err
