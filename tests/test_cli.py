"""Tests for the command-line interface."""

import json

import pytest

from mailtally import cli
from mailtally import vocabulary as v
from mailtally.jobs.report_table import report_table
from mailtally.plans.registry import JOBS
from mailtally.storage import scratch
from mailtally.storage.files import Location
from tests.accounts import make_event
from tests.comparing import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    monkeypatch.setattr(scratch, "_RUN", "run-of-its-own")


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for job in JOBS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([job, "--help"])
        assert job in capsys.readouterr().out


def test_daily_report_load_reads_settings_from_options(spark, account, target):
    data_dir = account(
        email_events=[
            make_event(v.RECEIVED, "p1", "2025-06-01", message="launch"),
            make_event(v.RECEIVED, "p2", "2025-06-01", message="launch"),
            make_event(v.OPENED, "p1", "2025-06-02", message="launch"),
        ],
        profile_snapshot=[
            {
                "profile_id": "p1",
                "consent": v.SUBSCRIBED,
                "consent_timestamp": "2025-06-02T21:00:00Z",
            }
        ],
        segment_catalog=[{"segment_id": "S7", "name": "Readers", "profile_count": 5}],
        segment_members=[{"segment_id": "S7", "profile_id": "p1"}],
    )
    options = (
        "--run-day 2025-06-03 --start 2025-06-01 --end 2025-07-01 --zone Europe/Paris "
        "--focus-message launch --segment-name Readers"
    )
    path_args = ["--data-dir", data_dir, "--target", target]
    assert cli.main(["daily_report_load", *path_args, *options.split()]) == 0
    report_df = report_table(spark, target).read()
    assert (
        rows(report_df, "date", "open_rate", "new_subscribers")
        == [("06-03-2025", 50.0, 4)] * 2
    )


def test_rejected_run_exits_with_error_status(spark, empty_dir, target):
    path_args = ["--data-dir", empty_dir, "--target", target]
    assert cli.main(["daily_report_load", *path_args, "--strict"]) == 1
    assert not report_table(spark, target).exists()


def test_output_option_writes_result_as_parquet(spark, account, target):
    data_dir = account(email_events=[make_event(v.OPENED, "p1", "2024-01-31 20:00")])
    path_args = ["--data-dir", data_dir, "--output", target]
    assert (
        cli.main(["metric_aggregate_local_calendar", *path_args, "--grains", "month"])
        == 0
    )
    assert [str(day) for (day,) in rows(spark.read.parquet(target), "bucket")] == [
        "2024-02-01"
    ]


def test_completed_job_cleans_up_scratch_tables(spark, account, target):
    data_dir = account(email_events=[make_event(v.OPENED, "p1", "2024-01-31")])
    assert (
        cli.main(["metric_timeline", "--data-dir", data_dir, "--output", target]) == 0
    )
    assert spark.read.parquet(target).count() == 1
    assert "run-of-its-own" not in Location(spark, scratch.scratch_root(spark)).names()


def test_series_jobs_accept_custom_requests(spark, account, target):
    data_dir = account(
        email_events=[
            make_event(
                v.BOUNCED, None, "2024-01-31", flow="f", message="m", bounce_type="Hard"
            ),
            make_event(v.BOUNCED, "p1", "2024-02-01", flow="f", bounce_type="Soft"),
            make_event(v.PLACED_ORDER, "p1", "2024-02-01", "-2.50"),
        ]
    )
    group_by = ["flow", "message", "bounce_type"]
    requests = [
        dict(
            name="hard",
            metric=v.BOUNCED,
            measurement="unique",
            by=group_by,
            where="message != ''",
        ),
        dict(name="money", metric=v.PLACED_ORDER, measurement="sum_value"),
    ]
    options = (
        f"--data-dir {data_dir} --output {target} --start 2024-01-01 --end 2024-03-01"
    )
    request_args = ["--requests", *map(json.dumps, requests)]
    assert cli.main(["report_request_series", *options.split(), *request_args]) == 0
    assert rows(spark.read.parquet(target)) == [
        ("hard", "M06", "f", "m", "Hard", "unique", (0, 0), 0),
        ("money", "M09", "", "", "", "sum_value", (0, -2.5), -2.5),
    ]
    job_kwargs = {"by": [], "measurements": ["count"], "where": "flow = 'f'"}
    assert rows(JOBS["metric_series"](spark, data_dir, **job_kwargs)) == [
        ("M06", (0, 1, 1, 0, 0), 2)
    ]
