"""Verify that streaming results match batch results regardless of arrival order or restarts."""

import os
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from mailtally import vocabulary as v
from mailtally.errors import StorageError
from mailtally.jobs.ingest import quarantine_table
from mailtally.plans.definitions import load_definition
from mailtally.plans.registry import JOBS
from mailtally.plans.streams import refreshes
from mailtally.settings import DEFAULTS, Period
from mailtally.storage.table import Table
from mailtally.streaming.consent import consent_table
from mailtally.streaming.runner import is_batch_pending
from tests.accounts import (
    add_file,
    make_event,
    make_page,
    make_profile,
    make_response,
    write_account,
)
from tests.awkward import make_edge_case_tables
from tests.comparing import assert_tables_equal, data_files, rows, run_sql
from tests.faults import stops_after_commits

STREAMED_TABLES = ("email_events", "profile_pages")


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory, start_cases):
    tables = make_edge_case_tables()

    def run(job):
        tmp_dir = tmp_path_factory.mktemp(job)
        first_chunk = {table: tables[table][::3] for table in STREAMED_TABLES}
        data_dir = write_account(tmp_dir / "in", **{**tables, **first_chunk})
        target = str(tmp_dir / "target")

        def append_chunk(chunk_index):
            for table in STREAMED_TABLES:
                # Include duplicates from the first chunk to simulate redelivery.
                add_file(
                    data_dir,
                    table,
                    tables[table][chunk_index::3] + tables[table][:60:3],
                )

        append_chunk(1)
        JOBS[job](spark, data_dir, target=target, files_per_batch=1)
        append_chunk(2)
        fault_targets.add(target)
        restart_count = 0
        while True:
            try:
                return (
                    restart_count,
                    JOBS[job](spark, data_dir, target=target).toArrow(),
                )
            except StreamingQueryException as exc:
                assert "tests.faults.Stopped" in str(exc)
                restart_count += 1

    with stops_after_commits() as fault_targets:
        yield start_cases(test_pieces_and_stops_change_nothing, run)


@pytest.mark.parametrize("job", [name for name in JOBS if "stream" in name])
def test_pieces_and_stops_change_nothing(request, interrupted_runs, awkward_dir, job):
    restart_count, result = interrupted_runs[request.node.nodeid].result()
    assert restart_count > 0
    assert_tables_equal(result, run_sql(load_definition(job), awkward_dir))


def test_report_is_generated_for_day_without_events(spark, account, target):
    data_dir = account(
        email_events=[make_event(v.RECEIVED, "p1", "2024-01-05", message="msg_0")]
    )
    refreshes.report_refresh_stream(spark, data_dir, target=target)
    next_day_settings = replace(DEFAULTS, run_day=date(2024, 4, 30))
    stored_df = refreshes.report_refresh_stream(
        spark, data_dir, next_day_settings, target
    )
    assert rows(stored_df, "date", "delivery_rate") == [
        *[("04-29-2024", 100.0)] * 2,
        *[("04-30-2024", 100.0)] * 2,
    ]


def test_late_event_merges_sessions_across_week_boundary(spark, account, target):
    sunday_event = make_event(
        v.VIEWED_PRODUCT, "p1", "2024-01-14 23:20", attributed_message="first"
    )
    monday_event = make_event(
        v.PLACED_ORDER, "p1", "2024-01-15 00:20", "5.00", attributed_message="last"
    )
    data_dir = account(email_events=[sunday_event, monday_event])
    assert refreshes.stream_site_sessions(spark, data_dir, target).count() == 2

    add_file(
        data_dir,
        "email_events",
        [make_event(v.ACTIVE_ON_SITE, "p1", "2024-01-14 23:50")],
    )
    start = datetime(2024, 1, 14, 23, 20)
    end = datetime(2024, 1, 15, 0, 20)
    assert rows(refreshes.stream_site_sessions(spark, data_dir, target)) == [
        ("p1", start, end, 3, 1, Decimal("5.00"), "first")
    ]


def test_consent_stream_ignores_stale_page_and_quarantines_malformed_page(
    spark, account, target
):
    newer_response = make_response(
        make_page(make_profile("p1", v.UNSUBSCRIBED)), date(2024, 4, 30)
    )
    stale_response = make_response(
        make_page(make_profile("p1", v.SUBSCRIBED, "2024-01-01")), date(2024, 4, 28)
    )
    malformed_response = make_response("<html>")
    data_dir = account(profile_pages=[newer_response, malformed_response])
    refreshes.stream_latest_consent(spark, data_dir, target)
    add_file(data_dir, "profile_pages", [stale_response, malformed_response])

    latest_df = refreshes.stream_latest_consent(spark, data_dir, target)
    assert rows(latest_df) == [("p1", v.UNSUBSCRIBED, None, date(2024, 4, 30))]
    quarantined_df = quarantine_table(consent_table(spark, target)).read()
    assert rows(quarantined_df, "reason", "body") == [("malformed", "<html>")]


def test_consent_upsert_rewrites_only_buckets_with_newer_records(
    spark, account, target
):
    full_page = make_page(*(make_profile(f"p{i}", v.SUBSCRIBED) for i in range(30)))
    data_dir = account(profile_pages=[make_response(full_page)])
    refreshes.stream_latest_consent(spark, data_dir, target)
    files_before = data_files(target)
    newer_response = make_response(make_page(make_profile("p1", v.UNSUBSCRIBED)))
    add_file(
        data_dir,
        "profile_pages",
        [newer_response, make_response(full_page, date(2024, 4, 28))],
    )

    latest_df = refreshes.stream_latest_consent(spark, data_dir, target)
    assert rows(latest_df.groupBy("consent").count()) == [
        (v.SUBSCRIBED, 29),
        (v.UNSUBSCRIBED, 1),
    ]
    assert (
        len(files_before - data_files(target))
        == len(data_files(target) - files_before)
        == 1
    )


def test_ingests_file_with_old_modification_time(spark, account, target):
    data_dir = account(email_events=[make_event(v.OPENED, "p1", "2024-01-05")])
    refreshes.stream_event_ingest(spark, data_dir, target)
    restored_file = add_file(
        data_dir, "email_events", [make_event(v.OPENED, "p2", "2024-01-05")]
    )
    os.utime(restored_file, (1e9, 1e9))
    assert rows(
        refreshes.stream_event_ingest(spark, data_dir, target), "stored_rows"
    ) == [(2,)]


def test_rejects_state_built_for_different_period(spark, empty_dir, target):
    refreshes.stream_attributed_revenue(spark, empty_dir, target=target)
    longer_period_settings = replace(
        DEFAULTS, period=Period(date(2023, 1, 1), date(2025, 1, 1))
    )
    with pytest.raises(StorageError, match="was built for"):
        refreshes.stream_attributed_revenue(
            spark, empty_dir, longer_period_settings, target
        )


def test_rejects_table_ahead_of_checkpoint(spark, target):
    table = Table(spark, target, "id bigint")
    table.replace(spark.range(1), batch_id=4)
    assert is_batch_pending(table, 5) and not is_batch_pending(table, 4)
    with pytest.raises(StorageError, match="ahead"):
        is_batch_pending(table, 0)
