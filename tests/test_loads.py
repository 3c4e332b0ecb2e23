"""Tests for table loads: idempotency, failure recovery and incremental processing."""

from dataclasses import replace
from datetime import date
from decimal import Decimal
from inspect import signature
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from mailtally import vocabulary as v
from mailtally.errors import StorageError
from mailtally.jobs.event_loads import (
    event_log_table,
    read_logged_events,
    rejected_events_table,
)
from mailtally.jobs.monthly_aggregate import monthly_aggregate_table
from mailtally.jobs.profile_tables import profile_table
from mailtally.plans.audience import people
from mailtally.plans.definitions import load_definition, has_definition
from mailtally.plans.events import loads
from mailtally.plans.registry import JOBS
from mailtally.settings import DEFAULTS, Period
from tests.accounts import (
    add_file,
    catalog,
    make_event,
    make_page,
    make_profile,
    make_response,
    utc,
)
from tests.awkward import make_edge_case_tables
from tests.comparing import (
    assert_tables_equal,
    data_files,
    physical_plan,
    rows,
    run_sql,
)
from tests.faults import Stopped, stop_before_commit, stops_after_commits

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def test_event_log_deduplicates_and_quarantines_invalid_events(spark, account, target):
    valid_event = make_event(v.OPENED, "p1", "2024-01-05 10:00")
    invalid_events = [
        make_event(v.OPENED, "p1", None),
        make_event("M99", "p1", "2024-01-05"),
    ]
    data_dir = account(email_events=[valid_event, *invalid_events] * 2)
    loads.event_log_load(spark, data_dir, target)
    late_event = make_event(
        v.CLICKED, "p1", "2024-01-05 11:00", recorded_at=utc("2024-03-01")
    )
    add_file(data_dir, "email_events", [late_event, valid_event])

    stored_df = loads.event_log_load(
        spark, data_dir, target, recorded_since=date(2024, 1, 5)
    )
    assert rows(stored_df, "metric_name", "message") == [
        (v.CLICKED, ""),
        (v.OPENED, ""),
    ]
    rejected_df = rejected_events_table(event_log_table(spark, target)).read()
    assert rows(rejected_df, "reason") == [("no_event_time",), ("unlisted_metric",)]


@pytest.fixture(scope="module")
def from_log(spark, awkward_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("log"))
    loads.event_log_load(spark, awkward_dir, path)
    return replace(DEFAULTS, event_log=path)


def reads_events_using_settings(job):
    takes_settings = "settings" in signature(job).parameters
    return takes_settings and not job.__module__.endswith(
        ("ingest", "landed.nightly", "refreshes")
    )


@pytest.fixture(scope="module")
def from_log_and_raw(spark, awkward_dir, from_log, start_cases):
    def run(job):
        log_result = JOBS[job](spark, awkward_dir, from_log).toArrow()
        if has_definition(job):
            return log_result, run_sql(load_definition(job), awkward_dir)
        return log_result, JOBS[job](spark, awkward_dir).toArrow()

    return start_cases(test_reading_the_cleaned_log_changes_no_result, run)


@pytest.mark.parametrize(
    "job", [n for n, job in JOBS.items() if reads_events_using_settings(job)]
)
def test_reading_the_cleaned_log_changes_no_result(request, from_log_and_raw, job):
    assert_tables_equal(*from_log_and_raw[request.node.nodeid].result())


def test_event_is_counted_once_across_catalog_changes(spark, account, target):
    events = [make_event("M99", "p1", "2024-01-05")]
    for metric_catalog, expected_count in (
        (catalog(), 0),
        (catalog(("M99", "New")), 1),
        (catalog(), 1),
    ):
        data_dir = account(email_events=events, metric_catalog=metric_catalog)
        assert loads.event_log_load(spark, data_dir, target).count() == expected_count
        assert read_logged_events(event_log_table(spark, target)).count() == 1


def test_event_log_read_prunes_partitions_and_skips_deduplication(
    spark, awkward_dir, from_log
):
    plan = physical_plan(JOBS["flow_orders_monthly"](spark, awkward_dir, from_log))
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert plan.count("hashpartitioning") == 1


def test_missing_event_log_raises_storage_error(spark, awkward_dir, target):
    with pytest.raises(StorageError, match="no stored table"):
        JOBS["event_counters"](spark, awkward_dir, replace(DEFAULTS, event_log=target))


def test_late_load_updates_only_affected_months(spark, account, target):
    data_dir = account(
        email_events=[
            make_event(v.PLACED_ORDER, "p1", "2024-01-10", "1.00"),
            make_event(v.PLACED_ORDER, "p1", "2024-02-10", "2.00"),
            make_event(
                v.PLACED_ORDER,
                "p1",
                "2024-01-20",
                "4.00",
                recorded_at=utc("2024-03-02"),
            ),
        ]
    )

    def list_february_files():
        return monthly_aggregate_table(spark, target).read([FEBRUARY]).inputFiles()

    loads.monthly_aggregate_late_merge(
        spark, data_dir, target=target, loads=[JANUARY, FEBRUARY]
    )
    files_before = list_february_files()
    late_and_replayed_loads = [MARCH, JANUARY, date(2024, 9, 1)]
    stored_df = loads.monthly_aggregate_late_merge(
        spark, data_dir, DEFAULTS, target, late_and_replayed_loads
    )
    assert rows(stored_df) == [
        ("M09", "", JANUARY, 2, 1, Decimal("5.00"), MARCH),
        ("M09", "", FEBRUARY, 1, 1, Decimal("2.00"), FEBRUARY),
    ]
    assert list_february_files() == files_before

    shorter_period_settings = replace(DEFAULTS, period=Period(JANUARY, FEBRUARY))
    with pytest.raises(StorageError, match="was built for"):
        loads.monthly_aggregate_late_merge(
            spark, data_dir, shorter_period_settings, target
        )


def test_single_event_load_adds_one_profile_and_rewrites_one_partition(
    spark, account, target
):
    opens = [make_event(v.OPENED, f"p{n}", f"2024-0{n % 2 + 1}-10") for n in range(200)]
    data_dir = account(email_events=opens)
    loads.monthly_aggregate_late_merge(spark, data_dir, target=target)
    files_before = data_files(target)
    late_event = make_event(
        v.OPENED, "newcomer", "2024-01-11", recorded_at=utc("2024-03-02")
    )
    add_file(data_dir, "email_events", [late_event])

    stored_df = loads.monthly_aggregate_late_merge(spark, data_dir, target=target)
    assert rows(stored_df, "month", "unique_count") == [(JANUARY, 101), (FEBRUARY, 100)]
    files_after = data_files(target)
    assert {file.parent for file in files_before - files_after} == {
        Path(target, "month=2024-01-01")
    }
    # One row each for the dictionary, the bitmaps and the aggregate.
    assert (
        sum(pq.read_metadata(file).num_rows for file in files_after - files_before) == 3
    )


def test_consent_history_updates_incrementally(spark, account, target):
    states = {1: v.SUBSCRIBED, 2: v.SUBSCRIBED, 3: v.UNSUBSCRIBED, 4: None}
    run_dates = {day: date(2024, 5, day) for day in states}
    pages = [
        make_response(make_page(make_profile("p1", state)), run_dates[day])
        for day, state in states.items()
    ]
    data_dir = account(profile_pages=pages)

    people.consent_history(spark, data_dir, target, [run_dates[1], run_dates[2]])
    history_df = people.consent_history(
        spark, data_dir, target, [run_dates[1], run_dates[4]]
    )
    assert rows(history_df) == [
        ("p1", run_dates[1], run_dates[4], v.SUBSCRIBED),
        ("p1", run_dates[4], None, None),
    ]
    assert rows(people.consent_history(spark, data_dir, target, [run_dates[3]])) == [
        ("p1", run_dates[1], run_dates[3], v.SUBSCRIBED),
        ("p1", run_dates[3], run_dates[4], v.UNSUBSCRIBED),
        ("p1", run_dates[4], None, None),
    ]


def test_refetched_page_adds_unsubscribe_to_already_processed_run(
    spark, account, target
):
    sunday = date(2024, 4, 28)
    monday = date(2024, 4, 29)
    full_page = make_page(
        make_profile("p1", v.SUBSCRIBED), make_profile("p2", v.SUBSCRIBED)
    )
    responses = [
        make_response(full_page, sunday),
        make_response(make_page(make_profile("p2", v.SUBSCRIBED)), monday),
    ]
    data_dir = account(profile_pages=[*responses, make_response(None, monday)])
    people.consent_history(spark, data_dir, target)
    add_file(
        data_dir,
        "profile_pages",
        [make_response(make_page(make_profile("p1", v.UNSUBSCRIBED)), monday)],
    )

    audience_df = people.audience_on_day(spark, data_dir, target=target)
    assert rows(audience_df) == [
        ("p1", monday, v.UNSUBSCRIBED),
        ("p2", sunday, v.SUBSCRIBED),
    ]
    files_before = data_files(target)
    people.consent_history(spark, data_dir, target)
    assert data_files(target) == files_before


@pytest.mark.parametrize(
    ("job", "table", "earlier_rows_stay", "tables_written"),
    [
        ("consent_history", "profile_pages", False, 2),
        ("monthly_aggregate_late_merge", "email_events", True, 3),
    ],
)
def test_interrupted_incremental_load_matches_full_load(
    spark, account, awkward_dir, target, job, table, earlier_rows_stay, tables_written
):
    all_rows = make_edge_case_tables()[table]
    JOBS[job](spark, account(**{table: all_rows[::2]}), target=target)
    second_batch_dir = account(
        **{table: all_rows if earlier_rows_stay else all_rows[1::2]}
    )
    with stops_after_commits() as fault_targets:
        fault_targets.add(target)
        for _ in range(tables_written):
            with pytest.raises(Stopped):
                JOBS[job](spark, second_batch_dir, target=target)
    assert_tables_equal(
        JOBS[job](spark, second_batch_dir, target=target),
        run_sql(load_definition(job), awkward_dir),
    )


def test_profile_merge_is_atomic_and_idempotent(spark, account, target):
    page = make_page(make_profile("p1", v.UNSUBSCRIBED), make_profile("p2", None))
    data_dir = account(
        profile_snapshot=[
            {"profile_id": "p1", "consent": v.SUBSCRIBED, "email": "a@x.test"}
        ],
        profile_pages=[make_response(page, date(2024, 4, 30))],
    )
    expected = [("p1", "a@x.test", v.UNSUBSCRIBED), ("p2", None, None)]
    first_run_df = people.profile_snapshot_merge(spark, data_dir, target=target)
    assert rows(first_run_df, "profile_id", "action") == [
        ("p1", "updated"),
        ("p2", "inserted"),
    ]
    with stop_before_commit():
        people.profile_snapshot_merge(spark, data_dir, target=target)
    assert (
        rows(profile_table(spark, target).read(), "profile_id", "email", "consent")
        == expected
    )
    rerun_df = people.profile_snapshot_merge(spark, data_dir, target=target)
    assert rows(rerun_df, "profile_id", "email", "consent") == expected


def test_suppression_list_overwrites_previous_output(spark, account, target):
    for profile_id in ("p1", "p2"):
        data_dir = account(email_events=[make_event(v.MARKED_SPAM, profile_id, None)])
        stored_df = people.suppression_list(spark, data_dir, target)
        for actual in (stored_df, spark.read.parquet(target), pq.read_table(target)):
            assert rows(actual) == [(profile_id, None, False, False, True)]
