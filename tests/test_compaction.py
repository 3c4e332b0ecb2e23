"""Tests that compaction rewrites only partitions that exceed the write-count threshold."""

from datetime import date
from pathlib import Path

import pytest

from mailtally import vocabulary as v
from mailtally.jobs.compaction import compact, get_partition_file_stats
from mailtally.jobs.event_loads import event_log_table
from mailtally.plans.events.loads import event_log_load
from mailtally.sources.account import Account
from mailtally.storage.table import Table
from mailtally.streaming.event_log import arrival_log_table, ingest_events
from tests.accounts import add_file, make_event, utc
from tests.comparing import data_files, rows
from tests.faults import stop_after_renames


@pytest.fixture
def opened(spark, target):
    return lambda **layout: Table(
        spark, target, "id bigint, part int", "part", **layout
    )


@pytest.fixture
def crowded(spark, opened):
    """Return a table fragmented into small files.

    Each partition has four files from one write. Partition 1 and the null partition
    each have two more from later writes.
    """
    table = opened(rebalance=False)
    table.append(
        spark.range(0, 24, 1, 4).selectExpr("id", "nullif(id % 3, 2) part"), batch=7
    )
    for start in (24, 26):
        table.append(
            spark.range(start, start + 2, 1, 1).selectExpr(
                "id", "nullif(id % 2, 0) part"
            )
        )
    return opened()


def test_compacts_only_partitions_above_write_threshold(crowded, target):
    rows_before = rows(crowded.read())
    files_before = data_files(target)
    assert rows(get_partition_file_stats(crowded)) == [
        (0, 4, 1),
        (1, 6, 3),
        (None, 6, 3),
    ]
    assert compact(crowded, most_writes=3) == []
    assert set(compact(crowded, most_writes=2)) == {1, None}
    assert rows(get_partition_file_stats(crowded)) == [
        (0, 4, 1),
        (1, 1, 1),
        (None, 1, 1),
    ]
    assert {file.parent for file in files_before & data_files(target)} == {
        Path(target, "part=0")
    }
    assert (rows(crowded.read()), crowded.notes) == (rows_before, {"batch": 7})
    assert compact(crowded, most_writes=1) == []


def test_crash_during_partition_swap_loses_no_rows(crowded, opened):
    rows_before = rows(crowded.read())
    with stop_after_renames(2):
        compact(crowded, most_writes=2)
    assert compact(opened(), most_writes=2) == []
    assert rows(opened().read()) == rows_before


def test_skips_missing_table_and_requires_positive_threshold(opened):
    assert compact(opened()) == []
    with pytest.raises(ValueError, match="at least one write"):
        compact(opened(), most_writes=0)


def test_event_log_load_compacts_late_event_files(spark, account, target):
    data_dir = account(
        email_events=[make_event(v.OPENED, "p1", f"2024-01-1{n}") for n in (0, 1)]
    )
    event_log_load(spark, data_dir, target, most_writes=1)
    late_event = make_event(v.OPENED, "p2", "2024-01-10", recorded_at=utc("2024-02-01"))
    add_file(data_dir, "email_events", [late_event])
    log_df = event_log_load(spark, data_dir, target, date(2024, 2, 1), most_writes=1)
    assert rows(log_df, "profile_id") == [("p1",), ("p1",), ("p2",)]
    assert rows(get_partition_file_stats(event_log_table(spark, target)), "files") == [
        (1,),
        (1,),
    ]


def test_streaming_ingest_compacts_micro_batch_files(spark, account, target):
    data_dir = account(
        email_events=[first_event := make_event(v.OPENED, "p1", "2024-01-10")]
    )
    add_file(
        data_dir,
        "email_events",
        [first_event, make_event(v.OPENED, "p2", "2024-01-10")],
    )
    add_file(data_dir, "email_events", [make_event(v.OPENED, "p3", "2024-01-10")])
    log_table = arrival_log_table(spark, target)
    ingest_events(
        log_table, Account(spark, data_dir).stream("email_events", 1), most_writes=1
    )
    assert rows(log_table.read(), "profile_id") == [("p1",), ("p2",), ("p3",)]
    assert rows(get_partition_file_stats(log_table)) == [(date(2024, 1, 10), 1, 1)]
