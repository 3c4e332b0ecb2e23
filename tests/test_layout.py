"""Tests for loads that deduplicate and repartition in one shuffle. All test data is synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import local_day
from mailtally.plans.streams.refreshes import stream_event_ingest
from mailtally.session import configured
from mailtally.sources.account import Account
from mailtally.storage import layout
from mailtally.storage.table import Table
from mailtally.streaming.event_log import arrival_log_table
from tests.accounts import add_file, make_event
from tests.comparing import (
    assert_tables_equal,
    data_files,
    rows,
    count_shuffle_bytes,
    count_shuffle_rows,
)

SMALL_PARTITIONS_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "48k"}
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def table(spark, target):
    return Table(
        spark, target, "id bigint, part int, text string", "part", rebalance=False
    )


def test_incoming_events_are_shuffled_once(spark, account, target, monkeypatch):
    monkeypatch.setattr(layout, "MIN_TASK_BYTES", 1)
    shuffle_row_counts = []
    original_write = Table._write

    def spy_write(table, staged_df, *args):
        shuffle_row_counts.append(count_shuffle_rows(staged_df))
        original_write(table, staged_df, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    events = [
        make_event(v.OPENED, "p1", f"2024-01-1{n % 2}", "1.00") for n in range(600)
    ]
    data_dir = account(email_events=events[:200] + events[:10])
    with configured(spark, SMALL_PARTITIONS_CONF | NO_BROADCAST_CONF):
        stream_event_ingest(spark, data_dir, target)
        add_file(data_dir, "email_events", events[190:])
        summary_df = stream_event_ingest(spark, data_dir, target)

    stored_id_count = 200
    assert shuffle_row_counts == [210, 410 + stored_id_count]
    assert rows(summary_df) == [
        (date(2024, 1, n), "M04", 300, Decimal("300.00")) for n in (10, 11)
    ]


def test_ingest_shuffles_fewer_bytes_than_schema_column_order(
    spark, small_dir, target, monkeypatch
):
    events_df = Account(spark, small_dir).events.withColumn(
        "recorded_day", local_day("recorded_at")
    )
    baseline_df = arrival_log_table(spark, target).lacking(
        events_df, "event_id", laid_out=True
    )
    shuffle_byte_counts = []
    original_write = Table._write

    def spy_write(table, staged_df, *args):
        shuffle_byte_counts.append(count_shuffle_bytes(staged_df))
        original_write(table, staged_df, *args)

    monkeypatch.setattr(Table, "_write", spy_write)
    stream_event_ingest(spark, small_dir, target)
    assert 0 < sum(shuffle_byte_counts) < 0.95 * count_shuffle_bytes(baseline_df)


def test_ingest_preserves_edge_case_values_and_column_order(spark, account, target):
    labels = {
        "message": "m",
        "attributed_message": "am",
        "flow": "f",
        "attributed_flow": "af",
    }
    events = [
        make_event(
            v.PLACED_ORDER, "p1", "2024-01-05", "9.50", conversion_count=2, **labels
        ),
        make_event(v.BOUNCED, "", "2024-01-06", message="", bounce_type="Hard"),
        make_event(v.OPENED, None, None),
    ]
    data_dir = account(email_events=events * 2)
    stream_event_ingest(spark, data_dir, target)
    stored_df = spark.read.parquet(target).drop("recorded_day")
    assert_tables_equal(stored_df, Account(spark, data_dir).events.distinct())


@pytest.mark.parametrize(
    "columns",
    [
        pytest.param(("id", "id % 20"), id="even"),
        pytest.param(("id", "if(id % 2 = 0, 7, id % 20)"), id="hot partition"),
        pytest.param(
            ("if(id % 5 = 0, 7, id)", "if(id % 5 = 0, 7, id % 20)"), id="hot key"
        ),
    ],
)
def test_layout_bounds_task_size_and_file_count(
    spark, table, target, monkeypatch, columns
):
    monkeypatch.setattr(layout, "MIN_TASK_BYTES", 1)
    source_df = spark.range(0, 20_000, 1, 4).selectExpr(*columns, "'text'")
    incoming_df = source_df.toDF(*table.schema.names).to(table.schema)
    with configured(spark, SMALL_PARTITIONS_CONF):
        inserts_df = table.lacking(incoming_df, "id", laid_out=True)
        table.append(inserts_df)
    assert rows(table.read()) == rows(incoming_df.distinct())
    assert count_shuffle_rows(inserts_df) < 1.01 * table.read().count()
    assert (
        inserts_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 1_200
    )
    assert len(data_files(target)) < 20 + 20


def test_small_advisory_partition_size_does_not_create_small_files(
    spark, table, target
):
    incoming_df = spark.range(20_000).selectExpr("id", "7 as part", "'text' as text")
    with configured(spark, SMALL_PARTITIONS_CONF):
        table.append(table.lacking(incoming_df, "id", laid_out=True))
    assert len(data_files(target)) == 1


@pytest.mark.parametrize(
    ("new", "added"),
    [
        pytest.param([], [], id="nothing"),
        pytest.param([(1, 1, "old"), (4, 1, None), (4, 1, None)], [4], id="null text"),
        pytest.param(
            [(4, 1, "a"), (4, 1, "b"), (5, 9, "c")], [4, 5], id="unlike copies"
        ),
        pytest.param(
            [(None, 1, "a"), (None, 2, "a"), (4, 2, "b")], [4, None], id="null keys"
        ),
        pytest.param(
            [(3, None, "old"), (4, None, "a"), (4, None, "a")], [4], id="null partition"
        ),
        pytest.param([(4, 1, "a")], [4], id="fewer than stored"),
    ],
)
def test_edge_cases_insert_same_keys_with_and_without_layout(spark, table, new, added):
    existing_rows = [(1, 1, "old"), (2, 1, "old"), (3, None, "old")]
    table.append(spark.createDataFrame(existing_rows, table.schema))
    for use_layout in (False, True):
        inserts_df = table.lacking(
            spark.createDataFrame(new, table.schema), "id", laid_out=use_layout
        )
        assert rows(inserts_df, "id") == [(key,) for key in added]
    table.append(inserts_df)
    assert rows(table.read(), "id") == [(key,) for key in (1, 2, 3, *added)]
