"""Tests for the report table: schema evolution, upserts, rejected batches and interrupted writes."""

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from mailtally.errors import DataQualityError, StorageError
from mailtally.jobs.report_table import (
    SchemaState,
    deduplicate,
    ensure_schema,
    evolve_in_catalog,
    merge_batch,
    rejected_batches_table,
    report_table,
)
from mailtally.plans.report.nightly import daily_report_load
from mailtally.plans.report.upkeep import (
    report_history_audit,
    report_upsert,
    report_view,
)
from mailtally.schemas import REPORT
from tests.accounts import make_report_row
from tests.comparing import data_files, rows
from tests.faults import stop_before_commit

DAY = "04-29-2024"
ACTIVE = "Active on Site"
VIEWED = "Viewed Product"


@pytest.fixture
def frame(spark):
    def make_report_df(*records):
        data = pa.Table.from_pylist(
            [make_report_row(*row) for row in records], to_arrow_schema(REPORT)
        )
        return spark.createDataFrame(data)

    return make_report_df


@pytest.fixture
def stored(spark, target):
    return lambda: rows(spark.read.parquet(target), "date", "title", "open_rate")


def test_ensure_schema_creates_missing_table_once(spark, target, stored):
    assert ensure_schema(report_table(spark, target)) is SchemaState.CREATED
    assert ensure_schema(report_table(spark, target)) is SchemaState.ALREADY_RIGHT
    assert stored() == []


def test_schema_migration_preserves_values_by_column_name(spark, target):
    legacy_df = spark.sql(
        f"select '{DAY}' date, 9d delivery_rate, 1d bounce_rate, 7 subscriber_counts"
    )
    legacy_df.write.parquet(target)

    assert ensure_schema(report_table(spark, target)) is SchemaState.CHANGED
    table = report_table(spark, target)
    assert spark.read.parquet(target).schema == REPORT
    columns = ("bounce_rate", "delivery_rate", "subscriber_counts", "open_rate")
    assert rows(table.read(), *columns) == [(1.0, 9.0, 7, None)]
    assert ensure_schema(table) is SchemaState.ALREADY_RIGHT


def test_evolve_in_catalog_adds_columns_without_rewriting_files(spark, target, frame):
    spark.sql(
        "select '01-01-2024' date, 9d delivery_rate, 1d bounce_rate"
    ).write.parquet(target)
    table = report_table(spark, target)
    files_before = data_files(target)
    assert evolve_in_catalog(table, "older_report") is SchemaState.CHANGED
    assert evolve_in_catalog(table, "older_report") is SchemaState.ALREADY_RIGHT
    assert data_files(target) == files_before
    assert sorted(spark.table("older_report").columns) == sorted(REPORT.names)

    query = "select bounce_rate, delivery_rate, open_rate from older_report"
    assert rows(spark.sql(query)) == [(1.0, 9.0, None)]
    merge_batch(report_table(spark, target), frame((DAY, ACTIVE, 5)))
    assert rows(spark.sql(query)) == [(1.0, 9.0, None), (None, None, 5.0)]
    with pytest.raises(StorageError, match="is taken"):
        evolve_in_catalog(report_table(spark, f"{target}-elsewhere"), "older_report")


def test_evolve_in_catalog_handles_new_table_and_type_widening(spark, target):
    assert (
        evolve_in_catalog(report_table(spark, target), "new_report")
        is SchemaState.CREATED
    )
    spark.sql("select 7 subscriber_counts").write.parquet(
        narrow_path := f"{target}-narrow"
    )
    assert (
        evolve_in_catalog(report_table(spark, narrow_path), "narrow_report")
        is SchemaState.CHANGED
    )
    assert (
        spark.table("narrow_report").schema
        == spark.table("new_report").schema
        == REPORT
    )


def test_ensure_schema_raises_instead_of_dropping_undeclared_column(spark, target):
    extra_column_df = spark.sql(f"select '{DAY}' date, 'keep me' remark")
    extra_column_df.write.parquet(target)
    with pytest.raises(StorageError, match="remark"):
        ensure_schema(report_table(spark, target))


def test_merge_affects_only_batch_keys_and_is_idempotent(spark, target, frame, stored):
    table = report_table(spark, target)
    table.replace(
        frame((DAY, ACTIVE, 1), (DAY, ACTIVE, 2), (DAY, VIEWED, 3), (None, ACTIVE, 4))
    )
    for _ in range(2):
        merge_batch(
            table, frame((DAY, ACTIVE, None), (DAY, ACTIVE, None), (None, ACTIVE, 5))
        )
        assert stored() == [
            (DAY, ACTIVE, None),
            (DAY, VIEWED, 3.0),
            (None, ACTIVE, 4.0),
            (None, ACTIVE, 5.0),
        ]


def test_batch_with_conflicting_keys_fails_before_writing(spark, target, frame):
    with pytest.raises(DataQualityError, match=DAY):
        merge_batch(
            report_table(spark, target), frame((DAY, ACTIVE, 1), (DAY, ACTIVE, 2))
        )
    assert not report_table(spark, target).exists()


def test_upsert_applies_batches_in_order_and_records_rejections(
    spark, account, target, stored
):
    data_dir = account(
        report_history=[make_report_row(DAY, ACTIVE, 0)],
        report_batches=[
            make_report_row(DAY, ACTIVE, 2, batch_id=2),
            make_report_row(DAY, ACTIVE, 1, batch_id=1),
            make_report_row(DAY, ACTIVE, 3, batch_id=3),
            make_report_row(DAY, VIEWED, 3, batch_id=3),
            make_report_row(DAY, VIEWED, None, batch_id=3),
        ],
    )
    for _ in range(2):
        report_upsert(spark, data_dir, target)
        assert stored() == [(DAY, ACTIVE, 2.0)]
        assert rows(rejected_batches_table(report_table(spark, target)).read()) == [
            (3, DAY, VIEWED)
        ]
    assert rows(report_history_audit(spark, data_dir, target)) == [
        (DAY, VIEWED, "missing", 0, 0)
    ]


def test_sql_view_reflects_latest_merge(spark, target, frame):
    ensure_schema(report_table(spark, target))
    report_view(spark, target, "default.daily_report")
    for open_rate in (1.0, 2.0):
        merge_batch(report_table(spark, target), frame((DAY, ACTIVE, open_rate)))
        assert rows(spark.sql("SELECT open_rate FROM daily_report")) == [(open_rate,)]


def test_interrupted_rewrite_loses_no_rows(spark, target, frame, stored):
    report_table(spark, target).replace(frame((DAY, ACTIVE, 1), (DAY, ACTIVE, 1)))
    with stop_before_commit():
        deduplicate(report_table(spark, target))
    assert stored() == [(DAY, ACTIVE, 1.0)] * 2
    deduplicate(report_table(spark, target))
    assert stored() == [(DAY, ACTIVE, 1.0)]


def test_nightly_load_ignores_uncommitted_data_from_interrupted_run(
    spark, empty_dir, target, frame, stored
):
    report_table(spark, target).replace(
        frame((DAY, ACTIVE, 9), ("04-28-2024", ACTIVE, 8))
    )
    with stop_before_commit():
        merge_batch(report_table(spark, target), frame(("01-01-2000", ACTIVE, 1)))
    daily_report_load(spark, empty_dir, target=target)
    assert stored() == [
        ("04-28-2024", ACTIVE, 8.0),
        (DAY, ACTIVE, 0.0),
        (DAY, VIEWED, 0.0),
    ]
