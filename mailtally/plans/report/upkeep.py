"""Maintenance jobs and queries for the report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs.report_table import (
    deduplicate,
    ensure_schema,
    evolve_in_catalog,
    merge_corrections,
    open_report,
    report_table,
)
from mailtally.operators import report_history
from mailtally.schemas import REPORT
from mailtally.sources.account import Account
from mailtally.storage.catalog import identifier, quote_qualified_name
from mailtally.storage.scratch import scratch_path


def report_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert staged corrections into the report table, rejecting batches with conflicting rows."""
    account = Account(spark, data_dir)
    table = open_report(account, target or scratch_path(spark, "report"))
    merge_corrections(table, account.read("report_batches"))
    return table.read()


def report_dedup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rewrite the report table without exact duplicates."""
    table = open_report(
        Account(spark, data_dir), target or scratch_path(spark, "report")
    )
    deduplicate(table)
    return table.read()


def report_schema_reconcile(
    spark: SparkSession, target: str, table_name: str | None = None
) -> DataFrame:
    """Create the report table, or migrate an existing one to the declared schema.

    If ``table_name`` is set, register it as an external table in the SQL catalog. Missing columns
    are then added in the catalog without rewriting any files.
    """
    table = report_table(spark, target)
    if table_name is None:
        ensure_schema(table)
        return table.read()
    evolve_in_catalog(table, table_name)
    return spark.table(quote_qualified_name(table_name)).select(REPORT.names)


def report_view(spark: SparkSession, target: str, view: str) -> DataFrame:
    """Create a catalog view over the report table for dashboards. It reflects later loads."""
    quoted_path = identifier(
        report_table(spark, target, read_only=True).required().folder.path
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {quote_qualified_name(view)} AS SELECT * FROM parquet.{quoted_path}"
    )
    return spark.table(quote_qualified_name(view))


def _read_report_history(
    spark: SparkSession, data_dir: str, report: str | None
) -> DataFrame:
    """Read the report table at path ``report``, or the account's report history if it is None."""
    if report is None:
        return Account(spark, data_dir).read("report_history")
    return report_table(spark, report, read_only=True).required().as_stored().to(REPORT)


def report_history_audit(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Audit stored reports for missed runs, duplicate loads, conflicting rows and invalid keys."""
    return report_history.audit(_read_report_history(spark, data_dir, report))


def report_trend(
    spark: SparkSession, data_dir: str, report: str | None = None
) -> DataFrame:
    """Compute run-over-run changes in the stored reports' main measures, in date order."""
    return report_history.trend(_read_report_history(spark, data_dir, report))
