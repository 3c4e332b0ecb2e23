"""Compute the daily report's counters and KPIs from events and profiles, and load the result."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.jobs.report_table import (
    ensure_schema,
    merge_batch,
    open_report,
    report_table,
)
from mailtally.operators import audience, counters, report
from mailtally.operators.report_history import with_stored_audience
from mailtally.operators.shaping import join_on_keys
from mailtally.settings import DEFAULTS, Period, Settings
from mailtally.sources.account import Account
from mailtally.storage.scratch import scratch_path


def event_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the report's thirteen delivery, engagement, conversion and revenue counters."""
    account = Account(spark, data_dir, settings)
    return counters.event_counters(account.events, account.catalog, settings)


def _compute_audience_counters(account: Account) -> DataFrame:
    return audience.audience_counters(
        account.profiles,
        account.segments,
        account.members,
        account.catalog,
        account.settings,
    )


def audience_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count unsubscribed profiles, subscribers and new subscribers for the report."""
    return _compute_audience_counters(Account(spark, data_dir, settings))


def report_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return all sixteen counters in one row, so each KPI can be traced to its inputs."""
    account = Account(spark, data_dir, settings)
    event_counters_df = counters.event_counters(
        account.events, account.catalog, settings
    )
    return join_on_keys([event_counters_df, _compute_audience_counters(account)])


def report_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten KPIs and two subscriber counts as one row of numeric columns."""
    kpis_df = report.with_kpis(report_counters(spark, data_dir, settings))
    return kpis_df.select(*report.KPIS, *report.SUBSCRIBER_COUNTERS)


def kpi_text_list(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten KPIs and two subscriber counts as strings, without rounding."""
    return report.cast_to_strings(report_kpis(spark, data_dir, settings))


def daily_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the two report rows for the run date, one per conversion type."""
    return report.report_rows(
        report_counters(spark, data_dir, settings), F.lit(settings.run_day)
    )


def display_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    title_headers: bool = False,
) -> DataFrame:
    """Format the daily report for display, optionally with headers such as ``Open Rate``."""
    formatted_df = report.format_for_display(daily_report(spark, data_dir, settings))
    return report.with_title_headers(formatted_df) if title_headers else formatted_df


def daily_report_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Run the nightly load: upsert the daily report into the report table and return all rows."""
    batch_df = daily_report(spark, data_dir, settings)
    table = open_report(
        Account(spark, data_dir), target or scratch_path(spark, "report")
    )
    merge_batch(table, batch_df)
    return table.read()


def report_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Recompute past reports from the events recorded as of each run, and upsert them.

    Covers ``first_day`` through ``last_day``, which default to the period start and the run date.
    Historical consent is unknown, so measures that depend on it keep their stored values or are null.
    """
    account = Account(spark, data_dir, settings)
    end_date = (last_day or settings.run_day) + timedelta(days=1)
    backfill_period = Period(
        first_day or settings.period.start, end_date, settings.zone
    )
    counters_df = counters.counters_as_of_runs(
        account.events, account.catalog, settings, backfill_period
    )
    table = report_table(spark, target or scratch_path(spark, "report"))
    batch_df = report.report_rows(counters_df, F.col("run_date"))
    if table.exists():
        ensure_schema(table)
        batch_df = with_stored_audience(batch_df, table.read())
    merge_batch(table, batch_df)
    return table.read()


def monthly_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly event KPIs across all messages, ignoring ``focus_message``."""
    account = Account(spark, data_dir, settings)
    unfiltered_settings = replace(settings, focus_message=None)
    monthly_df = report.with_kpis(
        counters.monthly_counters(account.events, account.catalog, unfiltered_settings)
    )
    kpi_columns = (name for name in report.KPIS if name in monthly_df.columns)
    return monthly_df.select("month", "total_recipients", *kpi_columns)
