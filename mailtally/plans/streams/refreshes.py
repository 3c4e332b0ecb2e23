"""Incremental jobs that process files added since their last run on ``target``, then stop.

``files_per_batch`` limits the files per micro-batch; by default, batches are limited by size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs.report_table import report_table
from mailtally.plans.report.nightly import audience_counters
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account
from mailtally.storage.scratch import scratch_path
from mailtally.streaming import (
    consent,
    deliverability,
    event_log,
    report,
    resends,
    revenue,
    sessions,
)


def report_refresh_stream(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the stored report for the run date with new events."""
    account = Account(spark, data_dir)
    table = report_table(spark, target or scratch_path(spark, "report"))
    audience_df = audience_counters(spark, data_dir, settings)
    events_df = account.stream("email_events", files_per_batch)
    report.refresh_report(table, events_df, account.catalog, audience_df, settings)
    return table.read()


def report_stream_audit(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    files_per_batch: int | None = None,
    repair: bool = False,
) -> DataFrame:
    """Refresh the report and validate its running counters against the stream's saved state.

    If ``repair`` is set, rebuild any counters that have drifted and rewrite the daily report.
    """
    target = target or scratch_path(spark, "report")
    report_refresh_stream(spark, data_dir, settings, target, files_per_batch)
    audit_df = report.audit_counters(report_table(spark, target), settings, repair)
    if repair:
        report_refresh_stream(spark, data_dir, settings, target, files_per_batch)
    return audit_df


def stream_event_ingest(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new events to a log table exactly once and return a summary by day and metric."""
    table = event_log.arrival_log_table(
        spark, target or scratch_path(spark, "arrivals")
    )
    event_log.ingest_events(
        table, Account(spark, data_dir).stream("email_events", files_per_batch)
    )
    return event_log.summarize_log(table.read())


def stream_attributed_revenue(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update monthly attributed orders, exact buyer counts and revenue per message and flow."""
    account = Account(spark, data_dir)
    table = revenue.revenue_table(spark, target or scratch_path(spark, "revenue"))
    events_df = account.stream("email_events", files_per_batch)
    revenue.track_revenue(table, events_df, account.catalog, settings.period)
    return table.read()


def stream_hourly_deliverability(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update hourly delivery and bounce counts, flagging hours with excessive bounces."""
    account = Account(spark, data_dir)
    table = deliverability.hourly_table(spark, target or scratch_path(spark, "hours"))
    events_df = account.stream("email_events", files_per_batch)
    deliverability.track_deliverability(table, events_df, account.catalog)
    return table.read().drop("week")


def stream_latest_consent(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
    buckets: int = consent.NUM_BUCKETS,
) -> DataFrame:
    """Update each profile's marketing consent from newly landed profile pages."""
    table = consent.consent_table(spark, target or scratch_path(spark, "consent"))
    pages_df = Account(spark, data_dir).stream("profile_pages", files_per_batch)
    consent.track_consent(table, pages_df, buckets)
    return table.read().drop("response_id", "item_no", "bucket")


def stream_unopened_deliveries(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track deliveries not opened within three days as resend candidates."""
    account = Account(spark, data_dir)
    table = resends.unopened_table(spark, target or scratch_path(spark, "unopened"))
    events_df = account.stream("email_events", files_per_batch)
    resends.track_unopened(table, events_df, account.catalog, settings.period)
    return table.read().drop("week")


def stream_site_sessions(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the site sessions table, including each session's attributed message and revenue."""
    account = Account(spark, data_dir)
    table = sessions.session_table(spark, target or scratch_path(spark, "sessions"))
    sessions.track_sessions(
        table, account.stream("email_events", files_per_batch), account.catalog
    )
    return (
        table.read()
        .select("*", "first_event.attributed_message")
        .drop("first_event", "week")
    )
