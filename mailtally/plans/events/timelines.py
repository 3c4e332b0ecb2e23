"""Event timeline queries, ordered newest first. ``metric_id`` filters to a single metric.

When ``Settings.event_log`` is set, first-page queries read only the date partitions they need.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.operators import timeline
from mailtally.operators.timeline import PAGE_SIZE
from mailtally.plans.events.loads import event_log_load
from mailtally.settings import DEFAULTS, Settings, start_of_day
from mailtally.sources.account import Account
from mailtally.sources.newest import LatestEventsReader
from mailtally.storage.scratch import scratch_path


def _get_metric_events(account: Account, metric_id: str | None) -> DataFrame:
    events = account.events
    return (
        events if metric_id is None else events.filter(F.col("metric_id") == metric_id)
    )


def timeline_recent(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    metric_id: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of the latest events, by default 50 across all metrics."""
    account = Account(spark, data_dir, settings)
    if account.event_log:
        events = LatestEventsReader(account.event_log).for_page(page_size, metric_id)
    else:
        events = _get_metric_events(account, metric_id)
    return timeline.get_latest_events(events, account.catalog, page_size)


def metric_timeline(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    metric_id: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the full paginated timeline for one metric or for each metric."""
    return timeline.pages(
        _get_metric_events(Account(spark, data_dir, settings), metric_id), page_size
    )


def timeline_fanout(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the first timeline page of each metric found on the first page of all events."""
    account = Account(spark, data_dir, settings)
    event_log = account.event_log
    events = (
        LatestEventsReader(event_log).for_fanout(page_size)
        if event_log
        else account.events
    )
    return timeline.get_first_page_per_metric(events, page_size)


def timeline_on_day(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return ``timeline_fanout`` as of the end of the run date, for point-in-time queries.

    Scans the event log backwards from that date. If no event log is configured, loads one first.
    """
    if not settings.event_log:
        settings = replace(settings, event_log=scratch_path(spark, "event-log"))
        event_log_load(spark, data_dir, settings.event_log)
    day_end = start_of_day(settings.run_day + timedelta(days=1), settings.zone)
    reader = LatestEventsReader(
        Account(spark, data_dir, settings).event_log, before=day_end
    )
    return timeline.get_first_page_per_metric(reader.for_fanout(page_size), page_size)


def timeline_heads(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    metric_id: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Return the latest event and timeline conversion rate for each metric."""
    return timeline.get_latest_event_per_metric(
        _get_metric_events(Account(spark, data_dir, settings), metric_id), page_size
    )
