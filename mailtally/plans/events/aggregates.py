"""Predefined event aggregations. Use ``operators.aggregates`` for custom requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mailtally.functions.dates import GRAINS
from mailtally.operators import aggregates
from mailtally.operators.requests import REPORT_REQUESTS, Request, request_series
from mailtally.session import small_tasks
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account
from mailtally.storage.scratch import checkpointed


def metric_aggregate_by_message(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    metric_ids: Sequence[str] | None = None,
    by: Sequence[str] = ("message",),
    measurements: Sequence[str] = aggregates.MEASUREMENTS,
    where: str | None = None,
) -> DataFrame:
    """Aggregate event count, distinct profiles and value by metric, ``by`` dimensions and month.

    ``where`` is a Spark SQL predicate on the events, such as ``attributed_message != ''``.
    """
    events = Account(spark, data_dir, settings).events
    return aggregates.metric_aggregate(
        events,
        by,
        measurements,
        metric_ids=metric_ids,
        where=where,
        period=settings.period,
    )


def metric_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    metric_ids: Sequence[str] | None = None,
    by: Sequence[str] = ("message",),
    measurements: Sequence[str] = aggregates.MEASUREMENTS,
    where: str | None = None,
) -> DataFrame:
    """Return ``metric_aggregate_by_message`` as zero-filled monthly series with totals."""
    request_args = metric_ids, by, measurements, where
    monthly = metric_aggregate_by_message(spark, data_dir, settings, *request_args)
    return aggregates.as_series(monthly, settings.period)


def report_request_series(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    requests: Sequence[Request] = REPORT_REQUESTS,
) -> DataFrame:
    """Compute monthly series for a batch of requests, by default the report's thirteen."""
    account = Account(spark, data_dir, settings)
    return request_series(account.events, account.catalog, requests, settings.period)


def metric_aggregate_local_calendar(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    grains: Sequence[str] = GRAINS,
) -> DataFrame:
    """Aggregate each metric's events, profiles and value by shop-local day, week and month.

    Each task holds one row per profile and month in its input, so tasks are kept small. Spark sizes
    tasks at execution time, so the result is checkpointed here to the scratch directory.
    """
    events = Account(spark, data_dir, settings).events
    with small_tasks(events):
        return checkpointed(
            aggregates.calendar_aggregate(events, settings.zone, grains)
        )


def unique_overcount(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the overcount from summing distinct profile counts across messages and months."""
    return aggregates.unique_overcount(
        Account(spark, data_dir, settings).events, settings.period
    )
