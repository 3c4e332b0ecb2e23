"""Approximate aggregates with known error bounds, for when exact results are too expensive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtally.jobs.reach import sketch_table, update_sketches
from mailtally.operators import sketches
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account
from mailtally.storage.scratch import scratch_path


def approx_monthly_uniques(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct profiles per metric, message and month."""
    return sketches.monthly_uniques(
        Account(spark, data_dir, settings).events, settings.period
    )


def _load_daily_sketches(account: Account, target: str | None) -> DataFrame:
    table = sketch_table(account.spark, target or scratch_path(account.spark, "reach"))
    update_sketches(table, account.events, account.settings.period.zone)
    return table.read()


def approx_rolling_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Store a sketch per metric and day, and estimate rolling 30-day reach."""
    daily_sketches = _load_daily_sketches(Account(spark, data_dir, settings), target)
    return sketches.rolling_reach(daily_sketches, settings.period)


def approx_period_reach(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Estimate each metric's reach over any period from the stored daily sketches."""
    daily_sketches = _load_daily_sketches(Account(spark, data_dir, settings), target)
    return sketches.period_reach(daily_sketches, settings.period)


def approx_order_value_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the median and upper quantiles of order value per flow, which the mean hides."""
    account = Account(spark, data_dir, settings)
    return sketches.order_value_quantiles(
        account.events, account.catalog, settings.period
    )


def approx_open_delay_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate time-to-open quantiles for each message."""
    account = Account(spark, data_dir, settings)
    return sketches.open_delay_quantiles(
        account.events, account.catalog, settings.period
    )


def approx_heavy_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: profiles, such as link scanners, with an outsized share of events."""
    return sketches.find_heavy_hitters(Account(spark, data_dir).events)
