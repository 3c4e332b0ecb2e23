"""Approximate aggregates from mergeable sketches, where exact ones would shuffle every profile."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.functions.dates import bucket_start, local_day
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import (
    has_person,
    has_time,
    id_count,
    aggregate_id_bitmaps,
    deduplicate_events,
    select_events,
    with_id_bit,
)
from mailtally.operators.funnel import open_delays
from mailtally.operators.revenue import get_order_events
from mailtally.operators.shaping import calendar_buckets, fill_gaps
from mailtally.schemas import AMOUNT
from mailtally.settings import Period

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KiB.
PEOPLE_PRECISION = 14
# KLL sketch size, giving a maximum rank error of about 0.15%.
QUANTILE_SKETCH_SIZE = 2_000
PROFILE_BUCKETS = 2**16
EVENT_COUNT_ERROR = 0.04

CENT = Decimal("0.01")


def people_sketches(
    events: DataFrame, zone: str, dimensions: Sequence[str] = (), grain: str = "day"
) -> DataFrame:
    """Build an HLL ``sketch`` of profiles by metric, ``dimensions`` and time bucket in ``zone``."""
    bucket = bucket_start(local_day("event_time", zone), grain)
    # Hash the id first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("profile_id"), PEOPLE_PRECISION)
    return (
        events.filter(has_person() & has_time())
        .groupBy("metric_id", *dimensions, bucket.alias(grain))
        .agg(sketch.alias("sketch"))
    )


def monthly_uniques(events: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct profiles by metric, message and month."""
    sketches = people_sketches(
        select_events(events, period), period.zone, ["message"], "month"
    )
    return sketches.withColumn("unique_estimate", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def _reach_estimate() -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reach_estimate")


def period_reach(daily_sketches: DataFrame, period: Period) -> DataFrame:
    """Estimate distinct profiles per metric over any period covered by the daily sketches."""
    in_period = F.col("day").between(period.start, period.last_day)
    return daily_sketches.filter(in_period).groupBy("metric_id").agg(_reach_estimate())


def rolling_reach(
    daily_sketches: DataFrame, period: Period, days: int = 30
) -> DataFrame:
    """Estimate distinct profiles per metric over the trailing ``days`` for each day of the period."""
    window_ends = F.sequence(
        "day", F.least(F.date_add("day", days - 1), F.lit(period.last_day))
    )
    reach = (
        daily_sketches.filter(F.col("day").between(period.start, period.last_day))
        .withColumn("day", F.explode(window_ends))
        .groupBy("metric_id", "day")
        .agg(_reach_estimate())
    )
    return fill_gaps(reach, ["metric_id"], "day", calendar_buckets(period))


def estimate_quantiles(
    df: DataFrame, key: str, value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the exact row count (``size``) and approximate quantiles per key.

    Each estimate is an integer value present in the input, with no interpolation.
    """
    sketch = F.kll_sketch_agg_bigint(value_col, QUANTILE_SKETCH_SIZE)
    estimates = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile)).alias(name)
        for name, quantile in quantiles.items()
    )
    sketches = df.groupBy(key).agg(F.count("*").alias("size"), sketch.alias("sketch"))
    return sketches.select(key, "size", *estimates)


def order_value_quantiles(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Estimate p50, p90 and p99 order value per flow, sketching values as integer cents."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    orders = get_order_events(events, catalog, period).filter(
        F.col("value").isNotNull()
    )
    cents = deduplicate_events(
        orders, "flow", (F.col("value") * 100).cast("long").alias("cents")
    )
    return (
        estimate_quantiles(cents, "flow", "cents", quantiles)
        .withColumns({name: (F.col(name) * CENT).cast(AMOUNT) for name in quantiles})
        .withColumnRenamed("size", "orders")
    )


def open_delay_quantiles(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Estimate p50 and p90 time to open per message, in seconds."""
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9}
    delays = open_delays(events, catalog, period)
    return estimate_quantiles(
        delays, "message", "seconds", quantiles
    ).withColumnRenamed("size", "openers")


def find_heavy_hitters(events: DataFrame, share_denominator: int = 1_000) -> DataFrame:
    """Find profiles with at least ``1 / share_denominator`` of the events that have a profile.

    Rows are first counted in a fixed number of profile hash buckets. A bucket's count is an upper
    bound for its profiles, so only events in the few heavy buckets are shuffled and counted exactly.
    The total event count is estimated to within a few percent, so the threshold is 75% of the target
    share: no profile with the full share is missed, and none with only half of it is returned.
    """
    bucketed = events.filter(has_person()).withColumn(
        "bucket", F.pmod(F.xxhash64("profile_id"), PROFILE_BUCKETS)
    )
    (total_events,) = bucketed.agg(
        F.approx_count_distinct("event_id", EVENT_COUNT_ERROR)
    ).first()
    threshold = 0.75 * total_events / share_denominator
    heavy_buckets = (
        bucketed.groupBy("bucket").count().filter(F.col("count") >= threshold)
    )
    candidates = bucketed.join(F.broadcast(heavy_buckets), "bucket", "left_semi")
    return (
        aggregate_id_bitmaps(with_id_bit(candidates), ["profile_id"])
        .groupBy("profile_id")
        .agg(id_count().alias("event_estimate"))
        .filter(F.col("event_estimate") >= threshold)
    )
