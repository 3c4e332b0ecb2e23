"""Reconcile the platform's monthly aggregates against earlier runs and the raw events."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.numbers import deterministic_sum, total
from mailtally.operators.aggregates import MEASUREMENT_COLUMNS, metric_aggregate
from mailtally.operators.shaping import union_by_name
from mailtally.operators.skew import filter_by_keys
from mailtally.settings import Period

AMOUNT_TOLERANCE = Decimal("0.005")
COMPARABLE_MEASUREMENTS = (v.COUNT, v.UNIQUE)


def _dimension(index: int) -> Column:
    return F.coalesce(F.get("dimensions", index), F.lit(""))


def find_restatements(monthly_values: DataFrame) -> DataFrame:
    """Find monthly values that changed since the previous run that reported the same key."""
    keys = ["metric_id", "request", "dimension_1", "dimension_2", "month"]
    run_window = Window.partitionBy(*keys).orderBy("run_date")
    # Compare as decimals: as doubles, 1.005 and 1 differ by less than half a cent. For values that
    # overflow the decimal type, any difference exceeds the tolerance.
    new, old = (
        F.col(column).try_cast("decimal(37,17)")
        for column in ("new_value", "old_value")
    )
    is_restated = F.coalesce(
        F.abs(new - old) >= AMOUNT_TOLERANCE, F.col("new_value") != F.col("old_value")
    )
    return (
        monthly_values.withColumns(
            {"dimension_1": _dimension(0), "dimension_2": _dimension(1)}
        )
        .groupBy("run_date", *keys)
        .agg(deterministic_sum("value").alias("new_value"))
        .select(
            "run_date",
            *keys,
            F.lag("run_date").over(run_window).alias("previous_run"),
            F.lag("new_value").over(run_window).alias("old_value"),
            "new_value",
        )
        .filter(is_restated)
    )


def latest_per_message_responses(responses: DataFrame) -> DataFrame:
    """Return the latest run's responses that count events or unique profiles by message."""
    (latest_run_date,) = responses.agg(F.max("run_date")).first()
    return responses.filter(
        (F.col("run_date") == latest_run_date)
        & (F.col("by_fields") == F.lit([v.BY_MESSAGE]))
        & F.col("measurement").isin(*COMPARABLE_MEASUREMENTS)
    )


def reconcile_with_events(
    responses: DataFrame, monthly_values: DataFrame, events: DataFrame, period: Period
) -> DataFrame:
    """Compare the ``monthly_values`` of per-message ``responses`` with counts from raw events.

    Every requested metric and measurement is compared, even if its response could not be parsed.
    """
    request_key = F.concat_ws(":", "measurement", "metric_id")
    requested = responses.select("metric_id", request_key.alias("asked_for")).distinct()
    requested_events = filter_by_keys(events, requested, "metric_id")
    recomputed = (
        metric_aggregate(
            requested_events, ["message"], COMPARABLE_MEASUREMENTS, period=period
        )
        .withColumnsRenamed(
            {MEASUREMENT_COLUMNS[name]: name for name in COMPARABLE_MEASUREMENTS}
        )
        .unpivot(
            ["metric_id", "message", "month"],
            list(COMPARABLE_MEASUREMENTS),
            "measurement",
            "counted",
        )
        .withColumn("asked_for", request_key)
    )
    landed = monthly_values.withColumn("message", _dimension(0))
    return (
        union_by_name([landed, filter_by_keys(recomputed, requested, "asked_for")])
        .groupBy("metric_id", "measurement", "message", "month")
        .agg(
            deterministic_sum("value").alias("landed_value"),
            total("counted").alias("event_value"),
        )
        .filter((F.col("landed_value") != 0) | (F.col("event_value") != 0))
        .withColumn("agrees", F.col("landed_value") == F.col("event_value"))
    )
