"""Forecast daily event volume per metric."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtally.functions.dates import local_day
from mailtally.operators.events import id_count, aggregate_id_bitmaps, with_id_bit
from mailtally.operators.shaping import fill_gaps
from mailtally.settings import Period

HALF_LIFE = timedelta(weeks=6)
# Weights are integers that decay from this value to 1, so every historical day contributes.
_MAX_WEIGHT = 64


def daily_forecast(
    events: DataFrame, forecast_period: Period, half_life: timedelta = HALF_LIFE
) -> DataFrame:
    """Return ``forecast`` and ``actual`` event counts per metric and day of ``forecast_period``.

    Volume has weekly seasonality, with spikes from large campaigns. Each forecast is therefore the
    weighted trimean of the same weekday over all history, which is robust to spikes. Weights decay
    exponentially with ``half_life``. Days before a metric's first event are excluded.
    """
    day = F.col("day")
    dated_events = events.filter(
        F.col("event_time") < forecast_period.ends_at
    ).withColumn("day", local_day("event_time", forecast_period.zone))
    daily_counts = (
        aggregate_id_bitmaps(with_id_bit(dated_events), ["metric_id", "day"])
        .groupBy("metric_id", "day")
        .agg(id_count().alias("actual"))
    )

    # From here on there is one row per metric and day.
    metric_window = Window.partitionBy("metric_id")
    first_day = F.min(day).over(metric_window).alias("since")
    with_history = daily_counts.select("*", first_day).filter(
        F.col("since") < forecast_period.start
    )
    days = F.sequence("since", F.lit(forecast_period.last_day))
    historical_count = F.when(day < forecast_period.start, F.col("actual"))
    weekday_window = Window.partitionBy("metric_id", F.weekday(day))
    age_days = F.greatest(F.datediff(F.lit(forecast_period.start), day), F.lit(0))
    weight = F.greatest(
        F.ceil(_MAX_WEIGHT * F.pow(0.5, age_days / half_life.days)), F.lit(1)
    )
    quartiles = F.percentile(historical_count, [0.25, 0.5, 0.75], weight).over(
        weekday_window
    )
    trimean = (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4
    return (
        fill_gaps(with_history, ["metric_id", "since"], "day", days)
        .withColumn(
            "forecast", F.coalesce(trimean, F.avg(historical_count).over(metric_window))
        )
        .filter(day >= forecast_period.start)
        .select("metric_id", "day", "forecast", "actual")
    )
