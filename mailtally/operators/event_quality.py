"""Data quality checks for the event log."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.functions.dates import (
    local_day,
    to_micros,
    micros_between,
    micros_to_seconds,
)
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import (
    has_person,
    has_time,
    id_count,
    aggregate_id_bitmaps,
    select_events,
    with_id_bit,
)

LATE_THRESHOLD = timedelta(hours=24)


def audit(events: DataFrame) -> DataFrame:
    """Report duplicate, late, early and incomplete events by recorded day and metric."""
    lag = micros_between("event_time", "recorded_at")
    quality_flags = {
        "no_time": ~has_time(),
        "no_profile": ~has_person(),
        "late": lag > to_micros(LATE_THRESHOLD),
        "early": lag < 0,
    }
    keys = ["recorded_day", "metric_id"]
    flagged = with_id_bit(events).withColumns(
        {"recorded_day": local_day("recorded_at"), **quality_flags}
    )
    bitmaps = aggregate_id_bitmaps(
        flagged,
        [*keys, *quality_flags],
        F.count("*").alias("copies"),
        F.max(lag).alias("lag"),
    )
    return bitmaps.groupBy(*keys).agg(
        F.sum("copies").alias("row_count"),
        id_count().alias("event_count"),
        *(id_count(F.col(flag)).alias(flag) for flag in quality_flags),
        micros_to_seconds(F.max("lag")).alias("max_lag_seconds"),
    )


def split_valid_and_rejected(
    events: DataFrame, catalog: MetricCatalog
) -> tuple[DataFrame, DataFrame]:
    """Split events into valid rows for the cleaned log and raw rejected rows with a ``reason``."""
    reason = F.when(~has_time(), "no_event_time").when(
        ~F.col("metric_listed"), "unlisted_metric"
    )
    checked = catalog.label(events).withColumn("reason", reason)
    valid = select_events(checked.filter(F.col("reason").isNull()))
    return (
        valid.select(
            *events.columns, "metric_name", local_day("event_time").alias("event_date")
        ),
        checked.filter(F.col("reason").isNotNull()).select(*events.columns, "reason"),
    )
