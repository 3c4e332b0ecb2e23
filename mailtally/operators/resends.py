"""Find resend candidates: deliveries that were not opened within a time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.functions.dates import shift_timestamp, time_slot
from mailtally.operators.skew import salted_join

OPEN_WINDOW = timedelta(hours=72)


def find_unopened_deliveries(
    deliveries: DataFrame, opens: DataFrame, window: timedelta = OPEN_WINDOW
) -> DataFrame:
    """Return deliveries that the recipient did not open within ``window`` (bounds inclusive).

    To avoid joining deliveries to individual opens, time is split into ``window``-sized buckets.
    Only two opens then matter: the last in the delivery's bucket and the first in the next.
    """
    join_keys = ["profile_id", "message", "slot"]
    event_time = F.col("event_time")
    event_bucket = time_slot("event_time", window)
    candidate_opens = (
        opens.withColumn("slot", F.explode(F.array(event_bucket, event_bucket - 1)))
        .groupBy(*join_keys)
        .agg(
            F.max(F.when(F.col("slot") == event_bucket, event_time)).alias("last_open"),
            F.min(F.when(F.col("slot") != event_bucket, event_time)).alias("next_open"),
        )
    )
    is_opened = (F.col("last_open") >= event_time) | (
        F.col("next_open") <= shift_timestamp(event_time, window)
    )
    return (
        salted_join(
            deliveries.withColumn("slot", event_bucket),
            candidate_opens,
            join_keys,
            "left",
        )
        .filter(~is_opened.eqNullSafe(True))
        .select(*deliveries.columns)
    )
