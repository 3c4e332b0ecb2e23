"""Segment buyers by recency, frequency and monetary value (RFM) quantiles."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import local_day
from mailtally.functions.numbers import money_total
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import has_person, named_events, deduplicate_events
from mailtally.operators.skew import with_exclusive_running_total
from mailtally.settings import Period
from mailtally.storage.scratch import ScratchSpace, checkpointed

GRADES = 5


def with_quantile_grades(
    df: DataFrame, measures: Mapping[str, Column], num_grades: int = GRADES
) -> DataFrame:
    """Add a grade per measure: ``1 + floor(num_grades * fraction of rows with a lower value)``.

    Only the distinct values are sorted, in range partitions, to find each grade's lower bound.
    Grades are then assigned with a column expression, so the input is neither sorted nor joined.
    """
    measure_values = F.posexplode(F.array(*measures.values())).alias("merit", "figure")
    value_counts = df.select(measure_values).groupBy("merit", "figure").count()
    with ScratchSpace() as scratch:
        ranked = with_exclusive_running_total(
            value_counts, ["merit"], ["figure"], F.col("count"), "worse", scratch
        )
        grade = F.expr(f"1 + ({num_grades} * worse) div {max(df.count(), 1)}")
        thresholds = sorted(
            ranked.groupBy("merit", grade).agg(F.min("figure")).collect()
        )

    names = list(measures)
    scores = dict.fromkeys(measures, F.lit(1))
    for measure_index, grade, lower_bound in thresholds:
        name = names[measure_index]
        scores[name] = F.when(measures[name] >= lower_bound, grade).otherwise(
            scores[name]
        )
    return df.withColumns(scores)


def rfm_segments(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Return each buyer's RFM values, scores and ``segment`` as of the period's last day."""
    orders = named_events(events, catalog, [v.PLACED_ORDER], period).filter(
        has_person()
    )
    day = local_day("event_time", period.zone).alias("day")
    buyers = checkpointed(
        deduplicate_events(orders, "profile_id", day, "value")
        .groupBy("profile_id")
        .agg(
            F.datediff(F.lit(period.last_day), F.max("day")).alias("recency_days"),
            F.count("*").alias("orders"),
            money_total("value").alias("revenue"),
        )
    )
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "monetary_score": F.col("revenue"),
    }
    return with_quantile_grades(buyers, measures).withColumn(
        "segment", F.concat_ws("", *measures)
    )
