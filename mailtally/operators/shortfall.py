"""Estimate the counter shortfall caused by lost aggregate responses, using earlier runs.

A request's groups span many responses, and there is no record of which groups a lost response held.
However, every run requests the full range. If a group appeared in a recent run but is missing from
a request with a lost response, it was most likely in that response and can be imputed from its last
known total. This approach cannot detect new or partially lost groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally.functions.numbers import deterministic_sum, total
from mailtally.operators.counters import COUNTERS
from mailtally.operators.landed import in_scope, request_totals
from mailtally.operators.shaping import union_by_name

LOOK_BACK_DAYS = 7

_REQUEST_KEY = ["run_date", "metric_id", "request"]


def group_totals(aggregates: DataFrame, focus_message: str | None) -> DataFrame:
    """Sum ``value`` by run, request and ``dimensions`` for the groups in scope for a counter."""
    totals = request_totals(aggregates, focus_message, "dimensions")
    return totals.filter(in_scope(focus_message))


def estimate_shortfall(
    groups: DataFrame, lost_responses: DataFrame, look_back_days: int
) -> DataFrame:
    """Estimate ``missing_groups`` and their ``shortfall`` for each request with lost responses.

    Args:
        groups: The ``group_totals`` of the target runs and the runs before them.
        lost_responses: One row per aggregate response that was not recovered by a retry.
        look_back_days: Maximum number of days to forward-fill a group's last known total.
    """
    if look_back_days < 1:
        raise ValueError(
            f"a stand-in is at least one day old, got a limit of {look_back_days}"
        )
    # Each window partition has one row per run, and gaps are aggregated before the join to requests.
    run_window = Window.partitionBy("metric_id", "request", "dimensions").orderBy(
        "run_date"
    )
    gap_days = F.datediff(F.lead("run_date").over(run_window), "run_date") - 1
    imputed = (
        groups.withColumn("days", F.least(gap_days, F.lit(look_back_days)))
        .filter("days > 0")
        .withColumn("age", F.explode(F.sequence(F.lit(1), "days")))
        .withColumn("run_date", F.date_add("run_date", "age"))
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.count("*").alias("missing_groups"),
            deterministic_sum("value").alias("shortfall"),
        )
    )
    lost_counts = lost_responses.groupBy(*_REQUEST_KEY).agg(
        F.count("*").alias("lost_responses")
    )
    return lost_counts.join(imputed, _REQUEST_KEY, "left").fillna(
        0, ["missing_groups", "shortfall"]
    )


def append_shortfall_rows(requests: DataFrame, shortfalls: DataFrame) -> DataFrame:
    """Append each request's ``estimate_shortfall`` result to ``request_totals`` as an extra row."""
    return requests.unionByName(
        shortfalls.select(*_REQUEST_KEY, F.col("shortfall").alias("value"))
    )


def _shortfall_aggregates() -> list[Column]:
    return [
        deterministic_sum("landed_total").alias("landed_total"),
        total("lost_responses").alias("lost_responses"),
        total("missing_groups").alias("missing_groups"),
        deterministic_sum("shortfall").alias("shortfall"),
    ]


def shortfall_by_counter(
    runs: DataFrame, metrics: DataFrame, groups: DataFrame, shortfalls: DataFrame
) -> DataFrame:
    """Return the landed total, estimated shortfall and their sum for every run and ``counter``.

    A request is included only if its metric name in that run's catalog matches its counter's metric.
    """
    expected_name = F.coalesce(
        *(F.when(F.col("request") == c.name, c.metric) for c in COUNTERS)
    )
    requests = (
        union_by_name([groups.withColumnRenamed("value", "landed_total"), shortfalls])
        .groupBy(*_REQUEST_KEY)
        .agg(*_shortfall_aggregates())
        .join(metrics, ["run_date", "metric_id"])
        .filter(F.col("name") == expected_name)
    )
    counter_spine = runs.withColumn(
        "request", F.explode(F.lit([c.name for c in COUNTERS]))
    )
    return (
        union_by_name([counter_spine, requests])
        .groupBy("run_date", F.col("request").alias("counter"))
        .agg(*_shortfall_aggregates())
        .withColumn("mended_total", F.col("landed_total") + F.col("shortfall"))
    )
