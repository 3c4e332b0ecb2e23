"""Incrementally update monthly attributed orders, buyers and revenue as orders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.functions.numbers import money_total
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import is_attributed
from mailtally.operators.revenue import get_order_events
from mailtally.settings import Period
from mailtally.storage.scratch import staged
from mailtally.storage.table import Table
from mailtally.streaming.runner import (
    run_available_batches,
    deduplicate_stream,
    is_batch_pending,
)

_GROUP = ["metric_id", "attributed_message", "attributed_flow", "month"]
_SCHEMA = (
    "metric_id string, attributed_message string, attributed_flow string, month date, "
    "orders bigint, buyers bigint, revenue decimal(28,2)"
)


def revenue_table(spark: SparkSession, path: str) -> Table:
    """Return the table of attributed orders, buyers and revenue, partitioned by month."""
    return Table(spark, path, _SCHEMA, "month", rebalance=False)


def track_revenue(
    table: Table, events: DataFrame, catalog: MetricCatalog, period: Period
) -> None:
    """Add each group's new orders and new buyers, rewriting only the months that change."""
    # Explode each order into an order row and a buyer row so they are deduplicated independently.
    is_order = F.col("is_order")
    facts = (
        get_order_events(events, catalog, period)
        .filter(is_attributed())
        .withColumn("is_order", F.explode(F.lit([True, False])))
        .select(
            *_GROUP,
            F.when(is_order, F.col("event_id")).alias("order_id"),
            F.when(is_order, F.col("value")).alias("value"),
            F.when(~is_order, F.col("profile_id")).alias("buyer"),
        )
    )

    def process_batch(new_facts: DataFrame, batch_id: int) -> None:
        batch_totals = new_facts.groupBy(*_GROUP).agg(
            F.count("order_id").alias("orders"),
            F.count("buyer").alias("buyers"),
            money_total("value").alias("revenue"),
        )
        # Evaluate the batch even if it was already applied; otherwise Spark won't commit its state.
        with staged(batch_totals) as increments:
            if is_batch_pending(table, batch_id):
                months = table.partitions_of(increments)
                sum_exprs = (
                    F.sum(name).alias(name) for name in ("orders", "buyers", "revenue")
                )
                merged = (
                    table.read(months)
                    .unionByName(increments)
                    .groupBy(*_GROUP)
                    .agg(*sum_exprs)
                )
                table.replace(merged, months, batch_id=batch_id)

    run_available_batches(deduplicate_stream(facts), process_batch, table, str(period))
