"""Conversion, order and revenue metrics by platform-attributed message and flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import local_month
from mailtally.functions.numbers import money_total, percentage, ratio
from mailtally.operators.aggregates import metric_aggregate
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import is_attributed, named_events, deduplicate_events
from mailtally.operators.shaping import union_by_name
from mailtally.settings import Period


def get_order_events(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Return the period's order events with a ``month`` column, without deduplicating."""
    orders = named_events(events, catalog, [v.PLACED_ORDER], period)
    return orders.withColumn("month", local_month("event_time", period.zone))


def conversions_by_message(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Count attributed site visits, product views and unique profiles by message and month."""
    site_events = named_events(events, catalog, [v.ACTIVE_ON_SITE, v.VIEWED_PRODUCT])
    dimensions = ["attributed_message", "metric_name"]
    counts = metric_aggregate(
        site_events,
        dimensions,
        [v.COUNT, v.UNIQUE],
        where=is_attributed(),
        period=period,
    )
    return counts.select(
        "metric_id",
        "attributed_message",
        "month",
        F.col("metric_name").alias("title"),
        "event_count",
        F.col("unique_count").alias("people"),
    )


def attributed_rollup(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Roll up attributed orders, buyers and revenue by flow, message and month, with subtotals.

    Buyers are a distinct count per group. The grand total is returned even if there are no orders.
    """
    keys = ["attributed_flow", "attributed_message", "month"]
    levels = F.lit(["month", "message", "flow", "total"])
    attributed_orders = deduplicate_events(
        get_order_events(events, catalog, period).filter(is_attributed()),
        *keys,
        "profile_id",
        "value",
    )
    # A rollup of empty input has no total row, so add a placeholder that is not counted as an order.
    placeholder_row = events.sparkSession.range(1, numPartitions=1).select()
    return (
        union_by_name([attributed_orders, placeholder_row])
        .rollup(*keys)
        .agg(
            F.get(levels, F.bit_count(F.grouping_id())).alias("level"),
            F.count("event_id").alias("orders"),
            F.count_distinct("profile_id").alias("buyers"),
            money_total("value").alias("revenue"),
        )
        .filter((F.col("orders") > 0) | (F.col("level") == "total"))
        .withColumn("month", F.date_format("month", "yyyy-MM"))
        .fillna("", keys)
        .select("level", *keys, "orders", "buyers", "revenue")
    )


def orders_by_flow(
    events: DataFrame, catalog: MetricCatalog, period: Period
) -> DataFrame:
    """Aggregate orders, total and attributed revenue, and average order value by flow and month."""
    orders = get_order_events(events, catalog, period)
    return (
        deduplicate_events(
            orders, "flow", "month", "value", is_attributed().alias("attributed")
        )
        .groupBy("flow", "month")
        .agg(
            F.count("*").alias("orders"),
            money_total("value").alias("revenue"),
            money_total("value", where="attributed").alias("attributed_revenue"),
        )
        .withColumn("average_order_value", ratio("revenue", "orders"))
    )


def top_messages(
    events: DataFrame, catalog: MetricCatalog, period: Period, top_n: int = 10
) -> DataFrame:
    """Return each month's ``top_n`` messages by attributed revenue, with their share of its total.

    Monthly totals are aggregated separately so that the ranking can prune each task's rows to its
    top messages before the shuffle.
    """
    attributed_orders = get_order_events(events, catalog, period).filter(
        is_attributed()
    )
    message_revenue = (
        deduplicate_events(attributed_orders, "month", "attributed_message", "value")
        .groupBy("month", "attributed_message")
        .agg(F.count("*").alias("orders"), money_total("value").alias("revenue"))
    )
    monthly_totals = message_revenue.groupBy("month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    rank_window = Window.partitionBy("month").orderBy(
        F.desc("revenue"), "attributed_message"
    )
    return (
        message_revenue.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(monthly_totals, "month")
        .withColumn("revenue_share", percentage("revenue", "month_revenue"))
        .select(
            "month", "place", "attributed_message", "orders", "revenue", "revenue_share"
        )
    )
