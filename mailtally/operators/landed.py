"""Build tables and counters for each nightly run from the valid items in its landed responses.

Aggregation functions accept additional grouping columns as ``group_cols``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.errors import DataQualityError
from mailtally.functions.numbers import deterministic_sum, total
from mailtally.operators.audience import subscribed_before
from mailtally.operators.counters import COUNTERS, Scope
from mailtally.operators.shaping import join_on_keys, union_by_name
from mailtally.settings import Settings


def listing_order() -> Column:
    """Return a sort key that orders landed items across all runs, oldest first."""
    return F.struct("run_date", "response_id", "item_no")


def metric_names(items: DataFrame, *group_cols: str) -> DataFrame:
    """Return the first listed ``name`` for each run and metric id."""
    first_name = F.min_by("name", listing_order()).alias("name")
    return items.groupBy("run_date", F.col("id").alias("metric_id"), *group_cols).agg(
        first_name
    )


def metric_catalogs(items: DataFrame) -> DataFrame:
    """Like ``metric_names``, plus each metric's first ``position`` among the run's items."""
    # The running count sees one row per page, and a collected page is no larger than its raw body.
    pages = items.groupBy("run_date", "response_id").agg(
        F.sort_array(F.collect_list(F.struct("item_no", "id", "name"))).alias("items")
    )
    page_window = Window.partitionBy("run_date").orderBy("response_id")
    numbered = (
        pages.withColumn(
            "before", F.sum(F.size("items")).over(page_window) - F.size("items")
        )
        .select("run_date", "before", F.posexplode("items").alias("index", "item"))
        .withColumn("position", F.col("before") + F.col("index") + 1)
    )
    return numbered.groupBy("run_date", F.col("item.id").alias("metric_id")).agg(
        F.min_by("item.name", "position").alias("name"),
        F.min("position").alias("position"),
    )


def segment_facts(items: DataFrame, *group_cols: str) -> DataFrame:
    """Return each run's segments, listed or not, with their first name and latest profile count."""
    is_listing = F.col("segment_id").isNull()
    return (
        items.groupBy(
            "run_date", F.coalesce("segment_id", "id").alias("segment"), *group_cols
        )
        .agg(
            F.bool_or(is_listing).alias("is_listed"),
            F.min_by("name", F.when(is_listing, listing_order())).alias("name"),
            F.bool_or(~is_listing).alias("has_detail"),
            F.max_by("profile_count", F.when(~is_listing, listing_order())).alias(
                "profile_count"
            ),
        )
        .withColumnRenamed("segment", "segment_id")
    )


def segment_catalogs(items: DataFrame) -> DataFrame:
    """Return ``segment_facts`` for listed segments only."""
    return segment_facts(items).filter("is_listed").drop("is_listed")


def monthly_figures(aggregates: DataFrame, first_month: date) -> DataFrame:
    """Explode each series into one row per ``value``, with its ``month``."""
    # A non-outer explode would make Spark infer filters that parse every series two more times.
    return (
        aggregates.select("*", F.posexplode_outer("figures").alias("index", "value"))
        .filter(F.col("index").isNotNull())
        .withColumn("month", F.add_months(F.lit(first_month), F.col("index")))
        .drop("figures", "index")
    )


def in_scope(focus_message: str | None) -> Column:
    """Whether an aggregate row counts towards the counter that it was requested for.

    The request itself filters for attributed orders, so all order rows are in scope.
    """
    request = F.col("request")
    dimensions = F.col("dimensions")
    focus_counters = [
        c.name for c in COUNTERS if c.scope is Scope.FOCUS and focus_message is not None
    ]
    conversion_counters = [
        c.name for c in COUNTERS if c.metric in (v.ACTIVE_ON_SITE, v.VIEWED_PRODUCT)
    ]
    return (
        F.when(request.isin(focus_counters), dimensions == F.lit([focus_message]))
        .when(request.isin(conversion_counters), dimensions != F.lit([""]))
        .otherwise(True)
    )


def request_totals(
    aggregates: DataFrame, focus_message: str | None, *group_cols: str
) -> DataFrame:
    """Sum the in-scope series into one ``value`` per run, metric and request."""
    scoped_values = F.when(in_scope(focus_message), F.col("figures"))
    return (
        aggregates.withColumn("value", F.explode_outer(scoped_values))
        .groupBy("run_date", "metric_id", "request", *group_cols)
        .agg(deterministic_sum("value").alias("value"))
    )


def consent_counts(profiles: DataFrame, time_zone: str, *group_cols: str) -> DataFrame:
    """Count profiles in each run's full listing and member lists, without deduplicating."""
    in_listing = F.col("segment_id").isNull()
    return profiles.groupBy("run_date", "segment_id", *group_cols).agg(
        F.count_if(in_listing & (F.col("consent") == v.UNSUBSCRIBED)).alias(
            "unsubscribed"
        ),
        F.count("*").alias("members"),
        F.count_if(~in_listing & subscribed_before(F.col("run_date"), time_zone)).alias(
            "existing"
        ),
    )


def event_counters(
    runs: DataFrame, metrics: DataFrame, requests: DataFrame
) -> DataFrame:
    """Compute event counters for each ``run_date`` in ``runs`` from its ``request_totals``.

    A response is included only if its metric name in that run's catalog matches the counter's.
    """
    subtotals = (
        requests.join(metrics, ["run_date", "metric_id"])
        .groupBy("run_date", "request", "name")
        .agg(deterministic_sum("value").alias("value"))
    )
    totals = (
        total("value", where=f"request = '{c.name}' and name = '{c.metric}'").alias(
            c.name
        )
        for c in COUNTERS
    )
    return union_by_name([runs, subtotals]).groupBy("run_date").agg(*totals)


def audience_counters(
    runs: DataFrame,
    metrics: DataFrame,
    segments: DataFrame,
    consent_totals: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute audience counters for each ``run_date`` in ``runs`` from its ``consent_counts``."""
    matching_segments = segments.filter(F.col("name") == settings.segment_name)
    if settings.strict:
        _require_single_mailing_list(runs, matching_segments, settings.segment_name)
    mailing_lists = matching_segments.select(
        "run_date", "segment_id", "profile_count", F.lit(True).alias("is_list")
    )
    per_segment = join_on_keys(
        [consent_totals, mailing_lists], ["run_date", "segment_id"]
    )
    size_expr = "coalesce(profile_count, members, 0)"
    subscribers = total(size_expr, where="is_list")
    new_subscribers = total(f"{size_expr} - coalesce(existing, 0)", where="is_list")

    def zero_if_untracked(metric: str, value: Column) -> Column:
        return F.when(F.bool_or(F.col("name") == metric), value).otherwise(0)

    return (
        union_by_name([runs.withColumn("is_run", F.lit(True)), metrics, per_segment])
        .groupBy("run_date")
        .agg(
            F.bool_or("is_run").alias("is_run"),
            zero_if_untracked(v.UNSUBSCRIBED_FROM_LIST, total("unsubscribed")).alias(
                "unsubscribed_count"
            ),
            zero_if_untracked(v.SUBSCRIBED_TO_LIST, subscribers).alias(
                "subscriber_count"
            ),
            zero_if_untracked(v.SUBSCRIBED_TO_LIST, new_subscribers).alias(
                "new_subscriber_count"
            ),
        )
        .filter("is_run")
        .drop("is_run")
    )


def _require_single_mailing_list(
    runs: DataFrame, matching_segments: DataFrame, name: str
) -> None:
    match_counts = (
        runs.join(matching_segments, "run_date", "left")
        .groupBy("run_date")
        .agg(F.count("name").alias("n"))
    )
    if invalid_run := match_counts.filter(F.col("n") != 1).orderBy("run_date").first():
        raise DataQualityError(
            f"{invalid_run.run_date}: {invalid_run.n} segments are named {name!r}, not one"
        )
