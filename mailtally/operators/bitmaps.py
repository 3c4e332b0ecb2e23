"""Sparse bitmaps for exact distinct counts and set operations on profiles.

Profiles have consecutive integer ids. A bitmap stores only its non-zero words, as rows of a
``word`` index and 64 ``bits``. It therefore needs at most one row per profile, and one row per 64
profiles when dense. Union, intersection and difference are computed per word, which distributes
even a single bitmap across all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.numbers import percentage, total
from mailtally.operators.catalog import MetricCatalog

_RESPONSE_METRICS = {
    "mailed": v.RECEIVED,
    "opened": v.OPENED,
    "clicked": v.CLICKED,
    "ordered": v.PLACED_ORDER,
}


def to_bitmap_words(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a bitmap of ``person`` ids for each key."""
    bit_columns = {
        "word": F.shiftright("person", 6),
        "bits": F.expr("shiftleft(1L, int(person & 63))"),
    }
    return union_bitmaps(df.withColumns(bit_columns), keys)


def union_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union the bitmaps within each group of ``keys``."""
    return bitmaps.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))


def bitmap_cardinality(bits: str) -> Column:
    """Return an aggregate that counts the set bits in the SQL expression ``bits``."""
    return total(f"bit_count({bits})")


def bitmap_union_over(bits: str, window: WindowSpec) -> Column:
    """Return the bitwise OR of column ``bits`` over a window partitioned by word."""
    return F.zeroifnull(F.bit_or(bits).over(window))


def monthly_reach(bitmaps: DataFrame) -> DataFrame:
    """Count distinct profiles per metric and ``month`` across all flows, split by prior activity.

    Profiles are ``first_time``, ``retained`` from the previous month, or ``regained`` after a gap.
    """
    month_index = F.year("month") * 12 + F.month("month")
    month_window = Window.partitionBy("metric_id", "word").orderBy(month_index)
    history_columns = {
        "earlier": bitmap_union_over(
            "bits", month_window.rangeBetween(Window.unboundedPreceding, -1)
        ),
        "previous": bitmap_union_over("bits", month_window.rangeBetween(-1, -1)),
    }
    monthly_counts = (
        union_bitmaps(bitmaps, ["metric_id", "month"])
        .withColumns(history_columns)
        .groupBy("metric_id", "month")
        .agg(
            bitmap_cardinality("bits").alias("people"),
            bitmap_cardinality("bits & ~earlier").alias("first_time"),
            bitmap_cardinality("bits & previous").alias("retained"),
            bitmap_cardinality("bits & earlier & ~previous").alias("regained"),
        )
    )
    cumulative_reach = F.sum("first_time").over(
        Window.partitionBy("metric_id").orderBy("month")
    )
    return monthly_counts.withColumn("people_so_far", cumulative_reach)


def exclusive_reach(bitmaps: DataFrame) -> DataFrame:
    """Count total and flow-exclusive profiles per metric and ``flow`` across all months."""
    word_window = Window.partitionBy("metric_id", "word")
    preceding_flows = word_window.orderBy("flow").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        union_bitmaps(bitmaps, ["metric_id", "flow"])
        .withColumn(
            "again",
            F.col("bits").bitwiseAND(bitmap_union_over("bits", preceding_flows)),
        )
        .withColumn("shared", F.bit_or("again").over(word_window))
        .groupBy("metric_id", "flow")
        .agg(
            bitmap_cardinality("bits").alias("people"),
            bitmap_cardinality("bits & ~shared").alias("exclusive_people"),
        )
        .withColumn("exclusive_share", percentage("exclusive_people", "people"))
    )


def recipient_response(bitmaps: DataFrame, catalog: MetricCatalog) -> DataFrame:
    """Count recipients per ``flow`` and ``month``, and how many of them responded that month.

    Opens and clicks must belong to the same flow, while orders count regardless of flow. ``silent``
    counts recipients with no open, click or order.
    """

    def union_metric_bits(metric: str) -> Column:
        return F.zeroifnull(
            F.bit_or(F.when(F.col("metric_name") == metric, F.col("bits")))
        )

    roles = "opener", "clicker", "buyer"
    share_columns = {
        f"{role}_share": percentage(f"{role}s", "recipients") for role in roles
    }
    return (
        catalog.select(bitmaps, list(_RESPONSE_METRICS.values()))
        .groupBy("flow", "month", "word")
        .agg(
            *(
                union_metric_bits(metric).alias(name)
                for name, metric in _RESPONSE_METRICS.items()
            )
        )
        .withColumn(
            "ordered", bitmap_union_over("ordered", Window.partitionBy("month", "word"))
        )
        .filter("mailed != 0")
        .groupBy("flow", "month")
        .agg(
            bitmap_cardinality("mailed").alias("recipients"),
            bitmap_cardinality("mailed & opened").alias("openers"),
            bitmap_cardinality("mailed & clicked").alias("clickers"),
            bitmap_cardinality("mailed & ordered").alias("buyers"),
            bitmap_cardinality("mailed & ~(opened | clicked | ordered)").alias(
                "silent"
            ),
        )
        .withColumns(share_columns)
    )
