"""Event timelines, sorted newest first with ties broken by descending event id."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally.functions.dates import (
    format_local_timestamp,
    format_epoch_seconds,
    time_slot,
)
from mailtally.functions.numbers import percentage, two_decimals_text
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import (
    has_time,
    id_count,
    aggregate_id_bitmaps,
    deduplicate_events,
    with_id_bit,
)
from mailtally.storage.scratch import checkpointed

PAGE_SIZE = 50
_SLOT_DURATION = timedelta(minutes=15)
_DISPLAY_COLUMNS = ("event_time", "profile_id", "conversion_count")


def _newest_first() -> list[Column]:
    return [F.desc("event_time"), F.desc("event_id")]


def _validate_page_size(page_size: int) -> int:
    if page_size < 1:
        raise ValueError(f"a page holds at least one event, not {page_size}")
    return page_size


def _at_or_after_slot(slot: int | None) -> Column:
    return F.col("event_time") >= F.timestamp_seconds(
        F.lit(slot).cast("long") * _SLOT_DURATION.seconds
    )


def _first_page_bounds(
    events: DataFrame, page_size: int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each key's latest event (``head``) and the ``oldest`` slot its first page can include.

    The number of distinct id remainders in a time slot is a lower bound on its distinct events.
    This bounds the page's time range from a scan of few columns, with a shuffle bounded by the
    number of slots. Only events in that range then need to be read in full and deduplicated.
    """
    slots = (
        with_id_bit(events.filter(has_time()))
        .groupBy(*keys, time_slot("event_time", _SLOT_DURATION).alias("slot"))
        .agg(
            F.bit_count(F.bit_or("id_bits")).alias("proven"),
            F.max(F.struct("event_time", "event_id")).alias("head"),
        )
    )
    running_count = F.sum("proven").over(
        Window.partitionBy(*keys).orderBy(F.desc("slot"))
    )
    return (
        slots.withColumn("newer", running_count - F.col("proven"))
        .filter(F.col("newer") < _validate_page_size(page_size))
        .groupBy(*keys)
        .agg(F.min("slot").alias("oldest"), F.max("head").alias("head"))
    )


def get_latest_events(
    events: DataFrame, catalog: MetricCatalog, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest ``page_size`` events across all metrics."""
    (oldest_slot,) = _first_page_bounds(events, page_size).select("oldest").first()
    candidates = deduplicate_events(
        events.filter(_at_or_after_slot(oldest_slot)),
        "event_time",
        "metric_id",
        "profile_id",
    )
    page = candidates.orderBy(*_newest_first()).limit(page_size)
    # The unpartitioned window is safe because it covers only one page.
    numbered = page.withColumn(
        "entry_no", F.row_number().over(Window.orderBy(*_newest_first()))
    )
    return catalog.label(numbered).select(
        "entry_no",
        "event_id",
        "metric_id",
        "metric_name",
        "profile_id",
        format_local_timestamp("event_time").alias("time_text"),
    )


def get_first_page_per_metric(
    events: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the first page of each metric that appears in the latest ``page_size`` events.

    Those events are all on the first pages of the ``page_size`` most recently active metrics. Each
    page is therefore built once, and the last two windows process at most ``page_size`` pages.
    """
    metric_id = F.col("metric_id")
    bounds = (
        _first_page_bounds(events, page_size, ["metric_id"])
        .orderBy(F.desc("head"))
        .limit(page_size)
    )
    in_page_bounds = F.lit(False)
    for metric, oldest_slot in bounds.select(metric_id, "oldest").collect():
        in_page_bounds |= (metric_id == metric) & _at_or_after_slot(oldest_slot)

    metric_window = Window.partitionBy(metric_id)
    return (
        deduplicate_events(events.filter(in_page_bounds), metric_id, *_DISPLAY_COLUMNS)
        .withColumn(
            "entry_no", F.row_number().over(metric_window.orderBy(*_newest_first()))
        )
        .filter(F.col("entry_no") <= page_size)
        .withColumn("place", F.row_number().over(Window.orderBy(*_newest_first())))
        .withColumn("best_place", F.min("place").over(metric_window))
        .filter(F.col("best_place") <= page_size)
        .select(metric_id, "entry_no", "event_id", *_DISPLAY_COLUMNS)
    )


def pages(events: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate each metric's full timeline with ``page_size`` events per page.

    Events are range-partitioned evenly to avoid sorting a high-volume metric in one task. An event's
    position is its offset within its partition plus the metric's row count in earlier partitions.
    """
    page_size = _validate_page_size(page_size)
    order_cols = ["metric_id", *_newest_first()]
    # Range boundaries are nondeterministic across evaluations, so checkpoint first.
    partitioned = checkpointed(
        deduplicate_events(events.filter(has_time()), "metric_id", *_DISPLAY_COLUMNS)
        .repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumns(
            {"slice": F.spark_partition_id(), "ticket": F.monotonically_increasing_id()}
        )
    )
    metric_window = Window.partitionBy("metric_id")
    preceding_count = F.sum("length").over(metric_window.orderBy("slice")) - F.col(
        "length"
    )
    offsets = checkpointed(
        partitioned.groupBy("metric_id", "slice")
        .agg(F.count("*").alias("length"), F.min("ticket").alias("first_ticket"))
        .withColumns(
            {
                "shift": preceding_count - F.col("first_ticket"),
                "total": F.sum("length").over(metric_window),
            }
        )
    )
    numbered = partitioned.join(offsets, ["metric_id", "slice"]).selectExpr(
        "*", "ticket + shift as place"
    )
    return numbered.selectExpr(
        "metric_id",
        f"place div {page_size} + 1 as page_no",
        f"int(place % {page_size} + 1) as entry_no",
        f"least(total - (place - place % {page_size}), {page_size}) as page_count",
        "event_id",
        *_DISPLAY_COLUMNS,
    )


def get_latest_event_per_metric(
    events: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return each metric's latest event and its conversion rate.

    The rate is that event's conversions as a percentage of the first page's event count.
    """
    conversions = F.zeroifnull("conversion_count").alias("conversions")
    entry = F.struct("event_time", "event_id", conversions)
    bitmaps = aggregate_id_bitmaps(
        with_id_bit(events.filter(has_time())),
        ["metric_id"],
        F.max(entry).alias("head"),
    )
    return (
        bitmaps.groupBy("metric_id")
        .agg(F.max("head").alias("head"), id_count().alias("event_count"))
        .select(
            "metric_id",
            F.col("head.event_id").alias("head_event_id"),
            format_local_timestamp("head.event_time").alias("head_time"),
            "event_count",
            F.least("event_count", F.lit(_validate_page_size(page_size))).alias(
                "page_count"
            ),
            F.col("head.conversions").alias("conversion_count"),
        )
        .withColumn("conversion_rate", percentage("conversion_count", "page_count"))
    )


def landed_entries(items: DataFrame) -> DataFrame:
    """Return the entries of landed timeline pages with formatted timestamps."""
    return items.select(
        "response_id",
        F.col("item_no").alias("entry_no"),
        "statistic_id",
        format_epoch_seconds(F.col("timestamp")).alias("event_time"),
        F.zeroifnull("conversion_count").alias("conversion_count"),
    )


def landed_conversions(page_heads: DataFrame) -> DataFrame:
    """Return each landed page's first-entry conversions as a percentage of its reported count."""
    return (
        page_heads.select(
            "response_id",
            "metric_id",
            F.col("stated_count").alias("subscriber_count"),
            F.zeroifnull("conversion_count").alias("conversion_count"),
            format_epoch_seconds(F.col("timestamp")).alias("head_time"),
        )
        .withColumn(
            "conversion_rate", percentage("conversion_count", "subscriber_count")
        )
        .withColumn(
            "conversion_text",
            F.concat(two_decimals_text("conversion_rate"), F.lit("%")),
        )
    )
