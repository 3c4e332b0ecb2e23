"""Shared event helpers for period filtering, dimension normalization and deduplication."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.operators.catalog import MetricCatalog
from mailtally.settings import Period

DIMENSIONS = ["message", "attributed_message", "attributed_flow", "flow", "bounce_type"]

_DEDUPLICATED_MARKER = "mailtally.no_copies"


def is_metric(*names: str) -> Column:
    """Whether the event's metric name is one of ``names``."""
    return F.col("metric_name").isin(*names)


def is_attributed() -> Column:
    """Whether the platform attributes the event to a message."""
    return F.col("attributed_message") != ""


def has_person() -> Column:
    """Whether the event has a non-null ``profile_id``."""
    return F.col("profile_id").isNotNull()


def has_time() -> Column:
    """Whether the event has a non-null ``event_time``."""
    return F.col("event_time").isNotNull()


def select_events(events: DataFrame, period: Period | None = None) -> DataFrame:
    """Filter events to ``period``, if given, and fill null dimensions with ``''``."""
    if period:
        event_time = F.col("event_time")
        events = events.filter(
            (event_time >= period.starts_at) & (event_time < period.ends_at)
        )
        if "event_date" in events.columns:
            bounds = (
                t.astimezone(timezone.utc).date()
                for t in (period.starts_at, period.ends_at)
            )
            events = events.filter(F.col("event_date").between(*bounds))
    return events.fillna("", DIMENSIONS)


def named_events(
    events: DataFrame,
    catalog: MetricCatalog,
    names: Collection[str],
    period: Period | None = None,
) -> DataFrame:
    """Apply ``select_events``, filter to the given metric names and add ``metric_name``."""
    return catalog.select(select_events(events, period), names)


def mark_deduplicated(events: DataFrame) -> DataFrame:
    """Mark events as already deduplicated, so downstream steps can skip the shuffle by id."""
    return events.withMetadata("event_id", {_DEDUPLICATED_MARKER: True})


def may_have_duplicates(events: DataFrame) -> bool:
    """Whether the events lack the metadata marker set by ``mark_deduplicated``."""
    return not events.schema["event_id"].metadata.get(_DEDUPLICATED_MARKER)


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per event, with ``event_id`` and ``columns``.

    Duplicates are identical in every column, so it is safe to deduplicate after the projection.
    Each task also drops its local duplicates before the shuffle.
    """
    projected = events.select("event_id", *columns)
    return projected.distinct() if may_have_duplicates(projected) else projected


def with_id_bit(events: DataFrame) -> DataFrame:
    """Encode ``event_id`` as a 64-bit word index (``id_word``) and a bit mask (``id_bits``)."""
    return events.withColumns(
        {
            "id_word": F.shiftright("event_id", 6),
            "id_bits": F.expr("shiftleft(1L, int(event_id & 63))"),
        }
    )


def aggregate_id_bitmaps(
    df: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate each group's event ids into bitmap words. ``extra_aggs`` still see duplicate rows.

    Duplicates set the same bit, so ``bit_count(id_bits)`` is an exact distinct count. Ids are
    assigned in arrival order, so for coarse groups each shuffled row covers many events.
    """
    return df.groupBy(*keys, "id_word").agg(
        F.bit_or("id_bits").alias("id_bits"), *extra_aggs
    )


def id_count(condition: Column | None = None) -> Column:
    """Count distinct events in aggregated bitmaps, optionally only where ``condition`` holds."""
    bit_count = F.bit_count("id_bits")
    return F.zeroifnull(
        F.sum(bit_count if condition is None else F.when(condition, bit_count))
    )


def count_by_metric(
    events: DataFrame, keys: Sequence[str], metrics: Mapping[str, str]
) -> DataFrame:
    """Count distinct events per group; ``metrics`` maps output columns to metric names."""
    bitmaps = aggregate_id_bitmaps(with_id_bit(events), [*keys, "metric_name"])
    counts = (
        id_count(is_metric(name)).alias(column) for column, name in metrics.items()
    )
    return bitmaps.groupBy(*keys).agg(*counts)
