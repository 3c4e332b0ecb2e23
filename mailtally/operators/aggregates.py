"""Core aggregation: event count, distinct profiles and value per metric, dimensions and time bucket."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import GRAINS, bucket_start, local_day
from mailtally.functions.numbers import money_total, ratio, total
from mailtally.operators.events import (
    has_person,
    has_time,
    may_have_duplicates,
    aggregate_id_bitmaps,
    select_events,
    with_id_bit,
)
from mailtally.operators.shaping import calendar_buckets, to_series
from mailtally.settings import Period

MEASUREMENT_COLUMNS = {
    v.COUNT: "event_count",
    v.UNIQUE: "unique_count",
    v.SUM_VALUE: "sum_value",
}
MEASUREMENTS = tuple(MEASUREMENT_COLUMNS)

_SERIES_NAMES = {"event_count": "count", "unique_count": "unique", "sum_value": "value"}

# A bucket's position in the monthly bitmask is its grain's first bit plus its start day minus 1.
_GRAIN_BITS = {"month": range(1), "day": range(1, 32), "week": range(32, 63)}


def _bucket_start(grains: Sequence[str]) -> Column:
    """Truncate ``day`` to the row's ``grain``, or leave it unchanged if ``grain`` is null."""
    starts = (
        F.when(F.col("grain") == g, bucket_start(F.col("day"), g)) for g in grains
    )
    return F.coalesce(*starts, "day")


def _first_bit() -> Column:
    return F.coalesce(
        *(F.when(F.col("grain") == g, bits[0]) for g, bits in _GRAIN_BITS.items())
    )


def _pack_buckets_by_month(partials: DataFrame) -> DataFrame:
    """Key profile rows by their bucket's start month, encoding the bucket as a bit in ``buckets``."""
    is_profile = F.col("grain").isNotNull()
    return partials.withColumn(
        "bit", _first_bit() + F.dayofmonth("day") - 1
    ).withColumns(
        {
            "buckets": F.expr("shiftleft(1L, bit)"),
            "grain": F.when(is_profile, "month"),
            "day": F.when(is_profile, bucket_start(F.col("day"), "month")).otherwise(
                F.col("day")
            ),
        }
    )


def _unpack_buckets(partials: DataFrame, grains: Sequence[str]) -> DataFrame:
    """Reverse ``_pack_buckets_by_month``: explode ``buckets`` into one row per profile and bucket."""
    bits = F.lit([bit for g in grains for bit in _GRAIN_BITS[g]])
    grain_cases = (
        F.when(F.col("bit").between(bit_range[0], bit_range[-1]), g)
        for g, bit_range in _GRAIN_BITS.items()
    )
    return (
        partials.withColumn(
            "bit", F.explode_outer(F.when(F.col("grain").isNotNull(), bits))
        )
        .filter("bit is null or getbit(buckets, bit) = 1")
        .withColumn("grain", F.coalesce(*grain_cases))
        .withColumn("day", F.date_add("day", F.zeroifnull(F.col("bit") - _first_bit())))
        .drop("buckets", "bit")
    )


def distinct_parts(
    events: DataFrame,
    keys: Sequence[str],
    grains: Sequence[str],
    measurements: Sequence[str],
) -> DataFrame:
    """Reduce events with a ``day`` column to additive partial aggregates of the measurements.

    A row with a null ``grain`` counts distinct ``events`` with the same ``value``. Any other row
    represents one profile in the bucket of that grain starting on ``day``. A single large shuffle
    deduplicates both events (as bitmap words) and profiles. It is keyed by event ID or profile, so
    a skewed group is distributed across all tasks.

    With multiple grains, a profile's buckets that start in the same month share a row during
    deduplication. One row per bucket would add up to three profile entries per event to a task's
    hash table.
    """
    row_grains = list(grains) if v.UNIQUE in measurements else []
    if set(measurements) != {v.UNIQUE}:
        row_grains.append(None)
    is_event = F.col("grain").isNull()
    needs_dedup = may_have_duplicates(events)
    keep_conditions = {
        "profile_id": ~is_event,
        "id_word": is_event & needs_dedup,
        "id_bits": is_event & needs_dedup,
        "value": is_event & (v.SUM_VALUE in measurements),
    }
    partials = (
        with_id_bit(events)
        .withColumn("grain", F.explode(F.lit(row_grains).cast("array<string>")))
        .withColumn("day", _bucket_start(grains))
        .withColumns(
            {
                name: F.when(condition, F.col(name))
                for name, condition in keep_conditions.items()
            }
        )
    )
    group_keys = [*keys, "grain", "day", "profile_id", "value"]

    def aggregate_partials(df: DataFrame, *extra_aggs: Column) -> DataFrame:
        if needs_dedup:
            return aggregate_id_bitmaps(df, group_keys, *extra_aggs).withColumn(
                "events", F.bit_count("id_bits")
            )
        return df.groupBy(*group_keys).agg(
            F.count_if(is_event).alias("events"), *extra_aggs
        )

    if len(grains) < 2:
        return aggregate_partials(partials)
    packed = aggregate_partials(
        _pack_buckets_by_month(partials), F.bit_or("buckets").alias("buckets")
    )
    return _unpack_buckets(packed, grains)


def _aggregate_measurements(
    events: DataFrame,
    keys: Sequence[str],
    grains: Sequence[str],
    measurements: Sequence[str],
) -> DataFrame:
    """Aggregate events with a ``day`` column by ``keys``, ``grain`` and ``bucket``."""
    if not measurements or set(measurements) - set(MEASUREMENTS):
        raise ValueError(
            f"measurements must be some of {MEASUREMENTS}, got {measurements!r}"
        )
    agg_exprs = {
        v.COUNT: total("events"),
        v.UNIQUE: F.count("profile_id"),
        v.SUM_VALUE: money_total("value * events"),
    }
    target_grains = F.nvl2("grain", F.array("grain"), F.lit(list(grains)))
    return (
        distinct_parts(events, keys, grains, measurements)
        .withColumn("grain", F.explode(target_grains))
        .groupBy(*keys, "grain", _bucket_start(grains).alias("bucket"))
        .agg(
            *(agg_exprs[name].alias(MEASUREMENT_COLUMNS[name]) for name in measurements)
        )
    )


def metric_aggregate(
    events: DataFrame,
    by: Sequence[str] = (),
    measurements: Sequence[str] = MEASUREMENTS,
    *,
    metric_ids: Collection[str] | None = None,
    where: Column | str | None = None,
    period: Period | None = None,
    grain: str = "month",
    zone: str | None = None,
) -> DataFrame:
    """Aggregate events per ``metric_id``, the dimensions in ``by`` and time bucket.

    Duplicate events count once. Distinct profile counts are exact and computed separately per row.

    Args:
        measurements: Any of ``count``, ``unique`` and ``sum_value``.
        metric_ids: The metrics to aggregate; None for all.
        where: An additional event filter, in which a missing dimension is ``''``.
        period: The event time range; None for all events with a timestamp.
        grain: ``day``, ``week`` or ``month``. Also the name of the bucket start date column.
        zone: The time zone of the buckets. Defaults to the period's, or UTC without a period.
    """
    filtered = select_events(events, period).filter(has_time())
    if metric_ids is not None:
        filtered = filtered.filter(F.col("metric_id").isin(list(metric_ids)))
    if where is not None:
        filtered = filtered.filter(where)
    day = local_day("event_time", zone or (period.zone if period else "UTC"))
    aggregated = _aggregate_measurements(
        filtered.withColumn("day", day), ["metric_id", *by], [grain], measurements
    )
    return aggregated.drop("grain").withColumnRenamed("bucket", grain)


def calendar_aggregate(
    events: DataFrame, zone: str, grains: Sequence[str] = GRAINS
) -> DataFrame:
    """Compute all measurements per metric, ``grain`` and ``bucket`` in ``zone``, in a single scan."""
    dated_events = events.filter(has_time()).withColumn(
        "day", local_day("event_time", zone)
    )
    return _aggregate_measurements(
        dated_events, ["metric_id"], sorted(set(grains)), MEASUREMENTS
    )


def as_series(aggregate: DataFrame, period: Period, grain: str = "month") -> DataFrame:
    """Reshape a ``metric_aggregate`` result to one row per group, with zero-filled series and totals."""
    measures = [column for column in aggregate.columns if column in _SERIES_NAMES]
    keys = [column for column in aggregate.columns if column not in (*measures, grain)]

    def sum_series(measure: str) -> Column:
        data_type = aggregate.schema[measure].dataType
        zero = F.lit(0).cast(data_type)
        return F.aggregate(
            f"series.{measure}", zero, lambda acc, x: (acc + x).cast(data_type)
        )

    return to_series(aggregate, keys, grain, calendar_buckets(period, grain)).select(
        *keys,
        *(F.col(f"series.{m}").alias(f"{_SERIES_NAMES[m]}_series") for m in measures),
        *(sum_series(m).alias(f"{_SERIES_NAMES[m]}_total") for m in measures),
    )


def unique_overcount(events: DataFrame, period: Period) -> DataFrame:
    """Compare each metric's distinct profiles counted by message-month, message, month and overall.

    Each profile's active months are stored as a bitmask, so the four distinct counts come from
    successive aggregations instead of four copies of the events.
    """
    day = local_day("event_time", period.zone)
    month_index = (
        (F.year(day) - period.start.year) * 12 + F.month(day) - period.start.month
    )
    month_masks = {
        f"months_{word}": F.expr(
            f"if(month_no div 64 = {word}, shiftleft(1L, month_no % 64), 0)"
        )
        for word in range((period.month_count + 63) // 64)
    }
    merged_masks = [F.bit_or(name).alias(name) for name in month_masks]
    month_count = sum(F.bit_count(name) for name in month_masks)
    return (
        select_events(events, period)
        .filter(has_person())
        .withColumn("month_no", month_index)
        .withColumns(month_masks)
        .groupBy("metric_id", "profile_id", "message")
        .agg(*merged_masks)
        .groupBy("metric_id", "profile_id")
        .agg(
            F.sum(month_count).alias("message_months"),
            F.count("*").alias("messages"),
            *merged_masks,
        )
        .groupBy("metric_id")
        .agg(
            F.sum("message_months").alias("summed_uniques"),
            F.sum("messages").alias("message_uniques"),
            F.sum(month_count).alias("monthly_uniques"),
            F.count("*").alias("people"),
        )
        .withColumn("overcount", ratio("summed_uniques", "people"))
    )
