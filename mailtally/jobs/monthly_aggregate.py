"""Incrementally maintain the monthly aggregate, at a cost proportional to the size of each load.

A load is all events recorded in one month. Distinct profile counts are not additive across loads,
so each group's profiles are stored as a bitmap, with each bit attributed to the load that first set
it. Each aggregate row stores the contribution of every load. Reapplying a load overwrites its own
contribution, so interrupted or repeated runs never double count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.errors import StorageError
from mailtally.functions.dates import local_month
from mailtally.functions.numbers import money_total, total
from mailtally.jobs.arrivals import find_changed_days
from mailtally.jobs.people_sets import GROUP_KEYS, GROUP_SCHEMA, ProfileSets
from mailtally.operators.aggregates import MEASUREMENTS, distinct_parts
from mailtally.operators.events import has_person, select_events
from mailtally.operators.shaping import union_by_name
from mailtally.settings import Period, start_of_day
from mailtally.storage.scratch import ScratchSpace
from mailtally.storage.table import Table

_SCHEMA = (
    f"{GROUP_SCHEMA}, event_count bigint, unique_count bigint, sum_value decimal(28,2), "
    "last_load date, "
    "shares array<struct<load: date, events: bigint, people: bigint, value: decimal(28,2)>>"
)


def monthly_aggregate_table(spark: SparkSession, path: str) -> Table:
    """Return the aggregate by metric, flow and month, partitioned for per-month overwrites."""
    return Table(spark, path, _SCHEMA, "month", rebalance=False)


def _aggregate_by_load(
    events: DataFrame, period: Period, loads: Sequence[date] | None
) -> DataFrame:
    """Aggregate distinct events and profiles by group and ``load``."""
    month = local_month("event_time", period.zone)
    dated_events = select_events(events, period).withColumns(
        {"load": local_month("recorded_at"), "day": month}
    )
    if loads is not None:
        months = [day.replace(day=1) for day in loads]
        since = start_of_day(min(months, default=period.start), "UTC")
        dated_events = dated_events.filter(
            (F.col("recorded_at") >= since) & F.col("load").isin(months)
        )
    partials = distinct_parts(
        dated_events, ["load", "metric_id", "flow"], ["month"], MEASUREMENTS
    )
    columns = "load", *GROUP_KEYS, "profile_id", "events", "value"
    return (
        partials.withColumnRenamed("day", "month")
        .select(*columns)
        .sortWithinPartitions("load")
    )


def _sum_aggregations() -> dict[str, Column]:
    return {
        "events": total("events"),
        "people": total("people"),
        "value": money_total("value"),
    }


def _compute_load_contributions(
    partials: DataFrame, bitmap_words: DataFrame
) -> DataFrame:
    """Sum the events, new profiles and value that each ``load`` contributes to each group."""
    measure_dfs = [
        partials.selectExpr(
            *GROUP_KEYS, "load", "events", "cast(value * events as decimal(28,2)) value"
        ),
        bitmap_words.select(*GROUP_KEYS, "load", F.bit_count("own").alias("people")),
    ]
    return (
        union_by_name(measure_dfs)
        .groupBy(*GROUP_KEYS, "load")
        .agg(*(expr.alias(name) for name, expr in _sum_aggregations().items()))
    )


def _merge_load_contributions(
    existing: DataFrame, contributions: DataFrame, loads: list[date]
) -> DataFrame:
    """Upsert the contributions of ``loads`` into the ``existing`` rows and recompute the totals."""
    in_loads = F.col("load").isin(loads)
    sums = _sum_aggregations()
    unchanged = existing.select(*GROUP_KEYS, F.inline("shares")).filter(~in_loads)
    by_group = unchanged.unionByName(contributions.filter(in_loads)).groupBy(
        *GROUP_KEYS
    )
    return by_group.agg(
        sums["events"].alias("event_count"),
        sums["people"].alias("unique_count"),
        sums["value"].alias("sum_value"),
        F.max("load").alias("last_load"),
        F.sort_array(F.collect_list(F.struct("load", *sums))).alias("shares"),
    )


def merge_loads(
    aggregate: Table,
    events: DataFrame,
    period: Period,
    loads: Sequence[date] | None = None,
    at_once: bool = False,
) -> None:
    """Merge the monthly loads containing the dates in ``loads`` (default: all), oldest first.

    Events are scanned once. Loads with no new events since they were applied are skipped, and
    unaffected months are not rewritten. Merging a backlog with ``at_once`` produces the same table,
    but rewrites each month once instead of once per load.
    """
    metadata = aggregate.notes
    if (stored_period := metadata.get("period", str(period))) != str(period):
        raise StorageError(
            f"{aggregate.folder.path} was built for {stored_period}, not for {period}"
        )
    profile_sets = ProfileSets(aggregate)
    applied = dict(metadata.get("applied", {}))
    if applied and not profile_sets.bitmaps.exists():
        raise StorageError(
            f"{aggregate.folder.path} lacks its bitmaps; build it in a new folder"
        )

    with ScratchSpace() as scratch:
        partials = scratch.write(_aggregate_by_load(events, period, loads))
        load_stats = (
            partials.groupBy("load")
            .agg(F.sum("events"), F.collect_set("month"))
            .collect()
        )
        event_counts = {str(load): count for load, count, _ in load_stats}
        months_by_load = {load: months for load, _, months in load_stats}
        if not (pending := find_changed_days(event_counts, applied)):
            return
        bitmap_words = profile_sets.add(
            partials.filter(F.col("load").isin(pending) & has_person()), scratch
        )
        contributions = scratch.write(
            _compute_load_contributions(partials, bitmap_words).filter(
                F.col("load").isin(pending)
            )
        )
        for batch in [pending] if at_once else [[load] for load in pending]:
            months = {month for load in batch for month in months_by_load[load]}
            applied |= {str(load): event_counts[str(load)] for load in batch}
            merged = _merge_load_contributions(
                aggregate.read(months), contributions, batch
            )
            aggregate.replace(merged, months, applied=applied, period=str(period))
