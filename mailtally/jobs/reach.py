"""Daily HyperLogLog sketches of each metric's profiles, for estimating reach over any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.errors import StorageError
from mailtally.functions.dates import local_day
from mailtally.jobs.arrivals import find_changed_days, compute_daily_checksums
from mailtally.operators.sketches import people_sketches
from mailtally.settings import start_of_day
from mailtally.storage.table import Table


def sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the sketch table: a few KiB per metric and day, regardless of audience size."""
    return Table(spark, path, "metric_id string, day date, sketch binary")


def update_sketches(table: Table, events: DataFrame, zone: str) -> None:
    """Merge newly arrived events into the sketches for their event dates in ``zone``.

    Only new or changed ``recorded_at`` days are read in full, and late events can update sketches
    of any age. Adding the same profile again has no effect.
    """
    metadata = table.notes
    if metadata.get("zone", zone) != zone:
        raise StorageError(
            f"{table.folder.path} holds days of {metadata['zone']}, not {zone}"
        )
    recorded_day = local_day("recorded_at")
    stored_checksums = metadata.get("taken_in", {})
    checksums = compute_daily_checksums(events, recorded_day, "event_id")
    if changed_days := find_changed_days(checksums, stored_checksums):
        recent_events = events.filter(
            F.col("recorded_at") >= start_of_day(changed_days[0], "UTC")
        )
        new_sketches = people_sketches(
            recent_events.filter(recorded_day.isin(changed_days)), zone
        )
        by_day = table.read().unionByName(new_sketches).groupBy("metric_id", "day")
        merged = by_day.agg(F.hll_union_agg("sketch").alias("sketch"))
        table.replace(merged, taken_in={**stored_checksums, **checksums}, zone=zone)
