"""Detect which days of an input table have changed since a job last loaded them.

A high-water mark would miss late-arriving files that contain older rows. Daily checksums catch
them and only require scanning two narrow columns.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Checksums = Mapping[str, object]


def compute_daily_checksums(
    df: DataFrame, day: Column | str, id_column: str
) -> Checksums:
    """Return a checksum of each day's row ids, keyed by ISO date string."""
    daily_df = df.groupBy(day).agg(F.count("*"), F.sum(F.hash(id_column)))
    return {
        str(date_): f"{count}:{hash_sum}"
        for date_, count, hash_sum in daily_df.collect()
    }


def find_changed_days(current: Checksums, previous: Checksums) -> list[date]:
    """Return new or changed days in ascending order. Deleted days are ignored."""
    return sorted(
        date.fromisoformat(day) for day in current if current[day] != previous.get(day)
    )
