"""Find the events for a timeline page by scanning event log date partitions, newest first."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.jobs.event_loads import read_logged_events
from mailtally.storage.table import Table


def _event_date_since(start_date: date) -> Column:
    return (
        F.isnotnull("event_date")
        if start_date == date.min
        else F.col("event_date") >= start_date
    )


class LatestEventsReader:
    """Reader for the latest events in the log, optionally ``before`` a cutoff timestamp.

    Counts events in batches of date partitions, doubling the batch size until the pages are full.
    Cost scales with the partitions a page spans, and files in older partitions are never listed.
    """

    def __init__(self, event_log: Table, before: datetime | None = None) -> None:
        self._log, self._before = event_log, before
        max_date = before.astimezone(timezone.utc).date() if before else date.max
        days = (
            date.fromisoformat(name.partition("=")[2])
            for name in event_log.folder.names()
        )
        # The date.min sentinel covers quarantined events that predate the first partition.
        self._days = [
            *sorted((day for day in days if day <= max_date), reverse=True),
            date.min,
        ]

    def _events(self, start: int, stop: int) -> DataFrame:
        """Read a slice of partitions, plus quarantined events up to the next newer partition."""
        days = self._days[start:stop]
        events_df = read_logged_events(self._log, days).filter(
            _event_date_since(days[-1])
        )
        if start:
            events_df = events_df.filter(~_event_date_since(self._days[start - 1]))
        return (
            events_df.filter(F.col("event_time") < self._before)
            if self._before
            else events_df
        )

    def _holding(
        self, key: Column, key_values: Collection, page_size: int
    ) -> DataFrame:
        """Read the fewest partitions that contain the latest ``page_size`` events per key value."""
        remaining_by_key = dict.fromkeys(key_values, page_size)
        scan_depths = dict.fromkeys(key_values, len(self._days))
        start = 0
        while remaining_by_key and start < len(self._days):
            stop = 2 * start + 1
            batch_df = self._events(start, stop).filter(key.isin(*remaining_by_key))
            counts = batch_df.groupBy("event_date", key).count().collect()
            for day, value, count in sorted(counts, reverse=True):
                if (remaining := remaining_by_key.pop(value, None)) is None:
                    continue
                if count < remaining:
                    remaining_by_key[value] = remaining - count
                else:
                    scan_depths[value] = 1 + sum(
                        partition_date > day for partition_date in self._days
                    )
            start = stop

        predicate = F.lit(False)
        for value, depth in scan_depths.items():
            predicate |= (key == value) & _event_date_since(self._days[depth - 1])
        return self._events(0, max(scan_depths.values(), default=1)).filter(predicate)

    def for_page(self, page_size: int, metric_id: str | None = None) -> DataFrame:
        """Return a superset of the latest ``page_size`` events, optionally for a single metric."""
        if metric_id is None:
            return self._holding(F.lit("all"), ["all"], page_size)
        return self._holding(F.col("metric_id"), [metric_id], page_size)

    def for_fanout(self, page_size: int) -> DataFrame:
        """Return a superset of the first page of each metric found on the overall first page."""
        page_df = (
            self.for_page(page_size)
            .orderBy(F.desc("event_time"), F.desc("event_id"))
            .limit(page_size)
        )
        metric_ids = {
            metric_id for (metric_id,) in page_df.select("metric_id").collect()
        }
        return self._holding(F.col("metric_id"), metric_ids, page_size)
