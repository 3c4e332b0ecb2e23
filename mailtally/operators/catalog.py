"""Enrich events with metric names."""

from __future__ import annotations

from collections.abc import Collection
from functools import cached_property
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.operators.skew import salted_join

SMALL_CATALOG_ROWS = 10_000


class MetricCatalog:
    """Lookup from metric id to name. An id listed more than once keeps its first name.

    An account has a few dozen metrics, and deliveries alone are nearly half of all events, so
    shuffling events by metric would be both wasteful and skewed. A listing with at most
    ``small_rows`` rows is therefore broadcast or inlined as literals to avoid a shuffle. A larger
    one uses a salted join to handle hot keys.
    """

    def __init__(
        self, listing: DataFrame, small_rows: int = SMALL_CATALOG_ROWS
    ) -> None:
        self._listing = listing
        self._small_rows = small_rows

    @cached_property
    def names(self) -> DataFrame:
        """One row per ``metric_id``, with its ``metric_name``."""
        first_name = F.min_by("name", "position").alias("metric_name")
        return self._listing.groupBy("metric_id").agg(first_name)

    @cached_property
    def _small(self) -> dict[str, str | None] | None:
        """Driver-side mapping of id to name, or None if the listing exceeds ``small_rows``."""
        rows = self._listing.orderBy("position").take(self._small_rows + 1)
        if len(rows) > self._small_rows:
            return None
        return {row.metric_id: row.name for row in reversed(rows)}

    def lists(self, name: str) -> bool:
        """Return whether the catalog contains a metric with this name."""
        if self._small is None:
            return not self.names.filter(F.col("metric_name") == name).isEmpty()
        return name in self._small.values()

    def label(self, events: DataFrame) -> DataFrame:
        """Add ``metric_name`` and ``metric_listed`` (false for unknown ids) to every event."""
        lookup = self.names.withColumn("metric_listed", F.lit(True))
        return self._joined(events, lookup, "left").fillna({"metric_listed": False})

    def select(self, events: DataFrame, names: Collection[str]) -> DataFrame:
        """Filter events to the named metrics, with predicate pushdown, and add ``metric_name``."""
        if self._small is None:
            lookup = self.names.filter(F.col("metric_name").isin(*names))
            return self._joined(events, lookup, "inner")
        ids_by_name = {
            name: [i for i, listed_name in self._small.items() if listed_name == name]
            for name in names
        }
        metric_id = F.col("metric_id")
        metric_name = F.coalesce(
            *(F.when(metric_id.isin(ids_by_name[name]), name) for name in ids_by_name)
        )
        selected_ids = [i for name in ids_by_name for i in ids_by_name[name]]
        return events.filter(metric_id.isin(selected_ids)).withColumn(
            "metric_name", metric_name
        )

    def _joined(
        self, events: DataFrame, lookup: DataFrame, how: Literal["inner", "left"]
    ) -> DataFrame:
        events = events.drop("metric_name")
        if self._small is not None:
            return events.join(F.broadcast(lookup), "metric_id", how)
        if events.isStreaming:
            return events.join(lookup, "metric_id", how)
        return salted_join(events, lookup, ["metric_id"], how)
