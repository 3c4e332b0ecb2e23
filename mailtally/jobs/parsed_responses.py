"""Cache parsed landed responses as typed, nested Parquet.

Jobs that read the cache skip JSON parsing and scan only the nested fields they use. The table
metadata stores a daily checksum of the response ids and their source files, so a day's cached rows
are invalidated when it receives new responses or is rewritten by a purge.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.functions.dates import local_day
from mailtally.jobs.arrivals import find_changed_days, compute_daily_checksums
from mailtally.schemas import DATE, INPUT_SCHEMAS, extend_struct
from mailtally.sources.responses import parse_responses, parsed_schema
from mailtally.storage.table import Table

_FETCH_DAY = "fetch_day"


class ParsedResponses:
    """Parsed cache of the landed table ``source`` in ``folder``, partitioned by run or fetch date."""

    def __init__(
        self, spark: SparkSession, folder: str, source: str, read_only: bool = False
    ):
        schema = parsed_schema(source)
        self._source = source
        self._day = "run_date"
        if self._day not in INPUT_SCHEMAS[source].names:
            schema = extend_struct(schema, **{_FETCH_DAY: DATE})
            self._day = _FETCH_DAY
        path = f"{folder}/{source}"
        self.table = Table(
            spark, path, schema, self._day, rebalance=False, read_only=read_only
        )

    def _compare(self, landed: DataFrame) -> tuple[dict, list[date], DataFrame | None]:
        """Return the checksums of ``landed``, the missing or stale days, and their parsed rows."""
        if self._day == _FETCH_DAY:
            landed = landed.withColumn(_FETCH_DAY, local_day("fetched_at"))
        fingerprint = F.xxhash64(
            "response_id", "_metadata.file_name", "_metadata.file_size"
        )
        checksums = compute_daily_checksums(
            landed.withColumn("copy", fingerprint), self._day, "copy"
        )
        stale_days = find_changed_days(checksums, self.table.notes.get("parsed", {}))
        parsed = (
            parse_responses(
                landed.filter(F.col(self._day).isin(stale_days)), self._source
            )
            if stale_days
            else None
        )
        return checksums, stale_days, parsed

    def refresh(self, landed: DataFrame) -> None:
        """Parse and store the new or changed days of ``landed``, leaving other partitions as is."""
        checksums, stale_days, parsed = self._compare(landed)
        if stale_days:
            self.table.replace(
                parsed,
                stale_days,
                parsed={**self.table.notes.get("parsed", {}), **checksums},
            )
        elif not self.table.exists():
            self.table.append(self.table.read())

    def in_place_of(self, landed: DataFrame) -> DataFrame:
        """Return ``landed`` parsed, reading up-to-date days from the cache and parsing the rest."""
        checksums, stale_days, parsed = self._compare(landed)
        cached_days = set(map(date.fromisoformat, checksums)) - set(stale_days)
        cached = self.table.required().read(cached_days)
        return (cached.unionByName(parsed) if stale_days else cached).drop(_FETCH_DAY)
