"""Ingest landed responses, storing valid rows and quarantining invalid ones."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from mailtally.errors import DataQualityError
from mailtally.sources.responses import (
    QUARANTINE_SCHEMA,
    filter_valid_rows,
    get_quarantine_rows,
)
from mailtally.storage.scratch import staged
from mailtally.storage.table import Table

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LandingSource:
    """Responses from the ``source`` table and the reader that parses and validates them."""

    source: str
    responses: DataFrame
    reader: Transform

    @cached_property
    def checked(self) -> DataFrame:
        return self.reader(self.responses)


def quarantine_table(table: Table) -> Table:
    """Return the table of responses and items rejected from ``table``, partitioned by run date."""
    return table.side_table("quarantine", QUARANTINE_SCHEMA, partition_by="run_date")


def raise_on_invalid_rows(invalid_df: DataFrame) -> None:
    """Raise ``DataQualityError`` with counts by source and reason if there are invalid rows."""
    if error_counts := sorted(invalid_df.groupBy("source", "reason").count().collect()):
        summary = ", ".join(
            f"{count} {reason} in {source}" for source, reason, count in error_counts
        )
        raise DataQualityError(f"strict mode refuses faulty responses: {summary}")


def ingest(
    landing: LandingSource, transform: Transform, path: str, strict: bool
) -> Table:
    """Transform and store valid rows. Quarantine invalid rows, or fail on them in strict mode.

    Reloaded runs are overwritten and other runs are preserved. Each body is parsed only once.
    """
    schema = transform(filter_valid_rows(landing.checked)).schema
    partition_key = "run_date" if "run_date" in schema.names else None
    table = Table(
        landing.responses.sparkSession, path, schema, partition_key, rebalance=False
    )
    quarantine = quarantine_table(table)
    run_dates = quarantine.partitions_of(landing.responses.to(QUARANTINE_SCHEMA))
    with staged(landing.checked) as parsed_df:
        invalid_df = get_quarantine_rows(parsed_df, landing.source)
        if strict:
            raise_on_invalid_rows(invalid_df)
        table.replace(
            transform(filter_valid_rows(parsed_df)),
            run_dates if partition_key else None,
        )
        quarantine.replace(invalid_df, run_dates)
    return table
