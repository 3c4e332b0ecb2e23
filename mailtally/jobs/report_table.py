"""Maintain the report table: schema evolution, upserts and deduplication.

The table grows by only two rows a day, so every change is a full overwrite.
"""

from __future__ import annotations

import logging
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from mailtally.errors import DataQualityError, StorageError
from mailtally.operators.report_history import (
    find_conflicting_keys,
    compact_batches,
    upsert,
)
from mailtally.schemas import REPORT, REPORT_KEY
from mailtally.sources.account import Account
from mailtally.storage.catalog import CatalogTable
from mailtally.storage.scratch import staged
from mailtally.storage.table import Table

log = logging.getLogger(__name__)


class SchemaState(Enum):
    """The outcome of ``ensure_schema``."""

    CREATED = "created"
    CHANGED = "changed"
    ALREADY_RIGHT = "already right"


def report_table(
    spark: SparkSession, path: str, read_only: bool = False
) -> CatalogTable:
    """Return the report table at ``path``, which may not exist yet."""
    return CatalogTable(spark, path, REPORT, read_only=read_only)


def rejected_batches_table(report: Table) -> Table:
    """Return the side table of rejected batches and their conflicting keys."""
    return report.side_table("refused", "batch_id bigint, date string, title string")


def ensure_schema(report: Table, initial_rows: DataFrame | None = None) -> SchemaState:
    """Create the table, seeded with ``initial_rows`` if given, or migrate it to the declared schema.

    Columns are matched by name, and added columns are null. A stored column that is not declared
    raises an error, since dropping it would lose data.
    """
    if not report.exists():
        report.replace(report.read() if initial_rows is None else initial_rows)
        state = SchemaState.CREATED
    elif (stored := report.as_stored()).dtypes == report.read().dtypes:
        state = SchemaState.ALREADY_RIGHT
    elif undeclared := sorted(set(stored.columns) - set(report.schema.names)):
        raise StorageError(
            f"{report.folder.path} has the undeclared columns {undeclared}"
        )
    else:
        report.replace(stored.to(report.schema))
        state = SchemaState.CHANGED
    log.info("report table %s: %s", report.folder.path, state.value)
    return state


def evolve_in_catalog(report: CatalogTable, table_name: str) -> SchemaState:
    """Evolve the schema like ``ensure_schema``, for readers of the catalog table ``table_name``.

    Columns are added with ``ALTER TABLE``, so files are rewritten only if a column's type changes.
    """
    state = SchemaState.ALREADY_RIGHT
    if not report.exists() or not set(report.as_stored().dtypes) <= set(
        report.read().dtypes
    ):
        state = ensure_schema(report)
    if added_columns := report.enter(table_name):
        state = SchemaState.CHANGED
    log.info(
        "report table %s: %s, added columns %s", table_name, state.value, added_columns
    )
    return state


def open_report(account: Account, path: str) -> Table:
    """Open the report table for merging. A new table is seeded from the account's report history."""
    report = report_table(account.spark, path)
    ensure_schema(
        report,
        account.read("report_history") if account.has("report_history") else None,
    )
    return report


def merge_batch(report: Table, batch: DataFrame) -> None:
    """Stage a batch, check that no key has conflicting rows, and upsert it into the report."""
    with staged(batch) as staged_batch:
        if conflict := find_conflicting_keys(staged_batch).orderBy(*REPORT_KEY).first():
            raise DataQualityError(
                f"the batch has differing rows for the key {tuple(conflict)}"
            )
        report.replace(upsert(report.read(), staged_batch))


def merge_corrections(report: Table, batches: DataFrame) -> None:
    """Upsert batches in ascending ``batch_id`` order, rejecting any batch with conflicting rows.

    Accepted batches are compacted and merged atomically, so either all or none are visible.
    """
    with staged(find_conflicting_keys(batches, "batch_id")) as conflicts:
        rejected_batches_table(report).merge(conflicts, ["batch_id"])
        accepted = batches.join(conflicts, "batch_id", "left_anti")
        report.replace(upsert(report.read(), compact_batches(accepted)))


def deduplicate(report: Table) -> None:
    """Rewrite the table without exact duplicates. Distinct rows that share a key are kept."""
    report.replace(report.read().distinct())
