"""Purge erased profiles from stored tables and keep durable audit records (receipts).

Receipts are written before any table is modified. They preserve the ids and counts that could not
be recovered after a partial purge, and ensure that later purges check the same profiles again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.errors import StorageError
from mailtally.functions.numbers import total
from mailtally.jobs.raw_load import landed_table
from mailtally.operators import erasure
from mailtally.operators.erasure import RECORD_COUNT_COLUMNS
from mailtally.schemas import INPUT_SCHEMAS, LONG, STRING, build_struct
from mailtally.sources.account import Account
from mailtally.sources.responses import parse_profiles
from mailtally.storage.scratch import ScratchSpace
from mailtally.storage.table import Table

_RECEIPT_SCHEMA = build_struct(
    profile_id=STRING, purge=LONG, **dict.fromkeys(RECORD_COUNT_COLUMNS, LONG)
)
_UNPURGED_SCHEMA = "response_id bigint, reason string, run_date date"


class ProfileKeyedTable(Table):
    """An unpartitioned table with a ``profile_id`` column."""

    def locate(self, profile_ids_df: DataFrame) -> DataFrame:
        """Return the ``row_count`` per ``profile_id`` and ``file_name`` for the given profiles."""
        file_name = F.col("_metadata.file_name") if self._entries() else F.lit("")
        profile_files_df = self.read().select(
            "profile_id", file_name.alias("file_name")
        )
        counts_df = profile_files_df.groupBy("profile_id", "file_name").agg(
            F.count("*").alias("row_count")
        )
        return counts_df.join(profile_ids_df, "profile_id", "left_semi")

    def purge(
        self,
        profile_ids_df: DataFrame,
        locations_df: DataFrame,
        transform: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Rewrite the files listed in ``locations_df`` with ``transform(df, profile_ids_df)``."""
        files = [
            name for (name,) in locations_df.select("file_name").distinct().collect()
        ]
        df = self.spark.read.schema(self.schema).parquet(
            *((self.folder / f).path for f in files)
        )
        staging_dir = self._stage(transform(df, profile_ids_df))
        self._swap_in(staging_dir, (self.folder / staging_dir).names(), files, {})


class PersonalDataTables:
    """The ``events``, ``members`` and ``pages`` tables, in a directory also usable as ``data_dir``.

    Attributes:
        receipts: The record counts found per profile by each purge.
        unpurged: Invalid pages that cannot be parsed and may still contain any profile's data.
    """

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self.events, self.members = (
            ProfileKeyedTable(spark, f"{base_dir}/{name}.parquet", INPUT_SCHEMAS[name])
            for name in ("email_events", "segment_members")
        )
        self.pages = landed_table(spark, base_dir, "profile_pages")
        self.receipts = Table(
            spark, f"{base_dir}/_erased", _RECEIPT_SCHEMA, "purge", rebalance=False
        )
        self.unpurged = Table(
            spark, f"{base_dir}/_unpurged", _UNPURGED_SCHEMA, "run_date"
        )

    def take_over(self, account: Account) -> None:
        """Initialize any missing tables by copying them from ``account``."""
        names = "email_events", "segment_members", "profile_pages"
        for table, name in zip((self.events, self.members, self.pages), names):
            if not table.exists():
                table.replace(account.read(name))

    def traces_of(self, profile_ids_df: DataFrame) -> DataFrame:
        """Rescan the tables and count the records for each given profile."""
        items_df = parse_profiles(self.pages.read())
        return erasure.count_profile_records(
            profile_ids_df, self.events.read(), self.members.read(), items_df
        )

    def receipt(self) -> DataFrame:
        """Return the total records modified or deleted per erased profile across all purges."""
        sums = (total(name).alias(name) for name in RECORD_COUNT_COLUMNS)
        return self.receipts.read().groupBy("profile_id").agg(*sums)


def purge(tables: PersonalDataTables, erased_df: DataFrame) -> None:
    """Purge each ``profile_id`` in ``erased_df`` or in an earlier purge, then verify the result.

    Only the affected files and page partitions are rewritten. Each table commits its new files in
    a single swap, which is completed on restart if interrupted. One scan per table yields both the
    receipts and the locations to rewrite. The final verification is an independent full scan.
    """
    purge_number = tables.unpurged.notes.get("purges", 0)
    receipts_df = tables.receipts.read()
    has_records = F.greatest(*RECORD_COUNT_COLUMNS) > 0
    with ScratchSpace() as scratch:
        all_ids_df = erased_df.select("profile_id").union(
            receipts_df.select("profile_id")
        )
        profile_ids_df = scratch.write(all_ids_df.dropna().distinct())
        columns = "response_id", "item_no", "profile_id", "reason", "run_date"
        parsed_df = parse_profiles(tables.pages.read()).select(*columns)
        items_df = scratch.write(erasure.affected_items(parsed_df, profile_ids_df))
        event_locations_df = scratch.write(tables.events.locate(profile_ids_df))
        member_locations_df = scratch.write(tables.members.locate(profile_ids_df))
        counts_df = scratch.write(
            erasure.count_profile_records(
                profile_ids_df, event_locations_df, member_locations_df, items_df
            )
        )

        new_unmatched_df = counts_df.filter(~has_records).join(
            receipts_df, "profile_id", "left_anti"
        )
        new_receipts_df = (
            counts_df.filter(has_records)
            .unionByName(new_unmatched_df)
            .withColumn("purge", F.lit(purge_number))
        )
        tables.receipts.append(tables.receipts.lacking(new_receipts_df, "profile_id"))

        event_count, member_count, page_item_count = counts_df.agg(
            *map(total, RECORD_COUNT_COLUMNS)
        ).first()
        if event_count:
            tables.events.purge(profile_ids_df, event_locations_df, erasure.anonymised)
        if member_count:
            tables.members.purge(
                profile_ids_df, member_locations_df, erasure.without_people
            )
        if page_item_count:
            items_by_page = items_df.filter("item_no > 0").groupBy(
                "run_date", "response_id"
            )
            positions_df = scratch.write(
                items_by_page.agg(F.collect_list("item_no").alias("item_nos"))
            )
            run_dates = tables.pages.partitions_of(positions_df)
            purged_df = erasure.without_items(
                tables.pages.read(run_dates), positions_df.drop("run_date")
            )
            tables.pages.replace(purged_df, run_dates)
        has_changes = event_count or member_count or page_item_count
        if has_changes and (
            remaining_count := tables.traces_of(profile_ids_df)
            .filter(has_records)
            .count()
        ):
            raise StorageError(
                f"{remaining_count} erased people are still in the stored tables"
            )

        invalid_pages_df = tables.unpurged.lacking(
            items_df.filter("item_no = 0"), "response_id"
        )
        tables.unpurged.append(invalid_pages_df, purges=purge_number + 1)
