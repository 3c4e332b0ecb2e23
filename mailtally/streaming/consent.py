"""Maintain each profile's current marketing consent from a stream of profile pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.jobs.ingest import quarantine_table
from mailtally.operators.profiles import LISTING_ORDER, get_latest_profile_items
from mailtally.sources.responses import (
    filter_valid_rows,
    consent_items,
    get_quarantine_rows,
)
from mailtally.storage.scratch import cached
from mailtally.storage.table import Table
from mailtally.streaming.runner import run_available_batches

NUM_BUCKETS = 256

_FIELDS = ["consent", "consent_timestamp"]
_SCHEMA = (
    "profile_id string, consent string, consent_timestamp string, "
    "run_date date, response_id bigint, item_no int, bucket int"
)


def consent_table(spark: SparkSession, path: str) -> Table:
    """Return the table of consent and listing order per profile, partitioned by profile ID hash."""
    return Table(spark, path, _SCHEMA, "bucket", rebalance=False)


def track_consent(
    table: Table, pages: DataFrame, num_buckets: int = NUM_BUCKETS
) -> None:
    """Upsert each batch on ``profile_id``, keeping the latest item regardless of arrival order.

    Only buckets with new or updated profiles are rewritten. Choose ``num_buckets`` so that each
    bucket produces one reasonably sized file; it cannot be changed once the table exists.
    """
    quarantine = quarantine_table(table)
    bucket = F.pmod(F.xxhash64("profile_id"), num_buckets).cast("int")
    num_write_tasks = min(num_buckets, table.spark.sparkContext.defaultParallelism)

    def find_changed_buckets(items: DataFrame) -> list[int]:
        batch_buckets = table.partitions_of(items)
        if not table.exists():
            return batch_buckets
        stored = table.read(batch_buckets).select(
            "profile_id", F.struct(*LISTING_ORDER).alias("stored")
        )
        is_newer = F.col("stored").isNull() | (
            F.struct(*LISTING_ORDER) > F.col("stored")
        )
        return table.partitions_of(
            items.join(stored, "profile_id", "left").filter(is_newer)
        )

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(consent_items(batch)) as parsed_items:
            quarantine.merge(
                get_quarantine_rows(parsed_items, "profile_pages"),
                ["response_id", "item_no"],
            )
            items = get_latest_profile_items(
                filter_valid_rows(parsed_items), _FIELDS
            ).withColumn("bucket", bucket)
            if changed_buckets := find_changed_buckets(items):
                combined = table.read(changed_buckets).unionByName(
                    items.filter(F.col("bucket").isin(changed_buckets))
                )
                merged = get_latest_profile_items(combined, _FIELDS).withColumn(
                    "bucket", bucket
                )
                table.replace(
                    merged.repartition(num_write_tasks, "bucket"), changed_buckets
                )

    run_available_batches(pages, process_batch, table, f"{num_buckets} buckets")
