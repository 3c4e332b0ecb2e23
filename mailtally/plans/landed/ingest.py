"""Flatten landed API responses and write them to tables.

Each job writes invalid rows to a quarantine table next to its output, or raises in strict mode.
``run_days`` limits a job to specific nightly runs, overwriting those and preserving the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.jobs.ingest import LandingSource, ingest, quarantine_table
from mailtally.operators import landed, timeline
from mailtally.operators.shaping import union_by_name
from mailtally.schemas import LANDED_TABLES
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources import responses
from mailtally.sources.account import Account
from mailtally.storage.scratch import scratch_path
from mailtally.storage.table import Table

_ITEM_COLUMNS = ("response_id", "item_no", "run_date")
_CONSENT_COLUMNS = ("consent", "consent_timestamp")


def metric_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Ingest each run's metric catalog, deduplicating by ID and keeping the first occurrence."""
    pages = Account(spark, data_dir, settings).responses("metric_pages", run_days)
    source = LandingSource("metric_pages", pages, responses.named_items)
    path = target or scratch_path(spark, "metrics")
    return ingest(source, landed.metric_catalogs, path, settings.strict).read()


def segment_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Ingest each run's segments from the segment list and detail responses."""
    pages = Account(spark, data_dir, settings).responses("segment_pages", run_days)
    source = LandingSource("segment_pages", pages, responses.segment_items)
    path = target or scratch_path(spark, "segments")
    return ingest(source, landed.segment_catalogs, path, settings.strict).read()


def profile_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Ingest profiles and their marketing consent from the full profile listing."""

    def transform(df: DataFrame) -> DataFrame:
        return df.select(*_ITEM_COLUMNS, "profile_id", "title", *_CONSENT_COLUMNS)

    pages = Account(spark, data_dir, settings).responses("profile_pages", run_days)
    source = LandingSource(
        "profile_pages", responses.filter_listing_pages(pages), responses.profile_items
    )
    return ingest(
        source, transform, target or scratch_path(spark, "profiles"), settings.strict
    ).read()


def member_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Ingest the members of the fetched segments, with their email, country and consent."""

    def transform(df: DataFrame) -> DataFrame:
        return df.select(
            *_ITEM_COLUMNS,
            "segment_id",
            "profile_id",
            "email",
            "country",
            *_CONSENT_COLUMNS,
        )

    pages = Account(spark, data_dir, settings).responses("profile_pages", run_days)
    source = LandingSource(
        "profile_pages",
        responses.filter_per_segment_pages(pages),
        responses.member_items,
    )
    return ingest(
        source, transform, target or scratch_path(spark, "members"), settings.strict
    ).read()


def aggregate_responses_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Ingest the platform's monthly series in long format, with one value per row."""

    def transform(df: DataFrame) -> DataFrame:
        request_columns = ("run_date", "metric_id", "request", "measurement")
        return landed.monthly_figures(df, settings.period.first_month).selectExpr(
            "response_id",
            "item_no as row_no",
            "month",
            *request_columns,
            "dimensions",
            "value",
        )

    responses_df = Account(spark, data_dir, settings).responses(
        "aggregate_responses", run_days
    )
    source = LandingSource(
        "aggregate_responses", responses_df, responses.aggregate_items
    )
    return ingest(
        source, transform, target or scratch_path(spark, "figures"), settings.strict
    ).read()


def aggregate_rows_validate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Store aggregate rows that contain the requested measurement and return the rejected rows."""
    responses_df = Account(spark, data_dir, settings).responses(
        "aggregate_responses", run_days
    )
    source = LandingSource(
        "aggregate_responses", responses_df, responses.aggregate_items
    )
    path = target or scratch_path(spark, "aggregate-rows")
    table = ingest(source, lambda df: df, path, settings.strict)
    reason = (
        F.when(F.col("item_no") == 0, "not_a_list")
        .otherwise(F.col("reason"))
        .alias("reason")
    )
    row_no = F.col("item_no").alias("row_no")
    return (
        quarantine_table(table)
        .read()
        .select("response_id", row_no, "run_date", "request", reason)
    )


def timeline_pages_ingest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Ingest the entries of all landed timeline pages, with human-readable timestamps."""
    pages = Account(spark, data_dir, settings).responses("timeline_pages")
    source = LandingSource("timeline_pages", pages, responses.timeline_items)
    path = target or scratch_path(spark, "timeline")
    return ingest(source, timeline.landed_entries, path, settings.strict).read()


def timeline_conversion_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Store each fetched timeline page's count, first event and conversion rate."""
    pages = Account(spark, data_dir, settings).responses("timeline_pages")
    source = LandingSource("timeline_pages", pages, responses.timeline_page_heads)
    path = target or scratch_path(spark, "timeline-conversions")
    return ingest(source, timeline.landed_conversions, path, settings.strict).read()


def landed_response_quarantine(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
) -> DataFrame:
    """Quarantine failed fetches from all landed tables, with response bodies, and list them."""
    account = Account(spark, data_dir, settings)
    table = Table(
        spark, target or scratch_path(spark, "quarantine"), responses.QUARANTINE_SCHEMA
    )
    table.replace(
        union_by_name(
            responses.get_quarantine_rows(
                responses.validate_responses(account.responses(source), source), source
            )
            for source in LANDED_TABLES
        )
    )
    return table.read().select("source", "response_id", "fetched_at", "reason")
