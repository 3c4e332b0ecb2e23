"""Audit landed API responses for completeness, restatements and consistency with raw events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.operators import crawls, landed, reconciliation, retries
from mailtally.operators.shaping import union_by_name
from mailtally.schemas import FETCH_METADATA, LANDED_TABLES, STRING, extend_struct
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account
from mailtally.sources.responses import (
    filter_valid_rows,
    aggregate_items,
    extract_page_links,
    validate_responses,
)
from mailtally.storage.scratch import checkpointed, scratch_path, staged
from mailtally.storage.table import Table


def _extract_monthly_figures(responses: DataFrame, settings: Settings) -> DataFrame:
    return landed.monthly_figures(
        filter_valid_rows(aggregate_items(responses)), settings.period.first_month
    )


def aggregate_restatements(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find monthly figures that the platform restated between consecutive nightly runs."""
    responses = Account(spark, data_dir, settings).responses("aggregate_responses")
    return reconciliation.find_restatements(
        _extract_monthly_figures(responses, settings)
    )


def aggregate_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the platform's latest per-message figures with those computed from raw events."""
    account = Account(spark, data_dir, settings)
    all_responses = account.responses("aggregate_responses")
    responses = reconciliation.latest_per_message_responses(all_responses)
    figures = _extract_monthly_figures(responses, settings)
    return reconciliation.reconcile_with_events(
        responses, figures, account.events, settings.period
    )


def page_chain_walk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Order landed profile pages by pagination link and flag whether each crawl is complete."""
    pages = Account(spark, data_dir, settings).responses("profile_pages")
    return crawls.traverse_page_chains(filter_valid_rows(extract_page_links(pages)))


def landed_lost_responses(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    retry_window: timedelta = retries.RETRY_WINDOW,
) -> DataFrame:
    """List each failed fetch with its successful retry, or flag it as lost if there is none.

    Overwrites the table at ``target`` with the lost fetches and their request parameters so they
    can be refetched. Strict mode raises if any are lost, after writing the table.
    """
    account = Account(spark, data_dir, settings)
    schema = extend_struct(FETCH_METADATA, source=STRING, reason=STRING)
    validated = union_by_name(
        validate_responses(account.responses(source), source).withColumn(
            "source", F.lit(source)
        )
        for source in LANDED_TABLES
    )
    with staged(validated.select(schema.names)) as fetch_results:
        failed_fetches = checkpointed(
            retries.find_failed_fetches(fetch_results, retry_window)
        )
    refetch_table = Table(spark, target or scratch_path(spark, "lost"), schema)
    refetch_table.replace(failed_fetches.filter("lost"))
    if settings.strict:
        retries.validate_no_lost_responses(refetch_table.read())
    return failed_fetches.select(
        "source", "response_id", "run_date", "reason", "recovered_by", "lost"
    )
