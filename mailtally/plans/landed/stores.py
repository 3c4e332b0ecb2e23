"""Load and parse the platform's API responses into the tables that downstream jobs read."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.functions.numbers import total
from mailtally.jobs.parsed_responses import ParsedResponses
from mailtally.jobs.raw_load import FILES_PER_BATCH, LandedStore, load_raw_files
from mailtally.operators.shaping import union_by_name
from mailtally.schemas import LANDED_TABLES
from mailtally.sources import responses
from mailtally.sources.account import Account
from mailtally.storage.scratch import scratch_path


def raw_response_files_load(
    spark: SparkSession,
    raw_dir: str,
    target: str | None = None,
    from_paths: bool = False,
    files_per_batch: int = FILES_PER_BATCH,
    strict: bool = False,
    drops: Sequence[str] | None = None,
) -> DataFrame:
    """Load raw response files (one body per file) into landed tables and list all loaded files.

    ``target`` can then be the ``data_dir`` of the ingest jobs and ``landed_report_load``. Request
    metadata comes from fetch logs or, with ``from_paths``, from each file's path. ``drops`` limits
    the scan to specific directories, such as the latest nightly drop, to avoid a full history scan.
    """
    store = LandedStore(spark, target or scratch_path(spark, "landed"))
    load_raw_files(store, raw_dir, from_paths, files_per_batch, strict, drops)
    return store.ledger.read().drop("path")


def landed_responses_parse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse new landed responses into a typed store and summarize the store by source and run.

    Jobs with ``Settings.parsed_responses`` set to this store skip JSON parsing for its runs.
    """
    account = Account(spark, data_dir)
    store_dir = target or scratch_path(spark, "parsed")
    item_counts = []
    for source in LANDED_TABLES:
        store = ParsedResponses(spark, store_dir, source)
        store.refresh(account.read(source))
        summary_columns = {"source": F.lit(source), "items": F.array_size("items")}
        item_counts.append(store.table.read().withColumns(summary_columns))
    agg_exprs = {
        "responses": F.count("*"),
        "bad_responses": F.count("fault"),
        "items": total("items"),
    }
    return (
        union_by_name(item_counts)
        .groupBy("source", "run_date")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )


def landed_profile_fields(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fields: Sequence[str] = ("location.city", "subscriptions.email.marketing.consent"),
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Read the selected fields of every landed profile from the typed store at ``target``.

    Runs missing from the store are parsed into it first. Other fields are pruned from the read.
    """
    pages = Account(spark, data_dir).read("profile_pages", run_days)
    store = ParsedResponses(
        spark, target or scratch_path(spark, "parsed"), "profile_pages"
    )
    store.refresh(pages)
    profiles = responses.filter_valid_rows(
        responses.parse_profiles(store.table.read(run_days), *fields)
    )
    field_names = (path.rpartition(".")[2] for path in fields)
    return profiles.select(
        "response_id", "item_no", "run_date", "segment_id", "profile_id", *field_names
    )
