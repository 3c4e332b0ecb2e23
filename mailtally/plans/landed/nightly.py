"""Build the nightly report from landed API responses, for accounts without a raw event feed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailtally.jobs.ingest import quarantine_table, raise_on_invalid_rows
from mailtally.jobs.report_table import merge_batch, open_report
from mailtally.operators import completeness, landed, retries, shortfall
from mailtally.operators.report import report_rows
from mailtally.operators.shaping import join_on_keys, union_by_name
from mailtally.schemas import FETCH_METADATA, STRING, extend_struct
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources import responses
from mailtally.sources.account import Account
from mailtally.storage.scratch import checkpointed, scratch_path, staged

_READERS = {
    "metric_pages": responses.named_items,
    "aggregate_responses": responses.aggregate_items,
    "profile_pages": responses.consent_items,
    "segment_pages": responses.segment_items,
}


def _aggregate_items(
    source: str, items: DataFrame, settings: Settings, *by: str
) -> DataFrame:
    """Aggregate a source's items for the report, summing map-side in the tasks that parse them."""
    if source == "metric_pages":
        return landed.metric_names(items, *by)
    if source == "aggregate_responses":
        return landed.request_totals(items, settings.focus_message, *by)
    if source == "profile_pages":
        return landed.consent_counts(items, settings.zone, *by)
    return landed.segment_facts(items, *by)


def _compute_subtotals(
    account: Account, run_days: Sequence[date] | None, *sources: str
) -> dict[str, DataFrame]:
    """Aggregate each source's valid items. Strict mode raises on any invalid item."""
    items_by_source = {
        source: _READERS[source](account.responses(source, run_days))
        for source in sources
    }
    if account.settings.strict:
        raise_on_invalid_rows(
            union_by_name(
                responses.get_quarantine_rows(df, source)
                for source, df in items_by_source.items()
            )
        )
    return {
        source: _aggregate_items(
            source, responses.filter_valid_rows(df), account.settings
        )
        for source, df in items_by_source.items()
    }


def _compute_subtotals_with_faults(
    account: Account, run_days: Sequence[date] | None, source: str
) -> DataFrame:
    """Compute a source's subtotals and a ``fault`` row per invalid item in a single pass."""
    validated = responses.with_faults(
        _READERS[source](account.responses(source, run_days)), source
    )
    subtotals = _aggregate_items(source, validated, account.settings, "fault")
    return subtotals.withColumn("source", F.lit(source))


def _get_runs(account: Account, run_days: Sequence[date] | None) -> DataFrame:
    """Return the distinct run dates with a metric catalog request, successful or not."""
    return account.read("metric_pages", run_days).select("run_date").distinct()


def _compute_event_counters(
    runs: DataFrame, subtotals: Mapping[str, DataFrame]
) -> DataFrame:
    return landed.event_counters(
        runs, subtotals["metric_pages"], subtotals["aggregate_responses"]
    )


def _compute_audience_counters(
    runs: DataFrame, subtotals: Mapping[str, DataFrame], settings: Settings
) -> DataFrame:
    inputs = (
        subtotals[source]
        for source in ("metric_pages", "segment_pages", "profile_pages")
    )
    return landed.audience_counters(runs, *inputs, settings)


def _check_completeness(
    account: Account,
    run_days: Sequence[date] | None,
    subtotals: Mapping[str, DataFrame],
) -> DataFrame:
    tables = {source: account.responses(source, run_days) for source in _READERS}
    landed_requests = completeness.landed_requests(**tables)
    mailing_lists = subtotals["segment_pages"].filter(
        F.col("name") == account.settings.segment_name
    )
    return completeness.run_completeness(
        landed_requests, subtotals["metric_pages"], mailing_lists
    )


def _get_group_totals_and_fallbacks(
    account: Account,
    run_days: Sequence[date] | None,
    look_back_days: int,
    retry_window: timedelta,
) -> tuple[DataFrame, DataFrame]:
    """Return group totals and fallbacks for missing groups, reading only the lookback window."""
    source = "aggregate_responses"
    day_offsets = range(look_back_days + 1)
    days_to_read = run_days and sorted(
        {day - timedelta(offset) for day in run_days for offset in day_offsets}
    )
    items = responses.filter_valid_rows(
        responses.aggregate_items(account.responses(source, days_to_read))
    )
    group_totals = checkpointed(
        shortfall.group_totals(items, account.settings.focus_message)
    )
    validated = responses.validate_responses(
        account.responses(source, run_days), source
    )
    fetch_results = validated.withColumn("source", F.lit(source))
    with staged(
        fetch_results.to(extend_struct(FETCH_METADATA, source=STRING, reason=STRING))
    ) as fetches:
        lost_fetches = retries.find_failed_fetches(fetches, retry_window).filter("lost")
        return group_totals, checkpointed(
            shortfall.estimate_shortfall(group_totals, lost_fetches, look_back_days)
        )


def _forward_fill_subtotals(
    account: Account,
    run_days: Sequence[date] | None,
    subtotals: Mapping[str, DataFrame],
    days: int,
    retry_window: timedelta,
) -> Mapping[str, DataFrame]:
    """Forward-fill the groups in lost responses from runs up to ``days`` days earlier."""
    if not days:
        return subtotals
    _, fallbacks = _get_group_totals_and_fallbacks(
        account, run_days, days, retry_window
    )
    filled_totals = shortfall.append_shortfall_rows(
        subtotals["aggregate_responses"], fallbacks
    )
    return {**subtotals, "aggregate_responses": filled_totals}


def landed_counter_shortfall(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    run_days: Sequence[date] | None = None,
    look_back_days: int = shortfall.LOOK_BACK_DAYS,
    retry_window: timedelta = retries.RETRY_WINDOW,
) -> DataFrame:
    """Estimate the undercount in each run's event counters caused by lost aggregate responses.

    For a request with a lost response, each missing group takes its value from the latest run that
    contained it within the previous ``look_back_days``. ``mended_total`` is the total the report
    uses when forward fill is enabled.
    """
    account = Account(spark, data_dir, replace(settings, strict=False))
    metrics = _compute_subtotals(account, run_days, "metric_pages")["metric_pages"]
    group_totals, fallbacks = _get_group_totals_and_fallbacks(
        account, run_days, look_back_days, retry_window
    )
    return shortfall.shortfall_by_counter(
        _get_runs(account, run_days), metrics, group_totals, fallbacks
    )


def landed_run_completeness(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Report whether each run's listings and responses are complete. Strict mode raises if not."""
    account = Account(spark, data_dir, replace(settings, strict=False))
    subtotals = _compute_subtotals(account, run_days, "metric_pages", "segment_pages")
    request_statuses = _check_completeness(account, run_days, subtotals)
    if settings.strict:
        completeness.validate_completeness(request_statuses)
    return request_statuses


def landed_event_counters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    run_days: Sequence[date] | None = None,
    carry_forward_days: int = 0,
    retry_window: timedelta = retries.RETRY_WINDOW,
) -> DataFrame:
    """Compute each run's thirteen event counters by summing the platform's monthly series.

    Groups in lost responses are forward-filled from a run up to ``carry_forward_days`` earlier.
    """
    account = Account(spark, data_dir, settings)
    subtotals = _compute_subtotals(
        account, run_days, "metric_pages", "aggregate_responses"
    )
    subtotals = _forward_fill_subtotals(
        account, run_days, subtotals, carry_forward_days, retry_window
    )
    counters = _compute_event_counters(_get_runs(account, run_days), subtotals)
    return counters.unpivot("run_date", None, "counter", "total")


def landed_audience_counters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    run_days: Sequence[date] | None = None,
) -> DataFrame:
    """Count unsubscribed profiles, subscribers and new subscribers in each run's landed pages."""
    account = Account(spark, data_dir, settings)
    subtotals = _compute_subtotals(
        account, run_days, "metric_pages", "segment_pages", "profile_pages"
    )
    return _compute_audience_counters(_get_runs(account, run_days), subtotals, settings)


def landed_report_load(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    target: str | None = None,
    run_days: Sequence[date] | None = None,
    carry_forward_days: int = 0,
    retry_window: timedelta = retries.RETRY_WINDOW,
) -> DataFrame:
    """Validate the landed responses and merge each run's report into the report table.

    Each response body is parsed once, and only subtotals and invalid rows are staged. Strict mode
    raises on any invalid row or incomplete run before writing to the table.

    With ``carry_forward_days``, groups in lost aggregate responses are forward-filled from a run
    up to that many days earlier. This requires two extra passes over the aggregate responses.
    """
    account = Account(spark, data_dir, settings)
    results_by_source = {
        source: _compute_subtotals_with_faults(account, run_days, source)
        for source in _READERS
    }
    with staged(union_by_name(results_by_source.values())) as parsed:
        invalid_rows = parsed.filter("fault is not null").select("fault.*")
        valid_rows = parsed.filter("fault is null")
        subtotals = {
            source: valid_rows.filter(F.col("source") == source)
            .select(df.columns)
            .drop("source", "fault")
            for source, df in results_by_source.items()
        }
        if settings.strict:
            raise_on_invalid_rows(invalid_rows)
        runs = _get_runs(account, run_days)
        subtotals = _forward_fill_subtotals(
            account, run_days, subtotals, carry_forward_days, retry_window
        )
        counters = [
            _compute_event_counters(runs, subtotals),
            _compute_audience_counters(runs, subtotals, settings),
        ]
        if settings.strict:
            completeness.validate_completeness(
                _check_completeness(account, run_days, subtotals)
            )

        table = open_report(account, target or scratch_path(spark, "report"))
        merge_batch(
            table, report_rows(join_on_keys(counters, ["run_date"]), F.col("run_date"))
        )
        quarantine = quarantine_table(table)
        quarantine.replace(invalid_rows, quarantine.partitions_of(parsed))
    return table.read()
