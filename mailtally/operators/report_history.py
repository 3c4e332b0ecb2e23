"""Validation, batch upserts and trend analysis for the report history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailtally.functions.dates import parse_report_date, format_report_date
from mailtally.operators.report import TITLES
from mailtally.schemas import REPORT, REPORT_KEY, REPORT_MEASURES

TREND_DAYS = 7
AUDIENCE_MEASURES = ("unsubscribed_rate", "new_subscribers", "subscriber_counts")


def _has_key() -> Column:
    return F.col("date").isNotNull() & F.col("title").isNotNull()


def _valid_key_date() -> Column:
    """Return the parsed report date, or null if the date or title is invalid."""
    return F.when(F.col("title").isin(*TITLES), parse_report_date(F.col("date")))


def find_conflicting_keys(df: DataFrame, *group_cols: str) -> DataFrame:
    """Find report keys with conflicting measures within each ``group_cols`` group."""
    measures = F.struct(*REPORT_MEASURES)
    return (
        df.filter(_has_key())
        .groupBy(*group_cols, *REPORT_KEY)
        .agg((F.min(measures) != F.max(measures)).alias("differ"))
        .filter("differ")
        .drop("differ")
    )


def compact_batches(batches: DataFrame) -> DataFrame:
    """Compact ``batches`` into one batch, equivalent to merging them by ascending ``batch_id``.

    The latest row per key is kept. Rows with a null key column never match, so all are retained.
    """
    latest = (
        batches.filter(_has_key())
        .groupBy(*REPORT_KEY)
        .agg(F.max_by(F.struct(*REPORT_MEASURES), "batch_id").alias("measures"))
        .select(*REPORT_KEY, "measures.*")
    )
    return latest.unionByName(batches.filter(~_has_key()).select(*REPORT.names))


def with_stored_audience(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Replace the batch's audience measures with the stored values for the same key.

    These measures are point-in-time snapshots that cannot be recomputed. A measure is null if the
    stored rows for its key have conflicting values.
    """
    audience_aggs = (
        F.when(F.min(c) == F.max(c), F.max(c)).alias(c) for c in AUDIENCE_MEASURES
    )
    stored_audience = stored.groupBy(*REPORT_KEY).agg(*audience_aggs)
    return (
        batch.drop(*AUDIENCE_MEASURES)
        .join(stored_audience, REPORT_KEY, "left")
        .select(*REPORT.names)
    )


def upsert(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a conflict-free batch into the stored rows and drop exact duplicates."""
    return stored.join(batch, REPORT_KEY, "left_anti").unionByName(batch).distinct()


def audit(history: DataFrame) -> DataFrame:
    """Find keys that are invalid, conflicting, duplicated or missing within the date range."""
    key_counts = (
        history.fillna("", REPORT_KEY)
        .groupBy(*REPORT.names)
        .agg(F.count("*").alias("copies"))
        .groupBy(*REPORT_KEY)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("version_count"))
    )
    expected_keys = (
        history.agg(
            F.sequence(F.min(_valid_key_date()), F.max(_valid_key_date())).alias("days")
        )
        .select(F.explode("days").alias("day"))
        .select(
            format_report_date("day").alias("date"),
            F.explode(F.lit(list(TITLES))).alias("title"),
        )
    )
    problem = (
        F.when(F.col("row_count") == 0, "missing")
        .when(_valid_key_date().isNull(), "bad_key")
        .when(F.col("version_count") > 1, "conflict")
        .when(F.col("row_count") > 1, "duplicate")
    )
    return (
        key_counts.join(expected_keys, REPORT_KEY, "full")
        .fillna(0, ["row_count", "version_count"])
        .select(*REPORT_KEY, problem.alias("problem"), "row_count", "version_count")
        .filter(F.col("problem").isNotNull())
    )


def trend(history: DataFrame) -> DataFrame:
    """Compute run-over-run trends per title, excluding invalid and conflicting keys."""
    trend_cols = ("open_rate", "subscriber_counts", "conversion_rate")
    valid_history = (
        history.select(_valid_key_date().alias("day"), "title", *REPORT_MEASURES)
        .filter(F.col("day").isNotNull())
        .distinct()
        .groupBy("title", "day")
        .agg(
            F.count("*").alias("version_count"),
            *(F.max(c).alias(c) for c in trend_cols),
        )
        .filter(F.col("version_count") == 1)
    )
    day_window = Window.partitionBy("title").orderBy(F.unix_date("day"))
    rolling_window = day_window.rangeBetween(1 - TREND_DAYS, 0)

    def compute_change(column: str) -> Column:
        return F.col(column) - F.lag(column).over(day_window)

    return valid_history.select(
        "title",
        "day",
        F.datediff("day", F.lag("day").over(day_window)).alias("days_since_previous"),
        compute_change("open_rate").alias("open_rate_change"),
        compute_change("subscriber_counts").alias("subscriber_change"),
        F.avg("conversion_rate").over(rolling_window).alias("conversion_rate_7d"),
    )
