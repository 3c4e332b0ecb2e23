"""Match failed fetches to their successful retries.

Responses share a *request key* if they have the same source table and request column values. When
the key identifies a single page, any successful response with that key recovers the failure.
Otherwise all pages of a listing share one key, and only timing distinguishes a retry from the next
page.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.errors import DataQualityError
from mailtally.operators.skew import salted_join, with_previous_non_null
from mailtally.schemas import REQUEST_COLUMNS

RETRY_WINDOW = timedelta(milliseconds=1)


def _identifies_single_page() -> Column:
    source = F.col("source")
    return (source == "profile_pages") | (
        (source == "segment_pages") & F.isnotnull("segment_id")
    )


def _match_retries_by_request(outcomes: DataFrame) -> DataFrame:
    successes = outcomes.filter(F.isnull("reason"))
    failures = outcomes.filter(F.isnotnull("reason"))
    first_success = successes.groupBy("ask").agg(
        F.min("response_id").alias("recovered_by")
    )
    return salted_join(failures, first_success, ["ask"], "left")


def _match_retries_by_timing(
    outcomes: DataFrame, window: timedelta, slices: int | None
) -> DataFrame:
    """Resolve retry chains of any length in two passes, ordered from newest to oldest response.

    A chain ends at a success or at a failure that was not retried. Each failure takes the outcome
    of the first such terminal response at or after it.
    """

    def with_next_non_null(df: DataFrame, value: Column, output_col: str) -> DataFrame:
        return with_previous_non_null(
            df, "ask", [], value, output_col, slices, time="countdown"
        )

    responses = outcomes.withColumn("countdown", F.bitwise_not("response_id"))
    responses = with_next_non_null(responses, F.col("fetched_at"), "next_fetch")
    delay = F.unix_micros("next_fetch") - F.unix_micros("fetched_at")
    is_retried = F.coalesce(
        delay.between(0, window // timedelta(microseconds=1)), F.lit(False)
    )
    is_success = F.isnull("reason")
    chain_end = F.when(
        is_success | ~is_retried,
        F.struct(F.when(is_success, F.col("response_id")).alias("good")),
    )
    failures = with_next_non_null(responses, chain_end, "end").filter(~is_success)
    return failures.withColumn("recovered_by", F.when(is_retried, F.col("end.good")))


def find_failed_fetches(
    outcomes: DataFrame, window: timedelta = RETRY_WINDOW, slices: int | None = None
) -> DataFrame:
    """Return failed responses, each with a ``recovered_by`` response id or flagged as ``lost``.

    Args:
        outcomes: One row per response, with its ``source``, the ``FETCH_METADATA`` columns and a
            failure ``reason`` that is null on success.
        window: Maximum delay for the next response with the same request key to count as a retry.
        slices: Number of slices to partition the responses into, so that no single task has to
            sort a long listing in full.
    """
    if window < timedelta(0):
        raise ValueError(
            f"a retry cannot come before its failure, got a window of {window}"
        )
    keyed = outcomes.withColumn("ask", F.to_json(F.struct("source", *REQUEST_COLUMNS)))
    columns = *outcomes.columns, "recovered_by"
    by_request = _match_retries_by_request(
        keyed.filter(_identifies_single_page())
    ).select(*columns)
    by_timing = _match_retries_by_timing(
        keyed.filter(~_identifies_single_page()), window, slices
    ).select(*columns)
    return by_request.unionByName(by_timing).withColumn(
        "lost", F.isnull("recovered_by")
    )


def validate_no_lost_responses(lost_responses: DataFrame) -> None:
    """Raise ``DataQualityError`` with a count per source table if any responses were lost."""
    if source_counts := sorted(lost_responses.groupBy("source").count().collect()):
        summary = ", ".join(f"{count} in {source}" for source, count in source_counts)
        raise DataQualityError(f"strict mode refuses lost responses: {summary}")
