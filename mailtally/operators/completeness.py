"""Check that every API request in a nightly run has landed a complete response."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally.errors import DataQualityError
from mailtally.operators.counters import COUNTERS
from mailtally.operators.crawls import traverse_page_chains
from mailtally.operators.shaping import union_by_name
from mailtally.sources import responses
from mailtally.storage.scratch import checkpointed

_REQUEST_KEY = ["run_date", "request", "subject"]
_LISTING_REQUESTS = ["metrics", "segments", "profiles"]
_MAILING_LIST_REQUESTS = ["detail", "members"]
_MAX_REPORTED_FAILURES = 5


def _summarize_responses(
    validated: DataFrame, request: Column, subject: Column, is_complete: Column
) -> DataFrame:
    """Count responses per request and flag whether any valid one satisfies ``is_complete``."""
    is_valid = F.col("reason").isNull()
    return validated.groupBy(
        "run_date", request.alias("request"), subject.alias("subject")
    ).agg(
        F.count("*").alias("responses"),
        F.bool_or(is_valid & is_complete).alias("whole"),
    )


def _summarize_crawls(pages: DataFrame) -> DataFrame:
    """Count responses per profile or member listing and flag whether all its crawls completed."""
    numbered_pages = traverse_page_chains(
        responses.filter_valid_rows(responses.extract_page_links(pages))
    )
    crawl_status = numbered_pages.select("crawl_id", "crawl_complete").distinct()
    request = (
        F.when(F.col("segment_id").isNull(), "profiles")
        .otherwise("members")
        .alias("request")
    )
    subject = F.coalesce("segment_id", F.lit("")).alias("subject")
    return (
        pages.groupBy("run_date", request, subject, "crawl_id")
        .count()
        .join(crawl_status, "crawl_id", "left")
        .fillna({"crawl_complete": False})
        .groupBy(*_REQUEST_KEY)
        .agg(
            F.sum("count").alias("responses"),
            F.bool_and("crawl_complete").alias("whole"),
        )
    )


def landed_requests(
    metric_pages: DataFrame,
    segment_pages: DataFrame,
    profile_pages: DataFrame,
    aggregate_responses: DataFrame,
) -> DataFrame:
    """Return the response count and completeness flag (``whole``) per run, request and subject."""

    def summarize_listing(pages: DataFrame, request: str) -> DataFrame:
        is_last_page = F.col("next_link").isNull()
        return _summarize_responses(
            responses.extract_page_links(pages), F.lit(request), F.lit(""), is_last_page
        )

    segment_details = responses.validate_responses(
        responses.filter_per_segment_pages(segment_pages), "segment_pages"
    )
    aggregates = responses.validate_responses(
        aggregate_responses, "aggregate_responses"
    )
    counter_name = F.when(
        F.col("request").isin([counter.name for counter in COUNTERS]), F.col("request")
    )
    return union_by_name(
        [
            summarize_listing(metric_pages, "metrics"),
            summarize_listing(
                responses.filter_listing_pages(segment_pages), "segments"
            ),
            _summarize_responses(
                segment_details, F.lit("detail"), F.col("segment_id"), F.lit(True)
            ),
            _summarize_responses(
                aggregates, counter_name, F.col("metric_id"), F.lit(True)
            ),
            _summarize_crawls(profile_pages),
        ]
    )


def _get_required_requests(
    runs: DataFrame, metrics: DataFrame, list_segments: DataFrame
) -> DataFrame:
    def explode_requests(df: DataFrame, requests: Column, subject: Column) -> DataFrame:
        return df.select("run_date", F.explode(requests), subject).toDF(*_REQUEST_KEY)

    counter_names = (
        F.when(F.col("name") == counter.metric, counter.name) for counter in COUNTERS
    )
    required_requests = [
        explode_requests(runs, F.lit(_LISTING_REQUESTS), F.lit("")),
        explode_requests(
            list_segments, F.lit(_MAILING_LIST_REQUESTS), F.col("segment_id")
        ),
        explode_requests(
            metrics, F.array_compact(F.array(*counter_names)), F.col("metric_id")
        ),
    ]
    return union_by_name(required_requests).withColumn("required", F.lit(True))


def run_completeness(
    landed: DataFrame, metrics: DataFrame, list_segments: DataFrame
) -> DataFrame:
    """Return the ``status`` of each run's required requests and any other member list requests.

    Required requests are derived from the run's own ``metrics`` and its mailing list segments,
    ``list_segments``.
    """
    landed = checkpointed(landed)
    status = (
        F.when(F.col("whole"), "whole")
        .when(~F.col("whole"), "broken")
        .otherwise("missing")
    )
    requests = checkpointed(
        _get_required_requests(
            landed.select("run_date").distinct(), metrics, list_segments
        )
        .join(landed, _REQUEST_KEY, "full")
        .fillna({"required": False, "responses": 0})
        .filter(F.col("required") | (F.col("request") == "members"))
        .select(*_REQUEST_KEY, "required", "responses", status.alias("status"))
    )
    run_complete = F.bool_and(F.col("status") == "whole").alias("run_complete")
    run_status = requests.filter("required").groupBy("run_date").agg(run_complete)
    return requests.join(F.broadcast(run_status), "run_date")


def validate_completeness(completeness: DataFrame) -> None:
    """Raise ``DataQualityError`` if any required request is incomplete, listing the first few."""
    incomplete = completeness.filter("required and status != 'whole'").orderBy(
        *_REQUEST_KEY
    )
    if failures := incomplete.select(*_REQUEST_KEY, "status").take(
        _MAX_REPORTED_FAILURES
    ):
        summary = ", ".join(
            " ".join(str(value) for value in row if value) for row in failures
        )
        raise DataQualityError(f"strict mode refuses an incomplete run: {summary}")
