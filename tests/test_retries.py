"""Tests for failed fetches and their retries. The malformed response bodies are synthetic."""

import random
from dataclasses import replace
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from mailtally.errors import DataQualityError
from mailtally.operators.retries import find_failed_fetches
from mailtally.plans.landed.audits import landed_lost_responses
from mailtally.schemas import FETCH_METADATA, STRING, extend_struct
from mailtally.settings import DEFAULTS
from tests.accounts import add_file, aggregate, make_page, make_response, utc
from tests.comparing import rows

START = utc("2024-04-29 17:00")
STRICT_SETTINGS = replace(DEFAULTS, strict=True)


def make_timed_response(body, microseconds, **columns):
    return make_response(
        body, fetched_at=START + timedelta(microseconds=microseconds), **columns
    )


def get_recovery_map(df):
    assert all(
        lost == (retry_id is None)
        for retry_id, lost in rows(df, "recovered_by", "lost")
    )
    return dict(rows(df, "response_id", "recovered_by"))


def ids(*responses):
    return [row["response_id"] for row in responses]


def test_retry_window_distinguishes_retry_from_next_page(spark, account):
    pages = [
        make_timed_response(None, 0),
        make_timed_response('{"data": [', 0),
        make_timed_response(make_page(), 1000),
        make_timed_response("<html>", 5000),
        make_timed_response(make_page(), 6001),
        make_timed_response("{}", 9000),
        make_timed_response(make_page(), 8999),
        make_timed_response("", 9500),
    ]
    null_body, truncated, success, html_body, next_page, out_of_order, _, last = ids(
        *pages
    )
    data_dir = account(metric_pages=pages)
    expected = {
        null_body: success,
        truncated: success,
        html_body: None,
        out_of_order: None,
        last: None,
    }
    assert get_recovery_map(landed_lost_responses(spark, data_dir)) == expected
    wide_window_df = landed_lost_responses(
        spark, data_dir, retry_window=timedelta(seconds=1)
    )
    assert get_recovery_map(wide_window_df) == {**expected, html_body: next_page}


def test_lost_requests_are_stored_until_recovered(spark, account, target):
    request_fields = {
        "metric_id": "M01",
        "request": "delivered_email_count",
        "measurement": "count",
    }
    responses = [
        make_timed_response(None, 0, by_fields=["$message"], **request_fields),
        make_timed_response(aggregate(), 1, by_fields=["$flow"], **request_fields),
    ]
    pages = [
        make_timed_response(make_page(), 0),
        make_timed_response(None, 10**9),
        make_timed_response(None, 0, page_link=""),
    ]
    data_dir = account(aggregate_responses=responses, profile_pages=pages)
    with pytest.raises(
        DataQualityError, match="1 in aggregate_responses, 1 in profile_pages"
    ):
        landed_lost_responses(spark, data_dir, STRICT_SETTINGS, target)
    assert rows(
        spark.read.parquet(target), "source", "metric_id", "by_fields", "page_link"
    ) == [
        ("aggregate_responses", "M01", ("$message",), None),
        ("profile_pages", None, None, ""),
    ]

    retry_response = make_timed_response(make_page(), 10**10, page_link="")
    add_file(data_dir, "profile_pages", [retry_response])
    success, failed, failed_with_link, lost, refetched = ids(
        *pages, responses[0], retry_response
    )
    recovery_map = get_recovery_map(
        landed_lost_responses(spark, data_dir, target=target)
    )
    assert recovery_map == {failed: success, failed_with_link: refetched, lost: None}
    assert rows(spark.read.parquet(target), "response_id") == [(lost,)]


def test_long_retry_chains_are_resolved_across_slices(spark):
    rng = random.Random(0)
    fetched_at = START
    fetches = []
    for i in range(-1500, 1500):
        fetched_at += timedelta(
            microseconds=rng.choices([0, 100, 5000], [20, 20, 1])[0]
        )
        columns = {
            "source": "timeline_pages",
            "response_id": i * 7,
            "fetched_at": fetched_at,
        }
        reason = None if rng.random() < 0.03 else "empty"
        fetches.append(
            {**columns, "metric_id": rng.choice([None, None, ""]), "reason": reason}
        )

    expected, next_by_metric = {}, {}
    for row in reversed(fetches):
        next_time, recovered_by = next_by_metric.get(row["metric_id"], (START, None))
        if row["reason"] is None:
            recovered_by = row["response_id"]
        else:
            retried = (
                timedelta(0)
                <= next_time - row["fetched_at"]
                <= timedelta(milliseconds=1)
            )
            recovered_by = expected[row["response_id"]] = (
                recovered_by if retried else None
            )
        next_by_metric[row["metric_id"]] = row["fetched_at"], recovered_by

    schema = to_arrow_schema(
        extend_struct(FETCH_METADATA, source=STRING, reason=STRING)
    )
    fetches_df = spark.createDataFrame(pa.Table.from_pylist(fetches, schema))
    assert get_recovery_map(find_failed_fetches(fetches_df, slices=40)) == expected
    with pytest.raises(ValueError, match="window"):
        find_failed_fetches(fetches_df, timedelta(seconds=-1))
