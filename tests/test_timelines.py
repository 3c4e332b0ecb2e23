"""Tests for event log and landed page timelines, using hand-computed expected values."""

import pytest

from mailtally import vocabulary as v
from mailtally.plans.definitions import load_definition
from mailtally.plans.events import timelines
from mailtally.plans.landed import ingest
from mailtally.session import configured
from tests.accounts import make_event, make_response, write_account
from tests.comparing import assert_tables_equal, rows, run_sql


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    noon = "2024-06-01 12:00:00.9"
    events = [
        make_event(v.OPENED, "p1", noon, event_id=1),
        make_event("unlisted", None, noon, event_id=2),
        # IDs 1, 65 and 129 share their low-order bits but must count as three distinct events.
        *[make_event(v.OPENED, "p2", noon, event_id=65, conversion_count=3)] * 80,
        make_event(v.OPENED, "p3", "2020-01-01", event_id=129),
        make_event(v.CLICKED, "p1", "2024-06-01 12:00", event_id=7),
        make_event(v.CLICKED, "p1", None, event_id=8),
    ]
    return write_account(tmp_path_factory.mktemp("shop"), email_events=events)


def test_recent_timeline_returns_latest_events_with_optional_metric_filter(spark, shop):
    assert rows(timelines.timeline_recent(spark, shop, page_size=2)) == [
        (1, 65, "M04", v.OPENED, "p2", "2024-06-01 12:00:00"),
        (2, 2, "unlisted", None, None, "2024-06-01 12:00:00"),
    ]
    opens_df = timelines.timeline_recent(spark, shop, metric_id="M04", page_size=3)
    assert rows(opens_df, "entry_no", "event_id") == [(1, 65), (2, 1), (3, 129)]


def test_fanout_includes_only_metrics_on_first_page(spark, shop):
    fanout_df = timelines.timeline_fanout(spark, shop, page_size=3)
    expected = [("M04", 1, 65), ("M04", 2, 1), ("M04", 3, 129), ("unlisted", 1, 2)]
    assert rows(fanout_df, "metric_id", "entry_no", "event_id") == expected


def test_conversion_rate_divides_latest_event_conversions_by_page_entry_count(
    spark, shop
):
    assert rows(timelines.timeline_heads(spark, shop, page_size=2)) == [
        ("M04", 65, "2024-06-01 12:00:00", 3, 2, 3, 150.0),
        ("M05", 7, "2024-06-01 12:00:00", 1, 1, 0, 0.0),
        ("unlisted", 2, "2024-06-01 12:00:00", 1, 1, 0, 0.0),
    ]


def test_paginates_full_metric_timeline(spark, shop):
    paginated_df = timelines.metric_timeline(spark, shop, metric_id="M04", page_size=2)
    actual = rows(paginated_df, "page_no", "entry_no", "page_count", "event_id")
    assert actual == [(1, 1, 2, 65), (1, 2, 2, 1), (2, 1, 1, 129)]
    assert rows(timelines.metric_timeline(spark, shop, metric_id="m04")) == []
    with pytest.raises(ValueError, match="at least one"):
        timelines.metric_timeline(spark, shop, page_size=0)


def test_pagination_is_continuous_across_partitions(spark, awkward_dir):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        paginated_df = timelines.metric_timeline(spark, awkward_dir)
    assert_tables_equal(
        paginated_df, run_sql(load_definition("metric_timeline"), awkward_dir)
    )


def test_landed_pages_preserve_entry_order_and_reported_count(spark, account):
    entries = [{"timestamp": 0, "conversion_count": 1}, None, {"statistic_id": "M01"}]
    bodies = [
        {"count": 32, "data": entries},
        {"count": 0, "data": [{"timestamp": 86_399}]},
        {"count": "1", "data": []},
    ]
    data_dir = account(
        timeline_pages=[make_response(b, response_id=n) for n, b in enumerate(bodies)]
    )
    assert rows(ingest.timeline_pages_ingest(spark, data_dir)) == [
        (0, 1, None, "1970-01-01 00:00:00", 1),
        (0, 3, "M01", None, 0),
        (1, 1, None, "1970-01-01 23:59:59", 0),
    ]
    assert rows(ingest.timeline_conversion_report(spark, data_dir)) == [
        (0, None, 32, 1, "1970-01-01 00:00:00", 3.125, "3.12%"),
        (1, None, 0, 0, "1970-01-01 23:59:59", 0.0, "0.00%"),
    ]
