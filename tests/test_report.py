"""Tests for the counters and the report, using an account small enough to verify by hand."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from mailtally import vocabulary as v
from mailtally.errors import DataQualityError
from mailtally.plans.events.aggregates import metric_aggregate_by_message, metric_series
from mailtally.plans.report import nightly
from mailtally.settings import DEFAULTS, Period
from tests.accounts import catalog, make_event, utc, write_account
from tests.comparing import rows

FIRST = {"message": "msg_0"}
SECOND = {"message": "msg_1"}
ATTRIBUTED = {"attributed_message": "msg_0"}

EVENTS = [
    make_event(v.RECEIVED, "p1", "2023-12-01 00:00:00", **FIRST),
    make_event(v.RECEIVED, "p1", "2023-12-15 08:00:00", **FIRST),
    make_event(v.RECEIVED, "p1", "2024-01-10 08:00:00", **FIRST),
    make_event(v.RECEIVED, "p2", "2024-01-10 08:00:00", **FIRST),
    make_event(v.RECEIVED, "p3", "2024-04-29 23:59:59", **FIRST),
    make_event(v.RECEIVED, "p1", "2024-01-11 08:00:00", **SECOND),
    make_event(v.RECEIVED, "p4", "2024-01-11 08:00:00", **SECOND),
    make_event(v.RECEIVED, "p5", "2024-04-30 00:00:00", **FIRST),
    make_event(v.RECEIVED, "p5", "2023-11-30 23:59:59", **FIRST),
    make_event(v.OPENED, "p1", "2024-01-31 20:00:00", **FIRST),
    make_event(v.OPENED, "p1", "2024-02-01 01:00:00", **FIRST),
    make_event(v.OPENED, "p1", "2024-02-02 08:00:00", **FIRST),
    make_event(v.OPENED, "p4", "2024-01-12 08:00:00", **SECOND),
    make_event(v.CLICKED, "p1", "2024-01-12 09:00:00", **FIRST),
    make_event(v.CLICKED, "p1", "2024-01-12 09:00:00", **SECOND),
    make_event(v.CLICKED, "p4", "2024-01-12 09:00:00", **SECOND),
    make_event(v.BOUNCED, "p5", "2024-01-10 08:00:00", **FIRST, bounce_type="Hard"),
    make_event(v.BOUNCED, "p5", "2024-01-11 08:00:00", **SECOND, bounce_type="Hard"),
    make_event(
        v.BOUNCED, "p5", "2024-01-12 08:00:00", message="msg_2", bounce_type="Soft"
    ),
    make_event(v.DROPPED, "p6", "2024-01-10 08:00:00", **SECOND),
    make_event(v.DROPPED, "p6", "2024-01-11 08:00:00", **SECOND),
    make_event(v.MARKED_SPAM, "p2", "2024-01-13 08:00:00", **FIRST),
    make_event(v.VIEWED_PRODUCT, "p1", "2024-01-14 08:00:00", **ATTRIBUTED),
    make_event(v.VIEWED_PRODUCT, "p2", "2024-01-14 08:00:00"),
    make_event(v.ACTIVE_ON_SITE, "p1", "2024-01-14 08:00:00", **ATTRIBUTED),
    make_event(
        v.ACTIVE_ON_SITE, "p1", "2024-01-15 08:00:00", attributed_message="msg_1"
    ),
    make_event(v.ACTIVE_ON_SITE, "p3", "2024-01-15 08:00:00", attributed_message=""),
    make_event(
        v.PLACED_ORDER,
        "p1",
        "2024-01-16 08:00:00",
        "100.00",
        **ATTRIBUTED,
        attributed_flow="f0",
    ),
    make_event(
        v.PLACED_ORDER,
        "p1",
        "2024-01-17 08:00:00",
        "50.00",
        **ATTRIBUTED,
        attributed_flow="f0",
    ),
    make_event(
        v.PLACED_ORDER,
        "p1",
        "2024-01-18 08:00:00",
        "25.50",
        **ATTRIBUTED,
        attributed_flow="f1",
    ),
    make_event(v.PLACED_ORDER, "p2", "2024-01-19 08:00:00", "24.50"),
    make_event("Unused Metric", "p1", "2024-01-20 08:00:00", "999.00", **FIRST),
]
CONSENTS = {
    "p1": (v.SUBSCRIBED, "2024-01-01T00:00:00+00:00"),
    "p2": (v.SUBSCRIBED, "2024-04-28T16:59:59+00:00"),
    "p3": (v.SUBSCRIBED, "2024-04-29T00:00:00+07:00"),
    "p4": (v.SUBSCRIBED, None),
    "p5": (v.UNSUBSCRIBED, "2024-02-01T00:00:00+00:00"),
    "p6": (v.SUBSCRIBED, "not-a-date"),
    "p7": (v.UNSUBSCRIBED, "2022-06-01T00:00:00+00:00"),
    "p8": (v.UNSUBSCRIBED, None),
    "p9": (None, None),
}
MAILING_LIST = {"segment_id": "S1", "name": DEFAULTS.segment_name, "profile_count": 6}
ACCOUNT_TABLES = {
    "email_events": EVENTS + EVENTS[::2],
    "metric_catalog": catalog(("M01", v.RECEIVED)),
    "profile_snapshot": [
        {"profile_id": profile_id, "consent": consent, "consent_timestamp": timestamp}
        for profile_id, (consent, timestamp) in CONSENTS.items()
    ],
    "segment_catalog": [MAILING_LIST],
    "segment_members": [
        {"segment_id": "S1", "profile_id": f"p{n}"} for n in (1, 1, 2, 3, 4, 5, 6)
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_account(tmp_path_factory.mktemp("shop"), **ACCOUNT_TABLES)


def test_report_counters_match_expected_values(spark, shop):
    assert nightly.report_counters(spark, shop).first().asDict() == {
        "delivered_email_count": 5,
        "bounced_email_count": 2,
        "spam_email_count": 1,
        "dropped_email_count": 2,
        "opened_email_count": 2,
        "clicked_email_count": 3,
        "unsubscribed_count": 3,
        "conversion_active_on_site_count": 2,
        "conversion_viewed_product_count": 1,
        "revenue_unique_count": 2,
        "total_revenue_count": Decimal("200.00"),
        "total_order_count": 4,
        "delivered_email_unique_count": 6,
        "revenue_count": Decimal("175.50"),
        "subscriber_count": 6,
        "new_subscriber_count": 4,
    }


def test_display_report_formats_headers_and_values(spark, shop):
    report_rows = (
        nightly.display_report(spark, shop, title_headers=True)
        .orderBy("Title")
        .collect()
    )
    active_row = {
        "Date": "04-29-2024",
        "Title": "Active on Site",
        "Open Rate": "40.0%",
        "Click Rate": "60.0%",
        "Unsubscribed Rate": "30.0%",
        "Bounce Rate": "20.0%",
        "Delivery Rate": "50.0%",
        "Conversion Rate": "40.0%",
        "Revenue Per Email": "35.1",
        "Product Purchase Rate": "33.33333333333333%",
        "Average Order Value": "50.0",
        "New Subscribers": "4",
        "Subscriber Counts": "6",
    }
    viewed_row = {**active_row, "Title": "Viewed Product", "Conversion Rate": "20.0%"}
    assert [row.asDict() for row in report_rows] == [active_row, viewed_row]


def test_metric_series_zero_fills_and_counts_unique_profiles_per_month(spark, shop):
    series_df = metric_series(spark, shop).filter(
        "metric_id = 'M01' and message = 'msg_0'"
    )
    assert rows(series_df, "count_series", "unique_series", "unique_total") == [
        ((2, 2, 0, 0, 1), (1, 2, 0, 0, 1), 4)
    ]


def test_aggregate_accepts_metrics_dimensions_measurements_and_filter(spark, shop):
    result = metric_aggregate_by_message(
        spark,
        shop,
        metric_ids=["M09"],
        by=["attributed_flow"],
        measurements=[v.SUM_VALUE, v.UNIQUE],
        where="attributed_message != ''",
    )
    assert rows(result) == [
        ("M09", "f0", date(2024, 1, 1), Decimal("150.00"), 1),
        ("M09", "f1", date(2024, 1, 1), Decimal("25.50"), 1),
    ]
    with pytest.raises(ValueError, match="measurements"):
        metric_aggregate_by_message(spark, shop, measurements=["median"])


@pytest.mark.parametrize(
    ("change", "delivered", "opened"),
    [
        ({"focus_message": None}, 7, 3),
        ({"focus_message": "msg_1"}, 2, 1),
        ({"period": Period(date(2024, 2, 1), date(2024, 5, 1))}, 2, 1),
        ({"period": replace(DEFAULTS.period, zone="Asia/Bangkok")}, 5, 1),
    ],
)
def test_focus_message_and_period_are_configurable(
    spark, shop, change, delivered, opened
):
    counters_df = nightly.event_counters(spark, shop, replace(DEFAULTS, **change))
    assert rows(counters_df, "delivered_email_count", "opened_email_count") == [
        (delivered, opened)
    ]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({"metric_catalog": catalog(without=v.UNSUBSCRIBED_FROM_LIST)}, (0, 6, 4)),
        (
            {
                "metric_catalog": catalog(
                    ("M12", v.SUBSCRIBED_TO_LIST), without=v.SUBSCRIBED_TO_LIST
                )
            },
            (3, 0, 0),
        ),
        ({"segment_catalog": [{**MAILING_LIST, "profile_count": 1}]}, (3, 1, -1)),
        ({"segment_catalog": []}, (3, 0, 0)),
    ],
)
def test_audience_counters_use_catalogs_and_reported_profile_count(
    spark, account, change, expected
):
    assert rows(
        nightly.audience_counters(spark, account(**{**ACCOUNT_TABLES, **change}))
    ) == [expected]


def test_strict_mode_requires_exactly_one_mailing_list(
    spark, shop, awkward_dir, empty_dir
):
    strict_settings = replace(DEFAULTS, strict=True)
    assert rows(nightly.audience_counters(spark, shop, strict_settings)) == [(3, 6, 4)]
    for data_dir, segment_count in ((awkward_dir, 2), (empty_dir, 0)):
        with pytest.raises(DataQualityError, match=f"{segment_count} segments"):
            nightly.audience_counters(spark, data_dir, strict_settings)


def test_backfill_is_point_in_time_correct_and_idempotent(spark, account, target):
    def make_order(value, recorded_at):
        return make_event(
            v.PLACED_ORDER, "p1", "2023-12-05", value, recorded_at=utc(recorded_at)
        )

    data_dir = account(
        email_events=[
            make_order("10.00", "2023-12-05 00:00:00"),
            make_order("20.00", "2024-01-02 16:56:59"),
            make_order("60.00", "2024-01-02 16:57:00"),
            make_order("99.00", "2024-01-03 16:58:00"),
        ]
    )
    options = {
        "target": target,
        "first_day": date(2024, 1, 1),
        "last_day": date(2024, 1, 3),
    }
    expected = sorted(
        [("01-01-2024", 10.0), ("01-02-2024", 15.0), ("01-03-2024", 30.0)] * 2
    )
    for _ in range(2):
        report_df = nightly.report_backfill(spark, data_dir, **options)
        assert rows(report_df, "date", "average_order_value") == expected


def test_backfill_preserves_audience_counts_from_nightly_load(spark, shop, target):
    nightly.daily_report_load(spark, shop, target=target)
    report_df = nightly.report_backfill(
        spark, shop, target=target, first_day=date(2024, 4, 28)
    )
    assert set(rows(report_df, "date", "open_rate", "subscriber_counts")) == {
        ("04-28-2024", 50.0, None),
        ("04-29-2024", 50.0, 6),
    }
