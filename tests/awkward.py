"""Generate a small synthetic account in which nearly every row is an edge case.

Values are sampled from short lists, so that ties, duplicates and boundary values occur frequently.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from decimal import Decimal
from random import Random

from mailtally import vocabulary as v
from mailtally.operators.counters import COUNTERS
from mailtally.operators.events import DIMENSIONS
from mailtally.schemas import REPORT_MEASURES
from tests.accounts import (
    METRIC_IDS,
    aggregate,
    catalog,
    make_event,
    make_named_item,
    make_page,
    make_profile,
    make_response,
    utc,
)

PROFILE_IDS = ["p1", "p1", "p1", "p2", "p3", "P1", "p1 ", "", "ü", "😀", "￮"]
EXTRA_PROFILE_IDS = [f"c{i}" for i in range(60)]
MESSAGES = ["msg_0", "msg_0", "msg_1", "MSG_0", "", None]
RARE_MESSAGES = ["😀", "￮", "msg_0 ", "it's", *(f"m{i}" for i in range(12))]
FLOWS = ["welcome", "Welcome", "cart", "", None]
CONSENTS = [
    v.SUBSCRIBED,
    v.SUBSCRIBED,
    v.UNSUBSCRIBED,
    "NEVER_SUBSCRIBED",
    "subscribed",
    None,
]
CONSENT_TIMES = [
    "2024-01-10T08:00:00Z",
    "2024-01-10T15:00:00.000001+07:00",
    "2024-04-28T16:59:59.999999999+00:00",
    "2024-04-28T17:00:00Z",
    "2024-04-28 23:59:59",
    "2024-04-29",
    "2024-04-28T12:30:00-04:30",
    "2024-03-10T02:30:00",
    "2024-02-30T00:00:00Z",
    "2024-01-01T24:00:00",
    "2024-01-01T10:00",
    " 2024-01-01",
    "2024-01-01\n",
    "2024",
    "",
    None,
]
EMAILS = [
    "a@x.test",
    " A@X.test ",
    "É@É.test",
    "é@é.test",
    "b@c@y.test",
    "c@",
    "no-at",
    " ",
    None,
]
BASE_TIMESTAMPS = [
    "2023-12-01 00:00",
    "2024-01-10 08:00",
    "2024-01-15 00:00",
    "2024-01-31 17:00",
    "2024-02-01 00:00",
    "2024-03-10 07:00",
    "2024-04-01 00:00",
    "2024-04-28 16:57",
    "2024-04-30 00:00",
]
TIME_OFFSETS = [
    timedelta(hours=hours) for hours in (0, 0, 0, 0.5, -0.5, 1, 24, -72, 72, -120)
]
TIME_JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
RECORDING_LAGS = [timedelta(hours=hours) for hours in (0, 0, 0, 24, 24 * 40, -1)]
VALUES = ["10.00", "10.00", "0.00", "-10.00", "0.01", "123456789.99", None]
RUN_DATES = [date(2024, 4, 27), date(2024, 4, 28), date(2024, 4, 30), date(2024, 5, 1)]
SEGMENT_NAME = "All Subscribers Segment"

# Deliberately malformed API responses.
BAD_BODIES = [
    None,
    "",
    " \t\r\n",
    "<html>busy</html>",
    '{"data": [{"id": "p1"',
    '{"data": []} trailing',
    '{"data": []}]',
    '{"data": []},{"data": []}',
    "{'data': []}",
    "null",
    "7",
    '[{"data": []}]',
    '{"data": null}',
    '{"data": "[]"}',
    '{"Data": []}',
    '{"errors": [{"status": 429}]}',
    '{"data": {"attributes": {"data": "later"}}}',
]
BAD_ITEMS = [None, "text", 7, [], {}, {"id": None}]


def _events(rng: Random) -> list[dict]:
    choice = rng.choice
    common_metric_ids = [
        METRIC_IDS[name] for name in (v.RECEIVED, v.OPENED, v.CLICKED, v.PLACED_ORDER)
    ]
    metric_ids = [
        *METRIC_IDS.values(),
        *common_metric_ids * 4,
        "M13",
        "M14",
        "M15",
        "M99",
        "m01",
    ]
    event_ids = [*rng.sample(range(-2000, 2000), 1498), -(2**63), 2**63 - 1]
    events = []
    for event_id in event_ids:
        event_time = (
            utc(choice(BASE_TIMESTAMPS)) + choice(TIME_OFFSETS) + choice(TIME_JITTERS)
        )
        events.append(
            {
                "event_id": event_id,
                "metric_id": choice(metric_ids),
                "profile_id": choice(
                    [*PROFILE_IDS, None, "stranger", *rng.sample(EXTRA_PROFILE_IDS, 3)]
                ),
                "event_time": event_time if rng.random() > 0.03 else None,
                "message": choice(MESSAGES),
                "attributed_message": choice(choice([MESSAGES, RARE_MESSAGES])),
                "attributed_flow": choice(FLOWS),
                "flow": choice(FLOWS),
                "bounce_type": choice(["Hard", "hard", "Soft", "", None]),
                "value": (value := choice(VALUES)) and Decimal(value),
                "conversion_count": choice([None, 0, 3]),
                "recorded_at": event_time
                + choice(RECORDING_LAGS)
                + choice(TIME_JITTERS),
            }
        )
    events += rng.choices(events, k=100)
    events += [max(events, key=lambda row: row["event_time"] or utc("2000-01-01"))] * 60
    rng.shuffle(events)
    return events


def _make_isolated_null_events() -> list[dict]:
    """Build events with a null profile, timestamp or value, each the only row in its group."""
    events = []
    for metric_id in [*METRIC_IDS.values(), "M97"]:
        for profile_id, event_time in (
            (None, "2024-02-20"),
            (f"timeless {metric_id}", None),
        ):
            dimensions = dict.fromkeys(DIMENSIONS, f"lone {len(events)}")
            events.append(
                make_event(
                    metric_id,
                    profile_id,
                    event_time,
                    event_id=10_000 + len(events),
                    **dimensions,
                )
            )
    return [*events, make_event("M98", "p1", None, event_id=9_999)]


def _make_report_rows(rng: Random, size: int) -> list[dict]:
    valid_dates = [
        (date(2023, 12, 20) + timedelta(days=n)).strftime("%m-%d-%Y") for n in range(30)
    ]
    dates = [
        *valid_dates,
        "1-05-2024",
        "02-30-2024",
        "2024-01-05",
        "01-05-2024 ",
        "",
        None,
    ]
    titles = [*[v.ACTIVE_ON_SITE, v.VIEWED_PRODUCT] * 4, "viewed product", "", None]
    rows = [
        {
            "date": rng.choice(dates),
            "title": rng.choice(titles),
            **{measure: rng.choice([None, 0, 1, 250]) for measure in REPORT_MEASURES},
        }
        for _ in range(size)
    ]
    return rows + rng.choices(rows, k=size // 4)


def _make_responses(rng: Random, size: int, make_body, **column_choices) -> list[dict]:
    """Build a shuffled mix of malformed responses and responses from ``make_body(request)``."""
    responses = []
    for i in range(size):
        request = {name: rng.choice(values) for name, values in column_choices.items()}
        body = BAD_BODIES[i] if i < len(BAD_BODIES) else json.dumps(make_body(request))
        responses.append((body, request))
    rng.shuffle(responses)
    return [
        make_response(body, rng.choice(RUN_DATES), **request)
        for body, request in responses
    ][::-1]


def _make_landed_tables(rng: Random) -> dict[str, list[dict]]:
    choice = rng.choice

    def make_items(make_item, max_items=8):
        size = rng.randint(0, max_items)
        return [
            choice(BAD_ITEMS) if rng.random() < 0.15 else make_item()
            for _ in range(size)
        ]

    def make_metric_item():
        name, metric_id = choice(list(METRIC_IDS.items()))
        return choice(
            [
                *[make_named_item(metric_id, name)] * 9,
                make_named_item(metric_id, "Renamed"),
                {"id": metric_id},
            ]
        )

    def make_profile_item():
        attributes = {"title": choice(["a\nb", "", None]), "email": choice(EMAILS)}
        attributes["location"] = choice([{"country": "Ísland"}, None, "nowhere"])
        profile_id = choice([*PROFILE_IDS, "newcomer"])
        full_profile = make_profile(
            profile_id, choice(CONSENTS), choice(CONSENT_TIMES), **attributes
        )
        return choice(
            [
                *[full_profile] * 5,
                {"id": profile_id},
                {"id": profile_id, "attributes": {"subscriptions": []}},
            ]
        )

    def make_segment_body(request):
        if request["segment_id"] is None:
            return make_page(
                *make_items(
                    lambda: make_named_item(
                        choice(["S1", "S2", "S4"]), choice([SEGMENT_NAME, None])
                    )
                )
            )
        return {
            "data": {
                "attributes": choice(
                    [{}, {"profile_count": None}, {"profile_count": 2}]
                )
            }
        }

    def make_aggregate_body(request):
        def make_series():
            values = choice(
                [[1, 2.5, 0], [3.0] * 7, [4e3], [], [1, None], [1, "2"], [True], 5]
            )
            dimensions = choice(
                [["msg_0"], ["msg_0"], [""], ["msg_0", "cart"], [None], [], "msg_0"]
            )
            measurement = choice([request["measurement"]] * 6 + ["Count"])
            return {"dimensions": dimensions, "measurements": {measurement: values}}

        return aggregate(*make_items(make_series, 12))

    def make_timeline_item():
        fields = {
            "statistic_id": choice(["M01", None]),
            "timestamp": choice([1710037800, 1710054000, 0, -1, None]),
            "conversion_count": choice([None, 1, 1, 23, -1]),
        }
        return {name: value for name, value in fields.items() if rng.random() > 0.1}

    def make_timeline_body(_request):
        return {
            "count": choice([32, 160, 4000, 3, 0, None, "32", 32.5]),
            "data": make_items(make_timeline_item),
        }

    links = ["a", "b", "c", "d", "e", "", None]
    return {
        "metric_pages": _make_responses(
            rng, 50, lambda _: make_page(*make_items(make_metric_item, 12))
        ),
        "profile_pages": _make_responses(
            rng,
            150,
            lambda _: make_page(
                *make_items(make_profile_item), next_link=choice(links)
            ),
            segment_id=[None, None, "S1", "S2", "S3", ""],
            crawl_id=range(12),
            page_link=links,
        ),
        "segment_pages": _make_responses(
            rng, 70, make_segment_body, segment_id=[None, None, "S1", "S2", "S9"]
        ),
        "aggregate_responses": _make_responses(
            rng,
            900,
            make_aggregate_body,
            metric_id=list(METRIC_IDS.values())[:9],
            request=[*(counter.name for counter in COUNTERS), "other"],
            measurement=[v.COUNT, v.UNIQUE, v.SUM_VALUE],
            by_fields=[["$message"], ["$flow"], ["$message", "$flow"], [], [None]],
        ),
        "timeline_pages": _make_responses(
            rng, 150, make_timeline_body, metric_id=["M01", None]
        ),
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice
    all_profile_ids = sorted({*PROFILE_IDS, *EXTRA_PROFILE_IDS})
    return {
        "email_events": _events(rng) + _make_isolated_null_events(),
        "metric_catalog": catalog(
            ("M01", v.RECEIVED),
            ("M05", "Renamed"),
            ("M13", v.PLACED_ORDER),
            ("M14", v.OPENED),
            ("M15", None),
            ("M15", v.DROPPED),
        )[::-1],
        "profile_snapshot": [
            {
                "profile_id": profile_id,
                "consent": choice(CONSENTS),
                "consent_timestamp": CONSENT_TIMES[i % len(CONSENT_TIMES)],
                "email": choice(EMAILS),
                "title": choice(["", None]),
                "created": utc(choice([*BASE_TIMESTAMPS[:2], None])),
            }
            for i, profile_id in enumerate(all_profile_ids)
        ],
        "segment_catalog": [
            {"segment_id": "S1", "name": SEGMENT_NAME, "profile_count": 2},
            {"segment_id": "S2", "name": SEGMENT_NAME, "profile_count": None},
            {"segment_id": "😀", "name": SEGMENT_NAME.lower(), "profile_count": 40},
            {"segment_id": "empty", "name": None, "profile_count": None},
        ],
        "segment_members": [
            {
                "segment_id": choice(["S1", "S2", "😀", "￮", ""]),
                "profile_id": choice([*all_profile_ids, "stranger"]),
            }
            for _ in range(300)
        ],
        "report_history": _make_report_rows(rng, 90),
        "report_batches": [
            {**row, "batch_id": batch_id}
            for batch_id in range(12)
            for row in _make_report_rows(rng, 10)
        ],
        **_make_landed_tables(rng),
    }
