"""Tests for ingesting landed responses: quarantine, strict mode, reruns and pagination."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path
from random import Random

import pytest

from mailtally import vocabulary as v
from mailtally.errors import DataQualityError
from mailtally.jobs.ingest import quarantine_table
from mailtally.plans.definitions import load_definition
from mailtally.plans.landed import audits, ingest, nightly
from mailtally.settings import DEFAULTS
from mailtally.storage.table import Table
from tests.accounts import (
    add_file,
    aggregate,
    make_named_item,
    make_page,
    make_profile,
    make_response,
)
from tests.awkward import RUN_DATES
from tests.comparing import assert_tables_equal, rows, run_sql

STRICT_SETTINGS = replace(DEFAULTS, strict=True)
SUNDAY = date(2024, 4, 28)
MONDAY = date(2024, 4, 29)
# A deliberately truncated JSON response body.
TRUNCATED_BODY = '{"data": [{"id": "p'


@pytest.fixture
def quarantined(spark, target):
    def read_quarantine():
        quarantine_df = quarantine_table(Table(spark, target, "run_date date")).read()
        return rows(quarantine_df, "run_date", "item_no", "reason", "body")

    return read_quarantine


def test_reloading_a_run_overwrites_only_that_run(spark, account, target, quarantined):
    initial_dir = account(
        profile_pages=[
            make_response(make_page(None, make_profile("p1", v.SUBSCRIBED)), SUNDAY),
            make_response(make_page(make_profile("p2", v.SUBSCRIBED)), MONDAY),
            make_response(TRUNCATED_BODY, MONDAY),
        ]
    )
    ingest.profile_pages_ingest(spark, initial_dir, target=target)
    assert quarantined() == [
        (SUNDAY, 1, "no_id", None),
        (MONDAY, 0, "malformed", TRUNCATED_BODY),
    ]

    pages = [
        make_response(make_page(make_profile("p3", v.SUBSCRIBED)), run_date)
        for run_date in (SUNDAY, MONDAY)
    ]
    refetch_dir = account(profile_pages=pages)
    stored_df = ingest.profile_pages_ingest(
        spark, refetch_dir, target=target, run_days=[MONDAY]
    )
    assert rows(stored_df, "run_date", "profile_id") == [(SUNDAY, "p1"), (MONDAY, "p3")]
    assert quarantined() == [(SUNDAY, 1, "no_id", None)]


def test_reads_responses_from_partitioned_json_files(spark, tmp_path):
    partition_dir = (
        tmp_path / "profile_pages.json" / "run_date=2024-04-29" / "segment_id=007"
    )
    partition_dir.mkdir(parents=True)
    member = make_profile("p1", v.SUBSCRIBED, email="a@x.test")
    record = {"response_id": 5, "body": json.dumps(make_page(member))}
    (partition_dir / "page.json").write_text(json.dumps(record))
    assert rows(ingest.member_pages_ingest(spark, str(tmp_path))) == [
        (5, 1, MONDAY, "007", "p1", "a@x.test", None, v.SUBSCRIBED, None)
    ]


def test_json_edge_cases_parse_consistently_in_custom_session(
    spark, account, target, quarantined
):
    # Deliberate edge cases: a duplicate key, trailing text, and fields with unexpected types.
    trailing_text_body = '{"data":[{"id":"z"}]},"mailtally:end-of-body"]junk'
    wrong_types_body = make_page(
        {"id": {"a": 1}},
        make_profile("b", True, 2024, title=["x"]),
        make_profile("c", "true"),
    )
    bodies = [
        '{"data":[{"id":"a"}],"links":{},"links":{}}',
        trailing_text_body,
        wrong_types_body,
    ]
    custom_session = spark.newSession()
    custom_session.conf.set("spark.sql.variant.allowDuplicateKeys", "false")

    data_dir = account(profile_pages=[make_response(body) for body in bodies])
    stored_df = ingest.profile_pages_ingest(custom_session, data_dir, target=target)
    actual = rows(stored_df, "profile_id", "title", "consent", "consent_timestamp")
    assert actual == [
        ("a", None, None, None),
        ("b", None, None, None),
        ("c", None, "true", None),
    ]
    assert quarantined() == [
        (MONDAY, 0, "malformed", trailing_text_body),
        (MONDAY, 1, "no_id", None),
    ]


def test_rejected_aggregate_rows_get_first_matching_reason(spark, account, target):
    series = [
        None,
        {"dimensions": "msg_0", "measurements": {}},
        {"dimensions": [], "measurements": {"unique": [1]}},
        {"dimensions": [], "measurements": {"count": [1, "2"]}},
        {"dimensions": [], "measurements": {"count": []}},
    ]
    responses = [
        make_response(body, measurement=v.COUNT)
        for body in (aggregate(*series), TRUNCATED_BODY)
    ]
    data_dir = account(aggregate_responses=responses)
    rejected_df = ingest.aggregate_rows_validate(spark, data_dir, target=target)
    assert rows(rejected_df, "row_no", "reason") == [
        (0, "not_a_list"),
        (1, "not_object"),
        (2, "no_dimensions"),
        (3, "no_measurement"),
        (4, "bad_number"),
    ]
    assert rows(spark.read.parquet(target), "item_no") == [(5,)]
    with pytest.raises(DataQualityError, match="1 bad_number in aggregate_responses"):
        ingest.aggregate_rows_validate(spark, data_dir, STRICT_SETTINGS)


def test_strict_report_load_fails_before_writing(spark, awkward_dir, account, target):
    no_segments_dir = account(
        metric_pages=[
            make_response(make_page(make_named_item("M11", v.SUBSCRIBED_TO_LIST)))
        ]
    )
    for data_dir, expected_error in (
        (awkward_dir, "malformed"),
        (no_segments_dir, "0 segments"),
    ):
        with pytest.raises(DataQualityError, match=expected_error):
            nightly.landed_report_load(spark, data_dir, STRICT_SETTINGS, target)
        assert not Path(target).exists()


def make_complete_run():
    """Build input tables for a run with one required counter series and a two-page listing."""
    spam_request = {
        "metric_id": "M03",
        "request": "spam_email_count",
        "measurement": v.COUNT,
    }
    return {
        "metric_pages": [
            make_response(make_page(make_named_item("M03", v.MARKED_SPAM)))
        ],
        "aggregate_responses": [make_response(aggregate(), **spam_request)],
        "segment_pages": [
            make_response(make_page(make_named_item("S1", DEFAULTS.segment_name))),
            make_response({"data": {"attributes": {}}}, segment_id="S1"),
        ],
        "profile_pages": [
            make_response(make_page(next_link="lost"), segment_id="S2", crawl_id=3),
            make_response(make_page(), segment_id="S1", crawl_id=2),
            make_response(make_page(next_link="second")),
            make_response(make_page(next_link=""), page_link="second"),
        ],
    }


def test_run_is_complete_when_all_required_inputs_are_complete(spark, account):
    tables = make_complete_run()
    tables["profile_pages"].append(make_response(TRUNCATED_BODY, SUNDAY, crawl_id=4))
    tables["metric_pages"] += [
        make_response(body, SUNDAY) for body in (make_page(next_link="lost"), None)
    ]
    assert rows(nightly.landed_run_completeness(spark, account(**tables))) == [
        (SUNDAY, "metrics", "", True, 2, "broken", False),
        (SUNDAY, "profiles", "", True, 1, "broken", False),
        (SUNDAY, "segments", "", True, 0, "missing", False),
        (MONDAY, "detail", "S1", True, 1, "whole", True),
        (MONDAY, "members", "S1", True, 1, "whole", True),
        (MONDAY, "members", "S2", False, 1, "broken", True),
        (MONDAY, "metrics", "", True, 1, "whole", True),
        (MONDAY, "profiles", "", True, 2, "whole", True),
        (MONDAY, "segments", "", True, 1, "whole", True),
        (MONDAY, "spam_email_count", "M03", True, 1, "whole", True),
    ]


def test_strict_report_load_fails_until_missing_page_arrives(spark, account, target):
    tables = make_complete_run()
    last_page = tables["profile_pages"].pop()
    data_dir = account(**tables)
    with pytest.raises(
        DataQualityError, match="incomplete run: 2024-04-29 profiles broken"
    ):
        nightly.landed_report_load(spark, data_dir, STRICT_SETTINGS, target)
    assert not Path(target).exists()
    add_file(data_dir, "profile_pages", [last_page])
    assert (
        nightly.landed_report_load(spark, data_dir, STRICT_SETTINGS, target).count()
        == 2
    )


def test_landed_counters_respect_focus_message_and_strict_mode(
    spark, account, awkward_dir
):
    series = [
        {"dimensions": [f"msg_{n}"], "measurements": {"count": [n, 10]}}
        for n in range(3)
    ]
    request = {
        "metric_id": "M01",
        "request": "delivered_email_count",
        "measurement": v.COUNT,
    }
    data_dir = account(
        metric_pages=[make_response(make_page(make_named_item("M01", v.RECEIVED)))],
        aggregate_responses=[make_response(aggregate(*series), **request)],
    )
    for focus_message, delivered in (("msg_2", 12.0), (None, 33.0)):
        counters_df = nightly.landed_event_counters(
            spark, data_dir, replace(STRICT_SETTINGS, focus_message=focus_message)
        )
        assert rows(counters_df.filter("total > 0")) == [
            (MONDAY, "delivered_email_count", delivered)
        ]
    with pytest.raises(DataQualityError, match="faulty responses"):
        nightly.landed_event_counters(spark, awkward_dir, STRICT_SETTINGS)


def test_overlapping_incremental_loads_match_full_report(spark, awkward_dir, target):
    nightly.landed_report_load(
        spark, awkward_dir, target=target, run_days=RUN_DATES[2:]
    )
    stored_df = nightly.landed_report_load(
        spark, awkward_dir, target=target, run_days=RUN_DATES[:3]
    )
    assert_tables_equal(
        stored_df, run_sql(load_definition("landed_report_load"), awkward_dir)
    )


def test_page_chain_walk_matches_reference_implementation(spark, account):
    def make_chain(length, last_link):
        links = [None, *(f"link-{number}" for number in range(1, length))]
        return dict(zip(links, [*links[1:], last_link]))

    crawls = [
        make_chain(length, None) for length in (1, 2, 3, 4, 5, 16, 17, 64, 65, 300)
    ]
    crawls += [
        make_chain(40, "link-7"),
        make_chain(2, "link-1"),
        make_chain(9, "lost"),
        {"link-1": None},
    ]
    crawls += [
        {
            **make_chain(20, ""),
            "stray": "link-3",
            "ring-a": "ring-b",
            "ring-b": "ring-a",
        }
    ]
    page_keys = [
        (crawl_id, link) for crawl_id, crawl in enumerate(crawls) for link in crawl
    ]
    Random(3).shuffle(page_keys)
    pages = [
        make_response(
            make_page(next_link=crawls[crawl_id][link]),
            crawl_id=crawl_id,
            page_link=link,
        )
        for crawl_id, link in page_keys
    ]

    def compute_expected_row(response):
        crawl = crawls[response["crawl_id"]]
        page_numbers = {}
        link = None
        complete = False
        while link in crawl and link not in page_numbers and not complete:
            page_numbers[link] = len(page_numbers) + 1
            link = crawl[link]
            complete = not link
        page_no = page_numbers.get(response["page_link"])
        return response["response_id"], response["crawl_id"], page_no, complete

    actual = rows(audits.page_chain_walk(spark, account(profile_pages=pages)))
    assert sorted(actual) == [compute_expected_row(response) for response in pages]
