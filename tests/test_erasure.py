"""Tests for purging erased profiles. All profiles and pages, even malformed ones, are synthetic."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from mailtally import vocabulary as v
from mailtally.errors import StorageError
from mailtally.jobs.erasure import PersonalDataTables, purge
from mailtally.operators import erasure, skew
from mailtally.plans.audience.people import erased_profiles_purge
from mailtally.plans.landed.stores import landed_profile_fields
from mailtally.session import configured
from mailtally.sources.account import Account
from tests.accounts import make_event, make_page, make_profile, make_response
from tests.comparing import data_files, rows, count_rows_read
from tests.faults import Stopped, stops_after_commits

RETAINED_PROFILE = make_profile(
    "stays", v.SUBSCRIBED, title='a\n"b" \U0001f600', scores=[1.5, 1e-30, 2**70, None]
)
ERASED_PROFILE = make_profile("gone", None)
RETAINED_ITEMS = [
    RETAINED_PROFILE,
    None,
    "gone",
    {"id": "Gone"},
    {"friend": ERASED_PROFILE["id"]},
]
TRUNCATED_PAGE = json.dumps(make_page(ERASED_PROFILE))[:-5]
UNAFFECTED_PAGE = '{ "data" : [ {"id": "stays"} ] }'
EXPECTED_RECEIPT = [("gone", 3, 2, 2), ("only an event", 1, 0, 0)]


@pytest.fixture
def data_dir(account):
    order = make_event(v.PLACED_ORDER, "gone", "2024-01-05", "9.50")
    return account(
        profile_snapshot=[{"profile_id": "stays"}],
        email_events=[
            order,
            order,
            make_event(v.OPENED, "gone", "2024-05-01"),
            make_event(v.OPENED, "only an event", "2024-04-28 16:59:59"),
            make_event(v.OPENED, "newcomer", "2024-04-28 17:00:00"),
            make_event(v.PLACED_ORDER, "stays", "2024-01-05", "1.00"),
            make_event(v.OPENED, None, "2024-01-05"),
        ],
        segment_members=[
            {"segment_id": "A", "profile_id": p} for p in ("gone", "stays") * 2
        ],
        profile_pages=[
            make_response(
                make_page(
                    ERASED_PROFILE,
                    *RETAINED_ITEMS[:2],
                    ERASED_PROFILE,
                    *RETAINED_ITEMS[2:],
                    next_link="next",
                )
            ),
            make_response(UNAFFECTED_PAGE),
            make_response(TRUNCATED_PAGE),
        ],
    )


def test_purge_recovers_from_crash_after_each_table_commit(spark, data_dir, target):
    PersonalDataTables(spark, target).take_over(Account(spark, data_dir))
    with stops_after_commits() as fault_paths:
        fault_paths.add(target)
        for _ in ("receipts", "events", "members", "pages"):
            with pytest.raises(Stopped):
                erased_profiles_purge(spark, data_dir, target=target)
    assert (
        rows(erased_profiles_purge(spark, data_dir, target=target)) == EXPECTED_RECEIPT
    )

    tables = PersonalDataTables(spark, target)
    original_df = Account(spark, data_dir).events
    assert rows(tables.events.read().drop("profile_id")) == rows(
        original_df.drop("profile_id")
    )
    identified_df = tables.events.read().dropna(subset="profile_id")
    assert rows(identified_df, "profile_id", "value") == [
        ("newcomer", None),
        ("stays", Decimal("1.00")),
    ]
    assert rows(tables.members.read()) == [("A", "stays")] * 2
    bodies = sorted(rows(tables.pages.read(), "response_id", "body"))
    (_, purged), (_, unaffected), (malformed_id, malformed) = bodies
    assert json.loads(purged) == make_page(*RETAINED_ITEMS, next_link="next")
    assert (unaffected, malformed) == (UNAFFECTED_PAGE, TRUNCATED_PAGE)
    assert rows(tables.unpurged.read(), "response_id", "reason") == [
        (malformed_id, "malformed")
    ]

    files_before = data_files(target)
    assert (
        rows(erased_profiles_purge(spark, data_dir, target=target)) == EXPECTED_RECEIPT
    )
    assert data_files(target) == files_before


def test_requested_profiles_are_purged_again_after_reingestion(spark, data_dir, target):
    receipt = erased_profiles_purge(
        spark, data_dir, target=target, profile_ids=["gone", "unknown"]
    )
    assert rows(receipt) == [("gone", 3, 2, 2), ("unknown", 0, 0, 0)]
    clean_files = data_files(target)
    PersonalDataTables(spark, target).members.append(Account(spark, data_dir).members)
    receipt = erased_profiles_purge(spark, data_dir, target=target, profile_ids=[])
    assert rows(receipt) == [("gone", 3, 4, 2), ("unknown", 0, 0, 0)]
    assert (
        rows(PersonalDataTables(spark, target).members.read()) == [("A", "stays")] * 4
    )
    assert clean_files < data_files(target)


def test_previously_parsed_pages_do_not_restore_purged_profiles(
    spark, data_dir, target
):
    def get_parsed_profile_ids():
        return rows(
            landed_profile_fields(spark, target, f"{target}-parsed", []), "profile_id"
        )

    PersonalDataTables(spark, target).take_over(Account(spark, data_dir))
    assert ("gone",) in get_parsed_profile_ids()
    erased_profiles_purge(spark, data_dir, target=target)
    assert ("gone",) not in get_parsed_profile_ids()


def test_purge_raises_when_erased_profiles_remain(spark, data_dir, target, monkeypatch):
    monkeypatch.setattr(erasure, "without_items", lambda pages, positions: pages)
    with pytest.raises(StorageError, match="1 erased people are still"):
        erased_profiles_purge(spark, data_dir, target=target)


def test_purge_scans_rows_only_to_search_rewrite_and_verify(spark, account, target):
    profile_ids = ["gone", *(f"p{n}" for n in range(999))]
    data_dir = account(
        email_events=[make_event(v.OPENED, p, "2024-01-05") for p in profile_ids],
        segment_members=[{"segment_id": "A", "profile_id": p} for p in profile_ids],
        profile_pages=[make_response(make_page(*({"id": p} for p in profile_ids)))],
    )
    tables = PersonalDataTables(spark, target)
    tables.take_over(Account(spark, data_dir))
    rows_read = count_rows_read(
        spark, lambda: purge(tables, spark.sql("select 'gone' as profile_id"))
    )
    assert rows_read // len(profile_ids) == 2 * 3
    assert rows(tables.receipt()) == [("gone", 1, 1, 1)]


def test_purges_without_broadcast_and_salts_hot_keys(
    spark, account, target, monkeypatch, caplog
):
    profile_ids = ["stays"] * 50 + [None] * 50 + ["gone"] * 50 + [""]
    data_dir = account(
        email_events=[make_event(v.OPENED, p, None) for p in profile_ids] * 2,
        profile_pages=[
            make_response(make_page(ERASED_PROFILE, *RETAINED_ITEMS, ERASED_PROFILE)),
            make_response(TRUNCATED_PAGE),
            make_response(None),
        ],
    )
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 10)
    erased_ids = ["gone", "gone", "", None]
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with caplog.at_level("INFO", skew.log.name):
            receipt = erased_profiles_purge(
                spark, data_dir, target=target, profile_ids=erased_ids
            )
    assert "salting" in caplog.text
    assert rows(receipt) == [("", 2, 0, 0), ("gone", 100, 0, 2)]
    tables = PersonalDataTables(spark, target)
    assert Counter(rows(tables.events.read(), "profile_id")) == {
        ("stays",): 100,
        (None,): 202,
    }
    assert rows(tables.unpurged.read(), "reason") == [("empty",), ("malformed",)]


def test_purge_of_missing_tables_reports_zero_counts(spark, target):
    tables = PersonalDataTables(spark, target)
    purge(tables, spark.sql("select 'gone' as profile_id"))
    assert rows(tables.receipt()) == [("gone", 0, 0, 0)]
