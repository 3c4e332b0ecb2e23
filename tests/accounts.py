"""Build small test accounts. All profiles, addresses and responses are synthetic."""

from __future__ import annotations

import json
from datetime import date, datetime, timezone
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from mailtally import vocabulary as v
from mailtally.schemas import INPUT_SCHEMAS

METRIC_IDS = {
    v.RECEIVED: "M01",
    v.DROPPED: "M02",
    v.MARKED_SPAM: "M03",
    v.OPENED: "M04",
    v.CLICKED: "M05",
    v.BOUNCED: "M06",
    v.VIEWED_PRODUCT: "M07",
    v.ACTIVE_ON_SITE: "M08",
    v.PLACED_ORDER: "M09",
    v.UNSUBSCRIBED_FROM_LIST: "M10",
    v.SUBSCRIBED_TO_LIST: "M11",
    "Unused Metric": "M12",
}
RUN_DATE = date(2024, 4, 29)

_ids = count(1)


def utc(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def catalog(
    *extra_metrics: tuple[str, str | None], without: str | None = None
) -> list[dict]:
    metrics = [
        *((i, name) for name, i in METRIC_IDS.items() if name != without),
        *extra_metrics,
    ]
    return [
        {"metric_id": i, "name": name, "position": n}
        for n, (i, name) in enumerate(metrics, 1)
    ]


def make_event(
    metric: str, person: str | None, time: str | None, value=None, **columns
) -> dict:
    """Build an event with a unique ID, recorded at its event time; ``metric`` is a name or an ID."""
    return {
        "event_id": next(_ids),
        "metric_id": METRIC_IDS.get(metric, metric),
        "profile_id": person,
        "event_time": utc(time),
        "value": None if value is None else Decimal(value),
        "recorded_at": utc(time or "2024-01-01"),
        **columns,
    }


def make_response(body, run_date: date = RUN_DATE, **columns) -> dict:
    """Build a raw response with a unique ID, JSON-encoding ``body`` unless it is a string or None."""
    return {
        "response_id": next(_ids),
        "run_date": run_date,
        "crawl_id": 1,
        "fetched_at": utc("2024-04-29 17:00"),
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **columns,
    }


def make_page(*items, next_link: str | None = None) -> dict:
    return {"data": list(items), "links": {"next": next_link}}


def make_named_item(item_id: str | None, name: str | None) -> dict:
    return {"id": item_id, "attributes": {"name": name}}


def make_profile(
    profile_id: str | None,
    consent: str | None,
    consent_timestamp: str | None = None,
    **attributes,
) -> dict:
    marketing = {"consent": consent, "consent_timestamp": consent_timestamp}
    subscriptions = {"email": {"marketing": marketing}}
    return {
        "id": profile_id,
        "attributes": {"subscriptions": subscriptions, **attributes},
    }


def aggregate(*series) -> dict:
    return {"data": {"attributes": {"data": list(series)}}}


def make_report_row(
    day: str | None, title: str | None, open_rate: float | None, **columns
) -> dict:
    return {"date": day, "title": title, "open_rate": open_rate, **columns}


def add_file(data_dir: str | Path, table: str, rows: list[dict]) -> Path:
    """Append a Parquet file to an input table and return its path."""
    path = Path(data_dir, f"{table}.parquet", f"part-{next(_ids):08d}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table])), path
    )
    return path


def write_account(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables. By default the catalog has the standard metrics and the rest are empty."""
    tables = {"metric_catalog": catalog(), **tables}
    for table in INPUT_SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)
