"""Incrementally update the stored daily report as events arrive."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.errors import DataQualityError
from mailtally.jobs.report_table import ensure_schema
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.counters import (
    COUNTERS,
    sum_counters,
    counter_facts,
    aggregate_counters,
)
from mailtally.operators.report import report_rows
from mailtally.operators.report_history import upsert
from mailtally.operators.shaping import join_on_keys
from mailtally.settings import Settings
from mailtally.storage.scratch import checkpointed, staged
from mailtally.storage.table import Table
from mailtally.streaming.runner import (
    run_available_batches,
    deduplicate_stream,
    is_batch_pending,
    read_state_keys,
)

_COUNTER_TYPE = "decimal(28,2)"


def _hash_dedup_keys(facts: DataFrame) -> DataFrame:
    """Replace columns used only for deduplication with a 128-bit digest to keep state small."""
    digest_cols = (
        F.xxhash64(F.lit(salt), *facts.columns).alias(f"digest_{salt}")
        for salt in (0, 1)
    )
    return facts.select("counter", "value", *digest_cols)


def _format_parameters(settings: Settings) -> str:
    return f"{settings.period} and focus {settings.focus_message!r}"


def running_counters(report: Table, settings: Settings) -> Table:
    """Return the single-row table of running event counters for this period and focus message."""
    name = f"counters-{sha256(_format_parameters(settings).encode()).hexdigest()[:12]}"
    columns = (
        f"{c.name} {_COUNTER_TYPE if c.is_money else 'bigint'}" for c in COUNTERS
    )
    return report.side_table(name, ", ".join(columns))


def refresh_report(
    report: Table,
    events: DataFrame,
    catalog: MetricCatalog,
    audience: DataFrame,
    settings: Settings,
) -> None:
    """Upsert the run day's two rows into ``report`` after every batch of the ``events`` stream.

    Only new facts are added to the running counters, so refresh cost scales with the number of new
    events. Each period and focus message has its own counters. A run without new events still
    publishes, since the run day or the ``audience`` counters may have changed.
    """
    ensure_schema(report)
    audience = checkpointed(audience)
    facts = counter_facts(events, catalog, settings)
    counters = running_counters(report, settings)
    published = False

    def publish() -> None:
        nonlocal published
        totals = join_on_keys([sum_counters(counters.read()), audience])
        report.replace(
            upsert(report.read(), report_rows(totals, F.lit(settings.run_day)))
        )
        published = True

    def process_batch(new_facts: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it was already applied; otherwise Spark won't commit its state.
        with staged(aggregate_counters(new_facts)) as increments:
            if is_batch_pending(counters, batch_id):
                running_totals = sum_counters(counters.read().unionByName(increments))
                counters.replace(running_totals, batch_id=batch_id)
        publish()

    run_available_batches(
        deduplicate_stream(_hash_dedup_keys(facts)),
        process_batch,
        counters,
        _format_parameters(settings),
    )
    if not published:
        publish()


def audit_counters(
    report: Table, settings: Settings, repair: bool = False
) -> DataFrame:
    """Return the ``stored`` value, ``rebuilt`` value and ``drift`` for each ``counter``.

    Rebuilt values come from the state store, which holds every distinct fact seen, so no events are
    read. They must match the stored values, which are sums of per-batch increments. ``repair``
    writes the rebuilt counters back; without it, strict mode fails on any drift.
    """

    def unpivot_counters(counter_rows: DataFrame, value_name: str) -> DataFrame:
        counter_cols = [F.col(counter.name).cast(_COUNTER_TYPE) for counter in COUNTERS]
        return (
            sum_counters(counter_rows)
            .select(counter_cols)
            .unpivot([], None, "counter", value_name)
        )

    counters = running_counters(report, settings)
    facts = read_state_keys(counters)
    with staged(
        counters.read().limit(0) if facts is None else aggregate_counters(facts)
    ) as rebuilt:
        unpivoted = [
            unpivot_counters(counters.read(), "stored"),
            unpivot_counters(rebuilt, "rebuilt"),
        ]
        drift = (F.col("stored") - F.col("rebuilt")).cast(_COUNTER_TYPE)
        audit = checkpointed(
            join_on_keys(unpivoted, ["counter"]).withColumn("drift", drift)
        )
        drifted_counters = sorted(
            row.counter for row in audit.filter("drift != 0").collect()
        )
        if drifted_counters and repair:
            counters.replace(rebuilt)
    if drifted_counters and settings.strict and not repair:
        raise DataQualityError(
            f"these counters differ from the stream's state: {drifted_counters}"
        )
    return audit
