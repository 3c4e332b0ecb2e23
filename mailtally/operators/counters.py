"""Compute the report's thirteen event counters with one scan and one large shuffle.

Each event is exploded into *facts*: rows at the grain of a counter. For a count or a sum, the grain
is the event. For a unique count, it is the profile per metric id, group and month, so one profile
can count several times. Deduplicating facts removes both duplicate events and a profile's repeated
actions, and a high-volume message is distributed across all tasks by profile, which avoids skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from enum import Enum, auto

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import local_day, local_month
from mailtally.functions.numbers import money_total, total
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.events import named_events
from mailtally.operators.shaping import calendar_buckets, fill_gaps
from mailtally.settings import Period, Settings


class Scope(Enum):
    """The subset of a metric's events that a counter includes."""

    ALL = auto()
    FOCUS = auto()
    ATTRIBUTED = auto()


@dataclass(frozen=True)
class Counter:
    """A measurement of one metric; ``by`` lists the grouping dimensions for unique counts."""

    name: str
    metric: str
    measurement: str
    scope: Scope = Scope.ALL
    by: tuple[str, ...] = ()

    @property
    def is_money(self) -> bool:
        return self.measurement == v.SUM_VALUE

    def add_up(self, expression: str, where: str | None = None) -> Column:
        """Return an aggregate that sums ``expression``, with this counter's name and data type."""
        return (money_total if self.is_money else total)(expression, where).alias(
            self.name
        )


_BY_MESSAGE = ("message",)
_BY_ATTRIBUTED_MESSAGE = ("attributed_message",)
_BY_ATTRIBUTED_MESSAGE_AND_FLOW = ("attributed_message", "attributed_flow")

# The event counters, in their published order.
COUNTERS = (
    Counter("delivered_email_count", v.RECEIVED, v.COUNT, Scope.FOCUS),
    Counter("bounced_email_count", v.BOUNCED, v.UNIQUE, by=("bounce_type",)),
    Counter("spam_email_count", v.MARKED_SPAM, v.COUNT),
    Counter("dropped_email_count", v.DROPPED, v.COUNT),
    Counter("opened_email_count", v.OPENED, v.UNIQUE, Scope.FOCUS, _BY_MESSAGE),
    Counter("clicked_email_count", v.CLICKED, v.UNIQUE, by=_BY_MESSAGE),
    Counter(
        "conversion_active_on_site_count",
        v.ACTIVE_ON_SITE,
        v.UNIQUE,
        Scope.ATTRIBUTED,
        _BY_ATTRIBUTED_MESSAGE,
    ),
    Counter(
        "conversion_viewed_product_count",
        v.VIEWED_PRODUCT,
        v.UNIQUE,
        Scope.ATTRIBUTED,
        _BY_ATTRIBUTED_MESSAGE,
    ),
    Counter(
        "revenue_unique_count",
        v.PLACED_ORDER,
        v.UNIQUE,
        Scope.ATTRIBUTED,
        _BY_ATTRIBUTED_MESSAGE_AND_FLOW,
    ),
    Counter("total_revenue_count", v.PLACED_ORDER, v.SUM_VALUE),
    Counter("total_order_count", v.PLACED_ORDER, v.COUNT),
    Counter("delivered_email_unique_count", v.RECEIVED, v.UNIQUE, by=_BY_MESSAGE),
    Counter("revenue_count", v.PLACED_ORDER, v.SUM_VALUE, Scope.ATTRIBUTED),
)


def _counter_predicate(**criteria: object) -> str:
    """Build a SQL predicate matching facts whose counter has the given attribute values."""
    indices = (
        str(index)
        for index, counter in enumerate(COUNTERS)
        if all(
            getattr(counter, attribute) == value
            for attribute, value in criteria.items()
        )
    )
    return f"counter in ({', '.join(indices)})"


def _group_column(place: int) -> str:
    """Build a SQL expression selecting the dimension ``by[place]`` of each fact's counter."""
    cases = (
        f"when {i} then {c.by[place]}"
        for i, c in enumerate(COUNTERS)
        if len(c.by) > place
    )
    return f"case counter {' '.join(cases)} end as group_{place}"


def counter_facts(
    events: DataFrame, catalog: MetricCatalog, settings: Settings, *extra_columns: str
) -> DataFrame:
    """Explode batch or streaming events into facts, keeping duplicates and ``extra_columns``."""
    counters_by_metric = defaultdict(list)
    for index, counter in enumerate(COUNTERS):
        counters_by_metric[counter.metric].append(str(index))
    cases = (
        f"when '{name}' then array({', '.join(indices)})"
        for name, indices in counters_by_metric.items()
    )
    facts = named_events(
        events, catalog, counters_by_metric, settings.period
    ).withColumns(
        {
            "month": local_month("event_time", settings.period.zone),
            "counter": F.expr(f"explode(case metric_name {' '.join(cases)} end)"),
        }
    )

    if settings.focus_message is not None:
        is_focus_message = F.col("message") == settings.focus_message
        facts = facts.filter(
            is_focus_message | ~F.expr(_counter_predicate(scope=Scope.FOCUS))
        )
    is_unique_counter = _counter_predicate(measurement=v.UNIQUE)
    return (
        facts.filter(
            f"attributed_message != '' or not {_counter_predicate(scope=Scope.ATTRIBUTED)}"
        )
        .filter(f"profile_id is not null or not {is_unique_counter}")
        .selectExpr(
            "counter",
            "metric_id",
            "month",
            *map(_group_column, range(max(len(counter.by) for counter in COUNTERS))),
            f"if({is_unique_counter}, profile_id, null) as profile_id",
            f"if({is_unique_counter}, null, event_id) as event_id",
            f"if({_counter_predicate(measurement=v.SUM_VALUE)}, value, null) as value",
            *extra_columns,
        )
    )


def aggregate_counters(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate facts into counters per key. The facts must already be deduplicated."""
    aggregations = (
        counter.add_up("value" if counter.is_money else "1", where=f"counter = {index}")
        for index, counter in enumerate(COUNTERS)
    )
    return facts.groupBy(*keys).agg(*aggregations)


def sum_counters(partial_counts: DataFrame) -> DataFrame:
    """Sum partial counters from disjoint sets of facts into one row; zeros for empty input."""
    return partial_counts.agg(*(counter.add_up(counter.name) for counter in COUNTERS))


def event_counters(
    events: DataFrame, catalog: MetricCatalog, settings: Settings
) -> DataFrame:
    """Return a single row with the counters for the whole period."""
    return aggregate_counters(counter_facts(events, catalog, settings).distinct())


def monthly_counters(
    events: DataFrame, catalog: MetricCatalog, settings: Settings
) -> DataFrame:
    """Return the counters for each ``month`` of the period, including months without events."""
    monthly_counts = aggregate_counters(
        counter_facts(events, catalog, settings).distinct(), ["month"]
    )
    return fill_gaps(
        monthly_counts, [], "month", calendar_buckets(settings.period, "month")
    )


def counters_as_of_runs(
    events: DataFrame, catalog: MetricCatalog, settings: Settings, run_period: Period
) -> DataFrame:
    """Return point-in-time counters for each ``run_date`` in ``run_period``.

    A fact counts from the first run after it was recorded, so any number of runs needs only one
    pass over the events, followed by a running sum over one row per run.
    """
    time_of_day = datetime.combine(datetime.min, settings.run_time) - datetime.min
    next_run_date = local_day(
        "recorded_at", run_period.zone, shift=timedelta(days=1) - time_of_day
    )
    recorded_events = events.filter(
        F.col("recorded_at") < run_period.ends_at
    ).withColumn("run_date", F.greatest(next_run_date, F.lit(run_period.start)))
    facts = counter_facts(recorded_events, catalog, settings, "run_date")
    fact_columns = [column for column in facts.columns if column != "run_date"]
    first_seen = facts.groupBy(*fact_columns).agg(F.min("run_date").alias("run_date"))
    increments = fill_gaps(
        aggregate_counters(first_seen, ["run_date"]),
        [],
        "run_date",
        calendar_buckets(run_period),
    )
    running_totals = (
        f"sum({c.name}) over (order by run_date) as {c.name}" for c in COUNTERS
    )
    return increments.selectExpr("run_date", *running_totals)
