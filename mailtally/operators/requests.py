"""Compute monthly series for any number of aggregate requests in a single scan of the events."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import local_month
from mailtally.functions.numbers import money_total
from mailtally.operators.aggregates import MEASUREMENTS
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.counters import COUNTERS, Counter, Scope
from mailtally.operators.events import DIMENSIONS, named_events
from mailtally.operators.shaping import calendar_buckets, to_series
from mailtally.settings import Period

_MEASURE_TYPE = "decimal(28,2)"
_MIN_DIMENSIONS = 2


@dataclass(frozen=True)
class Request:
    """A ``measurement`` of the metrics named ``metric``, grouped by month and ``by`` dimensions.

    ``where`` is a Spark SQL predicate on the events, in which a missing dimension is ``''``.
    """

    name: str
    metric: str
    measurement: str
    by: Sequence[str] = ()
    where: str | None = None

    def __post_init__(self) -> None:
        if self.measurement not in MEASUREMENTS or not set(self.by) <= set(DIMENSIONS):
            raise ValueError(
                f"{self} must take one of {MEASUREMENTS} by some of {DIMENSIONS}"
            )


def _build_counter_request(counter: Counter) -> Request:
    """Build the platform request for a counter. Only orders are filtered in the request itself."""
    base_args = counter.name, counter.metric, counter.measurement
    if counter.metric != v.PLACED_ORDER:
        return Request(*base_args, counter.by or ["message"])
    if counter.scope is Scope.ATTRIBUTED:
        group_cols = ["attributed_message", "attributed_flow"]
        return Request(*base_args, group_cols, where="attributed_message != ''")
    return Request(*base_args, ["flow"])


REPORT_REQUESTS = tuple(map(_build_counter_request, COUNTERS))


def _request_fact(
    request_index: int, request: Request, dimensions: Sequence[str]
) -> Column:
    """Build a fact struct keyed by profile or event id, or null if the request does not match."""
    counts_profiles = F.lit(request.measurement == v.UNIQUE)
    dimension_values = [*map(F.col, request.by), *[F.lit("")] * len(dimensions)]
    fact = F.struct(
        F.lit(request_index).alias("number"),
        *(value.alias(name) for name, value in zip(dimensions, dimension_values)),
        F.when(counts_profiles, F.col("profile_id")).alias("person"),
        F.when(~counts_profiles, F.col("event_id")).alias("event"),
        F.when(F.lit(request.measurement == v.SUM_VALUE), F.zeroifnull("value")).alias(
            "amount"
        ),
    )
    return F.when(
        (F.col("metric_name") == request.metric) & F.expr(request.where or "true"), fact
    )


def request_series(
    events: DataFrame,
    catalog: MetricCatalog,
    requests: Sequence[Request],
    period: Period,
) -> DataFrame:
    """Return a zero-filled ``series`` and its ``total`` per request, metric id and non-empty group.

    The only large shuffle deduplicates the facts. It is keyed by event or profile id, so a skewed
    group is spread across all tasks.
    """
    if not requests:
        raise ValueError("there is no request to answer")
    num_dimensions = max(_MIN_DIMENSIONS, *(len(request.by) for request in requests))
    dimensions = [f"dimension_{i + 1}" for i in range(num_dimensions)]
    facts = F.array(
        *(_request_fact(i, request, dimensions) for i, request in enumerate(requests))
    )
    month = local_month("event_time", period.zone).alias("month")
    keys = ["number", "metric_id", *dimensions]
    measure = money_total(
        "coalesce(amount, int(person is not null or event is not null))"
    )
    monthly = (
        named_events(
            events, catalog, sorted({request.metric for request in requests}), period
        )
        .select("metric_id", month, F.inline(facts))
        .filter(F.col("number").isNotNull())
        .distinct()
        .groupBy(*keys, "month")
        .agg(measure.alias("figure"))
    )

    def get_request_attribute(attribute: str) -> Column:
        return F.get(
            F.lit([getattr(request, attribute) for request in requests]), "number"
        )

    total = F.aggregate(
        "series.figure",
        F.lit(0).cast(_MEASURE_TYPE),
        lambda acc, x: (acc + x).cast(_MEASURE_TYPE),
    )
    return to_series(monthly, keys, "month", calendar_buckets(period, "month")).select(
        get_request_attribute("name").alias("request"),
        "metric_id",
        *dimensions,
        get_request_attribute("measurement").alias("measurement"),
        F.col("series.figure").alias("series"),
        total.alias("total"),
    )
