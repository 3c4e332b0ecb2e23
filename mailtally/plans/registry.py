"""Registry of job entry points, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from mailtally.plans import predictions
from mailtally.plans.audience import people, subscribers
from mailtally.plans.campaigns import delivery, earnings, response
from mailtally.plans.events import aggregates, estimates, loads, timelines
from mailtally.plans.landed import audits, ingest, stores
from mailtally.plans.landed import nightly as landed_nightly
from mailtally.plans.report import nightly, upkeep
from mailtally.plans.streams import refreshes

_MODULES = (
    nightly,
    upkeep,
    landed_nightly,
    stores,
    ingest,
    audits,
    aggregates,
    loads,
    timelines,
    estimates,
    subscribers,
    people,
    delivery,
    response,
    earnings,
    refreshes,
    predictions,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
