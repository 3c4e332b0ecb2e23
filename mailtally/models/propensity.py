"""Per-profile models of purchase propensity, spend and unsubscribe risk.

The models train on historical data only. The full history is split at cutoff dates one forecast
horizon apart; a profile's activity before a cutoff provides the features, and its activity in the
next horizon provides the label. Events in the forecast period only populate the actual outcomes.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import local_day
from mailtally.functions.numbers import money_total, total
from mailtally.operators.catalog import MetricCatalog
from mailtally.operators.engagement import order_value
from mailtally.operators.events import has_person, is_metric, deduplicate_events
from mailtally.operators.skew import repartition_with_salt, estimate_num_partitions
from mailtally.settings import Period
from mailtally.storage.scratch import cached, checkpointed

# Ridge penalty strength as an equivalent number of outcomes, so it matters only for small accounts.
RIDGE_OUTCOMES = 5.0
# Each profile's mean order value is smoothed with a prior of this many average orders.
PRIOR_ORDERS = 3
# Each profile's mean order value is capped at this multiple of the geometric mean across buyers.
OUTLIER_CAP_MULTIPLE = 20
# Weights are rounded to this many decimals so that scores do not depend on summation order.
WEIGHT_DECIMALS = 6

ACTIVITIES = {
    "deliveries": (v.RECEIVED,),
    "opens": (v.OPENED,),
    "clicks": (v.CLICKED,),
    "visits": (v.ACTIVE_ON_SITE,),
    "views": (v.VIEWED_PRODUCT,),
    "orders": (v.PLACED_ORDER,),
    "failures": (v.BOUNCED, v.DROPPED),
    "complaints": (v.MARKED_SPAM,),
    "signups": (v.SUBSCRIBED_TO_LIST,),
    "departures": (v.UNSUBSCRIBED_FROM_LIST,),
}
OTHER_ACTIVITY = "others"
RECENT_ACTIVITIES = ("deliveries", "opens", "visits", "orders")


def person_snapshots(
    events: DataFrame, catalog: MetricCatalog, ahead: Period
) -> DataFrame:
    """Build one row per profile and cutoff (``cut``) with prior events; ``ahead`` starts at cutoff 0.

    Each row holds the cumulative activity before the cutoff, and the activity in the preceding
    (``recent_``) and following (``next_``) horizons. An event's ``age`` is the number of whole
    horizons between it and cutoff 0, or -1 within ``ahead``. The partition count scales with the
    event log to keep task size bounded.
    """
    activities = [*ACTIVITIES, OTHER_ACTIVITY]
    activity_index = F.coalesce(
        *(
            F.when(is_metric(*metrics), activities.index(name))
            for name, metrics in ACTIVITIES.items()
        ),
        F.lit(activities.index(OTHER_ACTIVITY)),
    )
    days_before = (
        F.datediff(F.lit(ahead.start), local_day("event_time", ahead.zone)) - 1
    )
    horizons_before = F.floor(days_before / ahead.day_count).alias("age")
    eligible_events = events.filter(
        has_person() & (F.col("event_time") < ahead.ends_at)
    )
    # There is one cutoff before each horizon with events, so the date range bounds the collect.
    count_exprs = F.count("*").alias("events"), F.approx_count_distinct(
        "profile_id"
    ).alias("people")
    horizons = eligible_events.groupBy(horizons_before).agg(*count_exprs).collect()
    cutoffs = sorted(
        {0, *(horizon.age + 1 for horizon in horizons if horizon.age >= 0)}
    )
    activity_events = catalog.label(eligible_events).select(
        "event_id",
        "profile_id",
        horizons_before,
        activity_index.alias("kind"),
        order_value(),
    )
    salted = repartition_with_salt(
        activity_events, "profile_id", "event_id", sum(h.events for h in horizons)
    )
    paid_value = F.when(F.col("value") > 0, F.col("value"))
    per_horizon = (
        deduplicate_events(salted, "profile_id", "salt", "age", "kind", "value")
        .groupBy("profile_id", "salt", "age")
        .agg(
            *(
                F.count_if(F.col("kind") == index).alias(name)
                for index, name in enumerate(activities)
            ),
            F.sum("value").alias("spend"),
            F.sum(paid_value).alias("paid"),
            F.count(paid_value).alias("paid_orders"),
        )
    )

    in_history = "age >= cut"
    in_last_horizon = "age = cut"
    in_next_horizon = "age = cut - 1"

    def sum_if(condition: str, column: str) -> Column:
        return (money_total if column in ("spend", "paid") else total)(
            column, condition
        )

    # Shuffle while there is one row per profile, horizon and salt, before exploding by cutoff.
    estimated_rows = sum(h.people * bisect_right(cutoffs, h.age + 1) for h in horizons)
    return checkpointed(
        per_horizon.repartition(
            estimate_num_partitions(events.sparkSession, estimated_rows), "profile_id"
        )
        .withColumn("cut", F.explode(F.lit(cutoffs)))
        .filter(f"{in_history} or {in_next_horizon}")
        .groupBy("profile_id", "cut")
        .agg(
            F.bool_or(F.expr(in_history)).alias("has_history"),
            *(
                sum_if(in_history, c).alias(c)
                for c in (*activities, "spend", "paid", "paid_orders")
            ),
            *(
                sum_if(in_last_horizon, c).alias(f"recent_{c}")
                for c in RECENT_ACTIVITIES
            ),
            *(
                sum_if(in_next_horizon, c).alias(f"next_{c}")
                for c in ("orders", "departures", "spend")
            ),
        )
        .filter("has_history")
    )


def filter_recent_snapshots(snapshots: DataFrame, horizons: int | None) -> DataFrame:
    """Keep the scoring snapshots and those with labels in the last ``horizons``; None keeps all."""
    return snapshots if horizons is None else snapshots.filter(F.col("cut") <= horizons)


def _feature_columns(snapshots: DataFrame) -> list[Column]:
    candidate_columns = [
        *ACTIVITIES,
        OTHER_ACTIVITY,
        *(f"recent_{name}" for name in RECENT_ACTIVITIES),
    ]
    count_columns = [name for name in candidate_columns if name in snapshots.columns]
    opens_per_delivery = (F.col("opens") + 0.5) / (F.col("deliveries") + 1)
    return [*(F.log1p(name) for name in count_columns), F.log(opens_per_delivery)]


def _split_snapshots(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the snapshots into training and scoring sets."""
    return snapshots.filter(F.col("cut") > 0), snapshots.filter(F.col("cut") == 0)


def _fit_linear_predictor(
    family: str, training: DataFrame, label: Column, outcome_count: int
) -> Column:
    """Fit a generalised linear model and return its linear predictor as a column expression.

    With so few features, Newton's method needs only a few passes over the training data.
    The ridge penalty is inversely proportional to ``outcome_count``, the number of observed outcomes.
    """
    features = _feature_columns(training)
    labelled = training.select(
        label.cast("double").alias("label"),
        array_to_vector(F.array(*features)).alias("features"),
    )
    penalty = RIDGE_OUTCOMES / outcome_count
    with cached(labelled):
        model = GeneralizedLinearRegression(
            family=family, regParam=penalty, tol=1e-3
        ).fit(labelled)
    weights = model.coefficients.toArray().round(WEIGHT_DECIMALS).tolist()
    intercept = F.lit(round(model.intercept, WEIGHT_DECIMALS))
    return sum(
        (feature * weight for feature, weight in zip(features, weights)), intercept
    )


def _fit_probability(training: DataFrame, label: Column) -> Column:
    """Fit the outcome probability, falling back to the smoothed base rate if a class is missing."""
    num_examples, num_positives = training.agg(F.count("*"), F.count_if(label)).first()
    minority_count = min(num_positives, num_examples - num_positives)
    if not minority_count:
        return F.lit((num_positives + 1) / (num_examples + 2))
    return 1 / (
        1 + F.exp(-_fit_linear_predictor("binomial", training, label, minority_count))
    )


def _score_snapshots(
    snapshots: DataFrame, label: Column, outcome_column: str
) -> DataFrame:
    training, scoring = _split_snapshots(snapshots)
    score = _fit_probability(training, label)
    return scoring.select(
        "profile_id", score.alias("score"), label.alias(outcome_column)
    )


def purchase_propensity(snapshots: DataFrame) -> DataFrame:
    """Return each profile's purchase probability and actual outcome for the forecast period."""
    return _score_snapshots(snapshots, F.col("next_orders") > 0, "purchased")


def unsubscribe_risk(snapshots: DataFrame) -> DataFrame:
    """Return the unsubscribe probability and actual outcome of recipients with no prior unsubscribe."""
    at_risk = snapshots.filter((F.col("deliveries") > 0) & (F.col("departures") == 0))
    return _score_snapshots(
        at_risk.drop("departures"), F.col("next_departures") > 0, "unsubscribed"
    )


def _fit_order_count(training: DataFrame) -> Column:
    """Fit a Poisson model and return the expected number of orders."""
    total_orders, max_orders = training.agg(
        F.sum("next_orders"), F.max("next_orders")
    ).first()
    if not total_orders:
        return F.lit(0.0)
    rate = F.exp(
        _fit_linear_predictor("poisson", training, F.col("next_orders"), total_orders)
    )
    # Cap at the training maximum, because exponential extrapolation is unreliable.
    return F.least(rate, F.lit(max_orders))


def _fit_order_value(people: DataFrame) -> Column:
    """Estimate each profile's mean order value, shrunk towards the overall mean.

    Each mean is capped at a fixed multiple of the geometric mean across buyers, so a single
    outlier cannot inflate every forecast.
    """
    profile_mean = F.try_divide(F.col("paid").cast("double"), F.col("paid_orders"))
    (geometric_mean,) = people.agg(F.exp(F.avg(F.log(profile_mean)))).first()
    if geometric_mean is None:
        return F.lit(0.0)
    cap = F.lit(round(geometric_mean, 2) * OUTLIER_CAP_MULTIPLE)
    capped_spend = F.least(profile_mean, cap) * F.col("paid_orders")
    (overall_mean,) = people.agg(F.sum(capped_spend) / F.sum("paid_orders")).first()
    prior_spend = PRIOR_ORDERS * round(overall_mean, 2)
    return (capped_spend + prior_spend) / (F.col("paid_orders") + PRIOR_ORDERS)


def value_forecast(snapshots: DataFrame) -> DataFrame:
    """Return each profile's past spend, and its predicted and actual spend in the forecast period."""
    training, scoring = _split_snapshots(snapshots)
    return scoring.select(
        "profile_id",
        F.col("spend").alias("past_value"),
        (_fit_order_count(training) * _fit_order_value(scoring)).alias(
            "predicted_value"
        ),
        F.col("next_spend").alias("actual_value"),
    )
