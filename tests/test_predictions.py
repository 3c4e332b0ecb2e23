"""Tests for model outputs: holdout accuracy, data leakage and robustness to sparse data."""

from datetime import date, timedelta
from pathlib import Path
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from mailtally import vocabulary as v
from mailtally.plans import predictions
from mailtally.plans.definitions import load_definition
from mailtally.plans.registry import JOBS
from mailtally.settings import DEFAULTS
from tests.accounts import make_event, write_account
from tests.comparing import rows, run_sql

PREDICTION_COLUMNS = {
    "purchase_propensity": ("profile_id", "score"),
    "unsubscribe_risk": ("profile_id", "score"),
    "customer_value_forecast": ("profile_id", "predicted_value"),
    "daily_volume_forecast": ("metric_id", "day", "forecast"),
}
KNOWN_EVENTS_SQL = f"""
    SELECT *, event_time < TIMESTAMP '2024-04-01' AS past
    FROM ({load_definition("named_events")}) WHERE event_time < TIMESTAMP '2024-04-30'
"""


def index_by_profile(table) -> pd.DataFrame:
    return table.to_pandas().set_index("profile_id").sort_index()


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.fixture(scope="module")
def truth(large_dir):
    query = f"""
        SELECT
            profile_id,
            count(*) FILTER (past AND name = 'Placed Order') AS past_orders,
            count(*) FILTER (NOT past AND name = 'Placed Order') > 0 AS purchased,
            coalesce(sum(value) FILTER (past AND name = 'Placed Order'), 0) AS past_value,
            coalesce(sum(value) FILTER (NOT past AND name = 'Placed Order'), 0) AS actual_value,
            count(*) FILTER (past AND name = 'Received Email') > 0
                AND count(*) FILTER (past AND name = 'Unsubscribed from List') = 0 AS at_risk,
            count(*) FILTER (NOT past AND name = 'Unsubscribed from List') > 0 AS unsubscribed
        FROM ({KNOWN_EVENTS_SQL}) WHERE profile_id IS NOT NULL GROUP BY ALL HAVING bool_or(past)
    """
    return index_by_profile(run_sql(query, large_dir))


def test_purchase_scores_beat_past_orders_baseline_and_are_calibrated(
    spark, large_dir, truth
):
    scored = index_by_profile(
        predictions.purchase_propensity(spark, large_dir).toArrow()
    )
    assert scored.purchased.equals(truth.purchased) and scored.score.between(0, 1).all()
    baseline_auc = roc_auc(truth.past_orders, truth.purchased)
    assert roc_auc(scored.score, scored.purchased) > max(0.75, baseline_auc)
    assert 0.5 < scored.score.mean() / scored.purchased.mean() < 2


def test_unsubscribe_scores_rank_unsubscribers_higher(spark, large_dir, truth):
    scored = index_by_profile(predictions.unsubscribe_risk(spark, large_dir).toArrow())
    assert scored.unsubscribed.equals(truth.unsubscribed[truth.at_risk])
    assert scored.score.between(0, 1).all()
    assert roc_auc(scored.score, scored.unsubscribed) >= 0.65


def test_top_quintile_by_predicted_value_captures_most_spend(spark, large_dir, truth):
    forecasts = index_by_profile(
        predictions.customer_value_forecast(spark, large_dir).toArrow()
    )
    assert forecasts[["past_value", "actual_value"]].equals(
        truth[["past_value", "actual_value"]]
    )
    actual = forecasts.actual_value.astype(float)
    top_quintile = forecasts.predicted_value.nlargest(len(forecasts) // 5).index
    assert actual[top_quintile].clip(lower=0).sum() >= 0.6 * actual.clip(lower=0).sum()
    assert (
        forecasts.predicted_value.min() >= 0
        and 0.5 < forecasts.predicted_value.sum() / actual.sum() < 2
    )


def test_volume_forecast_beats_trailing_mean_baseline(spark, large_dir):
    query = f"SELECT metric_id, event_time::DATE, count(*) FROM ({KNOWN_EVENTS_SQL}) GROUP BY ALL"
    counts = {(metric, day): n for metric, day, n in rows(run_sql(query, large_dir))}
    trailing_days = [date(2024, 4, 1) - timedelta(days=lag) for lag in range(1, 29)]
    forecasts = rows(predictions.daily_volume_forecast(spark, large_dir))

    assert len(forecasts) == 29 * len({metric for metric, _ in counts})
    assert all(
        n == counts.get((metric, day), 0) and forecast >= 0
        for metric, day, forecast, n in forecasts
    )
    baseline = {
        metric: np.mean([counts.get((metric, d), 0) for d in trailing_days])
        for metric, *_ in forecasts
    }
    baseline_error = sum(abs(baseline[metric] - n) for metric, _, _, n in forecasts)
    assert sum(abs(forecast - n) for _, _, forecast, n in forecasts) < baseline_error


@pytest.fixture(scope="module")
def with_and_without_later_events(spark, small_dir, tmp_path_factory, start_cases):
    def read_rows(table):
        return pq.read_table(Path(small_dir, f"{table}.parquet")).to_pylist()

    cutoff = DEFAULTS.forecast_period.starts_at
    history = [
        e
        for e in read_rows("email_events")
        if e["event_time"] and e["event_time"] < cutoff
    ]
    tmp_dir = tmp_path_factory.mktemp("history")
    history_dir = write_account(
        tmp_dir, email_events=history, metric_catalog=read_rows("metric_catalog")
    )

    def run(job):
        results = (JOBS[job](spark, data_dir) for data_dir in (small_dir, history_dir))
        return [rows(result_df, *PREDICTION_COLUMNS[job]) for result_df in results]

    return start_cases(test_later_events_change_no_prediction, run)


@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_later_events_change_no_prediction(request, with_and_without_later_events, job):
    with_future_events, without_future_events = with_and_without_later_events[
        request.node.nodeid
    ].result()
    assert with_future_events == without_future_events != []


@pytest.fixture(scope="module")
def on_little_data(spark, awkward_dir, empty_dir, tmp_path_factory, start_cases):
    deliveries = [make_event(v.RECEIVED, "p1", "2024-03-30")]
    orders = [
        make_event(v.PLACED_ORDER, "p1", f"2024-0{month}-15", "5.00")
        for month in (1, 2, 3)
    ]
    data_dirs = {
        "empty": empty_dir,
        "awkward": awkward_dir,
        "one event": write_account(
            tmp_path_factory.mktemp("mail"), email_events=deliveries
        ),
        "one buyer": write_account(
            tmp_path_factory.mktemp("buyer"), email_events=deliveries + orders
        ),
    }

    def run(job, tables):
        return rows(JOBS[job](spark, data_dirs[tables]), *PREDICTION_COLUMNS[job])

    return start_cases(test_little_data_still_gives_finite_predictions, run)


@pytest.mark.parametrize("tables", ["empty", "awkward", "one event", "one buyer"])
@pytest.mark.parametrize("job", PREDICTION_COLUMNS)
def test_little_data_still_gives_finite_predictions(
    request, on_little_data, job, tables
):
    predicted = [row[-1] for row in on_little_data[request.node.nodeid].result()]
    assert bool(predicted) == (tables != "empty")
    assert all(
        0 <= value <= (1 if "score" in PREDICTION_COLUMNS[job] else 1e12)
        for value in predicted
    )


def test_models_train_on_year_old_events(spark, account):
    events = []
    for i in range(20):
        first_metric = v.VIEWED_PRODUCT if i % 2 else v.RECEIVED
        events.append(make_event(first_metric, f"old{i}", "2023-01-15"))
        events.append(make_event(first_metric, f"new{i}", "2024-03-20"))
        if i % 2:
            events.append(make_event(v.PLACED_ORDER, f"old{i}", "2023-02-13", "5.00"))
    data_dir = account(email_events=events)

    def predict_viewer_and_non_viewer(job, **options):
        predicted = dict(
            rows(JOBS[job](spark, data_dir, **options), *PREDICTION_COLUMNS[job])
        )
        return predicted["new1"], predicted["new0"]

    for job in ("customer_value_forecast", "purchase_propensity"):
        viewer_prediction, non_viewer_prediction = predict_viewer_and_non_viewer(job)
        assert viewer_prediction > non_viewer_prediction > 0
    assert (
        len(set(predict_viewer_and_non_viewer("purchase_propensity", label_horizons=2)))
        == 1
    )


def test_volume_forecast_uses_history_older_than_twelve_weeks(spark, account):
    days = (date(2023, 1, 1) + timedelta(days=n) for n in range(371))
    data_dir = account(
        email_events=[make_event(v.OPENED, "p1", str(day)) for day in days]
    )
    forecasts = rows(predictions.daily_volume_forecast(spark, data_dir), "forecast")
    assert all(0 < forecast < 1 for (forecast,) in forecasts)


def squared_centroid_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the squared distance from each point to each cluster centroid."""
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_cluster_inertia_is_close_to_best_kmeans_restart(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clustered = index_by_profile(
        predictions.engagement_clusters(spark, data_dir).toArrow()
    )
    counts_query = f"""
        SELECT
            profile_id,
            count(*) FILTER (name = 'Opened Email') AS opens,
            count(*) FILTER (name = 'Clicked Email') AS clicks,
            count(*) FILTER (name = 'Active on Site') AS visits,
            count(*) FILTER (name = 'Placed Order') AS orders
        FROM ({load_definition("period_events")}) WHERE profile_id IS NOT NULL GROUP BY ALL
    """
    labels = clustered.pop("cluster").to_numpy()
    assert clustered.equals(index_by_profile(run_sql(counts_query, data_dir))) and set(
        labels
    ) == {0, 1, 2, 3}

    points = np.log1p(clustered.to_numpy())
    rng = np.random.default_rng(0)

    def compute_restart_inertia():
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        for _ in range(30):
            distances = squared_centroid_distances(points, distances.argmin(axis=1))
        return distances.min(axis=1).sum()

    distances = squared_centroid_distances(points, labels)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.97
    inertia = distances[np.arange(len(labels)), labels].sum()
    assert inertia <= 1.2 * min(compute_restart_inertia() for _ in range(50))


def test_clustering_handles_fewer_distinct_points_than_clusters(
    spark, account, empty_dir
):
    metrics = {"p1": v.RECEIVED, "p2": v.OPENED, "p3": v.OPENED}
    data_dir = account(
        email_events=[make_event(m, p, "2024-01-01") for p, m in metrics.items()]
    )
    clusters_df = predictions.engagement_clusters(spark, data_dir)
    assert rows(clusters_df, "profile_id", "cluster") == [
        ("p1", 0),
        ("p2", 1),
        ("p3", 1),
    ]
    assert rows(predictions.engagement_clusters(spark, empty_dir)) == []


def test_detects_injected_anomalies_and_root_causes_without_false_positives(
    spark, account
):
    blocked_day = date(2024, 1, 17)
    paused_day = date(2024, 2, 20)
    sale_day = date(2024, 3, 8)
    spam_filtered_day = date(2024, 4, 3)
    domains = {
        f"p{n}": ("big.test", "big.test", "strict.test")[n % 3] for n in range(150)
    }
    rng, events = Random(5), []
    for day in DEFAULTS.period.days:
        for i, (profile_id, domain) in enumerate(domains.items()):
            message = "digest" if i < 100 else "tips"
            if rng.random() < (0.5 if day.weekday() > 4 else 0.1):
                continue
            if day == paused_day and message == "digest":
                continue
            event_kwargs = {"time": f"{day} 09:00", "flow": "news", "message": message}
            if rng.random() < (
                0.8 if day == blocked_day and domain == "strict.test" else 0.02
            ):
                events.append(make_event(v.BOUNCED, profile_id, **event_kwargs))
                continue
            events.append(make_event(v.RECEIVED, profile_id, **event_kwargs))
            if rng.random() < (
                0.0 if day == spam_filtered_day and domain == "big.test" else 0.5
            ):
                events.append(make_event(v.OPENED, profile_id, **event_kwargs))
            if rng.random() < (0.7 if day == sale_day and message == "tips" else 0.03):
                event_kwargs.update(value="20.00", attributed_message=message)
                events.append(make_event(v.PLACED_ORDER, profile_id, **event_kwargs))
    events.append(make_event(v.BOUNCED, "p1", "2024-01-01", flow="quiet"))
    profiles = [
        {"profile_id": p, "email": f"{p}@{domain}"} for p, domain in domains.items()
    ]
    data_dir = account(
        email_events=events + events[:1] * 200, profile_snapshot=profiles
    )

    anomalies = predictions.kpi_anomaly_detection(spark, data_dir).collect()
    anomalies_by_key = {(row.day, row.kpi, row.direction): row for row in anomalies}
    assert {row.flow for row in anomalies} == {"news"}
    assert {row.day for row in anomalies} == {
        blocked_day,
        paused_day,
        sale_day,
        spam_filtered_day,
    }
    assert (
        anomalies_by_key[spam_filtered_day, "open_rate", "low"].top_domain == "big.test"
    )
    assert (
        anomalies_by_key[blocked_day, "bounce_rate", "high"].top_domain == "strict.test"
    )
    assert anomalies_by_key[paused_day, "deliveries", "low"].top_message == "digest"
    assert anomalies_by_key[sale_day, "revenue", "high"].top_message == "tips"
    assert anomalies_by_key[sale_day, "revenue", "high"].message_share > 0.8


def test_next_day_opens_after_large_campaign_are_not_flagged(spark, account):
    launch_day, events = date(2024, 2, 1), []
    for day in DEFAULTS.period.days:
        for i in range(600 if day == launch_day else 20):
            event_kwargs = {"person": f"p{i}", "message": f"issue of {day}"}
            events.append(make_event(v.RECEIVED, time=f"{day} 22:00", **event_kwargs))
            if i % 2:
                events.append(
                    make_event(
                        v.OPENED,
                        time=f"{day + timedelta(days=1)} 07:00",
                        **event_kwargs,
                    )
                )
    anomalies_df = predictions.kpi_anomaly_detection(
        spark, account(email_events=events)
    )
    assert rows(anomalies_df, "day", "kpi", "direction") == [
        (launch_day, "deliveries", "high")
    ]


def test_open_rate_drop_on_last_day_is_flagged(spark, account):
    last_day, events = DEFAULTS.period.last_day, []
    for day in DEFAULTS.period.days:
        for i in range(40):
            event_kwargs = {"person": f"p{i}", "message": f"issue of {day}"}
            events.append(make_event(v.RECEIVED, time=f"{day} 22:00", **event_kwargs))
            if i % 2 and day != last_day:
                events.append(
                    make_event(
                        v.OPENED,
                        time=f"{day + timedelta(days=3)} 07:00",
                        **event_kwargs,
                    )
                )
    anomalies_df = predictions.kpi_anomaly_detection(
        spark, account(email_events=events)
    )
    assert rows(anomalies_df, "day", "kpi", "direction") == [
        (last_day, "open_rate", "low")
    ]


def test_anomalies_have_no_nulls_on_edge_case_data(spark, awkward_dir, empty_dir):
    anomalies = rows(predictions.kpi_anomaly_detection(spark, awkward_dir))
    assert anomalies and all(None not in row for row in anomalies)
    assert rows(predictions.kpi_anomaly_detection(spark, empty_dir)) == []
