"""Machine learning jobs trained on event data.

All jobs train on the full history. The two classifiers can restrict their labels to the last
``label_horizons`` windows, each as long as the forecast period, to account for data drift.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailtally.models import anomalies, clusters, propensity, volume
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account


def _build_feature_snapshots(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    label_horizons: int | None = None,
) -> DataFrame:
    account = Account(spark, data_dir, settings)
    snapshots_df = propensity.person_snapshots(
        account.events, account.catalog, settings.forecast_period
    )
    return propensity.filter_recent_snapshots(snapshots_df, label_horizons)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    label_horizons: int | None = None,
) -> DataFrame:
    """Predict each profile's purchase probability in the forecast period, for targeting."""
    return propensity.purchase_propensity(
        _build_feature_snapshots(spark, data_dir, settings, label_horizons)
    )


def unsubscribe_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    label_horizons: int | None = None,
) -> DataFrame:
    """Predict each recipient's unsubscribe risk in the forecast period, for frequency capping."""
    return propensity.unsubscribe_risk(
        _build_feature_snapshots(spark, data_dir, settings, label_horizons)
    )


def customer_value_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each profile's spend in the forecast period."""
    return propensity.value_forecast(
        _build_feature_snapshots(spark, data_dir, settings)
    )


def engagement_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster profiles into four behavioural segments by opens, clicks, visits and orders."""
    account = Account(spark, data_dir, settings)
    return clusters.engagement_clusters(
        account.events, account.catalog, settings.period
    )


def daily_volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict baseline daily event counts per metric for the forecast period."""
    events_df = Account(spark, data_dir, settings).events
    return volume.daily_forecast(events_df, settings.forecast_period)


def kpi_anomaly_detection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect anomalous days per flow and attribute each to a message and mailbox domain."""
    account = Account(spark, data_dir, settings)
    return anomalies.detect_kpi_anomalies(
        account.events, account.catalog, account.profiles, settings.period
    )
