"""Email engagement and funnel jobs."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.operators import engagement, funnel
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account


def message_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute engagement and revenue KPIs for each message, relative to its own deliveries."""
    account = Account(spark, data_dir, settings)
    return engagement.message_scorecard(
        account.events, account.catalog, settings.period
    )


def segment_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare segments by their members' deliveries, open and click rates, and email revenue."""
    account = Account(spark, data_dir, settings)
    return engagement.segment_scorecard(
        account.events,
        account.catalog,
        account.segments,
        account.members,
        settings.period,
    )


def message_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build each message's ordered recipient funnel: delivery, open, click, purchase."""
    account = Account(spark, data_dir, settings)
    return funnel.message_funnel(account.events, account.catalog, settings.period)


def signup_cohort_retention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute engagement and purchase retention for each monthly sign-up cohort."""
    account = Account(spark, data_dir, settings)
    return engagement.cohort_retention(account.events, account.catalog, settings.period)


def send_time_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the funnel by delivery weekday and hour, for send-time optimization."""
    account = Account(spark, data_dir, settings)
    return funnel.send_time_funnel(
        account.events, account.catalog, settings.period, settings.zone
    )


def send_frequency_fatigue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report opens and opt-outs by weekly email count, for tuning send frequency."""
    account = Account(spark, data_dir, settings)
    return engagement.frequency_fatigue(
        account.events, account.catalog, settings.period
    )
