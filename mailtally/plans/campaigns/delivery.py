"""Email deliverability jobs."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.operators import deliverability
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account


def bounces_by_type_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count bounces by type and month, with each type's share."""
    account = Account(spark, data_dir, settings)
    return deliverability.bounces_by_type(
        account.events, account.catalog, settings.period
    )


def mailbox_domain_deliverability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report bounces, dropped emails and spam complaints by mailbox provider."""
    account = Account(spark, data_dir, settings)
    return deliverability.by_mailbox_domain(
        account.events, account.catalog, account.profiles, settings.period
    )


def rolling_deliverability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute rolling 7-day delivery and bounce rates per flow."""
    account = Account(spark, data_dir, settings)
    return deliverability.rolling_by_flow(
        account.events, account.catalog, settings.period
    )
