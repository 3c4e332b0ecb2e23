"""Email revenue and attribution jobs."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.operators import attribution, revenue
from mailtally.settings import DEFAULTS, Settings
from mailtally.sources.account import Account


def attributed_conversions_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the site and product page visitors attributed to each message, by month."""
    account = Account(spark, data_dir, settings)
    return revenue.conversions_by_message(
        account.events, account.catalog, settings.period
    )


def attributed_revenue_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up attributed orders, buyers and revenue by flow, message and month, with subtotals."""
    account = Account(spark, data_dir, settings)
    return revenue.attributed_rollup(account.events, account.catalog, settings.period)


def flow_orders_monthly(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute orders, total and attributed revenue, and average order value per flow and month."""
    account = Account(spark, data_dir, settings)
    return revenue.orders_by_flow(account.events, account.catalog, settings.period)


def top_messages_by_revenue(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten messages by attributed revenue for each month."""
    account = Account(spark, data_dir, settings)
    return revenue.top_messages(account.events, account.catalog, settings.period)


def last_click_attribution_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the platform's attribution of each order with the buyer's last email click."""
    account = Account(spark, data_dir, settings)
    return attribution.last_click_audit(
        account.events, account.catalog, settings.period
    )


def flow_removal_attribution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Attribute orders to flows by removal effect, the drop in order probability without each."""
    account = Account(spark, data_dir, settings)
    return attribution.removal_attribution(
        account.events, account.catalog, settings.period
    )
