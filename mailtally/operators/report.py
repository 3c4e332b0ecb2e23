"""Compute KPIs from counters and format the report for storage and display."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailtally import vocabulary as v
from mailtally.functions.dates import format_report_date
from mailtally.functions.numbers import decimal_text, percentage, ratio
from mailtally.schemas import REPORT

# Counters that sum to the total number of attempted recipients.
RECIPIENT_COUNTERS = (
    "delivered_email_count",
    "bounced_email_count",
    "spam_email_count",
    "dropped_email_count",
)

# Each KPI's function, numerator and denominator, in published order. Deliveries and opens cover
# the focus message while the other counters cover all messages, so a rate can exceed 100.
KPIS = {
    "open_rate": (percentage, "opened_email_count", "delivered_email_count"),
    "click_rate": (percentage, "clicked_email_count", "delivered_email_count"),
    "unsubscribed_rate": (percentage, "unsubscribed_count", "total_recipients"),
    "bounce_rate": (percentage, "bounced_email_count", "total_recipients"),
    "delivery_rate": (percentage, "delivered_email_count", "total_recipients"),
    "conversion_active_on_site_rate": (
        percentage,
        "conversion_active_on_site_count",
        "delivered_email_count",
    ),
    "conversion_viewed_product_rate": (
        percentage,
        "conversion_viewed_product_count",
        "delivered_email_count",
    ),
    "revenue_per_email": (ratio, "revenue_count", "delivered_email_count"),
    "product_purchase_rate": (
        percentage,
        "revenue_unique_count",
        "delivered_email_unique_count",
    ),
    "average_order_value": (ratio, "total_revenue_count", "total_order_count"),
}

# The report has one row per title, which shows that title's conversion KPI.
TITLES = {
    v.ACTIVE_ON_SITE: "conversion_active_on_site_rate",
    v.VIEWED_PRODUCT: "conversion_viewed_product_rate",
}

SUBSCRIBER_COUNTERS = ("subscriber_count", "new_subscriber_count")


def with_kpis(counters: DataFrame) -> DataFrame:
    """Add ``total_recipients`` and every KPI whose numerator column is present."""
    kpis = {
        name: kpi_func(numerator, denominator)
        for name, (kpi_func, numerator, denominator) in KPIS.items()
        if numerator in counters.columns
    }
    return counters.withColumn(
        "total_recipients", F.expr(" + ".join(RECIPIENT_COUNTERS))
    ).withColumns(kpis)


def report_rows(counters: DataFrame, report_date: Column) -> DataFrame:
    """Build two rows dated ``report_date`` per input row. Measures without a counter are null."""
    title_structs = (
        F.struct(F.lit(title).alias("title"), F.col(kpi).alias("conversion_rate"))
        for title, kpi in TITLES.items()
    )
    return (
        with_kpis(counters)
        .select(
            "*",
            format_report_date(report_date).alias("date"),
            F.inline(F.array(*title_structs)),
        )
        .withColumnsRenamed(
            {
                "new_subscriber_count": "new_subscribers",
                "subscriber_count": "subscriber_counts",
            }
        )
        .to(REPORT)
    )


def cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast every column to string without rounding numbers."""
    return df.withColumns(
        {
            name: decimal_text(name) if dtype == "double" else F.expr(f"string({name})")
            for name, dtype in df.dtypes
        }
    )


def format_for_display(report: DataFrame) -> DataFrame:
    """Cast the report to strings and append a percent sign to every rate."""
    rate_cols = (name for name in report.columns if name.endswith("_rate"))
    return cast_to_strings(report).withColumns(
        {name: F.expr(f"{name} || '%'") for name in rate_cols}
    )


def with_title_headers(df: DataFrame) -> DataFrame:
    """Rename columns to title case: ``open_rate`` becomes ``Open Rate``."""
    return df.toDF(*(name.replace("_", " ").title() for name in df.columns))
