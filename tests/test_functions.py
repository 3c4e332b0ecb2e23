"""Tests for column expressions, checked against Python's date and number formatting."""

from datetime import date, datetime
from decimal import Decimal
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mailtally.functions import addresses, dates, numbers
from mailtally.settings import Period
from tests.accounts import utc
from tests.comparing import rows


@pytest.fixture
def mapped(spark):
    """Return a helper that applies a column function to values and returns {value: result}."""

    def apply(function, values):
        input_df = spark.createDataFrame(pa.table({"given": list(values)}))
        return dict(rows(input_df.withColumn("result", function("given"))))

    return apply


def test_consent_timestamps_are_parsed_strictly(mapped):
    noon = datetime(2024, 3, 10, 12)
    expected = {
        "2024-03-10T12:00:00Z": noon,
        "2024-03-10 17:30:00+05:30": noon,
        "2024-03-10T11:30:00-00:30": noon,
        "2024-03-11T11:59:00+23:59": noon,
        "2024-03-10T19:00:00": noon,
        "2024-03-10T12:00:00.0000019Z": noon.replace(microsecond=1),
        "2024-03-10": datetime(2024, 3, 9, 17),
        "2024-02-30": None,
        "0000-01-01": None,
        "2024-03-10Z": None,
        "2024-03-10T12:00": None,
        "2024-03-10T12:00:60Z": None,
        "2024-03-10T12:00:00+0700": None,
        "2024-03-10T12:00:00.Z": None,
        "2024-03-10\n": None,
        "２０２４-03-10": None,
        "2024": None,
        "": None,
        None: None,
    }
    assert (
        mapped(
            lambda column: dates.parse_iso_timestamp(column, "Asia/Bangkok"), expected
        )
        == expected
    )


def test_report_dates_are_parsed_strictly(mapped):
    expected = {
        "02-29-2024": date(2024, 2, 29),
        "02-29-2023": None,
        "2-29-2024": None,
        "02-29-2024 ": None,
        "2024-02-29": None,
    }
    assert (
        mapped(lambda column: dates.parse_report_date(F.col(column)), expected)
        == expected
    )


def test_local_dates_and_timestamps_use_given_time_zone(mapped):
    def format_local_values(timestamp_col):
        return F.array(
            dates.local_month(timestamp_col, "Asia/Bangkok").cast("string"),
            dates.local_day(timestamp_col).cast("string"),
            dates.format_local_timestamp(timestamp_col),
        )

    timestamps = ["1969-12-31 23:59:59.9", "2024-01-31 20:00", "2024-03-10 02:30"]
    assert sorted(mapped(format_local_values, map(utc, timestamps)).values()) == [
        ("1970-01-01", "1969-12-31", "1969-12-31 23:59:59"),
        ("2024-02-01", "2024-01-31", "2024-01-31 20:00:00"),
        ("2024-03-01", "2024-03-10", "2024-03-10 02:30:00"),
    ]


def test_decimal_text_is_shortest_and_has_no_exponent(mapped):
    rng = Random(1)
    bounds = [10 ** rng.randint(1, 13) for _ in range(6000)]
    values = [
        rng.randrange(a) / rng.randrange(1, b) * 100 for a, b in zip(bounds, bounds[1:])
    ]
    values += [0.0, 40.0, 0.0005, 1e7, -2.5e-7, 1e22, 2.0**-31, 1.804057214958077e16]
    expected = {value: np.format_float_positional(value, trim="0") for value in values}
    assert mapped(numbers.decimal_text, values) == expected


def test_two_decimals_text_rounds_only_exact_ties_to_even(mapped):
    values = [
        count / total * 100
        for total in (3, 32, 160, 800, 4000)
        for count in range(-50, 900)
    ]
    values += [2.675, 0.995, 0.9999, 123456789012.125, -0.001]
    assert mapped(numbers.two_decimals_text, values) == {
        value: f"{value:.2f}" for value in values
    }


def test_percentage_is_zero_for_zero_denominator_and_is_not_clamped(mapped):
    expected = {0: 0.0, 1: 200.0, 6: 33.33333333333333}
    assert (
        mapped(lambda denominator: numbers.percentage("2", denominator), expected)
        == expected
    )


def test_totals_are_exact(spark):
    input_df = spark.range(1000).select(
        F.lit(0.1).alias("tenth"),
        F.lit(2.0**80).alias("vast"),
        F.lit(Decimal("9999999999999999.99")).alias("money"),
    )
    totals_df = input_df.agg(
        numbers.deterministic_sum("tenth").alias("tenths"),
        numbers.deterministic_sum("vast").alias("vast"),
        numbers.money_total("money").alias("money"),
    )
    assert rows(totals_df) == [
        (100.0, 1000 * 2.0**80, Decimal("9999999999999999990.00"))
    ]


def test_mailbox_domain_lowercases_only_ascii_letters(mapped):
    expected = {
        " A@B@Mail.TEST ": "mail.test",
        "a@É.test": "É.test",
        "a@": "",
        "a": "",
        None: "",
    }
    assert mapped(addresses.mailbox_domain, expected) == expected


def test_period_counts_days_and_months():
    period = Period(date(2023, 12, 15), date(2024, 3, 1))
    assert (period.day_count, period.month_count, period.last_day) == (
        77,
        3,
        date(2024, 2, 29),
    )
    with pytest.raises(ValueError):
        Period(period.end, period.end)
