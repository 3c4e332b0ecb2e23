"""Ratios, sums and number formatting for reports.

Every argument is a column name or a Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Veltkamp splitting constant: splits a double into high and low parts whose products are exact.
_SPLITTER = float(2**27 + 1)


def _safe_divide_sql(numerator: str, denominator: str) -> str:
    return f"if(({denominator}) = 0, 0d, double({numerator}) / double({denominator}))"


def ratio(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning 0 when the denominator is 0."""
    return F.expr(_safe_divide_sql(numerator, denominator))


def percentage(part: str, whole: str) -> Column:
    """Return ``ratio`` times 100, unclamped. Dividing before scaling affects the last digit."""
    return F.expr(f"{_safe_divide_sql(part, whole)} * 100")


def _sum_sql(expression: str, where: str | None) -> str:
    return (
        f"coalesce(sum({expression}) {f'filter (where {where})' if where else ''}, 0)"
    )


def total(counts: str, where: str | None = None) -> Column:
    """Sum ``counts`` over the rows matching ``where``, returning 0 if there are none."""
    return F.expr(_sum_sql(counts, where))


def money_total(amounts: str, where: str | None = None) -> Column:
    """Sum monetary amounts like ``total``, returning an exact decimal."""
    return F.expr(f"cast({_sum_sql(amounts, where)} as decimal(28,2))")


def deterministic_sum(values: str) -> Column:
    """Sum doubles so that the result does not depend on row order.

    Values are summed as decimals. Only the residual that the decimal type cannot represent, which
    is zero for counts and monetary amounts, is summed in floating point.
    """
    as_decimal = f"coalesce(try_cast({values} as decimal(18,4)), 0)"
    return F.expr(
        f"coalesce(double(sum({as_decimal})) + sum(({values}) - double({as_decimal})), 0d)"
    )


def decimal_text(number: str) -> Column:
    """Format a double as the shortest decimal that round-trips, without scientific notation."""
    candidates = ", ".join(
        f"format_string('%.{precision}e', abs({number}))" for precision in (14, 15, 16)
    )
    lossless_candidates = (
        f"filter(array({candidates}), text -> double(text) = abs({number}))"
    )

    exponent = "int(substring_index(text, 'e', -1))"
    digits = "replace(substring_index(text, 'e', 1), '.')"
    padded = f"repeat('0', -{exponent}) || {digits} || repeat('0', {exponent})"
    with_decimal_point = (
        f"overlay({padded} placing '.' from greatest({exponent}, 0) + 2 for 0)"
    )
    trimmed = f"regexp_replace({with_decimal_point}, '(?<![.])0+$', '')"
    return F.expr(
        f"if(({number}) < 0, '-', '') || get(transform({lossless_candidates}, text -> {trimmed}), 0)"
    )


def two_decimals_text(number: str) -> Column:
    """Format a double with two decimal places, rounding half to even only on exact ties.

    ``bround`` treats 0.025 as a tie even though its double value is slightly larger. The rounding
    error from scaling by 100 shows whether the true value is above or below an apparent tie.
    """
    magnitude = F.abs(F.expr(number))
    fraction = magnitude % 1
    scaled = fraction * 100
    high = fraction * _SPLITTER - (fraction * _SPLITTER - fraction)
    rounding_error = (high * 100 - scaled) + (fraction - high) * 100
    tie_adjustment = F.when(scaled % 1 == 0.5, F.signum(rounding_error) / 4).otherwise(
        0.0
    )
    hundredths = F.rint(scaled + tie_adjustment).cast("decimal(3,0)")
    rounded = ((magnitude - fraction).cast("decimal(28,0)") + hundredths / 100).cast(
        "decimal(31,2)"
    )
    return F.concat(
        F.when(F.expr(number) < 0, "-").otherwise(""), rounded.cast("string")
    )
