"""Number parsing for untrusted strings, sums that default to zero, and exactly rounded ratios."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, log1p, nullif, when
from pyspark.sql.types import DataType, DecimalType

from tillflow.functions.columns import ColumnOrName, as_column
from tillflow.schemas import LONG, MONEY_TOTAL


def parse_digits(text: ColumnOrName, most: int = 18) -> Column:
    """Parse a string of 1 to ``most`` ASCII digits as a bigint; null for any other input."""
    text = as_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{most}}}\z"), text.try_cast(LONG))


def parse_integer(text: ColumnOrName, data_type: DataType = LONG) -> Column:
    """Parse digits with an optional minus sign as an integer; null if invalid or out of range."""
    text = as_column(text)
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(data_type))


def coalesce_zero(value: ColumnOrName) -> Column:
    """Return ``value``, or 0 if it is null."""
    return coalesce(value, lit(0))


def log_size(value: ColumnOrName) -> Column:
    """Compute ``ln(1 + value)``, treating null and negative values as 0."""
    return log1p(greatest(as_column(value).cast("double"), lit(0.0)))


def total(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def sum_money(amount: ColumnOrName) -> Column:
    """Sum amounts with ``total``, keeping a fixed decimal type across repeated aggregations."""
    return total(amount).cast(MONEY_TOTAL)


def ratio(
    dividend: ColumnOrName, divisor: ColumnOrName, places: int, factor: int = 1
) -> Column:
    """Compute ``factor * dividend / divisor``, rounding half away from zero; null on a zero divisor.

    Decimal division already rounds its last digit, and double rounding can be off by one. To avoid
    this, the quotient is first truncated exactly to ``places + 1`` decimal places.
    """
    scaled = as_column(dividend).cast(MONEY_TOTAL) * (factor * 10 ** (places + 1))
    divisor = nullif(as_column(divisor), lit(0))
    truncated_quotient = (scaled - scaled % divisor) / divisor
    return (truncated_quotient * lit(Decimal(1).scaleb(-places - 1))).cast(
        DecimalType(22, places)
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, to two decimal places."""
    return ratio(numerator, denominator, places=2, factor=100)


def bounce_rate(
    bounces: ColumnOrName, visits: ColumnOrName, visitors: ColumnOrName
) -> Column:
    """Return the percentage of visits that bounced; 0 if there are no visits or no visitors."""
    return _zero_if_no_visitors(percent(bounces, visits), visitors)


def pages_per_visit(
    pages: ColumnOrName, visits: ColumnOrName, visitors: ColumnOrName
) -> Column:
    """Return mean page views per visit, to two decimals; 0 if there are no visits or no visitors."""
    return _zero_if_no_visitors(ratio(pages, visits, places=2), visitors)


def seconds_per_visit(
    duration_ms: ColumnOrName, visits: ColumnOrName, visitors: ColumnOrName
) -> Column:
    """Return mean visit duration in seconds, rounded to milliseconds and then to one decimal place.

    The result is 0 if there are no visits or no visitors.
    """
    return _zero_if_no_visitors(
        ratio(ratio(duration_ms, visits, places=0), lit(1000), places=1), visitors
    )


def _zero_if_no_visitors(value: Column, visitors: ColumnOrName) -> Column:
    return coalesce_zero(when(as_column(visitors) != 0, value))
