"""Measure expressions of the hourly fact and of the reports.

Event types match exactly (case, spaces and accents count).  Rounding is
half-up.  Money is summed as decimals so totals are exact before rounding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four event types the facts count, and the fact column each feeds.
CLICK = "click"
CONVERSION = "conversion"
QUALIFIED = "qualified"
UNQUALIFIED = "unqualified"
KNOWN_TRACKS = [CLICK, CONVERSION, QUALIFIED, UNQUALIFIED]

# Decimal type used to sum stored double amounts without drift.
_MONEY = "decimal(24,6)"


def is_track(label: str, col: str = "custom_track") -> Column:
    """Exact match of the event type; NULL types never match."""
    return F.coalesce(F.col(col) == F.lit(label), F.lit(False))


def count_track(label: str) -> Column:
    return F.count_if(is_track(label))


def click_bid() -> Column:
    """The bid of a click, NULL for other event types."""
    return F.when(is_track(CLICK), F.col("bid"))


def hourly_measures() -> list[Column]:
    """The six measures of one hourly fact, computed in one pass.

    ``bid_set`` is the mean of non-NULL click bids (zeros included) and
    ``spend_hour`` their sum; both are NULL without such a click.
    """
    bid = click_bid()
    return [
        count_track(UNQUALIFIED).alias("disqualified_application"),
        count_track(QUALIFIED).alias("qualified_application"),
        count_track(CONVERSION).alias("conversion"),
        F.round(F.avg(bid), 2).alias("bid_set"),
        count_track(CLICK).alias("clicks"),
        F.round(F.sum(bid), 2).cast("double").alias("spend_hour"),
    ]


def exact_sum(col: str | Column) -> Column:
    """Exact decimal sum of a double column (NULL when all inputs are NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.sum(c.cast(_MONEY))


def money(total: Column, scale: int = 2) -> Column:
    """Round an exact total half-up and return it as a double."""
    return F.round(total, scale).cast("double")


def zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def sum_or_zero(col: str) -> Column:
    """Sum of a count column; a NULL sum becomes 0."""
    return zero_if_null(F.sum(col)).cast("bigint")


def spend_or_zero(col: str = "spend_hour", scale: int = 2) -> Column:
    """Exact sum of a money column, rounded half-up; a NULL sum becomes 0."""
    return F.coalesce(money(exact_sum(col), scale), F.lit(0.0))


def rate(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, rounded half-up to 2 decimals.

    NULL when the denominator is 0; computed exactly in decimals.
    """
    num = (numerator.cast("decimal(22,0)") * F.lit(100)).cast("decimal(22,0)")
    den = denominator.cast("decimal(20,0)")
    return F.round(F.try_divide(num, den), 2).cast("double")
