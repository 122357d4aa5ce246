"""Decimal arithmetic on amounts and rates. Money is never a float and is rounded only once."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.calendar import ColumnOrName, as_column

# Internal currency code for the US dollar. Internal codes do not follow ISO 4217.
USD_CURRENCY_CODE = 420


def as_decimal(amount: ColumnOrName) -> Column:
    """Cast an integer amount to decimal so that sums and absolute values cannot overflow."""
    return as_column(amount).cast("decimal(20,0)")


def rate_or_one(rate: ColumnOrName) -> Column:
    """Default a missing or null exchange rate to 1, so the mart leaves the amount unconverted."""
    return F.coalesce(rate, F.lit(1).cast("decimal(5,3)"))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two counts, rounding to two decimal places with ties away from zero."""
    return (as_decimal(numerator) / as_decimal(denominator)).cast("decimal(16,2)")
