"""Exact arithmetic on monetary amounts. Sums stay decimal; only means and ratios are cast to double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide
from pyspark.sql.types import DecimalType

AMOUNT_TYPE = DecimalType(18, 2)
TOTAL_TYPE = DecimalType(38, 2)
RATE_TYPE = DecimalType(9, 4)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount with 0 and cast to ``TOTAL_TYPE``."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return zero_if_null(F.sum(amount))


def mean(total: Column, count: Column) -> Column:
    """Return ``total / count`` as a double, or null if the count is 0.

    Integer cents are exactly representable as doubles, so groups with the same true mean get identical results.
    """
    return try_divide((total * 100).cast("double"), count * 100)


def share(amount: Column, total: Column) -> Column:
    """Return ``amount / total`` as a double, or null if the total is 0."""
    return try_divide(amount.cast("double"), total.cast("double"))
