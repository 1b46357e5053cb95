"""Exact arithmetic on ratings, which the dumps give to one decimal place."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rating_tenths(rating: Column) -> Column:
    """A rating as a whole number of tenths (7.5 -> 75)."""
    return F.round(rating * 10).cast("long")


def half_up_two_decimals(tenths_sum: Column, n: Column) -> Column:
    """Mean of ``n`` ratings whose tenths sum to ``tenths_sum``, rounded half up
    to two decimals with integer arithmetic: floor((20t + n) / (2n)) / 100.
    NULL when there is nothing to average."""
    return F.when(
        n > 0,
        F.floor((tenths_sum * 20 + n) / (n * 2)).cast("double") / 100,
    )
