"""Measure expressions shared by reports and dashboards.

Money is summed as exact decimals.  Means are taken as an exact sum cast to
double and divided by the count, so no digits are lost to an intermediate
decimal average and an empty group gives NULL rather than an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(value: Column | str) -> Column:
    """Sum exactly, then divide as double by the non-NULL count; NULL when the count is 0."""
    col = F.col(value) if isinstance(value, str) else value
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def null_count(name: str) -> Column:
    """Rows where the column is NULL, as a sum of a CASE (NULL on an empty input)."""
    return F.sum(F.when(F.col(name).isNull(), 1).otherwise(0)).cast("bigint")
