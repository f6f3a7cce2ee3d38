"""Days on which daily sales moved to a new level.

A category's daily sales are split into runs of days with a steady level.  More runs
follow the days more closely, so each one costs a penalty that grows with the day-to-day noise and
the length of the series.  The best split is found exactly: the best one up to a day is the best one up to
the start of its last run, plus that run.
"""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.star import sales_rows
from starmart.sources.staging import load_table

#: Shortest run in days, and the penalty of a run in units of noise times the logarithm of the days.
SHORTEST = 7
PENALTY = 3.0


def steady_runs(sales: np.ndarray, penalty: float, shortest: int = SHORTEST) -> list[tuple[int, int]]:
    """(first, end) of the runs that minimise squared distance from each run's mean plus ``penalty`` per run."""
    n = len(sales)
    if n < 2 * shortest:
        return [(0, n)]
    level = sales - sales.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (level, level * level))
    best, start = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
    best[0] = 0.0
    for end in range(shortest, n + 1):
        first = np.arange(0, end - shortest + 1)
        apart = squares[end] - squares[first] - (total[end] - total[first]) ** 2 / (end - first)
        cost = best[first] + apart + penalty
        start[end] = cost.argmin()
        best[end] = cost[start[end]]
    runs, end = [], n
    while end:
        runs.append((int(start[end]), end))
        end = int(start[end])
    return runs[::-1]


def sales_level_shifts(sales: DataFrame) -> DataFrame:
    """(category, first_day, last_day, mean_sales): runs of steady daily sales from ``sales`` (category, date, amount).

    All categories cover the days from the first to the last date of all rows; days without
    rows count as 0.  Rows without a date are left out, and NULL is a category.
    """
    dated = sales.where(F.col("date").isNotNull())
    first, last = dated.agg(F.min("date"), F.max("date")).first()
    result = "category string, first_day date, last_day date, mean_sales double"
    if first is None:
        return sales.sparkSession.createDataFrame([], result)
    days = (last - first).days + 1
    daily = dated.groupBy("category", "date").agg(F.sum("amount").cast("double").alias("amount"))

    def split(rows: pd.DataFrame) -> pd.DataFrame:
        series = np.zeros(days)
        series[[(d - first).days for d in rows["date"]]] = rows["amount"]
        noise = np.square(np.diff(series)).mean() / 2 if days > 1 else 0.0
        runs = steady_runs(series, PENALTY * np.log(days) * noise)
        at = [(first + datetime.timedelta(a), first + datetime.timedelta(b - 1), series[a:b].mean()) for a, b in runs]
        found = pd.DataFrame(at, columns=["first_day", "last_day", "mean_sales"])
        found.insert(0, "category", rows["category"].iloc[0])
        return found

    # One row per category and calendar day: a group holds no more than the days covered.
    return daily.groupBy("category").applyInPandas(split, result)


def sales_level_shifts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_level_shifts(sales_rows(load_table(spark, source_dir, "staging_sales")))
