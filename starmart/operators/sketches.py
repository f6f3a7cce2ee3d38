"""Frequency sketches: heavy hitters with bounded error.

Spark's frequent-items sketch keeps a fixed number of counters per task, however
many rows or distinct values it sees, and only those sketches are merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, support: float, counters: int = 10_000) -> DataFrame:
    """(value, estimated_rows) for values holding about ``support`` of the non-NULL rows or more.

    Estimates lie within about 3.5 / ``counters`` of all rows of the true count.
    """
    values = df.select(F.col(column).alias("value")).where("value is not null")
    found = values.agg(F.expr(f"approx_top_k(value, {int(1.5 / support)}, {counters})").alias("top"), F.count(F.lit(1)).alias("n"))
    return found.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * support).select(
        F.col("item").alias(column), F.col("count").alias("estimated_rows")
    )
