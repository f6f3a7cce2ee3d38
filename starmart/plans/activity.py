"""Active customers over any span of days, counted exactly from a table that does not grow with them.

Each day a customer buys is paired with the next day the same customer buys.  ``activity_gaps`` counts these
pairs: how many customers bought on ``day`` and next on ``next_day``.  A customer active in a span has exactly
one last active day in it, the one whose next day lies beyond the span's end, so

    active customers from a to b  =  sum of customers where a <= day <= b and next_day > b

holds for every span.  The table has at most one row per pair of days, whatever the number of
customers, and purchases are not read again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_day_first
from starmart.plans import sql
from starmart.session import new_folder
from starmart.sources.staging import load_table

#: Lengths in days of the spans that are reported: daily, weekly, monthly, quarterly and yearly customers.
SPANS = (1, 7, 30, 90, 365)


def activity_gaps(purchases: DataFrame) -> DataFrame:
    """(day, next_day, customers): customers who bought on ``day`` and next on ``next_day`` (NULL: not since)."""
    active = (
        purchases.select("user_id", parse_day_first("purchase_date").alias("day"))
        .where(F.col("user_id").isNotNull() & F.col("day").isNotNull())
        .distinct()
    )
    following = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    return active.withColumn("next_day", following).groupBy("day", "next_day").agg(F.count(F.lit(1)).alias("customers"))


def active_between(gaps: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """(customers): distinct customers with a purchase from ``first_day`` to ``last_day``, both included."""
    inside = F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    later = F.col("next_day").isNull() | (F.col("next_day") > F.lit(last_day).cast("date"))
    return gaps.where(inside & later).agg(F.coalesce(F.sum("customers"), F.lit(0)).alias("customers"))


def active_customers(gaps: DataFrame, spans: Sequence[int] = SPANS) -> DataFrame:
    """(day, customers_1, customers_7, ...) for every day with a purchase: distinct customers in the spans that end with it.

    A customer counts from the day of a purchase until the next one or the end of the span,
    whichever is first, so running totals of these two kinds of days give every figure.
    """
    until = {n: F.least(F.coalesce("next_day", F.date_add("day", n)), F.date_add("day", n)) for n in spans}
    starts = gaps.select("day", F.lit(True).alias("bought"), *[F.col("customers").alias(f"customers_{n}") for n in spans])
    ends = [
        gaps.select(
            end.alias("day"), F.lit(False).alias("bought"),
            *[(-F.col("customers") if m == n else F.lit(0).cast("long")).alias(f"customers_{m}") for m in spans],
        )
        for n, end in until.items()
    ]
    changes = starts
    for part in ends:
        changes = changes.unionByName(part)
    daily = changes.groupBy("day").agg(F.max("bought").alias("bought"), *[F.sum(f"customers_{n}").alias(f"customers_{n}") for n in spans])
    # One row per calendar day is left, so a single ordered window holds them.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = daily.select("day", "bought", *[F.sum(f"customers_{n}").over(so_far).alias(f"customers_{n}") for n in spans])
    return totals.where("bought").drop("bought")


def active_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the activity of both purchase extracts per pair of days, and report from what was stored."""
    purchases = load_table(spark, source_dir, "staging_ecomm").unionByName(load_table(spark, source_dir, "staging_ecomm_next"))
    folder = f"{new_folder(spark, 'activity')}/gaps"
    gaps = activity_gaps(purchases)
    gaps.write.parquet(folder)
    return active_customers(spark.read.schema(gaps.schema).parquet(folder))


# Reference SQL (DuckDB, staging tables as views).

ACTIVE_CUSTOMERS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT user_id, {sql.day_first('purchase_date')} AS day
    FROM (SELECT * FROM staging_ecomm UNION ALL SELECT * FROM staging_ecomm_next)
    WHERE user_id IS NOT NULL AND {sql.day_first('purchase_date')} IS NOT NULL
)
SELECT d.day, {", ".join(f"count(DISTINCT b.user_id) FILTER (b.day > d.day - {n}) AS customers_{n}" for n in SPANS)}
FROM (SELECT DISTINCT day FROM bought) d JOIN bought b ON b.day BETWEEN d.day - {max(SPANS) - 1} AND d.day
GROUP BY d.day
"""
