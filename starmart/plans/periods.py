"""The product dimension by period of validity, so that a purchase or review meets one category.

The plain product dimension has a member for every category a product was ever
listed under, and a fact row for each of them.  Here a product's category is settled month by month, by most of its purchases, and
successive months with the same category form a period with a key of its own.  Every purchase and review
belongs to exactly one period, so revenue adds up without repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import model
from starmart.functions.dates import month_start, parse_day_first, unix_seconds_to_utc_date
from starmart.functions.measures import ratio
from starmart.operators.keys import release_keyed, with_dense_key
from starmart.operators.star import checked_broadcast
from starmart.plans import sql
from starmart.plans.purchases import distinct_purchases
from starmart.session import new_folder
from starmart.sources.staging import load_table
from starmart.sources.warehouse import Warehouse

PERIODS = "dim_product_periods"


def dated_purchases(staging_ecomm: DataFrame, staging_ecomm_next: DataFrame) -> DataFrame:
    """Distinct purchase lines of both extracts that name a product and a readable day."""
    lines = distinct_purchases(staging_ecomm, staging_ecomm_next).withColumn("purchase_date", parse_day_first("purchase_date"))
    return lines.where(F.col("product_id").isNotNull() & F.col("purchase_date").isNotNull())


def category_periods(purchases: DataFrame) -> DataFrame:
    """(product_id, valid_from, valid_to, category): each product's category over time.

    A month belongs to the category on most of its purchases, on a tie to the first in code-point order, NULL last.  A
    month without purchases belongs to the period before it.
    """
    listed = purchases.groupBy("product_id", month_start("purchase_date").alias("month"), "category").agg(F.count(F.lit(1)).alias("lines"))
    first = F.min(F.struct((-F.col("lines")).alias("fewer"), F.col("category").isNull().alias("missing"), "category"))
    monthly = listed.groupBy("product_id", "month").agg(first.alias("chosen")).select("product_id", "month", "chosen.category")
    # At most one row per product and month from here on.
    in_time = Window.partitionBy("product_id").orderBy("month")
    begins = F.row_number().over(in_time) == 1
    begins |= ~F.lag("category").over(in_time).eqNullSafe(F.col("category"))
    return (
        monthly.withColumn("begins", begins).where("begins")
        .select(
            "product_id", F.col("month").alias("valid_from"),
            F.date_sub(F.lead("month").over(in_time), 1).alias("valid_to"), "category",
        )
    )


def store_periods(wh: Warehouse, purchases: DataFrame) -> DataFrame:
    """The periods as a dimension with one key each."""
    keyed = with_dense_key(category_periods(purchases), "period_key", ["product_id", "valid_from"])
    stored = wh.replace(model.TRANSFORMED, PERIODS, keyed)
    release_keyed(keyed)
    return stored


def with_period_key(rows: DataFrame, periods: DataFrame, product: str, day: str) -> DataFrame:
    """``rows`` with the ``period_key`` valid for their product on their day.

    Days before a product's first period count there.  Rows of a product without periods, and
    rows without a day, are left out.  One row per product meets the rows, so none is repeated.
    """
    listed = periods.groupBy(F.col("product_id").alias("_product")).agg(
        F.array_sort(F.collect_list(F.struct("valid_from", "period_key"))).alias("_periods")
    )
    begun = F.filter("_periods", lambda p: p["valid_from"] <= F.col(day))
    period = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.element_at("_periods", 1))
    joined = rows.where(F.col(day).isNotNull()).join(checked_broadcast(listed), F.col(product) == F.col("_product"))
    return joined.withColumn("period_key", period["period_key"]).drop("_product", "_periods")


def period_report(periods: DataFrame, purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Purchases, revenue, reviews and mean score in each product's periods."""
    # Days are counted before they meet the periods, so a best seller is a few rows per day.
    sold = purchases.groupBy("product_id", "purchase_date").agg(F.count(F.lit(1)).alias("lines"), F.sum("final_price").alias("paid"))
    sold = with_period_key(sold, periods, "product_id", "purchase_date").groupBy("period_key").agg(
        F.sum("lines").alias("purchases"), F.sum("paid").cast("decimal(38,2)").alias("revenue")
    )
    written = (
        reviews.where(F.col("productid").isNotNull()).dropDuplicates(["id"])
        .groupBy("productid", unix_seconds_to_utc_date("time").alias("day"))
        .agg(F.count(F.lit(1)).alias("written"), F.sum("score").alias("points"), F.count("score").alias("scored"))
    )
    written = with_period_key(written, periods, "productid", "day").groupBy("period_key").agg(
        F.sum("written").alias("reviews"), ratio(F.sum("points"), F.sum("scored")).alias("average_score")
    )
    return periods.join(sold, "period_key").join(written, "period_key", "left").select(
        "product_id", "valid_from", "valid_to", "category", "purchases", "revenue",
        F.coalesce("reviews", F.lit(0).cast("long")).alias("reviews"), "average_score",
    )


def product_category_periods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the product dimension by period, then what was sold and reviewed in each."""
    purchases = dated_purchases(load_table(spark, source_dir, "staging_ecomm"), load_table(spark, source_dir, "staging_ecomm_next"))
    periods = store_periods(Warehouse(spark, new_folder(spark, "periods")), purchases)
    return period_report(periods, purchases, load_table(spark, source_dir, "staging_reviews"))


# Reference SQL (DuckDB, staging tables as views).

PRODUCT_CATEGORY_PERIODS_SQL = f"""
WITH bought AS (
    SELECT product_id, category, final_price, {sql.day_first('purchase_date')} AS day
    FROM (SELECT * FROM staging_ecomm UNION SELECT * FROM staging_ecomm_next)
    WHERE product_id IS NOT NULL AND {sql.day_first('purchase_date')} IS NOT NULL
),
monthly AS (
    SELECT product_id, date_trunc('month', day)::DATE AS month, category
    FROM bought GROUP BY product_id, month, category
    QUALIFY row_number() OVER (PARTITION BY product_id, month ORDER BY count(*) DESC, category ASC NULLS LAST) = 1
),
starts AS (
    SELECT * FROM monthly WINDOW w AS (PARTITION BY product_id ORDER BY month)
    QUALIFY row_number() OVER w = 1 OR lag(category) OVER w IS DISTINCT FROM category
),
periods AS (
    SELECT product_id, month AS valid_from, (lead(month) OVER w - 1)::DATE AS valid_to, category, row_number() OVER w = 1 AS is_first
    FROM starts WINDOW w AS (PARTITION BY product_id ORDER BY month)
),
written AS (
    SELECT DISTINCT id, productid, score, CAST(to_timestamp(CAST(time AS DOUBLE)) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM staging_reviews WHERE time IS NOT NULL
)
SELECT p.product_id, p.valid_from, p.valid_to, p.category,
       (SELECT count(*) FROM bought b WHERE b.product_id = p.product_id AND b.day >= p.valid_from AND b.day <= coalesce(p.valid_to, b.day)) AS purchases,
       (SELECT CAST(sum(final_price) AS DECIMAL(38,2)) FROM bought b
        WHERE b.product_id = p.product_id AND b.day >= p.valid_from AND b.day <= coalesce(p.valid_to, b.day)) AS revenue,
       (SELECT count(*) FROM written r WHERE r.productid = p.product_id AND (p.is_first OR r.day >= p.valid_from) AND r.day <= coalesce(p.valid_to, r.day)) AS reviews,
       (SELECT CASE WHEN count(score) > 0 THEN sum(score)::DOUBLE / count(score) END FROM written r
        WHERE r.productid = p.product_id AND (p.is_first OR r.day >= p.valid_from) AND r.day <= coalesce(p.valid_to, r.day)) AS average_score
FROM periods p
"""
