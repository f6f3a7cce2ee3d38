"""Sales-report analytics: the sales dashboard and its breakdowns.

Every report reads rows of the cleaned sales fact -- report lines whose
fulfilment and sales channel are present, with a missing amount counted as
0.00 -- and sums amounts exactly as decimals.  Report functions take such a
DataFrame, so they run unchanged on the stored ``fact_sales`` table or on
the natural-form rows derived straight from staging; the ``*_job``
functions do the latter from a folder of staging tables.

All reports are scan -> partial aggregate -> one hash exchange of group
partials -> final aggregate; no report shuffles raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start
from starmart.functions.measures import ratio
from starmart.operators.star import checked_broadcast, sales_rows
from starmart.plans import sql
from starmart.sources.staging import load_table


def _amount_total():
    """Exact sum of amount as decimal(38,2)."""
    return F.sum("amount").cast("decimal(38,2)")


def _rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rows(load_table(spark, source_dir, "staging_sales"))


# Dashboard KPIs


def total_revenue(sales: DataFrame) -> DataFrame:
    """Sum of amount over every status and currency."""
    return sales.agg(_amount_total().alias("total_revenue"))


def total_orders(sales: DataFrame) -> DataFrame:
    """Rows with an order id; an order with three lines counts three times."""
    return sales.agg(F.count("orderid").alias("total_orders"))


def average_order_value(sales: DataFrame) -> DataFrame:
    """Total revenue over total orders as a double; NULL when there are no orders."""
    return sales.agg(ratio(F.sum("amount"), F.count("orderid")).alias("average_order_value"))


# Charts and breakdowns


def sales_by_category(sales: DataFrame) -> DataFrame:
    """Amount per category of the sales report; NULL is its own group."""
    return sales.groupBy("category").agg(_amount_total().alias("total_sales"))


def sales_by_region(sales: DataFrame) -> DataFrame:
    """Amount per ship city (the dashboard's map); city text is compared as stored."""
    return sales.groupBy("ship_city").agg(_amount_total().alias("total_sales"))


def sales_by_state(sales: DataFrame) -> DataFrame:
    """Amount, lines and distinct ship cities per ship state; same-named cities of two states stay apart."""
    return sales.groupBy("ship_state").agg(
        _amount_total().alias("total_sales"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("ship_city").alias("cities"),
    )


def sales_trend(sales: DataFrame) -> DataFrame:
    """Amount per order day; a NULL date (unparseable text) is its own group."""
    return sales.groupBy("date").agg(_amount_total().alias("total_sales"))


def sales_by_channel(sales: DataFrame) -> DataFrame:
    return sales.groupBy("sales_channel").agg(
        _amount_total().alias("total_sales"), F.count(F.lit(1)).alias("lines")
    )


def sales_by_fulfillment(sales: DataFrame) -> DataFrame:
    column = "fulfilment" if "fulfilment" in sales.columns else "fulfillment"
    return sales.groupBy(F.col(column).alias("fulfillment")).agg(
        _amount_total().alias("total_sales"), F.count(F.lit(1)).alias("lines")
    )


def monthly_sales_by_category(sales: DataFrame) -> DataFrame:
    return sales.groupBy(month_start("date").alias("month"), "category").agg(
        _amount_total().alias("total_sales"), F.count(F.lit(1)).alias("lines")
    )


def category_revenue_share(sales: DataFrame) -> DataFrame:
    """Each category's total and its share of all revenue.

    The grand total is a window over the already-aggregated categories, so the
    single-partition step sees one row per category, not per sale.
    """
    per_category = sales_by_category(sales)
    everything = Window.partitionBy()
    return per_category.select(
        "category",
        "total_sales",
        ratio(F.col("total_sales"), F.sum("total_sales").over(everything)).alias("share"),
    )


def cumulative_daily_revenue(sales: DataFrame) -> DataFrame:
    """Daily amount and its running total; the running sum orders one row per day."""
    daily = sales.where(F.col("date").isNotNull()).groupBy("date").agg(_amount_total().alias("total_sales"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date", "total_sales", F.sum("total_sales").over(running).cast("decimal(38,2)").alias("running_total")
    )


def top_cities_by_revenue(sales: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` ship cities with the highest amount; ties by city text."""
    per_city = (
        sales.where(F.col("ship_city").isNotNull())
        .groupBy("ship_city")
        .agg(_amount_total().alias("total_sales"))
    )
    order = [F.col("total_sales").desc(), F.col("ship_city").asc()]
    top = per_city.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "ship_city", "total_sales"
    )


# Order statuses of the sales report that mean the line was cancelled, and
# that mean the goods came back after shipping.
CANCELLED_STATUSES = ("Cancelled",)
RETURNED_STATUSES = ("Returned", "Shipped - Returned to Seller")


def order_outcomes_by_category(sales: DataFrame) -> DataFrame:
    """Per category: lines, cancelled and returned lines, and their shares of all lines.

    Status text is matched exactly; a NULL status is neither cancelled nor
    returned but still counts as a line.  Counts combine map-side, so the
    exchange carries one partial row per category and task.
    """
    def flagged(statuses: tuple[str, ...]):
        return F.sum(F.col("status").isin(*statuses).cast("int")).cast("bigint")

    per_category = sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(flagged(CANCELLED_STATUSES), F.lit(0).cast("bigint")).alias("cancelled_lines"),
        F.coalesce(flagged(RETURNED_STATUSES), F.lit(0).cast("bigint")).alias("returned_lines"),
    )
    return per_category.select(
        "category",
        "lines",
        "cancelled_lines",
        "returned_lines",
        ratio(F.col("cancelled_lines"), F.col("lines")).alias("cancel_rate"),
        ratio(F.col("returned_lines"), F.col("lines")).alias("return_rate"),
    )


def status_breakdown(sales: DataFrame) -> DataFrame:
    return sales.groupBy("status").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("qty").cast("decimal(38,0)").alias("units"),
        _amount_total().alias("total_sales"),
    )


def b2b_sales_split(sales: DataFrame) -> DataFrame:
    return sales.groupBy("b2b").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("orderid").alias("orders"),
        _amount_total().alias("total_sales"),
    )


def sales_rollup_category_size(sales: DataFrame) -> DataFrame:
    """Amount by (category, size), by category, and overall, marked by ``level`` 2, 1, 0."""
    return sales.rollup("category", "size").agg(
        (F.lit(2) - F.grouping("category") - F.grouping("size")).cast("int").alias("level"),
        _amount_total().alias("total_sales"),
    ).select("level", "category", "size", "total_sales")


def revenue_reconciliation(sales: DataFrame) -> DataFrame:
    """Total revenue beside the sums of the category, city and daily totals.

    The four figures are single-row aggregates combined by a union and one
    final aggregate, so the job is one plan with no join.
    """
    parts = [
        sales.agg(_amount_total().alias("total_revenue")),
        sales_by_category(sales).agg(F.sum("total_sales").alias("by_category")),
        sales_by_region(sales).agg(F.sum("total_sales").alias("by_city")),
        sales_trend(sales).agg(F.sum("total_sales").alias("by_day")),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    figures = combined.agg(
        *[F.max(c).cast("decimal(38,2)").alias(c) for c in ("total_revenue", "by_category", "by_city", "by_day")]
    )
    same = (
        F.col("total_revenue").eqNullSafe(F.col("by_category"))
        & F.col("total_revenue").eqNullSafe(F.col("by_city"))
        & F.col("total_revenue").eqNullSafe(F.col("by_day"))
    )
    return figures.withColumn("balanced", same)


def approx_median_amount_by_category(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact line count and an approximate median amount per category.

    ``percentile_approx`` keeps a bounded quantile summary per group, merged
    map-side, so a category holding most of the lines costs no more memory
    than a small one; its rank error is at most lines / ``accuracy``.
    """
    return sales.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("amount", 0.5, accuracy).cast("decimal(38,2)").alias("median_amount"),
    )


# Jobs over a folder of staging tables.


def total_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_revenue(_rows(spark, source_dir))


def total_orders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_orders(_rows(spark, source_dir))


def average_order_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_order_value(_rows(spark, source_dir))


def sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_category(_rows(spark, source_dir))


def sales_by_region_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_region(_rows(spark, source_dir))


def sales_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_state(_rows(spark, source_dir))


def sales_trend_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_trend(_rows(spark, source_dir))


def sales_by_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_channel(_rows(spark, source_dir))


def sales_by_fulfillment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_fulfillment(_rows(spark, source_dir))


def monthly_sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return monthly_sales_by_category(_rows(spark, source_dir))


def category_revenue_share_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return category_revenue_share(_rows(spark, source_dir))


def cumulative_daily_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cumulative_daily_revenue(_rows(spark, source_dir))


def top_cities_by_revenue_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_cities_by_revenue(_rows(spark, source_dir))


def status_breakdown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return status_breakdown(_rows(spark, source_dir))


def order_outcomes_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return order_outcomes_by_category(_rows(spark, source_dir))


def b2b_sales_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return b2b_sales_split(_rows(spark, source_dir))


def sales_rollup_category_size_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_rollup_category_size(_rows(spark, source_dir))


def revenue_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return revenue_reconciliation(_rows(spark, source_dir))


def approx_median_amount_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_median_amount_by_category(_rows(spark, source_dir))


def styles_bought_together(staging_sales: DataFrame) -> DataFrame:
    """Every pair of styles that share an order: orders with both, with each, and the lift over chance.

    Orders shrink to their distinct styles first, so the pairs follow what was
    ordered together, not how many lines an order has.
    """
    baskets = staging_sales.select("orderid", "style").where(F.col("orderid").isNotNull() & F.col("style").isNotNull()).distinct()
    pairs = (
        baskets.withColumnRenamed("style", "style_a")
        .join(baskets.withColumnRenamed("style", "style_b"), "orderid")
        .where(F.col("style_a") < F.col("style_b"))
        .groupBy("style_a", "style_b")
        .agg(F.count(F.lit(1)).alias("orders_together"))
    )
    orders = checked_broadcast(baskets.groupBy("style").agg(F.count(F.lit(1)).alias("orders")))
    all_orders = baskets.select(F.count_distinct("orderid")).scalar()
    return (
        pairs.join(orders.toDF("style_a", "orders_a"), "style_a")
        .join(orders.toDF("style_b", "orders_b"), "style_b")
        .select(
            "style_a", "style_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together").cast("double") * all_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"),
        )
    )


def styles_bought_together_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return styles_bought_together(load_table(spark, source_dir, "staging_sales"))


# Reference SQL (DuckDB, staging tables as views) for the exact reports.

TOTAL_REVENUE_SQL = f"SELECT sum(amt) AS total_revenue FROM ({sql.SALES_ROWS})"
TOTAL_ORDERS_SQL = f"SELECT count(orderid) AS total_orders FROM ({sql.SALES_ROWS})"
AVERAGE_ORDER_VALUE_SQL = f"""
SELECT CASE WHEN count(orderid) = 0 THEN NULL
            ELSE CAST(sum(amt) AS DOUBLE) / count(orderid) END AS average_order_value
FROM ({sql.SALES_ROWS})
"""
SALES_BY_CATEGORY_SQL = f"SELECT category, sum(amt) AS total_sales FROM ({sql.SALES_ROWS}) GROUP BY category"
SALES_BY_REGION_SQL = f"SELECT ship_city, sum(amt) AS total_sales FROM ({sql.SALES_ROWS}) GROUP BY ship_city"
SALES_BY_STATE_SQL = f"""
SELECT ship_state, sum(amt) AS total_sales, count(*) AS lines, count(DISTINCT ship_city) AS cities
FROM ({sql.SALES_ROWS}) GROUP BY ship_state
"""
SALES_TREND_SQL = f'SELECT day AS "date", sum(amt) AS total_sales FROM ({sql.SALES_ROWS}) GROUP BY day'
SALES_BY_CHANNEL_SQL = f"""
SELECT sales_channel, sum(amt) AS total_sales, count(*) AS lines
FROM ({sql.SALES_ROWS}) GROUP BY sales_channel
"""
SALES_BY_FULFILLMENT_SQL = f"""
SELECT fulfilment AS fulfillment, sum(amt) AS total_sales, count(*) AS lines
FROM ({sql.SALES_ROWS}) GROUP BY fulfilment
"""
MONTHLY_SALES_BY_CATEGORY_SQL = f"""
SELECT CAST(date_trunc('month', day) AS DATE) AS month, category, sum(amt) AS total_sales, count(*) AS lines
FROM ({sql.SALES_ROWS}) GROUP BY ALL
"""
CATEGORY_REVENUE_SHARE_SQL = f"""
SELECT category, total_sales,
       CASE WHEN sum(total_sales) OVER () = 0 THEN NULL
            ELSE CAST(total_sales AS DOUBLE) / CAST(sum(total_sales) OVER () AS DOUBLE) END AS share
FROM (SELECT category, sum(amt) AS total_sales FROM ({sql.SALES_ROWS}) GROUP BY category)
"""
CUMULATIVE_DAILY_REVENUE_SQL = f"""
SELECT "date", total_sales,
       CAST(sum(total_sales) OVER (ORDER BY "date" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_total
FROM (SELECT day AS "date", sum(amt) AS total_sales FROM ({sql.SALES_ROWS}) WHERE day IS NOT NULL GROUP BY day)
"""
TOP_CITIES_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_sales DESC, ship_city) AS INTEGER) AS rank, ship_city, total_sales
FROM (SELECT ship_city, sum(amt) AS total_sales FROM ({sql.SALES_ROWS})
      WHERE ship_city IS NOT NULL GROUP BY ship_city)
QUALIFY rank <= 10
"""
STATUS_BREAKDOWN_SQL = f"""
SELECT status, count(*) AS lines, CAST(sum(qty) AS DECIMAL(38,0)) AS units, sum(amt) AS total_sales
FROM ({sql.SALES_ROWS}) GROUP BY status
"""
ORDER_OUTCOMES_BY_CATEGORY_SQL = f"""
SELECT category, count(*) AS lines,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS BIGINT) AS cancelled_lines,
       CAST(count(*) FILTER (WHERE status IN ('Returned', 'Shipped - Returned to Seller')) AS BIGINT) AS returned_lines,
       CAST(count(*) FILTER (WHERE status = 'Cancelled') AS DOUBLE) / count(*) AS cancel_rate,
       CAST(count(*) FILTER (WHERE status IN ('Returned', 'Shipped - Returned to Seller')) AS DOUBLE) / count(*) AS return_rate
FROM ({sql.SALES_ROWS}) GROUP BY category
"""
B2B_SALES_SPLIT_SQL = f"""
SELECT b2b, count(*) AS lines, count(DISTINCT orderid) AS orders, sum(amt) AS total_sales
FROM ({sql.SALES_ROWS}) GROUP BY b2b
"""
SALES_ROLLUP_CATEGORY_SIZE_SQL = f"""
SELECT CAST(2 - grouping(category) - grouping(size) AS INTEGER) AS level, category, size, sum(amt) AS total_sales
FROM ({sql.SALES_ROWS}) GROUP BY ROLLUP (category, size)
"""
REVENUE_RECONCILIATION_SQL = f"""
WITH s AS ({sql.SALES_ROWS}),
t AS (SELECT sum(amt) AS total_revenue FROM s),
c AS (SELECT sum(x) AS by_category FROM (SELECT sum(amt) AS x FROM s GROUP BY category)),
y AS (SELECT sum(x) AS by_city FROM (SELECT sum(amt) AS x FROM s GROUP BY ship_city)),
d AS (SELECT sum(x) AS by_day FROM (SELECT sum(amt) AS x FROM s GROUP BY day))
SELECT CAST(total_revenue AS DECIMAL(38,2)) AS total_revenue, CAST(by_category AS DECIMAL(38,2)) AS by_category,
       CAST(by_city AS DECIMAL(38,2)) AS by_city, CAST(by_day AS DECIMAL(38,2)) AS by_day,
       (total_revenue IS NOT DISTINCT FROM by_category AND total_revenue IS NOT DISTINCT FROM by_city
        AND total_revenue IS NOT DISTINCT FROM by_day) AS balanced
FROM t, c, y, d
"""
STYLES_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT orderid, style FROM staging_sales WHERE orderid IS NOT NULL AND style IS NOT NULL),
orders AS (SELECT style, count(*) AS n FROM baskets GROUP BY style)
SELECT a.style AS style_a, b.style AS style_b, count(*) AS orders_together, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b,
       count(*)::DOUBLE * (SELECT count(DISTINCT orderid) FROM baskets) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM baskets a JOIN baskets b ON a.orderid = b.orderid AND a.style < b.style
JOIN orders x ON x.style = a.style JOIN orders y ON y.style = b.style
GROUP BY a.style, b.style
"""
