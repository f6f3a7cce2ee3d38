"""The three dashboards' six KPIs, refreshed together.

Each KPI is a one-row aggregate.  They are combined by a union of partial
rows and one final aggregate, so the refresh is a single plan with no join
between KPIs and nothing collected.  Each KPI reads only the columns it
needs, and parts that two KPIs share -- the distinct purchasers, the
category count per product -- are the same subplan, which Spark computes
once and reuses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.star import known_users, sales_rows
from starmart.plans import purchases, reviews
from starmart.plans.purchases import TOTAL_CUSTOMERS_SQL, TOTAL_PRODUCTS_SOLD_SQL
from starmart.plans.reviews import AVERAGE_PRODUCT_RATING_SQL
from starmart.plans.sales import AVERAGE_ORDER_VALUE_SQL, TOTAL_ORDERS_SQL, TOTAL_REVENUE_SQL
from starmart.sources.staging import load_table

KPI_COLUMNS = (
    "total_revenue",
    "total_orders",
    "average_order_value",
    "total_customers",
    "total_products_sold",
    "average_product_rating",
)


def dashboard_kpis(staging_ecomm: DataFrame, staging_reviews: DataFrame, staging_sales: DataFrame) -> DataFrame:
    """One row with the six KPI values."""
    rows = sales_rows(staging_sales)
    sales_kpis = rows.agg(
        F.sum("amount").cast("decimal(38,2)").alias("total_revenue"),
        F.count("orderid").alias("total_orders"),
    ).withColumn(
        "average_order_value", F.try_divide(F.col("total_revenue").cast("double"), F.col("total_orders").cast("double"))
    )
    parts = [
        sales_kpis,
        # Distinct non-NULL purchasers, the same set the rating KPI matches reviewers against.
        known_users(staging_ecomm).agg(F.count(F.lit(1)).alias("total_customers")),
        purchases.total_products_sold(staging_ecomm),
        reviews.average_product_rating(staging_reviews, staging_ecomm),
    ]
    combined = parts[0]
    for part in parts[1:]:
        combined = combined.unionByName(part, allowMissingColumns=True)
    return combined.agg(*[F.max(c).alias(c) for c in KPI_COLUMNS])


def dashboard_kpis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dashboard_kpis(
        load_table(spark, source_dir, "staging_ecomm"),
        load_table(spark, source_dir, "staging_reviews"),
        load_table(spark, source_dir, "staging_sales"),
    )


DASHBOARD_KPIS_SQL = f"""
SELECT r.total_revenue, o.total_orders, a.average_order_value, c.total_customers,
       p.total_products_sold, g.average_product_rating
FROM ({TOTAL_REVENUE_SQL}) r, ({TOTAL_ORDERS_SQL}) o, ({AVERAGE_ORDER_VALUE_SQL}) a,
     ({TOTAL_CUSTOMERS_SQL}) c, ({TOTAL_PRODUCTS_SOLD_SQL}) p, ({AVERAGE_PRODUCT_RATING_SQL}) g
"""
