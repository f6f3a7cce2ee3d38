"""Purchase analytics: payment mix, product and customer reports over the purchase fact.

The purchase fact repeats each purchase line once per category listed for
its product (the product dimension is distinct on product id *and*
category).  Reports that only need counts and sums do not build that
fan-out row by row.  They first aggregate purchase lines per product (and
whatever else they group by), which collapses best-selling products
map-side, then join one row per product carrying its category count ``k``
and weight counts and sums by ``k``.  The join input is then the number of
distinct groups, not the number of purchases, and no hot product reaches a
single task with its raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, parse_day_first
from starmart.functions.measures import ratio
from starmart.operators.profile import copies_together
from starmart.operators.sketches import heavy_hitters
from starmart.operators.star import category_counts, known_users, purchase_lines
from starmart.plans import sql
from starmart.sources.staging import load_table


def _ecomm(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_table(spark, source_dir, "staging_ecomm")


#: Tasks that the groups of one product spread over when it has one for every customer.
_SALTS = 16


def _weighted(staging_ecomm: DataFrame, keys: list[str], extra: dict | None = None, salts: int = 1) -> DataFrame:
    """Purchase lines aggregated by ``product_id`` + ``keys`` and weighted by category count.

    Returns the group columns plus ``rows`` (fact rows), ``spent`` (exact sum
    of final_price over fact rows, NULL if all NULL) and any ``extra``
    aggregates (name to expression), which must be insensitive to repetition
    (min, max).  Where the keys can give one product very many groups, ``salts``
    spreads them over that many tasks.
    """
    extra = extra or {}
    per_group = (
        purchase_lines(staging_ecomm)
        .groupBy("product_id", *keys)
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.sum("final_price").alias("_spent"),
            *[expr.alias(name) for name, expr in extra.items()],
        )
    )
    k, on = category_counts(staging_ecomm), ["product_id"]
    if salts > 1:
        # The product's one category count goes to every salt.
        k = k.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        per_group = per_group.withColumn("_salt", F.pmod(F.xxhash64(*keys), F.lit(salts)).cast("int"))
        on.append("_salt")
    return per_group.join(k, on).select(
        "product_id",
        *keys,
        (F.col("_lines") * F.col("categories")).alias("rows"),
        (F.col("_spent") * F.col("categories")).cast("decimal(38,2)").alias("spent"),
        *[F.col(name) for name in extra],
    )


def sales_by_payment_method(staging_ecomm: DataFrame) -> DataFrame:
    """Exact final-price total per payment method over purchase fact rows (the payment pie)."""
    return (
        _weighted(staging_ecomm, ["payment_method"])
        .groupBy("payment_method")
        .agg(F.sum("spent").cast("decimal(38,2)").alias("total_sales"))
    )


def total_products_sold(staging_ecomm: DataFrame) -> DataFrame:
    """Number of purchase fact rows -- not units, not distinct products."""
    return _weighted(staging_ecomm, []).agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("total_products_sold")
    )


def payment_method_by_month(staging_ecomm: DataFrame) -> DataFrame:
    """Fact-row count and final-price total per (purchase month, payment method)."""
    dated = staging_ecomm.withColumn("month", month_start(parse_day_first("purchase_date")))
    return (
        _weighted(dated, ["month", "payment_method"])
        .groupBy("month", "payment_method")
        .agg(
            F.sum("rows").cast("bigint").alias("purchases"),
            F.sum("spent").cast("decimal(38,2)").alias("total_sales"),
        )
    )


def top_products_by_purchases(staging_ecomm: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the most fact rows; ties by product id."""
    per_product = _weighted(staging_ecomm, []).select(
        "product_id", F.col("rows").alias("purchases"), F.col("spent").alias("revenue")
    )
    order = [F.col("purchases").desc(), F.col("product_id").asc()]
    top = per_product.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "product_id",
        F.col("purchases").cast("bigint").alias("purchases"),
        "revenue",
    )


def customer_rfm(staging_ecomm: DataFrame) -> DataFrame:
    """Recency (last purchase date), frequency (fact rows) and spend per purchasing user."""
    dated = staging_ecomm.withColumn("_date", parse_day_first("purchase_date"))
    per_user_product = _weighted(dated, ["user_id"], {"_last": F.max("_date")}, salts=_SALTS)
    return per_user_product.groupBy("user_id").agg(
        F.max("_last").alias("last_purchase"),
        F.sum("rows").cast("bigint").alias("purchases"),
        F.sum("spent").cast("decimal(38,2)").alias("spent"),
    )


def product_sales_and_rating(staging_ecomm: DataFrame, staging_reviews: DataFrame) -> DataFrame:
    """Per product: purchases and revenue beside scored review count and mean score."""
    k = category_counts(staging_ecomm)
    sold = (
        purchase_lines(staging_ecomm)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("final_price").alias("_spent"))
    )
    users = known_users(staging_ecomm).withColumnRenamed("user_id", "userid")
    rated = (
        staging_reviews.where(F.col("score").isNotNull())
        .join(users, "userid", "left_semi")
        .groupBy(F.col("productid").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("_scored"), F.sum("score").alias("_score_sum"))
    )
    joined = k.join(sold, "product_id", "left").join(rated, "product_id", "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("_lines") * F.col("categories"), F.lit(0)).cast("bigint").alias("purchases"),
        (F.col("_spent") * F.col("categories")).cast("decimal(38,2)").alias("revenue"),
        F.coalesce(F.col("_scored") * F.col("categories"), F.lit(0)).cast("bigint").alias("reviews"),
        ratio(F.col("_score_sum"), F.col("_scored")).alias("average_score"),
    )


def total_customers(staging_ecomm: DataFrame) -> DataFrame:
    """Exact number of distinct purchasing user ids (the NULL member is not a customer)."""
    return staging_ecomm.agg(F.count_distinct("user_id").alias("total_customers"))


def distinct_estimate(column: str, lg_k: int):
    """Estimated distinct non-NULL values from a mergeable HyperLogLog sketch.

    The sketch (Apache DataSketches HLL, ``lg_k`` = log2 of its register
    count) keeps exact coupon lists while a group is small and switches to
    2^lg_k registers when it grows, so its size is bounded whatever the
    data; partial sketches are merged map-side.  Relative standard error in
    the register mode is about 1.04 / sqrt(2^lg_k).
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k)).cast("double")


def approx_total_customers(staging_ecomm: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct purchasing users (about 0.4% standard error) from one sketch."""
    return staging_ecomm.agg(distinct_estimate("user_id", lg_k).alias("estimated_customers"))


def approx_distinct_products_by_category(staging_ecomm: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per category: estimated distinct products (about 0.8% standard error) and the exact row count."""
    return staging_ecomm.groupBy("category").agg(
        distinct_estimate("product_id", lg_k).alias("estimated_products"),
        F.count(F.lit(1)).alias("rows"),
    )


def final_price_mismatches(staging_ecomm: DataFrame) -> DataFrame:
    """Purchase lines whose final price is not price less discount, rounded half away from zero."""
    expected = F.round(
        (F.col("price") * (F.lit(100) - F.col("discount"))).cast("decimal(38,2)") / F.lit(100), 2
    ).cast("decimal(38,2)")
    keys = ["user_id", "product_id", "price", "discount", "final_price"]
    priced = staging_ecomm.where(
        F.col("price").isNotNull() & F.col("discount").isNotNull() & F.col("final_price").isNotNull()
    ).withColumn("expected_price", expected)
    return (
        priced.where(F.col("final_price") != F.col("expected_price"))
        .groupBy(*keys, "expected_price")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            *keys,
            "expected_price",
            (F.col("final_price") - F.col("expected_price")).cast("decimal(38,2)").alias("difference"),
            "rows",
        )
    )


def _dated_purchasers(staging_ecomm: DataFrame) -> DataFrame:
    """(user_id, day) of purchases with a user and a valid day-first date."""
    return staging_ecomm.select(
        "user_id", parse_day_first("purchase_date").alias("day")
    ).where(F.col("user_id").isNotNull() & F.col("day").isNotNull())


def customer_cohorts(staging_ecomm: DataFrame) -> DataFrame:
    """Active users per month, grouped by the month of each user's first purchase."""
    activity = _dated_purchasers(staging_ecomm).select("user_id", month_start("day").alias("month")).distinct()
    cohorts = activity.groupBy("user_id").agg(F.min("month").alias("cohort"))
    return (
        activity.join(cohorts, "user_id")
        .groupBy("cohort", "month")
        .agg(F.count(F.lit(1)).alias("active_users"))
        .select(
            "cohort",
            "month",
            F.months_between("month", "cohort").cast("int").alias("months_since"),
            "active_users",
        )
    )


def repeat_customer_rate(staging_ecomm: DataFrame) -> DataFrame:
    """Share of purchasing users who bought on two or more distinct days."""
    days = _dated_purchasers(staging_ecomm).distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("days"))
    return days.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum(F.when(F.col("days") >= 2, 1).otherwise(0)), F.lit(0)).cast("bigint").alias("repeat_customers"),
    ).withColumn("repeat_rate", ratio(F.col("repeat_customers"), F.col("customers")))


def product_category_conflicts(staging_ecomm: DataFrame) -> DataFrame:
    """Products filed under two or more category values (NULL counting as one)."""
    per_product = (
        staging_ecomm.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_set("category")).alias("categories"),
            F.max(F.col("category").isNull().cast("int")).alias("_has_null"),
            F.count(F.lit(1)).alias("purchases"),
        )
    )
    return (
        per_product.withColumn("n_categories", (F.size("categories") + F.col("_has_null")).cast("bigint"))
        .where(F.col("n_categories") >= 2)
        .select("product_id", "n_categories", "categories", "purchases")
    )


def distinct_purchases(staging_ecomm: DataFrame, staging_ecomm_next: DataFrame) -> DataFrame:
    """Both purchase extracts merged, exact re-delivered copies removed (NULL equals NULL)."""
    return copies_together(staging_ecomm.unionByName(staging_ecomm_next)).distinct()


def product_category_history(extracts: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """How each product was filed in each purchase extract, in load order.

    ``extracts`` lists ``(name, staging rows)`` oldest first.  One row per
    (product_id, extract, category) seen, NULL category included, with the
    extract's position, its purchase lines, their first and last valid
    purchase dates, and ``new_filing``: true when this product-category pair
    appears for the first time in this extract.  A respelled or re-filed
    product thus shows up as a new filing in the extract that brought it.

    Lines are counted per extract map-side before any shuffle, so a best
    seller reaches the second step as one row per category and extract.
    """
    parts = [
        rows.where(F.col("product_id").isNotNull()).select(
            "product_id",
            F.lit(name).alias("extract"),
            F.lit(position).alias("extract_no"),
            "category",
            parse_day_first("purchase_date").alias("_day"),
        )
        for position, (name, rows) in enumerate(extracts, start=1)
    ]
    lines = parts[0]
    for part in parts[1:]:
        lines = lines.unionByName(part)
    per_extract = lines.groupBy("product_id", "extract", "extract_no", "category").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.min("_day").alias("first_purchase"),
        F.max("_day").alias("last_purchase"),
    )
    # One row per extract in each window, so the window's size is bounded by the extract count.
    pair = Window.partitionBy("product_id", "category")
    return per_extract.select(
        "product_id",
        "extract",
        "extract_no",
        "category",
        "purchases",
        "first_purchase",
        "last_purchase",
        (F.col("extract_no") == F.min("extract_no").over(pair)).alias("new_filing"),
    )


PURCHASE_EXTRACTS = ("staging_ecomm", "staging_ecomm_next")


# Jobs over a folder of staging tables.


def sales_by_payment_method_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_by_payment_method(_ecomm(spark, source_dir))


def total_products_sold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_products_sold(_ecomm(spark, source_dir))


def payment_method_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_method_by_month(_ecomm(spark, source_dir))


def top_products_by_purchases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_products_by_purchases(_ecomm(spark, source_dir))


def customer_rfm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_rfm(_ecomm(spark, source_dir))


def product_sales_and_rating_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_sales_and_rating(_ecomm(spark, source_dir), load_table(spark, source_dir, "staging_reviews"))


def total_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return total_customers(_ecomm(spark, source_dir))


def approx_total_customers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_total_customers(_ecomm(spark, source_dir))


def approx_distinct_products_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_products_by_category(_ecomm(spark, source_dir))


def final_price_mismatches_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return final_price_mismatches(_ecomm(spark, source_dir))


def customer_cohorts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohorts(_ecomm(spark, source_dir))


def repeat_customer_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repeat_customer_rate(_ecomm(spark, source_dir))


def product_category_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_category_conflicts(_ecomm(spark, source_dir))


def distinct_purchases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_purchases(_ecomm(spark, source_dir), load_table(spark, source_dir, "staging_ecomm_next"))


def product_category_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_category_history([(name, load_table(spark, source_dir, name)) for name in PURCHASE_EXTRACTS])


def purchase_revenue_bridge(staging_ecomm: DataFrame) -> DataFrame:
    """How delivered purchase lines become the purchase fact: (step, rows, amount), the first four steps adding up to the last.

    Lines shrink to distinct rows, then to one row per product and category,
    then to one per product, which knows how many categories repeat its lines.
    """
    price = F.coalesce("final_price", F.lit(0).cast("decimal(38,2)"))
    entering = F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("payment_method").isNotNull()
    distinct = staging_ecomm.groupBy(*staging_ecomm.columns).agg(F.count(F.lit(1)).alias("n"))
    counted = distinct.select(
        "product_id", "category", F.lit(1).alias("distinct_rows"), price.alias("distinct_amount"),
        F.col("n").alias("all_rows"), (price * F.col("n")).alias("all_amount"),
        F.when(entering, F.col("n")).otherwise(0).alias("kept_rows"), F.when(entering, price * F.col("n")).otherwise(0).alias("kept_amount"),
    )
    measures = counted.columns[2:]
    per_category = counted.groupBy("product_id", "category").agg(*[F.sum(c).alias(c) for c in measures])
    per_product = per_category.groupBy("product_id").agg(F.count(F.lit(1)).alias("k"), *[F.sum(c).alias(c) for c in measures])
    total = per_product.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures],
        *[F.coalesce(F.sum(F.col(c) * F.col("k")), F.lit(0)).alias(f"fact_{c}") for c in ("kept_rows", "kept_amount")],
    )
    steps = {
        "distinct_lines": "distinct_{0}",
        "repeated_copies": "all_{0} - distinct_{0}",
        "dropped": "kept_{0} - all_{0}",
        "category_repeats": "fact_kept_{0} - kept_{0}",
        "fact": "fact_kept_{0}",
    }
    rows = [
        F.struct(
            F.lit(step).alias("step"),
            F.expr(formula.format("rows")).cast("bigint").alias("rows"),
            F.expr(formula.format("amount")).cast("decimal(38,2)").alias("amount"),
        )
        for step, formula in steps.items()
    ]
    return total.select(F.inline(F.array(*rows)))


def purchase_revenue_bridge_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return purchase_revenue_bridge(_ecomm(spark, source_dir))


# Reference SQL (DuckDB, staging tables as views).

SALES_BY_PAYMENT_METHOD_SQL = f"""
SELECT payment_method, CAST(sum(final_price) AS DECIMAL(38,2)) AS total_sales
FROM ({sql.PURCHASE_ROWS}) GROUP BY payment_method
"""
TOTAL_PRODUCTS_SOLD_SQL = f"SELECT count(*) AS total_products_sold FROM ({sql.PURCHASE_ROWS})"
PAYMENT_METHOD_BY_MONTH_SQL = f"""
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month, payment_method,
       count(*) AS purchases, CAST(sum(final_price) AS DECIMAL(38,2)) AS total_sales
FROM ({sql.PURCHASE_ROWS}) GROUP BY ALL
"""
TOP_PRODUCTS_BY_PURCHASES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY purchases DESC, product_id) AS INTEGER) AS rank,
       product_id, purchases, revenue
FROM (SELECT product_id, count(*) AS purchases, CAST(sum(final_price) AS DECIMAL(38,2)) AS revenue
      FROM ({sql.PURCHASE_ROWS}) GROUP BY product_id)
QUALIFY rank <= 10
"""
CUSTOMER_RFM_SQL = f"""
SELECT user_id, max(purchase_date) AS last_purchase, count(*) AS purchases,
       CAST(sum(final_price) AS DECIMAL(38,2)) AS spent
FROM ({sql.PURCHASE_ROWS}) GROUP BY user_id
"""
PRODUCT_SALES_AND_RATING_SQL = f"""
WITH p AS (SELECT DISTINCT product_id FROM staging_ecomm WHERE product_id IS NOT NULL),
f AS (SELECT product_id, count(*) AS purchases, CAST(sum(final_price) AS DECIMAL(38,2)) AS revenue
      FROM ({sql.PURCHASE_ROWS}) GROUP BY product_id),
r AS (SELECT productid AS product_id, count(*) AS reviews,
             CAST(sum(score) AS DOUBLE) / count(*) AS average_score
      FROM ({sql.REVIEW_ROWS}) WHERE score IS NOT NULL GROUP BY productid)
SELECT p.product_id, coalesce(f.purchases, 0) AS purchases, f.revenue,
       coalesce(r.reviews, 0) AS reviews, r.average_score
FROM p LEFT JOIN f USING (product_id) LEFT JOIN r USING (product_id)
"""
TOTAL_CUSTOMERS_SQL = "SELECT count(DISTINCT user_id) AS total_customers FROM staging_ecomm"
FINAL_PRICE_MISMATCHES_SQL = """
SELECT user_id, product_id, price, discount, final_price, expected_price,
       CAST(final_price - expected_price AS DECIMAL(38,2)) AS difference, count(*) AS rows
FROM (SELECT *, CAST(round(CAST(price * (100 - discount) AS DECIMAL(38,2)) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(38,2)) AS expected_price
      FROM staging_ecomm
      WHERE price IS NOT NULL AND discount IS NOT NULL AND final_price IS NOT NULL)
WHERE final_price <> expected_price
GROUP BY ALL
"""
CUSTOMER_COHORTS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, CAST(date_trunc('month', d) AS DATE) AS month
           FROM (SELECT user_id, {sql.day_first('purchase_date')} AS d FROM staging_ecomm)
           WHERE user_id IS NOT NULL AND d IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY user_id)
SELECT cohort, month, CAST(datediff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS active_users
FROM a JOIN c USING (user_id) GROUP BY cohort, month
"""
REPEAT_CUSTOMER_RATE_SQL = f"""
WITH d AS (SELECT user_id, count(DISTINCT d) AS days
           FROM (SELECT user_id, {sql.day_first('purchase_date')} AS d FROM staging_ecomm)
           WHERE user_id IS NOT NULL AND d IS NOT NULL GROUP BY user_id)
SELECT count(*) AS customers, CAST(coalesce(sum(CASE WHEN days >= 2 THEN 1 ELSE 0 END), 0) AS BIGINT) AS repeat_customers,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(coalesce(sum(CASE WHEN days >= 2 THEN 1 ELSE 0 END), 0) AS DOUBLE) / count(*) END AS repeat_rate
FROM d
"""
PRODUCT_CATEGORY_CONFLICTS_SQL = """
SELECT product_id, CAST(count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_categories,
       list_sort(list_distinct(list(category))) AS categories, count(*) AS purchases
FROM staging_ecomm WHERE product_id IS NOT NULL
GROUP BY product_id
HAVING count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) >= 2
"""
DISTINCT_PURCHASES_SQL = "SELECT * FROM staging_ecomm UNION SELECT * FROM staging_ecomm_next"
PRODUCT_CATEGORY_HISTORY_SQL = f"""
SELECT product_id, extract, extract_no, category, count(*) AS purchases,
       min(day) AS first_purchase, max(day) AS last_purchase,
       extract_no = min(extract_no) OVER (PARTITION BY product_id, category) AS new_filing
FROM (SELECT product_id, 'staging_ecomm' AS extract, 1 AS extract_no, category,
             {sql.day_first('purchase_date')} AS day
      FROM staging_ecomm WHERE product_id IS NOT NULL
      UNION ALL
      SELECT product_id, 'staging_ecomm_next', 2, category, {sql.day_first('purchase_date')}
      FROM staging_ecomm_next WHERE product_id IS NOT NULL)
GROUP BY product_id, extract, extract_no, category
"""


# Heavy hitters


def approx_top_products(staging_ecomm: DataFrame, support: float = 0.01) -> DataFrame:
    """Products holding at least ``support`` of purchase lines, with counts from a Misra-Gries sketch."""
    return heavy_hitters(staging_ecomm, "product_id", support)


def approx_top_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_products(_ecomm(spark, source_dir))
PURCHASE_REVENUE_BRIDGE_SQL = f"""
WITH steps AS (
    SELECT 'distinct_lines' AS step, count(*) AS n, sum(final_price) AS total FROM (SELECT DISTINCT * FROM staging_ecomm)
    UNION ALL
    SELECT 'repeated_copies', count(*), sum(final_price) FROM (SELECT * FROM staging_ecomm EXCEPT ALL SELECT DISTINCT * FROM staging_ecomm)
    UNION ALL
    SELECT 'dropped', -count(*), -sum(final_price) FROM staging_ecomm
    WHERE user_id IS NULL OR product_id IS NULL OR payment_method IS NULL
    UNION ALL
    SELECT 'category_repeats', sum(k - 1), sum(final_price * (k - 1))
    FROM staging_ecomm JOIN ({sql.CATEGORY_COUNTS}) USING (product_id) WHERE user_id IS NOT NULL AND payment_method IS NOT NULL
    UNION ALL
    SELECT 'fact', count(*), sum(final_price) FROM ({sql.PURCHASE_ROWS})
)
SELECT step, CAST(coalesce(n, 0) AS BIGINT) AS "rows", CAST(coalesce(total, 0) AS DECIMAL(38,2)) AS amount FROM steps
"""
