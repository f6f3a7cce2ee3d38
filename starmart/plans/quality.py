"""Load checks: counts, NULL profiles, key uniqueness, orphans, duplicates and bad dates.

These are the audits a data team runs after (or instead of trusting) a
load.  ``load_audit`` reruns the warehouse's own checks against the stored
tables of a fresh load; the other jobs answer one question each straight
from the staging extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart import model
from starmart.functions.dates import is_invalid_date_text
from starmart.operators import star
from starmart.operators.profile import (
    _union,
    column_null_counts,
    duplicate_rows,
    null_profile,
    orphans,
    table_row_counts,
    uniqueness,
    uniqueness_with_nulls,
)
from starmart.plans import sql
from starmart.plans.warehouse import build_warehouse, dimension, fact, source_paths
from starmart.session import new_folder
from starmart.sources.staging import load_table
from starmart.sources.warehouse import Warehouse

STAGING_NAMES = ("staging_ecomm", "staging_reviews", "staging_sales")
FACT_NAMES = ("fact_ecomm_sales", "fact_sales", "fact_reviews")


def _staging(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: load_table(spark, source_dir, name) for name in STAGING_NAMES}


# Counts


def staging_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return table_row_counts(_staging(spark, source_dir))


def fact_row_counts(staging_ecomm: DataFrame, staging_reviews: DataFrame, staging_sales: DataFrame) -> DataFrame:
    """Rows each fact load yields, counted without materializing the facts.

    Purchase and review rows are weighted by the category count of their
    product after aggregating per product, so a best-selling product is one
    row in the join.
    """
    k = star.category_counts(staging_ecomm)
    purchases = (
        star.purchase_lines(staging_ecomm)
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(k, "product_id")
        .agg(F.coalesce(F.sum(F.col("_n") * F.col("categories")), F.lit(0)).cast("bigint").alias("total_rows"))
        .select(F.lit("fact_ecomm_sales").alias("table_name"), "total_rows")
    )
    sales = star.sales_rows(staging_sales, clean=False).agg(F.count(F.lit(1)).alias("total_rows")).select(
        F.lit("fact_sales").alias("table_name"), "total_rows"
    )
    users = star.known_users(staging_ecomm).withColumnRenamed("user_id", "userid")
    reviews = (
        staging_reviews.join(users, "userid", "left_semi")
        .groupBy(F.col("productid").alias("product_id"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(k, "product_id")
        .agg(F.coalesce(F.sum(F.col("_n") * F.col("categories")), F.lit(0)).cast("bigint").alias("total_rows"))
        .select(F.lit("fact_reviews").alias("table_name"), "total_rows")
    )
    return _union([purchases, sales, reviews])


def fact_row_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _staging(spark, source_dir)
    return fact_row_counts(t["staging_ecomm"], t["staging_reviews"], t["staging_sales"])


# NULL profiles


def null_profile_fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and NULLs of five sales-fact columns as loaded, before cleaning."""
    rows = star.sales_rows(load_table(spark, source_dir, "staging_sales"), clean=False)
    return null_profile(rows, model.SALES_PROFILE_COLUMNS, total=True)


def null_profile_staging_ecomm(staging_ecomm: DataFrame) -> DataFrame:
    return null_profile(staging_ecomm, ["user_id", "product_id", "final_price"])


def null_profile_staging_ecomm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return null_profile_staging_ecomm(load_table(spark, source_dir, "staging_ecomm"))


def null_profile_staging_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL count of every column of the three staging tables (38 rows)."""
    return _union([column_null_counts(df, name) for name, df in _staging(spark, source_dir).items()])


# Dimension keys


def _members(spark: SparkSession, source_dir: str, spec: model.DimensionSpec) -> DataFrame:
    return star.dimension_members(load_table(spark, source_dir, spec.source), spec)


def uniqueness_dim_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return uniqueness(_members(spark, source_dir, model.DIM_USERS), "user_id")


def uniqueness_dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return uniqueness(_members(spark, source_dir, model.DIM_PRODUCTS), "product_id")


def uniqueness_dim_payment_methods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return uniqueness(_members(spark, source_dir, model.DIM_PAYMENT_METHODS), "payment_method")


def uniqueness_all_dimensions(members: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Per dimension: distinct and non-NULL natural keys, and NULL members."""
    return _union(
        [
            uniqueness_with_nulls(df, column).select(F.lit(name).alias("dimension"), "*")
            for name, (df, column) in members.items()
        ]
    )


def uniqueness_all_dimensions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return uniqueness_all_dimensions(
        {spec.name: (_members(spark, source_dir, spec), spec.natural[0]) for spec in model.DIMENSIONS}
    )


def orphan_user_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Purchase-fact rows whose user key is missing from the users dimension of the same load."""
    ecomm = load_table(spark, source_dir, "staging_ecomm")
    users = star.build_dimension(ecomm, model.DIM_USERS)
    products = star.build_dimension(ecomm, model.DIM_PRODUCTS)
    payments = star.build_dimension(ecomm, model.DIM_PAYMENT_METHODS)
    facts = star.build_fact_ecomm_sales(ecomm, users, products, payments, with_keys=False)
    return orphans(facts, users, "user_key")


# Lookups, duplicates, dates


def dropped_rows_by_lookup(staging_ecomm: DataFrame, staging_reviews: DataFrame, staging_sales: DataFrame) -> DataFrame:
    """Staging rows each fact load drops, per lookup (a row failing two lookups counts twice)."""

    def missing(c: str):
        return F.count(F.when(F.col(c).isNull(), 1))

    purchases = staging_ecomm.agg(
        missing("user_id").alias("user"), missing("product_id").alias("product"), missing("payment_method").alias("payment")
    ).unpivot([], ["user", "product", "payment"], "lookup", "dropped_rows").select(
        F.lit("fact_ecomm_sales").alias("fact"), "lookup", "dropped_rows"
    )
    sales = staging_sales.agg(
        missing("fulfilment").alias("fulfillment"), missing("sales_channel").alias("channel")
    ).unpivot([], ["fulfillment", "channel"], "lookup", "dropped_rows").select(
        F.lit("fact_sales").alias("fact"), "lookup", "dropped_rows"
    )

    def unknown(column: str, known, lookup: str):
        """Reviews whose value is missing from ``known``; values are counted before they meet it."""
        counted = staging_reviews.groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_rows"))
        return (
            counted.join(known.toDF("_value").where("_value is not null").distinct(), "_value", "left_anti")
            .agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("dropped_rows"))
            .select(F.lit("fact_reviews").alias("fact"), F.lit(lookup).alias("lookup"), "dropped_rows")
        )

    reviews = unknown("productid", staging_ecomm.select("product_id"), "product").unionByName(
        unknown("userid", staging_ecomm.select("user_id"), "user")
    )
    return _union([purchases, sales, reviews])


def dropped_rows_by_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _staging(spark, source_dir)
    return dropped_rows_by_lookup(t["staging_ecomm"], t["staging_reviews"], t["staging_sales"])


#: For each order status, the courier statuses that contradict it.
_SENT = ("Shipped", "Delivered", "Returned")
_NOT_SENT = ("Cancelled", "Unshipped")


def courier_status_conflicts(reports: dict[str, DataFrame]) -> DataFrame:
    """Lines of each sales report whose order status and courier status contradict each other, per pair."""
    status, courier = F.col("status"), F.col("courier_status")
    conflict = (
        ((status.isin(*_SENT) | status.startswith("Shipped - ")) & courier.isin(*_NOT_SENT))
        | ((status == "Cancelled") & (courier == "Shipped"))
        | ((status == "Pending") & courier.isin("Shipped", "Cancelled"))
    )
    return _union(
        [
            df.where(conflict).groupBy(F.lit(name).alias("table_name"), "status", "courier_status").agg(F.count(F.lit(1)).alias("lines"))
            for name, df in reports.items()
        ]
    )


def courier_status_conflicts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return courier_status_conflicts({n: load_table(spark, source_dir, n) for n in ("staging_sales", "staging_sales_next")})


COURIER_STATUS_CONFLICTS_SQL = """
SELECT table_name, status, courier_status, count(*) AS lines
FROM (
    SELECT 'staging_sales' AS table_name, status, courier_status FROM staging_sales
    UNION ALL SELECT 'staging_sales_next', status, courier_status FROM staging_sales_next
)
WHERE ((status IN ('Shipped', 'Delivered', 'Returned') OR starts_with(status, 'Shipped - '))
       AND courier_status IN ('Cancelled', 'Unshipped'))
   OR (status = 'Cancelled' AND courier_status = 'Shipped')
   OR (status = 'Pending' AND courier_status IN ('Shipped', 'Cancelled'))
GROUP BY ALL
"""


def duplicate_staging_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    names = ("staging_ecomm", "staging_ecomm_next", "staging_reviews", "staging_sales")
    return _union([duplicate_rows(load_table(spark, source_dir, n), n) for n in names])


DATE_COLUMNS = (("staging_ecomm", "purchase_date", model.DAY_FIRST), ("staging_sales", "date", model.MONTH_FIRST))


def quarantine_invalid_dates(wh: Warehouse, tables: dict[str, DataFrame]) -> DataFrame:
    """Write rows with unparseable date text to ``quarantine_<table>``; count them per text."""
    parts = []
    for name, column, pattern in DATE_COLUMNS:
        bad = tables[name].where(is_invalid_date_text(column, pattern))
        wh.replace(model.RAW, f"quarantine_{name}", bad)
        stored = wh.table(model.RAW, f"quarantine_{name}")
        parts.append(
            stored.groupBy(F.col(column).alias("date_text"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "date_text", "rows")
        )
    return _union(parts)


def invalid_date_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    tables = {name: load_table(spark, source_dir, name) for name, _, _ in DATE_COLUMNS}
    return quarantine_invalid_dates(Warehouse(spark, new_folder(spark, "quarantine")), tables)


# The audit of a full load


def audit(wh: Warehouse) -> DataFrame:
    """Sixteen labelled figures read from the stored tables of a load."""
    raw = {n: wh.table(model.RAW, n) for n in STAGING_NAMES}
    facts = {n: fact(wh, n) for n in FACT_NAMES}
    counts = table_row_counts({**raw, **facts}).select(
        F.lit("row_count").alias("check"), F.col("table_name").alias("subject"), F.col("total_rows").alias("value")
    )
    nulls = (
        null_profile_staging_ecomm(raw["staging_ecomm"])
        .unpivot([], ["user_id_nulls", "product_id_nulls", "final_price_nulls"], "column", "value")
        .select(F.concat(F.lit("staging_ecomm."), F.regexp_replace("column", "_nulls$", "")).alias("subject"), "value")
    )
    nulls = nulls.select(F.lit("null_count").alias("check"), "subject", F.col("value").cast("bigint").alias("value"))
    keyed = []
    for name, column in (("dim_users", "user_id"), ("dim_products", "product_id"), ("dim_payment_methods", "payment_method")):
        figures = uniqueness(dimension(wh, name), column).unpivot([], ["distinct_count", "non_null_count"], "check", "value")
        keyed.append(figures.select("check", F.lit(f"{name}.{column}").alias("subject"), F.col("value").cast("bigint").alias("value")))
    orphan = orphans(facts["fact_ecomm_sales"], dimension(wh, "dim_users"), "user_key").select(
        F.lit("orphan_rows").alias("check"), F.lit("fact_ecomm_sales.user_key").alias("subject"), F.col("orphan_rows").alias("value")
    )
    return _union([counts, nulls, *keyed, orphan])


def load_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load into a new warehouse, then the audit of its stored tables."""
    wh = build_warehouse(spark, source_paths(source_dir), new_folder(spark, "warehouse"))
    return audit(wh)


#: Kind of value that each staging column holds; respellings are looked for within a kind.
SPELLED = {
    "staging_ecomm": {"user_id": "user", "product_id": "product", "category": "category", "payment_method": "payment_method"},
    "staging_reviews": {"userid": "user", "productid": "product"},
    "staging_sales": {
        "category": "sales_category", "fulfilment": "fulfilment", "sales_channel": "sales_channel",
        "ship_city": "ship_city", "ship_state": "ship_state",
    },
}


def respelled_values(staging: dict[str, DataFrame]) -> DataFrame:
    """Values that differ only by letter case or outer white space, each with its rows and its most frequent spelling."""
    values = _union(
        [
            staging[table].select(
                F.inline(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(c).alias("value")) for c, kind in kinds.items()]))
            )
            for table, kinds in SPELLED.items()
        ]
    )
    counted = values.where(F.col("value").isNotNull()).groupBy("kind", "value").agg(F.count(F.lit(1)).alias("rows"))
    plain = counted.withColumn("_plain", F.lower(F.btrim("value", F.lit(" \t\r\n"))))
    # Each window holds the distinct spellings of one value.
    spellings = Window.partitionBy("kind", "_plain")
    return (
        plain.withColumn("_spellings", F.count(F.lit(1)).over(spellings))
        .withColumn("main_value", F.first("value").over(spellings.orderBy(F.desc("rows"), "value")))
        .where(F.col("_spellings") > 1)
        .select("kind", "value", "rows", "main_value")
    )


def respelled_values_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return respelled_values(_staging(spark, source_dir))


# Reference SQL (DuckDB, staging tables as views).

STAGING_ROW_COUNTS_SQL = """
SELECT 'staging_ecomm' AS table_name, count(*) AS total_rows FROM staging_ecomm
UNION ALL SELECT 'staging_reviews', count(*) FROM staging_reviews
UNION ALL SELECT 'staging_sales', count(*) FROM staging_sales
"""
FACT_ROW_COUNTS_SQL = f"""
SELECT 'fact_ecomm_sales' AS table_name, count(*) AS total_rows FROM ({sql.PURCHASE_ROWS})
UNION ALL SELECT 'fact_sales', count(*) FROM ({sql.SALES_ROWS})
UNION ALL SELECT 'fact_reviews', count(*) FROM ({sql.REVIEW_ROWS})
"""
NULL_PROFILE_FACT_SALES_SQL = """
SELECT count(*) AS total_rows,
       CAST(sum(CASE WHEN qty IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS qty_nulls,
       CAST(sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS amount_nulls,
       CAST(sum(CASE WHEN status IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS status_nulls,
       CAST(sum(CASE WHEN category IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS category_nulls,
       CAST(sum(CASE WHEN ship_country IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS ship_country_nulls
FROM staging_sales WHERE fulfilment IS NOT NULL AND sales_channel IS NOT NULL
"""
NULL_PROFILE_STAGING_ECOMM_SQL = """
SELECT CAST(sum(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS user_id_nulls,
       CAST(sum(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS product_id_nulls,
       CAST(sum(CASE WHEN final_price IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS final_price_nulls
FROM staging_ecomm
"""
UNIQUENESS_DIM_USERS_SQL = """
SELECT count(DISTINCT user_id) AS distinct_count, count(user_id) AS non_null_count
FROM (SELECT DISTINCT user_id FROM staging_ecomm)
"""
UNIQUENESS_DIM_PRODUCTS_SQL = """
SELECT count(DISTINCT product_id) AS distinct_count, count(product_id) AS non_null_count
FROM (SELECT DISTINCT product_id, category FROM staging_ecomm)
"""
UNIQUENESS_DIM_PAYMENT_METHODS_SQL = """
SELECT count(DISTINCT payment_method) AS distinct_count, count(payment_method) AS non_null_count
FROM (SELECT DISTINCT payment_method FROM staging_ecomm)
"""
UNIQUENESS_ALL_DIMENSIONS_SQL = """
SELECT 'dim_users' AS dimension, count(DISTINCT user_id) AS distinct_count, count(user_id) AS non_null_count,
       count(*) - count(user_id) AS null_members FROM (SELECT DISTINCT user_id FROM staging_ecomm)
UNION ALL SELECT 'dim_products', count(DISTINCT product_id), count(product_id), count(*) - count(product_id)
FROM (SELECT DISTINCT product_id, category FROM staging_ecomm)
UNION ALL SELECT 'dim_payment_methods', count(DISTINCT payment_method), count(payment_method), count(*) - count(payment_method)
FROM (SELECT DISTINCT payment_method FROM staging_ecomm)
UNION ALL SELECT 'dim_sales_channel', count(DISTINCT sales_channel), count(sales_channel), count(*) - count(sales_channel)
FROM (SELECT DISTINCT sales_channel FROM staging_sales)
UNION ALL SELECT 'dim_fulfillment', count(DISTINCT fulfilment), count(fulfilment), count(*) - count(fulfilment)
FROM (SELECT DISTINCT fulfilment FROM staging_sales)
"""
ORPHAN_USER_KEYS_SQL = "SELECT CAST(0 AS BIGINT) AS orphan_rows"
DROPPED_ROWS_BY_LOOKUP_SQL = """
SELECT 'fact_ecomm_sales' AS fact, 'user' AS lookup, count(*) - count(user_id) AS dropped_rows FROM staging_ecomm
UNION ALL SELECT 'fact_ecomm_sales', 'product', count(*) - count(product_id) FROM staging_ecomm
UNION ALL SELECT 'fact_ecomm_sales', 'payment', count(*) - count(payment_method) FROM staging_ecomm
UNION ALL SELECT 'fact_sales', 'fulfillment', count(*) - count(fulfilment) FROM staging_sales
UNION ALL SELECT 'fact_sales', 'channel', count(*) - count(sales_channel) FROM staging_sales
UNION ALL SELECT 'fact_reviews', 'product', count(*) FROM staging_reviews
  WHERE productid IS NULL OR productid NOT IN (SELECT product_id FROM staging_ecomm WHERE product_id IS NOT NULL)
UNION ALL SELECT 'fact_reviews', 'user', count(*) FROM staging_reviews
  WHERE userid IS NULL OR userid NOT IN (SELECT user_id FROM staging_ecomm WHERE user_id IS NOT NULL)
"""
DUPLICATE_STAGING_ROWS_SQL = """
SELECT 'staging_ecomm' AS table_name, (SELECT count(*) FROM staging_ecomm) AS total_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staging_ecomm)) AS distinct_rows
UNION ALL SELECT 'staging_ecomm_next', (SELECT count(*) FROM staging_ecomm_next),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staging_ecomm_next))
UNION ALL SELECT 'staging_reviews', (SELECT count(*) FROM staging_reviews),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staging_reviews))
UNION ALL SELECT 'staging_sales', (SELECT count(*) FROM staging_sales),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM staging_sales))
"""
DUPLICATE_STAGING_ROWS_SQL = f"""
SELECT table_name, total_rows, distinct_rows, total_rows - distinct_rows AS repeated_rows
FROM ({DUPLICATE_STAGING_ROWS_SQL})
"""
INVALID_DATE_ROWS_SQL = f"""
SELECT 'staging_ecomm' AS table_name, purchase_date AS date_text, count(*) AS rows
FROM staging_ecomm WHERE purchase_date IS NOT NULL AND ({sql.day_first('purchase_date')}) IS NULL GROUP BY purchase_date
UNION ALL
SELECT 'staging_sales', "date", count(*)
FROM staging_sales WHERE "date" IS NOT NULL AND ({sql.month_first('"date"')}) IS NULL GROUP BY "date"
"""
LOAD_AUDIT_SQL = f"""
SELECT 'row_count' AS "check", 'staging_ecomm' AS subject, count(*) AS value FROM staging_ecomm
UNION ALL SELECT 'row_count', 'staging_reviews', count(*) FROM staging_reviews
UNION ALL SELECT 'row_count', 'staging_sales', count(*) FROM staging_sales
UNION ALL SELECT 'row_count', 'fact_ecomm_sales', count(*) FROM ({sql.PURCHASE_ROWS})
UNION ALL SELECT 'row_count', 'fact_sales', count(*) FROM ({sql.SALES_ROWS})
UNION ALL SELECT 'row_count', 'fact_reviews', count(*) FROM ({sql.REVIEW_ROWS})
UNION ALL SELECT 'null_count', 'staging_ecomm.user_id', count(*) - count(user_id) FROM staging_ecomm
UNION ALL SELECT 'null_count', 'staging_ecomm.product_id', count(*) - count(product_id) FROM staging_ecomm
UNION ALL SELECT 'null_count', 'staging_ecomm.final_price', count(*) - count(final_price) FROM staging_ecomm
UNION ALL SELECT 'distinct_count', 'dim_users.user_id', count(DISTINCT user_id) FROM staging_ecomm
UNION ALL SELECT 'non_null_count', 'dim_users.user_id', count(DISTINCT user_id) FROM staging_ecomm
UNION ALL SELECT 'distinct_count', 'dim_products.product_id', count(DISTINCT product_id) FROM staging_ecomm
UNION ALL SELECT 'non_null_count', 'dim_products.product_id', count(product_id)
  FROM (SELECT DISTINCT product_id, category FROM staging_ecomm)
UNION ALL SELECT 'distinct_count', 'dim_payment_methods.payment_method', count(DISTINCT payment_method) FROM staging_ecomm
UNION ALL SELECT 'non_null_count', 'dim_payment_methods.payment_method', count(DISTINCT payment_method) FROM staging_ecomm
UNION ALL SELECT 'orphan_rows', 'fact_ecomm_sales.user_key', 0
"""
_SPELLED_VALUES = " UNION ALL ".join(
    f"SELECT '{kind}' AS kind, {column} AS value FROM {table}" for table, kinds in SPELLED.items() for column, kind in kinds.items()
)
RESPELLED_VALUES_SQL = f"""
WITH spelled AS (
    SELECT kind, value, count(*) AS n, lower(trim(value, ' ' || chr(9) || chr(10) || chr(13))) AS plain
    FROM ({_SPELLED_VALUES}) WHERE value IS NOT NULL GROUP BY kind, value
)
SELECT kind, value, n AS "rows", first_value(value) OVER (PARTITION BY kind, plain ORDER BY n DESC, value) AS main_value
FROM spelled QUALIFY count(*) OVER (PARTITION BY kind, plain) > 1
"""
