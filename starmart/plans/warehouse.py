"""Loading the warehouse: staging, dimensions, facts, cleaning and increments.

``build_warehouse`` is the full refresh.  It lands the three extracts in
the raw layer, builds the five dimensions from them and stores them, then
loads the three facts by looking keys up in the *stored* dimensions (each is
written once and read back, never recomputed per fact).  The sales fact is
profiled for NULLs and cleaned before it is written, because stored tables
are immutable Parquet rather than rows updated in place.

``apply_purchase_increment`` adds a later purchase extract: new dimension
members get keys above the stored maximum, existing members keep theirs,
and the extract's fact rows are written as their own load batch.  The
record of applied extracts makes a second application a no-op.  Both loads are
changes of the whole warehouse: their tables become current together, and a
load that stops leaves the ones before it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import model
from starmart.functions.cleaning import fill_defaults
from starmart.functions.dates import parse_day_first, parse_month_first
from starmart.operators import star
from starmart.operators.keys import COPY_ID, copy_ids, max_key, release_keyed, with_dense_key
from starmart.operators.profile import null_profile, table_row_counts
from starmart.plans import sql
from starmart.session import new_folder
from starmart.sources import staging as staging_io
from starmart.sources.warehouse import BATCH, Warehouse

T = model.TRANSFORMED
R = model.RAW

_STAGERS = {
    "staging_ecomm": staging_io.stage_ecomm,
    "staging_reviews": staging_io.stage_reviews,
    "staging_sales": staging_io.stage_sales,
}

STORED_TABLES = (
    (R, "staging_ecomm"),
    (R, "staging_reviews"),
    (R, "staging_sales"),
    (T, "dim_users"),
    (T, "dim_products"),
    (T, "dim_payment_methods"),
    (T, "dim_sales_channel"),
    (T, "dim_fulfillment"),
    (T, "fact_ecomm_sales"),
    (T, "fact_sales"),
    (T, "fact_reviews"),
)


def source_paths(source_dir: str) -> dict[str, str]:
    """Parquet extract paths in a folder holding ``<table>.parquet`` files."""
    base = source_dir.rstrip("/")
    return {name: f"{base}/{name}.parquet" for name in _STAGERS}


# Storage helpers


def together(*steps: Callable[[], object]) -> list:
    """Run independent load steps as concurrent Spark jobs and return their results in order.

    Spark schedules jobs submitted from several driver threads side by side,
    so small dimension loads overlap instead of queueing; an error in any
    step is raised here.
    """
    if len(steps) == 1:
        return [steps[0]()]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


def stage(wh: Warehouse, name: str, source: DataFrame | str, fmt: str | None = None) -> DataFrame:
    """Land one extract in the raw layer under its declared schema, replacing earlier rows."""
    typed = _STAGERS[name](wh.spark, source, fmt)
    wh.replace(R, name, typed)
    return wh.table(R, name, model.STAGING[name])


def dimension(wh: Warehouse, name: str) -> DataFrame:
    return wh.table(T, name, model.DIMENSION_DDL[name])


def fact(wh: Warehouse, name: str) -> DataFrame:
    return wh.table(T, name, model.FACTS[name])


def store_dimension(wh: Warehouse, staging: DataFrame, spec: model.DimensionSpec) -> DataFrame:
    keyed = star.build_dimension(staging, spec)
    wh.replace_batched(T, spec.name, keyed)
    release_keyed(keyed)
    return dimension(wh, spec.name)


def store_fact(wh: Warehouse, name: str, df: DataFrame) -> DataFrame:
    wh.replace_batched(T, name, df)
    release_keyed(df)
    return fact(wh, name)


# Loads


def purchase_dimension_steps(wh: Warehouse, staging_ecomm: DataFrame) -> list[Callable[[], DataFrame]]:
    """Steps storing users, products and payment methods, in that order."""
    return [
        lambda: store_dimension(wh, staging_ecomm, model.DIM_USERS),
        lambda: store_dimension(wh, staging_ecomm, model.DIM_PRODUCTS),
        lambda: store_dimension(wh, staging_ecomm, model.DIM_PAYMENT_METHODS),
    ]


def sales_dimension_steps(wh: Warehouse, staging_sales: DataFrame) -> list[Callable[[], DataFrame]]:
    """Steps storing fulfillment types and sales channels, in that order."""
    return [
        lambda: store_dimension(wh, staging_sales, model.DIM_FULFILLMENT),
        lambda: store_dimension(wh, staging_sales, model.DIM_SALES_CHANNEL),
    ]


def load_fact_ecomm_sales(
    wh: Warehouse, staging_ecomm: DataFrame, dims: Sequence[DataFrame] | None = None, strict_dates: bool = False
) -> DataFrame:
    """Users, products and payment methods, then the purchase fact, all stored.

    ``dims`` passes the three stored dimensions when they were loaded already.
    """
    users, products, payments = dims or together(*purchase_dimension_steps(wh, staging_ecomm))
    loaded = star.build_fact_ecomm_sales(staging_ecomm, users, products, payments, strict_dates=strict_dates)
    return store_fact(wh, "fact_ecomm_sales", loaded)


def load_fact_sales(
    wh: Warehouse,
    staging_sales: DataFrame,
    clean: bool = True,
    dims: Sequence[DataFrame] | None = None,
    strict_dates: bool = False,
) -> DataFrame:
    """Fulfillment and channel dimensions, then the sales fact, profiled and cleaned.

    ``dims`` passes the two stored dimensions when they were loaded already.
    """
    fulfillment, channels = dims or together(*sales_dimension_steps(wh, staging_sales))
    loaded = star.build_fact_sales(staging_sales, fulfillment, channels, strict_dates=strict_dates, carried=["index_col"])
    # Later reports find a line's fact row by these keys.
    wh.replace(T, model.SALES_LINE_KEYS, loaded.select("index_col", "sales_id"))
    # The keyed fact is checkpointed, so profiling and writing read the same rows.
    wh.replace(T, "fact_sales_null_profile", null_profile(loaded, model.SALES_PROFILE_COLUMNS, total=True))
    if clean:
        loaded = fill_defaults(loaded, model.SALES_FILL_DEFAULTS)
    return store_fact(wh, "fact_sales", loaded.drop("index_col"))


def load_fact_reviews(wh: Warehouse, staging_reviews: DataFrame) -> DataFrame:
    """The review fact from the stored product and user dimensions."""
    return store_fact(
        wh,
        "fact_reviews",
        star.build_fact_reviews(staging_reviews, dimension(wh, "dim_products"), dimension(wh, "dim_users")),
    )


def build_warehouse(
    spark: SparkSession,
    sources: Mapping[str, DataFrame | str],
    root: str,
    clean: bool = True,
    fmt: str | None = None,
    strict_dates: bool = False,
) -> Warehouse:
    """Full refresh: three staging tables, five dimensions and three facts under ``root``.

    The tables become current together; a load that stops at any step leaves
    those of the load before it.  Extracts applied to an earlier load are forgotten, so they can be applied
    to this one.  With ``strict_dates`` a date text that does not parse stops the load.
    """
    wh = Warehouse(spark, root)
    with wh.change():
        _load_all(wh, sources, clean, fmt, strict_dates)
    return wh


def _load_all(wh: Warehouse, sources: Mapping[str, DataFrame | str], clean: bool, fmt: str | None, strict_dates: bool) -> None:
    wh.forget_increments()
    names = list(_STAGERS)
    staged = dict(zip(names, together(*[lambda n=n: stage(wh, n, sources[n], fmt) for n in names])))
    # All five dimensions load side by side, then all three facts: the review
    # fact reads the stored product and user dimensions.
    dims = together(
        *purchase_dimension_steps(wh, staged["staging_ecomm"]),
        *sales_dimension_steps(wh, staged["staging_sales"]),
    )
    together(
        lambda: load_fact_ecomm_sales(wh, staged["staging_ecomm"], dims[:3], strict_dates),
        lambda: load_fact_sales(wh, staged["staging_sales"], clean=clean, dims=dims[3:], strict_dates=strict_dates),
        lambda: load_fact_reviews(wh, staged["staging_reviews"]),
    )


def stored_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of each of the eleven stored tables."""
    return table_row_counts({name: wh.table(layer, name) for layer, name in STORED_TABLES})


# Replacing and appending


def replace_table(wh: Warehouse, layer: str, name: str, df: DataFrame) -> DataFrame:
    """Store ``df`` as the whole table, discarding earlier rows; later steps read it by name."""
    return wh.replace(layer, name, df)


def append_rows(
    wh: Warehouse, layer: str, name: str, df: DataFrame, columns: list[str], key: str
) -> DataFrame:
    """Append ``df`` to a keyed table, binding its columns to ``columns`` by position.

    The omitted ``key`` is generated: dense, in ``columns`` order, above the
    largest key already stored, so repeated appends never collide.
    """
    rows = copy_ids(df.toDF(*columns))
    start = max_key(wh.table(layer, name), key) + 1 if wh.exists(layer, name) else 1
    wh.append(layer, name, with_dense_key(rows, key, columns, start=start, tiebreak=COPY_ID))
    return wh.table(layer, name).select(key, *columns)


# Increments


def _new_members(existing: DataFrame, incoming: DataFrame, natural: list[str]) -> DataFrame:
    """Members of ``incoming`` not yet in ``existing``; NULL matches NULL."""
    condition = None
    for c in natural:
        clause = incoming[c].eqNullSafe(existing[c])
        condition = clause if condition is None else condition & clause
    return incoming.join(existing.select(*natural), condition, "left_anti")


def _other_batches(df: DataFrame, batch: str) -> DataFrame:
    return df.where(F.col(BATCH) != F.lit(batch))


def extend_dimension(wh: Warehouse, staging: DataFrame, spec: model.DimensionSpec, batch: str) -> DataFrame:
    """Add members of ``staging`` the dimension lacks, keyed above the stored maximum.

    Members that an interrupted run of the same batch stored keep their keys,
    which later extracts may use by now.
    """
    stored = wh.table(T, spec.name)
    fresh = _new_members(stored, star.dimension_members(staging, spec), spec.natural)
    keyed = with_dense_key(fresh, spec.key, spec.natural, start=max_key(stored, spec.key) + 1)
    wh.extend_batch(T, spec.name, keyed, batch)
    release_keyed(keyed)
    return dimension(wh, spec.name)


INCREMENT_DDL, INCREMENTS = model.INCREMENT_DDL, model.INCREMENTS


def apply_purchase_increment(wh: Warehouse, staging_next: DataFrame, batch: str) -> DataFrame:
    """Extend the purchase dimensions with an extract's new members, then append its fact rows.

    Returns the appended fact rows with natural values.  Applying the same
    ``batch`` twice adds nothing the second time.
    """
    step = "purchase_increment"
    if wh.applied(batch, step):
        return wh.spark.createDataFrame([], INCREMENT_DDL)
    with wh.change():
        users, products, payments = together(
            lambda: extend_dimension(wh, staging_next, model.DIM_USERS, batch),
            lambda: extend_dimension(wh, staging_next, model.DIM_PRODUCTS, batch),
            lambda: extend_dimension(wh, staging_next, model.DIM_PAYMENT_METHODS, batch),
        )
        earlier = _other_batches(wh.table(T, "fact_ecomm_sales"), batch)
        natural = (
            star.purchase_lines(copy_ids(staging_next))
            .drop("category")
            .join(star.lookup(users, "user_id", "user_key"), "user_id")
            .join(star.checked_broadcast(products.select("product_id", "category", "product_key")), "product_id")
            .join(star.lookup(payments, "payment_method", "payment_key"), "payment_method")
            .select(
                "user_key",
                "product_key",
                "payment_key",
                "user_id",
                "product_id",
                "category",
                "payment_method",
                "price",
                "discount",
                "final_price",
                parse_day_first("purchase_date").alias("purchase_date"),
                COPY_ID,
            )
        )
        order = [c for c in natural.columns if c != COPY_ID]
        keyed = with_dense_key(
            natural, "sales_id", order, start=max_key(earlier, "sales_id") + 1, tiebreak=COPY_ID
        )
        wh.put_batch(T, INCREMENTS, keyed.select(*model.columns(INCREMENT_DDL)), batch)
        wh.put_batch(T, "fact_ecomm_sales", keyed.select(*model.columns(model.FACT_ECOMM_SALES_DDL)), batch)
        release_keyed(keyed)
        wh.record_applied(batch, step)
    return wh.table(T, INCREMENTS).where(F.col(BATCH) == batch).select(*model.columns(INCREMENT_DDL))


# Jobs over a folder of staging tables.  Each stores into a new warehouse
# folder under the session's shared folder and returns what it stored.


def _new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_folder(spark, purpose))


def build_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh from ``source_dir``; the stored row count of each table."""
    wh = build_warehouse(spark, source_paths(source_dir), new_folder(spark, "warehouse"))
    return stored_row_counts(wh)


def stage_ecomm_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(_new_warehouse(spark, "stage"), "staging_ecomm", source_paths(source_dir)["staging_ecomm"])


def stage_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(_new_warehouse(spark, "stage"), "staging_reviews", source_paths(source_dir)["staging_reviews"])


def stage_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage(_new_warehouse(spark, "stage"), "staging_sales", source_paths(source_dir)["staging_sales"])


def _dimension_job(spark: SparkSession, source_dir: str, spec: model.DimensionSpec) -> DataFrame:
    staging = staging_io.load_table(spark, source_dir, spec.source)
    return store_dimension(_new_warehouse(spark, "dimension"), staging, spec)


def dim_users_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension_job(spark, source_dir, model.DIM_USERS)


def dim_products_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension_job(spark, source_dir, model.DIM_PRODUCTS)


def dim_payment_methods_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension_job(spark, source_dir, model.DIM_PAYMENT_METHODS)


def dim_sales_channel_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension_job(spark, source_dir, model.DIM_SALES_CHANNEL)


def dim_fulfillment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _dimension_job(spark, source_dir, model.DIM_FULFILLMENT)


def fact_ecomm_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = staging_io.load_table(spark, source_dir, "staging_ecomm")
    return load_fact_ecomm_sales(_new_warehouse(spark, "fact"), staging)


def fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact as loaded, before cleaning (kept, not stored)."""
    staging = staging_io.load_table(spark, source_dir, "staging_sales")
    wh = _new_warehouse(spark, "fact")
    fulfillment, channels = together(*sales_dimension_steps(wh, staging))
    return star.build_fact_sales(staging, fulfillment, channels)


def clean_fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored, cleaned sales fact (its NULL profile is stored beside it)."""
    staging = staging_io.load_table(spark, source_dir, "staging_sales")
    return load_fact_sales(_new_warehouse(spark, "fact"), staging, clean=True)


def fact_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _new_warehouse(spark, "fact")
    ecomm = staging_io.load_table(spark, source_dir, "staging_ecomm")
    together(
        lambda: store_dimension(wh, ecomm, model.DIM_USERS),
        lambda: store_dimension(wh, ecomm, model.DIM_PRODUCTS),
    )
    return load_fact_reviews(wh, staging_io.load_table(spark, source_dir, "staging_reviews"))


def preview(df: DataFrame, order_by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` (a top-n, planned as TakeOrderedAndProject)."""
    return df.orderBy(order_by).limit(n)


def preview_fact_ecomm_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview(fact_ecomm_sales_job(spark, source_dir), "sales_id")


def preview_fact_sales_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview(fact_sales_job(spark, source_dir), "sales_id")


def preview_fact_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview(fact_reviews_job(spark, source_dir), "review_id")


def load_purchase_increment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build purchases from the first extract, then apply the later one."""
    wh = _new_warehouse(spark, "increment")
    load_fact_ecomm_sales(wh, staging_io.load_table(spark, source_dir, "staging_ecomm"))
    nxt = staging_io.load_table(spark, source_dir, "staging_ecomm_next")
    return apply_purchase_increment(wh, nxt, "staging_ecomm_next")


# Cleaning and parsing as standalone jobs.


def parse_date_day_first(staging_ecomm: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct purchase_date text beside its day-first date."""
    texts = staging_ecomm.select("purchase_date").distinct()
    return texts.withColumn("parsed_date", parse_day_first("purchase_date", strict))


def parse_date_month_first(staging_sales: DataFrame, strict: bool = False) -> DataFrame:
    """Each distinct sales date text beside its month-first date."""
    texts = staging_sales.select("date").distinct()
    return texts.withColumn("parsed_date", parse_month_first("date", strict))


def parse_date_day_first_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_date_day_first(staging_io.load_table(spark, source_dir, "staging_ecomm"))


def parse_date_month_first_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_date_month_first(staging_io.load_table(spark, source_dir, "staging_sales"))


def fill_null_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = staging_io.load_table(spark, source_dir, "staging_sales").select("index_col", "amount")
    return fill_defaults(staging, {"amount": model.SALES_FILL_DEFAULTS["amount"]})


def fill_null_ship_country_job(spark: SparkSession, source_dir: str) -> DataFrame:
    staging = staging_io.load_table(spark, source_dir, "staging_sales").select("index_col", "ship_country")
    return fill_defaults(staging, {"ship_country": model.SALES_FILL_DEFAULTS["ship_country"]})


def replace_table_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the first purchase extract, then replace it with the later one."""
    wh = _new_warehouse(spark, "replace")
    replace_table(wh, R, "purchase_lines", staging_io.load_table(spark, source_dir, "staging_ecomm"))
    return replace_table(wh, R, "purchase_lines", staging_io.load_table(spark, source_dir, "staging_ecomm_next"))


def append_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append both purchase extracts to one keyed table; the second continues the keys."""
    wh = _new_warehouse(spark, "append")
    columns = model.columns(model.ECOMM_DDL)
    for name in ("staging_ecomm", "staging_ecomm_next"):
        result = append_rows(wh, R, "purchase_lines", staging_io.load_table(spark, source_dir, name), columns, "row_key")
    return result


def dense_row_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every purchase line with a dense key 1..n, repeatable under any partitioning."""
    staging = staging_io.load_table(spark, source_dir, "staging_ecomm")
    return with_dense_key(copy_ids(staging), "row_key", staging.columns, tiebreak=COPY_ID)


# Reference SQL (DuckDB, staging tables as views).

PARSE_DATE_DAY_FIRST_SQL = f"""
SELECT purchase_date, {sql.day_first('purchase_date')} AS parsed_date
FROM (SELECT DISTINCT purchase_date FROM staging_ecomm)
"""
PARSE_DATE_MONTH_FIRST_SQL = f"""
SELECT "date", {sql.month_first('"date"')} AS parsed_date
FROM (SELECT DISTINCT "date" FROM staging_sales)
"""
FILL_NULL_AMOUNT_SQL = "SELECT index_col, CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount FROM staging_sales"
FILL_NULL_SHIP_COUNTRY_SQL = "SELECT index_col, coalesce(ship_country, 'Unknown') AS ship_country FROM staging_sales"
STAGE_ECOMM_SQL = "SELECT * FROM staging_ecomm"
STAGE_REVIEWS_SQL = "SELECT * FROM staging_reviews"
STAGE_SALES_SQL = "SELECT * FROM staging_sales"

DIM_USERS_SQL = sql.DIM_USERS
DIM_PRODUCTS_SQL = sql.DIM_PRODUCTS
DIM_PAYMENT_METHODS_SQL = sql.DIM_PAYMENT_METHODS
DIM_SALES_CHANNEL_SQL = sql.DIM_SALES_CHANNEL
DIM_FULFILLMENT_SQL = sql.DIM_FULFILLMENT
FACT_ECOMM_SALES_SQL = sql.FACT_ECOMM_SALES
FACT_SALES_SQL = sql.fact_sales(clean=False)
CLEAN_FACT_SALES_SQL = sql.fact_sales(clean=True)
FACT_REVIEWS_SQL = sql.FACT_REVIEWS
PREVIEW_FACT_ECOMM_SALES_SQL = f"SELECT * FROM ({sql.FACT_ECOMM_SALES}) ORDER BY sales_id LIMIT 5"
PREVIEW_FACT_SALES_SQL = f"SELECT * FROM ({FACT_SALES_SQL}) ORDER BY sales_id LIMIT 5"
PREVIEW_FACT_REVIEWS_SQL = f"SELECT * FROM ({sql.FACT_REVIEWS}) ORDER BY review_id LIMIT 5"
DENSE_ROW_KEYS_SQL = sql.keyed("row_key", sql.ECOMM_COLUMNS, "SELECT * FROM staging_ecomm")
APPEND_ROWS_SQL = f"""
{sql.keyed("row_key", sql.ECOMM_COLUMNS, "SELECT * FROM staging_ecomm")}
UNION ALL
SELECT row_key + (SELECT count(*) FROM staging_ecomm), * EXCLUDE (row_key)
FROM ({sql.keyed("row_key", sql.ECOMM_COLUMNS, "SELECT * FROM staging_ecomm_next")})
"""
REPLACE_TABLE_SQL = "SELECT * FROM staging_ecomm_next"
BUILD_WAREHOUSE_SQL = f"""
SELECT 'staging_ecomm' AS table_name, (SELECT count(*) FROM staging_ecomm) AS total_rows
UNION ALL SELECT 'staging_reviews', (SELECT count(*) FROM staging_reviews)
UNION ALL SELECT 'staging_sales', (SELECT count(*) FROM staging_sales)
UNION ALL SELECT 'dim_users', (SELECT count(*) FROM ({sql.DIM_USERS}))
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM ({sql.DIM_PRODUCTS}))
UNION ALL SELECT 'dim_payment_methods', (SELECT count(*) FROM ({sql.DIM_PAYMENT_METHODS}))
UNION ALL SELECT 'dim_sales_channel', (SELECT count(*) FROM ({sql.DIM_SALES_CHANNEL}))
UNION ALL SELECT 'dim_fulfillment', (SELECT count(*) FROM ({sql.DIM_FULFILLMENT}))
UNION ALL SELECT 'fact_ecomm_sales', (SELECT count(*) FROM ({sql.FACT_ECOMM_SALES}))
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM ({FACT_SALES_SQL}))
UNION ALL SELECT 'fact_reviews', (SELECT count(*) FROM ({sql.FACT_REVIEWS}))
"""
LOAD_PURCHASE_INCREMENT_SQL = sql.PURCHASE_INCREMENT
