"""Keeping a stored warehouse up to date, and reporting from its stored tables.

``apply_sales_report`` replaces lines that a later sales report states again,
``add_late_reviews`` adds reviews whose product or user a purchase extract has
only now made known, and ``load_strictly`` refuses a full load with unreadable
dates before it touches any table.  Each step is recorded, so a second
application changes nothing, and each can be run again after it was stopped.

``stored_reports`` answers the analytical questions and dashboard measures from
the stored dimensions and facts, so every applied extract is in them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import model
from starmart.functions.cleaning import fill_defaults
from starmart.functions.dates import is_invalid_date_text
from starmart.functions.measures import exact_mean, ratio
from starmart.operators import star
from starmart.operators.keys import COPY_ID, copy_ids, max_key, release_keyed, with_dense_key
from starmart.operators.profile import null_profile, table_row_counts
from starmart.plans import sql
from starmart.plans.warehouse import (
    apply_purchase_increment,
    build_warehouse,
    dimension,
    extend_dimension,
    fact,
    load_fact_ecomm_sales,
    load_fact_reviews,
    load_fact_sales,
    source_paths,
    stage,
    together,
)
from starmart.session import new_folder
from starmart.sources import staging as staging_io
from starmart.sources.warehouse import BATCH, FULL_BATCH, Warehouse

T = model.TRANSFORMED
R = model.RAW

# Later sales reports

#: The sales fact with its natural values and the number its line has in the reports.
SALES_LINE_COLUMNS = (
    "index_col", "orderid", "date", "status", "fulfillment", "sales_channel", "style", "sku", "category", "size",
    "courier_status", "qty", "currency", "amount", "ship_city", "ship_state", "ship_postal_code", "ship_country", "b2b",
)


def _land_report(wh: Warehouse, report: DataFrame, batch: str) -> DataFrame:
    """Keep the report as delivered; one that was landed before keeps its place in the order."""
    number = 1
    if wh.exists(R, model.SALES_REPORTS):
        landed = wh.table(R, model.SALES_REPORTS).groupBy(BATCH).agg(F.max("report_no").alias("n")).collect()
        numbers = {r[BATCH]: r.n for r in landed}
        number = numbers.get(batch, max(numbers.values(), default=0) + 1)
    typed = staging_io.stage_sales(wh.spark, report).withColumn("report_no", F.lit(number))
    return wh.put_batch(R, model.SALES_REPORTS, typed, batch).where(F.col(BATCH) == batch)


def present_lines(lines: DataFrame) -> DataFrame:
    """One row per ``index_col``: the line as the report with the highest ``report_no`` states it.

    Copies of a line count once.  A line without a number cannot be told from
    others, so each such row stays.
    """
    columns = [c for c in lines.columns if c != "report_no"]
    unnumbered = F.when(F.col("index_col").isNull(), F.monotonically_increasing_id())
    return (
        lines.withColumn("_own", unnumbered)
        .groupBy("index_col", "_own")
        .agg(F.max_by(F.struct(*columns), "report_no").alias("line"))
        .select("line.*")
    )


def sales_lines(wh: Warehouse) -> DataFrame:
    """The rows of the stored sales fact with natural values, once a later report was applied."""
    rows = star.sales_rows(wh.table(R, model.SALES_LINES)).withColumnRenamed("fulfilment", "fulfillment")
    return rows.select(*SALES_LINE_COLUMNS)


#: Sales lines per part of the corrected tables when they are first split, and the fewest parts.
LINES_PER_PART = 1_000_000
LEAST_PARTS = 16
#: Fewest tasks that bring the lines of one part together in a large table, since a whole part of wide lines would spill.
SLICES = 2
#: Tasks up to which a shuffle writes wide lines without holding them in memory, and lines that are worth a task.
UNSORTED_TASKS = 200
LINES_PER_TASK = 10_000
PART = "part"


def _with_part(lines: DataFrame, count: int) -> DataFrame:
    """``lines`` with the part that their number belongs to; the name tells how many parts there are."""
    return lines.withColumn(PART, F.concat(F.pmod(F.xxhash64("index_col"), F.lit(count)).cast("string"), F.lit(f"-of-{count}")))


def _sliced(lines: DataFrame, count: int, slices: int = SLICES) -> DataFrame:
    """``lines`` with what is known of one line in one ``_task``, and each part in ``slices`` tasks of equal size.

    The number of tasks grows with the lines, so a task sorts no more of them on larger tables.
    """
    part = F.pmod(F.xxhash64("index_col"), F.lit(count))
    within = F.pmod(F.xxhash64(F.lit("slice"), "index_col", "_own"), F.lit(slices))
    return lines.withColumn("_task", (part * slices + within).cast("int")).repartitionById(count * slices, "_task")


def _keyed_lines(wh: Warehouse, lines: DataFrame, last_key: int) -> DataFrame:
    """Give lines that enter the sales fact a key above ``last_key`` if they have none."""
    enters = F.col("fulfilment").isNotNull() & F.col("sales_channel").isNotNull()
    fresh = enters & F.col("sales_id").isNull()
    # Copies were counted once, but lines without a number may repeat.
    keyed = with_dense_key(copy_ids(lines.where(fresh).drop("sales_id")), "sales_id", ["index_col"], start=last_key + 1, tiebreak=COPY_ID)
    return lines.where(~fresh).unionByName(keyed)


def _store_lines(wh: Warehouse, lines: DataFrame, dims: list[DataFrame], replaced: list[str] | None, gathered: bool = False) -> None:
    """Store keyed lines, and the fact rows they make, in the same parts."""
    wh.put_parts(R, model.SALES_LINES, lines, PART, replaced, gathered)
    stored = wh.table(R, model.SALES_LINES, parts=replaced)
    count = int(next(iter(wh.parts(R, model.SALES_LINES))).rsplit("-", 1)[-1])
    rows = star.build_fact_sales(_with_part(stored, count), *dims, with_keys=False, carried=["sales_id", PART])
    rows = fill_defaults(rows, model.SALES_FILL_DEFAULTS).select(*model.columns(model.FACT_SALES_DDL), F.lit(FULL_BATCH).alias(BATCH), PART)
    # The lines were just written part by part, and their dimensions are small.
    wh.put_parts(T, "fact_sales", rows, PART, replaced, gathered=True)


def _split_lines(wh: Warehouse, dims: list[DataFrame], landed: DataFrame) -> None:
    """Bring the first report, as ``landed`` corrects it, and its fact into parts, with copies of a line counted once and keys kept.

    Lines, corrections and keys meet in one shuffle by part.
    """
    columns = model.columns(model.SALES_DDL)
    first = wh.table(R, "staging_sales")
    size = first.count()
    count = max(LEAST_PARTS, -(-size // LINES_PER_PART))
    slices = max(1, min(max(SLICES, UNSORTED_TASKS // count), -(-size // (count * LINES_PER_TASK))))
    reports = first.select(*columns, F.lit(0).alias("report_no")).unionByName(landed.select(*columns, "report_no"))
    known = wh.table(T, model.SALES_LINE_KEYS).where("index_col is not null").select("index_col", "sales_id")
    last_key = max_key(wh.table(T, "fact_sales"), "sales_id")
    # Lines that only the later report brings into the fact get the next keys, and then lines without a number.
    entering = present_lines(landed.select("index_col", "fulfilment", "sales_channel", "report_no")).where(
        "index_col is not null and fulfilment is not null and sales_channel is not null"
    )
    new = with_dense_key(entering.select("index_col").join(known, "index_col", "left_anti"), "sales_id", ["index_col"], start=last_key + 1)
    no_key = F.lit(None).cast("long")
    unnumbered = _keyed_lines(wh, reports.where("index_col is null").withColumn("sales_id", no_key), max(last_key, max_key(new, "sales_id")))
    own = F.monotonically_increasing_id()
    stated = reports.where("index_col is not null").select("*", no_key.alias("sales_id"), no_key.alias("_own"))
    # A key travels without the columns of a line.
    line = F.struct(*[c for c in columns if c != "index_col"]).alias("line")
    whole = stated.unionByName(unnumbered.withColumn("_own", own)).select("index_col", "_own", "sales_id", "report_no", line)
    met = whole.unionByName(known.unionByName(new), allowMissingColumns=True)
    lines = (
        _sliced(met, count, slices).groupBy("_task", "index_col", "_own")
        .agg(F.max_by("line", "report_no").alias("line"), F.min("sales_id").alias("sales_id"))
    )
    _store_lines(wh, _with_part(lines.select("sales_id", "index_col", "line.*"), count), dims, None, gathered=True)
    release_keyed(new)


def _correct_lines(wh: Warehouse, dims: list[DataFrame], landed: DataFrame) -> None:
    """Write the parts again in which a landed report changes a line."""
    count = int(next(iter(wh.parts(R, model.SALES_LINES)), f"-{LEAST_PARTS}").rsplit("-", 1)[-1])
    columns = model.columns(model.SALES_DDL)
    stated = _with_part(present_lines(landed.drop(BATCH)).select(*columns), count)
    held = wh.table(R, model.SALES_LINES).select(F.col("index_col").alias("_line"), "sales_id", F.struct(*columns).alias("_before"))
    same = F.coalesce(F.col("_before").eqNullSafe(F.struct(*columns)), F.lit(False))
    changed = stated.join(held, F.col("index_col") == F.col("_line"), "left").where(~same).select("sales_id", *columns, PART)
    touched = [r[PART] for r in changed.select(PART).distinct().collect()]
    if touched:
        kept = _with_part(wh.table(R, model.SALES_LINES, parts=touched), count).join(changed.select("index_col"), "index_col", "left_anti")
        last_key = max_key(wh.table(R, model.SALES_LINES), "sales_id")
        _store_lines(wh, kept.unionByName(_keyed_lines(wh, changed, last_key)), dims, touched)


def apply_sales_report(wh: Warehouse, report: DataFrame, batch: str) -> DataFrame:
    """Bring the stored sales fact to the state a later report gives; return it with natural values.

    A line reported again replaces its earlier state whole, its NULLs included, and keeps its ``sales_id``.  Only
    parts of the tables in which a line changed are written again.  Reports stay as delivered.
    """
    step = "sales_report"
    if wh.applied(batch, step):
        return sales_lines(wh)
    with wh.change():
        landed = _land_report(wh, report, batch)
        dims = together(
            lambda: extend_dimension(wh, landed, model.DIM_FULFILLMENT, batch),
            lambda: extend_dimension(wh, landed, model.DIM_SALES_CHANNEL, batch),
        )
        if wh.exists(R, model.SALES_LINES):
            _correct_lines(wh, dims, landed)
        else:
            _split_lines(wh, dims, landed)
        profiled = star.sales_rows(wh.table(R, model.SALES_LINES), clean=False)
        wh.replace(T, "fact_sales_null_profile", null_profile(profiled, model.SALES_PROFILE_COLUMNS, total=True))
        wh.record_applied(batch, step)
    return sales_lines(wh)


def load_sales_corrections_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the sales fact from the first report, then apply the later one."""
    wh = Warehouse(spark, new_folder(spark, "sales-corrections"))
    load_fact_sales(wh, stage(wh, "staging_sales", source_paths(source_dir)["staging_sales"]))
    return apply_sales_report(wh, staging_io.load_table(spark, source_dir, "staging_sales_next"), "staging_sales_next")


def report_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """(index_col, change, changed_columns, amount_change): what a later sales report adds or states differently.

    Lines are known by ``index_col``, and copies count once.  Values are compared exactly, NULL equals NULL, and a
    missing amount counts as 0.00.  Lines that the later report leaves out are not changed by it, and lines without a number
    cannot be compared; neither have a row.
    """
    stated = later.where(F.col("index_col").isNotNull()).dropDuplicates(["index_col"])
    columns = [c for c in later.columns if c != "index_col"]
    # Only lines that are reported again are brought together, copies of them included.
    again = earlier.join(star.checked_broadcast(stated.select("index_col")), "index_col", "left_semi").dropDuplicates(["index_col"])
    before = again.select("index_col", F.struct(*columns).alias("before"))
    differing = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in columns]), lambda c: c.isNotNull()
    )
    amount = lambda value: F.coalesce(value, F.lit(0).cast("decimal(38,2)"))
    return (
        stated.join(before, "index_col", "left")
        .select(
            "index_col", F.when(F.col("before").isNull(), "new").otherwise("changed").alias("change"),
            F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(differing).alias("changed_columns"),
            (amount(F.col("amount")) - amount(F.col("before.amount"))).cast("decimal(38,2)").alias("amount_change"),
        )
        .where((F.col("change") == "new") | (F.size("changed_columns") > 0))
    )


def sales_report_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return report_changes(*(staging_io.load_table(spark, source_dir, n) for n in ("staging_sales", "staging_sales_next")))


# Reviews that a purchase extract matches late

LATE_REVIEW_COLUMNS = model.columns(model.LATE_REVIEWS_DDL)[1:]


def add_late_reviews(wh: Warehouse, batch: str) -> DataFrame:
    """Append the review fact rows that purchase extract ``batch`` made possible; return them with natural values.

    A review enters once per product member of its product id if its user is
    known.  Only matches with a member or user that the extract brought are new,
    so earlier rows are neither read nor written.  A second application adds
    nothing and returns no rows.
    """
    step = "late_reviews"
    if wh.applied(batch, step):
        return wh.spark.createDataFrame([], model.LATE_REVIEWS_DDL)
    users, products = wh.table(T, "dim_users"), wh.table(T, "dim_products")
    known = F.col(BATCH).isin(FULL_BATCH, *wh.extracts(step))
    new = F.col(BATCH) == batch
    reviews = copy_ids(wh.table(R, "staging_reviews"))

    def of_products(rows: DataFrame, members: DataFrame) -> DataFrame:
        return rows.join(star.checked_broadcast(members.drop(BATCH)), F.col("productid") == F.col("product_id"))

    def by_users(rows: DataFrame, buyers: DataFrame) -> DataFrame:
        return rows.join(star.checked_broadcast(buyers.drop(BATCH)), F.col("userid") == F.col("user_id"))

    # New members are few: met first, they leave few reviews to bring together with all others.
    found = by_users(of_products(reviews, products.where(new)), users.where(known | new)).unionByName(
        of_products(by_users(reviews, users.where(new)), products.where(known))
    )
    earlier = wh.table(T, "fact_reviews").where(F.col(BATCH) != batch)
    keyed = with_dense_key(
        found.select("product_key", "user_key", *LATE_REVIEW_COLUMNS, COPY_ID),
        "review_id", LATE_REVIEW_COLUMNS, start=max_key(earlier, "review_id") + 1, tiebreak=COPY_ID,
    )
    with wh.change():
        wh.put_batch(T, "fact_reviews", keyed.select(*model.columns(model.FACT_REVIEWS_DDL)), batch)
        wh.record_applied(batch, step)
    release_keyed(keyed)
    added = wh.table(T, "fact_reviews").where(new).drop(BATCH)
    return (
        added.join(star.checked_broadcast(dimension(wh, "dim_products")), "product_key")
        .join(star.checked_broadcast(dimension(wh, "dim_users")), "user_key")
        .select("review_id", *LATE_REVIEW_COLUMNS)
    )


def load_late_matched_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build purchases and reviews, apply the later purchase extract, then add the reviews it matches."""
    wh = Warehouse(spark, new_folder(spark, "late-reviews"))
    load_fact_ecomm_sales(wh, staging_io.load_table(spark, source_dir, "staging_ecomm"))
    load_fact_reviews(wh, stage(wh, "staging_reviews", source_paths(source_dir)["staging_reviews"]))
    batch = "staging_ecomm_next"
    apply_purchase_increment(wh, staging_io.load_table(spark, source_dir, batch), batch)
    return add_late_reviews(wh, batch)


# Full load that refuses unreadable dates


def unreadable_dates(staging_ecomm: DataFrame, staging_sales: DataFrame) -> DataFrame:
    """(fact, entering_rows, unreadable_dates): staging rows that enter each dated fact, and how many dates do not parse."""

    def checked(name: str, rows: DataFrame, date: str, pattern: str) -> DataFrame:
        return rows.agg(
            F.lit(name).alias("fact"),
            F.count(F.lit(1)).alias("entering_rows"),
            F.count(F.when(is_invalid_date_text(date, pattern), 1)).alias("unreadable_dates"),
        )

    sales = staging_sales.where(F.col("fulfilment").isNotNull() & F.col("sales_channel").isNotNull())
    return checked("fact_ecomm_sales", star.purchase_lines(staging_ecomm), "purchase_date", model.DAY_FIRST).unionAll(
        checked("fact_sales", sales, "date", model.MONTH_FIRST)
    )


def load_strictly(spark: SparkSession, sources: Mapping[str, DataFrame | str], root: str, fmt: str | None = None) -> DataFrame:
    """Full load into ``root`` only if every date that would enter a fact can be read.

    Returns the counts of ``unreadable_dates`` with ``loaded``.  Dates are
    checked first, and the tables become current together, so a load that is refused
    or fails at any later step leaves all stored tables as they were.
    """
    found = unreadable_dates(
        staging_io.stage_ecomm(spark, sources["staging_ecomm"], fmt), staging_io.stage_sales(spark, sources["staging_sales"], fmt)
    ).collect()
    loaded = all(r.unreadable_dates == 0 for r in found)
    if loaded:
        build_warehouse(spark, sources, root, fmt=fmt, strict_dates=True)
    return spark.createDataFrame(
        [(*r, loaded) for r in found], "fact string, entering_rows bigint, unreadable_dates bigint, loaded boolean"
    )


def strict_date_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return load_strictly(spark, source_paths(source_dir), new_folder(spark, "strict-load"))


# Reports over the stored star


def _report(name: str, df: DataFrame, subject: str, value: str) -> DataFrame:
    return df.select(F.lit(name).alias("report"), F.col(subject).alias("subject"), F.col(value).cast("double").alias("value"))


def sales_by_payment_method(wh: Warehouse) -> DataFrame:
    """Sum of final_price per payment method over the stored purchase fact."""
    spent = fact(wh, "fact_ecomm_sales").groupBy("payment_key").agg(F.sum("final_price").alias("total_sales"))
    return spent.join(dimension(wh, "dim_payment_methods"), "payment_key").select("payment_method", "total_sales")


def average_score_by_product(wh: Warehouse) -> DataFrame:
    """Mean score per product id over the stored review fact; products without scores are absent."""
    scores = (
        fact(wh, "fact_reviews").where(F.col("score").isNotNull())
        .groupBy("product_key").agg(F.sum("score").alias("_sum"), F.count(F.lit(1)).alias("_scores"))
    )
    per_product = scores.join(dimension(wh, "dim_products"), "product_key").groupBy("product_id")
    return per_product.agg(ratio(F.sum("_sum"), F.sum("_scores")).alias("average_score"))


def dashboard_measures(wh: Warehouse) -> DataFrame:
    """(measure, value): the six dashboard figures over the stored tables."""
    revenue, orders = F.sum("amount"), F.count("orderid")
    parts = [
        fact(wh, "fact_sales").agg(
            revenue.cast("double").alias("total_revenue"),
            orders.cast("double").alias("total_orders"),
            ratio(revenue, orders).alias("average_order_value"),
        ),
        dimension(wh, "dim_users").agg(F.count("user_id").cast("double").alias("total_customers")),
        fact(wh, "fact_ecomm_sales").agg(F.count(F.lit(1)).cast("double").alias("total_products_sold")),
        fact(wh, "fact_reviews").agg(exact_mean("score").alias("average_product_rating")),
    ]
    rows = [df.unpivot([], df.columns, "measure", "value") for df in parts]
    return rows[0].unionAll(rows[1]).unionAll(rows[2]).unionAll(rows[3])


def stored_reports(wh: Warehouse) -> DataFrame:
    """(report, subject, value) of the three analytical questions and the dashboard, from stored tables of one version."""
    wh = wh.at()
    by_category = fact(wh, "fact_sales").groupBy("category").agg(F.sum("amount").alias("total_sales"))
    measures = dashboard_measures(wh).select(F.col("measure").alias("report"), F.lit("all").alias("subject"), "value")
    return (
        _report("sales_by_category", by_category, "category", "total_sales")
        .unionAll(_report("sales_by_payment_method", sales_by_payment_method(wh), "payment_method", "total_sales"))
        .unionAll(_report("average_score_by_product", average_score_by_product(wh), "product_id", "average_score"))
        .unionAll(measures)
    )


def apply_later_extracts(wh: Warehouse, purchases: DataFrame, sales: DataFrame, batch: str) -> None:
    """Apply a later purchase extract and sales report, with the reviews that the purchases match, as one change.

    Readers see every table before it or every table after it, and ``Warehouse.restore`` undoes it.
    """
    with wh.change():
        apply_purchase_increment(wh, purchases, batch)
        add_late_reviews(wh, batch)
        apply_sales_report(wh, sales, batch)


def refreshed(spark: SparkSession, source_dir: str, after_each: Callable[[Warehouse], object] = lambda wh: None) -> Warehouse:
    """A full load, and then every later extract; ``after_each`` runs after both."""
    wh = build_warehouse(spark, source_paths(source_dir), new_folder(spark, "refresh"))
    purchases, sales = (staging_io.load_table(spark, source_dir, n) for n in ("staging_ecomm_next", "staging_sales_next"))
    after_each(wh)
    apply_later_extracts(wh, purchases, sales, "next")
    after_each(wh)
    return wh


def star_row_counts(wh: Warehouse) -> DataFrame:
    """(version, table_name, total_rows) of the dimensions and facts in every version of the warehouse."""
    counts = []
    for version in range(1, wh.version + 1):
        then = wh.at(version)
        tables = {name: then.table(T, name) for name in (*model.DIMENSION_DDL, *model.FACTS)}
        counts.append(table_row_counts(tables).select(F.lit(version).alias("version"), "table_name", "total_rows"))
    return reduce(DataFrame.unionAll, counts)


def versioned_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts of the star as first loaded, and with all later extracts applied as one change."""
    return star_row_counts(refreshed(spark, source_dir))


def refresh_and_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load, every later extract, then all reports from the stored tables, which also get their SQL names."""
    wh = refreshed(spark, source_dir)
    wh.publish()
    return stored_reports(wh)


# Reference SQL (DuckDB, staging tables as views).

LOAD_SALES_CORRECTIONS_SQL = f"""
SELECT index_col, orderid, {sql.month_first('"date"')} AS "date", status, fulfilment AS fulfillment, sales_channel,
       style, sku, category, size, courier_status, qty, currency,
       CAST(coalesce(amount, 0) AS DECIMAL(38,2)) AS amount, ship_city, ship_state, ship_postal_code,
       coalesce(ship_country, 'Unknown') AS ship_country, b2b
FROM (
    SELECT DISTINCT * FROM staging_sales_next
    UNION ALL
    SELECT DISTINCT * FROM staging_sales s WHERE NOT EXISTS (SELECT 1 FROM staging_sales_next n WHERE n.index_col = s.index_col)
)
WHERE fulfilment IS NOT NULL AND sales_channel IS NOT NULL
"""

_BOTH = "(SELECT * FROM staging_ecomm UNION ALL SELECT * FROM staging_ecomm_next)"


def _review_rows(purchases: str) -> str:
    """Review fact rows with natural values, for dimensions made from ``purchases``."""
    return f"""
    SELECT m.product_id, m.category, r.userid AS user_id, r.profilename, r.helpfulnessnumerator,
           r.helpfulnessdenominator, r.score, r."time", r.summary, r."text"
    FROM staging_reviews r
    JOIN (SELECT DISTINCT product_id, category FROM {purchases} WHERE product_id IS NOT NULL) m ON r.productid = m.product_id
    WHERE r.userid IN (SELECT user_id FROM {purchases} WHERE user_id IS NOT NULL)
    """


LOAD_LATE_MATCHED_REVIEWS_SQL = f"""
SELECT review_id + (SELECT count(*) FROM ({_review_rows("staging_ecomm")})) AS review_id, * EXCLUDE (review_id)
FROM ({sql.keyed("review_id", LATE_REVIEW_COLUMNS, f"{_review_rows(_BOTH)} EXCEPT ALL {_review_rows('staging_ecomm')}")})
"""

STRICT_DATE_LOAD_SQL = f"""
SELECT fact, entering_rows, unreadable_dates, sum(unreadable_dates) OVER () = 0 AS loaded
FROM (
    SELECT 'fact_ecomm_sales' AS fact, count(*) AS entering_rows,
           count(*) FILTER (purchase_date IS NOT NULL AND {sql.day_first('purchase_date')} IS NULL) AS unreadable_dates
    FROM staging_ecomm WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND payment_method IS NOT NULL
    UNION ALL
    SELECT 'fact_sales', count(*), count(*) FILTER ("date" IS NOT NULL AND {sql.month_first('"date"')} IS NULL)
    FROM staging_sales WHERE fulfilment IS NOT NULL AND sales_channel IS NOT NULL
)
"""

REFRESH_AND_REPORT_SQL = f"""
WITH sales AS ({LOAD_SALES_CORRECTIONS_SQL}),
bought AS (
    SELECT payment_method, final_price FROM ({sql.PURCHASE_ROWS})
    UNION ALL
    SELECT n.payment_method, n.final_price
    FROM staging_ecomm_next n
    JOIN (SELECT DISTINCT product_id, category FROM {_BOTH}) m ON n.product_id = m.product_id
    WHERE n.user_id IS NOT NULL AND n.payment_method IS NOT NULL
),
reviewed AS ({_review_rows(_BOTH)})
SELECT 'sales_by_category' AS report, category AS subject, CAST(sum(amount) AS DOUBLE) AS value FROM sales GROUP BY category
UNION ALL SELECT 'sales_by_payment_method', payment_method, sum(final_price) FROM bought GROUP BY payment_method
UNION ALL SELECT 'average_score_by_product', product_id, sum(score)::DOUBLE / count(score)
          FROM reviewed WHERE score IS NOT NULL GROUP BY product_id
UNION ALL SELECT 'total_revenue', 'all', sum(amount) FROM sales
UNION ALL SELECT 'total_orders', 'all', count(orderid) FROM sales
UNION ALL SELECT 'average_order_value', 'all', CASE WHEN count(orderid) > 0 THEN sum(amount)::DOUBLE / count(orderid) END FROM sales
UNION ALL SELECT 'total_customers', 'all', count(DISTINCT user_id) FROM {_BOTH}
UNION ALL SELECT 'total_products_sold', 'all', count(*) FROM bought
UNION ALL SELECT 'average_product_rating', 'all', CASE WHEN count(score) > 0 THEN sum(score)::DOUBLE / count(score) END FROM reviewed
"""

VERSIONED_REFRESH_SQL = f"""
WITH later AS (SELECT * FROM {_BOTH}),
both_sales AS (SELECT sales_channel, fulfilment FROM staging_sales UNION ALL SELECT sales_channel, fulfilment FROM staging_sales_next)
SELECT CAST(1 AS INTEGER) AS version, table_name, total_rows FROM (
    SELECT 'dim_users' AS table_name, (SELECT count(*) FROM ({sql.DIM_USERS})) AS total_rows
    UNION ALL SELECT 'dim_products', (SELECT count(*) FROM ({sql.DIM_PRODUCTS}))
    UNION ALL SELECT 'dim_payment_methods', (SELECT count(*) FROM ({sql.DIM_PAYMENT_METHODS}))
    UNION ALL SELECT 'dim_sales_channel', (SELECT count(*) FROM ({sql.DIM_SALES_CHANNEL}))
    UNION ALL SELECT 'dim_fulfillment', (SELECT count(*) FROM ({sql.DIM_FULFILLMENT}))
    UNION ALL SELECT 'fact_ecomm_sales', (SELECT count(*) FROM ({sql.FACT_ECOMM_SALES}))
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM ({sql.fact_sales(clean=True)}))
    UNION ALL SELECT 'fact_reviews', (SELECT count(*) FROM ({sql.FACT_REVIEWS}))
)
UNION ALL
SELECT 2, table_name, total_rows FROM (
    SELECT 'dim_users' AS table_name, (SELECT count(*) FROM (SELECT DISTINCT user_id FROM later)) AS total_rows
    UNION ALL SELECT 'dim_products', (SELECT count(*) FROM (SELECT DISTINCT product_id, category FROM later))
    UNION ALL SELECT 'dim_payment_methods', (SELECT count(*) FROM (SELECT DISTINCT payment_method FROM later))
    UNION ALL SELECT 'dim_sales_channel', (SELECT count(*) FROM (SELECT DISTINCT sales_channel FROM both_sales))
    UNION ALL SELECT 'dim_fulfillment', (SELECT count(*) FROM (SELECT DISTINCT fulfilment FROM both_sales))
    UNION ALL SELECT 'fact_ecomm_sales', (SELECT count(*) FROM ({sql.FACT_ECOMM_SALES})) + (SELECT count(*) FROM ({sql.PURCHASE_INCREMENT}))
    UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM ({LOAD_SALES_CORRECTIONS_SQL}))
    UNION ALL SELECT 'fact_reviews', (SELECT count(*) FROM ({_review_rows(_BOTH)}))
)
"""

_COMPARED = [c for c in model.columns(model.SALES_DDL) if c != "index_col"]
SALES_REPORT_CHANGES_SQL = f"""
WITH earlier AS (SELECT DISTINCT * FROM staging_sales), later AS (SELECT DISTINCT * FROM staging_sales_next),
compared AS (
    SELECT n.index_col, e.index_col IS NULL AS is_new,
           list_filter([{", ".join(f"""CASE WHEN n."{c}" IS DISTINCT FROM e."{c}" THEN '{c}' END""" for c in _COMPARED)}], lambda c: c IS NOT NULL) AS differing,
           CAST(coalesce(n.amount, 0) - coalesce(e.amount, 0) AS DECIMAL(38,2)) AS amount_change
    FROM later n LEFT JOIN earlier e ON n.index_col = e.index_col
)
SELECT index_col, CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change,
       CASE WHEN is_new THEN [] ELSE differing END AS changed_columns, amount_change
FROM compared WHERE is_new OR len(differing) > 0
"""
