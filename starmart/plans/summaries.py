"""Reports kept current from partial sums, so that an extract costs what it brings and not what is stored.

A fact is stored in folders whose rows never change: one per load batch, or per part of a corrected table.  Each folder
is summed once, for all reports together, and its sums are stored under its name.  A load or correction
replaces folders, so the sums of new folders are added and those of folders that went are
left out; what a corrected line said before is thereby taken back without reading it.  Reports add up the sums.
"""

from __future__ import annotations

from hashlib import md5

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart import model
from starmart.functions.measures import ratio
from starmart.operators.star import checked_broadcast
from starmart.plans.refresh import refreshed
from starmart.plans.warehouse import dimension, together
from starmart.sources.warehouse import Warehouse

T = model.TRANSFORMED
FOLDER = "folder"
#: For each fact: the value summed, what is counted, and the column by which each report groups ("" for the total).
SUMMED = {
    "fact_sales": ("amount", "orderid", {"sales_by_category": "category", "sales_by_region": "ship_city", "sales_trend": "date", "total": ""}),
    "fact_ecomm_sales": ("final_price", "sales_id", {"sales_by_payment_method": "payment_key", "total": ""}),
    "fact_reviews": ("score", "score", {"average_score_by_product": "product_key", "total": ""}),
}


def _name(folder: str) -> str:
    return md5(folder.encode()).hexdigest()


def _summed(rows: DataFrame, fact: str) -> DataFrame:
    """Partial sums of each folder that ``rows`` were read from."""
    value, counted, reports = SUMMED[fact]
    subject = lambda c: F.col(c).cast("string") if c else F.lit("all")
    cells = F.array(*[F.struct(F.lit(r).alias("report"), subject(c).alias("subject")) for r, c in reports.items()])
    inside = F.regexp_extract(F.url_decode("_metadata.file_path"), rf"/({T}/{fact}/.+)/[^/]+$", 1)
    return (
        rows.select(F.md5(inside).alias(FOLDER), value, F.col(counted).isNotNull().alias("_counted"), F.explode(cells).alias("cell"))
        .groupBy(FOLDER, "cell.report", "cell.subject")
        .agg(F.sum(value).cast("decimal(38,2)").alias("total"), F.count_if("_counted").alias("counted"))
    )


def update_summaries(wh: Warehouse) -> dict[str, int]:
    """Bring the stored sums up to the warehouse's current facts; return how many folders of each fact were read."""

    def update(fact: str) -> int:
        parts = wh.parts(T, fact)
        current = {_name(f): part for part, folders in parts.items() for f in folders}
        known = set(wh.parts(T, model.SUMMARY + fact))
        new = current.keys() - known
        if new or known - current.keys() or not wh.exists(T, model.SUMMARY + fact):
            # A part is read whole; where it only grew, its earlier folders are summed again.
            rows = wh.table(T, fact, parts={current[n] for n in new})
            again = {_name(f) for n in new for f in parts[current[n]]}
            summed = _summed(rows, fact) if new else wh.spark.createDataFrame([], f"{FOLDER} string, {model.SUMMARY_DDL}")
            wh.put_parts(T, model.SUMMARY + fact, summed, FOLDER, known - current.keys() | again)
        return len(new)

    with wh.change():
        return dict(zip(SUMMED, together(*[lambda f=f: update(f) for f in SUMMED])))


def summary(wh: Warehouse, fact: str, report: str) -> DataFrame:
    """(subject, total, counted) of one report, added up over all folders of the fact."""
    sums = wh.table(T, model.SUMMARY + fact).where(F.col("report") == report)
    return sums.groupBy("subject").agg(F.sum("total").alias("total"), F.sum("counted").alias("counted"))


def current_reports(wh: Warehouse) -> DataFrame:
    """(report, subject, value) of the analytical questions and dashboard measures, from stored sums and dimensions."""
    wh = wh.at()

    def rows(df: DataFrame, report: str, subject: Column | str, value: Column) -> DataFrame:
        return df.select(F.lit(report).alias("report"), (F.col(subject) if isinstance(subject, str) else subject).alias("subject"), value.cast("double").alias("value"))

    paid = summary(wh, "fact_ecomm_sales", "sales_by_payment_method").join(
        checked_broadcast(dimension(wh, "dim_payment_methods")), F.col("subject") == F.col("payment_key").cast("string")
    )
    scored = summary(wh, "fact_reviews", "average_score_by_product").where("counted > 0").join(
        checked_broadcast(dimension(wh, "dim_products")), F.col("subject") == F.col("product_key").cast("string")
    ).groupBy("product_id").agg(F.sum("total").alias("total"), F.sum("counted").alias("counted"))
    # One row each, also when a fact has none.
    sales, purchases, reviews = (
        summary(wh, fact, "total").agg(F.sum("total").alias("total"), F.coalesce(F.sum("counted"), F.lit(0)).alias("counted")) for fact in SUMMED
    )
    everything, total, counted = F.lit("all"), F.col("total"), F.col("counted")
    parts = [
        rows(summary(wh, "fact_sales", "sales_by_category"), "sales_by_category", "subject", total),
        rows(paid, "sales_by_payment_method", "payment_method", total),
        rows(scored, "average_score_by_product", "product_id", ratio(total, counted)),
        rows(sales, "total_revenue", everything, total),
        rows(sales, "total_orders", everything, counted),
        rows(sales, "average_order_value", everything, ratio(total, counted)),
        rows(dimension(wh, "dim_users").agg(F.count("user_id").alias("counted")), "total_customers", everything, counted),
        rows(purchases, "total_products_sold", everything, counted),
        rows(reviews, "average_product_rating", everything, ratio(total, counted)),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found


def reports_kept_current_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum a full load once, then every later extract alone, and report from the sums."""
    return current_reports(refreshed(spark, source_dir, update_summaries))
