"""Structured Streaming jobs over the staging extracts.

Extract files are read as a file stream in arrival order, in micro-batches
of any size (``max_files_per_trigger``).  Running totals are streaming
aggregations whose state lives in the checkpoint; each micro-batch's
updated rows are written by ``foreachBatch`` into a Parquet change table
partitioned by batch id.  Rewriting a batch's partition is idempotent, so a
restart from the checkpoint that replays a batch leaves the same table, and
the current result is the latest row per key across batches.

Every job function takes the folder to read, an output folder and a
checkpoint folder (both on storage all executors share), runs the stream
until the available input is consumed, and returns the final result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart import model
from starmart.functions.dates import parse_day_first, unix_seconds_to_utc_date
from starmart.operators.star import sales_rows
from starmart.plans import sql
from starmart.plans.warehouse import INCREMENT_DDL, INCREMENTS, apply_purchase_increment, load_fact_ecomm_sales
from starmart.session import new_folder
from starmart.sources.staging import load_table
from starmart.sources.warehouse import BATCH, Warehouse

_DDL = {
    "staging_ecomm": model.ECOMM_DDL,
    "staging_ecomm_next": model.ECOMM_DDL,
    "staging_reviews": model.REVIEWS_DDL,
    "staging_sales": model.SALES_DDL,
}
_BATCH_ID = "batch_id"


def _status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hadoop_path) if fs.exists(hadoop_path) else None


def _exists(spark: SparkSession, path: str) -> bool:
    return _status(spark, path) is not None


def read_stream(
    spark: SparkSession, source_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream ``<source_dir>/<name>.parquet``: one file, or a folder that extract files arrive in.

    Raises if it is neither, since a stream over a missing table would end without rows and without an error.
    """
    reader = spark.readStream.schema(model.schema(_DDL[name]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    table = f"{source_dir.rstrip('/')}/{name}.parquet"
    status = _status(spark, table)
    if status is None:
        raise FileNotFoundError(f"no table to stream at {table}")
    if status.isFile():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(table)


def _run(stream: DataFrame, mode: str, checkpoint_dir: str, sink: Callable[[DataFrame, int], None]) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _change_log(out_dir: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch sink that stores each batch's updated rows as partition ``batch_id``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(_BATCH_ID, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_BATCH_ID)
            .parquet(out_dir)
        )

    return write


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet rows at ``path``, or no rows when the stream never wrote there."""
    if _exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def latest_per_key(spark: SparkSession, out_dir: str, keys: list[str], values: list[str], schema: T.StructType) -> DataFrame:
    """The newest row per key of a change log (NULL keys group together)."""
    logged = T.StructType(list(schema.fields) + [T.StructField(_BATCH_ID, T.LongType())])
    changes = _read_or_empty(spark, out_dir, logged)
    newest = Window.partitionBy(*keys).orderBy(F.col(_BATCH_ID).desc())
    return (
        changes.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select(*keys, *values)
    )


# Running totals


def streaming_sales_by_category(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Sales amount and line count per category, updated after each batch of report lines."""
    rows = sales_rows(read_stream(spark, source_dir, "staging_sales", max_files_per_trigger))
    totals = rows.groupBy("category").agg(
        F.sum("amount").cast("decimal(38,2)").alias("total_sales"), F.count(F.lit(1)).alias("lines")
    )
    _run(totals, "update", checkpoint_dir, _change_log(out_dir))
    return latest_per_key(spark, out_dir, ["category"], ["total_sales", "lines"], totals.schema)


def streaming_payment_totals(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Purchase count and final-price total per payment method over a purchase stream."""
    lines = read_stream(spark, source_dir, "staging_ecomm", max_files_per_trigger)
    totals = (
        lines.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(F.count(F.lit(1)).alias("purchases"), F.sum("final_price").cast("decimal(38,2)").alias("total_sales"))
    )
    _run(totals, "update", checkpoint_dir, _change_log(out_dir))
    return latest_per_key(spark, out_dir, ["payment_method"], ["purchases", "total_sales"], totals.schema)


def streaming_daily_review_stats(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Distinct reviews and mean score per UTC day; copies count once, late reviews still count."""
    reviews = read_stream(spark, source_dir, "staging_reviews", max_files_per_trigger)
    daily = (
        reviews.where(F.col("time").isNotNull())
        .dropDuplicates(["id"])
        .groupBy(unix_seconds_to_utc_date("time").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("score").alias("score_sum"),
            F.count("score").alias("scored"),
        )
    )
    _run(daily, "update", checkpoint_dir, _change_log(out_dir))
    latest = latest_per_key(spark, out_dir, ["day"], ["reviews", "score_sum", "scored"], daily.schema)
    return latest.select(
        "day",
        "reviews",
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored").cast("double")).alias("average_score"),
    )


def streaming_dim_users_growth(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New customers per purchase day: a user is new on their earliest valid purchase date."""
    lines = read_stream(spark, source_dir, "staging_ecomm", max_files_per_trigger)
    first_seen = (
        lines.select("user_id", parse_day_first("purchase_date").alias("purchase_date"))
        .where(F.col("user_id").isNotNull() & F.col("purchase_date").isNotNull())
        .groupBy("user_id")
        .agg(F.min("purchase_date").alias("first_date"))
    )
    _run(first_seen, "update", checkpoint_dir, _change_log(out_dir))
    logged = T.StructType(list(first_seen.schema.fields) + [T.StructField(_BATCH_ID, T.LongType())])
    firsts = _read_or_empty(spark, out_dir, logged).groupBy("user_id").agg(F.min("first_date").alias("purchase_date"))
    return firsts.groupBy("purchase_date").agg(F.count(F.lit(1)).alias("new_users"))


#: Days after a purchase in which a review answers it.
REVIEW_DAYS = 30


def streaming_review_reminders(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Purchases that are due a reminder: (user_id, product_id, purchase_date) without a review within 30 days.

    Purchases and reviews are read as one stream, in which each buyer and product keep the days on
    which they were bought and reviewed.  Nothing depends on which side arrives first or how late: a
    reminder falls away when its review comes.  A purchase is due once reviews of a day past its 30th have arrived.
    The state holds days, not rows, so repeated rows add nothing to it.
    """
    day = F.lit(None).cast("date")
    bought = read_stream(spark, source_dir, "staging_ecomm", max_files_per_trigger).select(
        "user_id", "product_id", parse_day_first("purchase_date").alias("bought"), day.alias("reviewed")
    ).where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull() & F.col("bought").isNotNull())
    # Reviews without a user or product answer nothing, but they tell how far the reviews have come.
    reviewed = read_stream(spark, source_dir, "staging_reviews", max_files_per_trigger).where(F.col("time").isNotNull()).select(
        F.col("userid").alias("user_id"), F.col("productid").alias("product_id"), day.alias("bought"), unix_seconds_to_utc_date("time").alias("reviewed")
    )
    keys, values = ["user_id", "product_id"], ["bought", "reviewed"]
    days = bought.unionAll(reviewed).groupBy(*keys).agg(*[F.collect_set(v).alias(v) for v in values])
    _run(days, "update", checkpoint_dir, _change_log(out_dir))
    latest = latest_per_key(spark, out_dir, keys, values, days.schema)
    reached = latest.agg(F.max(F.array_max("reviewed"))).first()[0]
    purchases = latest.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull()).withColumn("purchase_date", F.explode("bought"))
    last_day = F.date_add("purchase_date", REVIEW_DAYS)
    answered = F.exists("reviewed", lambda d: d.between(F.col("purchase_date"), last_day))
    return purchases.where((last_day < F.lit(reached)) & ~answered).select(*keys, "purchase_date")


# Deduplication and lateness


def streaming_review_dedup(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Each review id once, appended to a Parquet table exactly once; no time bound on copies."""
    reviews = read_stream(spark, source_dir, "staging_reviews", max_files_per_trigger)
    query = (
        reviews.dropDuplicates(["id"])
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_or_empty(spark, out_dir, model.schema(model.REVIEWS_DDL))


def streaming_daily_ratings_watermarked(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    lateness: str = "3 days",
) -> DataFrame:
    """Daily review counts and mean score, each day emitted once when final.

    A day is final once the stream's event time has moved ``lateness`` past
    its end; reviews arriving after that are dropped, and so are copies of
    an id within the lateness bound.
    """
    reviews = read_stream(spark, source_dir, "staging_reviews", max_files_per_trigger)
    timed = reviews.where(F.col("time").isNotNull()).withColumn(
        "event_time", F.timestamp_seconds(F.col("time").cast("long"))
    )
    daily = (
        timed.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["id"])
        .groupBy(F.window("event_time", "1 day"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("score").alias("score_sum"), F.count("score").alias("scored"))
        .select(
            F.date_from_unix_date(F.floor(F.unix_seconds(F.col("window.start")) / 86400).cast("int")).alias("day"),
            "reviews",
            F.try_divide(F.col("score_sum").cast("double"), F.col("scored").cast("double")).alias("average_score"),
        )
    )
    query = (
        daily.writeStream.outputMode("append")
        .format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return _read_or_empty(spark, out_dir, daily.schema)


# Streaming increments into the warehouse


def streaming_purchase_increment(
    spark: SparkSession,
    initial: DataFrame,
    source_dir: str,
    warehouse_root: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Load ``initial`` purchases as a batch, then apply a stream of later purchase lines.

    Each micro-batch first adds its new dimension members, then appends its
    fact rows; both are keyed by batch id, so a replayed batch rewrites the
    same partitions.  Returns the appended rows with natural values.
    """
    wh = Warehouse(spark, warehouse_root)
    # The initial load runs once per warehouse: a restart must not overwrite batches already applied.
    if not wh.applied("initial", "purchase_load"):
        load_fact_ecomm_sales(wh, initial)
        wh.record_applied("initial", "purchase_load")

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_purchase_increment(wh, batch, f"stream-{batch_id:09d}")

    lines = read_stream(spark, source_dir, "staging_ecomm_next", max_files_per_trigger)
    _run(lines, "append", checkpoint_dir, apply)
    if not wh.exists(model.TRANSFORMED, INCREMENTS):
        return spark.createDataFrame([], INCREMENT_DDL)
    increments = wh.table(model.TRANSFORMED, INCREMENTS)
    return increments.where(F.col(BATCH).startswith("stream-")).drop(BATCH)


# Jobs over a folder of staging tables, each with fresh output and checkpoint folders.


def _folders(spark: SparkSession, purpose: str) -> tuple[str, str]:
    base = new_folder(spark, purpose)
    return f"{base}/out", f"{base}/checkpoint"


def streaming_sales_by_category_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_sales_by_category(spark, source_dir, *_folders(spark, "stream-sales"))


def streaming_payment_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_payment_totals(spark, source_dir, *_folders(spark, "stream-payments"))


def streaming_daily_review_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_daily_review_stats(spark, source_dir, *_folders(spark, "stream-reviews"))


def streaming_dim_users_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_dim_users_growth(spark, source_dir, *_folders(spark, "stream-users"))


def streaming_review_reminders_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_review_reminders(spark, source_dir, *_folders(spark, "stream-reminders"))


def streaming_review_dedup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_review_dedup(spark, source_dir, *_folders(spark, "stream-dedup"))


def streaming_daily_ratings_watermarked_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return streaming_daily_ratings_watermarked(spark, source_dir, *_folders(spark, "stream-ratings"))


def streaming_purchase_increment_job(spark: SparkSession, source_dir: str) -> DataFrame:
    base = new_folder(spark, "stream-increment")
    initial = load_table(spark, source_dir, "staging_ecomm")
    return streaming_purchase_increment(spark, initial, source_dir, f"{base}/warehouse", f"{base}/checkpoint")


# Reference SQL (DuckDB, staging tables as views) for the final results.

STREAMING_SALES_BY_CATEGORY_SQL = """
SELECT category, CAST(sum(coalesce(amount, 0)) AS DECIMAL(38,2)) AS total_sales, count(*) AS lines
FROM staging_sales WHERE fulfilment IS NOT NULL AND sales_channel IS NOT NULL GROUP BY category
"""
STREAMING_PAYMENT_TOTALS_SQL = """
SELECT payment_method, count(*) AS purchases, CAST(sum(final_price) AS DECIMAL(38,2)) AS total_sales
FROM staging_ecomm WHERE payment_method IS NOT NULL GROUP BY payment_method
"""
STREAMING_DAILY_REVIEW_STATS_SQL = """
SELECT CAST(to_timestamp(CAST(floor(time / 86400) * 86400 AS DOUBLE)) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS reviews,
       CASE WHEN count(score) = 0 THEN NULL ELSE CAST(sum(score) AS DOUBLE) / count(score) END AS average_score
FROM (SELECT DISTINCT id, time, score FROM staging_reviews WHERE time IS NOT NULL)
GROUP BY ALL
"""
STREAMING_DIM_USERS_GROWTH_SQL = f"""
SELECT purchase_date, count(*) AS new_users
FROM (SELECT user_id, min(d) AS purchase_date
      FROM (SELECT user_id, {sql.day_first('purchase_date')} AS d FROM staging_ecomm)
      WHERE user_id IS NOT NULL AND d IS NOT NULL GROUP BY user_id)
GROUP BY purchase_date
"""
STREAMING_REVIEW_DEDUP_SQL = "SELECT DISTINCT * FROM staging_reviews"
STREAMING_REVIEW_REMINDERS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT user_id, product_id, {sql.day_first('purchase_date')} AS purchase_date FROM staging_ecomm
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND {sql.day_first('purchase_date')} IS NOT NULL
),
reviewed AS (
    SELECT userid, productid, CAST(to_timestamp(CAST(time AS DOUBLE)) AT TIME ZONE 'UTC' AS DATE) AS day
    FROM staging_reviews WHERE time IS NOT NULL
)
SELECT * FROM bought b
WHERE purchase_date + {REVIEW_DAYS} < (SELECT max(day) FROM reviewed)
  AND NOT EXISTS (SELECT 1 FROM reviewed r WHERE r.userid = b.user_id AND r.productid = b.product_id
                  AND r.day BETWEEN b.purchase_date AND b.purchase_date + {REVIEW_DAYS})
"""
