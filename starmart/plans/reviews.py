"""Review analytics: ratings per product, review volume and reviewer behaviour.

A review counts toward the review fact when its reviewer bought something
and its product was bought; it then appears once per category listed for
the product.  Per-product means are unchanged by that repetition, so they
use semi-joins; the overall rating weights each product's partial sums by
its category count after aggregating reviews per product.

Review copies re-delivered with the same id are identical, so reports that
count reviews once per id deduplicate on the narrow columns they read
rather than shuffling whole review texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.dates import month_start, parse_day_first, unix_seconds_to_utc_date
from starmart.functions.measures import exact_mean, ratio
from starmart.operators.star import category_counts, known_users
from starmart.plans import sql
from starmart.sources.staging import load_table


def _tables(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, source_dir, "staging_reviews"), load_table(spark, source_dir, "staging_ecomm")


def _by_purchasers(staging_reviews: DataFrame, staging_ecomm: DataFrame) -> DataFrame:
    users = known_users(staging_ecomm).withColumnRenamed("user_id", "userid")
    return staging_reviews.join(users, "userid", "left_semi")


def avg_score_by_product(staging_reviews: DataFrame, staging_ecomm: DataFrame) -> DataFrame:
    """Mean score per bought product over reviews by purchasers; NULL scores excluded."""
    products = (
        staging_ecomm.select(F.col("product_id").alias("productid"))
        .where(F.col("productid").isNotNull())
        .distinct()
    )
    # One row per product meets the product list, however many reviews a best seller has.
    return (
        _by_purchasers(staging_reviews.where(F.col("score").isNotNull()), staging_ecomm)
        .groupBy("productid")
        .agg(exact_mean("score").alias("average_score"))
        .join(products, "productid", "left_semi")
        .withColumnRenamed("productid", "product_id")
    )


def average_product_rating(staging_reviews: DataFrame, staging_ecomm: DataFrame) -> DataFrame:
    """Mean score over all scored review-fact rows (not a mean of product means)."""
    per_product = (
        _by_purchasers(staging_reviews.where(F.col("score").isNotNull()), staging_ecomm)
        .groupBy(F.col("productid").alias("product_id"))
        .agg(F.sum("score").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    weighted = per_product.join(category_counts(staging_ecomm), "product_id")
    return weighted.agg(
        ratio(
            F.sum(F.col("_sum") * F.col("categories")), F.sum(F.col("_n") * F.col("categories"))
        ).alias("average_product_rating")
    )


def daily_review_volume(staging_reviews: DataFrame) -> DataFrame:
    """Reviews (distinct ids), scored reviews and mean score per UTC day of ``time``."""
    reviews = (
        staging_reviews.where(F.col("time").isNotNull())
        .select("id", "time", "score")
        .distinct()
        .withColumn("day", unix_seconds_to_utc_date("time"))
    )
    return reviews.groupBy("day").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("score").alias("scored"),
        exact_mean("score").alias("average_score"),
    )


def reviews_by_month_and_score(staging_reviews: DataFrame) -> DataFrame:
    """Reviews (distinct ids) per UTC calendar month and score, with each score's share of its month.

    A NULL score is its own group, so the shares of a month add up to 1.
    Copies are removed on the three narrow columns read; the share's window
    holds one row per score of a month, at most six.
    """
    reviews = (
        staging_reviews.where(F.col("time").isNotNull())
        .select("id", "time", "score")
        .distinct()
        .withColumn("month", month_start(unix_seconds_to_utc_date("time")))
    )
    counts = reviews.groupBy("month", "score").agg(F.count(F.lit(1)).alias("reviews"))
    month = Window.partitionBy("month")
    return counts.select(
        "month", "score", "reviews", ratio(F.col("reviews"), F.sum("reviews").over(month)).alias("share_of_month")
    )


def reviewer_helpfulness(staging_reviews: DataFrame) -> DataFrame:
    """Per reviewer: distinct reviews, votes received, helpful votes and their share."""
    reviews = (
        staging_reviews.where(F.col("userid").isNotNull())
        .select("userid", "id", "helpfulnessnumerator", "helpfulnessdenominator")
        .distinct()
    )
    return reviews.groupBy("userid").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("helpfulnessdenominator").cast("decimal(38,0)").alias("votes"),
        F.sum("helpfulnessnumerator").cast("decimal(38,0)").alias("helpful"),
        ratio(F.sum("helpfulnessnumerator"), F.sum("helpfulnessdenominator")).alias("helpful_share"),
    )


def review_helpfulness_anomalies(staging_reviews: DataFrame) -> DataFrame:
    """Reviews with more helpful votes than votes, once per id."""
    return (
        staging_reviews.where(F.col("helpfulnessnumerator") > F.col("helpfulnessdenominator"))
        .select("id", "helpfulnessnumerator", "helpfulnessdenominator")
        .distinct()
        .withColumn(
            "excess",
            (F.col("helpfulnessnumerator") - F.col("helpfulnessdenominator")).cast("decimal(38,0)"),
        )
    )


def review_coverage(staging_reviews: DataFrame, staging_ecomm: DataFrame) -> DataFrame:
    """Per bought product: distinct purchasers, how many of them reviewed it, and that share.

    Purchaser-product pairs are deduplicated before the join, so a best-selling
    product contributes one row per buyer, spread by (product, user).
    """
    bought = (
        staging_ecomm.where(F.col("user_id").isNotNull() & F.col("product_id").isNotNull())
        .select("product_id", "user_id")
        .distinct()
    )
    reviewed = (
        staging_reviews.where(F.col("userid").isNotNull() & F.col("productid").isNotNull())
        .select(F.col("productid").alias("product_id"), F.col("userid").alias("user_id"))
        .distinct()
        .withColumn("_reviewed", F.lit(1))
    )
    return (
        bought.join(reviewed, ["product_id", "user_id"], "left")
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("purchasers"), F.count("_reviewed").alias("reviewing_purchasers"))
        .withColumn("coverage", ratio(F.col("reviewing_purchasers"), F.col("purchasers")))
    )


# Jobs over a folder of staging tables.


def avg_score_by_product_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return avg_score_by_product(*_tables(spark, source_dir))


def average_product_rating_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return average_product_rating(*_tables(spark, source_dir))


def daily_review_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_review_volume(load_table(spark, source_dir, "staging_reviews"))


def reviews_by_month_and_score_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews_by_month_and_score(load_table(spark, source_dir, "staging_reviews"))


def reviewer_helpfulness_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviewer_helpfulness(load_table(spark, source_dir, "staging_reviews"))


def review_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_coverage(*_tables(spark, source_dir))


def review_helpfulness_anomalies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_helpfulness_anomalies(load_table(spark, source_dir, "staging_reviews"))


def verified_reviews(staging_reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """For each review id, the last day up to the review on which its writer had bought the product.

    Purchases shrink to the distinct days per user and product, and reviews to
    the distinct days they ask about, before the two meet: the guest user's
    purchases of a best seller are then one row, and its reviews one per day.
    """
    reviews = staging_reviews.select(
        "id", "productid", "userid", "score", unix_seconds_to_utc_date("time").alias("review_date")
    ).distinct()
    days = (
        purchases.select(F.col("product_id").alias("productid"), F.col("user_id").alias("userid"), parse_day_first("purchase_date").alias("day"))
        .where(F.col("productid").isNotNull() & F.col("userid").isNotNull() & F.col("day").isNotNull())
        .groupBy("productid", "userid")
        .agg(F.collect_set("day").alias("days"))
    )
    asked = ["productid", "userid", "review_date"]
    last = F.array_max(F.filter("days", lambda day: day <= F.col("review_date")))
    answers = reviews.select(*asked).distinct().join(days, ["productid", "userid"]).select(*asked, last.alias("last_purchase"))
    return reviews.join(answers.where(F.col("last_purchase").isNotNull()), asked, "left").select(
        "id", "productid", "userid", "score", "review_date", "last_purchase", F.col("last_purchase").isNotNull().alias("verified")
    )


def verified_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviews checked against both purchase extracts."""
    reviews, first = _tables(spark, source_dir)
    return verified_reviews(reviews, first.unionByName(load_table(spark, source_dir, "staging_ecomm_next")))


# Reference SQL (DuckDB, staging tables as views).

AVG_SCORE_BY_PRODUCT_SQL = f"""
SELECT productid AS product_id, CAST(sum(score) AS DOUBLE) / count(score) AS average_score
FROM ({sql.REVIEW_ROWS}) WHERE score IS NOT NULL GROUP BY productid
"""
AVERAGE_PRODUCT_RATING_SQL = f"""
SELECT CASE WHEN count(score) = 0 THEN NULL ELSE CAST(sum(score) AS DOUBLE) / count(score) END AS average_product_rating
FROM ({sql.REVIEW_ROWS})
"""
DAILY_REVIEW_VOLUME_SQL = """
SELECT CAST(to_timestamp(CAST(floor(time / 86400) * 86400 AS DOUBLE)) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS reviews, count(score) AS scored,
       CASE WHEN count(score) = 0 THEN NULL ELSE CAST(sum(score) AS DOUBLE) / count(score) END AS average_score
FROM (SELECT DISTINCT id, time, score FROM staging_reviews WHERE time IS NOT NULL)
GROUP BY ALL
"""
REVIEWS_BY_MONTH_AND_SCORE_SQL = """
SELECT month, score, count(*) AS reviews,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY month) AS share_of_month
FROM (SELECT CAST(date_trunc('month', CAST(to_timestamp(CAST(floor(time / 86400) * 86400 AS DOUBLE))
                  AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS month, score
      FROM (SELECT DISTINCT id, time, score FROM staging_reviews WHERE time IS NOT NULL))
GROUP BY month, score
"""
REVIEWER_HELPFULNESS_SQL = """
SELECT userid, count(*) AS reviews,
       CAST(sum(helpfulnessdenominator) AS DECIMAL(38,0)) AS votes,
       CAST(sum(helpfulnessnumerator) AS DECIMAL(38,0)) AS helpful,
       CASE WHEN sum(helpfulnessdenominator) = 0 THEN NULL
            ELSE CAST(sum(helpfulnessnumerator) AS DOUBLE) / CAST(sum(helpfulnessdenominator) AS DOUBLE) END AS helpful_share
FROM (SELECT DISTINCT userid, id, helpfulnessnumerator, helpfulnessdenominator FROM staging_reviews WHERE userid IS NOT NULL)
GROUP BY userid
"""
REVIEW_HELPFULNESS_ANOMALIES_SQL = """
SELECT DISTINCT id, helpfulnessnumerator, helpfulnessdenominator,
       CAST(helpfulnessnumerator - helpfulnessdenominator AS DECIMAL(38,0)) AS excess
FROM staging_reviews WHERE helpfulnessnumerator > helpfulnessdenominator
"""
REVIEW_COVERAGE_SQL = """
WITH b AS (SELECT DISTINCT product_id, user_id FROM staging_ecomm WHERE user_id IS NOT NULL AND product_id IS NOT NULL),
r AS (SELECT DISTINCT productid AS product_id, userid AS user_id FROM staging_reviews
      WHERE userid IS NOT NULL AND productid IS NOT NULL)
SELECT b.product_id, count(*) AS purchasers, count(r.user_id) AS reviewing_purchasers,
       CAST(count(r.user_id) AS DOUBLE) / count(*) AS coverage
FROM b LEFT JOIN r ON b.product_id = r.product_id AND b.user_id = r.user_id
GROUP BY b.product_id
"""
VERIFIED_REVIEWS_SQL = f"""
WITH bought AS (
    SELECT DISTINCT user_id, product_id, {sql.day_first('purchase_date')} AS day
    FROM (SELECT * FROM staging_ecomm UNION ALL SELECT * FROM staging_ecomm_next)
),
reviews AS (
    SELECT DISTINCT id, productid, userid, score,
           CAST(to_timestamp(CAST(floor(time / 86400) * 86400 AS DOUBLE)) AT TIME ZONE 'UTC' AS DATE) AS review_date
    FROM staging_reviews
)
SELECT id, productid, userid, score, review_date, max(day) AS last_purchase, max(day) IS NOT NULL AS verified
FROM reviews LEFT JOIN bought ON userid = user_id AND productid = product_id AND day <= review_date
GROUP BY id, productid, userid, score, review_date
"""
