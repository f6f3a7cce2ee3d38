"""Learning from the warehouse: rating prediction, review scoring and customer segments.

Reviews are deduplicated by id (re-delivered copies are identical) and only
scored reviews are learned from.  Reviews whose id is divisible by five are
held out: nothing about their scores reaches training, and the jobs return
predictions for exactly those reviews so their accuracy can be measured.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.modeling import BiasRatingModel, median_class, segment_pipeline, text_score_pipeline
from starmart.plans.purchases import customer_rfm
from starmart.session import new_folder, shared_dir
from starmart.sources.staging import load_table

HOLDOUT_EVERY = 5


def scored_reviews(staging_reviews: DataFrame, columns: list[str]) -> DataFrame:
    """One row per review id with a score, restricted to ``columns`` (plus id and score)."""
    wanted = ["id", "score"] + [c for c in columns if c not in ("id", "score")]
    return staging_reviews.where(F.col("score").isNotNull()).select(*wanted).distinct()


def split_holdout(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    held = (F.col("id") % F.lit(HOLDOUT_EVERY)) == 0
    return reviews.where(~held), reviews.where(held)


# Rating prediction from who rated what


def rating_prediction(staging_reviews: DataFrame) -> DataFrame:
    """Predicted score of each held-out review from user and product rating tendencies."""
    train, held = split_holdout(scored_reviews(staging_reviews, ["userid", "productid"]))
    model = BiasRatingModel.fit(train)
    return model.predict(held.select("id", "userid", "productid"))


def rating_prediction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return rating_prediction(load_table(spark, source_dir, "staging_reviews"))


# Review score from its words


def _with_text(df: DataFrame) -> DataFrame:
    return df.withColumn("review_text", F.concat_ws(" ", F.coalesce("summary", F.lit("")), F.col("text")))


def fit_review_scorer(train: DataFrame) -> PipelineModel:
    """Fit the text model on reviews with ``summary``, ``text`` and ``score``."""
    labelled = _with_text(train).withColumn("label", (F.col("score") - 1).cast("double"))
    return text_score_pipeline().fit(labelled)


def score_reviews(model: PipelineModel, reviews: DataFrame) -> DataFrame:
    """``id`` and ``predicted_score`` (1 to 5) for reviews with text."""
    scored = model.transform(_with_text(reviews.where(F.col("text").isNotNull())))
    return scored.select("id", median_class("probability", 5).alias("predicted_score"))


def review_score_from_text(staging_reviews: DataFrame, model_path: str | None = None) -> DataFrame:
    """Fit on the training reviews, keep the model at ``model_path``, score the held-out ones."""
    train, held = split_holdout(scored_reviews(staging_reviews, ["summary", "text"]))
    model = fit_review_scorer(train.where(F.col("text").isNotNull()))
    if model_path:
        model.write().overwrite().save(model_path)
        model = PipelineModel.load(model_path)
    return score_reviews(model, held.select("id", "summary", "text"))


def review_scorer_path(spark: SparkSession) -> str:
    """Where the job below keeps the latest model: load it with ``PipelineModel.load`` and pass it to ``score_reviews``."""
    return f"{shared_dir(spark)}/review-scorer"


def review_score_from_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Held-out scores; the fitted model stays at ``review_scorer_path`` for scoring new reviews."""
    return review_score_from_text(load_table(spark, source_dir, "staging_reviews"), model_path=review_scorer_path(spark))


# Customer segments


def customer_segments(staging_ecomm: DataFrame, k: int = 4) -> DataFrame:
    """RFM features per purchasing customer and the k-means segment each falls in."""
    rfm = customer_rfm(staging_ecomm)
    # One row holding the latest purchase date, shipped to every task.
    latest = rfm.agg(F.max("last_purchase").alias("_latest")).withColumn("_one", F.lit(1))
    features = (
        rfm.withColumn("_one", F.lit(1))
        .join(F.broadcast(latest), "_one")
        .select(
            "user_id",
            "last_purchase",
            "purchases",
            "spent",
            F.coalesce(F.datediff("_latest", "last_purchase"), F.lit(0)).cast("double").alias("recency_days"),
            F.log1p(F.col("purchases").cast("double")).alias("_frequency"),
            F.log1p(F.coalesce(F.col("spent"), F.lit(0)).cast("double")).alias("_monetary"),
        )
    )
    # Scaling, clustering and scoring each read the features; the reports behind them run once.
    folder = new_folder(rfm.sparkSession, "customer-features")
    features.write.parquet(folder)
    features = rfm.sparkSession.read.parquet(folder)
    model = segment_pipeline(["recency_days", "_frequency", "_monetary"], k=k).fit(features)
    return model.transform(features).select(
        "user_id", F.col("segment").cast("int").alias("segment"), "recency_days", "purchases", "spent"
    )


def customer_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_segments(load_table(spark, source_dir, "staging_ecomm"))
