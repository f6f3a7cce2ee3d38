"""Models fitted on the warehouse's own data, all trained and scored by Spark.

* ``BiasRatingModel`` -- a baseline rating predictor: the global mean plus a
  regularized product offset and user offset (Koren, "Factor in the
  Neighbors", 2008, section 2.1).  Fitting alternates the two grouped means a
  few times; each pass is a grouped aggregate and a join, never a collect.
* ``text_score_pipeline`` -- review score from summary and text:
  tokenize, hash term counts, weight by IDF and fit a multinomial logistic
  regression with Spark ML.  ``median_class`` turns class probabilities into
  the score that minimizes expected absolute error.
* ``segment_pipeline`` -- standardized recency, frequency and spend
  clustered with k-means.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import new_folder


@dataclass
class BiasRatingModel:
    """Global mean plus product and user offsets, each shrunk toward 0 by ``reg``."""

    mean: float
    product_bias: DataFrame
    user_bias: DataFrame
    low: float = 1.0
    high: float = 5.0

    @staticmethod
    def fit(
        ratings: DataFrame,
        user: str = "userid",
        item: str = "productid",
        rating: str = "score",
        reg: float = 5.0,
        passes: int = 3,
    ) -> "BiasRatingModel":
        spark = ratings.sparkSession
        folder = new_folder(spark, "rating-biases")
        ratings.select(
            F.col(user).alias("_u"), F.col(item).alias("_i"), F.col(rating).cast("double").alias("_r")
        ).write.parquet(f"{folder}/ratings")
        scored = spark.read.parquet(f"{folder}/ratings")
        mean = scored.agg(F.avg("_r")).first()[0]
        if mean is None:
            raise ValueError("no ratings to learn from")
        user_bias = scored.select("_u").distinct().withColumn("_bu", F.lit(0.0))
        item_bias = None
        for step in range(passes):
            item_bias = (
                scored.join(user_bias, "_u", "left")
                .groupBy("_i")
                .agg((F.sum(F.col("_r") - mean - F.coalesce("_bu", F.lit(0.0))) / (F.count(F.lit(1)) + reg)).alias("_bi"))
            )
            # Each pass's offsets are written to the shared folder, so the next pass starts from stored rows.
            item_bias.write.parquet(f"{folder}/items-{step}")
            item_bias = spark.read.parquet(f"{folder}/items-{step}")
            user_bias = (
                scored.join(item_bias, "_i", "left")
                .groupBy("_u")
                .agg((F.sum(F.col("_r") - mean - F.coalesce("_bi", F.lit(0.0))) / (F.count(F.lit(1)) + reg)).alias("_bu"))
            )
            user_bias.write.parquet(f"{folder}/users-{step}")
            user_bias = spark.read.parquet(f"{folder}/users-{step}")
        return BiasRatingModel(float(mean), item_bias, user_bias)

    def predict(self, df: DataFrame, user: str = "userid", item: str = "productid") -> DataFrame:
        """``df`` plus ``predicted_score``; unseen users or products get a zero offset."""
        joined = df.join(self.product_bias, df[item].eqNullSafe(self.product_bias["_i"]), "left").join(
            self.user_bias, df[user].eqNullSafe(self.user_bias["_u"]), "left"
        )
        raw = F.lit(self.mean) + F.coalesce("_bi", F.lit(0.0)) + F.coalesce("_bu", F.lit(0.0))
        clipped = F.least(F.greatest(raw, F.lit(self.low)), F.lit(self.high))
        return joined.select(*[df[c] for c in df.columns], clipped.alias("predicted_score"))


def text_score_pipeline(text_col: str = "review_text", label_col: str = "label") -> Pipeline:
    """Tokens -> hashed term counts -> IDF -> multinomial logistic regression."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol=text_col, outputCol="_tokens", pattern=r"[^\p{L}\p{N}']+", minTokenLength=1),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << 18),
            IDF(inputCol="_tf", outputCol="_features", minDocFreq=2),
            LogisticRegression(
                featuresCol="_features",
                labelCol=label_col,
                family="multinomial",
                maxIter=60,
                regParam=0.02,
                elasticNetParam=0.0,
            ),
        ]
    )


def median_class(probability: Column | str, classes: int) -> Column:
    """1-based index of the class at which cumulative probability first reaches one half."""
    probs = vector_to_array(F.col(probability) if isinstance(probability, str) else probability)
    cumulative = F.transform(
        F.sequence(F.lit(1), F.lit(classes)),
        lambda i: F.aggregate(F.slice(probs, 1, i), F.lit(0.0), lambda acc, p: acc + p),
    )
    return F.array_position(F.transform(cumulative, lambda c: c >= F.lit(0.5)), True).cast("int")


def segment_pipeline(features: list[str], k: int = 4, seed: int = 7) -> Pipeline:
    """Standardized features clustered into ``k`` segments with k-means."""
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="segment", k=k, seed=seed),
        ]
    )
