"""Looking ahead: daily sales revenue, and which customers will buy again.

Both jobs also return predictions for a period that is already known and was
kept from the model, so their quality can be measured.
"""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import parse_day_first
from starmart.operators.star import sales_rows
from starmart.plans.sales import sales_trend
from starmart.session import new_folder, shared_dir
from starmart.sources.staging import load_table


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared folder and read back, as every fit and prediction reads it again."""
    folder = new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Daily sales

HORIZON_DAYS = 56
#: Sine and cosine pairs that follow the season over a year.
SEASON_WAVES = 2


def _calendar_features() -> dict[str, Column]:
    """Trend, weekday and season of a ``date`` column."""
    day = F.unix_date("date").cast("double") / 365.25
    waves = {
        f"{name}_{k}": wave(day * (2 * math.pi * k)) for k in range(1, SEASON_WAVES + 1) for name, wave in (("sin", F.sin), ("cos", F.cos))
    }
    weekdays = {f"weekday_{k}": (F.dayofweek("date") == k).cast("double") for k in range(1, 7)}
    return {"trend": day, **weekdays, **waves}


def sales_forecast(sales: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """(date, actual, forecast) of the last ``horizon`` days of the sales fact and as many days after them.

    The known days are forecast from the days before them, the later ones from
    all days.  Days without sales count as 0.  The models see one row per
    calendar day, however many sales there are.  No sales give no forecast, and
    a history that is not longer than the horizon is refused.
    """
    daily = _stored(sales_trend(sales).where(F.col("date").isNotNull()), "daily-sales")
    first, last = daily.agg(F.min("date"), F.max("date")).first()
    if first is None:
        return daily.select("date", F.col("total_sales").alias("actual"), F.lit(0.0).alias("forecast"))
    held_out = last - timedelta(days=horizon)
    if held_out < first:
        raise ValueError(f"a forecast needs sales from more than {horizon} days, got {first} to {last}")
    end = last + timedelta(days=horizon)
    calendar = daily.sparkSession.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(end))).alias("date"))
    known = F.when(F.col("date") <= F.lit(last), F.coalesce("total_sales", F.lit(0).cast("decimal(38,2)")))
    features = _calendar_features()
    days = calendar.join(daily, "date", "left").select("date", known.alias("actual"), *[c.alias(n) for n, c in features.items()])
    days = _stored(days.withColumn("label", F.col("actual").cast("double")), "sales-calendar")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(features), outputCol="features"), LinearRegression(regParam=0.01)])

    def forecast(until: date, to: date) -> DataFrame:
        fitted = model.fit(days.where(F.col("date") <= F.lit(until)))
        ahead = days.where((F.col("date") > F.lit(until)) & (F.col("date") <= F.lit(to)))
        return fitted.transform(ahead).select("date", "actual", F.greatest("prediction", F.lit(0.0)).alias("forecast"))

    return forecast(held_out, last).unionAll(forecast(last, end))


def sales_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return sales_forecast(sales_rows(load_table(spark, source_dir, "staging_sales")))


# Customers who buy again

REPURCHASE_DAYS = 90
_FOLDS = 5
_HABITS = ("log_purchases", "log_days_bought", "log_recent", "recency", "log_recency", "tenure")


def customer_habits(staging_ecomm: DataFrame, as_of: date) -> DataFrame:
    """Buying habits per user up to ``as_of``, and whether the user bought again after it."""
    bought = staging_ecomm.select("user_id", parse_day_first("purchase_date").alias("day")).where("user_id is not null and day is not null")
    before = F.col("day") <= F.lit(as_of)
    recent = before & (F.col("day") > F.date_sub(F.lit(as_of), REPURCHASE_DAYS))
    # Per day first, so that a user with very many purchases is at most one row per day.
    per_day = bought.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("purchases"))
    habits = per_day.groupBy("user_id").agg(
        F.sum(F.when(before, F.col("purchases"))).alias("purchases"),
        F.count(F.when(before, 1)).alias("days_bought"),
        F.count(F.when(recent, 1)).alias("recent"),
        F.datediff(F.lit(as_of), F.max(F.when(before, F.col("day")))).alias("since_last"),
        F.datediff(F.lit(as_of), F.min(F.when(before, F.col("day")))).alias("since_first"),
        F.max(~before).alias("bought_again"),
    )
    return habits.where(F.col("purchases").isNotNull()).select(
        "user_id", "bought_again",
        F.log1p("purchases").alias("log_purchases"),
        F.log1p("days_bought").alias("log_days_bought"),
        F.log1p("recent").alias("log_recent"),
        (F.col("since_last") / 365.0).alias("recency"),
        F.log1p("since_last").alias("log_recency"),
        (F.col("since_first") / 365.0).alias("tenure"),
    )


def fit_repurchase(habits: DataFrame) -> PipelineModel:
    """Learn ``bought_again`` from the habits in ``customer_habits``."""
    learner = LogisticRegression(regParam=0.01)
    stages = [VectorAssembler(inputCols=list(_HABITS), outputCol="features"), learner]
    return Pipeline(stages=stages).fit(habits.withColumn("label", F.col("bought_again").cast("double")))


def score_customers(model: PipelineModel, habits: DataFrame) -> DataFrame:
    """(user_id, bought_again, probability) for customers with habits as of any day."""
    return model.transform(habits).select("user_id", "bought_again", vector_to_array("probability")[1].alias("probability"))


def repurchase_prediction(staging_ecomm: DataFrame, model_path: str | None = None) -> DataFrame:
    """Chance of each customer known 90 days before the latest purchase to buy again since, and whether they did.

    Customers are scored by models fitted on other customers only.  One more
    model, fitted on all, is kept at ``model_path``: with habits as of today it
    tells who will buy in the next 90 days.  Without a dated purchase there are
    no rows.
    """
    latest = staging_ecomm.agg(F.max(parse_day_first("purchase_date"))).first()[0]
    cutoff = (latest or date(1970, 1, 1)) - timedelta(days=REPURCHASE_DAYS)
    habits = _stored(customer_habits(staging_ecomm, cutoff), "customer-habits")
    if habits.isEmpty():
        return habits.select("user_id", "bought_again", F.lit(0.0).alias("probability"))
    if model_path:
        fit_repurchase(habits).write().overwrite().save(model_path)
    fold = F.pmod(F.xxhash64("user_id"), F.lit(_FOLDS))
    scored = None
    for k in range(_FOLDS):
        held, others = habits.where(fold == k), habits.where(fold != k)
        if held.isEmpty():
            continue
        if others.isEmpty():
            # Nobody to learn from: even odds.
            part = held.select("user_id", "bought_again", F.lit(0.5).alias("probability"))
        else:
            part = score_customers(fit_repurchase(others), held)
        scored = part if scored is None else scored.unionAll(part)
    return scored


def repurchase_model_path(spark: SparkSession) -> str:
    """Where the job below keeps its latest model: load it with ``PipelineModel.load`` for ``score_customers``."""
    return f"{shared_dir(spark)}/repurchase-model"


def repurchase_prediction_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return repurchase_prediction(load_table(spark, source_dir, "staging_ecomm"), repurchase_model_path(spark))
