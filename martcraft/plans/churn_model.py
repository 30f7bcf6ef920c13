"""How likely each buyer is to stop ordering, learned from the shop's own past.

The data is cut at three times, ``horizon_days`` apart.  A logistic regression
learns from buyers as they were at the first cut whether they ordered again
before the second, and scores all buyers as they are at the second; what they
did after it only tells how good the scores were.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martcraft.sources.tables import ShopTables

HORIZON_DAYS = 90
FEATURES = ("idle", "idle_root", "orders", "recent_orders", "tenure", "idle_share")


def buyer_features(orders: DataFrame, until: Column, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Per buyer with an order up to ``until``: idle days and features of the orders up to then."""
    days = lambda a, b: F.timestamp_diff("SECOND", a, b) / 86400.0
    past = orders.filter(F.col("order_date") <= until)
    known = past.groupBy("user_id").agg(
        F.max("order_date").alias("_last"), F.min("order_date").alias("_first"), F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("order_date") > until - F.make_dt_interval(F.lit(horizon_days))).alias("_recent"))
    known = known.select("user_id", "_n", "_recent", days(F.col("_last"), until).alias("idle_days"), days(F.col("_first"), until).alias("_age"))
    gap = (F.col("_age") + 30) / (F.col("_n") + 1)  # a buyer's usual days between orders, drawn towards a month
    return known.select(
        "user_id", "idle_days", F.log1p("idle_days").alias("idle"), F.sqrt("idle_days").alias("idle_root"), F.log1p("_n").alias("orders"),
        F.log1p("_recent").alias("recent_orders"), F.log1p("_age").alias("tenure"), F.log1p(F.col("idle_days") / gap).alias("idle_share"))


def _outcome(features: DataFrame, orders: DataFrame, after: Column, until: Column) -> DataFrame:
    """Add ``lapsed``: no order later than ``after`` and up to ``until``."""
    back = (orders.filter((F.col("order_date") > after) & (F.col("order_date") <= until))
            .groupBy("user_id").agg(F.lit(False).alias("_lapsed")))
    return features.join(back, "user_id", "left").withColumn("lapsed", F.coalesce("_lapsed", F.lit(True))).drop("_lapsed")


def _cuts(orders: DataFrame, horizon_days: int) -> tuple[Column, Column, Column] | None:
    """The end of the data and the two cuts before it."""
    latest = orders.agg(F.max("order_date").cast("string")).first()[0]
    if latest is None:
        return None
    end = F.lit(latest).cast("timestamp_ntz")
    return end - F.make_dt_interval(F.lit(2 * horizon_days)), end - F.make_dt_interval(F.lit(horizon_days)), end


def train(orders: DataFrame, horizon_days: int = HORIZON_DAYS) -> PipelineModel | None:
    """The model, or None where the past offers a single outcome to learn from."""
    if not (cuts := _cuts(orders, horizon_days)):
        return None
    first, second, _ = cuts
    examples = _outcome(buyer_features(orders, first, horizon_days), orders, first, second)
    examples = examples.withColumn("label", F.col("lapsed").cast("double"))
    if examples.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(maxIter=100, tol=1e-9, regParam=1e-3)]).fit(examples)


def score(orders: DataFrame, model: PipelineModel | None, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """``user_id``, ``score``, ``lapsed`` and ``idle_days`` of every buyer at the last cut.

    Without a model the score grows with the idle days alone.
    """
    if not (cuts := _cuts(orders, horizon_days)):
        return orders.sparkSession.createDataFrame([], "user_id long, score double, lapsed boolean, idle_days double")
    _, second, end = cuts
    buyers = _outcome(buyer_features(orders, second, horizon_days), orders, second, end)
    if model is None:
        chance = F.col("idle_days") / (F.col("idle_days") + horizon_days)
    else:
        buyers, chance = model.transform(buyers), vector_to_array("probability")[1]
    return buyers.select("user_id", chance.alias("score"), "lapsed", "idle_days")


def _dated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).orders.select("user_id", "order_date").filter(F.col("order_date").isNotNull())


def churn_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = _dated_orders(spark, data_dir)
    return score(orders, train(orders)).select("user_id", "score", "lapsed")


def run_churn_model(orders: DataFrame, model_dir: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Train, save the model under ``model_dir`` and report the area under the ROC curve beside that of idle days alone."""
    model = train(orders, horizon_days)
    if model is None:
        raise ValueError("the orders offer a single outcome; there is nothing to learn")
    model.write().save(model_dir)
    judged = score(orders, model, horizon_days).withColumn("label", F.col("lapsed").cast("double"))
    area = lambda column: BinaryClassificationEvaluator(rawPredictionCol=column, numBins=0).evaluate(judged)
    return orders.sparkSession.createDataFrame([(area("score"), area("idle_days"))], "model_auc double, idle_days_auc double")
