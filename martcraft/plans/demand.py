"""How many units of each product will sell in the next 30 days, learned from its own past sales.

Time is counted backwards from the latest sale in periods of 30 days.  A linear
model learns from several past periods how the units of one follow from those
of the periods before it; the same model then forecasts the next one.  It
minimises squared errors, so forecasts add up to about the units that sell; a
loss that follows the median would order far too little of slow products.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martcraft.operators.ranking import kept_rows
from martcraft.sources.tables import ShopTables

PERIOD_DAYS = 30
SOLD = ("completed", "shipped", "to_ship")
#: A product's features are its mean units over the last so many periods.
SPANS = (1, 2, 3, 6, 12)
#: So many past periods serve as examples.
EXAMPLES = 6


def sold_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """``product_id``, ``quantity`` and ``order_date`` of every cleaned line in an order that counts as a sale."""
    sales = orders.filter(F.col("order_status").isin(*SOLD) & F.col("order_date").isNotNull())
    return lines.select("order_id", "product_id", "quantity").join(sales.select("order_id", "order_date"), "order_id").drop("order_id")


def latest_sale(orders: DataFrame) -> Column:
    """The time of the latest order that counts as a sale; null if there is none."""
    sales = orders.filter(F.col("order_status").isin(*SOLD))
    return F.lit(sales.agg(F.max("order_date").cast("string")).first()[0]).cast("timestamp_ntz")


def period_units(products: DataFrame, sales: DataFrame, end: Column) -> DataFrame:
    """Per product of ``products`` its units ``u0``, ``u1`` and so on, in periods counted back from ``end``.

    A period excludes the moment it starts at and includes the one it ends at.
    Products without sales have zeros.
    """
    micros = PERIOD_DAYS * 86_400_000_000
    back = F.floor(F.timestamp_diff("MICROSECOND", F.col("order_date"), end) / micros)
    names = [f"u{i}" for i in range(EXAMPLES + max(SPANS) + 1)]
    units = sales.withColumn("_back", back).filter(F.col("_back") < len(names)).groupBy("product_id").agg(
        *[F.sum(F.when(F.col("_back") == i, F.col("quantity"))).cast("bigint").alias(name) for i, name in enumerate(names)])
    return products.select("product_id").join(units, "product_id", "left").fillna(0, names)


def _features(period: int) -> list[Column]:
    """What is known of a product before ``period``."""
    mean = lambda span: reduce(add, [F.col(f"u{period + i}") for i in range(1, span + 1)]) / span
    return [mean(span).alias(f"mean_{span}") for span in SPANS]


def train(units: DataFrame) -> PipelineModel | None:
    """The model learned from the periods before the forecast one, or None where nothing was sold in them."""
    example = lambda period: F.struct(F.col(f"u{period}").cast("double").alias("label"), *_features(period))
    examples = units.select(F.inline(F.array(*[example(i) for i in range(1, EXAMPLES + 1)])))
    if not examples.filter(F.col("label") > 0).head(1):
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=[f"mean_{span}" for span in SPANS], outputCol="features"),
                            LinearRegression(solver="normal", regParam=1e-3)]).fit(examples)


def forecast(units: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``product_id``, ``recent_units``, ``forecast_units`` and ``actual_units`` of the latest period.

    The forecast sees earlier periods only.  Without a model it is the recent units.
    """
    known = units.select("product_id", F.col("u1").alias("recent_units"), F.col("u0").alias("actual_units"), *_features(0))
    if model is None:
        known = known.withColumn("prediction", F.col("recent_units").cast("double"))
    else:
        known = model.transform(known)
    return known.select("product_id", "recent_units", F.greatest("prediction", F.lit(0.0)).alias("forecast_units"), "actual_units")


def _stored_units(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return period_units(t.products, sold_units(t.clean_lines, t.orders), latest_sale(t.orders))


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast units of every product for the last 30 days of sales, beside what sold then and in the 30 days before."""
    units = kept_rows(_stored_units(spark, data_dir))
    return forecast(units, train(units))


def run_demand_model(units: DataFrame, model_dir: str) -> DataFrame:
    """Train, save the model under ``model_dir`` and report the total error of its forecast and of the recent units."""
    model = train(units)
    if model is None:
        raise ValueError("nothing was sold in the periods to learn from")
    model.write().save(model_dir)
    error = lambda name: F.sum(F.abs(F.col(name) - F.col("actual_units"))).cast("double")
    return forecast(units, model).agg(error("forecast_units").alias("forecast_error"), error("recent_units").alias("recent_error"))
