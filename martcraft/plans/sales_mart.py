"""Monthly category sales that a delivery brings up to date, month by month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.operators.ranking import kept_rows
from martcraft.plans import delivery
from martcraft.session import shared_dir
from martcraft.sources.tables import ShopTables

MART = "category string, units bigint, revenue decimal(30,2), order_month string"


def category_months(facts: DataFrame) -> DataFrame:
    """Units and revenue per order month and category, null being a category too."""
    return facts.filter(F.col("order_month").isNotNull()).groupBy("category", "order_month").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("bigint").alias("units"),
        F.coalesce(F.sum("line_total"), F.lit(0)).cast("decimal(30,2)").alias("revenue")).select("category", "units", "revenue", "order_month")


def touched_months(facts: DataFrame, judged: dict[str, DataFrame]) -> DataFrame:
    """Months with lines that the delivery adds, or whose product it adds or changes."""
    accepted = lambda name, key: judged[name].filter(F.col("result").isin("inserted", "updated")).select(key).distinct()
    found = facts.join(accepted("order_lines", "item_id"), "item_id", "left_semi").select("order_month").unionByName(
        facts.join(accepted("products", "product_id"), "product_id", "left_semi").select("order_month"))
    return found.filter(F.col("order_month").isNotNull()).distinct()


def write_mart(mart: DataFrame, path: str) -> None:
    """Replace the months that ``mart`` holds; all others stay as they are."""
    (mart.repartition("order_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month").parquet(path))


def refresh(spark: SparkSession, path: str, facts: DataFrame, judged: dict[str, DataFrame]) -> DataFrame:
    """Recompute the touched months of the mart at ``path`` from the new sales fact, and report old and new values."""
    before = kept_rows(spark.read.schema(MART).parquet(path))
    months = kept_rows(touched_months(facts, judged))
    write_mart(category_months(facts.join(months, "order_month", "left_semi")), path)
    spark.catalog.refreshByPath(path)
    old = before.select(F.col("order_month").alias("_month"), F.col("category").alias("_category"),
                        F.col("units").alias("units_before"), F.col("revenue").alias("revenue_before"))
    same = (F.col("order_month") == F.col("_month")) & F.col("category").eqNullSafe(F.col("_category"))
    value = lambda name: F.coalesce(name, F.lit(0)).cast("bigint" if "units" in name else "decimal(30,2)").alias(name)
    both = spark.read.schema(MART).parquet(path).join(old, same, "full").select(
        F.coalesce("order_month", "_month").alias("order_month"),
        F.when(F.col("order_month").isNull(), F.col("_category")).otherwise(F.col("category")).alias("category"),
        *map(value, ("units", "revenue", "units_before", "revenue_before")))
    return both.withColumn("changed", (F.col("units") != F.col("units_before")) | (F.col("revenue") != F.col("revenue_before")))


def refresh_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the delivery beside the stored tables and bring the monthly category sales up to date."""
    root = f"{shared_dir(spark)}/sales-mart-{uuid.uuid4().hex}"
    write_mart(category_months(ShopTables(spark, data_dir).order_facts), f"{root}/mart")
    stored, delivered = delivery.tables(spark, data_dir)
    judged = delivery.publish_delivery(stored, delivered, root, "v1")
    after = ShopTables(spark, f"{root}/v1", {name: f"{root}/v1/{name}" for name in stored})
    return refresh(spark, f"{root}/mart", after.order_facts, judged)
