"""Keep each day's orders, buyers and paid amount current while orders arrive.

The stored totals are those of each day and buyer, so a late order finds its
day, and a buyer of several batches counts once.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.session import shared_dir
from martcraft.sources.schemas import RAW_SCHEMAS
from martcraft.streaming.totals import add_totals, current_totals, run_available, set_aside

TOTALS = "order_day date, user_id bigint, orders bigint, paid decimal(30,2)"

DAILY_SALES_SQL = """
WITH o AS (SELECT order_id, user_id, order_date, actual_amount FROM shop_orders
           UNION ALL SELECT DISTINCT order_id, user_id, order_date, actual_amount FROM incoming_orders
                     WHERE order_id NOT IN (SELECT order_id FROM shop_orders))
SELECT order_date::DATE AS order_day, count(*) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(actual_amount), 0)::DECIMAL(30,2) AS paid
FROM o WHERE order_date IS NOT NULL GROUP BY 1
"""


def arriving_orders(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Stored and incoming orders as one stream in which every order counts once, as stored if it is in both."""
    schema, base = RAW_SCHEMAS["shop_orders"], data_dir.rstrip("/")
    read = lambda name: (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
                         .parquet(f"{base}/{name}.parque[t]"))  # a pattern also reads a lone file
    stored = spark.read.schema(schema).parquet(f"{base}/shop_orders.parquet").select("order_id")
    return read("shop_orders").unionByName(read("incoming_orders").join(stored, "order_id", "left_anti")).dropDuplicates(["order_id"])


def run_daily_sales(orders: DataFrame, state_root: str) -> None:
    """Add all orders that have arrived to the stored totals; those without a date are set aside."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        undated = F.col("order_date").isNull()
        set_aside(batch.filter(undated).withColumn("reason", F.lit("null_order_date")), f"{state_root}/quarantine", batch_id)
        delta = (batch.filter(~undated).groupBy(F.to_date("order_date").alias("order_day"), "user_id")
                 .agg(F.count(F.lit(1)).alias("orders"), F.coalesce(F.sum("actual_amount"), F.lit(0)).cast("decimal(30,2)").alias("paid")))
        add_totals(delta, ["order_day", "user_id"], {"orders": F.sum("orders"), "paid": F.sum("paid")}, f"{state_root}/totals", batch_id)

    run_available(orders, write_batch, f"{state_root}/checkpoint")


def daily_sales(spark: SparkSession, state_root: str) -> DataFrame:
    """Orders, distinct buyers and paid amount of each day so far."""
    totals = current_totals(spark, f"{state_root}/totals", spark.createDataFrame([], TOTALS).schema)
    return totals.groupBy("order_day").agg(F.sum("orders").alias("orders"), F.count("user_id").alias("buyers"),
                                           F.sum("paid").cast("decimal(30,2)").alias("paid"))


def daily_sales_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the orders in ``data_dir``, resuming from its checkpoint, and return the days."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    state_root = f"{shared_dir(spark)}/martcraft/daily_sales_stream/{key}"
    run_daily_sales(arriving_orders(spark, data_dir), state_root)
    return daily_sales(spark, state_root)
