"""Buyers and typical order amounts of any range of months, from small stored summaries.

Each month keeps two mergeable sketches, a HyperLogLog of its buyers and a KLL
sketch of the paid amounts.  A range merges the sketches of its months, so a
buyer of several months counts once and no order is read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.functions.columns import month_str
from martcraft.plans.sales import valid_orders
from martcraft.session import shared_dir
from martcraft.sources.tables import ShopTables

#: Sizes of the sketches: 2^14 registers keep the buyers' standard error under 1 %, k = 800 the ranks' error under 0.5 %.
BUYER_REGISTERS_LOG2, AMOUNT_K = 14, 800


def month_summaries(orders: DataFrame) -> DataFrame:
    """One row per month with valid orders: their number and the sketches of buyers and paid amounts."""
    dated = valid_orders(orders).filter(F.col("order_date").isNotNull())
    return dated.groupBy(month_str("order_date").alias("order_month")).agg(
        F.count(F.lit(1)).alias("orders"), F.hll_sketch_agg("user_id", F.lit(BUYER_REGISTERS_LOG2)).alias("buyer_sketch"),
        F.kll_sketch_agg_double(F.col("actual_amount").cast("double"), F.lit(AMOUNT_K)).alias("amount_sketch"),
        F.count("actual_amount").alias("amounts"))


def store_summaries(orders: DataFrame, path: str) -> None:
    """Write the summaries of all months in ``orders``; stored months that aren't among them stay as they are.

    When orders of a month change, pass all orders of that month.
    """
    (month_summaries(orders).repartition("order_month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("order_month").parquet(path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema("orders bigint, buyer_sketch binary, amount_sketch binary, amounts bigint, order_month string")
            .parquet(path))


def ranges(summaries: DataFrame) -> DataFrame:
    """Every range of stored months with its orders, buyers, median and 90th percentile of the paid amount."""
    months = summaries.select("order_month")
    spans = months.select(F.col("order_month").alias("from_month")).join(
        months.select(F.col("order_month").alias("to_month")), F.col("from_month") <= F.col("to_month"))
    held = spans.join(summaries, F.col("order_month").between(F.col("from_month"), F.col("to_month")))
    merged = held.groupBy("from_month", "to_month").agg(
        F.sum("orders").alias("orders"), F.hll_union_agg("buyer_sketch").alias("buyer_sketch"),
        F.kll_merge_agg_double("amount_sketch").alias("amount_sketch"), F.sum("amounts").alias("amounts"))
    amount = lambda q: F.when(F.col("amounts") > 0, F.kll_sketch_get_quantile_double("amount_sketch", F.lit(q)))
    return merged.select("from_month", "to_month", "orders", F.hll_sketch_estimate("buyer_sketch").alias("buyers"),
                         amount(0.5).alias("median_paid"), amount(0.9).alias("p90_paid"))


def order_stats_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the monthly summaries of the shop's orders and answer every range of months from them."""
    path = f"{shared_dir(spark)}/order-summaries-{uuid.uuid4().hex}"
    store_summaries(ShopTables(spark, data_dir).orders, path)
    return ranges(read_summaries(spark, path))
