"""Buyer activity by month: who buys at which level, and who is new, stays, returns or lapses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.config import VALID_ORDER_STATUSES
from martcraft.functions.columns import month_str, pct
from martcraft.plans.cleaning import CLEAN_SHOPPERS_SQL
from martcraft.sources.tables import ShopTables

MONTHLY_ACTIVE_BUYERS_BY_LEVEL_SQL = f"""
WITH b AS (SELECT strftime(order_date, '%Y-%m') AS month, user_id, count(*) AS n FROM shop_orders
           WHERE order_status IN ('completed', 'shipped', 'to_ship') AND order_date IS NOT NULL GROUP BY ALL)
SELECT month, u.membership_level, count(*) AS buyers, sum(n)::BIGINT AS orders,
       round(100 * count(*) / sum(count(*)) OVER (PARTITION BY month), 2) AS pct
FROM b LEFT JOIN ({CLEAN_SHOPPERS_SQL}) u USING (user_id) GROUP BY month, u.membership_level
"""


def active_buyers_by_level(orders: DataFrame, clean_users: DataFrame) -> DataFrame:
    valid = orders.filter(F.col("order_status").isin(*VALID_ORDER_STATUSES) & F.col("order_date").isNotNull())
    buyers = valid.groupBy(month_str("order_date").alias("month"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (buyers.join(clean_users.select("user_id", "membership_level"), "user_id", "left")
              .groupBy("month", "membership_level")
              .agg(F.count(F.lit(1)).alias("buyers"), F.sum("n").cast("bigint").alias("orders")))
    return counts.withColumn("pct", pct("buyers", F.sum("buyers").over(Window.partitionBy("month"))))


def monthly_active_buyers_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyers and their valid orders per month and present membership level."""
    t = ShopTables(spark, data_dir)
    return active_buyers_by_level(t.raw("shop_orders"), t.clean_users)


BUYER_LIFECYCLE_SQL = """
WITH a AS (SELECT DISTINCT user_id, date_trunc('month', order_date)::DATE AS m FROM shop_orders WHERE order_date IS NOT NULL),
p AS (SELECT m, lag(m) OVER (PARTITION BY user_id ORDER BY m) AS before, lead(m) OVER (PARTITION BY user_id ORDER BY m) AS after FROM a),
s AS (SELECT unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH))::DATE AS m FROM a)
SELECT strftime(s.m, '%Y-%m') AS month, count(p.m) AS active, count(*) FILTER (WHERE p.m IS NOT NULL AND before IS NULL) AS new_buyers,
       count(*) FILTER (WHERE before = p.m - INTERVAL 1 MONTH) AS retained,
       count(*) FILTER (WHERE before < p.m - INTERVAL 1 MONTH) AS returned,
       (SELECT count(*) FROM p q WHERE q.m = s.m - INTERVAL 1 MONTH AND (q.after IS NULL OR q.after > s.m)) AS lapsed
FROM s LEFT JOIN p ON p.m = s.m GROUP BY s.m
"""


def lifecycle(orders: DataFrame) -> DataFrame:
    """Per calendar month from first to last: active, new, retained, returned and lapsed buyers.

    A buyer's months are compared with each other only, so orders are first
    reduced to one row per buyer and month.
    """
    number = F.year("order_date") * 12 + F.month("order_date") - 1
    months = orders.filter(F.col("order_date").isNotNull()).select("user_id", number.alias("m")).distinct()
    own = Window.partitionBy("user_id").orderBy("m")
    steps = months.withColumns({"before": F.lag("m").over(own), "after": F.lead("m").over(own)})
    here = F.struct("m", F.lit(1).alias("active"), F.col("before").isNull().cast("int").alias("new_buyers"),
                    F.coalesce(F.col("before") == F.col("m") - 1, F.lit(False)).cast("int").alias("retained"),
                    F.coalesce(F.col("before") < F.col("m") - 1, F.lit(False)).cast("int").alias("returned"),
                    F.lit(0).alias("lapsed"))
    gone = F.coalesce(F.col("after") != F.col("m") + 1, F.lit(True)).cast("int")
    nothing = [F.lit(0).alias(c) for c in ("active", "new_buyers", "retained", "returned")]
    then = F.struct((F.col("m") + 1).alias("m"), *nothing, gone.alias("lapsed"))
    span = months.agg(F.min("m").alias("low"), F.max("m").alias("high"))
    all_months = span.select(F.explode(F.sequence("low", "high")).alias("m"))
    counted = steps.select(F.inline(F.array(here, then))).groupBy("m").agg(
        *[F.sum(c).alias(c) for c in ("active", "new_buyers", "retained", "returned", "lapsed")])
    label = F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"), F.col("m") % 12 + 1)
    return all_months.join(counted, "m", "left").select(
        label.alias("month"), *[F.coalesce(c, F.lit(0)).alias(c) for c in counted.columns[1:]]).orderBy("month")


def buyer_lifecycle_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many buyers each month gains, keeps, wins back and loses."""
    return lifecycle(ShopTables(spark, data_dir).raw("shop_orders"))
