"""Apply a delivery of multi-line orders to the orders, lines and users tables.

An order enters with all its lines or not at all.  Orders already stored are
skipped, so applying a batch again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.functions.columns import ratio
from martcraft.plans.maintenance import apply_orders
from martcraft.sources import sinks
from martcraft.sources.schemas import RAW_SCHEMAS
from martcraft.sources.tables import ShopTables

APPLY_MULTI_LINE_ORDER_SQL = """
WITH b AS (SELECT DISTINCT ON (order_id) * FROM incoming_orders),
l AS (SELECT DISTINCT ON (item_id) * FROM incoming_order_lines WHERE order_id IN (SELECT order_id FROM b)),
s AS (SELECT order_id, count(*) AS lines, sum(coalesce(quantity, 0) * coalesce(unit_price, 0)) AS gross,
             sum(coalesce(quantity, 0) * coalesce(unit_price, 0) * coalesce(discount, 0)) AS off,
             bool_or(product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)) AS odd FROM l GROUP BY order_id),
r AS (SELECT b.*, coalesce(lines, 0) AS lines, coalesce(gross, 0) AS gross, coalesce(off, 0) AS off,
             CASE WHEN b.order_id IN (SELECT order_id FROM shop_orders) THEN 'existing_order'
                  WHEN b.user_id IS NULL OR b.user_id NOT IN (SELECT user_id FROM shoppers) THEN 'unknown_user'
                  WHEN odd THEN 'unknown_product' ELSE 'applied' END AS result FROM b LEFT JOIN s ON s.order_id = b.order_id),
u AS (SELECT user_id, coalesce(any_value(total_orders), 0) + max(n) AS orders, coalesce(any_value(total_spent), 0) + max(paid) AS spent
      FROM shoppers JOIN (SELECT user_id, count(*) AS n, coalesce(sum(actual_amount), 0) AS paid FROM r WHERE result = 'applied'
                          GROUP BY user_id) USING (user_id) GROUP BY user_id)
SELECT r.order_id, r.user_id, result, lines, gross::DECIMAL(30,2) AS line_gross, off::DECIMAL(30,4) AS line_discount,
       coalesce(total_amount, 0) = gross AND coalesce(discount_amount, 0) = round(off, 2)
       AND coalesce(actual_amount, 0) = coalesce(total_amount, 0) - coalesce(discount_amount, 0) + coalesce(shipping_cost, 0) AS amounts_match,
       CASE WHEN result = 'applied' THEN orders END::INT AS user_total_orders,
       CASE WHEN result = 'applied' THEN spent END::DECIMAL(12,2) AS user_total_spent,
       CASE WHEN result = 'applied' THEN round(spent / orders + 1e-9, 2) END::DECIMAL(10,2) AS user_avg_order_value
FROM r LEFT JOIN u ON u.user_id = r.user_id
"""


def _known(table: DataFrame, key: str, flag: str) -> DataFrame:
    return table.select(key).distinct().withColumn(flag, F.lit(True))


def judge_orders(users: DataFrame, products: DataFrame, orders: DataFrame, batch: DataFrame, lines: DataFrame) -> DataFrame:
    """Every order of the batch once, with ``result``, its lines' sums and whether its amounts agree with them."""
    zero = lambda c: F.coalesce(c, F.lit(0))
    gross = zero("quantity") * zero("unit_price")
    summed = (lines.dropDuplicates(["item_id"]).join(_known(products, "product_id", "_listed"), "product_id", "left")
              .groupBy("order_id").agg(
                  F.count(F.lit(1)).alias("_lines"), F.sum(gross).alias("_gross"), F.sum(gross * zero("discount")).alias("_off"),
                  F.max(F.col("_listed").isNull()).alias("_unlisted")))
    found = (batch.dropDuplicates(["order_id"]).join(summed, "order_id", "left")
             .join(_known(orders, "order_id", "_stored"), "order_id", "left")
             .join(_known(users, "user_id", "_registered"), "user_id", "left"))
    result = (F.when(F.col("_stored"), "existing_order").when(F.col("_registered").isNull(), "unknown_user")
              .when(F.col("_unlisted"), "unknown_product").otherwise("applied"))
    judged = found.select(*batch.columns, result.alias("result"), zero("_lines").alias("lines"),
                          zero("_gross").cast("decimal(30,2)").alias("line_gross"), zero("_off").cast("decimal(30,4)").alias("line_discount"))
    paid = zero("total_amount") - zero("discount_amount") + zero("shipping_cost")
    return judged.withColumn("amounts_match", (zero("total_amount") == F.col("line_gross")) & (zero("actual_amount") == paid)
                             & (zero("discount_amount") == F.round("line_discount", 2)))


def report_batch(users: DataFrame, judged: DataFrame) -> DataFrame:
    """The judged orders with the totals that their buyers have after the batch."""
    new = (judged.filter("result = 'applied'").groupBy("user_id")
           .agg(F.count(F.lit(1)).alias("_n"), F.coalesce(F.sum("actual_amount"), F.lit(0)).alias("_paid")))
    orders = F.coalesce("total_orders", F.lit(0)) + F.col("_n")
    spent = F.coalesce("total_spent", F.lit(0)) + F.col("_paid")
    totals = users.join(new, "user_id").select(
        "user_id", F.lit("applied").alias("result"), orders.cast("int").alias("user_total_orders"),
        spent.cast("decimal(12,2)").alias("user_total_spent"), ratio(spent, orders, 2).cast("decimal(10,2)").alias("user_avg_order_value"))
    return judged.join(totals, ["user_id", "result"], "left").select(
        "order_id", "user_id", "result", "lines", "line_gross", "line_discount", "amounts_match",
        "user_total_orders", "user_total_spent", "user_avg_order_value")


def run_order_batch(users: DataFrame, products: DataFrame, orders: DataFrame, order_lines: DataFrame, batch: DataFrame,
                    lines: DataFrame, root: str, version: str) -> DataFrame:
    """Publish new versions of orders, lines and users together; return the batch's report."""
    judged = judge_orders(users, products, orders, batch, lines)
    applied = judged.filter("result = 'applied'")
    rolled = apply_orders(users, applied).drop("changed")
    own = lines.dropDuplicates(["item_id"]).join(applied.select("order_id"), "order_id", "left_semi")
    sinks.publish_version({
        "orders": orders.unionByName(applied.select(*orders.columns)),
        "order_lines": order_lines.unionByName(own.select(*order_lines.columns)),
        "users": users.drop(*rolled.columns[1:]).join(rolled, "user_id")}, root, version)
    return report_batch(users, judged)


def apply_multi_line_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the incoming delivery of orders does: applied, rejected and mismatching orders, and the buyers' new totals."""
    t = ShopTables(spark, data_dir)
    incoming = lambda name, like: spark.read.schema(RAW_SCHEMAS[like]).parquet(t.path(name))
    judged = judge_orders(t.users, t.products, t.orders, incoming("incoming_orders", "shop_orders"),
                          incoming("incoming_order_lines", "order_lines"))
    return report_batch(t.users, judged)
