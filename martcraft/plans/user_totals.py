"""Rebuild the order and review totals stored with every user from the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.functions.columns import mean, ratio
from martcraft.sources import sinks
from martcraft.sources.loaders import LOAD_SHOPPERS_SQL
from martcraft.sources.tables import ShopTables

#: The stored totals and their types.
TOTALS = {"total_orders": "int", "total_spent": "decimal(12,2)", "avg_order_value": "decimal(10,2)", "first_order_date": "date",
          "last_order_date": "date", "total_reviews": "int", "avg_rating_given": "decimal(3,1)"}

REBUILD_USER_TOTALS_SQL = f"""
WITH u AS ({LOAD_SHOPPERS_SQL}),
o AS (SELECT user_id, count(*) AS n, sum(coalesce(actual_amount, 0)) AS spent, min(order_date)::DATE AS a, max(order_date)::DATE AS b
      FROM shop_orders GROUP BY 1),
r AS (SELECT user_id, count(*) AS n, round(sum(rating)::DECIMAL(20,4) / count(rating), 1) AS mean FROM reviews GROUP BY 1),
t AS (SELECT u.user_id, coalesce(o.n, 0)::INT AS total_orders, coalesce(spent, 0)::DECIMAL(12,2) AS total_spent,
             coalesce(round(spent / o.n + sign(spent) * 1e-9, 2), 0)::DECIMAL(10,2) AS avg_order_value, a AS first_order_date, b AS last_order_date,
             coalesce(r.n, 0)::INT AS total_reviews, coalesce(mean, 0)::DECIMAL(3,1) AS avg_rating_given
      FROM u LEFT JOIN o ON o.user_id = u.user_id LEFT JOIN r ON r.user_id = u.user_id)
SELECT t.*, {" OR ".join(f"t.{c} IS DISTINCT FROM u.{c}" for c in TOTALS)} AS changed FROM t JOIN u USING (user_id)
"""


def rebuilt_users(users: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """The users table with all totals recomputed, and ``changed`` where a stored value differed."""
    bought = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.sum(F.coalesce("actual_amount", F.lit(0))).alias("total_spent"),
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    bought = bought.withColumn("avg_order_value", ratio("total_spent", "total_orders", 2))
    rated = reviews.groupBy("user_id").agg(F.count(F.lit(1)).alias("total_reviews"), mean("rating", 1).alias("avg_rating_given"))
    stored = users.select("*", F.struct(*TOTALS).alias("_stored")).drop(*TOTALS)
    joined = stored.join(bought, "user_id", "left").join(rated, "user_id", "left")
    value = lambda c, kind: F.col(c).cast(kind) if kind == "date" else F.coalesce(c, F.lit(0)).cast(kind)
    fresh = joined.withColumns({c: value(c, kind) for c, kind in TOTALS.items()})
    same = F.lit(True)
    for c in TOTALS:
        same = same & F.col(c).eqNullSafe(F.col(f"_stored.{c}"))
    return fresh.select(*users.columns, (~same).alias("changed"))


def rebuild_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return rebuilt_users(t.users, t.orders, t.raw("reviews")).select("user_id", *TOTALS, "changed")


def run_rebuild(users: DataFrame, orders: DataFrame, reviews: DataFrame, root: str, version: str) -> DataFrame:
    """Publish the rebuilt users table; report changed users, and orders and reviews of unknown users."""
    rebuilt = rebuilt_users(users, orders, reviews)
    sinks.publish_version({"users": rebuilt.drop("changed")}, root, version)
    strangers = lambda table: table.join(users.select("user_id"), "user_id", "left_anti").agg(F.count(F.lit(1))).scalar()
    return rebuilt.agg(F.count_if("changed").alias("changed_users")).select(
        "changed_users", strangers(orders).alias("orders_of_unknown_users"), strangers(reviews).alias("reviews_of_unknown_users"))
