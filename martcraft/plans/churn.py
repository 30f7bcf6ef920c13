"""Churn analysis: idle days per buyer against the latest order overall, and its summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.functions.columns import mean, pct, whole_days
from martcraft.operators.shares import top_k
from martcraft.plans.cleaning import CLEAN_ORDERS_SQL, CLEAN_SHOPPERS_SQL
from martcraft.sources.tables import ShopTables


def churn_status_mart(clean_orders: DataFrame, clean_users: DataFrame, at_risk_days: int = 90,
                      churned_days: int = 180) -> DataFrame:
    dated = clean_orders.filter(F.col("order_date").isNotNull())
    latest = dated.agg(F.max("order_date")).scalar()
    per_user = dated.groupBy("user_id").agg(
        F.max("order_date").alias("_last"), F.count("order_id").alias("total_orders"),
        F.sum("actual_amount").alias("_spent"))
    days = whole_days("_last", latest)
    out = per_user.select("user_id", days.alias("days_since_last"), "total_orders",
                          F.col("_spent").cast("double").alias("total_spent"))
    out = out.withColumns({"at_risk": F.col("days_since_last") > at_risk_days,
                           "churned": F.col("days_since_last") > churned_days})
    out = out.withColumn("status", F.when(F.col("churned"), "churned").when(F.col("at_risk"), "at_risk")
                         .otherwise("active"))
    attrs = clean_users.select("user_id", "membership_level", "province")
    return out.join(attrs, "user_id", "left").select(
        "user_id", "days_since_last", "at_risk", "churned", "status", "total_orders", "total_spent",
        "membership_level", "province")


def churn_status(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return t.derived("churn_status", lambda tt: churn_status_mart(tt.clean_orders, tt.clean_users))


def churn_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    cs = t.derived("churn_status", lambda tt: churn_status_mart(tt.clean_orders, tt.clean_users))
    g = cs.groupBy("status").agg(F.count(F.lit(1)).alias("users"))
    buyers = g.select("status", "users", pct(F.col("users"), F.sum("users").over(Window.partitionBy())).alias("pct"))
    shoppers = t.raw("shoppers").select("user_id").distinct()
    never = shoppers.join(t.clean_orders.select("user_id"), "user_id", "left_anti")
    n_shoppers = shoppers.agg(F.count(F.lit(1))).scalar()
    never_row = never.agg(F.count(F.lit(1)).alias("users")).select(
        F.lit("never_ordered").alias("status"), "users", pct(F.col("users"), n_shoppers).alias("pct"))
    return buyers.unionByName(never_row)


def churn_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = churn_status(spark, data_dir)
    g = cs.groupBy("membership_level").agg(
        F.count(F.lit(1)).alias("users"), F.count_if("at_risk").alias("at_risk"),
        F.count_if("churned").alias("churned"),
        mean("days_since_last", 1).alias("mean_days"),
        F.median("days_since_last").alias("median_days"),
        mean("total_spent", 2).alias("mean_spent"))
    return g.select("membership_level", "users", "at_risk", "churned",
                    pct("at_risk", "users").alias("at_risk_pct"), pct("churned", "users").alias("churned_pct"),
                    "mean_days", "median_days", "mean_spent")


def at_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = churn_status(spark, data_dir)

    def summary(df, name):
        return df.agg(
            F.count(F.lit(1)).alias("users"),
            mean("total_spent", 2).alias("mean_spent"),
            mean("total_orders", 2).alias("mean_orders"),
            mean("days_since_last", 1).alias("mean_days"),
        ).select(F.lit(name).alias("group"), "*")

    return summary(cs.filter(F.col("at_risk")), "at_risk").unionByName(summary(cs, "all"))


def risk_by_province(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    cs = churn_status(spark, data_dir).filter(F.col("province").isNotNull())
    g = cs.groupBy("province").agg(F.count_if("at_risk").alias("at_risk"), F.count(F.lit(1)).alias("users"))
    out = g.select("province", "at_risk", "users", pct("at_risk", "users").alias("at_risk_pct"))
    return top_k(out, k, F.desc("at_risk"), "province")


CHURN_STATUS_SQL = ("""
WITH co AS ({clean_orders}), cu AS ({clean_users}),
o AS (SELECT * FROM co WHERE order_date IS NOT NULL),
u AS (SELECT user_id, max(order_date) AS last, count(*) AS n, sum(actual_amount) AS s FROM o GROUP BY user_id),
c AS (SELECT user_id, extract(day FROM ((SELECT max(order_date) FROM o) - last))::INT AS days_since_last, n, s FROM u)
SELECT c.user_id, days_since_last, days_since_last > 90 AS at_risk, days_since_last > 180 AS churned,
       CASE WHEN days_since_last > 180 THEN 'churned' WHEN days_since_last > 90 THEN 'at_risk' ELSE 'active' END AS status,
       n AS total_orders, s::DOUBLE AS total_spent, cu.membership_level, cu.province
FROM c LEFT JOIN cu USING (user_id)
""").replace("{clean_orders}", CLEAN_ORDERS_SQL).replace("{clean_users}", CLEAN_SHOPPERS_SQL)

_CHURN = "WITH cs AS (" + CHURN_STATUS_SQL + ")"

CHURN_SUMMARY_SQL = _CHURN + f""", co AS ({CLEAN_ORDERS_SQL}),
sh AS (SELECT DISTINCT user_id FROM shoppers)
SELECT status, count(*) AS users, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct FROM cs GROUP BY status
UNION ALL
SELECT 'never_ordered', count(*), round(100.0 * count(*) / (SELECT count(*) FROM sh), 2)
FROM sh WHERE NOT EXISTS (SELECT 1 FROM co WHERE co.user_id = sh.user_id)
"""

CHURN_BY_LEVEL_SQL = _CHURN + """
SELECT membership_level, count(*) AS users, count_if(at_risk) AS at_risk, count_if(churned) AS churned,
       round(100.0 * count_if(at_risk) / count(*), 2) AS at_risk_pct,
       round(100.0 * count_if(churned) / count(*), 2) AS churned_pct,
       round(avg(days_since_last), 1) AS mean_days, median(days_since_last) AS median_days,
       round(avg(total_spent), 2) AS mean_spent
FROM cs GROUP BY membership_level
"""

AT_RISK_PROFILE_SQL = _CHURN + """
SELECT 'at_risk' AS "group", count(*) AS users, round(avg(total_spent), 2) AS mean_spent,
       round(avg(total_orders), 2) AS mean_orders, round(avg(days_since_last), 1) AS mean_days
FROM cs WHERE at_risk
UNION ALL
SELECT 'all', count(*), round(avg(total_spent), 2), round(avg(total_orders), 2), round(avg(days_since_last), 1) FROM cs
"""

RISK_BY_PROVINCE_SQL = _CHURN + """
SELECT province, count_if(at_risk) AS at_risk, count(*) AS users,
       round(100.0 * count_if(at_risk) / count(*), 2) AS at_risk_pct
FROM cs WHERE province IS NOT NULL GROUP BY province ORDER BY at_risk DESC, province LIMIT 10
"""
