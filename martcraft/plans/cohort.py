"""First-order cohorts and their monthly retention.

Activity is reduced to distinct (user, month) pairs before it meets the
cohort table, and the dense cohort x month grid is generated per cohort with
``sequence`` (12 cohorts times the months since each), so no label sets are
cross-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.functions.columns import mean, pct
from martcraft.plans.cleaning import CLEAN_ORDERS_SQL
from martcraft.sources.tables import ShopTables


def cohort_retention_mart(clean_orders: DataFrame, top_cohorts: int = 12) -> DataFrame:
    dated = clean_orders.filter(F.col("order_date").isNotNull())
    month = F.to_date(F.concat(F.col("order_month"), F.lit("-01")))
    activity = dated.select("user_id", month.alias("month")).distinct()
    first = activity.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    rank = F.row_number().over(Window.orderBy(F.desc("cohort_size"), "cohort"))
    kept = sizes.withColumn("_r", rank).filter(F.col("_r") <= top_cohorts).drop("_r")
    last_month = activity.agg(F.max("month")).scalar()
    grid = kept.select("cohort", "cohort_size", F.explode(F.sequence(
        F.col("cohort"), last_month, F.expr("INTERVAL 1 MONTH"))).alias("month"))
    active = (activity.join(first.join(kept.select("cohort"), "cohort", "left_semi"), "user_id", "inner")
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active")))
    out = grid.join(active, ["cohort", "month"], "left").fillna({"active": 0})
    return out.select(
        F.date_format("cohort", "yyyy-MM").alias("cohort"), F.date_format("month", "yyyy-MM").alias("order_month"),
        F.months_between("month", "cohort").cast("int").alias("age_months"), "cohort_size",
        F.col("active").cast("bigint").alias("active"),
        pct("active", "cohort_size").alias("retention_pct")).orderBy("cohort", "order_month")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return t.derived("cohort_retention", lambda tt: cohort_retention_mart(tt.clean_orders))


def retention_by_period_mart(retention: DataFrame) -> DataFrame:
    return (retention.groupBy("age_months")
            .agg(mean("retention_pct", 2).alias("mean_retention_pct"),
                 F.count(F.lit(1)).alias("cohorts"))
            .orderBy("age_months"))


def retention_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return retention_by_period_mart(cohort_retention(spark, data_dir))


COHORT_RETENTION_SQL = """
WITH co AS ({clean_orders}),
a AS (SELECT DISTINCT user_id, strptime(order_month || '-01', '%Y-%m-%d')::DATE AS m FROM co WHERE order_date IS NOT NULL),
f AS (SELECT user_id, min(m) AS cohort FROM a GROUP BY user_id),
s AS (SELECT cohort, count(*) AS size FROM f GROUP BY cohort),
k AS (SELECT * FROM s ORDER BY size DESC, cohort LIMIT 12),
g AS (SELECT cohort, size, unnest(generate_series(cohort, (SELECT max(m) FROM a), INTERVAL 1 MONTH))::DATE AS m FROM k),
act AS (SELECT f.cohort, a.m, count(*) AS active FROM a JOIN f USING (user_id) GROUP BY 1, 2)
SELECT strftime(g.cohort, '%Y-%m') AS cohort, strftime(g.m, '%Y-%m') AS order_month,
       datediff('month', g.cohort, g.m)::INT AS age_months, size AS cohort_size, coalesce(active, 0) AS active,
       round(100 * coalesce(active, 0) / size, 2) AS retention_pct
FROM g LEFT JOIN act ON act.cohort = g.cohort AND act.m = g.m
""".replace("{clean_orders}", CLEAN_ORDERS_SQL)

RETENTION_BY_PERIOD_SQL = f"""
WITH c AS ({COHORT_RETENTION_SQL})
SELECT age_months, round(avg(retention_pct), 2) AS mean_retention_pct, count(*) AS cohorts
FROM c GROUP BY age_months
"""
