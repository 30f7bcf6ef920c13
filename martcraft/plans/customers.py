"""Customer marts over the users table: stored snapshot columns and cleaned attributes.

All groupings are over low-cardinality keys (level, band, month, age group);
per-user outputs are narrow projections with no shuffle beyond the one that
removes repeated export rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.config import AGE_GROUPS, DEFAULT_AS_OF
from martcraft.functions.columns import date_lit, mean, month_str, pct, ratio
from martcraft.functions.stats import sample_excess_kurtosis, sample_skewness
from martcraft.operators.shares import top_k, with_share
from martcraft.plans.cleaning import CLEAN_SHOPPERS_SQL, age_group_order
from martcraft.sources.tables import ShopTables

_DISTINCT_USERS = f"""(SELECT user_id, username, real_name, gender, age, province, city,
  CASE WHEN regexp_full_match(registration_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN try_strptime(registration_date, '%Y-%m-%d')::DATE END AS registration_date,
  membership_level, total_orders, total_spent, avg_order_value,
  CASE WHEN regexp_full_match(last_order_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN try_strptime(last_order_date, '%Y-%m-%d')::DATE END AS last_order_date,
  total_reviews, avg_rating_given, account_age_days FROM (SELECT DISTINCT * FROM shoppers))"""


# value bands -------------------------------------------------------------------------

USER_VALUE_BANDS_SQL = f"""
SELECT user_id, real_name, province, membership_level, total_spent, total_orders, account_age_days,
       round(total_spent / nullif(account_age_days, 0), 2)::DOUBLE AS daily_avg_spent,
       CASE WHEN total_spent >= 50000 THEN 'high_value' WHEN total_spent >= 10000 THEN 'mid_value'
            WHEN total_spent >= 1000 THEN 'regular_value' ELSE 'low_value' END AS value_segment
FROM {_DISTINCT_USERS}
"""


def user_value_bands_mart(users: DataFrame, high=50000, mid=10000, regular=1000) -> DataFrame:
    spent = F.col("total_spent")
    segment = (F.when(spent >= high, "high_value").when(spent >= mid, "mid_value")
               .when(spent >= regular, "regular_value").otherwise("low_value"))
    return users.select(
        "user_id", "real_name", "province", "membership_level", "total_spent", "total_orders",
        "account_age_days",
        ratio("total_spent", "account_age_days", 2).alias("daily_avg_spent"),
        segment.alias("value_segment"))


def user_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_value_bands_mart(ShopTables(spark, data_dir).users)


# top spenders -------------------------------------------------------------------------

TOP_SPENDERS_SQL = f"""
SELECT user_id, real_name, province, membership_level, total_orders, total_spent, avg_order_value,
       last_order_date, datediff('day', last_order_date, DATE '2026-07-31')::INT AS days_since_last_order
FROM {_DISTINCT_USERS} ORDER BY total_spent DESC NULLS LAST, user_id LIMIT 10
"""


def top_spenders_mart(users: DataFrame, k: int = 10, as_of=DEFAULT_AS_OF) -> DataFrame:
    out = users.select(
        "user_id", "real_name", "province", "membership_level", "total_orders", "total_spent",
        "avg_order_value", "last_order_date",
        F.datediff(date_lit(as_of), F.col("last_order_date")).alias("days_since_last_order"))
    return top_k(out, k, F.desc_nulls_last("total_spent"), "user_id")


def top_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_spenders_mart(ShopTables(spark, data_dir).users)


# order frequency, repeat rates --------------------------------------------------------

ORDER_FREQUENCY_BANDS_SQL = f"""
WITH b AS (SELECT *, CASE WHEN total_orders = 1 THEN '1' WHEN total_orders = 2 THEN '2'
    WHEN total_orders <= 5 THEN '3-5' WHEN total_orders <= 10 THEN '6-10'
    WHEN total_orders <= 20 THEN '11-20' ELSE '21+' END AS band
  FROM {_DISTINCT_USERS} WHERE total_orders > 0)
SELECT band, min(total_orders) AS band_min, count(*) AS users,
       round(100 * count(*) / sum(count(*)) OVER (), 2) AS pct, round(avg(total_spent), 2) AS avg_spent
FROM b GROUP BY band
"""


def order_frequency_bands_mart(users: DataFrame) -> DataFrame:
    n = F.col("total_orders")
    band = (F.when(n == 1, "1").when(n == 2, "2").when(n <= 5, "3-5").when(n <= 10, "6-10")
            .when(n <= 20, "11-20").otherwise("21+"))
    g = (users.filter(n > 0).groupBy(band.alias("band"))
         .agg(F.min(n).alias("band_min"), F.count(F.lit(1)).alias("users"),
              mean("total_spent", 2).alias("avg_spent")))
    return with_share(g, "users").select("band", "band_min", "users", "pct", "avg_spent").orderBy("band_min")


def order_frequency_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_frequency_bands_mart(ShopTables(spark, data_dir).users)


REPEAT_PURCHASE_RATE_SQL = f"""
SELECT count(*) AS buyers, sum(CASE WHEN total_orders >= 2 THEN 1 ELSE 0 END) AS repeat_buyers,
       round(100 * sum(CASE WHEN total_orders >= 2 THEN 1 ELSE 0 END) / count(*), 2) AS repeat_pct,
       sum(CASE WHEN total_orders >= 5 THEN 1 ELSE 0 END) AS frequent_buyers,
       round(100 * sum(CASE WHEN total_orders >= 5 THEN 1 ELSE 0 END) / count(*), 2) AS frequent_pct,
       sum(CASE WHEN total_orders = 1 THEN 1 ELSE 0 END) AS one_time
FROM {_DISTINCT_USERS} WHERE total_orders > 0
"""


def repeat_purchase_rate_mart(users: DataFrame) -> DataFrame:
    n = F.col("total_orders")

    def flag_sum(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return users.filter(n > 0).agg(
        F.count(F.lit(1)).alias("buyers"),
        flag_sum(n >= 2).alias("repeat_buyers"),
        flag_sum(n >= 5).alias("frequent_buyers"),
        flag_sum(n == 1).alias("one_time")).select(
        "buyers", "repeat_buyers", pct("repeat_buyers", "buyers").alias("repeat_pct"),
        "frequent_buyers", pct("frequent_buyers", "buyers").alias("frequent_pct"), "one_time")


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_purchase_rate_mart(ShopTables(spark, data_dir).users)


REPEAT_RATE_BY_LEVEL_SQL = f"""
SELECT membership_level, count(*) AS buyers, count(*) FILTER (WHERE total_orders >= 2) AS repeat_buyers,
       round(100 * count(*) FILTER (WHERE total_orders >= 2) / count(*), 2) AS repeat_pct,
       round(avg(total_orders), 1) AS avg_orders, round(avg(total_spent), 2) AS avg_spent
FROM {_DISTINCT_USERS} WHERE total_orders > 0 GROUP BY membership_level
"""


def repeat_rate_by_level_mart(users: DataFrame) -> DataFrame:
    n = F.col("total_orders")
    g = users.filter(n > 0).groupBy("membership_level").agg(
        F.count(F.lit(1)).alias("buyers"), F.count_if(n >= 2).alias("repeat_buyers"),
        mean(n, 1).alias("avg_orders"),
        mean("total_spent", 2).alias("avg_spent"))
    return g.select("membership_level", "buyers", "repeat_buyers",
                    pct("repeat_buyers", "buyers").alias("repeat_pct"), "avg_orders", "avg_spent")


def repeat_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_rate_by_level_mart(ShopTables(spark, data_dir).users)


# registration cohorts ---------------------------------------------------------------------

REGISTRATION_COHORT_SUMMARY_SQL = f"""
SELECT strftime(registration_date, '%Y-%m') AS month, count(*) AS users,
       round(100 * count(*) FILTER (WHERE total_orders > 0) / count(*), 2) AS conversion_pct,
       round(avg(total_spent), 2) AS avg_spent, round(avg(total_orders), 2) AS avg_orders,
       round(avg(total_reviews), 2) AS avg_reviews, round(avg(avg_rating_given) + 1e-9, 2) AS avg_rating_given
FROM {_DISTINCT_USERS} GROUP BY 1
"""


def registration_cohort_summary_mart(users: DataFrame) -> DataFrame:
    g = users.groupBy(month_str("registration_date").alias("month")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("total_orders") > 0).alias("_buyers"),
        mean("total_spent", 2).alias("avg_spent"),
        mean("total_orders", 2).alias("avg_orders"),
        mean("total_reviews", 2).alias("avg_reviews"),
        mean("avg_rating_given", 2).alias("avg_rating_given"))
    return g.select("month", "users", pct("_buyers", "users").alias("conversion_pct"),
                    "avg_spent", "avg_orders", "avg_reviews", "avg_rating_given").orderBy("month")


def registration_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return registration_cohort_summary_mart(ShopTables(spark, data_dir).users)


# cleaned-user profiles -----------------------------------------------------------------

LEVEL_USER_PROFILE_SQL = f"""
SELECT membership_level, count(*) AS users, round(avg(age), 1) AS avg_age,
       round(avg(total_spent), 2) AS avg_spent, round(100 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM ({CLEAN_SHOPPERS_SQL}) GROUP BY membership_level
"""


def level_user_profile_mart(clean_users: DataFrame) -> DataFrame:
    g = clean_users.groupBy("membership_level").agg(
        F.count(F.lit(1)).alias("users"),
        mean("age", 1).alias("avg_age"),
        mean("total_spent", 2).alias("avg_spent"))
    return with_share(g, "users").orderBy(F.desc("users"))


def level_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_user_profile_mart(ShopTables(spark, data_dir).clean_users)


AGE_DISTRIBUTION_STATS_SQL = f"""
SELECT count(age) AS n, avg(age) AS mean, stddev_samp(age) AS std, min(age) AS min,
       quantile_cont(age, 0.25) AS q25, quantile_cont(age, 0.5) AS median, quantile_cont(age, 0.75) AS q75,
       max(age) AS max, skewness(age) AS skewness, kurtosis(age) AS kurtosis
FROM ({CLEAN_SHOPPERS_SQL})
"""


def age_distribution_stats_mart(clean_users: DataFrame) -> DataFrame:
    qs = F.percentile("age", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return clean_users.agg(
        F.count("age").alias("n"), F.avg("age").alias("mean"), F.stddev_samp("age").alias("std"),
        F.min("age").alias("min"), qs.alias("_q"), F.max("age").alias("max"),
        sample_skewness("age").alias("skewness"),
        sample_excess_kurtosis("age").alias("kurtosis")).select(
        "n", "mean", "std", "min", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q75"), "max", "skewness", "kurtosis")


def age_distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_distribution_stats_mart(ShopTables(spark, data_dir).clean_users)


AGE_GROUP_COUNTS_SQL = f"""
SELECT age_group, CASE age_group {" ".join(f"WHEN '{g}' THEN {i}" for i, (g, _, _) in enumerate(AGE_GROUPS, 1))}
       END AS group_order, count(*) AS users, round(100 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM ({CLEAN_SHOPPERS_SQL}) WHERE age_group IS NOT NULL GROUP BY age_group
"""


def age_group_counts_mart(clean_users: DataFrame) -> DataFrame:
    g = (clean_users.filter(F.col("age_group").isNotNull()).groupBy("age_group")
         .agg(F.count(F.lit(1)).alias("users")))
    return with_share(g, "users").select(
        "age_group", age_group_order(F.col("age_group")).alias("group_order"), "users", "pct"
    ).orderBy("group_order")


def age_group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_group_counts_mart(ShopTables(spark, data_dir).clean_users)


MONTHLY_NEW_USERS_SQL = f"""
WITH m AS (SELECT strftime(registration_date, '%Y-%m') AS month, count(*) AS new_users
           FROM ({CLEAN_SHOPPERS_SQL}) WHERE registration_date IS NOT NULL GROUP BY 1)
SELECT month, new_users, avg(new_users) OVER () AS mean_new_users,
       new_users = max(new_users) OVER () AS is_peak FROM m
"""


def monthly_new_users_mart(clean_users: DataFrame) -> DataFrame:
    g = (clean_users.filter(F.col("registration_date").isNotNull())
         .groupBy(month_str("registration_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("new_users")))
    every = Window.partitionBy()
    return g.select("month", "new_users",
                    F.avg("new_users").over(every).alias("mean_new_users"),
                    (F.col("new_users") == F.max("new_users").over(every)).alias("is_peak")).orderBy("month")


def monthly_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_new_users_mart(ShopTables(spark, data_dir).clean_users)


LEVEL_GENDER_LEVELS = ("regular", "silver", "gold", "diamond")
LEVEL_GENDER_GENDERS = ("male", "female")

LEVEL_GENDER_SPEND_SQL = f"""
WITH dim AS (SELECT * FROM (VALUES ('regular', 1), ('silver', 2), ('gold', 3), ('diamond', 4)) l(membership_level, level_order),
             (VALUES ('male'), ('female')) g(gender)),
agg AS (SELECT membership_level, gender, avg(total_spent) AS mean_spent FROM ({CLEAN_SHOPPERS_SQL})
        WHERE gender IN ('male', 'female') GROUP BY 1, 2)
SELECT dim.membership_level, level_order, dim.gender, mean_spent::DOUBLE AS mean_spent
FROM dim LEFT JOIN agg USING (membership_level, gender)
"""


def level_gender_spend_mart(clean_users: DataFrame) -> DataFrame:
    """Mean stored spend per (level, gender) over a fixed 4 x 2 label grid.

    The grid is an eight-row literal dimension; the aggregate has at most one
    row per (level, gender), so the join is between two tiny inputs.
    """
    spark = clean_users.sparkSession
    dim = spark.createDataFrame(
        [(lvl, i, g) for i, lvl in enumerate(LEVEL_GENDER_LEVELS, 1) for g in LEVEL_GENDER_GENDERS],
        "membership_level string, level_order int, gender string")
    agg = (clean_users.filter(F.col("gender").isin(*LEVEL_GENDER_GENDERS))
           .groupBy("membership_level", "gender")
           .agg(F.avg("total_spent").cast("double").alias("mean_spent")))
    return (dim.join(agg, ["membership_level", "gender"], "left")
            .select("membership_level", "level_order", "gender", "mean_spent")
            .orderBy("level_order", F.desc("gender")))


def level_gender_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_gender_spend_mart(ShopTables(spark, data_dir).clean_users)
