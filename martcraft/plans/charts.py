"""Chart datasets: age histogram, age density curve and a seeded price-rating sample with its fit.

These produce the numbers behind the charts; rendering is left to the
consumer.  Global statistics (min, max, n, standard deviation) are computed by
one aggregation; the fixed grids (35 bins, 300 points) are generated from that
one-row result with ``sequence`` and ``explode``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.operators.shares import top_k
from martcraft.plans.cleaning import CLEAN_SHOPPERS_SQL
from martcraft.sources.tables import ShopTables


def age_histogram_mart(clean_users: DataFrame, bins: int = 35) -> DataFrame:
    ages = clean_users.filter(F.col("age").isNotNull()).select(F.col("age").cast("double").alias("age"))
    stats = ages.agg(F.min("age").alias("lo"), F.max("age").alias("hi"), F.count(F.lit(1)).alias("n"))
    width = F.when(F.col("hi") > F.col("lo"), (F.col("hi") - F.col("lo")) / bins).otherwise(F.lit(1.0))
    stats = stats.withColumn("width", width)
    lo, w = stats.select("lo").scalar(), stats.select("width").scalar()
    idx = F.least(F.floor((F.col("age") - lo) / w).cast("int"), F.lit(bins - 1))
    counts = ages.groupBy(idx.alias("bin")).agg(F.count(F.lit(1)).alias("users"))
    grid = stats.filter(F.col("n") > 0).select(
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"), "lo", "width", "n")
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
                    (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
                    F.coalesce(F.col("users"), F.lit(0)).cast("bigint").alias("users"),
                    (F.coalesce(F.col("users"), F.lit(0)) / (F.col("n") * F.col("width"))).alias("density"))
            .orderBy("bin"))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_histogram_mart(ShopTables(spark, data_dir).clean_users)


def age_density_mart(clean_users: DataFrame, points: int = 300, bandwidth_factor: float = 0.3) -> DataFrame:
    """Gaussian kernel density of ages on an evenly spaced grid.

    Ages are integers, so they are first reduced to (age, count) pairs (at most
    the number of distinct ages); the grid row then sums count-weighted kernels
    over that short array with the ``aggregate`` higher-order function.
    """
    ages = clean_users.filter(F.col("age").isNotNull())
    values = ages.groupBy(F.col("age").cast("double").alias("a")).agg(F.count(F.lit(1)).alias("c"))
    stats = values.agg(
        F.min("a").alias("lo"), F.max("a").alias("hi"), F.sum("c").alias("n"),
        F.collect_list(F.struct("a", "c")).alias("vals"),
        (F.sum(F.col("c") * F.col("a")) / F.sum("c")).alias("mean"),
        F.sum(F.col("c") * F.col("a") * F.col("a")).alias("s2"))
    var = (F.col("s2") - F.col("n") * F.col("mean") * F.col("mean")) / (F.col("n") - 1)
    stats = stats.withColumn("h", F.lit(bandwidth_factor) * F.sqrt(F.greatest(var, F.lit(0.0))))
    step = F.when(F.lit(points) > 1, (F.col("hi") - F.col("lo")) / (points - 1)).otherwise(F.lit(0.0))
    grid = stats.filter(F.col("n") > 1).select(
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("j"), "lo", "h", "n", "vals", step.alias("step"))
    x = F.col("lo") + F.col("j") * F.col("step")
    norm = F.lit(1.0 / math.sqrt(2 * math.pi))
    kernel_sum = F.aggregate(
        "vals", F.lit(0.0),
        lambda acc, v: acc + v["c"] * F.exp(-F.pow((x - v["a"]) / F.col("h"), 2) / 2) * norm)
    return grid.select(F.col("j").cast("int").alias("j"), x.alias("x"),
                       (kernel_sum / (F.col("n") * F.col("h"))).alias("density")).orderBy("j")


def age_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_density_mart(ShopTables(spark, data_dir).clean_users)


def price_rating_sample_mart(clean_products: DataFrame, n: int = 2000, seed: int = 42) -> DataFrame:
    """A reproducible sample of products and the least-squares line of rating on price.

    Products are ordered by a seeded hash of their id and the first ``n`` kept,
    so reruns (and task retries) pick the same rows; the fit runs over the
    sample only (at most ``n`` rows).
    """
    candidates = clean_products.filter(F.col("price").isNotNull() & F.col("rating_avg").isNotNull()).select(
        "product_id", F.col("price").cast("double").alias("price"),
        F.col("rating_avg").cast("double").alias("rating_avg"),
        F.xxhash64(F.col("product_id"), F.lit(seed)).alias("_h"))
    sample = top_k(candidates, n, "_h", "product_id")
    every = Window.partitionBy()
    slope = F.regr_slope("rating_avg", "price").over(every)
    icpt = F.regr_intercept("rating_avg", "price").over(every)
    varies = F.stddev_pop("price").over(every) > 0
    return sample.select("product_id", "price", "rating_avg",
                         F.when(varies, icpt + slope * F.col("price")).alias("fitted"))


def price_rating_sample_fit(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return price_rating_sample_mart(ShopTables(spark, data_dir).clean_products, seed=seed)

AGE_HISTOGRAM_SQL = """
WITH a AS (SELECT age::DOUBLE AS age FROM ({clean_users}) WHERE age IS NOT NULL),
s AS (SELECT min(age) AS lo, count(*) AS n,
             CASE WHEN max(age) > min(age) THEN (max(age) - min(age)) / 35 ELSE 1.0 END AS width FROM a),
c AS (SELECT least(floor((a.age - s.lo) / s.width)::INT, 34) AS bin, count(*) AS users FROM a CROSS JOIN s GROUP BY 1),
g AS (SELECT unnest(range(0, 35))::INT AS bin, lo, width, n FROM s WHERE n > 0)
SELECT g.bin, lo + g.bin * width AS lower, lo + (g.bin + 1) * width AS upper, coalesce(c.users, 0) AS users,
       coalesce(c.users, 0) / (n * width) AS density
FROM g LEFT JOIN c ON c.bin = g.bin
""".replace("{clean_users}", CLEAN_SHOPPERS_SQL)
