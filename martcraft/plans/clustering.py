"""K-means segmentation of buyers on standardised recency, frequency and monetary value.

Standardisation uses population statistics computed as scalar subqueries.
Training uses MLlib's distributed K-means with several seeded restarts and
keeps the lowest within-cluster cost; final Lloyd rounds move the centers to
the means of their members until they stop moving, so every user is nearest
to its own cluster's mean.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.functions.columns import pct, round_half_up
from martcraft.plans.rfm import rfm_metrics
from martcraft.sources.tables import ShopTables

METRICS = ("recency", "frequency", "monetary")
Z = tuple(f"z_{m}" for m in METRICS)

# Value names by descending mean monetary value; churn risk overrides.
CLUSTER_NAMES = ("high_value", "potential", "general", "low_spend")
CHURN_RISK_NAME = "churn_risk"


def standardise(metrics: DataFrame) -> DataFrame:
    stats = metrics.agg(*[F.avg(m).alias(f"mean_{m}") for m in METRICS],
                        *[F.stddev_pop(m).alias(f"sd_{m}") for m in METRICS]).first()
    cols = {}
    for m in METRICS:
        mean, sd = stats[f"mean_{m}"], stats[f"sd_{m}"]
        cols[f"z_{m}"] = (((F.col(m).cast("double") - F.lit(mean)) / F.lit(sd)) if sd else F.lit(0.0))
    return metrics.withColumns(cols)


def _nearest(centers: list[list[float]]) -> F.Column:
    dist = [sum((F.col(z) - F.lit(c[i])) ** 2 for i, z in enumerate(Z)) for c in centers]
    best = F.lit(0)
    best_d = dist[0]
    for j in range(1, len(dist)):
        closer = dist[j] < best_d
        best = F.when(closer, F.lit(j)).otherwise(best)
        best_d = F.when(closer, dist[j]).otherwise(best_d)
    return best


def _fit_restart(features: DataFrame, k: int, seed: int, max_iter: int):
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features",
                  predictionCol="cluster").fit(features)


def fit_clusters(z: DataFrame, k: int = 4, restarts: int = 10, seed: int = 42, max_iter: int = 100,
                 max_rounds: int = 1000, tolerance: float = 1e-9) -> DataFrame:
    """Assign each row of ``z`` (columns z_recency, z_frequency, z_monetary) a cluster 0..k-1.

    The seeded restarts are independent Spark jobs over one cached feature
    table, so they are submitted concurrently. The best model's centers are
    then refined by Lloyd rounds, each one aggregation of k rows over the
    cached table, until no center moves by more than ``tolerance``; centers
    that still move after ``max_rounds`` raise an error.
    """
    base = z.persist()
    features = VectorAssembler(inputCols=list(Z), outputCol="_features").transform(base.select(*Z)).persist()
    try:
        with ThreadPoolExecutor(max_workers=min(restarts, 4)) as pool:
            models = list(pool.map(lambda r: _fit_restart(features, k, seed + r, max_iter), range(restarts)))
        best = min(models, key=lambda m: m.summary.trainingCost)
        centers = [[float(v) for v in c] for c in best.clusterCenters()]
        for _ in range(max_rounds):
            rows = (base.groupBy(_nearest(centers).alias("_c"))
                    .agg(*[F.avg(zc).alias(zc) for zc in Z]).orderBy("_c").collect())
            moved = [[row[zc] for zc in Z] for row in rows]
            stable = len(moved) == len(centers) and all(
                abs(a - b) <= tolerance for old, new in zip(centers, moved) for a, b in zip(old, new))
            centers = moved
            if stable:
                break
        else:
            raise RuntimeError(f"cluster centers still move after {max_rounds} rounds")
        return z.withColumn("cluster", _nearest(centers).cast("int"))
    finally:
        features.unpersist()
        base.unpersist()


def customer_clusters_mart(clean_orders: DataFrame, restarts: int = 10) -> DataFrame:
    """Cluster of every buyer; a buyer whose amounts are all unknown counts as having spent nothing."""
    z = standardise(rfm_metrics(clean_orders))
    out = fit_clusters(z, restarts=restarts)
    return out.select("user_id", *Z, "cluster", *METRICS)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return t.derived("clusters", lambda tt: customer_clusters_mart(tt.clean_orders)).select(
        "user_id", *Z, "cluster")


def cluster_profile_mart(clusters: DataFrame) -> DataFrame:
    """Per cluster: users, mean R/F/M, share, and a value name.

    Names follow the clusters' mean monetary value (highest first); a cluster
    whose mean recency exceeds twice the median recency of all buyers is
    named churn risk instead.
    """
    median_r = clusters.agg(F.median("recency")).scalar()
    g = clusters.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("users"), F.avg("recency").alias("_r"), F.avg("frequency").alias("_f"),
        F.avg("monetary").alias("_m"))
    every = Window.partitionBy()
    by_m = F.row_number().over(Window.orderBy(F.desc("_m"), "cluster"))
    names = F.array(*[F.lit(n) for n in CLUSTER_NAMES])
    name = F.when(F.col("_r") > median_r * 2, F.lit(CHURN_RISK_NAME)).otherwise(
        F.element_at(names, F.least(by_m, F.lit(len(CLUSTER_NAMES)))))
    return g.select(
        "cluster", "users", round_half_up(F.col("_r").cast("decimal(30,10)"), 2).alias("avg_recency"),
        round_half_up(F.col("_f").cast("decimal(30,10)"), 2).alias("avg_frequency"),
        round_half_up(F.col("_m").cast("decimal(38,10)"), 2).alias("avg_monetary"),
        pct(F.col("users"), F.sum("users").over(every), 1).alias("pct"), name.alias("name")).orderBy("cluster")


def cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return cluster_profile_mart(t.derived("clusters", lambda tt: customer_clusters_mart(tt.clean_orders)))
