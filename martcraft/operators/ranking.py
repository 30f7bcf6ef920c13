"""Exact global ranking without a single-partition window.

``Window.orderBy(...)`` with no partition moves every row into one task.  The
rank here is computed in parallel:

1. range-partition the rows on the (unique) sort key, so partition i holds a
   contiguous key range; ties on the leading metric are split by the unique
   tie-break column, so a hot metric value spreads over many partitions;
2. sort within each partition and read each row's position from
   ``monotonically_increasing_id`` (partition index in the upper bits, row
   position in the lower 33 bits);
3. count rows per partition (one small aggregate, one row per partition),
   turn the counts into offsets, and add them back with a broadcast join
   whose size is the number of partitions.

The counts and the rows must come from the same partitioning, but the range
boundaries are sampled each time the exchange is planned.  The ranged rows
are therefore checkpointed once (reliable checkpoint in the cluster's
shared checkpoint folder), which also cuts the lineage: later stages and task
retries read the same partitions instead of re-sampling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martcraft.session import shared_dir

_POSITION_BITS = 33


def _set_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def global_rank(df: DataFrame, order: list[str | Column], out_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank by ``order`` (which must be unique together)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    _set_checkpoint_dir(spark)
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumns({"_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()})
              .checkpoint(eager=True))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _POSITION_BITS)
    return (ranged.join(F.broadcast(offsets), "_pid", "inner")
            .withColumn(out_col, F.col("_off") + local + 1)
            .drop("_pid", "_mid", "_off"))


def group_quantiles(df: DataFrame, keys: list[str], value: str, at: dict[str, float], weight: str | None = None) -> DataFrame:
    """Exact quantiles of ``value`` per group, linear between neighbouring ranks: ``keys`` and one column per entry of ``at``.

    Equal values are counted before the shuffle (``weight`` holds the count if
    they already are), and the distinct ones are range-partitioned, so neither a
    hot group nor a hot value lands in one task.  Null values are ignored; null
    keys form their own group.
    """
    spark = df.sparkSession
    count = F.sum(weight) if weight else F.count(F.lit(1))
    counted = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(count.alias("_n"))
    _set_checkpoint_dir(spark)
    ranged = (counted.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys, value)
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy("_pid").agg(F.sum("_n").alias("_held"))
               .select("_pid", F.coalesce(F.sum("_held").over(before), F.lit(0)).alias("_off")))
    running = F.sum("_n").over(Window.partitionBy("_pid").orderBy(*keys, value))
    ranked = (ranged.withColumn("_end", running).join(F.broadcast(offsets), "_pid")
              .select(*keys, value, "_n", (F.col("_off") + F.col("_end")).alias("_end")))
    spans = ranked.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.min(F.col("_end") - F.col("_n")).alias("_start"), F.sum("_n").alias("_size"))
    same_group = F.lit(True)
    for k in keys:
        same_group = same_group & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    placed = ranked.join(spans, same_group).withColumn("_at", F.col("_end") - F.col("_start"))
    holds = lambda rank: (rank < F.col("_at")) & (rank >= F.col("_at") - F.col("_n"))
    position = lambda q: (F.col("_size") - 1) * F.lit(q)
    ends = placed.groupBy(*keys).agg(F.first("_size").alias("_size"), *[
        F.max(F.when(holds(side(position(q))), F.col(value))).alias(f"_{name}_{label}")
        for name, q in at.items() for label, side in (("low", F.floor), ("high", F.ceil))])
    part = lambda q: (position(q) - F.floor(position(q))).cast("decimal(10,9)")
    return ends.select(*keys, *[
        (F.col(f"_{name}_low") + (F.col(f"_{name}_high") - F.col(f"_{name}_low")) * part(q)).alias(name) for name, q in at.items()])


def kept_rows(df: DataFrame) -> DataFrame:
    """``df`` computed once, for plans that read it several times; cuts the lineage at the shared checkpoint folder."""
    _set_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def running_totals(df: DataFrame, keys: list[str], value: str, sums: dict[str, Column], descending: bool = False) -> DataFrame:
    """Totals of each distinct ``value`` of a group, and of all values up to it.

    ``sums`` names aggregates that add up, such as ``F.sum("revenue")``.  Each
    name gives three columns: the value's own total, ``<name>_so_far`` with all
    values before it added, and ``<name>_total`` of the whole group.  ``place`` is
    the value's dense rank.  Null is the last value when descending, else the first.

    Rows are added up per value before the shuffle, and the values are
    range-partitioned by group and value, so a group may span many tasks: each
    adds the totals that earlier tasks hold of its group.
    """
    spark = df.sparkSession
    order = [F.col(k) for k in keys] + [F.desc_nulls_last(value) if descending else F.asc_nulls_first(value)]
    counted = df.groupBy(*keys, value).agg(*[c.alias(name) for name, c in sums.items()]).withColumn("place", F.lit(1).cast("long"))
    ranged = kept_rows(counted.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
                       .withColumn("_pid", F.spark_partition_id()))
    added = [*sums, "place"]
    parts = ranged.groupBy("_pid", *keys).agg(*[F.sum(name).alias(name) for name in added])  # groups, and one more row a task
    group = Window.partitionBy(*keys)
    before = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(F.col("_pid").alias("_at"), *[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[F.sum(name).over(before).alias(f"_before_{name}") for name in added],
                           *[F.sum(name).over(group).alias(f"{name}_total") for name in sums])
    running = Window.partitionBy("_pid", *keys).orderBy(order[-1])
    same = F.col("_pid") == F.col("_at")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    here = ranged.select("_pid", *keys, value, *sums, *[F.sum(name).over(running).alias(f"_here_{name}") for name in added])
    so_far = lambda name: F.coalesce(f"_before_{name}", F.lit(0)) + F.coalesce(f"_here_{name}", F.lit(0))
    return here.join(offsets, same).select(*keys, value, *sums, *[so_far(name).alias(f"{name}_so_far") for name in sums],
                                           *[f"{name}_total" for name in sums], so_far("place").alias("place"))


def rank_correlation(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Spearman's correlation of two columns per group: ``keys`` and ``spearman``, null where a column doesn't vary.

    Equal values share the mean of their ranks, which follows from the counts of
    values up to them; equal pairs are counted once.  Rows where either value is
    null take no part.
    """
    pairs = kept_rows(df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*keys, x, y).agg(F.count(F.lit(1)).alias("_w")))
    for name in (x, y):
        counts = running_totals(pairs, keys, name, {"_n": F.sum("_w")})
        centred = F.col("_n_so_far") - (F.col("_n") - 1) / 2 - (F.col("_n_total") + 1) / 2  # from the mean rank
        ranks = counts.select(*[F.col(k).alias(f"_g_{k}") for k in keys], F.col(name).alias("_value"), centred.alias(f"_r_{name}"))
        same = F.col(name) == F.col("_value")
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_g_{k}"))
        pairs = pairs.join(ranks, same).drop("_value", *[f"_g_{k}" for k in keys])
    product = lambda a, b: F.sum(F.col("_w") * F.col(f"_r_{a}") * F.col(f"_r_{b}"))
    return pairs.groupBy(*keys).agg(F.try_divide(product(x, y), F.sqrt(product(x, x)) * F.sqrt(product(y, y))).alias("spearman"))
