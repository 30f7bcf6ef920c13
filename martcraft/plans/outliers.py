"""Outliers in the shop's numeric columns, by box-plot fences and by distance from the mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.operators.ranking import group_quantiles
from martcraft.session import shared_dir
from martcraft.sources.tables import ShopTables

#: Columns that are checked, by table.
NUMERIC_COLUMNS = {
    "shoppers": ("age",),
    "products": ("price", "cost_price", "stock_quantity", "sales_count"),
    "shop_orders": ("actual_amount", "shipping_cost"),
    "order_lines": ("quantity",),
    "reviews": ("rating",),
}
_KEYS = ["table_name", "column_name"]

NUMERIC_OUTLIERS_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::DECIMAL(18,2) AS v FROM (SELECT DISTINCT * FROM {table})"
    for table, columns in NUMERIC_COLUMNS.items() for column in columns) + """),
r AS (SELECT *, row_number() OVER (PARTITION BY table_name, column_name ORDER BY v) - 1 AS i,
             count(*) OVER (PARTITION BY table_name, column_name) AS n FROM v WHERE v IS NOT NULL),
e AS (SELECT table_name, column_name, any_value(n) AS n, avg(v::DOUBLE) AS mean, stddev_samp(v::DOUBLE) AS stddev,
             max(v) FILTER (WHERE i = (n - 1) // 4) AS a, max(v) FILTER (WHERE i = (n + 2) // 4) AS b, any_value((n - 1) % 4) AS f,
             max(v) FILTER (WHERE i = 3 * (n - 1) // 4) AS c, max(v) FILTER (WHERE i = (3 * (n - 1) + 3) // 4) AS d,
             any_value(3 * (n - 1) % 4) AS g FROM r GROUP BY ALL),
q AS (SELECT *, a + (b - a) * f::DECIMAL(2,0) * 0.25 AS q1, c + (d - c) * g::DECIMAL(2,0) * 0.25 AS q3 FROM e),
b AS (SELECT *, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high FROM q)
SELECT table_name, column_name, any_value(b.n) AS n, any_value(q1)::DOUBLE AS q1, any_value(q3)::DOUBLE AS q3,
       any_value(low)::DOUBLE AS low_fence, any_value(high)::DOUBLE AS high_fence, count(*) FILTER (WHERE v < low) AS below_fence,
       count(*) FILTER (WHERE v > high) AS above_fence, any_value(mean) AS mean, any_value(stddev) AS stddev,
       count(*) FILTER (WHERE stddev > 0 AND abs(v::DOUBLE - mean) > 3 * stddev) AS z_outliers
FROM b JOIN r USING (table_name, column_name) GROUP BY ALL
"""


def outlier_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of ``NUMERIC_COLUMNS``: quartiles, fences, mean, deviation and values beyond them.

    Nulls are left out; a column without values has n = 0 and null statistics.
    Fences are exact decimals, so a value that equals one is never beyond it.
    """
    spark = next(iter(tables.values())).sparkSession
    counted = None
    for name, columns in NUMERIC_COLUMNS.items():
        cells = F.array(*[F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.col(c).cast("decimal(18,2)").alias("value")) for c in columns])
        part = tables[name].select(F.inline(cells))
        counted = part if counted is None else counted.unionByName(part)
    counted = counted.filter("value is not null").groupBy(*_KEYS, "value").agg(F.count(F.lit(1)).alias("times"))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
    counted = counted.checkpoint()

    quartiles = group_quantiles(counted, _KEYS, "value", {"q1": 0.25, "q3": 0.75}, weight="times").select(
        *_KEYS, *[F.col(q).cast("decimal(22,4)").alias(q) for q in ("q1", "q3")])
    value, times = F.col("value").cast("double"), F.col("times")
    means = counted.groupBy(*_KEYS).agg(F.sum("times").alias("n"), (F.sum(value * times) / F.sum("times")).alias("mean"))
    spread = F.col("q3") - F.col("q1")
    fences = quartiles.join(means, _KEYS).withColumns({
        "low_fence": (F.col("q1") - spread * F.lit("1.5").cast("decimal(2,1)")),
        "high_fence": (F.col("q3") + spread * F.lit("1.5").cast("decimal(2,1)"))})
    off = value - F.col("mean")
    deviations = counted.join(F.broadcast(means), _KEYS).groupBy(*_KEYS).agg(
        F.sqrt(F.try_divide(F.sum(off * off * times), F.first("n") - 1)).alias("stddev"))
    bounds = fences.join(deviations, _KEYS)  # a row per checked column
    beyond = lambda condition: F.coalesce(F.sum(F.when(condition, times)), F.lit(0))
    tallies = counted.join(F.broadcast(bounds), _KEYS).groupBy(*_KEYS).agg(
        beyond(F.col("value") < F.col("low_fence")).alias("below_fence"),
        beyond(F.col("value") > F.col("high_fence")).alias("above_fence"),
        beyond((F.col("stddev") > 0) & (F.abs(off) > 3 * F.col("stddev"))).alias("z_outliers"))
    every = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, own in NUMERIC_COLUMNS.items() for c in own])))
    found = every.join(bounds.join(tallies, _KEYS), _KEYS, "left")
    whole = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    real = lambda c: F.col(c).cast("double").alias(c)
    return found.select(*_KEYS, whole("n"), real("q1"), real("q3"), real("low_fence"), real("high_fence"), whole("below_fence"),
                        whole("above_fence"), "mean", "stddev", whole("z_outliers"))


def numeric_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return outlier_profile({"shoppers": t.users, "products": t.products, "shop_orders": t.orders, "order_lines": t.lines,
                            "reviews": t.raw("reviews")})
