"""Sales with all subtotals in one table, computed in one pass over the sales fact."""

from __future__ import annotations

from functools import reduce
from itertools import combinations
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martcraft.operators.spread import spread
from martcraft.plans.cleaning import ORDER_FACT_VIEW_SQL
from martcraft.sources.tables import ShopTables

LEVELS = {"by_month": "order_month", "by_category": "category", "by_province": "shipping_province"}
KEYS = ("order_id", "user_id")

SALES_CUBE_SQL = f"""
SELECT grouping(order_month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(shipping_province) = 0 AS by_province,
       order_month, category, shipping_province, count(DISTINCT order_id) AS orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(line_total), 0)::DECIMAL(30,2) AS revenue
FROM ({ORDER_FACT_VIEW_SQL}) GROUP BY CUBE (order_month, category, shipping_province) HAVING count(*) > 0
"""


def _first_of_each(cells: DataFrame, key: str) -> DataFrame:
    """Add a column for each combination of levels: 1 in one row of every ``key`` and value of the combination, else 0.

    Its sum over any rows that a value of the combination selects is the number
    of distinct keys there.  Sorted by all levels, a key's row is the first of a
    leading combination where that differs from the row before; three orders lead
    with all eight combinations.
    """
    apart = F.when(F.col(key).isNull(), F.xxhash64(*LEVELS.values(), *KEYS))  # rows without a key don't gather in one task
    rows = spread(cells.withColumn("_apart", apart), key, "_apart")
    levels = tuple(LEVELS.values())
    for turn, lengths in enumerate(((0, 1, 2, 3), (1, 2), (1, 2))):
        order = levels[turn:] + levels[:turn]
        before = F.lag(F.struct(*order)).over(Window.partitionBy(key, "_apart").orderBy(*order))
        rows = rows.withColumn("_before", before)
        for n in lengths:
            same = F.col("_before").isNotNull()
            for level in order[:n]:
                same = same & F.col(level).eqNullSafe(F.col("_before")[level])
            rows = rows.withColumn(_named(key, order[:n]), (F.col(key).isNotNull() & ~same).cast("long"))
    return rows.drop("_before", "_apart")


def _named(key: str, levels: tuple[str, ...]) -> str:
    return "_".join(["_first", key, *sorted(levels)])


def cube(facts: DataFrame) -> DataFrame:
    """Orders, buyers, units and revenue by month, category and province in all eight combinations.

    The ``by_`` flags tell a null that stands for all values from one that is a
    value.  Lines are added up per order, then per buyer, and marked so that
    distinct orders and buyers add up as well; only the totals of the finest cells
    are spread over the combinations.
    """
    levels = tuple(LEVELS.values())
    ways = [way for n in range(len(levels) + 1) for way in combinations(levels, n)]
    sums = lambda names: [F.sum(name).alias(name) for name in names]
    by_order = facts.groupBy(*levels, *KEYS).agg(F.sum("quantity").alias("units"), F.sum("line_total").alias("revenue"))
    added = ["units", "revenue", *[_named("order_id", way) for way in ways]]
    by_buyer = _first_of_each(by_order, "order_id").groupBy(*levels, "user_id").agg(*sums(added))
    added += [_named("user_id", way) for way in ways]
    cells = _first_of_each(by_buyer.withColumn("order_id", F.lit(None).cast("long")), "user_id").groupBy(*levels).agg(*sums(added))
    flags = {column: F.grouping(column) == 0 for column in levels}

    def distinct(key: str) -> Column:
        """The sum that belongs to the row's combination."""
        return F.coalesce(*[F.when(reduce(and_, [flags[c] if c in way else ~flags[c] for c in levels]), F.sum(_named(key, way))) for way in ways])
    return cells.cube(*levels).agg(
        *[flags[column].alias(flag) for flag, column in LEVELS.items()],
        distinct("order_id").alias("orders"), distinct("user_id").alias("buyers"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(30,2)").alias("revenue")).select(
            *LEVELS, *levels, "orders", "buyers", "units", "revenue")


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shop's sales with all subtotals, for dashboards that drill down."""
    return cube(ShopTables(spark, data_dir).order_facts)
