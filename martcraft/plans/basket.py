"""Market-basket analysis over product subcategories.

A basket is the set of distinct subcategories of one order (bounded by the
catalog's subcategory count).  Identical baskets are counted once with a
weight before any pair is formed, so pairs are generated per distinct basket
pattern rather than per order, and each pattern yields at most
S*(S-1)/2 pairs for S catalog subcategories.  Pair and item counts are then
weighted sums.  No self-join on orders is used.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.functions.columns import ratio
from martcraft.operators.ranking import kept_rows
from martcraft.operators.shares import top_k
from martcraft.plans.cleaning import CLEAN_ORDER_LINES_SQL, CLEAN_PRODUCTS_SQL
from martcraft.sources.tables import ShopTables

FREQUENT_SETS = "product_ids string, set_size int, baskets bigint, support double, lift double"


def basket_sets(line_facts: DataFrame, item: str = "subcategory") -> DataFrame:
    """Per order with at least two distinct items: the sorted set of them."""
    return (line_facts.filter(F.col(item).isNotNull())
            .groupBy("order_id").agg(F.array_sort(F.collect_set(item)).alias("items"))
            .filter(F.size("items") >= 2))


def subcategory_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = basket_sets(ShopTables(spark, data_dir).line_facts)
    return sets.select("order_id", F.explode("items").alias("subcategory"),
                       F.size("items").alias("basket_size"))


def basket_patterns(sets: DataFrame) -> DataFrame:
    """Distinct baskets with the number of orders holding exactly that set."""
    return sets.groupBy("items").agg(F.count(F.lit(1)).alias("w"))


def pair_counts(patterns: DataFrame) -> DataFrame:
    """Weighted count of each two items that share a basket, ``a`` before ``b``.

    A basket gives one row per item first and its pairs row by row from there,
    so no array of all pairs is built, however large the basket.
    """
    firsts = patterns.select(F.posexplode("items").alias("at", "a"), "items", "w")
    later = F.slice("items", F.col("at") + 2, F.greatest(F.size("items") - F.col("at") - 1, F.lit(0)))
    return firsts.select("a", F.explode(later).alias("b"), "w").groupBy("a", "b").agg(F.sum("w").alias("pair_count"))


def item_counts(patterns: DataFrame) -> DataFrame:
    return (patterns.select(F.explode("items").alias("item"), "w")
            .groupBy("item").agg(F.sum("w").alias("baskets")))


def association_rules_mart(line_facts: DataFrame, k: int = 200) -> DataFrame:
    patterns = kept_rows(basket_patterns(basket_sets(line_facts)))
    n = patterns.agg(F.sum("w")).scalar()
    items = item_counts(patterns)
    pairs = (pair_counts(patterns)
             .join(items.select(F.col("item").alias("a"), F.col("baskets").alias("count_a")), "a")
             .join(items.select(F.col("item").alias("b"), F.col("baskets").alias("count_b")), "b"))
    top = top_k(pairs, k, F.desc("pair_count"), "a", "b")
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    chance = whole("count_a") * F.col("count_b")
    top = top.withColumns({"_chance": chance.cast("decimal(38,0)"), "_together": (whole("pair_count") * n).cast("decimal(38,0)")})
    return top.select(
        "a", "b", "pair_count",
        ratio("pair_count", n, 6).alias("support"),
        ratio("pair_count", "count_a", 4).alias("confidence_ab"),
        ratio("pair_count", "count_b", 4).alias("confidence_ba"),
        (F.expr("(20000 * _together + _chance) div (2 * _chance)") / 10000).cast("double").alias("lift"),  # half up
        "count_a", "count_b")


def subcategory_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return t.derived("rules", lambda tt: association_rules_mart(tt.line_facts))


def lift_summary_mart(rules: DataFrame) -> DataFrame:
    lift = F.col("lift")
    return rules.agg(F.count_if(lift > 5).alias("above_5"), F.count_if(lift > 3).alias("above_3"),
                     F.count_if(lift > 1).alias("above_1"), F.count_if(lift <= 1).alias("at_most_1"),
                     F.avg(lift).alias("mean_lift"))


def lift_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lift_summary_mart(subcategory_association_rules(spark, data_dir))


def cooccurrence_mart(line_facts: DataFrame, top: int = 20) -> DataFrame:
    """Symmetric basket counts among the ``top`` subcategories held by most baskets.

    The top list is gathered into a single array (bounded by ``top``), and the
    ordered pairs are generated from it; counts come from the weighted pair
    table, zero when a pair never occurs.
    """
    patterns = basket_patterns(basket_sets(line_facts))
    leaders = top_k(item_counts(patterns), top, F.desc("baskets"), "item")
    names = leaders.agg(F.array_sort(F.collect_list("item")).alias("names"))
    grid = (names.select(F.explode("names").alias("x"), "names")
            .select("x", F.explode("names").alias("y")).filter(F.col("x") != F.col("y")))
    pairs = pair_counts(patterns)
    keyed = grid.withColumns({"a": F.least("x", "y"), "b": F.greatest("x", "y")})
    return (keyed.join(pairs, ["a", "b"], "left")
            .select("x", "y", F.coalesce(F.col("pair_count"), F.lit(0)).cast("bigint").alias("baskets")))


def subcategory_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return cooccurrence_mart(ShopTables(spark, data_dir).line_facts)


# DuckDB statements (brute-force self-join over baskets), used to check the Spark plans
_FACT_SUBCATEGORIES = f"""(SELECT l.order_id, p.subcategory FROM ({CLEAN_ORDER_LINES_SQL}) l
  LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON p.product_id = l.product_id WHERE p.subcategory IS NOT NULL)"""

SUBCATEGORY_BASKETS_SQL = f"""
WITH b AS (SELECT DISTINCT order_id, subcategory FROM {_FACT_SUBCATEGORIES}),
s AS (SELECT order_id, count(*) AS basket_size FROM b GROUP BY order_id HAVING count(*) >= 2)
SELECT b.order_id, b.subcategory, s.basket_size::INT AS basket_size FROM b JOIN s USING (order_id)
"""

ASSOCIATION_RULES_SQL = f"""
WITH b AS ({SUBCATEGORY_BASKETS_SQL}),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
c AS (SELECT subcategory, count(*) AS c FROM b GROUP BY subcategory),
p AS (SELECT x.subcategory AS a, y.subcategory AS b, count(*) AS pair_count
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.subcategory < y.subcategory GROUP BY 1, 2),
t AS (SELECT * FROM p ORDER BY pair_count DESC, a, b LIMIT 200)
SELECT a, b, pair_count, round(pair_count / (SELECT n FROM n), 6) AS support,
       round(pair_count / ca.c, 4) AS confidence_ab, round(pair_count / cb.c, 4) AS confidence_ba,
       round(pair_count * (SELECT n FROM n) / (ca.c * cb.c), 4) AS lift, ca.c AS count_a, cb.c AS count_b
FROM t JOIN c ca ON ca.subcategory = t.a JOIN c cb ON cb.subcategory = t.b
"""

COOCCURRENCE_SQL = f"""
WITH b AS ({SUBCATEGORY_BASKETS_SQL}),
top AS (SELECT subcategory FROM b GROUP BY subcategory ORDER BY count(*) DESC, subcategory LIMIT 20),
p AS (SELECT x.subcategory AS x, y.subcategory AS y, count(*) AS n
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.subcategory <> y.subcategory GROUP BY 1, 2)
SELECT t1.subcategory AS x, t2.subcategory AS y, coalesce(p.n, 0) AS baskets
FROM top t1 JOIN top t2 ON t1.subcategory <> t2.subcategory LEFT JOIN p ON p.x = t1.subcategory AND p.y = t2.subcategory
"""

LIFT_SUMMARY_SQL = f"""
WITH r AS ({ASSOCIATION_RULES_SQL})
SELECT count_if(lift > 5) AS above_5, count_if(lift > 3) AS above_3, count_if(lift > 1) AS above_1,
       count_if(lift <= 1) AS at_most_1, avg(lift) AS mean_lift
FROM r
"""


BOUGHT_TOGETHER_PRODUCTS_SQL = f"""
WITH i AS (SELECT DISTINCT order_id, product_id FROM ({CLEAN_ORDER_LINES_SQL}) WHERE product_id IN (SELECT product_id FROM products)),
b AS (SELECT * FROM i WHERE order_id IN (SELECT order_id FROM i GROUP BY order_id HAVING count(*) > 1)),
c AS (SELECT product_id, count(*)::HUGEINT AS n FROM b GROUP BY product_id),
t AS (SELECT count(DISTINCT order_id)::HUGEINT AS n FROM b),
p AS (SELECT x.product_id, y.product_id AS partner_id, count(*) AS pair_orders FROM b x JOIN b y USING (order_id)
      WHERE x.product_id <> y.product_id GROUP BY ALL)
SELECT p.product_id, row_number() OVER (PARTITION BY p.product_id ORDER BY pair_orders DESC, partner_id)::INT AS position,
       partner_id, pair_orders, ((20000 * pair_orders + a.n) // (2 * a.n)) / 10000 AS confidence,
       ((20000 * pair_orders * t.n + a.n * z.n) // (2 * a.n * z.n)) / 10000 AS lift
FROM p JOIN c a ON a.product_id = p.product_id JOIN c z ON z.product_id = p.partner_id, t QUALIFY position <= 5
"""


def bought_together(listed_lines: DataFrame, k: int = 5) -> DataFrame:
    """Each product's ``k`` most frequent partners with confidence and lift.

    Pairs are counted once per order in one direction and then mirrored; an
    order yields as many pairs as its own products form, whatever the catalogue.
    The baskets are built once and kept for the three counts.
    """
    baskets = kept_rows(basket_sets(listed_lines, "product_id").select("items", F.lit(1).alias("w")))
    n, counts = baskets.agg(F.count(F.lit(1))).scalar(), item_counts(baskets)
    pairs = pair_counts(baskets).select(
        F.inline(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id"), "pair_count"),
                         F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id"), "pair_count"))))
    order = Window.partitionBy("product_id").orderBy(F.desc("pair_count"), "partner_id")
    top = pairs.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
    whole = lambda c: F.col(c).cast("decimal(38,0)")
    named = lambda key, count: counts.select(F.col("item").alias(key), F.col("baskets").alias(count))
    return (top.join(named("product_id", "_a"), "product_id").join(named("partner_id", "_b"), "partner_id")
            .withColumns({"_chance": (whole("_a") * F.col("_b")).cast("decimal(38,0)"), "_together": (whole("pair_count") * n).cast("decimal(38,0)")})
            .select("product_id", "position", "partner_id", F.col("pair_count").alias("pair_orders"),
                    ratio("pair_count", "_a", 4).alias("confidence"),
                    (F.expr("(20000 * _together + _chance) div (2 * _chance)") / 10000).cast("double").alias("lift")))


def _listed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return t.clean_lines.join(t.products.select("product_id"), "product_id", "left_semi")


def bought_together_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often bought with each product, for its page in the shop."""
    return bought_together(_listed_lines(spark, data_dir))


def frequent_sets(listed_lines: DataFrame, min_baskets: int = 20, min_share: float = 0.001) -> DataFrame:
    """Sets of two or more products that many baskets hold together, of any size.

    A set counts if at least ``min_baskets`` baskets and a ``min_share`` of all
    hold it.  FP-growth finds them: each task mines the baskets of its own
    products, without listing sets that turn out to be rare.  ``lift`` compares
    the set's support with that of products chosen independently.
    """
    baskets = kept_rows(basket_sets(listed_lines, "product_id").select("items"))
    total = baskets.count()
    needed = max(min_baskets, math.ceil(round(min_share * total, 6)))
    if needed > total:
        return baskets.sparkSession.createDataFrame([], FREQUENT_SETS)
    model = FPGrowth(itemsCol="items", minSupport=(needed - 0.5) / total)  # half a basket keeps rounding from deciding
    found = kept_rows(model.fit(baskets).freqItemsets.select(F.array_sort("items").alias("items"), "freq"))
    single = found.filter(F.size("items") == 1).select(F.element_at("items", 1).alias("item"), (F.col("freq") / total).alias("share"))
    support = F.col("freq") / total
    return (found.filter(F.size("items") > 1).select("items", "freq", F.explode("items").alias("item")).join(single, "item")
            .groupBy("items", "freq").agg(F.product("share").alias("chance"))
            .select(F.array_join(F.col("items").cast("array<string>"), ",").alias("product_ids"), F.size("items").alias("set_size"),
                    F.col("freq").alias("baskets"), support.alias("support"), (support / F.col("chance")).alias("lift")))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sets of products that are often bought together, for bundles and shelf planning."""
    return frequent_sets(_listed_lines(spark, data_dir))
