"""Products that each buyer may want next, learned from all purchases.

The model is two tables: every product's place among the best sellers, and the
products that orders holding it also hold more often than others do.  A buyer
is offered the partners of what they bought and the best sellers they lack, in
the order of how many buyers want them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martcraft.operators.ranking import global_rank, kept_rows
from martcraft.plans.basket import basket_patterns, basket_sets, item_counts, pair_counts
from martcraft.sources import sinks
from martcraft.sources.tables import ShopTables

HORIZON_DAYS = 90
OFFERS = 10
#: Each product keeps so many partners.
PARTNERS = 20
#: Shared orders count beyond so many standard deviations of their number, so that chance doesn't make partners.
CERTAINTY = 3


def purchases(lines: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``order_id``, ``user_id``, ``product_id`` and ``order_date`` of cleaned lines of listed products in dated orders."""
    dated = orders.filter(F.col("order_date").isNotNull()).select("order_id", "user_id", "order_date")
    listed = lines.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi")
    return listed.join(dated, "order_id")


def cutoff(orders: DataFrame, days: int = HORIZON_DAYS) -> Column:
    """``days`` of 24 hours before the latest order; null if there is none."""
    latest = F.lit(orders.agg(F.max("order_date").cast("string")).first()[0]).cast("timestamp_ntz")
    return latest - F.make_dt_interval(F.lit(days))


def best_sellers(bought: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with its ``appeal``, the share of all buyers who bought it, and its ``place`` by that; ties by id.

    ``bought`` holds each user and product once.
    """
    everyone = bought.agg(F.count_distinct("user_id")).first()[0] or 1
    counts = products.select("product_id").join(bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")), "product_id", "left")
    ranked = global_rank(counts.fillna(0, ["buyers"]), [F.desc("buyers"), F.asc("product_id")], "place")
    return ranked.select("product_id", (F.col("buyers") / everyone).alias("appeal"), "place")


def partners(past: DataFrame) -> DataFrame:
    """Per product up to ``PARTNERS`` others that its orders hold more often than all orders do.

    ``gain`` is the share of its orders that hold the other beyond what chance explains.
    Most pairs share too few orders for any gain; they go before the counts of their products are looked up.
    """
    baskets = kept_rows(basket_patterns(basket_sets(past, "product_id")))
    total = baskets.agg(F.sum("w")).first()[0] or 1
    counts = item_counts(baskets)
    both = pair_counts(baskets).filter(F.col("pair_count") > CERTAINTY ** 2).select(F.inline(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("partner_id"), "pair_count"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("partner_id"), "pair_count"))))
    named = lambda key, count: counts.select(F.col("item").alias(key), F.col("baskets").alias(count))
    by_chance = F.col("_own") * F.col("_partner") / total
    gain = (F.col("pair_count") - by_chance - CERTAINTY * F.sqrt("pair_count")) / F.col("_own")
    best = Window.partitionBy("product_id").orderBy(F.desc("gain"), "partner_id")
    return (both.join(named("product_id", "_own"), "product_id").join(named("partner_id", "_partner"), "partner_id")
            .withColumn("gain", gain).filter(F.col("gain") > 0)
            .withColumn("_nth", F.row_number().over(best)).filter(F.col("_nth") <= PARTNERS)
            .select("product_id", "partner_id", "gain"))


def _free_places(had: str, k: int) -> Column:
    """The first ``k`` places that the sorted list ``had`` lacks.

    The n-th one had, at place p, has p - n missing ones before it; so the j-th
    missing one stands at j plus the number of those with fewer than j before them.
    """
    before = F.transform(had, lambda place, at: place - at - 1)
    return F.transform(F.sequence(F.lit(1), F.lit(k)), lambda j: F.size(F.filter(before, lambda b: b < j)) + j.cast("long"))


def _leaders(bought: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """The best sellers that can be among the first ``k`` missing ones of a buyer.

    They are no more than ``k`` and the products of the buyer who has most, so every task gets them all.
    """
    most = bought.groupBy("user_id").count().agg(F.max("count")).first()[0] or 0
    return F.broadcast(ranked.filter(F.col("place") <= most + k)
                       .select("place", F.col("product_id").alias("_seller"), F.col("appeal").alias("_appeal")))


def missing_best_sellers(bought: DataFrame, ranked: DataFrame, k: int = OFFERS) -> DataFrame:
    """The first ``k`` best sellers that each buyer lacks: ``user_id``, ``position`` and ``product_id``.

    ``bought`` holds each user and product once.
    """
    leaders = _leaders(bought, ranked, k)
    had = (bought.join(leaders, F.col("product_id") == F.col("_seller"), "left")
           .groupBy("user_id").agg(F.array_sort(F.collect_list("place")).alias("_had")))
    return (had.select("user_id", F.posexplode(_free_places("_had", k)).alias("_at", "place")).join(leaders, "place")
            .select("user_id", (F.col("_at") + 1).alias("position"), F.col("_seller").alias("product_id")))


def _with_partners(ranked: DataFrame, related: DataFrame) -> DataFrame:
    """Every product with its ``place`` and the list of its ``partners``, null if it has none."""
    known = related.join(ranked.withColumnRenamed("product_id", "partner_id"), "partner_id")
    lists = known.groupBy("product_id").agg(F.collect_list(F.struct(F.col("partner_id").alias("product_id"), "place", "appeal", "gain")).alias("partners"))
    return ranked.select("product_id", "place").join(lists, "product_id", "left")


def recommend(bought: DataFrame, ranked: DataFrame, related: DataFrame, k: int = OFFERS) -> DataFrame:
    """The ``k`` best products that each buyer in ``bought`` lacks; all missing ones if fewer.

    A product's worth is its appeal to all buyers plus the gains that it has from
    the buyer's purchases; ties go to the better seller.

    Purchases travel to their buyer's task once, each with the list of its
    product's partners.  They are merged by product first, so that equal lists
    stand together and compress.  All later steps stay in that task.
    """
    own = F.struct("product_id", "place", F.lit(None).cast("double").alias("appeal"), F.lit(None).cast("double").alias("gain"))
    wanted = (bought.join(_with_partners(ranked, related).hint("merge"), "product_id").repartition("user_id")
              .select("user_id", F.inline(F.concat(F.array(own), F.coalesce("partners", F.array()))))
              .groupBy("user_id", "product_id", "place")
              .agg((F.max("appeal") + F.sum("gain")).alias("worth"), F.max(F.col("gain").isNull()).alias("_owned")))
    best = Window.partitionBy("user_id").orderBy("_owned", F.desc("worth"), "place")
    partner = F.struct("product_id", "place", "worth")
    buyers = (wanted.withColumn("_nth", F.row_number().over(best)).groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_owned"), F.col("place")))).alias("_had"),
        F.collect_list(F.when(~F.col("_owned") & (F.col("_nth") <= k), partner)).alias("_partners")))
    sellers = F.transform(F.array_except(_free_places("_had", k), F.col("_partners.place")), lambda place: F.struct(
        F.lit(None).cast("long").alias("product_id"), place.alias("place"), F.lit(None).cast("double").alias("worth")))
    offers = (buyers.select("user_id", F.inline(F.concat("_partners", sellers)))
              .join(_leaders(bought, ranked, k), "place", "left")
              .select("user_id", "place", F.coalesce("product_id", "_seller").alias("product_id"), F.coalesce("worth", "_appeal").alias("worth"))
              .filter(F.col("product_id").isNotNull()))
    first = Window.partitionBy("user_id").orderBy(F.desc("worth"), "place")
    return offers.withColumn("position", F.row_number().over(first)).filter(F.col("position") <= k).select("user_id", "position", "product_id")


def train(past: DataFrame, products: DataFrame, bought: DataFrame | None = None) -> dict[str, DataFrame]:
    """The model's two tables: ``best_sellers`` and ``partners``; ``bought`` holds each user and product of ``past`` once, if known."""
    return {"best_sellers": best_sellers(bought or kept_rows(_buyers_products(past)), products), "partners": partners(past)}


def _buyers_products(bought: DataFrame) -> DataFrame:
    """Each user and product once, a user's in one task."""
    return bought.select("user_id", "product_id").repartition("user_id").distinct()


def with_outcome(offers: DataFrame, later: DataFrame) -> DataFrame:
    """Add ``bought_later``: the buyer is in ``later`` with the offered product."""
    found = _buyers_products(later).withColumn("_later", F.lit(True))
    return (offers.join(found, ["user_id", "product_id"], "left")
            .select("user_id", "position", "product_id", F.coalesce("_later", F.lit(False)).alias("bought_later")))


def _split_purchases(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Purchases up to the cutoff, those after it, and the products."""
    t = ShopTables(spark, data_dir)
    cut, rows = cutoff(t.orders), kept_rows(purchases(t.clean_lines, t.orders, t.products))
    return rows.filter(F.col("order_date") <= cut), rows.filter(F.col("order_date") > cut), t.products


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every buyer as of 90 days before the latest order, and whether they bought them since."""
    past, later, products = _split_purchases(spark, data_dir)
    bought = kept_rows(_buyers_products(past))
    model = train(past, products, bought)
    return with_outcome(recommend(bought, model["best_sellers"], model["partners"]), later)


def run_recommender(past: DataFrame, later: DataFrame, products: DataFrame, root: str, version: str) -> DataFrame:
    """Train, publish the model's tables under ``root`` and report how many offers were bought later.

    ``list`` is ``recommended`` or ``best_sellers``, which offers each buyer the
    best sellers they lack.
    """
    bought = kept_rows(_buyers_products(past))
    sinks.publish_version(train(past, products, bought), root, version)
    ranked, related = (sinks.read_version(past.sparkSession, root, name, version) for name in ("best_sellers", "partners"))
    lists = {"recommended": recommend(bought, ranked, related), "best_sellers": missing_best_sellers(bought, ranked)}
    counted = [with_outcome(offers, later).agg(F.lit(name).alias("list"), F.count(F.lit(1)).alias("offers"), F.count_if("bought_later").alias("bought_later"))
               for name, offers in lists.items()]
    return counted[0].unionByName(counted[1])
