"""Product and category marts.

The product catalog is bounded (it stops growing with the shop's size), so
windows partitioned by category work on at most the catalog's rows.  Line
facts are aggregated per product first (partial aggregation absorbs the
best-seller's hot key) and only then joined to product attributes, so joins
carry one row per product rather than one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.config import DEFAULT_AS_OF
from martcraft.functions.columns import date_lit, mean, pct, ratio, round_half_up
from martcraft.operators.ranking import kept_rows, rank_correlation, running_totals
from martcraft.operators.shares import top_k, with_share
from martcraft.plans.cleaning import CLEAN_ORDER_LINES_SQL, CLEAN_PRODUCTS_SQL
from martcraft.plans.sales import valid_orders
from martcraft.sources.tables import ShopTables


# stored-attribute marts -------------------------------------------------------------------

PRODUCT_PERFORMANCE_BANDS_SQL = """
SELECT product_id, category, brand, price, cost_price, sales_count, rating_avg,
       (price - cost_price)::DOUBLE AS profit_per_unit,
       round(100 * (price - cost_price) / nullif(price, 0), 2)::DOUBLE AS profit_margin_pct,
       (sales_count * (price - cost_price))::DOUBLE AS estimated_total_profit,
       CASE WHEN rating_avg >= 4.5 THEN 'excellent' WHEN rating_avg >= 4.0 THEN 'good'
            WHEN rating_avg >= 3.0 THEN 'average' WHEN rating_avg >= 2.0 THEN 'poor' ELSE 'very_poor' END
         AS rating_level
FROM products
"""


def product_performance_bands_mart(products: DataFrame) -> DataFrame:
    r = F.col("rating_avg")
    level = (F.when(r >= 4.5, "excellent").when(r >= 4.0, "good").when(r >= 3.0, "average")
             .when(r >= 2.0, "poor").otherwise("very_poor"))
    unit = F.col("price") - F.col("cost_price")
    return products.select(
        "product_id", "category", "brand", "price", "cost_price", "sales_count", "rating_avg",
        unit.cast("double").alias("profit_per_unit"),
        F.round(F.try_divide(unit * 100, F.nullif(F.col("price"), F.lit(0))), 2).cast("double")
        .alias("profit_margin_pct"),
        (F.col("sales_count").cast("decimal(10,0)") * unit).cast("double").alias("estimated_total_profit"),
        level.alias("rating_level"))


def product_performance_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_performance_bands_mart(ShopTables(spark, data_dir).products)


TOP_RATED_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY rating_avg DESC, sales_count DESC, product_id)::INT AS rank,
       product_id, product_name, category, brand, price, sales_count, rating_avg, stock_quantity,
       price - cost_price AS profit_per_unit
FROM products WHERE rating_avg > 4.5 AND sales_count >= 10 AND status = 'on_sale'
ORDER BY rank LIMIT 20
"""


def top_rated_products_mart(products: DataFrame, k: int = 20, min_rating=4.5, min_sales=10) -> DataFrame:
    chosen = top_k(products.filter((F.col("rating_avg") > min_rating) & (F.col("sales_count") >= min_sales)
                                   & (F.col("status") == "on_sale")),
                   k, F.desc("rating_avg"), F.desc("sales_count"), "product_id")
    order = Window.orderBy(F.desc("rating_avg"), F.desc("sales_count"), "product_id")
    return chosen.select(
        F.row_number().over(order).alias("rank"), "product_id", "product_name", "category", "brand",
        "price", "sales_count", "rating_avg", "stock_quantity",
        (F.col("price") - F.col("cost_price")).alias("profit_per_unit"))


def top_rated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_rated_products_mart(ShopTables(spark, data_dir).products)


RESTOCK_ALERT_SQL = """
WITH p AS (SELECT *, datediff('day', listing_date, DATE '2026-07-31') AS days FROM products
           WHERE sales_count >= 50 AND stock_quantity < 200 AND status = 'on_sale'),
c AS (SELECT *, CASE WHEN days IS NOT NULL AND days <> 0
                     THEN round(stock_quantity::DECIMAL(20,0) * days / sales_count, 0) END AS cover FROM p)
SELECT product_id, product_name, category, brand, sales_count, stock_quantity,
       round(sales_count::DECIMAL(20,6) / nullif(days, 0), 2)::DOUBLE AS daily_sales,
       CASE WHEN stock_quantity = 0 THEN 'restock_now' WHEN cover <= 7 THEN 'within_7_days'
            WHEN cover <= 30 THEN 'within_30_days' ELSE 'ample' END AS alert_level,
       price - cost_price AS profit_per_unit
FROM c ORDER BY stock_quantity, sales_count DESC, product_id LIMIT 20
"""


def restock_alert_mart(products: DataFrame, as_of=DEFAULT_AS_OF, k: int = 20) -> DataFrame:
    days = F.datediff(date_lit(as_of), F.col("listing_date"))
    p = products.filter((F.col("sales_count") >= 50) & (F.col("stock_quantity") < 200)
                        & (F.col("status") == "on_sale")).withColumn("_days", days)
    # cover = stock / (sales/days) = stock*days/sales, exact in decimal.
    cover = F.when(F.col("_days") != 0, F.round(F.try_divide(
        F.col("stock_quantity").cast("decimal(20,0)") * F.col("_days"), F.col("sales_count")), 0))
    alert = (F.when(F.col("stock_quantity") == 0, "restock_now").when(cover <= 7, "within_7_days")
             .when(cover <= 30, "within_30_days").otherwise("ample"))
    out = p.select("product_id", "product_name", "category", "brand", "sales_count", "stock_quantity",
                   ratio("sales_count", "_days", 2).alias("daily_sales"), alert.alias("alert_level"),
                   (F.col("price") - F.col("cost_price")).alias("profit_per_unit"))
    return top_k(out, k, "stock_quantity", F.desc("sales_count"), "product_id")


def restock_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    return restock_alert_mart(ShopTables(spark, data_dir).products)


CATEGORY_RATING_SPREAD_SQL = """
SELECT category, round(avg(rating_avg), 2) AS avg_rating, round(stddev_pop(rating_avg), 2) AS std_rating,
       min(rating_avg) AS min_rating, max(rating_avg) AS max_rating, count(*) AS products,
       round(100 * count(*) FILTER (WHERE rating_avg >= 4.5) / count(*), 1) AS high_share_pct
FROM products WHERE sales_count > 0 GROUP BY category
"""


def category_rating_spread_mart(products: DataFrame) -> DataFrame:
    g = products.filter(F.col("sales_count") > 0).groupBy("category").agg(
        mean("rating_avg", 2).alias("avg_rating"),
        round_half_up(F.stddev_pop("rating_avg"), 2).alias("std_rating"),
        F.min("rating_avg").alias("min_rating"), F.max("rating_avg").alias("max_rating"),
        F.count(F.lit(1)).alias("products"), F.count_if(F.col("rating_avg") >= 4.5).alias("_high"))
    return g.select("category", "avg_rating", "std_rating", "min_rating", "max_rating", "products",
                    pct("_high", "products", 1).alias("high_share_pct"))


def category_rating_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_rating_spread_mart(ShopTables(spark, data_dir).products)


# valid-order sales by category -------------------------------------------------------------

CATEGORY_RANKING_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
j AS (SELECT l.*, p.category, p.rating_avg, p.price, p.cost_price FROM l
      JOIN products p ON p.product_id = l.product_id
      JOIN shop_orders o ON o.order_id = l.order_id
      WHERE o.order_status IN ('completed', 'shipped', 'to_ship'))
SELECT category, count(DISTINCT product_id) AS products, sum(quantity) AS units,
       round(sum(quantity * unit_price * (1 - discount)), 2)::DOUBLE AS revenue,
       round(avg(rating_avg), 2) AS avg_rating, round(avg(price - cost_price), 2) AS avg_unit_margin,
       round(sum(quantity * (unit_price * (1 - discount) - cost_price)), 2)::DOUBLE AS total_margin
FROM j GROUP BY category
"""


def _valid_lines_with_products(t: ShopTables) -> DataFrame:
    lines = t.lines.join(valid_orders(t.orders).select("order_id"), "order_id", "left_semi")
    return lines.join(t.products, "product_id", "inner")


def category_ranking_mart(t: ShopTables) -> DataFrame:
    j = _valid_lines_with_products(t)
    q = F.col("quantity").cast("decimal(10,0)")
    net_unit = F.col("unit_price") * (F.lit(1) - F.col("discount"))
    g = j.groupBy("category").agg(
        F.count_distinct("product_id").alias("products"),
        F.sum("quantity").cast("bigint").alias("units"),
        round_half_up(F.sum(q * net_unit), 2).alias("revenue"),
        mean("rating_avg", 2).alias("avg_rating"),
        mean(F.col("price") - F.col("cost_price"), 2).alias("avg_unit_margin"),
        round_half_up(F.sum(q * (net_unit - F.col("cost_price"))), 2).alias("total_margin"))
    return g.orderBy(F.desc_nulls_last("revenue"))


def category_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_ranking_mart(ShopTables(spark, data_dir))


CATEGORY_PRODUCT_RANK_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
r AS (SELECT p.category, p.product_id, p.product_name, p.brand, p.price,
             sum(l.quantity * l.unit_price * (1 - l.discount)) AS revenue
      FROM l JOIN products p ON p.product_id = l.product_id
      JOIN shop_orders o ON o.order_id = l.order_id
      WHERE o.order_status IN ('completed', 'shipped', 'to_ship')
      GROUP BY p.category, p.product_id, p.product_name, p.brand, p.price)
SELECT category, product_id, product_name, brand, price, round(revenue, 2)::DOUBLE AS revenue,
       dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST)::INT AS revenue_rank,
       round(100 * sum(revenue) OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST)
             / nullif(sum(revenue) OVER (PARTITION BY category), 0), 2) AS cumulative_pct
FROM r
"""


def category_product_rank_mart(t: ShopTables) -> DataFrame:
    """Dense rank and running share of each product's revenue in its category, which may span many tasks."""
    j = _valid_lines_with_products(t)
    per_product = kept_rows(j.groupBy("category", "product_id", "product_name", "brand", "price").agg(
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
              * (F.lit(1) - F.col("discount"))).alias("rev")))
    placed = running_totals(per_product, ["category"], "rev", {"sum": F.sum("rev")}, descending=True).select(
        F.col("category").alias("_category"), F.col("rev").alias("_rev"), "place", "sum_so_far", "sum_total")
    same = F.col("category").eqNullSafe(F.col("_category")) & F.col("rev").eqNullSafe(F.col("_rev"))
    return per_product.join(placed, same).select(
        "category", "product_id", "product_name", "brand", "price",
        round_half_up("rev", 2).alias("revenue"),
        F.col("place").cast("int").alias("revenue_rank"),
        pct("sum_so_far", "sum_total").alias("cumulative_pct"))


def category_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_product_rank_mart(ShopTables(spark, data_dir))


# cleaned-product statistics -----------------------------------------------------------------

CATEGORY_PRICE_STATS_SQL = f"""
SELECT category, count(price) AS n, round(avg(price), 2) AS mean, round(stddev_samp(price), 2) AS std,
       round(min(price), 2)::DOUBLE AS min, round(quantile_cont(price::DOUBLE, 0.25) + 1e-9, 2) AS p25,
       round(quantile_cont(price::DOUBLE, 0.5) + 1e-9, 2) AS median, round(quantile_cont(price::DOUBLE, 0.75) + 1e-9, 2) AS p75,
       round(max(price), 2)::DOUBLE AS max
FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY category
"""


def category_price_stats_mart(clean_products: DataFrame) -> DataFrame:
    qs = F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    g = clean_products.groupBy("category").agg(
        F.count("price").alias("n"), mean("price", 2).alias("mean"),
        F.stddev_samp("price").alias("_std"), F.min("price").cast("double").alias("min"),
        qs.alias("_q"), F.max("price").cast("double").alias("max"))
    q = F.col("_q")
    return g.select(
        "category", "n", "mean", round_half_up(F.col("_std").cast("decimal(30,10)"), 2).alias("std"), "min",
        round_half_up(q[0].cast("decimal(30,10)"), 2).alias("p25"),
        round_half_up(q[1].cast("decimal(30,10)"), 2).alias("median"),
        round_half_up(q[2].cast("decimal(30,10)"), 2).alias("p75"), "max")


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_price_stats_mart(ShopTables(spark, data_dir).clean_products)


PRICE_TIER_COUNTS_SQL = f"""
SELECT price_tier, count(*) AS products, round(100 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY price_tier
"""


def price_tier_counts_mart(clean_products: DataFrame) -> DataFrame:
    g = clean_products.groupBy("price_tier").agg(F.count(F.lit(1)).alias("products"))
    return with_share(g, "products")


def price_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_tier_counts_mart(ShopTables(spark, data_dir).clean_products)


TIER_RATING_STATS_SQL = f"""
SELECT price_tier, round(avg(rating_avg), 2) AS mean_rating, round(stddev_samp(rating_avg), 2) AS std_rating,
       count(rating_avg) AS products
FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY price_tier
"""


def tier_rating_stats_mart(clean_products: DataFrame) -> DataFrame:
    return clean_products.groupBy("price_tier").agg(
        mean("rating_avg", 2).alias("mean_rating"),
        round_half_up(F.stddev_samp("rating_avg").cast("decimal(30,10)"), 2).alias("std_rating"),
        F.count("rating_avg").alias("products"))


def tier_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return tier_rating_stats_mart(ShopTables(spark, data_dir).clean_products)


PRODUCT_METRIC_CORRELATION_SQL = f"""
WITH p AS ({CLEAN_PRODUCTS_SQL}),
v AS (SELECT price::DOUBLE AS price, rating_avg::DOUBLE AS rating_avg, sales_count::DOUBLE AS sales_count FROM p),
pairs AS (
  SELECT 'price' AS x, 'price' AS y, CASE WHEN stddev_pop(price) > 0 THEN 1.0 END AS pearson FROM v
  UNION ALL SELECT 'rating_avg', 'rating_avg', CASE WHEN stddev_pop(rating_avg) > 0 THEN 1.0 END FROM v
  UNION ALL SELECT 'sales_count', 'sales_count', CASE WHEN stddev_pop(sales_count) > 0 THEN 1.0 END FROM v
  UNION ALL SELECT 'price', 'rating_avg', corr(price, rating_avg) FROM v
  UNION ALL SELECT 'rating_avg', 'price', corr(price, rating_avg) FROM v
  UNION ALL SELECT 'price', 'sales_count', corr(price, sales_count) FROM v
  UNION ALL SELECT 'sales_count', 'price', corr(price, sales_count) FROM v
  UNION ALL SELECT 'rating_avg', 'sales_count', corr(rating_avg, sales_count) FROM v
  UNION ALL SELECT 'sales_count', 'rating_avg', corr(rating_avg, sales_count) FROM v)
SELECT * FROM pairs
"""

CORRELATED_METRICS = ("price", "rating_avg", "sales_count")


def product_metric_correlation_mart(clean_products: DataFrame) -> DataFrame:
    """Pearson matrix of three product metrics, from one aggregation pass."""
    v = clean_products.select(*[F.col(c).cast("double").alias(c) for c in CORRELATED_METRICS])
    aggs = []
    for i, x in enumerate(CORRELATED_METRICS):
        for y in CORRELATED_METRICS[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xs, ys = F.when(both, F.col(x)), F.when(both, F.col(y))
            ok = (F.stddev_pop(xs) > 0) & (F.stddev_pop(ys) > 0)
            val = F.lit(1.0) if x == y else F.corr(xs, ys)
            aggs.append(F.when(ok, val).alias(f"{x}|{y}"))
    one = v.agg(*aggs)
    names = [c for c in one.columns]
    long = one.unpivot(ids=[], values=names, variableColumnName="pair", valueColumnName="pearson")
    parts = F.split("pair", r"\|")
    forward = long.select(parts[0].alias("x"), parts[1].alias("y"), "pearson")
    mirrored = long.filter(parts[0] != parts[1]).select(parts[1].alias("x"), parts[0].alias("y"), "pearson")
    return forward.unionByName(mirrored)


def product_metric_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_metric_correlation_mart(ShopTables(spark, data_dir).clean_products)


TOP_PRODUCTS_CHART_SQL = f"""
SELECT row_number() OVER (ORDER BY sales_count DESC, product_id)::INT AS rank, product_id,
       CASE WHEN length(product_name) <= 20 THEN product_name ELSE substr(product_name, 1, 18) || '…' END AS name,
       category, sales_count AS sales, price::DOUBLE AS price, rating_avg::DOUBLE AS rating
FROM ({CLEAN_PRODUCTS_SQL}) ORDER BY rank LIMIT 10
"""


def short_name(name, width: int = 20, keep: int = 18):
    return F.when(F.char_length(name) <= width, name).otherwise(F.concat(F.substring(name, 1, keep), F.lit("…")))


def top_products_chart_mart(clean_products: DataFrame, k: int = 10) -> DataFrame:
    chosen = top_k(clean_products, k, F.desc("sales_count"), "product_id")
    return chosen.select(
        F.row_number().over(Window.orderBy(F.desc("sales_count"), "product_id")).alias("rank"),
        "product_id", short_name(F.col("product_name")).alias("name"), "category",
        F.col("sales_count").alias("sales"), F.col("price").cast("double").alias("price"),
        F.col("rating_avg").cast("double").alias("rating"))


def top_products_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_products_chart_mart(ShopTables(spark, data_dir).clean_products)


# sold-product performance (cleaned lines x cleaned products, all statuses) --------------------

def sold_products(t: ShopTables) -> DataFrame:
    """Per product sold: units, revenue, line count, mean paid unit price, orders; with attributes."""
    per = t.clean_lines.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("revenue"),
        F.avg("unit_price").alias("avg_unit_price"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
              * (F.lit(1) - F.col("discount"))).alias("sale_amount"))
    attrs = t.clean_products.select("product_id", "category", "price", "price_tier")
    return per.join(attrs, "product_id", "inner")


PRODUCT_SALES_PERFORMANCE_SQL = f"""
WITH l AS ({CLEAN_ORDER_LINES_SQL}), p AS ({CLEAN_PRODUCTS_SQL})
SELECT l.product_id, p.category, sum(quantity) AS units, avg(unit_price) AS avg_unit_price,
       p.price::DOUBLE AS list_price, count(DISTINCT order_id) AS orders, sum(line_total)::DOUBLE AS revenue,
       p.price_tier
FROM l JOIN p ON p.product_id = l.product_id GROUP BY l.product_id, p.category, p.price, p.price_tier
"""


def product_sales_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sold_products(ShopTables(spark, data_dir))
    return s.select("product_id", "category", "units",
                    F.col("avg_unit_price").cast("double").alias("avg_unit_price"),
                    F.col("price").cast("double").alias("list_price"), "orders",
                    F.col("revenue").cast("double").alias("revenue"), "price_tier")


PRICE_TIER_PERFORMANCE_SQL = f"""
WITH l AS ({CLEAN_ORDER_LINES_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
s AS (SELECT l.product_id, p.price_tier, p.price, sum(quantity) AS units, sum(line_total) AS revenue
      FROM l JOIN p ON p.product_id = l.product_id GROUP BY 1, 2, 3)
SELECT price_tier, count(*) AS products, sum(units) AS units, round(avg(units), 1) AS avg_units,
       round(sum(revenue), 2)::DOUBLE AS revenue, round(avg(price), 2) AS avg_price
FROM s GROUP BY price_tier
"""


def price_tier_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    s = sold_products(ShopTables(spark, data_dir))
    return s.groupBy("price_tier").agg(
        F.count(F.lit(1)).alias("products"), F.sum("units").cast("bigint").alias("units"),
        mean("units", 1).alias("avg_units"),
        round_half_up(F.sum("revenue"), 2).alias("revenue"),
        mean("price", 2).alias("avg_price"))


CATEGORY_SALE_AMOUNT_SQL = f"""
WITH l AS ({CLEAN_ORDER_LINES_SQL}), p AS ({CLEAN_PRODUCTS_SQL})
SELECT p.category, sum(quantity * unit_price * (1 - discount))::DOUBLE AS sale_amount
FROM l JOIN p ON p.product_id = l.product_id GROUP BY p.category
"""


def category_sale_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded net sale amount per category (the category chart's data)."""
    s = sold_products(ShopTables(spark, data_dir))
    return (s.groupBy("category").agg(F.sum("sale_amount").cast("double").alias("sale_amount"))
            .orderBy(F.desc("sale_amount")))


# price elasticity ----------------------------------------------------------------------------

def elasticity_label(pearson) -> F.Column:
    return (F.when(pearson < -0.3, "strong").when(pearson < -0.1, "weak")
            .when(pearson < 0.1, "none").otherwise("positive"))


def category_price_elasticity(spark: SparkSession, data_dir: str, min_products: int = 10) -> DataFrame:
    """Per category: how units sold move with list price across its products.

    Pearson and Spearman correlations, the least-squares line of units on
    price and the point elasticity at the means.
    """
    s = kept_rows(sold_products(ShopTables(spark, data_dir)).select(
        "category", F.col("price").cast("double").alias("price"), F.col("units").cast("double").alias("units")))
    ranks = rank_correlation(s, ["category"], "price", "units").withColumnsRenamed({"category": "_category", "spearman": "spearman_raw"})
    g = s.groupBy("category").agg(
        F.count(F.lit(1)).alias("products"), F.avg("price").alias("mp"), F.avg("units").alias("mu"),
        F.corr("price", "units").alias("pearson_raw"),
        F.regr_slope("units", "price").alias("slope_raw"), F.regr_intercept("units", "price").alias("icpt_raw"),
        F.stddev_pop("price").alias("sp"), F.stddev_pop("units").alias("su"))
    g = g.join(ranks, F.col("category").eqNullSafe(F.col("_category")), "left")
    varies = F.col("sp") > 0
    usable = varies & (F.col("mu") != 0)
    pearson = F.when(varies & (F.col("su") > 0), F.col("pearson_raw"))
    out = g.filter(F.col("products") >= min_products).select(
        "category", "products",
        round_half_up(F.col("mp").cast("decimal(30,10)"), 2).alias("avg_price"),
        round_half_up(F.col("mu").cast("decimal(30,10)"), 1).alias("avg_units"),
        F.round(pearson, 4).alias("pearson"),
        F.round(F.when(varies & (F.col("su") > 0), F.col("spearman_raw")), 4).alias("spearman"),
        F.round(F.when(usable, F.col("slope_raw")), 6).alias("slope"),
        F.round(F.when(usable, F.col("icpt_raw")), 2).alias("intercept"),
        F.round(F.when(usable, F.col("slope_raw") * F.col("mp") / F.col("mu")), 4).alias("elasticity"),
        elasticity_label(F.round(pearson, 4)).alias("label"))
    return out.orderBy("category")


CATEGORY_PRICE_ELASTICITY_SQL = f"""
WITH l AS ({CLEAN_ORDER_LINES_SQL}), p AS ({CLEAN_PRODUCTS_SQL}),
s AS (SELECT p.category, p.price::DOUBLE AS price, sum(quantity)::DOUBLE AS units
      FROM l JOIN p ON p.product_id = l.product_id GROUP BY l.product_id, p.category, p.price),
r AS (SELECT *, rank() OVER (PARTITION BY category ORDER BY price)
                + (count(*) OVER (PARTITION BY category, price) - 1) / 2.0 AS rp,
               rank() OVER (PARTITION BY category ORDER BY units)
                + (count(*) OVER (PARTITION BY category, units) - 1) / 2.0 AS ru FROM s),
g AS (SELECT category, count(*) AS products, avg(price) AS mp, avg(units) AS mu,
             corr(price, units) AS pe, corr(rp, ru) AS sp_, regr_slope(units, price) AS sl,
             regr_intercept(units, price) AS ic, stddev_pop(price) AS sdp, stddev_pop(units) AS sdu
      FROM r GROUP BY category HAVING count(*) >= 10)
SELECT category, products, round(mp::DECIMAL(30,10), 2)::DOUBLE AS avg_price,
       round(mu::DECIMAL(30,10), 1)::DOUBLE AS avg_units,
       round(CASE WHEN sdp > 0 AND sdu > 0 THEN pe END, 4) AS pearson,
       round(CASE WHEN sdp > 0 AND sdu > 0 THEN sp_ END, 4) AS spearman,
       round(CASE WHEN sdp > 0 AND mu <> 0 THEN sl END, 6) AS slope,
       round(CASE WHEN sdp > 0 AND mu <> 0 THEN ic END, 2) AS intercept,
       round(CASE WHEN sdp > 0 AND mu <> 0 THEN sl * mp / mu END, 4) AS elasticity,
       CASE WHEN round(CASE WHEN sdp > 0 AND sdu > 0 THEN pe END, 4) < -0.3 THEN 'strong'
            WHEN round(CASE WHEN sdp > 0 AND sdu > 0 THEN pe END, 4) < -0.1 THEN 'weak'
            WHEN round(CASE WHEN sdp > 0 AND sdu > 0 THEN pe END, 4) < 0.1 THEN 'none' ELSE 'positive' END AS label
FROM g
"""


PRODUCT_RATING_SUMMARY_SQL = f"""
SELECT count(*) AS products, avg(rating_avg) AS mean_rating, median(rating_avg::DOUBLE) AS median_rating,
       stddev_samp(rating_avg) AS std_rating FROM ({CLEAN_PRODUCTS_SQL})
"""


def product_rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and spread of the stored ratings, every product weighing the same."""
    rating = F.col("rating_avg").cast("double")  # one decimal between 0 and 5: few distinct values reach the median
    return ShopTables(spark, data_dir).clean_products.agg(
        F.count(F.lit(1)).alias("products"), F.avg(rating).alias("mean_rating"), F.median(rating).alias("median_rating"),
        F.stddev_samp(rating).alias("std_rating"))
