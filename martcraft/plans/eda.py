"""Exploratory marts over the cleaned orders and the denormalised sales fact.

These marts count every order status (cancelled included), as exploratory
views of the whole order book.  Groupings are by low-cardinality keys; top-k
reports sort only the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.functions.columns import ratio, mean, pct, round_half_up
from martcraft.operators.ranking import group_quantiles
from martcraft.operators.shares import top_k, with_share
from martcraft.plans.cleaning import (CLEAN_ORDER_LINES_SQL, CLEAN_ORDERS_SQL, CLEAN_PRODUCTS_SQL,
                                      CLEAN_SHOPPERS_SQL)
from martcraft.sources.tables import ShopTables

_CO = f"({CLEAN_ORDERS_SQL})"
_FACTS = f"""(SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount, l.line_total,
  o.user_id, o.order_date, o.order_month, o.order_status, o.payment_method, o.shipping_province,
  p.category, p.subcategory, p.brand, p.price
  FROM ({CLEAN_ORDER_LINES_SQL}) l LEFT JOIN ({CLEAN_ORDERS_SQL}) o ON o.order_id = l.order_id
  LEFT JOIN ({CLEAN_PRODUCTS_SQL}) p ON p.product_id = l.product_id)"""


def _dated(orders: DataFrame) -> DataFrame:
    return orders.filter(F.col("order_date").isNotNull())


# order book -------------------------------------------------------------------------

ORDER_STATUS_SHARE_SQL = f"""
SELECT order_status, count(*) AS orders, round(100 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM {_CO} WHERE order_status IS NOT NULL GROUP BY order_status
"""


def order_status_share_mart(clean_orders: DataFrame) -> DataFrame:
    g = (clean_orders.filter(F.col("order_status").isNotNull()).groupBy("order_status")
         .agg(F.count(F.lit(1)).alias("orders")))
    return with_share(g, "orders").orderBy("orders")


def order_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_status_share_mart(ShopTables(spark, data_dir).clean_orders)


LEVEL_ORDER_SPENDING_SQL = f"""
SELECT u.membership_level, count(*) AS orders, round(avg(o.actual_amount), 2) AS mean_paid,
       round(quantile_cont(o.actual_amount::DOUBLE, 0.5)::DECIMAL(30,10), 2)::DOUBLE AS median_paid,
       round(sum(o.actual_amount), 2)::DOUBLE AS total_paid,
       round(100 * count(*) / sum(count(*)) OVER (), 2) AS order_pct
FROM {_CO} o LEFT JOIN ({CLEAN_SHOPPERS_SQL}) u ON u.user_id = o.user_id GROUP BY u.membership_level
"""


def level_order_spending_mart(clean_orders: DataFrame, clean_users: DataFrame) -> DataFrame:
    """Per membership level (null for unknown users): orders and paid-amount mean, median, sum.

    The median is exact and distributed (:func:`group_quantiles`): a level holding
    most of the order book is ranked across many tasks instead of one.
    """
    j = clean_orders.select("order_id", "user_id", "actual_amount").join(
        clean_users.select("user_id", "membership_level"), "user_id", "left")
    g = j.groupBy("membership_level").agg(
        F.count(F.lit(1)).alias("orders"), mean("actual_amount", 2).alias("mean_paid"),
        round_half_up(F.sum("actual_amount"), 2).alias("total_paid"))
    med = group_quantiles(j, ["membership_level"], "actual_amount", {"_median": 0.5})
    g = g.join(med.withColumnRenamed("membership_level", "_lvl"),
               g["membership_level"].eqNullSafe(F.col("_lvl")), "left").drop("_lvl")
    g = g.withColumn("median_paid", round_half_up(F.col("_median").cast("decimal(30,10)"), 2)).drop("_median")
    return with_share(g.select("membership_level", "orders", "mean_paid", "median_paid", "total_paid"),
                      "orders", "order_pct").orderBy(F.desc("orders"))


def level_order_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return level_order_spending_mart(t.clean_orders, t.clean_users)


WEEKDAY_ORDERS_SQL = f"""
SELECT day_of_week, day_of_week_name AS day_name, count(*) AS orders, round(avg(actual_amount), 2) AS mean_paid,
       round(sum(actual_amount), 2)::DOUBLE AS total_paid, is_weekend
FROM {_CO} WHERE order_date IS NOT NULL GROUP BY day_of_week, day_of_week_name, is_weekend
"""


def weekday_orders_mart(clean_orders: DataFrame) -> DataFrame:
    return (_dated(clean_orders)
            .groupBy("day_of_week", F.col("day_of_week_name").alias("day_name"), "is_weekend")
            .agg(F.count(F.lit(1)).alias("orders"), mean("actual_amount", 2).alias("mean_paid"),
                 round_half_up(F.sum("actual_amount"), 2).alias("total_paid"))
            .select("day_of_week", "day_name", "orders", "mean_paid", "total_paid", "is_weekend")
            .orderBy("day_of_week"))


def weekday_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_orders_mart(ShopTables(spark, data_dir).clean_orders)


WEEKEND_VS_WEEKDAY_SQL = f"""
SELECT is_weekend, count(*) AS orders, round(avg(actual_amount), 2) AS mean_paid
FROM {_CO} WHERE order_date IS NOT NULL GROUP BY is_weekend
"""


def weekend_vs_weekday_mart(clean_orders: DataFrame) -> DataFrame:
    return (_dated(clean_orders).groupBy("is_weekend")
            .agg(F.count(F.lit(1)).alias("orders"), mean("actual_amount", 2).alias("mean_paid"))
            .orderBy("is_weekend"))


def weekend_vs_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekend_vs_weekday_mart(ShopTables(spark, data_dir).clean_orders)


def monthly_order_series(clean_orders: DataFrame) -> DataFrame:
    """Per order month of dated orders (all statuses): orders, paid revenue sum (decimal), discount, mean."""
    return (_dated(clean_orders).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("actual_amount").alias("revenue_dec"),
        mean("actual_amount", 2).alias("avg_dec"), F.sum("discount_amount").alias("discount_dec")))


MONTHLY_REVENUE_TREND_SQL = f"""
WITH m AS (SELECT order_month, count(*) AS orders, sum(actual_amount) AS rev, avg(actual_amount) AS a,
                  sum(discount_amount) AS d FROM {_CO} WHERE order_date IS NOT NULL GROUP BY order_month)
SELECT order_month, orders, round(rev, 2)::DOUBLE AS revenue, round(a, 2) AS avg_order, round(d, 2)::DOUBLE AS discount,
       round(100 * (rev / nullif(lag(rev) OVER (ORDER BY order_month), 0) - 1), 4) AS mom_pct
FROM m
"""


def monthly_revenue_trend_mart(clean_orders: DataFrame) -> DataFrame:
    m = monthly_order_series(clean_orders)
    prev = F.lag("revenue_dec").over(Window.orderBy("order_month"))
    mom = ratio(F.col("revenue_dec") - prev, prev, 4, factor=100)
    return m.select("order_month", "orders", round_half_up("revenue_dec", 2).alias("revenue"),
                    round_half_up("avg_dec", 2).alias("avg_order"),
                    round_half_up("discount_dec", 2).alias("discount"),
                    mom.alias("mom_pct")).orderBy("order_month")


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_trend_mart(ShopTables(spark, data_dir).clean_orders)


MONTHLY_PAID_CHART_SQL = f"""
SELECT order_month AS month, sum(actual_amount)::DOUBLE AS paid FROM {_CO} WHERE order_date IS NOT NULL GROUP BY 1
"""


def monthly_paid_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paid amount per order month over all orders (the monthly revenue chart's data)."""
    m = monthly_order_series(ShopTables(spark, data_dir).clean_orders)
    return m.select(F.col("order_month").alias("month"), F.col("revenue_dec").cast("double").alias("paid")
                    ).orderBy("month")


# geography -------------------------------------------------------------------------

PROVINCE_SALES_SQL = f"""
SELECT shipping_province AS province, count(*) AS orders, sum(actual_amount)::DOUBLE AS revenue,
       sum(actual_amount)::DOUBLE / count(*) AS aov
FROM {_CO} GROUP BY shipping_province
"""


def province_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shipping province, all orders: orders, unrounded paid revenue, average order value."""
    g = ShopTables(spark, data_dir).clean_orders.groupBy(F.col("shipping_province").alias("province")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("actual_amount").alias("rev"))
    return g.select("province", "orders", F.col("rev").cast("double").alias("revenue"),
                    (F.col("rev").cast("double") / F.col("orders")).alias("aov")).orderBy(F.desc("aov"))


PROVINCE_SPENDING_SQL = f"""
SELECT shipping_province AS province, count(*) AS orders, round(avg(actual_amount), 2) AS mean_paid,
       round(sum(actual_amount), 2)::DOUBLE AS total_paid
FROM {_CO} GROUP BY 1 ORDER BY sum(actual_amount) DESC NULLS LAST, province LIMIT 15
"""


def province_spending(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    g = ShopTables(spark, data_dir).clean_orders.groupBy(F.col("shipping_province").alias("province")).agg(
        F.count(F.lit(1)).alias("orders"), mean("actual_amount", 2).alias("mean_paid"),
        F.sum("actual_amount").alias("_sum"))
    out = g.select("province", "orders", "mean_paid", round_half_up("_sum", 2).alias("total_paid"), "_sum")
    return top_k(out, k, F.desc_nulls_last("_sum"), "province").drop("_sum")


TOP_CITIES_SQL = f"""
SELECT shipping_province, shipping_city, count(*) AS orders, round(sum(actual_amount), 2)::DOUBLE AS total_paid,
       round(avg(actual_amount), 2) AS mean_paid, count(DISTINCT user_id) AS buyers
FROM {_CO} GROUP BY 1, 2 ORDER BY orders DESC, shipping_province, shipping_city LIMIT 10
"""


def top_cities(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    g = ShopTables(spark, data_dir).clean_orders.groupBy("shipping_province", "shipping_city").agg(
        F.count(F.lit(1)).alias("orders"), round_half_up(F.sum("actual_amount"), 2).alias("total_paid"),
        mean("actual_amount", 2).alias("mean_paid"), F.count_distinct("user_id").alias("buyers"))
    return top_k(g, k, F.desc("orders"), "shipping_province", "shipping_city")


TOP_CITIES_BY_REVENUE_SQL = f"""
SELECT shipping_city AS city, sum(actual_amount)::DOUBLE AS revenue FROM {_CO}
GROUP BY 1 ORDER BY sum(actual_amount) DESC NULLS LAST, city LIMIT 10
"""


def top_cities_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """City names with most paid revenue; equal names in different provinces merge."""
    g = ShopTables(spark, data_dir).clean_orders.groupBy(F.col("shipping_city").alias("city")).agg(
        F.sum("actual_amount").alias("_sum"))
    out = g.select("city", F.col("_sum").cast("double").alias("revenue"), "_sum")
    return top_k(out, k, F.desc_nulls_last("_sum"), "city").drop("_sum")


# sales fact -------------------------------------------------------------------------

CATEGORY_SALES_SQL = f"""
SELECT category, count(DISTINCT product_id) AS products, sum(quantity) AS units,
       round(sum(line_total), 2)::DOUBLE AS revenue, round(avg(unit_price), 2) AS avg_unit_price,
       round(100 * sum(line_total) / sum(sum(line_total)) OVER (), 2) AS revenue_pct
FROM {_FACTS} GROUP BY category
"""


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    f = ShopTables(spark, data_dir).line_facts
    g = f.groupBy("category").agg(
        F.count_distinct("product_id").alias("products"), F.sum("quantity").cast("bigint").alias("units"),
        F.sum("line_total").alias("_rev"), mean("unit_price", 2).alias("avg_unit_price"))
    return g.select("category", "products", "units", round_half_up("_rev", 2).alias("revenue"),
                    "avg_unit_price",
                    pct(F.col("_rev"), F.sum("_rev").over(Window.partitionBy())).alias("revenue_pct")
                    ).orderBy(F.desc("revenue"))


TOP_SUBCATEGORIES_PER_CATEGORY_SQL = f"""
WITH f AS (SELECT * FROM {_FACTS} WHERE category IS NOT NULL),
c AS (SELECT category, row_number() OVER (ORDER BY sum(line_total) DESC, category) AS category_rank
      FROM f GROUP BY category),
s AS (SELECT category, subcategory, sum(line_total) AS revenue,
             row_number() OVER (PARTITION BY category ORDER BY sum(line_total) DESC, subcategory) AS subcategory_rank
      FROM f GROUP BY category, subcategory)
SELECT s.category, c.category_rank::INT AS category_rank, subcategory, subcategory_rank::INT AS subcategory_rank,
       revenue::DOUBLE AS revenue
FROM s JOIN c USING (category) WHERE category_rank <= 5 AND subcategory_rank <= 3
"""


def top_subcategories_per_category(spark: SparkSession, data_dir: str, categories: int = 5,
                                   per_category: int = 3) -> DataFrame:
    f = ShopTables(spark, data_dir).line_facts.filter(F.col("category").isNotNull())
    sub = f.groupBy("category", "subcategory").agg(F.sum("line_total").alias("revenue"))
    cat_rev = F.sum("revenue").over(Window.partitionBy("category"))
    ranked = sub.select(
        "category", "subcategory", "revenue", cat_rev.alias("cat_rev"),
        F.row_number().over(Window.partitionBy("category").orderBy(F.desc("revenue"), "subcategory"))
        .alias("subcategory_rank"))
    cat_rank = F.dense_rank().over(Window.orderBy(F.desc("cat_rev"), "category"))
    out = ranked.withColumn("category_rank", cat_rank)
    return (out.filter((F.col("category_rank") <= categories) & (F.col("subcategory_rank") <= per_category))
            .select("category", F.col("category_rank").cast("int"), "subcategory",
                    F.col("subcategory_rank").cast("int"), F.col("revenue").cast("double"))
            .orderBy("category_rank", "subcategory_rank"))


def _product_totals(t: ShopTables) -> DataFrame:
    f = t.line_facts
    g = f.groupBy("product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"), F.sum("line_total").alias("_rev"),
        F.count_distinct("order_id").alias("orders"))
    names = t.products.select("product_id", "product_name", "category")
    return g.join(names, "product_id", "left")


TOP_PRODUCTS_BY_UNITS_SQL = f"""
WITH g AS (SELECT product_id, sum(quantity) AS units, sum(line_total) AS rev, count(DISTINCT order_id) AS orders
           FROM {_FACTS} GROUP BY product_id)
SELECT g.product_id, p.product_name, p.category, units, round(rev, 2)::DOUBLE AS revenue, orders
FROM g LEFT JOIN products p USING (product_id) ORDER BY units DESC, product_id LIMIT 10
"""

TOP_PRODUCTS_BY_REVENUE_SQL = TOP_PRODUCTS_BY_UNITS_SQL.replace(
    "ORDER BY units DESC, product_id", "ORDER BY rev DESC, product_id")


def top_products_by_units(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    g = _product_totals(ShopTables(spark, data_dir))
    out = top_k(g, k, F.desc("units"), "product_id")
    return out.select("product_id", "product_name", "category", "units",
                      round_half_up("_rev", 2).alias("revenue"), "orders")


def top_products_by_revenue(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    g = _product_totals(ShopTables(spark, data_dir))
    out = top_k(g, k, F.desc("_rev"), "product_id")
    return out.select("product_id", "product_name", "category", "units",
                      round_half_up("_rev", 2).alias("revenue"), "orders")


TOP_BRANDS_SQL = f"""
WITH g AS (SELECT brand, sum(line_total) AS rev, sum(quantity) AS units, count(DISTINCT product_id) AS products
           FROM {_FACTS} WHERE brand IS NOT NULL GROUP BY brand),
a AS (SELECT *, sum(rev) OVER () AS all_rev FROM g),
t AS (SELECT * FROM a ORDER BY round(rev, 2) DESC, brand LIMIT 10)
SELECT brand, round(rev, 2)::DOUBLE AS revenue, units, products,
       round(100 * round(rev, 2) / sum(round(rev, 2)) OVER (), 2) AS share_of_top10_pct,
       round(100 * round(rev, 2) / all_rev, 2) AS share_of_all_pct
FROM t
"""


def top_brands(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    f = ShopTables(spark, data_dir).line_facts.filter(F.col("price").isNotNull())
    g = f.groupBy("brand").agg(F.sum("line_total").alias("_rev"), F.sum("quantity").cast("bigint").alias("units"),
                               F.count_distinct("product_id").alias("products"))
    g = g.withColumns({"_all": g.agg(F.sum("_rev")).scalar(), "_r2": F.round("_rev", 2)})
    top = top_k(g, k, F.desc("_r2"), "brand")
    return top.select("brand", F.col("_r2").cast("double").alias("revenue"), "units", "products",
                      pct(F.col("_r2"), F.sum("_r2").over(Window.partitionBy())).alias("share_of_top10_pct"),
                      pct(F.col("_r2"), F.col("_all")).alias("share_of_all_pct")).orderBy(F.desc("revenue"), "brand")


# headline KPIs -------------------------------------------------------------------------

BUSINESS_SUMMARY_SQL = f"""
WITH o AS (SELECT sum(actual_amount) AS rev, count(*) AS n, avg(actual_amount) AS aov FROM {_CO}),
u AS (SELECT count(*) AS n, count(*) FILTER (WHERE total_orders > 1) AS rep FROM ({CLEAN_SHOPPERS_SQL})),
p AS (SELECT count(*) AS n FROM products), r AS (SELECT count(*) AS n FROM reviews)
SELECT * FROM (VALUES
 ('total_revenue', (SELECT rev FROM o)::DOUBLE), ('total_orders', (SELECT n FROM o)::DOUBLE),
 ('total_users', (SELECT n FROM u)::DOUBLE), ('total_products', (SELECT n FROM p)::DOUBLE),
 ('total_reviews', (SELECT n FROM r)::DOUBLE), ('avg_order_value', (SELECT aov FROM o)::DOUBLE),
 ('revenue_per_user', (SELECT rev FROM o)::DOUBLE / (SELECT n FROM u)),
 ('repeat_rate_pct', 100.0 * (SELECT rep FROM u) / (SELECT n FROM u)),
 ('review_rate_pct', 100.0 * (SELECT n FROM r) / (SELECT n FROM o))) v(metric, value)
"""


def business_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine headline KPIs as (metric, value) rows from one aggregate per table."""
    t = ShopTables(spark, data_dir)
    users = t.clean_users.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("total_orders") > 1).alias("rep"))
    n_users = users.select("n").scalar()
    n_repeat = users.select("rep").scalar()
    n_products = t.clean_products.agg(F.count(F.lit(1))).scalar()
    n_reviews = t.clean_reviews.agg(F.count(F.lit(1))).scalar()
    o = t.clean_orders.agg(F.sum("actual_amount").alias("rev"), F.count(F.lit(1)).alias("n"),
                           F.avg("actual_amount").alias("aov"))
    wide = o.select(
        F.col("rev").cast("double").alias("total_revenue"), F.col("n").cast("double").alias("total_orders"),
        n_users.cast("double").alias("total_users"), n_products.cast("double").alias("total_products"),
        n_reviews.cast("double").alias("total_reviews"), F.col("aov").cast("double").alias("avg_order_value"),
        F.try_divide(F.col("rev").cast("double"), n_users.cast("double")).alias("revenue_per_user"),
        F.try_divide(n_repeat * 100.0, n_users.cast("double")).alias("repeat_rate_pct"),
        F.try_divide(n_reviews * 100.0, F.col("n").cast("double")).alias("review_rate_pct"))
    return wide.unpivot(ids=[], values=wide.columns, variableColumnName="metric", valueColumnName="value")
