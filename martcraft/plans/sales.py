"""Order and revenue marts.

Order-level marts group ``shop_orders`` by a low-cardinality key (month,
status, province, payment method).  Spark plans each as a partial
(map-side) hash aggregate followed by a final aggregate, so a hot key such
as the wholesale account never lands whole in one task.  ``order_id`` is
unique in ``shop_orders``, so order counts are plain counts; only buyers need
a distinct count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.config import VALID_ORDER_STATUSES
from martcraft.functions.columns import mean, month_str, pct, ratio, round_half_up
from martcraft.operators.shares import top_k, with_share
from martcraft.operators.spread import spread
from martcraft.sources.tables import ShopTables


def valid_orders(orders: DataFrame, statuses=VALID_ORDER_STATUSES) -> DataFrame:
    return orders.filter(F.col("order_status").isin(*statuses))


# monthly revenue of valid orders -------------------------------------------------

MONTHLY_REVENUE_SQL = """
SELECT strftime(order_date, '%Y-%m') AS month,
       count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers,
       round(sum(total_amount), 2) AS gross,
       round(sum(discount_amount), 2) AS discount,
       round(sum(actual_amount), 2) AS paid,
       round(avg(actual_amount), 2) AS avg_order,
       round(sum(actual_amount) / count(DISTINCT user_id), 2) AS per_buyer,
       round(100 * sum(discount_amount) / nullif(sum(total_amount), 0), 2) AS discount_rate_pct
FROM shop_orders
WHERE order_status IN ('completed', 'shipped', 'to_ship') AND order_date IS NOT NULL
GROUP BY 1
"""


def monthly_revenue_mart(orders: DataFrame, statuses=VALID_ORDER_STATUSES) -> DataFrame:
    """Per month of valid, dated orders: counts, money sums, averages and discount rate."""
    g = (valid_orders(orders, statuses)
         .filter(F.col("order_date").isNotNull())
         .groupBy(month_str("order_date").alias("month"))
         .agg(F.count("order_id").alias("orders"),
              F.count_distinct("user_id").alias("buyers"),
              F.sum("total_amount").alias("gross_sum"),
              F.sum("discount_amount").alias("discount_sum"),
              F.sum("actual_amount").alias("paid_sum"),
              mean("actual_amount", 2).alias("avg_paid")))
    return g.select(
        "month", "orders", "buyers",
        round_half_up("gross_sum", 2).alias("gross"),
        round_half_up("discount_sum", 2).alias("discount"),
        round_half_up("paid_sum", 2).alias("paid"),
        round_half_up("avg_paid", 2).alias("avg_order"),
        ratio("paid_sum", "buyers", 2).alias("per_buyer"),
        pct("discount_sum", "gross_sum", 2).alias("discount_rate_pct"),
    ).orderBy("month")


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_revenue_mart(ShopTables(spark, data_dir).orders)


# completed-sales views ------------------------------------------------------------

MONTHLY_COMPLETED_SALES_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
u AS (SELECT order_id, sum(quantity) AS units FROM l GROUP BY order_id),
o AS (SELECT o.*, u.units FROM shop_orders o JOIN u USING (order_id)
      WHERE o.order_status = 'completed' AND o.order_date IS NOT NULL)
SELECT strftime(order_date, '%Y-%m') AS month, count(DISTINCT order_id) AS order_count,
       count(DISTINCT user_id) AS unique_customers,
       sum(total_amount)::DOUBLE AS total_revenue, sum(discount_amount)::DOUBLE AS total_discount,
       sum(actual_amount)::DOUBLE AS actual_revenue, round(avg(actual_amount), 2) AS avg_order_value,
       sum(units)::BIGINT AS total_units
FROM o GROUP BY 1
"""

MONTHLY_SALES_ITEM_VIEW_SQL = """
SELECT strftime(o.order_date, '%Y-%m') AS month, count(DISTINCT o.order_id) AS order_count,
       count(DISTINCT o.user_id) AS unique_customers,
       sum(o.total_amount)::DOUBLE AS total_revenue, sum(o.discount_amount)::DOUBLE AS total_discount,
       sum(o.actual_amount)::DOUBLE AS actual_revenue, round(avg(o.actual_amount), 2) AS avg_order_value,
       sum(l.quantity)::BIGINT AS total_units
FROM shop_orders o JOIN order_lines l ON l.order_id = o.order_id
WHERE o.order_status = 'completed' AND o.order_date IS NOT NULL
GROUP BY 1
"""


def _completed_with_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Completed dated orders joined to a per-order line summary (lines pre-aggregated)."""
    per_order = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("quantity").alias("units"))
    done = orders.filter((F.col("order_status") == "completed") & F.col("order_date").isNotNull())
    return done.join(per_order, "order_id", "inner")


def monthly_completed_sales_mart(orders: DataFrame, lines: DataFrame) -> DataFrame:
    j = _completed_with_lines(orders, lines)
    g = j.groupBy(month_str("order_date").alias("month")).agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.sum("total_amount").cast("double").alias("total_revenue"),
        F.sum("discount_amount").cast("double").alias("total_discount"),
        F.sum("actual_amount").cast("double").alias("actual_revenue"),
        mean("actual_amount", 2).alias("avg_order_value"),
        F.sum("units").cast("bigint").alias("total_units"))
    return g.orderBy("month")


def monthly_completed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return monthly_completed_sales_mart(t.orders, t.lines)


def monthly_sales_item_view_mart(orders: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """The view as written: each order's amounts counted once per joined line.

    Lines are first summed per order (count and units), so the join carries one
    row per order and the per-line repetition becomes a weight.
    """
    j = _completed_with_lines(orders, raw_lines)
    w = F.col("n_lines").cast("decimal(20,0)")
    g = j.groupBy(month_str("order_date").alias("month")).agg(
        F.count("order_id").alias("order_count"),
        F.count_distinct("user_id").alias("unique_customers"),
        F.sum(F.col("total_amount") * w).alias("total_revenue"),
        F.sum(F.col("discount_amount") * w).alias("total_discount"),
        F.sum(F.col("actual_amount") * w).alias("actual_revenue"),
        F.sum(F.when(F.col("actual_amount").isNotNull(), w)).alias("weight"),
        F.sum("units").cast("bigint").alias("total_units"))
    return g.select(
        "month", "order_count", "unique_customers",
        F.col("total_revenue").cast("double").alias("total_revenue"),
        F.col("total_discount").cast("double").alias("total_discount"),
        F.col("actual_revenue").cast("double").alias("actual_revenue"),
        ratio("actual_revenue", "weight", 2).alias("avg_order_value"),
        "total_units").orderBy("month")


def monthly_sales_item_view(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return monthly_sales_item_view_mart(t.orders, t.raw("order_lines"))


# payment, province -----------------------------------------------------------------

PAYMENT_MIX_SQL = """
SELECT payment_method, count(*) AS orders,
       round(100 * count(*) / sum(count(*)) OVER (), 2) AS pct,
       round(sum(actual_amount), 2) AS paid_total, round(avg(actual_amount), 2) AS avg_paid
FROM shop_orders WHERE order_status IN ('completed', 'shipped', 'to_ship')
GROUP BY payment_method
"""


def payment_mix_mart(orders: DataFrame) -> DataFrame:
    g = valid_orders(orders).groupBy("payment_method").agg(
        F.count(F.lit(1)).alias("orders"),
        round_half_up(F.sum("actual_amount"), 2).alias("paid_total"),
        mean("actual_amount", 2).alias("avg_paid"))
    return with_share(g, "orders").select(
        "payment_method", "orders", "pct", "paid_total", "avg_paid").orderBy(F.desc("orders"))


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return payment_mix_mart(ShopTables(spark, data_dir).orders)


PROVINCE_RANKING_SQL = """
SELECT coalesce(shipping_province, 'unknown') AS province, count(DISTINCT order_id) AS orders,
       count(DISTINCT user_id) AS buyers, round(sum(actual_amount), 2) AS revenue,
       round(avg(actual_amount), 2) AS avg_order,
       round(sum(actual_amount) / count(DISTINCT user_id), 2) AS per_buyer
FROM shop_orders WHERE order_status IN ('completed', 'shipped', 'to_ship')
GROUP BY 1 ORDER BY sum(actual_amount) DESC NULLS LAST, province LIMIT 15
"""


def province_ranking_mart(orders: DataFrame, k: int = 15) -> DataFrame:
    g = (valid_orders(orders)
         .groupBy(F.coalesce("shipping_province", F.lit("unknown")).alias("province"))
         .agg(F.count("order_id").alias("orders"),
              F.count_distinct("user_id").alias("buyers"),
              F.sum("actual_amount").alias("paid_sum"),
              mean("actual_amount", 2).alias("avg_paid")))
    out = g.select("province", "orders", "buyers",
                   round_half_up("paid_sum", 2).alias("revenue"),
                   round_half_up("avg_paid", 2).alias("avg_order"),
                   ratio("paid_sum", "buyers", 2).alias("per_buyer"), "paid_sum")
    return top_k(out, k, F.desc_nulls_last("paid_sum"), "province").drop("paid_sum")


def province_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_ranking_mart(ShopTables(spark, data_dir).orders)


# basket size -------------------------------------------------------------------------

BASKET_SIZE_STATS_SQL = """
WITH l AS (SELECT DISTINCT * FROM order_lines),
b AS (SELECT l.order_id, count(DISTINCT product_id) AS n, sum(quantity) AS units
      FROM l JOIN shop_orders o ON o.order_id = l.order_id
      WHERE o.order_status IN ('completed', 'shipped', 'to_ship') GROUP BY l.order_id)
SELECT round(avg(n), 1) AS avg_products, round(avg(units), 1) AS avg_units,
       max(n) AS max_products, min(n) AS min_products,
       round(100 * count(*) FILTER (WHERE n = 1) / count(*), 2) AS pct_single,
       round(100 * count(*) FILTER (WHERE n BETWEEN 2 AND 3) / count(*), 2) AS pct_two_three,
       round(100 * count(*) FILTER (WHERE n >= 4) / count(*), 2) AS pct_four_plus
FROM b
"""


def basket_size_stats_mart(orders: DataFrame, lines: DataFrame) -> DataFrame:
    per_order = (lines.join(spread(valid_orders(orders).select("order_id"), "order_id"), "order_id", "left_semi")
                 .groupBy("order_id")
                 .agg(F.count_distinct("product_id").alias("n"), F.sum("quantity").alias("units")))
    n = F.col("n")
    return per_order.agg(
        mean(n, 1).alias("avg_products"),
        mean("units", 1).alias("avg_units"),
        F.max(n).cast("bigint").alias("max_products"),
        F.min(n).cast("bigint").alias("min_products"),
        pct(F.count_if(n == 1), F.count(F.lit(1))).alias("pct_single"),
        pct(F.count_if(n.between(2, 3)), F.count(F.lit(1))).alias("pct_two_three"),
        pct(F.count_if(n >= 4), F.count(F.lit(1))).alias("pct_four_plus"))


def basket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return basket_size_stats_mart(t.orders, t.lines)


# approximate marts for very large histories ----------------------------------------------

def approx_monthly_buyers_mart(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact order counts and HyperLogLog++ distinct buyers per month.

    Each month keeps a fixed-size sketch (about 2^14 registers at rsd 0.01), so
    memory does not grow with the number of buyers.
    """
    return (valid_orders(orders).filter(F.col("order_date").isNotNull())
            .groupBy(month_str("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.approx_count_distinct("user_id", rsd).alias("buyers"))
            .orderBy("month"))


def approx_monthly_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_monthly_buyers_mart(ShopTables(spark, data_dir).orders)


def approx_paid_quantiles_mart(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles of paid amount per payment method.

    Rank error is at most n/accuracy, well inside 1% of n; each returned value
    is one of the group's amounts.
    """
    qs = F.percentile_approx("actual_amount", [0.25, 0.5, 0.75, 0.9, 0.99], accuracy)
    g = (orders.filter(F.col("actual_amount").isNotNull())
         .groupBy("payment_method")
         .agg(F.count(F.lit(1)).alias("n"), qs.alias("q")))
    return g.select("payment_method", "n", *[
        F.col("q")[i].cast("double").alias(name)
        for i, name in enumerate(("q25", "q50", "q75", "q90", "q99"))])


def approx_paid_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_paid_quantiles_mart(ShopTables(spark, data_dir).orders)


MONTHLY_ORDER_GROWTH_SQL = """
WITH m AS (SELECT date_trunc('month', order_date) AS month, count(*)::DOUBLE AS n FROM shop_orders WHERE order_date IS NOT NULL GROUP BY 1),
c AS (SELECT month, 100 * (n / lag(n) OVER (ORDER BY month) - 1) AS change FROM m)
SELECT count(*) AS months, avg(change) AS mean_change_pct, max(change) AS max_change_pct,
       (SELECT strftime(month, '%Y-%m') FROM c WHERE change IS NOT NULL ORDER BY change DESC, month LIMIT 1) AS max_change_month,
       min(change) AS min_change_pct,
       (SELECT strftime(month, '%Y-%m') FROM c WHERE change IS NOT NULL ORDER BY change, month LIMIT 1) AS min_change_month
FROM c HAVING count(*) > 0
"""


def order_growth_mart(orders: DataFrame) -> DataFrame:
    """One row: mean month-over-month change of the order count, and the months of strongest growth and decline.

    Each month is compared with the previous month present; of equal changes the earlier month counts.
    """
    monthly = (orders.filter(F.col("order_date").isNotNull()).groupBy(month_str("order_date").alias("month"))
               .agg(F.count(F.lit(1)).alias("n")))
    change = 100 * (F.col("n") / F.lag("n").over(Window.orderBy("month")) - 1)  # a row per month
    months = monthly.select("month", change.alias("change"), F.row_number().over(Window.orderBy("month")).alias("number"))
    known = F.col("change").isNotNull()
    return months.agg(
        F.count(F.lit(1)).alias("months"), F.avg("change").alias("mean_change_pct"), F.max("change").alias("max_change_pct"),
        F.max_by("month", F.when(known, F.struct("change", -F.col("number")))).alias("max_change_month"),
        F.min("change").alias("min_change_pct"),
        F.min_by("month", F.when(known, F.struct("change", "number"))).alias("min_change_month")).filter("months > 0")


def monthly_order_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return order_growth_mart(ShopTables(spark, data_dir).orders)
