"""Load jobs: raw landing exports -> typed tables.

The transforms (``typed_*``) are pure DataFrame functions; the ``load_*`` jobs
read with the explicit schema, write the typed table (replacing the previous
load) and return a one-row report of rows read and kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.functions.columns import exact_true_flag, month_str, strict_date
from martcraft.operators.spread import one_per_key
from martcraft.sources import sinks
from martcraft.sources.schemas import ORDERS_TABLE_COLUMNS
from martcraft.sources.tables import ShopTables

SHOPPER_DATE_COLUMNS = ("registration_date", "first_order_date", "last_order_date")


def typed_shoppers(raw: DataFrame) -> DataFrame:
    """One row per user_id (repeated export rows are identical copies); text dates parsed."""
    out = one_per_key(raw, "user_id")
    return out.withColumns({c: strict_date(c) for c in SHOPPER_DATE_COLUMNS})


def typed_products(raw: DataFrame) -> DataFrame:
    """Products pass unchanged: the export already holds one row per product_id."""
    return raw


def typed_orders(raw: DataFrame) -> DataFrame:
    """Orders in the table's column order (the export's order differs)."""
    return raw.select(*ORDERS_TABLE_COLUMNS)


def typed_order_lines(raw: DataFrame) -> DataFrame:
    """One row per item_id; repeated export rows are identical copies."""
    return one_per_key(raw, "item_id")


def typed_reviews(raw: DataFrame) -> DataFrame:
    """Reviews with the text verified flag and text date parsed; rating as int."""
    return raw.select(
        "review_id", "user_id", "product_id", "order_id",
        F.col("rating").cast("int").alias("rating"),
        "review_text",
        strict_date("review_date").alias("review_date"),
        exact_true_flag("is_verified_purchase").alias("is_verified_purchase"),
    )


# Query entry points: (spark, data_dir) -> typed table ------------------------

def load_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).users


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).products


def load_shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).orders


def load_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).lines


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).reviews


# DuckDB statements of the typed tables, used to check the loaders.
_TEXT_DATE = ("CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
              "THEN try_strptime({c}, '%Y-%m-%d')::DATE END AS {c}")

LOAD_SHOPPERS_SQL = f"""
SELECT DISTINCT user_id, username, real_name, email, phone, gender, age, province, city,
       {_TEXT_DATE.format(c="registration_date")}, membership_level, total_orders, total_spent, avg_order_value,
       {_TEXT_DATE.format(c="first_order_date")}, {_TEXT_DATE.format(c="last_order_date")},
       total_reviews, avg_rating_given, account_age_days
FROM shoppers
"""

LOAD_PRODUCTS_SQL = "SELECT * FROM products"

LOAD_SHOP_ORDERS_SQL = """
SELECT order_id, user_id, order_date, total_amount, discount_amount, actual_amount, payment_method,
       shipping_method, shipping_cost, order_status, shipping_province, shipping_city
FROM shop_orders
"""

LOAD_ORDER_LINES_SQL = "SELECT DISTINCT item_id, order_id, product_id, quantity, unit_price, discount FROM order_lines"

LOAD_REVIEWS_SQL = f"""
SELECT review_id, user_id, product_id, order_id, rating::INT AS rating, review_text,
       {_TEXT_DATE.format(c="review_date")},
       coalesce(is_verified_purchase IN ('True', 'TRUE', 'true', '1'), false) AS is_verified_purchase
FROM reviews
"""


# Write jobs ------------------------------------------------------------------

def _rows_report(spark: SparkSession, table: str, raw: DataFrame, written_path: str) -> DataFrame:
    """rows_read from the landing table, rows_kept from what was written."""
    kept = spark.read.parquet(written_path).agg(F.count(F.lit(1))).scalar()
    return raw.agg(F.count(F.lit(1)).alias("rows_read")).select(
        F.lit(table).alias("table_name"), "rows_read", kept.alias("rows_kept"))


def run_load(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Load all five typed tables into ``out_dir`` (replace mode).

    Orders are partitioned by order month so month-bounded queries prune files.
    Returns per-table reports: rows read and kept, and for reviews the
    verified/unverified split.
    """
    t = ShopTables(spark, data_dir)
    out = out_dir.rstrip("/")
    reports: dict[str, DataFrame] = {}
    sinks.write_parquet(t.users, f"{out}/users")
    reports["users"] = _rows_report(spark, "users", t.raw("shoppers"), f"{out}/users")
    sinks.write_parquet(t.products, f"{out}/products")
    reports["products"] = _rows_report(spark, "products", t.raw("products"), f"{out}/products")
    orders = t.orders.withColumn("order_month", F.coalesce(month_str("order_date"), F.lit("none")))
    sinks.write_parquet(orders, f"{out}/orders", partition_by=["order_month"])
    reports["orders"] = _rows_report(spark, "orders", t.raw("shop_orders"), f"{out}/orders")
    sinks.write_parquet(t.lines, f"{out}/order_lines")
    reports["order_lines"] = _rows_report(spark, "order_lines", t.raw("order_lines"),
                                          f"{out}/order_lines")
    sinks.write_parquet(t.reviews, f"{out}/reviews")
    reports["reviews"] = _rows_report(spark, "reviews", t.raw("reviews"), f"{out}/reviews")
    reports["reviews_verified"] = spark.read.parquet(f"{out}/reviews").agg(
        F.count_if(F.col("is_verified_purchase")).alias("verified"),
        F.count_if(~F.col("is_verified_purchase")).alias("unverified"),
    )
    return reports
