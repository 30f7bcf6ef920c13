"""Cleaning and feature engineering of the five typed tables.

Order of work per table: fill missing values, parse, flag outliers, strip
white space, derive features.  Global statistics used by fills (medians,
price quartiles) are scalar subqueries: Catalyst computes them once as a
separate aggregation and inlines the value, so no row ever travels to the
Spark driver and no join is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.config import AGE_GROUPS, WEEKDAY_NAMES
from martcraft.functions.columns import month_str, strict_date, strip_ws
from martcraft.sources import sinks
from martcraft.sources.tables import ShopTables


# users -----------------------------------------------------------------------

def age_group(age) -> F.Column:
    """Right-closed age bands (lo, hi]; ages outside (0, 200] get no band."""
    out = None
    for label, lo, hi in AGE_GROUPS:
        pred = (age > lo) & (age <= hi)
        out = F.when(pred, F.lit(label)) if out is None else out.when(pred, F.lit(label))
    return out


def age_group_order(group) -> F.Column:
    out = None
    for i, (label, _, _) in enumerate(AGE_GROUPS, start=1):
        out = F.when(group == label, F.lit(i)) if out is None else out.when(group == label, F.lit(i))
    return out


def clean_users(users: DataFrame) -> DataFrame:
    """Typed users -> cleaned users with fills, stripped text, outlier flag and age group."""
    median_age = users.agg(F.median("age")).scalar()
    filled = users.fillna({
        "gender": "unknown", "province": "unknown", "city": "unknown",
        "membership_level": "regular",
        "total_orders": 0, "total_reviews": 0, "account_age_days": 0,
    }).withColumns({
        "age": F.coalesce(F.col("age"), median_age.cast("int")),
        "total_spent": F.coalesce(F.col("total_spent"), F.lit(0).cast("decimal(12,2)")),
        "avg_order_value": F.coalesce(F.col("avg_order_value"), F.lit(0).cast("decimal(10,2)")),
        "avg_rating_given": F.coalesce(F.col("avg_rating_given"), F.lit(0).cast("decimal(3,1)")),
    })
    flagged = filled.withColumn(
        "age_outlier_flag", F.when((F.col("age") < 10) | (F.col("age") > 100), 1).otherwise(0))
    stripped = flagged.withColumns({c: strip_ws(c) for c in ("province", "city", "membership_level")})
    return stripped.withColumn("age_group", age_group(F.col("age")))


# products ----------------------------------------------------------------------

PRICE_TIERS = ("low", "mid", "high", "premium")


def clean_products(products: DataFrame) -> DataFrame:
    """Typed products -> cleaned products with price repair, flags, tier, margin, turnover."""
    median_rating = products.agg(F.median("rating_avg")).scalar()
    median_price = products.filter(F.col("price") >= 0).agg(F.median("price")).scalar()
    filled = products.fillna({
        "category": "other", "subcategory": "other", "brand": "unknown_brand", "status": "on_sale",
    }).withColumn(
        "rating_avg",
        F.coalesce(F.col("rating_avg"), F.round(median_rating.cast("decimal(20,10)"), 1).cast("decimal(3,1)")),
    )
    repaired = filled.withColumn(
        "price",
        F.when(F.col("price") < 0, F.round(median_price.cast("decimal(20,10)"), 2))
        .otherwise(F.col("price")).cast("decimal(10,2)"),
    )
    flagged = repaired.withColumn(
        "price_below_cost_flag",
        F.when(F.col("price") < F.col("cost_price"), 1).otherwise(0))
    stripped = flagged.withColumns({c: strip_ws(c) for c in ("brand", "status")})
    return add_product_features(stripped)


def add_product_features(products: DataFrame) -> DataFrame:
    quartiles = products.agg(F.percentile("price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))).scalar()
    price = F.col("price").cast("double")
    tier = (F.when(price <= quartiles[0], "low")
            .when(price <= quartiles[1], "mid")
            .when(price <= quartiles[2], "high")
            .otherwise("premium"))
    margin = F.round(
        F.try_divide((F.col("price") - F.col("cost_price")) * 100, F.nullif(F.col("price"), F.lit(0))), 2)
    turnover = F.when(
        F.col("stock_quantity") > 0,
        F.round(F.col("sales_count").cast("decimal(20,0)") / F.col("stock_quantity").cast("decimal(20,0)"), 4))
    return products.withColumns({
        "price_tier": tier,
        "profit_margin": margin.cast("double"),
        "turnover_ratio": turnover.cast("double"),
    })


# orders ----------------------------------------------------------------------

def weekday_name(day_of_week) -> F.Column:
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    return F.when(day_of_week.isNotNull(), F.element_at(names, day_of_week + 1))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Typed orders -> cleaned orders with fills, cost repair, flag and calendar features."""
    filled = orders.fillna({
        "payment_method": "unknown", "shipping_province": "unknown", "shipping_city": "unknown",
        "shipping_method": "standard",
    })
    stripped = filled.withColumns({c: strip_ws(c) for c in (
        "shipping_province", "shipping_city", "order_status", "payment_method")})
    repaired = stripped.withColumns({
        "shipping_cost": F.when(F.col("shipping_cost") < 0, F.lit(0).cast("decimal(8,2)"))
        .otherwise(F.col("shipping_cost")),
        "negative_amount_flag": F.when(F.col("actual_amount") < 0, 1).otherwise(0),
    })
    d = F.col("order_date")
    dow = F.weekday(d)
    return repaired.withColumns({
        "order_month": month_str(d),
        "order_year": F.year(d),
        "order_hour": F.hour(d),
        "day_of_week": dow,
        "day_of_week_name": weekday_name(dow),
        "is_weekend": F.when(dow.isNull(), None).when(dow >= 5, 1).otherwise(0),
    })


# order lines ----------------------------------------------------------------------

def clean_order_lines(lines: DataFrame) -> DataFrame:
    """Typed lines -> lines with positive quantity, zero-filled discount, rounded amounts."""
    kept = lines.filter(F.col("quantity") > 0).withColumn(
        "discount", F.coalesce(F.col("discount"), F.lit(0).cast("decimal(4,2)")))
    gross = F.col("quantity").cast("decimal(10,0)") * F.col("unit_price")
    return kept.withColumns({
        "line_total": F.round(gross * (F.lit(1) - F.col("discount")), 2).cast("decimal(20,2)"),
        "line_discount_amount": F.round(gross * F.col("discount"), 2).cast("decimal(20,2)"),
    })


# reviews ------------------------------------------------------------------------

def lenient_flag(text) -> F.Column:
    """Verified flag after trimming and case folding; missing means verified."""
    v = F.lower(strip_ws(text))
    return (F.when(text.isNull() | (v == ""), True)
            .when(v.isin("true", "1"), True)
            .when(v.isin("false", "0"), False))


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Raw reviews -> cleaned reviews: empty text for nulls, lenient verified flag,
    strict date, int rating (kept even out of range) and length in code points."""
    text = F.coalesce(F.col("review_text"), F.lit(""))
    return raw.select(
        "review_id", "user_id", "product_id", "order_id",
        F.col("rating").cast("int").alias("rating"),
        text.alias("review_text"),
        strict_date("review_date").alias("review_date"),
        lenient_flag(F.col("is_verified_purchase")).alias("is_verified_purchase"),
        F.char_length(text).alias("review_length"),
    )


# sales fact ----------------------------------------------------------------------

def line_facts(clean_lines: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Each cleaned line with its product's attributes, for marts that need nothing of the order but its id."""
    p = clean_products.select("product_id", "category", "subcategory", "brand", "price")
    return (clean_lines.select("item_id", "order_id", "product_id", "quantity", "unit_price", "discount", "line_total")
            .join(p, "product_id", "left"))


def order_facts(clean_lines: DataFrame, clean_orders: DataFrame, clean_products: DataFrame) -> DataFrame:
    """Each cleaned line with its order and product attributes (left joins)."""
    o = clean_orders.select("order_id", "user_id", "order_date", "order_month", "order_status",
                            "payment_method", "shipping_province")
    p = clean_products.select("product_id", "category", "subcategory", "brand", "price")
    return (clean_lines
            .select("item_id", "order_id", "product_id", "quantity", "unit_price", "discount", "line_total")
            .join(o, "order_id", "left")
            .join(p, "product_id", "left")
            .select("item_id", "order_id", "product_id", "quantity", "unit_price", "discount",
                    "line_total", "user_id", "order_date", "order_month", "order_status",
                    "payment_method", "shipping_province", "category", "subcategory", "brand", "price"))


# query entry points ------------------------------------------------------------------

def clean_shoppers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).clean_users


def clean_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).clean_products


def clean_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).clean_orders


def clean_order_lines_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).clean_lines


def clean_reviews_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).clean_reviews


def order_fact_view(spark: SparkSession, data_dir: str) -> DataFrame:
    return ShopTables(spark, data_dir).order_facts


CLEAN_TABLES = (
    ("users", "shoppers", "clean_users"),
    ("products", "products", "clean_products"),
    ("orders", "shop_orders", "clean_orders"),
    ("order_lines", "order_lines", "clean_lines"),
    ("reviews", "reviews", "clean_reviews"),
)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before (raw, repeats included) and after cleaning, per table."""
    t = ShopTables(spark, data_dir)
    parts = []
    for name, raw_name, attr in CLEAN_TABLES:
        after = getattr(t, attr).agg(F.count(F.lit(1))).scalar()
        parts.append(t.raw(raw_name).agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(name).alias("table_name"), "rows_before", after.alias("rows_after")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_cleaning(spark: SparkSession, data_dir: str, out_dir: str, version: str) -> DataFrame:
    """Clean the five tables and write them under ``out_dir/version``.

    Writes Parquet (orders partitioned by order_month) and headered CSV, then
    the report, whose after-counts are read back from the written Parquet so
    the report agrees with the output.  A rerun with the same version
    overwrites only that version's folders.
    """
    t = ShopTables(spark, data_dir)
    root = f"{out_dir.rstrip('/')}/{version}"
    parts = []
    for name, raw_name, attr in CLEAN_TABLES:
        df = getattr(t, attr)
        part = ["order_month"] if name == "orders" else None
        sinks.write_parquet(df, f"{root}/parquet/{name}", partition_by=part)
        sinks.write_csv(df, f"{root}/csv/{name}")
        after = spark.read.parquet(f"{root}/parquet/{name}").agg(F.count(F.lit(1))).scalar()
        parts.append(t.raw(raw_name).agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(name).alias("table_name"), "rows_before", after.alias("rows_after")))
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    sinks.write_parquet(report.coalesce(1), f"{root}/report")
    return spark.read.parquet(f"{root}/report")


# DuckDB statements of the cleaned tables, used to check the Spark plans ----------------

_DUCK_WS = r"[\s\x{0B}\p{Z}\x{1C}-\x{1F}\x{85}]"


def _duck_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_DUCK_WS}+|{_DUCK_WS}+$', '', 'g')"


def _duck_date(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({expr}, '%Y-%m-%d')::DATE END")


CLEAN_ORDER_LINES_SQL = """
SELECT item_id, order_id, product_id, quantity, unit_price,
       coalesce(discount, 0)::DECIMAL(4,2) AS discount,
       round(quantity * unit_price * (1 - coalesce(discount, 0)), 2) AS line_total,
       round(quantity * unit_price * coalesce(discount, 0), 2) AS line_discount_amount
FROM (SELECT DISTINCT * FROM order_lines) WHERE quantity > 0
"""

CLEAN_ORDERS_SQL = f"""
SELECT order_id, user_id, order_date, total_amount, discount_amount, actual_amount,
       {_duck_strip("coalesce(payment_method, 'unknown')")} AS payment_method,
       coalesce(shipping_method, 'standard') AS shipping_method,
       CASE WHEN shipping_cost < 0 THEN 0 ELSE shipping_cost END AS shipping_cost,
       {_duck_strip("order_status")} AS order_status,
       {_duck_strip("coalesce(shipping_province, 'unknown')")} AS shipping_province,
       {_duck_strip("coalesce(shipping_city, 'unknown')")} AS shipping_city,
       CASE WHEN actual_amount < 0 THEN 1 ELSE 0 END AS negative_amount_flag,
       strftime(order_date, '%Y-%m') AS order_month, year(order_date) AS order_year,
       hour(order_date) AS order_hour, isodow(order_date) - 1 AS day_of_week,
       dayname(order_date) AS day_of_week_name,
       CASE WHEN isodow(order_date) >= 6 THEN 1 WHEN order_date IS NOT NULL THEN 0 END AS is_weekend
FROM shop_orders
"""

CLEAN_REVIEWS_SQL = f"""
SELECT review_id, user_id, product_id, order_id, rating::INT AS rating,
       coalesce(review_text, '') AS review_text,
       {_duck_date("review_date")} AS review_date,
       CASE WHEN is_verified_purchase IS NULL OR {_duck_strip("is_verified_purchase")} = '' THEN true
            WHEN lower({_duck_strip("is_verified_purchase")}) IN ('true', '1') THEN true
            WHEN lower({_duck_strip("is_verified_purchase")}) IN ('false', '0') THEN false END
         AS is_verified_purchase,
       length(coalesce(review_text, '')) AS review_length
FROM reviews
"""

_DUCK_AGE_GROUP = " ".join(
    f"WHEN a > {lo} AND a <= {hi} THEN '{label}'" for label, lo, hi in AGE_GROUPS)

CLEAN_SHOPPERS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM shoppers),
m AS (SELECT trunc(median(age))::INT AS med FROM u),
f AS (SELECT u.*, coalesce(age, (SELECT med FROM m)) AS a FROM u)
SELECT user_id, username, real_name, email, phone, coalesce(gender, 'unknown') AS gender, a AS age,
       {_duck_strip("coalesce(province, 'unknown')")} AS province,
       {_duck_strip("coalesce(city, 'unknown')")} AS city,
       {_duck_date("registration_date")} AS registration_date,
       {_duck_strip("coalesce(membership_level, 'regular')")} AS membership_level,
       coalesce(total_orders, 0) AS total_orders, coalesce(total_spent, 0) AS total_spent,
       coalesce(avg_order_value, 0) AS avg_order_value,
       {_duck_date("first_order_date")} AS first_order_date,
       {_duck_date("last_order_date")} AS last_order_date,
       coalesce(total_reviews, 0) AS total_reviews, coalesce(avg_rating_given, 0) AS avg_rating_given,
       coalesce(account_age_days, 0) AS account_age_days,
       CASE WHEN a < 10 OR a > 100 THEN 1 ELSE 0 END AS age_outlier_flag,
       CASE {_DUCK_AGE_GROUP} END AS age_group
FROM f
"""

CLEAN_PRODUCTS_SQL = f"""
WITH mr AS (SELECT round(median(rating_avg::DECIMAL(18,6)), 1) AS v FROM products),
mp AS (SELECT round(median(price::DECIMAL(18,6)), 2) AS v FROM products WHERE price >= 0),
p AS (
  SELECT product_id, product_name, coalesce(category, 'other') AS category,
         coalesce(subcategory, 'other') AS subcategory,
         {_duck_strip("coalesce(brand, 'unknown_brand')")} AS brand,
         (CASE WHEN price < 0 THEN (SELECT v FROM mp) ELSE price END)::DECIMAL(10,2) AS price,
         cost_price, stock_quantity, sales_count,
         coalesce(rating_avg, (SELECT v FROM mr))::DECIMAL(3,1) AS rating_avg, listing_date,
         {_duck_strip("coalesce(status, 'on_sale')")} AS status
  FROM products),
q AS (SELECT quantile_cont(price::DOUBLE, [0.25, 0.5, 0.75]) AS qs FROM p)
SELECT p.*, CASE WHEN price < cost_price THEN 1 ELSE 0 END AS price_below_cost_flag,
       CASE WHEN price <= qs[1] THEN 'low' WHEN price <= qs[2] THEN 'mid'
            WHEN price <= qs[3] THEN 'high' ELSE 'premium' END AS price_tier,
       round(100 * (price - cost_price) / nullif(price, 0), 2)::DOUBLE AS profit_margin,
       CASE WHEN stock_quantity > 0 THEN round(sales_count::DECIMAL(20,6) / stock_quantity, 4) END::DOUBLE
         AS turnover_ratio
FROM p, q
"""

ORDER_FACT_VIEW_SQL = f"""
WITH l AS ({CLEAN_ORDER_LINES_SQL}), o AS ({CLEAN_ORDERS_SQL}), p AS ({CLEAN_PRODUCTS_SQL})
SELECT l.item_id, l.order_id, l.product_id, l.quantity, l.unit_price, l.discount, l.line_total,
       o.user_id, o.order_date, o.order_month, o.order_status, o.payment_method, o.shipping_province,
       p.category, p.subcategory, p.brand, p.price
FROM l LEFT JOIN o ON o.order_id = l.order_id LEFT JOIN p ON p.product_id = l.product_id
"""
