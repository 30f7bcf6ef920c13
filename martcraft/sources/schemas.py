"""Explicit schemas of the raw landing exports and of the typed tables.

Raw schemas list columns in the export's own order (the order export differs
from the table's); typed schemas are the data model the loaders produce.
Schemas are never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

D = T.DecimalType

RAW_SHOPPERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("real_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("phone", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("province", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("registration_date", T.StringType()),
    T.StructField("membership_level", T.StringType()),
    T.StructField("total_orders", T.IntegerType()),
    T.StructField("total_spent", D(12, 2)),
    T.StructField("avg_order_value", D(10, 2)),
    T.StructField("first_order_date", T.StringType()),
    T.StructField("last_order_date", T.StringType()),
    T.StructField("total_reviews", T.IntegerType()),
    T.StructField("avg_rating_given", D(3, 1)),
    T.StructField("account_age_days", T.IntegerType()),
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("price", D(10, 2)),
    T.StructField("cost_price", D(10, 2)),
    T.StructField("stock_quantity", T.IntegerType()),
    T.StructField("sales_count", T.IntegerType()),
    T.StructField("rating_avg", D(3, 1)),
    T.StructField("listing_date", T.DateType()),
    T.StructField("status", T.StringType()),
])

# The order export writes its columns in this order, not in the table's.
RAW_SHOP_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_date", T.TimestampNTZType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("shipping_method", T.StringType()),
    T.StructField("shipping_cost", D(8, 2)),
    T.StructField("order_status", T.StringType()),
    T.StructField("shipping_province", T.StringType()),
    T.StructField("shipping_city", T.StringType()),
    T.StructField("total_amount", D(12, 2)),
    T.StructField("discount_amount", D(10, 2)),
    T.StructField("actual_amount", D(12, 2)),
])

RAW_ORDER_LINES = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", D(10, 2)),
    T.StructField("discount", D(4, 2)),
])

RAW_REVIEWS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("rating", T.ByteType()),
    T.StructField("review_text", T.StringType()),
    T.StructField("review_date", T.StringType()),
    T.StructField("is_verified_purchase", T.StringType()),
])

RAW_RATING_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("event_time", T.TimestampNTZType()),
    T.StructField("ingest_time", T.TimestampNTZType()),
])

RAW_SCHEMAS = {
    "shoppers": RAW_SHOPPERS,
    "products": RAW_PRODUCTS,
    "shop_orders": RAW_SHOP_ORDERS,
    "order_lines": RAW_ORDER_LINES,
    "reviews": RAW_REVIEWS,
    "rating_events": RAW_RATING_EVENTS,
}

# Column order of the typed orders table (differs from the export).
ORDERS_TABLE_COLUMNS = (
    "order_id", "user_id", "order_date", "total_amount", "discount_amount", "actual_amount",
    "payment_method", "shipping_method", "shipping_cost", "order_status",
    "shipping_province", "shipping_city",
)

# Declared data model: table -> column -> type, as the typed tables hold it.
DECLARED_MODEL = {
    "shoppers": {
        "user_id": "bigint", "username": "string", "real_name": "string", "email": "string",
        "phone": "string", "gender": "string", "age": "int", "province": "string",
        "city": "string", "registration_date": "date", "membership_level": "string",
        "total_orders": "int", "total_spent": "decimal(12,2)",
        "avg_order_value": "decimal(10,2)", "first_order_date": "date",
        "last_order_date": "date", "total_reviews": "int",
        "avg_rating_given": "decimal(3,1)", "account_age_days": "int",
    },
    "products": {
        "product_id": "bigint", "product_name": "string", "category": "string",
        "subcategory": "string", "brand": "string", "price": "decimal(10,2)",
        "cost_price": "decimal(10,2)", "stock_quantity": "int", "sales_count": "int",
        "rating_avg": "decimal(3,1)", "listing_date": "date", "status": "string",
    },
    "shop_orders": {
        "order_id": "bigint", "user_id": "bigint", "order_date": "timestamp_ntz",
        "total_amount": "decimal(12,2)", "discount_amount": "decimal(10,2)",
        "actual_amount": "decimal(12,2)", "payment_method": "string",
        "shipping_method": "string", "shipping_cost": "decimal(8,2)",
        "order_status": "string", "shipping_province": "string", "shipping_city": "string",
    },
    "order_lines": {
        "item_id": "bigint", "order_id": "bigint", "product_id": "bigint",
        "quantity": "int", "unit_price": "decimal(10,2)", "discount": "decimal(4,2)",
    },
    "reviews": {
        "review_id": "bigint", "user_id": "bigint", "product_id": "bigint",
        "order_id": "bigint", "rating": "tinyint", "review_text": "string",
        "review_date": "date", "is_verified_purchase": "boolean",
    },
}
