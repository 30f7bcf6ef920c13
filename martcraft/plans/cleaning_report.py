"""The cleaning run's full report: columns, new features, value ranges and distributions of the cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martcraft.plans.cleaning import (CLEAN_ORDERS_SQL, CLEAN_PRODUCTS_SQL, CLEAN_REVIEWS_SQL, CLEAN_SHOPPERS_SQL,
                                      CLEAN_TABLES)
from martcraft.sources import sinks
from martcraft.sources.tables import ShopTables

#: Value ranges by table: metric and its aggregate; dates are reported as items.
RANGES = {
    "users": {"age_min": "min(age)", "age_max": "max(age)", "age_mean": "avg(age)"},
    "products": {"price_min": "min(price)", "price_max": "max(price)"},
    "orders": {"first_order_date": "date_format(min(order_date), 'yyyy-MM-dd')",
               "last_order_date": "date_format(max(order_date), 'yyyy-MM-dd')"},
}
#: Columns whose values are counted, by table.
DISTRIBUTIONS = {"users": "gender", "orders": "order_status", "reviews": "rating"}

#: The report's value ranges and distributions; columns are known without reading the tables.
CLEANING_VALUES_SQL = f"""
WITH u AS ({CLEAN_SHOPPERS_SQL}), p AS ({CLEAN_PRODUCTS_SQL}), o AS ({CLEAN_ORDERS_SQL}), r AS ({CLEAN_REVIEWS_SQL})
SELECT 'users' AS table_name, 'age_min' AS metric, '' AS item, min(age)::DOUBLE AS value FROM u
UNION ALL SELECT 'users', 'age_max', '', max(age) FROM u UNION ALL SELECT 'users', 'age_mean', '', avg(age) FROM u
UNION ALL SELECT 'users', 'gender', gender, count(*) FROM u WHERE gender IS NOT NULL GROUP BY gender
UNION ALL SELECT 'products', 'price_min', '', min(price) FROM p UNION ALL SELECT 'products', 'price_max', '', max(price) FROM p
UNION ALL SELECT 'orders', 'first_order_date', strftime(min(order_date), '%Y-%m-%d'), 1 FROM o
UNION ALL SELECT 'orders', 'last_order_date', strftime(max(order_date), '%Y-%m-%d'), 1 FROM o
UNION ALL SELECT 'orders', 'order_status', order_status, count(*) FROM o WHERE order_status IS NOT NULL GROUP BY order_status
UNION ALL SELECT 'reviews', 'rating', rating::VARCHAR, count(*) FROM r WHERE rating IS NOT NULL GROUP BY rating
"""


def _entry(metric: str, item: Column | str, value: Column | int) -> Column:
    text = F.lit(item) if isinstance(item, str) else item
    number = F.lit(value) if isinstance(value, int) else value
    return F.struct(F.lit(metric).alias("metric"), text.cast("string").alias("item"), number.cast("double").alias("value"))


def table_report(name: str, raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """The report rows of one cleaned table; ``item`` is empty where a metric has a single value."""
    added = [c for c in cleaned.columns if c not in raw.columns]
    fixed = [_entry("columns", "", len(cleaned.columns)), *[_entry("new_column", c, 1) for c in added]]
    rows = cleaned.sparkSession.range(1).select(F.inline(F.array(*fixed)))
    if ranges := RANGES.get(name):
        one = cleaned.agg(*[F.expr(value).alias(metric) for metric, value in ranges.items()])
        rows = rows.unionByName(one.select(F.inline(F.array(*[
            _entry(m, F.col(m), 1) if m.endswith("_date") else _entry(m, "", F.col(m)) for m in ranges]))))
    if column := DISTRIBUTIONS.get(name):
        counts = cleaned.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        rows = rows.unionByName(counts.select(F.inline(F.array(_entry(column, F.col(column), F.col("_n"))))))
    return rows.select(F.lit(name).alias("table_name"), "metric", "item", "value")


def cleaning_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t, out = ShopTables(spark, data_dir), None
    for name, raw_name, attr in CLEAN_TABLES:
        part = table_report(name, t.raw(raw_name), getattr(t, attr))
        out = part if out is None else out.unionByName(part)
    return out


def run_quality_report(spark: SparkSession, data_dir: str, out_dir: str, version: str) -> DataFrame:
    """Write the report beside the tables that the cleaning run of the same version wrote."""
    path = f"{out_dir.rstrip('/')}/{version}/quality_report"
    sinks.write_parquet(cleaning_quality_report(spark, data_dir), path)
    return spark.read.parquet(path)
