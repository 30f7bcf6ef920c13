"""Batch export of the named marts, and the whole cleaning job as a query.

Outputs go to the folder given by the caller; when none is given they go
under the session's shared folder (``spark.checkpoint.dir``), in a folder
keyed by the source folder and a run stamp.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.plans import cleaning, customers, eda, products, reviews, sales
from martcraft.session import shared_dir
from martcraft.sources import sinks
from martcraft.sources.tables import ShopTables

# The exploratory marts exported by default, by name.
DEFAULT_MARTS = {
    "age_distribution_stats": customers.age_distribution_stats,
    "age_group_counts": customers.age_group_counts,
    "category_price_stats": products.category_price_stats,
    "price_tier_counts": products.price_tier_counts,
    "order_status_share": eda.order_status_share,
    "payment_mix": sales.payment_mix,
    "rating_distribution": reviews.rating_distribution,
    "level_order_spending": eda.level_order_spending,
    "level_user_profile": customers.level_user_profile,
    "province_spending": eda.province_spending,
    "category_sales": eda.category_sales,
    "top_subcategories_per_category": eda.top_subcategories_per_category,
    "product_metric_correlation": products.product_metric_correlation,
    "tier_rating_stats": products.tier_rating_stats,
    "weekday_orders": eda.weekday_orders,
    "weekend_vs_weekday": eda.weekend_vs_weekday,
    "monthly_revenue_trend": eda.monthly_revenue_trend,
    "monthly_new_users": customers.monthly_new_users,
    "monthly_review_stats": reviews.monthly_review_stats,
    "top_products_by_units": eda.top_products_by_units,
    "top_products_by_revenue": eda.top_products_by_revenue,
    "top_cities": eda.top_cities,
    "top_brands": eda.top_brands,
    "business_summary": eda.business_summary,
}


def _run_folder(spark: SparkSession, kind: str, data_dir: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/martcraft/{kind}/{key}"


def _stamp() -> str:
    return dt.datetime.now().strftime("%Y%m%d_%H%M%S")


def run_export(spark: SparkSession, data_dir: str, out_dir: str, marts: dict | None = None) -> DataFrame:
    """Write each non-empty mart as Parquet and headered CSV; list what was written.

    The cleaned tables that most marts start from are computed once and kept while
    the marts are written; Spark finds them in the marts' own plans.
    """
    t = ShopTables(spark, data_dir)
    shared = [table.persist() for table in (t.clean_users, t.clean_products, t.clean_orders, t.line_facts)]
    try:
        written = _write_marts(spark, data_dir, out_dir, marts or DEFAULT_MARTS)
    finally:
        for table in shared:
            table.unpersist()
    parts = [spark.read.parquet(pq).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(name).alias("mart"), "rows", F.lit(pq).alias("parquet_path"), F.lit(csv).alias("csv_path"))
        for name, pq, csv in written]
    if not parts:
        return spark.createDataFrame([], "mart string, rows bigint, parquet_path string, csv_path string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_marts(spark: SparkSession, data_dir: str, out_dir: str, marts: dict) -> list[tuple[str, str, str]]:
    """Name, Parquet path and CSV path of each mart that has rows."""
    written = []
    for name, fn in marts.items():
        # Marts are aggregated results (small); keep each one for its two writes.
        df = fn(spark, data_dir).repartition(1).persist()
        try:
            if df.isEmpty():
                continue
            pq = sinks.write_parquet(df, f"{out_dir}/parquet/{name}")
            csv = sinks.write_csv(df, f"{out_dir}/csv/{name}")
            written.append((name, pq, csv))
        finally:
            df.unpersist()
    return written


def export_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or f"{_run_folder(spark, 'exports', data_dir)}/{_stamp()}"
    return run_export(spark, data_dir, out)


def cleaning_run(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                 version: str | None = None) -> DataFrame:
    """Clean, write (Parquet and CSV) and report the five tables; see :func:`cleaning.run_cleaning`."""
    out = out_dir or _run_folder(spark, "cleaned", data_dir)
    return cleaning.run_cleaning(spark, data_dir, out, version or _stamp())
