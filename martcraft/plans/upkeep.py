"""Upkeep of a stored shop whose tables share files between versions.

Each job works out the rows that change, with the same rules as
:mod:`martcraft.plans.maintenance`, and rewrites only the files that hold them.
All tables that a job changes get their new version together.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martcraft.config import DEFAULT_AS_OF
from martcraft.plans import delivery, maintenance
from martcraft.session import shared_dir
from martcraft.sources import loaders
from martcraft.sources.shared_files import Change, Layout, SharedTables
from martcraft.sources.tables import ShopTables

#: What has files of its own.  Ids ascend with time, so new rows and those of old orders stay apart.
CLUSTERS = {"users": "user_id div 1000000", "products": "product_id div 1000000", "orders": "date_format(order_date, 'yyyy-MM')",
            "order_lines": "order_id div 1000000", "reviews": "order_id div 1000000"}


def store_shop(tables: dict[str, DataFrame], root: str, version: str, clusters: dict[str, str] | None = None) -> SharedTables:
    """Publish the typed tables ``users``, ``products``, ``orders``, ``order_lines`` and ``reviews`` under ``root``."""
    clusters = CLUSTERS | (clusters or {})
    layout = {name: Layout(rows.schema, clusters[name]) for name, rows in tables.items()}
    shop = SharedTables(next(iter(tables.values())).sparkSession, root, layout)
    shop.create(tables, version)
    return shop


def _new_rows(shop: SharedTables, name: str, batch: DataFrame, key: str) -> DataFrame:
    """Rows of ``batch`` whose key isn't stored; joined by the batch's keys, so the stored table isn't shuffled for a small one."""
    stored = shop.read(name).select(key).join(batch.select(key), key, "left_semi")
    return batch.dropDuplicates([key]).join(stored, key, "left_anti")


def add_orders(shop: SharedTables, orders: DataFrame, lines: DataFrame, version: str) -> DataFrame:
    """Add new orders with their lines and roll the buyers' stored totals forward; orders already stored change nothing."""
    new = _new_rows(shop, "orders", orders, "order_id")
    users = shop.read("users")
    rolled = maintenance.apply_orders(users, new).filter("changed").drop("changed")
    untouched = [c for c in users.columns if c == "user_id" or c not in rolled.columns]
    return shop.apply({"orders": Change(new, "order_id"),
                       "order_lines": Change(_new_rows(shop, "order_lines", lines, "item_id").join(new, "order_id", "left_semi"), "item_id"),
                       "users": Change(rolled.join(users.select(*untouched), "user_id"), "user_id")}, version)


def add_reviews(shop: SharedTables, reviews: DataFrame, version: str) -> DataFrame:
    """Add new reviews and refresh the stored mean rating of the products they touch."""
    new = _new_rows(shop, "reviews", reviews, "review_id")
    rated = maintenance.refresh_product_ratings(shop.read("products"), shop.read("reviews").unionByName(new), new)
    return shop.apply({"reviews": Change(new, "review_id"), "products": Change(rated.filter("refreshed"), "product_id")}, version)


def upgrade_shipping(shop: SharedTables, version: str) -> DataFrame:
    """Send waiting standard deliveries as express."""
    return shop.apply({"orders": Change(maintenance.upgrade_shipping_mart(shop.read("orders")).filter("changed"), "order_id")}, version)


def recalibrate_ratings(shop: SharedTables, version: str) -> DataFrame:
    """Reset stored ratings that are off their reviews' mean."""
    rated = maintenance.recalibrate_mart(shop.read("products"), shop.read("reviews"))
    return shop.apply({"products": Change(rated.filter("changed"), "product_id")}, version)


def purge_cancelled(shop: SharedTables, version: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Remove orders cancelled more than a year ago with their lines and reviews."""
    purged = maintenance.cancelled_before(shop.read("orders"), as_of)
    return shop.apply({name: Change(purged, "order_id", delete=True) for name in ("orders", "order_lines", "reviews")}, version)


def maintain_stored_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a day's upkeep on a stored shop: new orders and reviews, shipping upgrades, ratings and the purge.

    Returns per job and table how many files the new version keeps, replaces and
    adds, and how many rows the table then has.
    """
    t = ShopTables(spark, data_dir)
    tables = {"users": t.users, "products": t.products, "orders": t.orders, "order_lines": t.lines, "reviews": t.reviews}
    shop = store_shop(tables, f"{shared_dir(spark)}/shop-{uuid.uuid4().hex}", "stored")
    _, incoming = delivery.tables(spark, data_dir)
    jobs = {"add_orders": lambda v: add_orders(shop, loaders.typed_orders(incoming["shop_orders"]), loaders.typed_order_lines(incoming["order_lines"]), v),
            "add_reviews": lambda v: add_reviews(shop, loaders.typed_reviews(incoming["reviews"]), v),
            "upgrade_shipping": lambda v: upgrade_shipping(shop, v), "recalibrate_ratings": lambda v: recalibrate_ratings(shop, v),
            "purge_cancelled": lambda v: purge_cancelled(shop, v)}
    reports = []
    for job, run in jobs.items():
        for row in run(job).collect():
            reports.append((job, *row, shop.read(row["table_name"], job).count()))
    return spark.createDataFrame(reports, "job string, table_name string, files_kept bigint, files_replaced bigint, files_written bigint, table_rows bigint")
