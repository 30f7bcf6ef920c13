import datetime as dt

import pytest
from pyspark.sql import functions as F

from martcraft.plans import eda, exports, maintenance as m
from martcraft.sources import sinks
from martcraft.sources.tables import ShopTables


@pytest.fixture(scope="module")
def shop(spark, sf0001):
    return ShopTables(spark, sf0001)


def same_rows(got, want):
    got = got.select(*want.columns)
    return got.count() == want.count() and got.exceptAll(want).count() == 0


@pytest.mark.parametrize("update", [m.mark_out_of_stock_mart, m.clearance_mart])
def test_product_updates_are_published(spark, shop, tmp_path, update):
    report = m.run_product_update(shop.products, update, str(tmp_path), "v1").first()
    written = sinks.read_version(spark, str(tmp_path), "products")
    assert written.columns == shop.products.columns and same_rows(written, update(shop.products).select(*written.columns))
    assert report["products"] == written.count() and written.exceptAll(shop.products).count() == report["changed"]


def test_user_and_order_batches_are_published(spark, shop, tmp_path):
    late = F.coalesce(F.col("registration_date") >= F.lit(dt.date(2025, 6, 1)), F.lit(False))
    base, batch = shop.users.filter(~late), shop.users.filter(late)
    report = m.run_upsert_users(base, batch, str(tmp_path / "users"), "v1").first()
    users = sinks.read_version(spark, str(tmp_path / "users"), "users")
    assert users.count() == shop.users.count() and report["inserted"] == batch.count() and report["updated"] == 0
    applied = m.run_apply_orders(shop.users, shop.orders, str(tmp_path / "orders"), "v1").first()
    rolled = sinks.read_version(spark, str(tmp_path / "orders"), "users")
    gained = rolled.agg(F.sum("total_orders")).first()[0] - shop.users.agg(F.sum("total_orders")).first()[0]
    assert gained == applied["orders_applied"]


def test_product_and_review_appends_are_published(spark, shop, tmp_path):
    new = F.coalesce(F.col("product_id") % 3 == 0, F.lit(False))
    m.run_append_products(shop.products.filter(~new), shop.products.filter(new), str(tmp_path / "p"), "v1")
    listed = sinks.read_version(spark, str(tmp_path / "p"), "products")
    assert same_rows(listed.select("product_id"), shop.products.select("product_id"))
    half = F.col("review_id") % 2 == 0
    m.run_append_reviews(shop.reviews.filter(half), shop.reviews.filter(~half), shop.products, str(tmp_path / "r"), "v1")
    assert same_rows(sinks.read_version(spark, str(tmp_path / "r"), "reviews"), shop.reviews)
    assert sinks.read_version(spark, str(tmp_path / "r"), "products").count() == shop.products.count()


def test_exported_marts_share_the_cleaned_tables(spark, sf0001, tmp_path, capsys):
    def mart(spark, data_dir):
        found = eda.category_sales(spark, data_dir)
        found.explain()
        return found
    written = exports.run_export(spark, sf0001, str(tmp_path), {"category_sales": mart}).first()
    assert "InMemoryTableScan" in capsys.readouterr().out and written["rows"] > 0
    eda.category_sales(spark, sf0001).explain()
    assert "InMemoryTableScan" not in capsys.readouterr().out  # nothing stays in memory afterwards
