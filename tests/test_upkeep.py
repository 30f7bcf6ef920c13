"""Each upkeep job leaves the tables as the job over whole tables does."""

import pytest
from pyspark.sql import functions as F

from martcraft.plans import maintenance as m, upkeep as u
from martcraft.sources.tables import ShopTables

BLOCKS = {"users": "user_id div 50", "products": "product_id div 10", "order_lines": "order_id div 200", "reviews": "order_id div 200"}


def typed(spark, data_dir):
    t = ShopTables(spark, data_dir)
    return {"users": t.users, "products": t.products, "orders": t.orders, "order_lines": t.lines, "reviews": t.reviews}


def assert_same(got, want):
    want = want.select(*[F.col(f.name).cast(f.dataType) for f in got.schema])
    assert got.count() == want.count() and got.exceptAll(want).count() == 0


@pytest.fixture(scope="module")
def tables(spark, sf0001):
    return typed(spark, sf0001)


@pytest.fixture
def shop(tables, tmp_path):
    return u.store_shop(tables, str(tmp_path), "stored", BLOCKS)


def test_new_orders(tables, tmp_path):
    """The latest orders arrive as a batch, with some that are stored already."""
    late = F.col("order_id") > 900
    orders, lines = tables["orders"], tables["order_lines"]
    shop = u.store_shop(tables | {"orders": orders.filter(~late), "order_lines": lines.filter(~late)}, str(tmp_path), "stored", BLOCKS)
    batch = F.col("order_id") > 880
    report = {r["table_name"]: r for r in u.add_orders(shop, orders.filter(batch), lines.filter(batch), "v1").collect()}
    assert report["orders"]["files_replaced"] == report["order_lines"]["files_replaced"] == 0
    assert_same(shop.read("orders"), orders)
    assert_same(shop.read("order_lines"), lines)
    rolled = m.apply_orders(tables["users"], orders.filter(late)).drop("changed")
    assert_same(shop.read("users").select(*rolled.columns), rolled)
    u.add_orders(shop, orders.filter(batch), lines.filter(batch), "v2")  # a repeated batch changes nothing
    assert_same(shop.read("users").select(*rolled.columns), rolled)
    assert_same(shop.read("orders"), orders)


def test_new_reviews(tables, tmp_path):
    new = F.col("review_id") % 40 == 0
    reviews = tables["reviews"]
    shop = u.store_shop(tables | {"reviews": reviews.filter(~new)}, str(tmp_path), "stored", BLOCKS)
    u.add_reviews(shop, reviews.filter(new), "v1")
    assert_same(shop.read("reviews"), reviews)
    assert_same(shop.read("products"), m.refresh_product_ratings(tables["products"], reviews, reviews.filter(new)).drop("refreshed"))


def test_updates(tables, shop):
    u.upgrade_shipping(shop, "v1")
    assert_same(shop.read("orders"), m.upgrade_shipping_mart(tables["orders"]).drop("changed"))
    u.recalibrate_ratings(shop, "v2")
    assert_same(shop.read("products"), m.recalibrate_mart(tables["products"], tables["reviews"]).select(*tables["products"].columns))


def test_purge_spans_three_tables(tables, shop):
    report = {r["table_name"]: r for r in u.purge_cancelled(shop, "v1").collect()}
    for name, rows in m.purge_cancelled_plan(tables["orders"], tables["order_lines"], tables["reviews"]).items():
        assert_same(shop.read(name), rows)
    assert report["orders"]["files_kept"] > 0  # the last year's files stay
    assert_same(shop.read("users"), tables["users"])
    assert u.purge_cancelled(shop, "v2").agg(F.sum("files_replaced")).first()[0] == 0
