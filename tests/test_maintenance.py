import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from martcraft.plans import maintenance as m
from martcraft.sources import sinks
from tests.compare import assert_frames_match, duck

CASES = [
    (m.order_line_reconciliation, m.ORDER_LINE_RECONCILIATION_SQL, ["order_id"]),
    (m.refresh_membership_levels, m.REFRESH_MEMBERSHIP_LEVELS_SQL, ["membership_level"]),
    (m.mark_out_of_stock, m.MARK_OUT_OF_STOCK_SQL, ["product_id"]),
    (m.clearance_markdown, m.CLEARANCE_MARKDOWN_SQL, ["product_id"]),
    (m.recalibrate_ratings, m.RECALIBRATE_RATINGS_SQL, ["product_id"]),
    (m.upgrade_shipping, m.UPGRADE_SHIPPING_SQL, ["order_id"]),
    (m.purge_cancelled_orders, m.PURGE_CANCELLED_ORDERS_SQL, ["table_name"]),
    (m.purge_spam_reviews, m.PURGE_SPAM_REVIEWS_SQL, ["review_id"]),
    (m.purge_silent_users, m.PURGE_SILENT_USERS_SQL, None),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql, key=key, atol=1e-9)


D = decimal.Decimal
USERS_SCHEMA = ("user_id long, username string, membership_level string, total_orders int, "
                "total_spent decimal(12,2), avg_order_value decimal(10,2), total_reviews int, "
                "avg_rating_given decimal(3,1), registration_date date, first_order_date date, last_order_date date")


def _users(spark):
    # Made-up accounts for the test.
    rows = [
        (1, "ann", "gold", 3, D("300.00"), D("100.00"), 1, D("4.0"), dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2025, 1, 1)),
        (2, "bob", None, None, None, None, None, None, dt.date(2024, 3, 1), None, None),
        (3, "cat", "regular", 0, D("0.00"), D("0.00"), 0, D("0.0"), dt.date(2020, 1, 1), None, None),
    ]
    return spark.createDataFrame(rows, USERS_SCHEMA)


def test_merge_users_replaces_inserts_and_is_idempotent(spark):
    base = _users(spark)
    batch = spark.createDataFrame([
        (2, "bobby", None, 1, None, None, None, None, dt.date(2024, 3, 1), None, None),
        (4, "dan", None, None, None, None, None, None, dt.date(2026, 5, 1), None, None),
        (4, "dan", None, None, None, None, None, None, dt.date(2026, 5, 1), None, None),
    ], USERS_SCHEMA)
    once = m.merge_users(base, batch)
    rows = {r["user_id"]: r for r in once.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[2]["username"] == "bobby" and rows[2]["membership_level"] == "regular" and not rows[2]["inserted"]
    assert rows[2]["total_spent"] == D("0.00") and rows[2]["total_orders"] == 1
    assert rows[4]["inserted"] and rows[1]["username"] == "ann" and not rows[1]["inserted"]
    again = m.merge_users(once.drop("inserted"), batch)
    assert sorted(again.drop("inserted").collect()) == sorted(once.drop("inserted").collect())


def test_apply_orders_rolls_totals(spark):
    users = _users(spark)
    orders = spark.createDataFrame([
        (10, 1, dt.datetime(2026, 4, 2, 10), D("50.00")), (11, 1, dt.datetime(2026, 5, 2, 9), D("25.00")),
        (12, 2, dt.datetime(2026, 4, 5, 0), D("10.01")), (13, 99, dt.datetime(2026, 4, 5, 0), D("7.00")),
    ], "order_id long, user_id long, order_date timestamp_ntz, actual_amount decimal(12,2)")
    got = {r["user_id"]: r for r in m.apply_orders(users, orders).collect()}
    assert got[1]["total_orders"] == 5 and got[1]["total_spent"] == D("375.00")
    assert got[1]["avg_order_value"] == D("75.00") and got[1]["last_order_date"] == dt.date(2026, 5, 2)
    assert got[1]["first_order_date"] == dt.date(2024, 2, 1)
    assert got[2]["total_orders"] == 1 and got[2]["first_order_date"] == dt.date(2026, 4, 5)
    assert got[3]["changed"] is False and got[3]["total_orders"] == 0
    assert 99 not in got


def test_publish_version_is_all_or_nothing(spark, tmp_path):
    root = str(tmp_path / "tables")
    assert sinks.latest_version(spark, root) is None
    a = spark.range(3)
    sinks.publish_version({"x": a, "y": a}, root, "v1")
    assert sinks.latest_version(spark, root) == "v1"

    bad = spark.range(2).withColumn("z", F.expr("raise_error('failed write')"))
    with pytest.raises(Exception):
        sinks.publish_version({"x": spark.range(5), "y": bad}, root, "v2")
    assert sinks.latest_version(spark, root) == "v1"
    assert sinks.read_version(spark, root, "x").count() == 3


def test_purge_cancelled_writes_three_tables_in_one_version(spark, tmp_path, sf0001):
    from martcraft.sources.tables import ShopTables
    t = ShopTables(spark, sf0001)
    root = str(tmp_path / "purge")
    m.run_purge_cancelled(t.raw("shop_orders"), t.raw("order_lines"), t.raw("reviews"), root, "v1")
    report = {r["table_name"]: r for r in m.purge_cancelled_orders(spark, sf0001).collect()}
    assert sinks.read_version(spark, root, "orders").count() == report["orders"]["rows_after"]
    assert sinks.read_version(spark, root, "order_lines").count() == report["order_lines"]["rows_after"]
    assert sinks.read_version(spark, root, "reviews").count() == report["reviews"]["rows_after"]


def test_recalibrate_run_verifies(spark, tmp_path, sf0001):
    from martcraft.sources.tables import ShopTables
    t = ShopTables(spark, sf0001)
    out = m.run_recalibrate(t.products, t.raw("reviews"), str(tmp_path / "p"), "v1")
    assert out["verify"].first()["still_off"] == 0
    changed = m.recalibrate_ratings(spark, sf0001).filter("changed")
    assert changed.filter(F.abs(F.col("rating_avg") - F.col("review_mean")) > 0).count() == 0


def test_spam_filter_rules(spark):
    # Made-up review texts for the test.
    rows = [(1, 1, None), (2, 1, "  ok  "), (3, 1, "\tgood"), (4, 2, "bad"), (5, 1, "fine!"), (6, 1, "   "),
            (7, None, None)]
    df = spark.createDataFrame(rows, "review_id long, rating int, review_text string")
    kept = sorted(r[0] for r in df.filter(~F.coalesce(m.spam_filter(df), F.lit(False))).collect())
    assert kept == [3, 4, 5, 7]


def test_other_write_jobs(spark, tmp_path, sf0001):
    from martcraft.sources.tables import ShopTables
    t = ShopTables(spark, sf0001)
    r = m.run_upgrade_shipping(t.orders, str(tmp_path / "o"), "v1").collect()
    counts = {x["shipping_method"]: x for x in r}
    assert counts.get("standard") is None or counts["standard"]["orders_after"] == 0
    assert m.run_purge_spam(t.raw("reviews"), str(tmp_path / "r"), "v1").first()["removed"] >= 0
    lv = m.run_refresh_levels(t.users, str(tmp_path / "u"), "v1").first()["levels_changed"]
    assert lv >= 0
    m.run_purge_silent(t.users, t.raw("reviews"), str(tmp_path / "s"), "v1")
    assert sinks.read_version(spark, str(tmp_path / "s"), "users").count() == \
        m.purge_silent_users(spark, sf0001).first()["users_after"]


PRODUCTS_SCHEMA = ("product_id long, product_name string, category string, subcategory string, brand string, "
                   "price decimal(10,2), cost_price decimal(10,2), stock_quantity int, sales_count int, "
                   "rating_avg decimal(3,1), listing_date date, status string")


def test_append_products_keeps_listed_ids_and_fills_defaults(spark):
    # Made-up catalogue rows for the test.
    base = spark.createDataFrame([
        (1, "kettle", "home", "kitchen", "acme", D("20.00"), D("12.00"), 5, 40, D("4.2"), dt.date(2024, 1, 1), "on_sale"),
        (2, "lamp", "home", "lighting", None, D("35.00"), None, None, 3, None, None, "delisted"),
    ], PRODUCTS_SCHEMA)
    batch = spark.createDataFrame([
        (2, "lamp v2", "home", "lighting", "acme", D("30.00"), D("20.00"), 9, 0, D("0.0"), dt.date(2026, 5, 1), "on_sale"),
        (3, "mug", "home", "kitchen", "acme", D("8.00"), D("3.00"), None, None, None, dt.date(2026, 5, 2), None),
        (3, "mug", "home", "kitchen", "acme", D("8.00"), D("3.00"), None, None, None, dt.date(2026, 5, 2), None),
        (4, "fan", None, None, None, D("50.00"), None, 7, None, D("3.5"), None, "out_of_stock"),
    ], PRODUCTS_SCHEMA)
    out = {r["product_id"]: r for r in m.append_products(base, batch).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[2]["product_name"] == "lamp" and not out[2]["appended"]
    assert out[2]["stock_quantity"] is None
    assert out[3]["appended"] and out[3]["stock_quantity"] == 0 and out[3]["sales_count"] == 0
    assert out[3]["rating_avg"] == D("0.0") and out[3]["status"] == "on_sale"
    assert out[4]["status"] == "out_of_stock" and out[4]["rating_avg"] == D("3.5")
    again = m.append_products(m.append_products(base, batch).drop("appended"), batch)
    assert again.count() == 4 and again.filter("appended").count() == 0
