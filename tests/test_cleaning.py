import pytest

from martcraft.plans import cleaning
from martcraft.sources import loaders
from tests.compare import assert_frames_match, duck

CASES = [
    (cleaning.clean_order_lines_query, cleaning.CLEAN_ORDER_LINES_SQL, ["item_id"]),
    (cleaning.clean_orders_query, cleaning.CLEAN_ORDERS_SQL, ["order_id"]),
    (cleaning.clean_reviews_query, cleaning.CLEAN_REVIEWS_SQL, ["review_id"]),
    (cleaning.clean_shoppers_query, cleaning.CLEAN_SHOPPERS_SQL, ["user_id"]),
    (cleaning.clean_products_query, cleaning.CLEAN_PRODUCTS_SQL, ["product_id"]),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql, key=key, atol=1e-9)


def test_age_bands_are_right_closed(spark):
    df = spark.createDataFrame([(a,) for a in (0, 1, 18, 19, 25, 26, 65, 66, 200, 201, -3)], "age int")
    got = dict(df.select("age", cleaning.age_group(df.age).alias("g")).collect())
    assert got[0] is None and got[1] == "<18" and got[18] == "<18" and got[19] == "18-25"
    assert got[25] == "18-25" and got[26] == "26-35" and got[65] == "56-65" and got[66] == ">65"
    assert got[200] == ">65" and got[201] is None and got[-3] is None


def test_lenient_flag(spark):
    vals = ["True", " TRUE\t", "1", "false", "0", "", None, "yes", "FALSE "]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r[0] for r in df.select(cleaning.lenient_flag(df.v)).collect()]
    assert got == [True, True, True, False, False, True, True, None, False]


def test_cleaning_run_writes_and_reports(spark, sf0001, tmp_path):
    report = cleaning.run_cleaning(spark, sf0001, str(tmp_path), "20260101_000000")
    rows = {r["table_name"]: r for r in report.collect()}
    assert set(rows) == {"users", "products", "orders", "order_lines", "reviews"}
    lines = spark.read.parquet(str(tmp_path / "20260101_000000" / "parquet" / "order_lines"))
    assert rows["order_lines"]["rows_after"] == lines.count()
    assert rows["users"]["rows_before"] >= rows["users"]["rows_after"]
    orders_csv = spark.read.option("header", True).csv(str(tmp_path / "20260101_000000" / "csv" / "orders"))
    assert orders_csv.count() == rows["orders"]["rows_after"]
    assert "order_month" in orders_csv.columns


LOAD_CASES = [
    (loaders.load_shoppers, loaders.LOAD_SHOPPERS_SQL, ["user_id"]),
    (loaders.load_products, loaders.LOAD_PRODUCTS_SQL, ["product_id"]),
    (loaders.load_shop_orders, loaders.LOAD_SHOP_ORDERS_SQL, ["order_id"]),
    (loaders.load_order_lines, loaders.LOAD_ORDER_LINES_SQL, ["item_id"]),
    (loaders.load_reviews, loaders.LOAD_REVIEWS_SQL, ["review_id"]),
]


@pytest.mark.parametrize("fn,sql,key", LOAD_CASES, ids=[c[0].__name__ for c in LOAD_CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_typed_tables_match_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    df = fn(spark, data_dir)
    assert_frames_match(df, duck(data_dir), sql, key=key)
    assert df.select(key).distinct().count() == df.count()
