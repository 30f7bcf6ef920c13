import os

import pytest
from pyspark.ml import PipelineModel

from martcraft.operators.ranking import kept_rows
from martcraft.plans import demand as d
from tests.compare import duck

UNITS_SQL = """
WITH l AS (SELECT DISTINCT item_id, order_id, product_id, quantity FROM order_lines WHERE quantity > 0),
o AS (SELECT order_id, order_date FROM shop_orders WHERE order_status IN ('completed', 'shipped', 'to_ship') AND order_date IS NOT NULL),
c AS (SELECT max(order_date) - INTERVAL 30 DAY AS cut FROM o)
SELECT p.product_id, coalesce(sum(quantity) FILTER (order_date > cut - INTERVAL 30 DAY AND order_date <= cut), 0)::BIGINT AS recent,
       coalesce(sum(quantity) FILTER (order_date > cut), 0)::BIGINT AS actual
FROM products p LEFT JOIN (l JOIN o USING (order_id)) USING (product_id), c GROUP BY p.product_id
"""


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_forecast_beats_the_recent_units(spark, data_root, tmp_path, which):
    data_dir = os.path.join(data_root, which)
    units = kept_rows(d._stored_units(spark, data_dir))
    report = d.run_demand_model(units, str(tmp_path / "model")).first()
    assert report["forecast_error"] < report["recent_error"]
    saved = {r["product_id"]: r for r in d.forecast(units, PipelineModel.load(str(tmp_path / "model"))).collect()}
    again = {r["product_id"]: r for r in d.product_demand_forecast(spark, data_dir).collect()}
    assert saved.keys() == again.keys()
    assert all(abs(r["forecast_units"] - again[p]["forecast_units"]) < 1e-6 and r["forecast_units"] >= 0 for p, r in saved.items())
    want = {p: (recent, actual) for p, recent, actual in duck(data_dir).execute(UNITS_SQL).fetchall()}
    assert {p: (r["recent_units"], r["actual_units"]) for p, r in again.items()} == want


def test_periods_end_with_their_last_moment(spark):
    products = spark.createDataFrame([(1,), (2,)], "product_id long")
    rows = [(1, 5, "2026-03-02 00:00:00"), (1, 7, "2026-01-31 00:00:00"), (1, 1, "2026-01-31 00:00:00.000001"), (9, 4, "2026-03-01 00:00:00")]
    sales = spark.createDataFrame(rows, "product_id long, quantity int, at string").selectExpr(
        "product_id", "quantity", "cast(at as timestamp_ntz) as order_date")
    end = sales.selectExpr("max(order_date)").first()[0]
    got = {r["product_id"]: (r["u0"], r["u1"]) for r in d.period_units(products, sales, d.F.lit(end.isoformat()).cast("timestamp_ntz")).collect()}
    assert got == {1: (6, 7), 2: (0, 0)}


def test_without_sales(spark):
    products = spark.createDataFrame([(1,)], "product_id long")
    orders = spark.createDataFrame([], "order_id long, order_status string, order_date timestamp_ntz")
    lines = spark.createDataFrame([], "order_id long, product_id long, quantity int")
    units = d.period_units(products, d.sold_units(lines, orders), d.latest_sale(orders))
    assert d.train(units) is None
    assert [tuple(r) for r in d.forecast(units, None).collect()] == [(1, 0, 0.0, 0)]
