import os

import pytest

from pyspark.ml import PipelineModel

from martcraft.plans import churn_model as c


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_no_worse_than_idle_days(spark, data_root, tmp_path, which):
    orders = c._dated_orders(spark, os.path.join(data_root, which)).cache()
    report = c.run_churn_model(orders, str(tmp_path / "model")).first()
    assert report["model_auc"] >= report["idle_days_auc"] - 0.02, report
    saved = c.score(orders, PipelineModel.load(str(tmp_path / "model")))
    again = {r["user_id"]: r["score"] for r in c.churn_risk_scores(spark, os.path.join(data_root, which)).collect()}
    assert all(abs(again[r["user_id"]] - r["score"]) < 1e-6 for r in saved.collect())


def test_buyers_and_outcomes(spark):
    rows = [(1, "2025-01-01 00:00:00"), (1, "2026-01-01 00:00:00"), (2, "2025-06-01 00:00:00"), (3, "2025-12-01 00:00:00")]
    orders = spark.createDataFrame(rows, "user_id long, at string").selectExpr("user_id", "cast(at as timestamp_ntz) as order_date")
    got = {r["user_id"]: r for r in c.score(orders, None).collect()}
    assert {u: r["lapsed"] for u, r in got.items()} == {1: False, 2: True}
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert c.score(orders.limit(0), c.train(orders.limit(0))).count() == 0
