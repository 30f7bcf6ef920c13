import math

import numpy as np
import pandas as pd
import pytest

from martcraft.plans import churn, cleaning, cohort, forecast
from tests.compare import assert_frames_match, duck


def _clean_orders_pd(spark, data_dir):
    return cleaning.clean_orders_query(spark, data_dir).select(
        "order_id", "user_id", "order_date", "actual_amount").toPandas()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_churn_status_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(churn.churn_status(spark, data_dir), duck(data_dir), churn.CHURN_STATUS_SQL, key=["user_id"])


def test_churn_summaries(spark, sf001):
    cs = churn.churn_status(spark, sf001).toPandas()
    summary = {r["status"]: r for r in churn.churn_summary(spark, sf001).collect()}
    for status in ("active", "at_risk", "churned"):
        assert summary[status]["users"] == (cs["status"] == status).sum()
    by_level = churn.churn_by_level(spark, sf001).toPandas()
    assert by_level["users"].sum() == len(cs)
    for row in by_level.itertuples():
        part = cs[cs["membership_level"] == row.membership_level] if row.membership_level is not None \
            else cs[cs["membership_level"].isna()]
        assert row.median_days == pytest.approx(part["days_since_last"].median())
    prof = {r["group"]: r for r in churn.at_risk_profile(spark, sf001).collect()}
    assert prof["all"]["users"] == len(cs) and prof["at_risk"]["users"] == cs["at_risk"].sum()
    top = churn.risk_by_province(spark, sf001).toPandas()
    assert len(top) <= 10 and list(top["at_risk"]) == sorted(top["at_risk"], reverse=True)




@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_cohort_retention_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(cohort.cohort_retention(spark, data_dir), duck(data_dir), cohort.COHORT_RETENTION_SQL,
                        key=["cohort", "order_month"])
    by_period = cohort.retention_by_period(spark, data_dir).toPandas()
    ret = cohort.cohort_retention(spark, data_dir).toPandas()
    for row in by_period.itertuples():
        part = ret[ret["age_months"] == row.age_months]["retention_pct"]
        assert row.cohorts == len(part)
        assert abs(row.mean_retention_pct - round(part.mean(), 2)) < 0.011


def test_forecast_family_matches_brute_force(spark):
    xs = [100.0, 130.0, 90.0, 170.0, 210.0, 0.0, 260.0, 240.0, 300.0, 310.0, 280.0, 400.0, 420.0, 380.0]
    months = [f"{2024 + (i // 12)}-{(i % 12) + 1:02d}" for i in range(len(xs))]
    series = spark.createDataFrame(list(zip(months, xs, [1] * len(xs))), "order_month string, revenue double, orders long")
    ma = forecast.moving_averages_mart(series).toPandas()
    s = pd.Series(xs)
    assert np.allclose(ma["sma3"], s.rolling(3, min_periods=1).mean())
    assert np.allclose(ma["sma6"], s.rolling(6, min_periods=1).mean())
    wma = [xs[0], (xs[0] + 2 * xs[1]) / 3] + [(xs[i - 2] + 2 * xs[i - 1] + 3 * xs[i]) / 6 for i in range(2, len(xs))]
    assert np.allclose(ma["wma3"], wma)
    ses = forecast.exponential_smoothing_mart(series, 0.3).toPandas()
    level = [xs[0]]
    for x in xs[1:]:
        level.append(0.3 * x + 0.7 * level[-1])
    assert np.allclose(ses["level"], level)
    tf = forecast.trend_forecast_mart(series).toPandas()
    g = np.mean(xs[-3:]) / np.mean(xs[-6:-3]) - 1
    assert np.allclose(tf["growth"], g)
    assert np.allclose(tf["forecast"], [xs[-1] * (1 + g) ** k for k in (1, 2, 3)])
    assert list(tf["month"]) == ["2025-03", "2025-04", "2025-05"]
    bt = forecast.forecast_backtest_mart(series).first()
    train, test = xs[:-3], xs[-3:]
    naive = [abs(a - train[-1]) for a in test]
    sma = np.mean(train[-3:])
    assert bt["naive_mae"] == pytest.approx(np.mean(naive))
    assert bt["naive_mape"] == pytest.approx(100 * np.mean([e / a for e, a in zip(naive, test)]))
    assert bt["sma3_mape"] == pytest.approx(100 * np.mean([abs(a - sma) / a for a in test]))
    short = series.limit(5)
    assert forecast.forecast_backtest_mart(short).first()["naive_mae"] is None
    assert forecast.trend_forecast_mart(short).first()["growth"] == 0.0
