import numpy as np

from martcraft.plans import period_stats
from martcraft.plans.sales import valid_orders
from martcraft.sources.tables import ShopTables


def test_ranges_from_stored_sketches_stay_within_their_error(spark, sf001):
    orders = valid_orders(ShopTables(spark, sf001).orders).filter("order_date is not null").selectExpr(
        "date_format(order_date, 'yyyy-MM') month", "user_id", "double(actual_amount) paid").toPandas()
    got = period_stats.order_stats_any_period(spark, sf001).toPandas()
    months = orders["month"].nunique()
    assert len(got) == months * (months + 1) // 2
    off = []
    for row in got.itertuples():
        own = orders[orders["month"].between(row.from_month, row.to_month)]
        assert row.orders == len(own)
        buyers, paid = own["user_id"].nunique(), own["paid"].dropna().to_numpy()
        off.append(abs(row.buyers - buyers) / buyers)
        for q, value in ((0.5, row.median_paid), (0.9, row.p90_paid)):
            assert value in paid and np.mean(paid < value) <= q + 0.02 and np.mean(paid <= value) >= q - 0.02
    assert max(off) <= 0.1 and np.quantile(off, 0.95) <= 0.05


def test_changed_month_is_replaced_and_others_stay(spark, tmp_path):
    rows = [(1, "2024-01-05", 10.0), (2, "2024-01-06", None), (1, "2024-02-01", 30.0)]
    make = lambda rows: spark.createDataFrame(rows, "user_id long, day string, actual_amount double").selectExpr(
        "user_id", "cast(day AS timestamp_ntz) order_date", "actual_amount", "'completed' order_status")
    path = str(tmp_path / "summaries")
    period_stats.store_summaries(make(rows), path)
    period_stats.store_summaries(make([(7, "2024-02-02", None), (8, "2024-02-03", None), (None, None, 5.0)]), path)
    got = {(r[0], r[1]): tuple(r)[2:] for r in period_stats.ranges(period_stats.read_summaries(spark, path)).collect()}
    assert got == {("2024-01", "2024-01"): (2, 2, 10.0, 10.0), ("2024-01", "2024-02"): (4, 4, 10.0, 10.0), ("2024-02", "2024-02"): (2, 2, None, None)}
