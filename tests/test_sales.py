import pytest

from martcraft.plans import sales
from tests.compare import assert_frames_match, duck

CASES = [
    (sales.monthly_revenue, sales.MONTHLY_REVENUE_SQL, ["month"]),
    (sales.monthly_completed_sales, sales.MONTHLY_COMPLETED_SALES_SQL, ["month"]),
    (sales.monthly_sales_item_view, sales.MONTHLY_SALES_ITEM_VIEW_SQL, ["month"]),
    (sales.payment_mix, sales.PAYMENT_MIX_SQL, ["payment_method"]),
    (sales.province_ranking, sales.PROVINCE_RANKING_SQL, ["province"]),
    (sales.basket_size_stats, sales.BASKET_SIZE_STATS_SQL, None),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql, key=key)


def test_approx_monthly_buyers_within_error(spark, sf001):
    got = {r["month"]: r for r in sales.approx_monthly_buyers(spark, sf001).collect()}
    exact = duck(sf001).execute("""
        SELECT strftime(order_date, '%Y-%m') m, count(*) o, count(DISTINCT user_id) b FROM shop_orders
        WHERE order_status IN ('completed','shipped','to_ship') AND order_date IS NOT NULL GROUP BY 1""").fetchall()
    assert len(got) == len(exact)
    for m, o, b in exact:
        assert got[m]["orders"] == o
        assert abs(got[m]["buyers"] - b) <= 0.05 * b + 1


def test_approx_paid_quantiles_rank_error(spark, sf001):
    import duckdb
    con = duck(sf001)
    got = sales.approx_paid_quantiles(spark, sf001).collect()
    for r in got:
        pm = r["payment_method"]
        cond = "payment_method IS NULL" if pm is None else f"payment_method = '{pm}'"
        vals = [float(v[0]) for v in con.execute(
            f"SELECT actual_amount FROM shop_orders WHERE actual_amount IS NOT NULL AND {cond} ORDER BY 1").fetchall()]
        n = len(vals)
        assert r["n"] == n
        for q, name in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75"), (0.9, "q90"), (0.99, "q99")]:
            v = r[name]
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert v in vals
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n
