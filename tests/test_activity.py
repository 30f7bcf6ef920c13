import datetime as dt

import pytest

from martcraft.plans import activity as a, products, quality
from tests.compare import assert_frames_match, duck

CASES = [
    (a.monthly_active_buyers_by_level, a.MONTHLY_ACTIVE_BUYERS_BY_LEVEL_SQL, ["month", "membership_level"]),
    (a.buyer_lifecycle_monthly, a.BUYER_LIFECYCLE_SQL, ["month"]),
    (products.product_rating_summary, products.PRODUCT_RATING_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("fn,sql,key", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql, key):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql, key=key, atol=1e-9)


def test_lifecycle_counts_months_without_orders(spark):
    rows = [(1, dt.datetime(2024, 11, 5)), (1, dt.datetime(2024, 12, 5)), (1, dt.datetime(2025, 3, 1)), (2, dt.datetime(2024, 12, 9)), (3, None)]
    got = a.lifecycle(spark.createDataFrame(rows, "user_id long, order_date timestamp_ntz")).collect()
    assert [tuple(r) for r in got] == [("2024-11", 1, 1, 0, 0, 0), ("2024-12", 2, 1, 1, 0, 0), ("2025-01", 0, 0, 0, 0, 2),
                                       ("2025-02", 0, 0, 0, 0, 0), ("2025-03", 1, 0, 0, 1, 0)]


def test_preview_shows_each_tables_first_rows(spark, sf001):
    rows = quality.table_preview(spark, sf001).collect()
    users = {(r["row_no"], r["column_name"]): r["value"] for r in rows if r["table_name"] == "shoppers"}
    stored = duck(sf001).execute("SELECT DISTINCT user_id, username, city FROM shoppers ORDER BY 1 LIMIT 5").fetchall()
    assert [(users[i, "user_id"], users[i, "username"], users[i, "city"]) for i in range(1, 6)] == [(str(u), n, c) for u, n, c in stored]
    assert len(rows) == 5 * sum(len(c) for c in quality.PREVIEW_COLUMNS.values())
