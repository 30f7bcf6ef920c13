from collections import defaultdict
from itertools import combinations
from math import ceil, prod

import pytest

from martcraft.plans import basket
from tests.compare import duck


def brute_sets(orders, needed):
    """All sets of two or more items in at least ``needed`` baskets, grown one item at a time."""
    baskets = [items for items in orders.values() if len(items) > 1]
    holds = defaultdict(set)
    for i, items in enumerate(baskets):
        for item in items:
            holds[(item,)].add(i)
    level, out = {k: v for k, v in holds.items() if len(v) >= needed}, {}
    single = level
    while level:
        level = {(*a, b[0]): common for a, own in level.items() for b, other in single.items()
                 if b[0] > a[-1] and len(common := own & other) >= needed}
        out |= {k: (len(k), len(v), len(v) / len(baskets), len(v) / len(baskets) / prod(len(holds[(i,)]) / len(baskets) for i in k))
                for k, v in level.items()}
    return len(baskets), out


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_frequent_sets_equal_brute_force(spark, request, which):
    data_dir, orders = request.getfixturevalue(which), defaultdict(set)
    for order, product in duck(data_dir).execute(
            f"SELECT order_id, product_id FROM ({basket.CLEAN_ORDER_LINES_SQL}) WHERE product_id IN (SELECT product_id FROM products)").fetchall():
        orders[order].add(product)
    total, _ = brute_sets(orders, 10**9)
    _, want = brute_sets(orders, max(20, ceil(total / 1000)))
    got = {tuple(map(int, r["product_ids"].split(","))): tuple(r)[1:] for r in basket.frequent_product_sets(spark, data_dir).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[k] == pytest.approx(want[k]) for k in want)


def test_large_baskets_stream_their_pairs(spark):
    lines = spark.range(3000).selectExpr("1L order_id", "id product_id").union(spark.createDataFrame([(2, 5), (2, 9), (3, 5)], "a long, b long"))
    got = basket.bought_together(lines, k=1)
    assert got.count() == 3000
    best = got.filter("product_id = 5").first()
    assert (best["partner_id"], best["pair_orders"], best["confidence"]) == (9, 2, 1.0)
    assert basket.frequent_sets(lines).collect() == []
