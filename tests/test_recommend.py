import os
import random

import pytest

from martcraft.plans import recommend as r
from martcraft.sources import sinks
from tests.compare import duck

BEST_SELLERS_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE quantity > 0 AND product_id IN (SELECT product_id FROM products)),
o AS (SELECT order_id, user_id, order_date, order_date > (SELECT max(order_date) FROM shop_orders) - INTERVAL 90 DAY AS after
      FROM shop_orders WHERE order_date IS NOT NULL),
b AS (SELECT DISTINCT user_id, product_id, after FROM l JOIN o USING (order_id)),
n AS (SELECT p.product_id, count(b.user_id) AS n FROM products p LEFT JOIN b ON b.product_id = p.product_id AND NOT after GROUP BY 1),
u AS (SELECT DISTINCT user_id FROM b WHERE NOT after),
c AS (SELECT user_id, product_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, product_id) AS position
      FROM u CROSS JOIN n ANTI JOIN (SELECT * FROM b WHERE NOT after) USING (user_id, product_id) QUALIFY position <= 10)
SELECT user_id, position, product_id, (user_id, product_id) IN (SELECT (user_id, product_id) FROM b WHERE after) AS bought_later FROM c
"""


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_offers_are_new_to_the_buyer_and_as_good_as_best_sellers(spark, data_root, tmp_path, which):
    data_dir = os.path.join(data_root, which)
    past, later, products = r._split_purchases(spark, data_dir)
    report = {row["list"]: row["bought_later"] for row in r.run_recommender(past, later, products, str(tmp_path), "v1").collect()}
    best = duck(data_dir).execute(BEST_SELLERS_SQL).fetchall()
    assert report["best_sellers"] == sum(row[3] for row in best)
    assert report["recommended"] >= 0.9 * report["best_sellers"]
    ranked = sinks.read_version(spark, str(tmp_path), "best_sellers")
    listed = r.missing_best_sellers(r._buyers_products(past), ranked).collect()
    assert sorted(tuple(row) for row in listed) == sorted(row[:3] for row in best)
    got = r.product_recommendations(spark, data_dir).collect()
    had = {(row["user_id"], row["product_id"]) for row in past.select("user_id", "product_id").collect()}
    since = {(row["user_id"], row["product_id"]) for row in later.select("user_id", "product_id").collect()}
    pairs = [(row["user_id"], row["product_id"]) for row in got]
    assert len(set(pairs)) == len(pairs) and not had & set(pairs)
    assert all(row["bought_later"] == ((row["user_id"], row["product_id"]) in since) for row in got)
    assert sorted((row["user_id"], row["position"]) for row in got) == sorted(row[:2] for row in best)


def _past(spark, orders):
    rows = [(n, user, product) for n, (user, items) in enumerate(orders) for product in items]
    return spark.createDataFrame(rows, "order_id long, user_id long, product_id long")


def test_partners_of_a_purchase_come_first(spark):
    """Products 40 and 41 are bought together; who has one is offered the other before better sellers."""
    rng = random.Random(1)
    orders = [(user, rng.sample(range(30), 3)) for user in range(300)] + [(user, [40, 41]) for user in range(300, 330)] + [(999, [40])]
    past, products = _past(spark, orders), spark.range(50).withColumnRenamed("id", "product_id")
    model = r.train(past, products)
    offers = r.recommend(r._buyers_products(past), model["best_sellers"], model["partners"]).collect()
    first = {row["user_id"]: row["product_id"] for row in offers if row["position"] == 1}
    assert first[999] == 41 and first[0] not in (40, 41)


def test_buyers_of_nearly_everything_get_what_is_left(spark):
    past, products = _past(spark, [(1, range(9)), (2, range(12)), (3, [5])]), spark.range(12).withColumnRenamed("id", "product_id")
    model = r.train(past, products)
    offers = r.recommend(r._buyers_products(past), model["best_sellers"], model["partners"]).orderBy("user_id", "position").collect()
    by_user = lambda user: [row["product_id"] for row in offers if row["user_id"] == user]
    assert by_user(1) == [9, 10, 11] and by_user(2) == [] and by_user(3) == [0, 1, 2, 3, 4, 6, 7, 8, 9, 10]
    none = r.train(past.limit(0), products)
    assert r.recommend(past.limit(0), none["best_sellers"], none["partners"]).count() == 0


def test_purchases_travel_to_their_buyer_once(spark, capsys):
    past, products = _past(spark, [(1, range(9)), (2, range(12))]), spark.range(12).withColumnRenamed("id", "product_id")
    model = r.train(past, products)
    r.recommend(r._buyers_products(past).checkpoint(), model["best_sellers"], model["partners"]).explain()
    assert capsys.readouterr().out.count("hashpartitioning(user_id") == 1
