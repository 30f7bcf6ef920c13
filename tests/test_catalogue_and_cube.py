import itertools
import random
import re

import pytest

from martcraft.plans import catalogue, cube, maintenance
from tests.compare import assert_frames_match, duck

CASES = [(catalogue.column_catalogue, catalogue.COLUMN_CATALOGUE_SQL), (cube.sales_cube, cube.SALES_CUBE_SQL),
         (maintenance.publish_product_updates, maintenance.PUBLISH_PRODUCT_UPDATES_SQL)]


@pytest.mark.parametrize("fn,sql", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_matches_sql(spark, request, which, fn, sql):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(fn(spark, data_dir), duck(data_dir), sql)


def test_cube_of_no_sales_is_empty(spark, sf0001):
    from martcraft.sources.tables import ShopTables
    assert cube.cube(ShopTables(spark, sf0001).order_facts.filter("false")).count() == 0


def test_cube_counts_keys_once_in_every_combination(spark):
    """Orders and buyers come back in other months, categories and provinces, and some are unknown."""
    rng, levels = random.Random(3), ("order_month", "category", "shipping_province")
    pick = lambda values: rng.choice([None, *values])
    rows = [(pick("ab"), pick("cd"), pick("ef"), pick(range(9)), pick(range(5)), 1, 2) for _ in range(300)]
    facts = spark.createDataFrame(rows, "order_month string, category string, shipping_province string, order_id long, user_id long, quantity int, line_total int")
    want = {}
    for row, way in itertools.product(rows, itertools.product((False, True), repeat=3)):
        cell = want.setdefault((*way, *[v if by else None for v, by in zip(row, way)]), (set(), set(), []))
        cell[0].add(row[3]), cell[1].add(row[4]), cell[2].append(row)
    got = {tuple(r[:6]): tuple(r[6:9]) for r in cube.cube(facts).collect()}
    assert got == {key: (len(orders - {None}), len(users - {None}), len(held)) for key, (orders, users, held) in want.items()}


def test_cube_spreads_cells_and_not_orders_over_the_combinations(spark, sf0001, capsys):
    cube.sales_cube(spark, sf0001).explain()
    expanded = [line for line in capsys.readouterr().out.splitlines() if " Expand " in line]
    assert len(expanded) == 1 and not re.search(r"\b(order_id|user_id)#", expanded[0])


def test_catalogue_copies_no_row_once_per_column(spark, sf0001, capsys):
    catalogue.column_profile(spark.read.parquet(f"{sf0001}/products.parquet"), "products").explain()
    assert " Expand " not in capsys.readouterr().out
