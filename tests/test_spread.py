from martcraft.plans import maintenance, sales
from martcraft.sources import loaders
from martcraft.sources.tables import ShopTables


def _plan(df, capsys):
    """The physical plan from the result down to the scans."""
    df.explain()
    return capsys.readouterr().out.splitlines()


def test_copies_are_looked_for_after_the_shuffle(spark, sf0001, capsys):
    """Before it, a task would hold the keys of a whole file."""
    raw = ShopTables(spark, sf0001).raw
    for typed in (loaders.typed_order_lines(raw("order_lines")), loaders.typed_shoppers(raw("shoppers"))):
        plan = _plan(typed, capsys)
        shuffle = next(i for i, line in enumerate(plan) if "Exchange " in line)
        assert not any("Aggregate" in line for line in plan[shuffle:])


def test_basket_sizes_are_counted_in_all_partitions(spark, sf0001, capsys):
    plan = _plan(sales.basket_size_stats(spark, sf0001), capsys)
    assert any("Exchange hashpartitioning(order_id" in line and "REPARTITION_BY_NUM" in line for line in plan)


def test_reconciled_orders_stay_in_all_partitions(spark, sf0001):
    found = maintenance.order_line_reconciliation(spark, sf0001)
    assert found.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
