import pytest

from martcraft.plans import order_batches as o
from martcraft.sources import sinks
from martcraft.sources.schemas import RAW_SCHEMAS
from martcraft.sources.tables import ShopTables
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_frames_match(o.apply_multi_line_order(spark, data_dir), duck(data_dir), o.APPLY_MULTI_LINE_ORDER_SQL, key=["order_id"])


def test_applying_a_batch_again_changes_nothing(spark, sf0001, tmp_path):
    t = ShopTables(spark, sf0001)
    batch = spark.read.schema(RAW_SCHEMAS["shop_orders"]).parquet(t.path("incoming_orders"))
    lines = spark.read.schema(RAW_SCHEMAS["order_lines"]).parquet(t.path("incoming_order_lines"))
    root = str(tmp_path / "tables")
    first = o.run_order_batch(t.users, t.products, t.orders, t.lines, batch, lines, root, "v1")
    applied = first.filter("result = 'applied'").count()
    orders, own, users = (sinks.read_version(spark, root, name, "v1") for name in ("orders", "order_lines", "users"))
    assert applied and orders.count() == t.orders.count() + applied and users.count() == t.users.count()
    again = o.run_order_batch(users, t.products, orders, own, batch, lines, root, "v2")
    assert again.filter("result = 'applied'").count() == 0
    for name, before in (("orders", orders), ("order_lines", own), ("users", users)):
        after = sinks.read_version(spark, root, name, "v2").select(*before.columns)
        assert after.count() == before.count() and after.exceptAll(before).count() == 0
