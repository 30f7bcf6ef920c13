import pytest

from martcraft.plans import delivery, sales_mart
from martcraft.sources.tables import ShopTables


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_refreshed_mart_equals_one_from_scratch(spark, request, tmp_path, which):
    data_dir, root = request.getfixturevalue(which), str(tmp_path)
    stored, delivered = delivery.tables(spark, data_dir)
    sales_mart.write_mart(sales_mart.category_months(ShopTables(spark, data_dir).order_facts), f"{root}/mart")
    judged = delivery.publish_delivery(stored, delivered, root, "v1")
    after = ShopTables(spark, f"{root}/v1", {name: f"{root}/v1/{name}" for name in stored})
    report = sales_mart.refresh(spark, f"{root}/mart", after.order_facts, judged).collect()
    key = lambda r: (r["order_month"], r["category"] or "")
    values = lambda r, end="": (*key(r), r[f"units{end}"], r[f"revenue{end}"])
    scratch = lambda shop: sorted(values(r) for r in sales_mart.category_months(shop.order_facts).collect())
    assert sorted(values(r) for r in report if r["units"] or r["revenue"]) == [r for r in scratch(after) if r[2] or r[3]]
    before = [r for r in scratch(ShopTables(spark, data_dir)) if r[2] or r[3]]
    assert sorted(values(r, "_before") for r in report if r["units_before"] or r["revenue_before"]) == before
    assert any(r["changed"] for r in report) and not all(r["changed"] for r in report)
    again = {name: spark.read.parquet(f"{root}/v1/{name}") for name in stored}
    judged = delivery.publish_delivery(again, delivered, root, "v2")
    twice = ShopTables(spark, f"{root}/v2", {name: f"{root}/v2/{name}" for name in stored})
    assert not sales_mart.refresh(spark, f"{root}/mart", twice.order_facts, judged).filter("changed").count()
