import os
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from martcraft.sources import sinks
from martcraft.sources.shared_files import Change, Layout, SharedTables
from martcraft.sources.tables import ShopTables

MONTH = "date_format(order_date, 'yyyy-MM')"


def same_rows(got, want):
    return got.count() == want.count() and got.exceptAll(want).count() == 0


def test_batch_rewrites_only_the_files_of_its_months(spark, sf0001, tmp_path, monkeypatch):
    orders, month = ShopTables(spark, sf0001).orders, F.coalesce(F.expr(MONTH), F.lit("none"))
    shop = SharedTables(spark, str(tmp_path), {"orders": Layout(orders.schema, MONTH)})
    shop.create({"orders": orders}, "v1")
    first = shop.files()["orders"]
    batch = orders.filter(month == "2025-03").withColumn("order_status", F.lit("returned"))
    replaced = sum("_cluster=2025-03" in name for name in first)
    report = shop.apply({"orders": Change(batch.unionByName(batch), "order_id")}, "v2").first()
    assert replaced and (report["files_kept"], report["files_replaced"]) == (len(first) - replaced, replaced)
    want = orders.filter(month != "2025-03").unionByName(batch)
    assert same_rows(shop.read("orders"), want)

    def failing(*_):
        raise OSError("storage is away")
    with monkeypatch.context() as patch:
        patch.setattr(sinks, "publish_version", failing)
        with pytest.raises(OSError):
            shop.apply({"orders": Change(orders.limit(9), "order_id")}, "v3")
    assert same_rows(shop.read("orders"), want)  # the failed run stays invisible

    new = batch.limit(2).withColumn("order_id", F.col("order_id") + 10**9)
    report = shop.apply({"orders": Change(new, "order_id")}, "v4").first()
    assert report["files_replaced"] == 0 and shop.read("orders").count() == want.count() + 2
    shop.apply({"orders": Change(batch.unionByName(new).select("order_id"), "order_id", delete=True)}, "v5")
    assert same_rows(shop.read("orders"), orders.filter(month != "2025-03"))
    assert same_rows(shop.read("orders", "v1"), orders) and all(os.path.exists(urlparse(name).path) for name in first)
    shop.apply({"orders": Change(orders, "order_id", delete=True)}, "v6")
    assert shop.read("orders").count() == 0 and shop.apply({"orders": Change(new, "order_id")}, "v7").first()["files_kept"] == 0
    assert same_rows(shop.read("orders"), new)


def test_what_stays_of_large_files_is_written_where_it_is_read(spark, tmp_path, monkeypatch):
    layout = {"items": Layout(spark.range(1).selectExpr("id", "id AS worth").schema, "id div 100")}
    stored, change = spark.range(300).selectExpr("id", "id AS worth"), spark.range(7, 8).selectExpr("id", "0L AS worth")
    want = stored.filter("id <> 7").unionByName(change)
    for few, written in ((10, 2), (0, 1)):  # one changed key, known to every task or not
        monkeypatch.setattr("martcraft.sources.shared_files.SMALL_FILE", 0, raising=False)
        monkeypatch.setattr("martcraft.sources.shared_files.FEW_KEYS", few, raising=False)
        shop = SharedTables(spark, f"{tmp_path}/{few}", layout)
        shop.create({"items": stored}, "v1")
        report = shop.apply({"items": Change(change, "id")}, "v2").first()
        assert (report["files_kept"], report["files_replaced"], report["files_written"]) == (2, 1, written)
        assert same_rows(shop.read("items"), want)
