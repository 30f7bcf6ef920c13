import pytest
from pyspark.sql import functions as F

from martcraft.sources.schemas import RAW_SCHEMAS
from martcraft.streaming import daily_sales, totals
from tests.compare import assert_frames_match, duck


@pytest.mark.parametrize("which", ["sf0001", "odd_dir"])
def test_stream_equals_sql_however_the_feed_is_cut(spark, request, tmp_path, which):
    data_dir, feed = request.getfixturevalue(which), str(tmp_path / "feed")
    for name in ("shop_orders", "incoming_orders"):
        spark.read.schema(RAW_SCHEMAS["shop_orders"]).parquet(f"{data_dir}/{name}.parquet").repartition(3).write.parquet(f"{feed}/{name}.parquet")
    for cut, source in ((1, feed), (1000, data_dir)):
        root = str(tmp_path / f"state{cut}")
        for _ in range(2):  # the second run resumes and finds nothing new
            daily_sales.run_daily_sales(daily_sales.arriving_orders(spark, source, cut), root)
            assert_frames_match(daily_sales.daily_sales(spark, root), duck(data_dir), daily_sales.DAILY_SALES_SQL)


def test_repeated_batch_counts_once_and_versions_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(totals, "BUCKETS", 3)
    path, added = str(tmp_path / "totals"), {"n": F.sum("n")}
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        totals.add_totals(spark.createDataFrame([(k, 1) for k in range(batch_id, batch_id + 3)], "k long, n long"), ["k"], added, path, batch_id)
    got = {r["k"]: r["n"] for r in totals.current_totals(spark, path, spark.createDataFrame([], "k long, n long").schema).collect()}
    assert got == {0: 1, 1: 2, 2: 3, 3: 3, 4: 3, 5: 2, 6: 1}
    versions = spark.read.parquet(path).groupBy("bucket").agg(F.count_distinct("batch_id").alias("n")).agg(F.max("n")).first()[0]
    assert versions <= 2
