import os

from pyspark.sql import functions as F

from martcraft.sources.schemas import RAW_RATING_EVENTS
from martcraft.streaming import rating_stream as rs


def _sorted(df):
    return sorted(df.collect())


def test_stream_equals_batch_and_survives_restart(spark, sf001, tmp_path):
    events = spark.read.schema(RAW_RATING_EVENTS).parquet(os.path.join(sf001, "rating_events.parquet"))
    src = tmp_path / "feed"
    # Split the real feed into two arrivals; duplicates straddle the split.
    first = events.filter(F.col("event_id") % 2 == 0)
    second = events.filter(F.col("event_id") % 2 == 1).unionByName(first.limit(50))
    first.coalesce(1).write.parquet(str(src / "part1"))
    state = str(tmp_path / "state")
    import glob
    import shutil
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(sorted(glob.glob(str(src / "part1" / "*.parquet")))):
        shutil.copy(f, flat / f"rating_events_a{i}.parquet")
    rs.run_rating_stream(spark, str(flat), state)
    mid = rs.current_ratings(spark, state)
    assert _sorted(mid) == _sorted(rs.batch_ratings(first))
    second.coalesce(1).write.parquet(str(src / "part2"))
    for i, f in enumerate(sorted(glob.glob(str(src / "part2" / "*.parquet")))):
        shutil.copy(f, flat / f"rating_events_b{i}.parquet")
    rs.run_rating_stream(spark, str(flat), state)
    final = rs.current_ratings(spark, state)
    assert _sorted(final) == _sorted(rs.batch_ratings(events))
    rs.run_rating_stream(spark, str(flat), state)
    assert _sorted(rs.current_ratings(spark, state)) == _sorted(final)
    q = rs.quarantined(spark, state)
    assert set(r[0] for r in q.select("reason").distinct().collect()) <= {"null_rating", "rating_out_of_range"}
    bad = events.dropDuplicates(["event_id"]).filter(rs.reject_reason(F.col("rating")).isNotNull()).count()
    assert q.select("event_id").distinct().count() == bad


def test_registered_stream_query(spark, sf0001):
    got = rs.product_rating_stream(spark, sf0001)
    events = spark.read.schema(RAW_RATING_EVENTS).parquet(os.path.join(sf0001, "rating_events.parquet"))
    assert _sorted(got) == _sorted(rs.batch_ratings(events))
    assert _sorted(rs.product_rating_stream(spark, sf0001)) == _sorted(got)


def test_feed_in_many_files_equals_batch(spark, sf0001, tmp_path):
    feed = tmp_path / "shop"
    events = spark.read.schema(rs.RAW_RATING_EVENTS).parquet(f"{sf0001}/rating_events.parquet")
    events.repartition(5).write.parquet(str(feed / "rating_events.parquet"))
    want = sorted(map(tuple, rs.batch_ratings(events).collect()))
    assert sorted(map(tuple, rs.product_rating_stream(spark, str(feed)).collect())) == want
    assert sorted(map(tuple, rs.product_rating_stream(spark, f"{feed}/").collect())) == want  # resumes, counts nothing twice
