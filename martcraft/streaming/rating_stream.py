"""Keep every product's mean rating current from the rating feed, read as a stream.

The feed is read with an explicit schema, and an event delivered twice counts
once.  Rejected events (null rating or outside 1..5) go to the quarantine with a
reason; accepted ones are summed per product and added to the stored totals.  A
batch rewrites only the part of the table that holds its products, and a
restart from the checkpoint neither loses nor double-counts events.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from martcraft.session import shared_dir
from martcraft.sources.schemas import RAW_RATING_EVENTS
from martcraft.streaming.totals import add_totals, current_totals, run_available, set_aside

RATINGS_SCHEMA = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("ratings", T.LongType()),
    T.StructField("rating_sum", T.LongType()),
    T.StructField("last_event_time", T.TimestampNTZType()),
])


def reject_reason(rating) -> F.Column:
    return (F.when(rating.isNull(), F.lit("null_rating"))
            .when((rating < 1) | (rating > 5), F.lit("rating_out_of_range")))


def make_batch_writer(ratings_path: str, quarantine_path: str):
    def write_batch(events: DataFrame, batch_id: int) -> None:
        reason = reject_reason(F.col("rating"))
        set_aside(events.filter(reason.isNotNull()).withColumn("reason", reason), quarantine_path, batch_id)
        delta = (events.filter(reason.isNull()).groupBy("product_id")
                 .agg(F.count(F.lit(1)).alias("ratings"), F.sum("rating").cast("long").alias("rating_sum"),
                      F.max("event_time").alias("last_event_time")))
        add_totals(delta, ["product_id"], {"ratings": F.sum("ratings"), "rating_sum": F.sum("rating_sum"),
                                           "last_event_time": F.max("last_event_time")}, ratings_path, batch_id)

    return write_batch


def run_rating_stream(spark: SparkSession, source_dir: str, state_root: str, source_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None, timeout_s: float | None = None) -> None:
    """Process every file available under ``source_dir`` (trigger availableNow) and stop."""
    reader = spark.readStream.schema(RAW_RATING_EVENTS).option("pathGlobFilter", source_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(source_dir).dropDuplicates(["event_id"])
    root = state_root.rstrip("/")
    run_available(events, make_batch_writer(f"{root}/ratings", f"{root}/quarantine"), f"{root}/checkpoint", timeout_s)


def current_ratings(spark: SparkSession, state_root: str) -> DataFrame:
    """The ratings table after the last batch, with the rounded mean rating."""
    table = current_totals(spark, f"{state_root.rstrip('/')}/ratings", RATINGS_SCHEMA)
    avg = F.round(F.col("rating_sum").cast("decimal(20,0)") / F.col("ratings"), 1).cast("double")
    return table.select("product_id", "ratings", "rating_sum", avg.alias("rating_avg"), "last_event_time")


def quarantined(spark: SparkSession, state_root: str) -> DataFrame:
    return spark.read.parquet(f"{state_root.rstrip('/')}/quarantine")


def batch_ratings(events: DataFrame) -> DataFrame:
    """The same result computed in batch over a static events table."""
    ok = events.dropDuplicates(["event_id"]).filter(reject_reason(F.col("rating")).isNull())
    g = ok.groupBy("product_id").agg(F.count(F.lit(1)).alias("ratings"),
                                     F.sum("rating").cast("long").alias("rating_sum"),
                                     F.max("event_time").alias("last_event_time"))
    avg = F.round(F.col("rating_sum").cast("decimal(20,0)") / F.col("ratings"), 1).cast("double")
    return g.select("product_id", "ratings", "rating_sum", avg.alias("rating_avg"), "last_event_time")


def state_root_for(spark: SparkSession, source_dir: str) -> str:
    """Per-source state folder under the cluster's shared checkpoint folder, named from the path as given."""
    key = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/martcraft/product_rating_stream/{key}"


def product_rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stream over the feed in ``data_dir`` (resuming from its checkpoint) and return the ratings."""
    root = state_root_for(spark, data_dir)
    run_rating_stream(spark, f"{data_dir.rstrip('/')}/rating_events.parque[t]", root)  # a pattern also reads a lone file
    return current_ratings(spark, root)
