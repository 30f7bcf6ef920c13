"""Running totals that a stream keeps current, for keys too many to rewrite with every batch.

The table is split into buckets by key, and each bucket has two slots.  A batch
reads the newest slot of the buckets it touches, adds its own totals and writes
the result over the other slot.  A batch that is repeated after a failure finds
the slot from before it untouched, so nothing is lost or counted twice, and the
table never holds more than two versions of a bucket.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

BUCKETS = 16
_PLACE = "batch_id bigint, bucket int, slot int"

#: Stream state lies on disk instead of in memory, as the ids of all rows are kept.
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    place = spark.createDataFrame([], _PLACE).schema
    table = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(table):
        return spark.createDataFrame([], StructType([*schema.fields, *place.fields]))
    return spark.read.schema(StructType([*schema.fields, *place.fields])).parquet(path)


def _newest(versions: DataFrame) -> DataFrame:
    """The slot of each bucket that was written last; one row per bucket."""
    return versions.groupBy("bucket").agg(F.max_by("slot", "batch_id").alias("slot"))


def current_totals(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The totals after the last batch."""
    versions = _stored(spark, path, schema)
    return versions.join(F.broadcast(_newest(versions)), ["bucket", "slot"]).select(*schema.names)


def add_totals(delta: DataFrame, keys: list[str], added: dict[str, Column], path: str, batch_id: int) -> None:
    """Add a batch's totals to the table; ``added`` says how each column of two rows of a key becomes one."""
    spark, schema = delta.sparkSession, delta.schema
    delta = delta.withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int"))
    versions = _stored(spark, path, schema).filter(F.col("batch_id") < batch_id)
    newest = F.broadcast(_newest(versions))
    touched = F.broadcast(delta.select("bucket").distinct())
    before = versions.join(newest, ["bucket", "slot"]).join(touched, "bucket", "left_semi").select(*delta.columns)
    merged = before.unionByName(delta).groupBy("bucket", *keys).agg(*[how.alias(name) for name, how in added.items()])
    placed = merged.join(newest, "bucket", "left").withColumn("slot", 1 - F.coalesce("slot", F.lit(1)))
    (placed.select(*[F.col(field.name).cast(field.dataType).alias(field.name) for field in schema.fields],
                   F.lit(batch_id).cast("bigint").alias("batch_id"), "bucket", "slot").repartition("bucket")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "slot").parquet(path))


def set_aside(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rejected rows, replacing those of an earlier try of the same batch."""
    (rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def run_available(rows: DataFrame, write_batch: Callable[[DataFrame, int], None], checkpoint: str, timeout_s: float | None = None) -> None:
    """Hand everything that has arrived to ``write_batch`` and stop; each batch is computed once for all its writes."""
    def kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(batch, batch_id)
        finally:
            batch.unpersist()

    spark = rows.sparkSession
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, ROCKSDB)  # a query keeps the settings that it was started with
    try:
        query = rows.writeStream.foreachBatch(kept).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(_STATE_STORE, before)
    if not query.awaitTermination(timeout_s) and timeout_s is not None:
        query.stop()
        raise TimeoutError(f"the stream did not finish within {timeout_s} seconds")
    if query.exception() is not None:
        raise query.exception()
