"""Tables whose versions share files, so that a change rewrites only the files that hold its rows.

A version is a list of files per table.  It is published after all new files
are written, so a run that fails leaves every table as it was, also when it
changes several.  Files are never changed or removed; older versions stay
readable.  The lists pass through the driver: one short name per file.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from martcraft.operators.ranking import kept_rows
from martcraft.sources import sinks

_FILE, _SIZE = "_metadata.file_path", "_metadata.file_size"
#: Files below this size are merged with others of their cluster when they are rewritten.
SMALL_FILE = 4 << 20
#: Up to so many changed keys go to every task, so that the rows that stay needn't be shuffled to meet them.
FEW_KEYS = 6_000_000
REPORT = "table_name string, files_kept bigint, files_replaced bigint, files_written bigint"


class Layout(NamedTuple):
    """A table's columns, and the SQL expression whose values have files of their own, such as the month of an order."""
    schema: StructType
    cluster: str


class Change(NamedTuple):
    """Rows that replace the stored ones of equal ``key`` or are new; with ``delete`` the stored ones only go."""
    rows: DataFrame
    key: str
    delete: bool = False


class SharedTables:
    def __init__(self, spark: SparkSession, root: str, layout: dict[str, Layout]):
        self.spark, self.root, self.layout = spark, root, layout

    def create(self, tables: dict[str, DataFrame], version: str) -> None:
        """Publish the first version."""
        self._publish({name: self._write(name, rows) for name, rows in tables.items()}, version)

    def files(self, version: str | None = None) -> dict[str, list[str]]:
        """The files of each table in a version, by default the latest."""
        found = {name: [] for name in self.layout}
        for row in sinks.read_version(self.spark, self.root, "files", version).collect():
            found[row["table_name"]].append(row["file"])
        return found

    def read(self, name: str, version: str | None = None) -> DataFrame:
        return self._read(name, self.files(version)[name])

    def apply(self, changes: dict[str, Change], version: str) -> DataFrame:
        """Apply one change to each named table and publish all as one version.

        Only the key column is read to find the files that hold changed rows; all
        others pass to the new version as they are.  Repeated keys in a change
        count once.  Returns the number of files kept, replaced and written.

        A file holds one value of the cluster, so what stays of a large file is
        written by the task that reads it; only small files are merged with the
        changed rows.
        """
        files, report = self.files(), []
        for name, change in changes.items():
            key, held = change.key, files[name]
            rows = kept_rows(change.rows.dropDuplicates([key]))
            keys = rows.select(key)
            few = keys.count() <= FEW_KEYS
            keys = F.broadcast(keys) if few else keys
            found = self._read(name, held).select(key, _FILE, _SIZE).join(keys, key, "left_semi") if held else None
            hit = dict(map(tuple, found.select("file_path", "file_size").distinct().collect())) if held else {}
            large = sorted(file for file, size in hit.items() if few and size >= SMALL_FILE)
            stay = self._read(name, sorted(hit.keys() - set(large))).join(keys, key, "left_anti")
            written = self._write(name, stay if change.delete else stay.unionByName(rows.select(*stay.columns)))
            if large:
                written += self._write(name, self._read(name, large).join(keys, key, "left_anti"), gathered=True)
            files[name] = [file for file in held if file not in hit] + written
            report.append((name, len(held) - len(hit), len(hit), len(written)))
        self._publish(files, version)
        return self.spark.createDataFrame(report, REPORT)

    def _read(self, name: str, files: list[str]) -> DataFrame:
        schema = self.layout[name].schema
        return self.spark.read.schema(schema).parquet(*files) if files else self.spark.createDataFrame([], schema)

    def _write(self, name: str, rows: DataFrame, gathered: bool = False) -> list[str]:
        """Write rows so that no file holds two values of the cluster, large ones in several files; the files' names.

        ``gathered`` rows come from files of one cluster value each and are written without a shuffle.
        """
        schema, cluster = self.layout[name]
        path = f"{self.root}/data/{name}-{uuid.uuid4().hex}"
        rows = rows.select(*[F.col(field.name).cast(field.dataType) for field in schema]).withColumn("_cluster", F.expr(cluster).cast("string"))
        (rows if gathered else rows.hint("rebalance", F.col("_cluster"))).write.partitionBy("_cluster").parquet(path)
        return [r[0] for r in self.spark.read.schema(schema).parquet(path).select(_FILE).distinct().collect()]

    def _publish(self, files: dict[str, list[str]], version: str) -> None:
        listed = [(name, file) for name, names in files.items() for file in names]
        sinks.publish_version({"files": self.spark.createDataFrame(listed, "table_name string, file string")}, self.root, version)
