"""Sinks: Parquet and headered CSV writers, versioned table folders."""

from __future__ import annotations

from pyspark.sql import DataFrame


#: CSV text that reads back unchanged: doubled quotes and blanks kept; null is an empty field, empty text a quoted one.
CSV_TEXT = {"encoding": "UTF-8", "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
#: What an empty field reads as before it becomes null; a mark that no text holds keeps quoted empty text apart.
EMPTY_FIELD = "\0"


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write (replacing any earlier content at ``path``) as Parquet."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write (replacing) as headered UTF-8 CSV; one part file per task."""
    writer = df.write.mode("overwrite").options(**CSV_TEXT).option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)
    return path


# Versioned table sets -------------------------------------------------------------
#
# A maintenance job writes every table it changes under ``root/<version>/<table>``
# and only then appends one row to ``root/_versions``.  Readers resolve the
# latest version listed there, so a job that fails midway leaves no visible
# partial state: publishing is all or nothing across the tables of a version.

VERSIONS_TABLE = "_versions"


def publish_version(tables: dict, root: str, version: str,
                    partition_by: dict[str, list[str]] | None = None) -> str:
    """Write each DataFrame of ``tables`` under ``root/version`` and publish the version."""
    from pyspark.sql import functions as F

    root = root.rstrip("/")
    spark = None
    for name, df in tables.items():
        spark = df.sparkSession
        write_parquet(df, f"{root}/{version}/{name}", (partition_by or {}).get(name))
    marker = spark.range(1).select(F.lit(version).alias("version"),
                                   F.lit(",".join(sorted(tables))).alias("tables"),
                                   F.current_timestamp().alias("published_at"))
    marker.coalesce(1).write.mode("append").parquet(f"{root}/{VERSIONS_TABLE}")
    return f"{root}/{version}"


def latest_version(spark, root: str) -> str | None:
    """The most recently published version under ``root``, or None."""
    from pyspark.sql import functions as F

    path = f"{root.rstrip('/')}/{VERSIONS_TABLE}"
    try:
        row = spark.read.parquet(path).agg(F.max_by("version", "published_at")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return row[0] if row else None


def read_version(spark, root: str, table: str, version: str | None = None):
    version = version or latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{version}/{table}")
