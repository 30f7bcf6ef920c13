"""Read each shop table from its best available source: cleaned Parquet, else cleaned CSV, else the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.functions.columns import strict_date
from martcraft.plans.cleaning import CLEAN_TABLES
from martcraft.sources.sinks import CSV_TEXT, EMPTY_FIELD
from martcraft.sources.tables import ShopTables


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def read_preferred(spark: SparkSession, clean_dir: str, data_dir: str, table: str) -> tuple[str, DataFrame]:
    """The source used (cleaned_parquet, cleaned_csv or raw) and the table read from it.

    ``clean_dir`` is the folder of one cleaning run.  Either cleaned format
    gives the same columns, types and values; date columns are dates from every
    source, and raw text that is no real date becomes null.
    """
    name, attr = next((name, attr) for name, raw, attr in CLEAN_TABLES if raw == table)
    tables = ShopTables(spark, data_dir)
    if _exists(spark, path := f"{clean_dir}/parquet/{name}"):
        columns = getattr(tables, attr).columns  # a partition column comes last when read
        return "cleaned_parquet", spark.read.parquet(path).select(*columns)
    if _exists(spark, path := f"{clean_dir}/csv/{name}"):
        schema = getattr(tables, attr).schema
        reader = spark.read.options(**CSV_TEXT, header=True, multiLine=True, nullValue=EMPTY_FIELD)
        return "cleaned_csv", reader.schema(schema).csv(path)
    raw = tables.raw(table)
    dates = {c: strict_date(c) for c, kind in raw.dtypes if kind == "string" and c.endswith("_date")}
    return "raw", raw.withColumns(dates)


def source_report(spark: SparkSession, clean_dir: str, data_dir: str) -> DataFrame:
    """Per stored table: the source that the reader picks, and the rows and columns it returns."""
    out = None
    for _, table, _ in CLEAN_TABLES:
        source, df = read_preferred(spark, clean_dir, data_dir, table)
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(table).alias("table_name"), F.lit(source).alias("source"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        out = row if out is None else out.unionByName(row)
    return out
