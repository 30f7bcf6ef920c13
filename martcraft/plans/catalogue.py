"""A catalogue of all columns: type, nulls, distinct values and range."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martcraft.sources.schemas import RAW_SCHEMAS
from martcraft.sources.tables import ShopTables

TABLES = ("shoppers", "products", "shop_orders", "order_lines", "reviews")


def _written(value: Column, kind: str) -> Column:
    return F.date_format(value, "yyyy-MM-dd HH:mm:ss") if kind.startswith("timestamp") else value.cast("string")


def column_profile(table: DataFrame, name: str) -> DataFrame:
    """One row per column of ``table``.

    Each column's equal values are counted first; nulls, distinct values and the
    range follow from those counts, so a row is never copied once per column.
    """
    def profile(column: str, kind: str, position: int) -> DataFrame:
        values = table.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        return values.agg(F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_count"),
                          F.count("value").alias("distinct_values"), _written(F.min("value"), kind).alias("min_value"),
                          _written(F.max("value"), kind).alias("max_value")).select(
            F.lit(name).alias("table_name"), F.lit(column).alias("column_name"), F.lit(position).alias("position"), F.lit(kind).alias("data_type"),
            "null_count", "distinct_values", "min_value", "max_value")
    return reduce(DataFrame.unionByName, [profile(column, kind, i) for i, (column, kind) in enumerate(table.dtypes, 1)])


def _column_sql(table: str, field, position: int) -> str:
    kind, name = field.dataType.simpleString(), field.name
    text = (lambda v: f"strftime({v}, '%Y-%m-%d %H:%M:%S')") if kind.startswith("timestamp") else (lambda v: f"{v}::VARCHAR")
    return (f"SELECT '{table}' AS table_name, '{name}' AS column_name, {position} AS position, '{kind}' AS data_type, "
            f"count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_values, "
            f"{text(f'min({name})')} AS min_value, {text(f'max({name})')} AS max_value FROM {table}")


COLUMN_CATALOGUE_SQL = "\nUNION ALL ".join(
    _column_sql(table, field, i) for table in TABLES for i, field in enumerate(RAW_SCHEMAS[table].fields, 1))


def column_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the shop's tables, as stored."""
    tables = ShopTables(spark, data_dir)
    return reduce(DataFrame.unionByName, [column_profile(tables.raw(name), name) for name in TABLES])
