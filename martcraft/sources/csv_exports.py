"""Loading the shop's CSV exports into typed tables.

Exports are UTF-8 with a header, commas, double quotes (doubled inside a text)
and CRLF line ends; null is an empty field and empty text a quoted one, so any
text comes back unchanged.  Columns stand in each export's own order, given by
its schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martcraft.plans import quality
from martcraft.sources import loaders, sinks
from martcraft.sources.schemas import RAW_SCHEMAS

CSV_FORMAT = {**sinks.CSV_TEXT, "header": True, "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"}

#: Typed table of each export.
LOADERS = {"shoppers": loaders.typed_shoppers, "products": loaders.typed_products, "shop_orders": loaders.typed_orders,
           "order_lines": loaders.typed_order_lines, "reviews": loaders.typed_reviews}
_MISFIT = "_misfit"
_FIGURES = ("rows_loaded", "null_values", "text_chars")


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The records of an export, with the text of those that don't fit the schema in ``_misfit``."""
    schema = StructType([*RAW_SCHEMAS[name].fields, StructField(_MISFIT, StringType())])
    return (spark.read.options(**CSV_FORMAT, nullValue=sinks.EMPTY_FIELD).option("multiLine", True).option("columnNameOfCorruptRecord", _MISFIT)
            .schema(schema).csv(path))


def import_exports(spark: SparkSession, export_dir: str, root: str, version: str) -> DataFrame:
    """Load ``export_dir/<table>.csv`` and publish the typed tables, which replace the last version as a whole.

    Records that don't fit their schema go to ``<table>_quarantine``.  References
    and value ranges are checked after the load; :func:`load_checks` returns what
    was found.  The report has rows read and loaded, nulls and text characters of
    every loaded table.
    """
    read = {name: read_export(spark, f"{export_dir}/{name}.csv", name) for name in LOADERS}
    good = {name: LOADERS[name](df.filter(F.col(_MISFIT).isNull()).drop(_MISFIT)) for name, df in read.items()}
    records = {name: Observation() for name in read}  # counted where the misfits are looked for, as that reads every record once
    misfits = {f"{name}_quarantine": df.observe(records[name], F.count(F.lit(1)).alias("rows_read")).filter(F.col(_MISFIT).isNotNull())
               for name, df in read.items()}
    path = sinks.publish_version(good | misfits, root, version)
    tables = {name: spark.read.parquet(f"{path}/{name}") for name in LOADERS}
    found = quality.anomalies(tables, {name: _figures(table) for name, table in tables.items()}).collect()
    figures = {(r["table_name"], r["check_name"]): r["violations"] for r in found}
    report = [{"table_name": name, "rows_read": records[name].get["rows_read"]} | {figure: figures.pop((name, figure)) for figure in _FIGURES}
              for name in LOADERS]
    orphans = quality.orphan_references(tables).select(F.col("relation").alias("check_name"), F.col("orphan_rows").alias("rows_found"))
    anomalies = _listed(spark, [{"check_name": ".".join(check), "rows_found": rows} for check, rows in figures.items()])
    sinks.write_parquet(orphans.unionByName(anomalies), f"{path}/load_checks")
    return _listed(spark, report)


def _listed(spark: SparkSession, rows: list[dict[str, str | int]]) -> DataFrame:
    """A few names and counts as a table, made without Python on the executors."""
    value = lambda v: F.lit(v).cast("bigint") if isinstance(v, int) else F.lit(v)
    return spark.range(1).select(F.inline(F.array(*[F.struct(*[value(v).alias(name) for name, v in row.items()]) for row in rows])))


def _figures(table: DataFrame) -> dict[str, Column]:
    """Rows, nulls and text characters of a table, as ``_FIGURES`` names them."""
    nulls = sum((F.count_if(F.col(c).isNull()) for c in table.columns), F.lit(0))
    chars = sum((F.coalesce(F.sum(F.length(c)), F.lit(0)) for c, kind in table.dtypes if kind == "string"), F.lit(0))
    return dict(zip(_FIGURES, (F.count(F.lit(1)), nulls.cast("bigint"), chars.cast("bigint"))))


def load_checks(spark: SparkSession, root: str, version: str) -> DataFrame:
    """Rows with unknown references and values out of range in a loaded version: ``check_name`` and ``rows_found``."""
    return sinks.read_version(spark, root, "load_checks", version)
