"""Data-quality profiles of the raw landing tables.

Each profile is one pass (one aggregation) per table, unpivoted into tidy
rows; the per-table results are unioned.  Nothing is collected to the Spark
driver except table schemas (metadata) for the conformance check.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from martcraft.functions.columns import pct, strict_date
from martcraft.sources.schemas import DECLARED_MODEL, RAW_SCHEMAS
from martcraft.sources.tables import ShopTables

PROFILED_TABLES = ("shoppers", "products", "shop_orders", "order_lines", "reviews")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _unpivot_counts(one_row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    """Turn a one-row aggregate with columns ``names`` into (name, value) rows."""
    return one_row.unpivot(ids=[c for c in one_row.columns if c not in names], values=names,
                           variableColumnName=name_col, valueColumnName=value_col)


# row counts -------------------------------------------------------------------------

ROW_COUNT_REPORT_SQL = """
SELECT 'order_lines' AS table_name, count(*) AS row_count FROM order_lines
UNION ALL SELECT 'products', count(*) FROM products
UNION ALL SELECT 'rating_events', count(*) FROM rating_events
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'shop_orders', count(*) FROM shop_orders
UNION ALL SELECT 'shoppers', count(*) FROM shoppers
"""


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    parts = [t.raw(n).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(n).alias("table_name"), "row_count") for n in sorted(RAW_SCHEMAS)]
    return _union(parts).orderBy("table_name")


# missing values -------------------------------------------------------------------------

def _missing_sql() -> str:
    parts = []
    for table in PROFILED_TABLES:
        for c in RAW_SCHEMAS[table].fieldNames():
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) "
                f"AS null_count, round(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*), 2) AS null_pct "
                f"FROM {table}")
    return "SELECT * FROM (" + "\nUNION ALL ".join(parts) + ") WHERE null_count > 0"


MISSING_VALUE_PROFILE_SQL = _missing_sql()


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table and column: SQL nulls and their share, columns with nulls only."""
    t = ShopTables(spark, data_dir)
    parts = []
    for table in PROFILED_TABLES:
        raw = t.raw(table)
        cols = raw.columns
        agg = raw.agg(F.count(F.lit(1)).alias("_rows"),
                      *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = _unpivot_counts(agg, cols, "column_name", "null_count")
        parts.append(long.select(
            F.lit(table).alias("table_name"), "column_name", "null_count",
            pct("null_count", "_rows").alias("null_pct")))
    return _union(parts).filter(F.col("null_count") > 0)


# duplicates -------------------------------------------------------------------------

DUPLICATE_PROFILE_SQL = "\nUNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, "
    f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeated_rows, "
    f"count(*) - count(DISTINCT {RAW_SCHEMAS[t].fieldNames()[0]}) AS repeated_keys FROM {t}"
    for t in PROFILED_TABLES)


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, repeated whole rows (nulls equal) and repeated first-column keys.

    Each table is grouped once on all its columns (combined map-side, so a hot
    key or row never lands whole in one task); rows, distinct rows and distinct
    keys are then counted from the grouped rows, all in one job.
    """
    t = ShopTables(spark, data_dir)
    parts = []
    for table in PROFILED_TABLES:
        raw = t.raw(table)
        key = raw.columns[0]
        grouped = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        counts = grouped.agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
                             F.count_distinct(key).alias("_keys"))
        parts.append(counts.select(
            F.lit(table).alias("table_name"), F.coalesce(F.col("_rows"), F.lit(0)).alias("row_count"),
            (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("_distinct")).alias("repeated_rows"),
            (F.coalesce(F.col("_rows"), F.lit(0)) - F.col("_keys")).alias("repeated_keys")))
    return _union(parts)


# orphans -------------------------------------------------------------------------

RELATIONS = (
    ("shop_orders", "user_id", "shoppers", "user_id"),
    ("order_lines", "order_id", "shop_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("reviews", "user_id", "shoppers", "user_id"),
    ("reviews", "product_id", "products", "product_id"),
    ("reviews", "order_id", "shop_orders", "order_id"),
)

ORPHAN_REFERENCE_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{c}.{cc}->{p}.{pc}' AS relation, count(*) AS orphan_rows, count(DISTINCT x.{cc}) AS orphan_keys "
    f"FROM {c} x WHERE x.{cc} IS NULL OR NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{pc} = x.{cc})"
    for c, cc, p, pc in RELATIONS)


def orphan_references(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign-key relation: child rows and distinct keys with no parent (null is an orphan)."""
    parts = []
    for child, ccol, parent, pcol in RELATIONS:
        keys = tables[parent].select(F.col(pcol).alias(ccol))
        orphans = tables[child].select(ccol).join(keys, ccol, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphan_rows"),
                                 F.count_distinct(ccol).alias("orphan_keys")).select(
            F.lit(f"{child}.{ccol}->{parent}.{pcol}").alias("relation"), "orphan_rows", "orphan_keys"))
    return _union(parts)


def orphan_reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown references between the stored tables."""
    t = ShopTables(spark, data_dir)
    return orphan_references({name: t.raw(name) for name in ANOMALY_CHECKS})


# anomalies -------------------------------------------------------------------------

ANOMALY_CHECKS = {
    "shoppers": [
        ("age_null", "age IS NULL"), ("age_negative", "age < 0"),
        ("age_below_10", "age < 10"), ("age_above_100", "age > 100"),
    ],
    "products": [
        ("price_negative", "price < 0"), ("cost_negative", "cost_price < 0"),
        ("price_below_cost", "price < cost_price"), ("price_zero", "price = 0"),
        ("stock_above_5000", "stock_quantity > 5000"), ("sales_zero", "sales_count = 0"),
    ],
    "shop_orders": [
        ("paid_negative", "actual_amount < 0"), ("shipping_negative", "shipping_cost < 0"),
    ],
    "order_lines": [
        ("quantity_negative", "quantity < 0"), ("quantity_zero", "quantity = 0"),
        ("quantity_above_100", "quantity > 100"),
    ],
    "reviews": [
        ("rating_out_of_range", "rating IS NOT NULL AND (rating < 1 OR rating > 5)"),
    ],
}

ANOMALY_COUNTS_SQL = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{name}' AS check_name, count(*) FILTER (WHERE {cond}) AS violations FROM {table}"
    for table, checks in ANOMALY_CHECKS.items() for name, cond in checks)


def anomalies(tables: Mapping[str, DataFrame], more: Mapping[str, Mapping[str, Column]] | None = None) -> DataFrame:
    """One row per rule: rows of the table that violate it (null comparisons do not).

    ``more`` names further counts of each table, which are taken in the same pass
    and get a row each.
    """
    parts = []
    for table, checks in ANOMALY_CHECKS.items():
        counts = {name: F.count_if(F.expr(cond)) for name, cond in checks} | dict((more or {}).get(table, {}))
        agg = tables[table].agg(*[count.alias(name) for name, count in counts.items()])
        long = _unpivot_counts(agg, list(counts), "check_name", "violations")
        parts.append(long.select(F.lit(table).alias("table_name"), "check_name", "violations"))
    return _union(parts)


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values out of range in the stored tables."""
    t = ShopTables(spark, data_dir)
    return anomalies({name: t.raw(name) for name in ANOMALY_CHECKS})


# time range -------------------------------------------------------------------------

TIME_RANGE_OVERVIEW_SQL = """
SELECT (SELECT min(order_date) FROM shop_orders) AS first_order,
       (SELECT max(order_date) FROM shop_orders) AS last_order,
       (SELECT min(try_strptime(review_date, '%Y-%m-%d'))::DATE FROM reviews
         WHERE regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS first_review,
       (SELECT max(try_strptime(review_date, '%Y-%m-%d'))::DATE FROM reviews
         WHERE regexp_full_match(review_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS last_review,
       (SELECT min(try_strptime(registration_date, '%Y-%m-%d'))::DATE FROM shoppers
         WHERE regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS first_registration,
       (SELECT max(try_strptime(registration_date, '%Y-%m-%d'))::DATE FROM shoppers
         WHERE regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')) AS last_registration
"""


def time_range_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    reviews = t.raw("reviews").select(strict_date("review_date").alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"))
    regs = t.raw("shoppers").select(strict_date("registration_date").alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi"))
    return t.raw("shop_orders").agg(
        F.min("order_date").alias("first_order"), F.max("order_date").alias("last_order")).select(
        "first_order", "last_order",
        reviews.select("lo").scalar().alias("first_review"),
        reviews.select("hi").scalar().alias("last_review"),
        regs.select("lo").scalar().alias("first_registration"),
        regs.select("hi").scalar().alias("last_registration"))


# schema conformance -------------------------------------------------------------------

def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored column types of each raw table against the declared data model.

    One row per declared or stored column whose stored type differs from the
    declared one (or that is missing on either side), with the number of
    non-null stored values that do not convert to the declared type.
    """
    t = ShopTables(spark, data_dir)
    parts = []
    for table in PROFILED_TABLES:
        stored_df = spark.read.parquet(t.path(table))
        stored = {f.name: f.dataType.simpleString() for f in stored_df.schema.fields}
        declared = DECLARED_MODEL[table]
        rows = []
        for c in list(declared) + [c for c in stored if c not in declared]:
            s_type, d_type = stored.get(c), declared.get(c)
            if s_type == d_type:
                continue
            if s_type is None or d_type is None:
                bad = F.lit(None).cast("bigint")
                issue = "missing_in_table" if s_type is None else "not_in_model"
            else:
                if d_type == "date":
                    conv = strict_date(F.col(c))
                elif d_type == "boolean":
                    conv = F.when(F.col(c).isin("True", "TRUE", "true", "1", "False", "FALSE", "false", "0"),
                                  F.lit(True))
                else:
                    conv = F.col(c).try_cast(d_type)
                bad = F.count_if(F.col(c).isNotNull() & conv.isNull())
                issue = "type_mismatch"
            rows.append((c, s_type, d_type, issue, bad))
        if not rows:
            continue
        agg = stored_df.agg(*[b.alias(f"_bad_{i}") for i, (*_, b) in enumerate(rows)])
        for i, (c, s_type, d_type, issue, _) in enumerate(rows):
            parts.append(agg.select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                F.lit(s_type).cast("string").alias("stored_type"),
                F.lit(d_type).cast("string").alias("declared_type"),
                F.lit(issue).alias("issue"),
                F.col(f"_bad_{i}").cast("bigint").alias("nonconforming_values")))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, stored_type string, "
                                         "declared_type string, issue string, nonconforming_values bigint")
    return _union(parts)


#: Main columns of each table, its key first.
PREVIEW_COLUMNS = {
    "shoppers": ("user_id", "username", "real_name", "gender", "province", "city", "membership_level"),
    "products": ("product_id", "product_name", "category", "subcategory", "brand", "price", "status"),
    "shop_orders": ("order_id", "user_id", "order_date", "order_status", "actual_amount", "payment_method"),
    "order_lines": ("item_id", "order_id", "product_id", "quantity", "unit_price"),
    "reviews": ("review_id", "user_id", "product_id", "rating", "review_text", "review_date"),
}


def preview(table: DataFrame, name: str, columns: tuple[str, ...], rows: int = 5) -> DataFrame:
    """The rows with the smallest keys, one output row per value; a repeated row counts once.

    Repeats share all columns, so keeping enough distinct rows by key is a
    top-k over the table and needs no sort of it.
    """
    kinds = dict(table.dtypes)
    text = lambda c: (F.date_format(c, "yyyy-MM-dd HH:mm:ss") if kinds[c].startswith("timestamp")
                      else F.col(c).cast("decimal(38,2)").cast("string") if kinds[c].startswith("decimal") else F.col(c).cast("string"))
    first = table.select(*columns).distinct().orderBy(*columns).limit(rows)
    numbered = first.withColumn("row_no", F.row_number().over(Window.orderBy(*columns)))
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), text(c).alias("value")) for c in columns])
    return numbered.select(F.lit(name).alias("table_name"), "row_no", F.inline(values))


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five rows of each table in its main columns, to see that the data is readable."""
    t = ShopTables(spark, data_dir)
    parts = [preview(t.raw(name), name, columns) for name, columns in PREVIEW_COLUMNS.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
