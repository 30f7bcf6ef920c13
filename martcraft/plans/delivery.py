"""Apply a delivery of new and changed rows to the shop's five tables, keeping every reference valid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martcraft.operators.ranking import kept_rows
from martcraft.sources import sinks
from martcraft.sources.schemas import RAW_SCHEMAS
from martcraft.sources.tables import ShopTables

#: Key of each table, in the order in which the tables are applied.
KEYS = {"shoppers": "user_id", "products": "product_id", "shop_orders": "order_id", "order_lines": "item_id", "reviews": "review_id"}
#: Tables whose stored rows a delivery replaces; rows of the others are never changed.
REPLACED = ("shoppers", "products")
#: Columns that must name an existing row, and the table that holds it.
REFERENCES = {"shop_orders": {"user_id": "shoppers"}, "order_lines": {"order_id": "shop_orders", "product_id": "products"},
              "reviews": {"user_id": "shoppers", "product_id": "products", "order_id": "shop_orders"}}
#: The delivered files, as they are named beside the stored tables.
DELIVERED = {"shoppers": "incoming_shoppers", "products": "incoming_products", "shop_orders": "incoming_orders",
             "order_lines": "incoming_order_lines", "reviews": "incoming_reviews"}

APPLY_DELIVERY_SQL = """
WITH users AS (SELECT user_id FROM shoppers UNION SELECT user_id FROM incoming_shoppers),
goods AS (SELECT product_id FROM products UNION SELECT product_id FROM incoming_products),
o AS (SELECT DISTINCT order_id, order_id IN (SELECT order_id FROM shop_orders) AS stored,
             user_id IN (SELECT user_id FROM users) AND order_id NOT IN
             (SELECT order_id FROM incoming_order_lines WHERE product_id NOT IN (SELECT product_id FROM goods)) AS valid FROM incoming_orders),
sold AS (SELECT order_id FROM shop_orders UNION SELECT order_id FROM o WHERE valid),
l AS (SELECT DISTINCT item_id, item_id IN (SELECT item_id FROM order_lines) AS stored,
             order_id IN (SELECT order_id FROM sold) AND product_id IN (SELECT product_id FROM goods) AS valid FROM incoming_order_lines),
r AS (SELECT DISTINCT review_id, review_id IN (SELECT review_id FROM reviews) AS stored,
             user_id IN (SELECT user_id FROM users) AND product_id IN (SELECT product_id FROM goods)
             AND order_id IN (SELECT order_id FROM sold) AS valid FROM incoming_reviews),
a AS (SELECT 'shoppers' AS table_name, (SELECT count(DISTINCT user_id) FROM shoppers) AS rows_before, true AS replaced,
             user_id IN (SELECT user_id FROM shoppers) AS stored, true AS valid FROM (SELECT DISTINCT user_id FROM incoming_shoppers)
      UNION ALL SELECT 'products', (SELECT count(DISTINCT product_id) FROM products), true,
             product_id IN (SELECT product_id FROM products), true FROM (SELECT DISTINCT product_id FROM incoming_products)
      UNION ALL SELECT 'shop_orders', (SELECT count(DISTINCT order_id) FROM shop_orders), false, stored, valid FROM o
      UNION ALL SELECT 'order_lines', (SELECT count(DISTINCT item_id) FROM order_lines), false, stored, valid FROM l
      UNION ALL SELECT 'reviews', (SELECT count(DISTINCT review_id) FROM reviews), false, stored, valid FROM r)
SELECT table_name, any_value(rows_before) AS rows_before, count(*) AS delivered, count(*) FILTER (WHERE NOT stored AND valid) AS inserted,
       count(*) FILTER (WHERE stored AND replaced) AS updated, count(*) FILTER (WHERE stored AND NOT replaced) AS already_stored,
       count(*) FILTER (WHERE NOT stored AND NOT valid) AS unknown_reference,
       any_value(rows_before) + count(*) FILTER (WHERE NOT stored AND valid) AS rows_after
FROM a GROUP BY table_name
"""


def _flagged(rows: DataFrame, column: str, wanted: DataFrame, tables: list[tuple[DataFrame, str]], flag: str) -> DataFrame:
    """Add ``flag``: whether ``column`` names a row of one of ``tables``, given as (table, key).

    ``wanted`` holds the delivered values of the column.  Joining it first keeps
    only those of the stored keys, so no stored table is shuffled for a small delivery.
    """
    asked, found = wanted.select(F.col(column).alias("_key")).distinct(), None
    for table, key in tables:
        held = table.select(F.col(key).alias("_key")).join(asked, "_key")
        found = held if found is None else found.unionByName(held)
    found = found.distinct().withColumn(flag, F.lit(True))
    return (rows.join(found, F.col(column) == F.col("_key"), "left").drop("_key")
            .withColumn(flag, F.coalesce(flag, F.lit(False))))


def judged_delivery(stored: dict[str, DataFrame], delivery: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every delivered row once, with ``result`` and ``reason``.

    ``result`` is inserted, updated, already_stored or unknown_reference;
    ``reason`` names the columns whose references are unknown.  An order with a
    line of an unknown product is rejected whole.  Each table is judged once and
    kept, as those after it refer to its rows.
    """
    judged: dict[str, DataFrame] = {}
    accepted = lambda name: judged[name].filter("result = 'inserted'")
    for name, key in KEYS.items():
        raw = delivery[name]
        rows = _flagged(raw.dropDuplicates([key]), key, raw, [(stored[name], key)], "_stored")
        unknown: list[Column] = []
        for column, target in REFERENCES.get(name, {}).items():
            rows = _flagged(rows, column, raw, [(stored[target], KEYS[target]), (accepted(target), KEYS[target])], f"_known_{column}")
            unknown.append(F.when(~F.col(f"_known_{column}"), column))
        if name == "shop_orders":
            lines = delivery["order_lines"].select("order_id", "product_id")
            listed = _flagged(lines, "product_id", lines, [(stored["products"], "product_id"), (accepted("products"), "product_id")], "_listed")
            rows = _flagged(rows, "order_id", raw, [(listed.filter(~F.col("_listed")), "order_id")], "_unlisted")
            unknown.append(F.when(F.col("_unlisted"), "product_id"))
        reason = F.concat_ws(",", *unknown) if unknown else F.lit("")
        result = (F.when(F.col("_stored"), "updated" if name in REPLACED else "already_stored")
                  .when(reason != "", "unknown_reference").otherwise("inserted"))
        judged[name] = kept_rows(rows.select(*raw.columns, result.alias("result"), reason.alias("reason")))
    return judged


def delivery_report(stored: dict[str, DataFrame], judged: dict[str, DataFrame]) -> DataFrame:
    """Per table: distinct rows before, delivered, by result, and after."""
    out = None
    for name, key in KEYS.items():
        before = stored[name].agg(F.count_distinct(key)).scalar()
        counted = judged[name].agg(F.count(F.lit(1)).alias("delivered"), *[
            F.count_if(F.col("result") == result).alias(result) for result in ("inserted", "updated", "already_stored", "unknown_reference")])
        row = counted.select(F.lit(name).alias("table_name"), before.alias("rows_before"), *counted.columns,
                             (before + F.col("inserted")).alias("rows_after"))
        out = row if out is None else out.unionByName(row)
    return out


def tables(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    t = ShopTables(spark, data_dir)
    return ({name: t.raw(name) for name in KEYS},
            {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(t.path(file)) for name, file in DELIVERED.items()})


def apply_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """What applying the delivery beside the stored tables does to each of them."""
    stored, delivery = tables(spark, data_dir)
    return delivery_report(stored, judged_delivery(stored, delivery))


def publish_delivery(stored: dict[str, DataFrame], delivery: dict[str, DataFrame], root: str, version: str) -> dict[str, DataFrame]:
    """Publish the five new tables and the rejected rows as one version, all or none; return the judged rows.

    Rejected rows go to ``<table>_rejected`` with their reason.  Applying the
    same delivery to the new tables changes none of them.
    """
    judged, new = judged_delivery(stored, delivery), {}
    for name, key in KEYS.items():
        accepted = judged[name].filter(F.col("result").isin("inserted", "updated")).drop("result", "reason")
        kept = stored[name].join(delivery[name].select(key), key, "left_anti") if name in REPLACED else stored[name]
        new[name] = kept.select(*accepted.columns).unionByName(accepted)
        new[f"{name}_rejected"] = judged[name].filter("result = 'unknown_reference'").drop("result")
    sinks.publish_version(new, root, version)
    return judged


def run_delivery(stored: dict[str, DataFrame], delivery: dict[str, DataFrame], root: str, version: str) -> DataFrame:
    """Apply a delivery with :func:`publish_delivery` and report what it did to each table."""
    return delivery_report(stored, publish_delivery(stored, delivery, root, version))
