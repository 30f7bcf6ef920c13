"""Table maintenance as set-based, table-to-table transforms.

Each operation is a pure function from the current tables to the new table
(one row per key, with a ``changed``/``inserted`` marker where useful), plus a
``run_*`` job that writes the new version with :func:`sinks.publish_version`
and returns the report.  Batches of any size are applied in one pass: the
batch is aggregated per key first and then joined to the table, so a user
with many new orders costs one row in the join.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from martcraft.config import DEFAULT_AS_OF
from martcraft.functions.columns import mean, date_lit, pct, trim_spaces, ts_lit
from martcraft.operators.spread import spread
from martcraft.session import shared_dir
from martcraft.sources import sinks
from martcraft.sources.tables import ShopTables


def _years_before(d: dt.date, years: int) -> dt.date:
    try:
        return d.replace(year=d.year - years)
    except ValueError:
        return d.replace(year=d.year - years, day=28)


# users: upsert ----------------------------------------------------------------------

# Defaults for missing values in incoming user rows: (value, type).
USER_DEFAULTS = {
    "membership_level": ("regular", "string"), "total_orders": (0, "int"),
    "total_spent": (0, "decimal(12,2)"), "avg_order_value": (0, "decimal(10,2)"),
    "total_reviews": (0, "int"), "avg_rating_given": (0, "decimal(3,1)"),
}


def merge_users(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of user rows into the users table by user_id.

    Batch rows get defaults for missing level and totals, then replace base
    rows with the same user_id; ``inserted`` marks keys new to the base.  The
    result has one row per key whatever the batch holds, and merging the same
    batch again gives the same table.
    """
    filled = batch.dropDuplicates(["user_id"]).withColumns(
        {c: F.coalesce(F.col(c), F.lit(v).cast(t)) for c, (v, t) in USER_DEFAULTS.items()})
    base_keys = base.select("user_id").withColumn("_in_base", F.lit(True))
    incoming = filled.join(base_keys, "user_id", "left").withColumn(
        "inserted", F.col("_in_base").isNull()).drop("_in_base")
    kept = base.join(filled.select("user_id"), "user_id", "left_anti").withColumn("inserted", F.lit(False))
    return kept.unionByName(incoming)


UPSERT_COLUMNS = ("user_id", "username", "membership_level", "total_orders", "total_spent", "avg_order_value",
                  "total_reviews", "avg_rating_given", "registration_date", "inserted")


def run_upsert_users(base: DataFrame, batch: DataFrame, root: str, version: str) -> DataFrame:
    merged = merge_users(base, batch)
    sinks.publish_version({"users": merged.drop("inserted")}, root, version)
    return merged.agg(F.count_if("inserted").alias("inserted"), F.count_if(~F.col("inserted")).alias("kept"),
                      F.lit(batch.select("user_id").distinct().count()).alias("batch_keys")).select(
        "inserted", (F.col("batch_keys") - F.col("inserted")).alias("updated"))


# products: append new listings ----------------------------------------------------------

# Catalogue defaults for columns an incoming listing leaves empty: (value, type).
PRODUCT_DEFAULTS = {
    "stock_quantity": (0, "int"), "sales_count": (0, "int"), "rating_avg": (0, "decimal(3,1)"),
    "status": ("on_sale", "string"),
}


def append_products(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Append a batch of new listings to the products table.

    Batch rows get catalogue defaults for missing stock, sales, rating and
    status; a product_id already in the table is never replaced (listing is an
    insert, not an update), and a product_id repeated in the batch is listed
    once.  ``appended`` marks the new rows; appending the same batch again
    adds nothing.
    """
    fresh = (batch.dropDuplicates(["product_id"])
             .withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(t)) for c, (v, t) in PRODUCT_DEFAULTS.items()})
             .join(base.select("product_id"), "product_id", "left_anti"))
    return base.withColumn("appended", F.lit(False)).unionByName(fresh.withColumn("appended", F.lit(True)))


def run_append_products(base: DataFrame, batch: DataFrame, root: str, version: str) -> DataFrame:
    products = append_products(base, batch)
    sinks.publish_version({"products": products.drop("appended")}, root, version)
    return products.agg(F.count_if("appended").alias("appended"), F.count_if(~F.col("appended")).alias("kept"))


# users: roll new orders into the stored totals -------------------------------------------

def apply_orders(users: DataFrame, batch_orders: DataFrame) -> DataFrame:
    """Roll a batch of orders into the users' stored order totals and dates."""
    per_user = batch_orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("actual_amount").alias("_s"),
        F.to_date(F.min("order_date")).alias("_dmin"), F.to_date(F.max("order_date")).alias("_dmax"))
    j = users.join(per_user, "user_id", "left")
    touched = F.col("_n").isNotNull()
    orders = F.coalesce(F.col("total_orders"), F.lit(0)) + F.col("_n")
    spent = (F.coalesce(F.col("total_spent"), F.lit(0)) + F.coalesce(F.col("_s"), F.lit(0))).cast("decimal(12,2)")
    j = j.withColumns({"_new_orders": orders.cast("int"), "_new_spent": spent})
    avg = F.when(F.col("_new_orders") > 0, F.round(
        F.col("_new_spent").cast("decimal(20,4)") / F.col("_new_orders"), 2)).cast("decimal(10,2)")
    last = F.when(F.col("last_order_date").isNull(), F.col("_dmax")).otherwise(
        F.greatest("last_order_date", "_dmax"))
    return j.select(
        "user_id",
        F.when(touched, F.col("_new_orders")).otherwise(F.col("total_orders")).alias("total_orders"),
        F.when(touched, F.col("_new_spent")).otherwise(F.col("total_spent")).alias("total_spent"),
        F.when(touched, avg).otherwise(F.col("avg_order_value")).alias("avg_order_value"),
        F.when(touched, F.coalesce("first_order_date", "_dmin")).otherwise(F.col("first_order_date"))
        .alias("first_order_date"),
        F.when(touched, last).otherwise(F.col("last_order_date")).alias("last_order_date"),
        touched.alias("changed"))


def run_apply_orders(users: DataFrame, batch_orders: DataFrame, root: str, version: str) -> DataFrame:
    """Write the new users version; report orders applied and orders of unknown users."""
    updated = apply_orders(users, batch_orders)
    new_users = users.drop("total_orders", "total_spent", "avg_order_value", "first_order_date",
                           "last_order_date").join(updated.drop("changed"), "user_id", "inner")
    sinks.publish_version({"users": new_users}, root, version)
    known = batch_orders.join(users.select("user_id"), "user_id", "left_semi")
    unknown = batch_orders.join(users.select("user_id"), "user_id", "left_anti")
    return known.agg(F.count(F.lit(1)).alias("orders_applied")).select(
        "orders_applied", unknown.agg(F.count(F.lit(1))).scalar().alias("orders_of_unknown_users"))


# orders vs lines ----------------------------------------------------------------------

ORDER_LINE_RECONCILIATION_SQL = """
WITH l AS (SELECT order_id, sum(quantity * unit_price) AS g, sum(quantity * unit_price * coalesce(discount, 0)) AS d
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT o.order_id, o.total_amount, coalesce(l.g, 0)::DECIMAL(30,2) AS line_gross,
       coalesce(l.d, 0)::DECIMAL(30,4) AS line_discount, (coalesce(l.g, 0) - coalesce(l.d, 0))::DECIMAL(30,4) AS line_net,
       (o.total_amount - coalesce(l.g, 0))::DECIMAL(30,2) AS gross_diff, o.total_amount = coalesce(l.g, 0) AS matches
FROM shop_orders o LEFT JOIN l ON l.order_id = o.order_id
"""


def order_line_reconciliation_mart(orders: DataFrame, lines: DataFrame) -> DataFrame:
    q = F.col("quantity").cast("decimal(10,0)")
    per_order = lines.groupBy("order_id").agg(
        F.sum(q * F.col("unit_price")).alias("_g"),
        F.sum(q * F.col("unit_price") * F.coalesce(F.col("discount"), F.lit(0))).alias("_d"))
    j = spread(orders.select("order_id", "total_amount"), "order_id").join(per_order, "order_id", "left")
    g = F.coalesce(F.col("_g"), F.lit(0)).cast("decimal(30,2)")
    d = F.coalesce(F.col("_d"), F.lit(0)).cast("decimal(30,4)")
    diff = (F.col("total_amount") - g).cast("decimal(30,2)")
    return j.select("order_id", "total_amount", g.alias("line_gross"), d.alias("line_discount"),
                    (g - d).cast("decimal(30,4)").alias("line_net"), diff.alias("gross_diff"),
                    (diff == 0).alias("matches"))


def order_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return order_line_reconciliation_mart(t.orders, t.lines)


# membership levels -----------------------------------------------------------------------

def level_from_spend(spent, edges=(50000, 30000, 10000, 3000)) -> F.Column:
    return (F.when(spent >= edges[0], "diamond").when(spent >= edges[1], "gold").when(spent >= edges[2], "silver")
            .when(spent >= edges[3], "bronze").otherwise("regular"))


def refresh_levels(users: DataFrame) -> DataFrame:
    new = F.when(F.col("total_orders") > 0, level_from_spend(F.col("total_spent"))).otherwise(
        F.col("membership_level"))
    return users.withColumns({"_old_level": F.col("membership_level"), "membership_level": new})


REFRESH_MEMBERSHIP_LEVELS_SQL = """
WITH u AS (SELECT DISTINCT * FROM shoppers),
n AS (SELECT membership_level AS old, CASE WHEN total_orders > 0 THEN
        CASE WHEN total_spent >= 50000 THEN 'diamond' WHEN total_spent >= 30000 THEN 'gold'
             WHEN total_spent >= 10000 THEN 'silver' WHEN total_spent >= 3000 THEN 'bronze' ELSE 'regular' END
      ELSE membership_level END AS new FROM u),
b AS (SELECT old AS membership_level, count(*) AS c FROM n GROUP BY 1),
a AS (SELECT new AS membership_level, count(*) AS c FROM n GROUP BY 1)
SELECT coalesce(b.membership_level, a.membership_level) AS membership_level, coalesce(b.c, 0) AS users_before,
       coalesce(a.c, 0) AS users_after
FROM b FULL OUTER JOIN a ON b.membership_level IS NOT DISTINCT FROM a.membership_level
"""


def refresh_membership_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per level before and after re-deriving levels of users with orders from stored spend."""
    r = refresh_levels(ShopTables(spark, data_dir).users)
    before = r.select(F.col("_old_level").alias("membership_level"), F.lit(1).alias("b"), F.lit(0).alias("a"))
    after = r.select("membership_level", F.lit(0).alias("b"), F.lit(1).alias("a"))
    return (before.unionByName(after).groupBy("membership_level")
            .agg(F.sum("b").cast("bigint").alias("users_before"), F.sum("a").cast("bigint").alias("users_after")))


def run_refresh_levels(users: DataFrame, root: str, version: str) -> DataFrame:
    r = refresh_levels(users)
    sinks.publish_version({"users": r.drop("_old_level")}, root, version)
    return r.agg(F.count_if(~F.col("_old_level").eqNullSafe(F.col("membership_level"))).alias("levels_changed"))


# products --------------------------------------------------------------------------------

def mark_out_of_stock_mart(products: DataFrame, threshold: int = 5) -> DataFrame:
    hit = (F.col("stock_quantity") < threshold) & (F.col("status") == "on_sale")
    return products.withColumns({"status": F.when(hit, F.lit("out_of_stock")).otherwise(F.col("status")),
                                 "changed": F.coalesce(hit, F.lit(False))})


MARK_OUT_OF_STOCK_SQL = """
SELECT product_id, stock_quantity,
       CASE WHEN stock_quantity < 5 AND status = 'on_sale' THEN 'out_of_stock' ELSE status END AS status,
       coalesce(stock_quantity < 5 AND status = 'on_sale', false) AS changed
FROM products
"""


def mark_out_of_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return mark_out_of_stock_mart(ShopTables(spark, data_dir).products).select(
        "product_id", "stock_quantity", "status", "changed")


def clearance_mart(products: DataFrame, as_of=DEFAULT_AS_OF, min_days: int = 180, max_sales: int = 10,
                   min_price=50, factor="0.8") -> DataFrame:
    """Mark down old, slow, on-sale products; the selection is evaluated once on the old row."""
    pick = ((F.datediff(date_lit(as_of), F.col("listing_date")) > min_days) & (F.col("sales_count") < max_sales)
            & (F.col("status") == "on_sale") & (F.col("price") > min_price))
    pick = F.coalesce(pick, F.lit(False))
    new_price = F.round(F.col("price") * F.lit(factor).cast("decimal(3,2)"), 2).cast("decimal(10,2)")
    return products.withColumns({
        "old_price": F.col("price"),
        "price": F.when(pick, new_price).otherwise(F.col("price")),
        "status": F.when(pick, F.lit("clearance")).otherwise(F.col("status")),
        "changed": pick})


CLEARANCE_MARKDOWN_SQL = """
WITH p AS (SELECT *, coalesce(datediff('day', listing_date, DATE '2026-07-31') > 180 AND sales_count < 10
                              AND status = 'on_sale' AND price > 50, false) AS pick FROM products)
SELECT product_id, price AS old_price, CASE WHEN pick THEN round(price * 0.8, 2)::DECIMAL(10,2) ELSE price END AS price,
       CASE WHEN pick THEN 'clearance' ELSE status END AS status, pick AS changed
FROM p
"""


def clearance_markdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return clearance_mart(ShopTables(spark, data_dir).products).select(
        "product_id", "old_price", "price", "status", "changed")


def run_product_update(products: DataFrame, update, root: str, version: str) -> DataFrame:
    """Publish the products table as ``update`` (:func:`mark_out_of_stock_mart`, :func:`clearance_mart`) leaves it."""
    updated = update(products)
    sinks.publish_version({"products": updated.select(*products.columns)}, root, version)
    return updated.agg(F.count_if("changed").alias("changed"), F.count(F.lit(1)).alias("products"))


def marked_down(products: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The products that :func:`clearance_mart` would mark down, with old and new price."""
    return clearance_mart(products, as_of).filter("changed").select("product_id", "product_name", "old_price", F.col("price").alias("new_price"))


def run_clearance(products: DataFrame, root: str, version: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """List the products to be marked down in ``clearance_preview``, then publish the products table.

    The list is written first, as version ``<version>-preview``, so it can be
    read before the new prices are visible; it is also returned.
    """
    path = sinks.publish_version({"clearance_preview": marked_down(products, as_of)}, root, f"{version}-preview")
    run_product_update(products, lambda table: clearance_mart(table, as_of), root, version)
    return products.sparkSession.read.parquet(f"{path}/clearance_preview")


def run_product_updates(products: DataFrame, root: str, version: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Mark products out of stock, mark down what is left for clearance, and publish both changes as one version.

    The products to be marked down are listed in ``clearance_preview`` of version
    ``<version>-preview`` first.  Returns the number of products that each update
    changed; on the published table a second run changes none.
    """
    stocked = mark_out_of_stock_mart(products).withColumnRenamed("changed", "_out_of_stock")
    updated = clearance_mart(stocked, as_of)
    sinks.publish_version({"clearance_preview": marked_down(stocked, as_of)}, root, f"{version}-preview")
    path = sinks.publish_version({"products": updated.select(*products.columns), "product_changes": updated.filter("_out_of_stock or changed").select(
        "product_id", F.when(F.col("changed"), "clearance_markdown").otherwise("mark_out_of_stock").alias("update_name"))}, root, version)
    changes = products.sparkSession.read.parquet(f"{path}/product_changes")
    counted = lambda name: F.count_if(F.col("update_name") == name).alias(name)
    names = ("mark_out_of_stock", "clearance_markdown")
    return changes.agg(*map(counted, names)).unpivot([], list(names), "update_name", "products_changed")


PUBLISH_PRODUCT_UPDATES_SQL = """
WITH s AS (SELECT *, coalesce(stock_quantity < 5 AND status = 'on_sale', false) AS gone FROM products)
SELECT 'mark_out_of_stock' AS update_name, count_if(gone) AS products_changed FROM s
UNION ALL
SELECT 'clearance_markdown', count_if(NOT gone AND coalesce(datediff('day', listing_date, DATE '2026-07-31') > 180
                                      AND sales_count < 10 AND status = 'on_sale' AND price > 50, false)) FROM s
"""


def publish_product_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the products table after both updates and report how many products each changed."""
    return run_product_updates(ShopTables(spark, data_dir).products, f"{shared_dir(spark)}/products-{uuid.uuid4().hex}", "v1")


def recalibrate_mart(products: DataFrame, reviews: DataFrame, tolerance: str = "0.05") -> DataFrame:
    means = reviews.groupBy("product_id").agg(
        mean("rating", 1).cast("decimal(3,1)").alias("review_mean"))
    j = products.join(means, "product_id", "left")
    change = F.coalesce((F.abs(F.col("rating_avg") - F.col("review_mean")) > F.lit(tolerance).cast("decimal(3,2)")),
                        F.lit(False))
    return j.withColumns({"old_rating": F.col("rating_avg"),
                          "rating_avg": F.when(change, F.col("review_mean")).otherwise(F.col("rating_avg")),
                          "changed": change})


RECALIBRATE_RATINGS_SQL = """
WITH m AS (SELECT product_id, round(avg(rating::DECIMAL(10,0)), 1)::DECIMAL(3,1) AS review_mean FROM reviews GROUP BY 1),
j AS (SELECT p.product_id, p.rating_avg, m.review_mean,
             coalesce(abs(p.rating_avg - m.review_mean) > 0.05, false) AS changed
      FROM products p LEFT JOIN m USING (product_id))
SELECT product_id, rating_avg AS old_rating, CASE WHEN changed THEN review_mean ELSE rating_avg END AS rating_avg,
       review_mean, changed FROM j
"""


def recalibrate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    return recalibrate_mart(t.products, t.raw("reviews")).select(
        "product_id", "old_rating", "rating_avg", "review_mean", "changed")


def run_recalibrate(products: DataFrame, reviews: DataFrame, root: str, version: str) -> dict[str, DataFrame]:
    """Preview products off by more than 0.1, write the recalibrated table, then verify it."""
    r = recalibrate_mart(products, reviews)
    preview = r.filter(F.abs(F.col("old_rating") - F.col("review_mean")) > 0.1).select(
        "product_id", "old_rating", "review_mean")
    sinks.publish_version({"products": r.drop("old_rating", "review_mean", "changed")}, root, version)
    written = sinks.read_version(products.sparkSession, root, "products", version)
    check = recalibrate_mart(written, reviews).filter(
        F.abs(F.col("rating_avg") - F.col("review_mean")) > 0.1).agg(F.count(F.lit(1)).alias("still_off"))
    return {"preview": preview, "verify": check}


# orders --------------------------------------------------------------------------------

def upgrade_shipping_mart(orders: DataFrame, surcharge: str = "8.00") -> DataFrame:
    hit = F.coalesce((F.col("order_status") == "to_ship") & (F.col("shipping_method") == "standard"), F.lit(False))
    fee = F.lit(surcharge).cast("decimal(3,2)")
    return orders.withColumns({
        "shipping_method": F.when(hit, F.lit("express")).otherwise(F.col("shipping_method")),
        "shipping_cost": F.when(hit, F.col("shipping_cost") + fee).otherwise(F.col("shipping_cost"))
        .cast("decimal(9,2)"),
        "actual_amount": F.when(hit, F.col("actual_amount") + fee).otherwise(F.col("actual_amount"))
        .cast("decimal(13,2)"),
        "changed": hit})


UPGRADE_SHIPPING_SQL = """
WITH o AS (SELECT *, coalesce(order_status = 'to_ship' AND shipping_method = 'standard', false) AS hit FROM shop_orders)
SELECT order_id, order_status, CASE WHEN hit THEN 'express' ELSE shipping_method END AS shipping_method,
       (CASE WHEN hit THEN shipping_cost + 8.00 ELSE shipping_cost END)::DECIMAL(9,2) AS shipping_cost,
       (CASE WHEN hit THEN actual_amount + 8.00 ELSE actual_amount END)::DECIMAL(13,2) AS actual_amount, hit AS changed
FROM o
"""


def upgrade_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    return upgrade_shipping_mart(ShopTables(spark, data_dir).orders).select(
        "order_id", "order_status", "shipping_method", "shipping_cost", "actual_amount", "changed")


def run_upgrade_shipping(orders: DataFrame, root: str, version: str) -> DataFrame:
    """Write the new orders version; report shipping-method counts of to-ship orders before and after."""
    new = upgrade_shipping_mart(orders)
    sinks.publish_version({"orders": new.drop("changed")}, root, version)
    to_ship = F.col("order_status") == "to_ship"
    before = orders.filter(to_ship).select("shipping_method", F.lit(1).alias("b"), F.lit(0).alias("a"))
    after = new.filter(to_ship).select("shipping_method", F.lit(0).alias("b"), F.lit(1).alias("a"))
    return (before.unionByName(after).groupBy("shipping_method")
            .agg(F.sum("b").alias("orders_before"), F.sum("a").alias("orders_after")))


# purges -----------------------------------------------------------------------------------

def cancelled_before(orders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """``order_id`` of cancelled orders more than a year old."""
    cutoff = ts_lit(_years_before(as_of, 1))
    return orders.filter((F.col("order_status") == "cancelled") & (F.col("order_date") < cutoff)).select("order_id")


def purge_cancelled_plan(orders: DataFrame, lines: DataFrame, reviews: DataFrame, as_of=DEFAULT_AS_OF):
    purged = cancelled_before(orders, as_of)
    return {
        "orders": orders.join(purged, "order_id", "left_anti"),
        "order_lines": lines.join(purged, "order_id", "left_anti"),
        "reviews": reviews.join(purged, "order_id", "left_anti"),
    }


def _before_after(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    n_after = after.agg(F.count(F.lit(1))).scalar()
    return before.agg(F.count(F.lit(1)).alias("rows_before")).select(
        F.lit(name).alias("table_name"), "rows_before", (F.col("rows_before") - n_after).alias("rows_removed"),
        n_after.alias("rows_after"))


def purge_cancelled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    t = ShopTables(spark, data_dir)
    src = {"orders": t.raw("shop_orders"), "order_lines": t.raw("order_lines"), "reviews": t.raw("reviews")}
    new = purge_cancelled_plan(src["orders"], src["order_lines"], src["reviews"])
    parts = [_before_after(n, src[n], new[n]) for n in ("orders", "order_lines", "reviews")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


PURGE_CANCELLED_ORDERS_SQL = """
WITH p AS (SELECT order_id FROM shop_orders WHERE order_status = 'cancelled' AND order_date < TIMESTAMP '2025-07-31 00:00:00')
SELECT 'orders' AS table_name, count(*) AS rows_before, count(*) FILTER (WHERE order_id IN (SELECT order_id FROM p)) AS rows_removed,
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM p)) AS rows_after FROM shop_orders
UNION ALL SELECT 'order_lines', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM p)),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM p)) FROM order_lines
UNION ALL SELECT 'reviews', count(*), count(*) FILTER (WHERE order_id IN (SELECT order_id FROM p)),
       count(*) FILTER (WHERE order_id NOT IN (SELECT order_id FROM p)) FROM reviews
"""


def run_purge_cancelled(orders: DataFrame, lines: DataFrame, reviews: DataFrame, root: str, version: str,
                        as_of=DEFAULT_AS_OF) -> str:
    """Write the three purged tables as one version, published only after all three are written."""
    new = purge_cancelled_plan(orders, lines, reviews, as_of)
    return sinks.publish_version(new, root, version)


def spam_filter(reviews: DataFrame, min_chars: int = 5) -> F.Column:
    text = F.col("review_text")
    short = F.char_length(trim_spaces(text)) < min_chars
    return (F.col("rating") == 1) & (text.isNull() | short)


PURGE_SPAM_REVIEWS_SQL = """
SELECT review_id, user_id, product_id, order_id, rating, review_text FROM reviews
WHERE NOT coalesce(rating = 1 AND (review_text IS NULL OR length(trim(review_text, ' ')) < 5), false)
"""


def purge_spam_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    r = ShopTables(spark, data_dir).raw("reviews")
    return r.filter(~F.coalesce(spam_filter(r), F.lit(False))).select(
        "review_id", "user_id", "product_id", "order_id", "rating", "review_text")


def run_purge_spam(reviews: DataFrame, root: str, version: str) -> DataFrame:
    kept = reviews.filter(~F.coalesce(spam_filter(reviews), F.lit(False)))
    sinks.publish_version({"reviews": kept}, root, version)
    return reviews.agg(F.count_if(F.coalesce(spam_filter(reviews), F.lit(False))).alias("removed"))


def silent_users_filter(as_of=DEFAULT_AS_OF, years: int = 2) -> F.Column:
    cutoff = date_lit(_years_before(as_of, years))
    return F.coalesce((F.col("total_orders") == 0) & (F.col("registration_date") < cutoff), F.lit(False))


PURGE_SILENT_USERS_SQL = """
WITH u AS (SELECT DISTINCT * FROM shoppers),
s AS (SELECT count(*) AS n, count(*) FILTER (WHERE total_orders = 0 AND
        CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(registration_date, '%Y-%m-%d')::DATE END < DATE '2024-07-31') AS r FROM u)
SELECT n AS users_before, r AS removed, round(100 * r / n, 2) AS pct, n - r AS users_after FROM s
"""


def purge_silent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    users = ShopTables(spark, data_dir).users
    g = users.agg(F.count(F.lit(1)).alias("users_before"), F.count_if(silent_users_filter()).alias("removed"))
    return g.select("users_before", "removed", pct("removed", "users_before").alias("pct"),
                    (F.col("users_before") - F.col("removed")).alias("users_after"))


def run_purge_silent(users: DataFrame, reviews: DataFrame, root: str, version: str) -> str:
    """Remove silent users and, as the declared cascade requires, their reviews (one version)."""
    silent = users.filter(silent_users_filter()).select("user_id")
    return sinks.publish_version({"users": users.join(silent, "user_id", "left_anti"),
                                  "reviews": reviews.join(silent, "user_id", "left_anti")}, root, version)


# reviews: append a batch and refresh product ratings --------------------------------------------

def append_reviews(base: DataFrame, batch: DataFrame) -> DataFrame:
    """Reviews table with the batch appended, never duplicating a review_id."""
    fresh = batch.dropDuplicates(["review_id"]).join(base.select("review_id"), "review_id", "left_anti")
    return base.unionByName(fresh)


def refresh_product_ratings(products: DataFrame, all_reviews: DataFrame, batch: DataFrame) -> DataFrame:
    """rating_avg := round(mean rating of all reviews, 1) for products the batch touches."""
    touched = batch.select("product_id").distinct()
    means = (all_reviews.join(touched, "product_id", "left_semi").groupBy("product_id")
             .agg(mean("rating", 1).cast("decimal(3,1)").alias("_mean"))
             .withColumn("_touched", F.lit(True)))
    j = products.join(means, "product_id", "left")
    refreshed = F.coalesce(F.col("_touched"), F.lit(False))
    return j.withColumns({"rating_avg": F.when(refreshed, F.col("_mean")).otherwise(F.col("rating_avg")),
                          "refreshed": refreshed}).drop("_mean", "_touched")


def run_append_reviews(base: DataFrame, batch: DataFrame, products: DataFrame, root: str, version: str) -> DataFrame:
    all_reviews = append_reviews(base, batch)
    new_products = refresh_product_ratings(products, all_reviews, batch)
    sinks.publish_version({"reviews": all_reviews, "products": new_products.drop("refreshed")}, root, version)
    unknown = batch.join(products.select("product_id"), "product_id", "left_anti")
    return unknown.agg(F.count(F.lit(1)).alias("batch_reviews_of_unknown_products"))
