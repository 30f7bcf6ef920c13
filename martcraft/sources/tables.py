"""Access to the shop's tables in one folder, and the derived typed/clean tables.

``ShopTables(spark, data_dir)`` reads each landing table as
``{data_dir}/{name}.parquet`` with its explicit schema and builds the typed and
cleaned tables lazily.  Each derived DataFrame is built once per instance, so a
job that uses the same table twice hands Catalyst the same plan and the scan and
exchange are reused instead of recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martcraft.sources.schemas import RAW_SCHEMAS


class ShopTables:
    def __init__(self, spark: SparkSession, data_dir: str, paths: dict[str, str] | None = None):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")
        self.paths = dict(paths or {})
        self._memo: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return self.paths.get(name, f"{self.data_dir}/{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        """A landing table as stored, read with its declared schema."""
        key = f"raw:{name}"
        if key not in self._memo:
            self._memo[key] = self.spark.read.schema(RAW_SCHEMAS[name]).parquet(self.path(name))
        return self._memo[key]

    def derived(self, key: str, build) -> DataFrame:
        if key not in self._memo:
            self._memo[key] = build(self)
        return self._memo[key]

    # Typed tables (loaders) -------------------------------------------------
    @property
    def users(self) -> DataFrame:
        from martcraft.sources import loaders
        return self.derived("users", lambda t: loaders.typed_shoppers(t.raw("shoppers")))

    @property
    def products(self) -> DataFrame:
        from martcraft.sources import loaders
        return self.derived("products", lambda t: loaders.typed_products(t.raw("products")))

    @property
    def orders(self) -> DataFrame:
        from martcraft.sources import loaders
        return self.derived("orders", lambda t: loaders.typed_orders(t.raw("shop_orders")))

    @property
    def lines(self) -> DataFrame:
        from martcraft.sources import loaders
        return self.derived("lines", lambda t: loaders.typed_order_lines(t.raw("order_lines")))

    @property
    def reviews(self) -> DataFrame:
        from martcraft.sources import loaders
        return self.derived("reviews", lambda t: loaders.typed_reviews(t.raw("reviews")))

    # Cleaned tables ---------------------------------------------------------
    @property
    def clean_users(self) -> DataFrame:
        from martcraft.plans import cleaning
        return self.derived("clean_users", lambda t: cleaning.clean_users(t.users))

    @property
    def clean_products(self) -> DataFrame:
        from martcraft.plans import cleaning
        return self.derived("clean_products", lambda t: cleaning.clean_products(t.products))

    @property
    def clean_orders(self) -> DataFrame:
        from martcraft.plans import cleaning
        return self.derived("clean_orders", lambda t: cleaning.clean_orders(t.orders))

    @property
    def clean_lines(self) -> DataFrame:
        from martcraft.plans import cleaning
        return self.derived("clean_lines", lambda t: cleaning.clean_order_lines(t.lines))

    @property
    def clean_reviews(self) -> DataFrame:
        from martcraft.plans import cleaning
        return self.derived("clean_reviews", lambda t: cleaning.clean_reviews(t.raw("reviews")))

    @property
    def line_facts(self) -> DataFrame:
        from martcraft.plans import cleaning
        return self.derived("line_facts", lambda t: cleaning.line_facts(t.clean_lines, t.clean_products))

    @property
    def order_facts(self) -> DataFrame:
        from martcraft.plans import cleaning
        return self.derived("order_facts", lambda t: cleaning.order_facts(
            t.clean_lines, t.clean_orders, t.clean_products))
