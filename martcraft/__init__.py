"""martcraft: retail and e-commerce analytics as Spark DataFrame jobs.

The library turns an online shop's raw landing tables (shoppers, products,
shop_orders, order_lines, reviews and the rating_events feed) into typed
tables, cleaned tables, data-quality profiles, marts and models.  Every job
is a DataFrame-to-DataFrame transform expressed with Spark SQL built-ins, so
Catalyst prunes columns, pushes filters into the Parquet scan and plans the
shuffles; nothing is computed on the Spark driver.
"""

__version__ = "0.1.0"
