"""Monthly revenue series, moving averages, exponential smoothing, trend forecast and backtest.

The monthly series of all dated orders is one row per month present (a
calendar-bounded table), so the windows below run over a few dozen rows after
the distributed aggregation has reduced the order book.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from martcraft.operators.series import exponential_levels, trailing_mean, trailing_weighted_mean
from martcraft.plans.eda import _CO, monthly_order_series
from martcraft.sources.tables import ShopTables


def monthly_series(clean_orders: DataFrame) -> DataFrame:
    m = monthly_order_series(clean_orders)
    return m.select("order_month", F.col("revenue_dec").cast("double").alias("revenue"), "orders")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return moving_averages_mart(monthly_series(ShopTables(spark, data_dir).clean_orders))


def moving_averages_mart(m: DataFrame) -> DataFrame:
    return m.select("order_month", "revenue", "orders",
                    trailing_mean("revenue", "order_month", 3).alias("sma3"),
                    trailing_mean("revenue", "order_month", 6).alias("sma6"),
                    trailing_weighted_mean("revenue", "order_month", 3).alias("wma3")).orderBy("order_month")


def exponential_smoothing(spark: SparkSession, data_dir: str, alpha: float = 0.3) -> DataFrame:
    return exponential_smoothing_mart(monthly_series(ShopTables(spark, data_dir).clean_orders), alpha)


def exponential_smoothing_mart(m: DataFrame, alpha: float = 0.3) -> DataFrame:
    return exponential_levels(m, "revenue", "order_month", alpha).select(
        "order_month", "revenue", "level", "is_last").orderBy("order_month")


def _indexed(m: DataFrame) -> DataFrame:
    """Months numbered from the latest backwards (1 = latest) and the series length."""
    return m.withColumns({"_back": F.row_number().over(Window.orderBy(F.desc("order_month"))),
                          "_n": F.count(F.lit(1)).over(Window.partitionBy())})


def trend_forecast(spark: SparkSession, data_dir: str, steps: int = 3) -> DataFrame:
    return trend_forecast_mart(monthly_series(ShopTables(spark, data_dir).clean_orders), steps)


def trend_forecast_mart(series: DataFrame, steps: int = 3) -> DataFrame:
    m = _indexed(series)
    g = m.agg(
        F.max("_n").alias("n"),
        F.avg(F.when(F.col("_back") <= 3, F.col("revenue"))).alias("recent"),
        F.avg(F.when(F.col("_back").between(4, 6), F.col("revenue"))).alias("before"),
        F.max(F.when(F.col("_back") == 1, F.col("revenue"))).alias("latest"),
        F.max(F.when(F.col("_back") == 1, F.col("order_month"))).alias("latest_month"))
    growth = F.when((F.col("n") >= 6) & (F.col("before") > 0), F.col("recent") / F.col("before") - 1).otherwise(0.0)
    base = F.to_date(F.concat(F.col("latest_month"), F.lit("-01")))
    return (g.withColumn("growth", growth)
            .select(F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "growth", "latest", base.alias("_b"))
            .select("step", F.date_format(F.add_months("_b", F.col("step")), "yyyy-MM").alias("month"),
                    (F.col("latest") * F.pow(1 + F.col("growth"), F.col("step"))).alias("forecast"), "growth")
            .filter(F.col("month").isNotNull()))


def forecast_backtest(spark: SparkSession, data_dir: str, holdout: int = 3, min_months: int = 12) -> DataFrame:
    return forecast_backtest_mart(monthly_series(ShopTables(spark, data_dir).clean_orders), holdout, min_months)


def forecast_backtest_mart(series: DataFrame, holdout: int = 3, min_months: int = 12) -> DataFrame:
    m = _indexed(series)
    test = F.col("_back") <= holdout
    naive = F.max(F.when(F.col("_back") == holdout + 1, F.col("revenue"))).over(Window.partitionBy())
    sma3 = F.avg(F.when(F.col("_back").between(holdout + 1, holdout + 3), F.col("revenue"))).over(Window.partitionBy())
    scored = m.withColumns({"_naive": naive, "_sma3": sma3}).filter(test)
    err_naive = F.abs(F.col("revenue") - F.col("_naive"))
    err_sma = F.abs(F.col("revenue") - F.col("_sma3"))
    nonzero = F.col("revenue") != 0
    g = scored.agg(F.max("_n").alias("n"),
                   F.avg(err_naive).alias("naive_mae"),
                   F.avg(F.when(nonzero, err_naive / F.col("revenue"))).alias("_mape_naive"),
                   F.avg(F.when(nonzero, err_sma / F.col("revenue"))).alias("_mape_sma"))
    ok = F.coalesce(F.col("n"), F.lit(0)) >= min_months
    return g.select(F.when(ok, F.col("naive_mae")).alias("naive_mae"),
                    F.when(ok, F.col("_mape_naive") * 100).alias("naive_mape"),
                    F.when(ok, F.col("_mape_sma") * 100).alias("sma3_mape"))



MOVING_AVERAGES_SQL = f"""
WITH m AS (SELECT order_month, sum(actual_amount)::DOUBLE AS revenue, count(*) AS orders
           FROM {_CO} WHERE order_date IS NOT NULL GROUP BY order_month),
w AS (SELECT *, row_number() OVER (ORDER BY order_month) AS i, lag(revenue, 1) OVER (ORDER BY order_month) AS p1,
             lag(revenue, 2) OVER (ORDER BY order_month) AS p2 FROM m)
SELECT order_month, revenue, orders,
       avg(revenue) OVER (ORDER BY order_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS sma3,
       avg(revenue) OVER (ORDER BY order_month ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS sma6,
       CASE WHEN i = 1 THEN revenue WHEN i = 2 THEN (p1 + 2 * revenue) / 3
            ELSE (p2 + 2 * p1 + 3 * revenue) / 6 END AS wma3
FROM w
"""

TREND_FORECAST_SQL = f"""
WITH m AS (SELECT order_month, sum(actual_amount)::DOUBLE AS revenue
           FROM {_CO} WHERE order_date IS NOT NULL GROUP BY order_month),
b AS (SELECT *, row_number() OVER (ORDER BY order_month DESC) AS back, count(*) OVER () AS n FROM m),
g AS (SELECT max(n) AS n, avg(revenue) FILTER (WHERE back <= 3) AS recent,
             avg(revenue) FILTER (WHERE back BETWEEN 4 AND 6) AS earlier,
             max(revenue) FILTER (WHERE back = 1) AS latest, max(order_month) FILTER (WHERE back = 1) AS latest_month
      FROM b),
h AS (SELECT *, CASE WHEN n >= 6 AND earlier > 0 THEN recent / earlier - 1 ELSE 0.0 END AS growth FROM g)
SELECT s.step::INT AS step,
       strftime(strptime(latest_month || '-01', '%Y-%m-%d') + to_months(s.step::INT), '%Y-%m') AS month,
       latest * pow(1 + growth, s.step) AS forecast, growth
FROM h CROSS JOIN range(1, 4) AS s(step)
WHERE latest_month IS NOT NULL
"""

FORECAST_BACKTEST_SQL = f"""
WITH m AS (SELECT order_month, sum(actual_amount)::DOUBLE AS revenue
           FROM {_CO} WHERE order_date IS NOT NULL GROUP BY order_month),
b AS (SELECT *, row_number() OVER (ORDER BY order_month DESC) AS back, count(*) OVER () AS n FROM m),
p AS (SELECT max(revenue) FILTER (WHERE back = 4) AS naive, avg(revenue) FILTER (WHERE back BETWEEN 4 AND 6) AS sma3,
             max(n) AS n FROM b),
t AS (SELECT b.revenue, p.naive, p.sma3, p.n FROM b CROSS JOIN p WHERE b.back <= 3)
SELECT CASE WHEN coalesce(max(n), 0) >= 12 THEN avg(abs(revenue - naive)) END AS naive_mae,
       CASE WHEN coalesce(max(n), 0) >= 12
            THEN 100 * avg(CASE WHEN revenue <> 0 THEN abs(revenue - naive) / revenue END) END AS naive_mape,
       CASE WHEN coalesce(max(n), 0) >= 12
            THEN 100 * avg(CASE WHEN revenue <> 0 THEN abs(revenue - sma3) / revenue END) END AS sma3_mape
FROM t
"""
