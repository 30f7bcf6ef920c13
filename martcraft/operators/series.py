"""Windows over short ordered series (one row per month of a series).

Series are keyed by an optional ``series`` column, so many series run in
parallel, one window partition each; each series holds one row per period,
so its size is bounded by the calendar span, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def _w(order: str, series: list[str] | None):
    w = Window.partitionBy(*(series or [])).orderBy(order)
    return w


def trailing_mean(value: str, order: str, size: int, series: list[str] | None = None) -> Column:
    """Mean of this and up to size-1 preceding rows."""
    return F.avg(value).over(_w(order, series).rowsBetween(-(size - 1), 0))


def trailing_weighted_mean(value: str, order: str, size: int, series: list[str] | None = None) -> Column:
    """Weighted mean of the up to ``size`` latest rows.

    With k rows available (k = min(size, position)), weights run 1..k from
    the oldest to the current row: the first row is its own value, the second
    (x1 + 2*x2)/3, and from the size-th row on the full 1..size weights apply.
    """
    w = _w(order, series)
    k = F.least(F.row_number().over(w), F.lit(size))
    num = None
    for lag in range(size):
        x = F.col(value) if lag == 0 else F.lag(value, lag).over(w)
        term = F.when(k > lag, (k - lag) * x).otherwise(F.lit(0))
        num = term if num is None else num + term
    return num / (k * (k + 1) / 2)


def exponential_levels(df: DataFrame, value: str, order: str, alpha: float,
                       series: list[str] | None = None) -> DataFrame:
    """Simple exponential smoothing per series: level_1 = x_1, level_t = a*x_t + (1-a)*level_(t-1).

    The recursion runs inside one row per series: the series' (order, value)
    pairs are gathered in order and folded with the ``aggregate`` higher-order
    function, then exploded back to one row per period.
    """
    keys = list(series or [])
    grouped = df.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(order, value))).alias("_s"))
    a = F.lit(float(alpha))
    folded = grouped.withColumn("_levels", F.aggregate(
        "_s", F.array().cast("array<double>"),
        lambda acc, x: F.concat(acc, F.array(F.when(F.size(acc) == 0, x[value].cast("double")).otherwise(
            a * x[value].cast("double") + (F.lit(1.0) - a) * F.element_at(acc, -1))))))
    exploded = folded.select(*keys, F.posexplode("_s").alias("_i", "_p"), "_levels")
    return exploded.select(*keys, F.col("_p")[order].alias(order), F.col("_p")[value].alias(value),
                           F.element_at("_levels", F.col("_i") + 1).alias("level"),
                           (F.col("_i") == F.size("_levels") - 1).alias("is_last"))
