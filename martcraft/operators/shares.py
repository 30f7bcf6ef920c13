"""Share-of-total and top-k over small aggregated results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from martcraft.functions.columns import pct


def with_share(df: DataFrame, count_col: str, out_col: str = "pct", scale: int = 2) -> DataFrame:
    """Add round(100*count/sum(count), scale).

    Only for aggregated results whose row count is bounded by a group
    cardinality (statuses, months, levels): the total is a window over the
    whole small result.
    """
    return df.withColumn(out_col, pct(F.col(count_col), F.sum(count_col).over(Window.partitionBy()), scale))


def top_k(df: DataFrame, k: int, *order) -> DataFrame:
    """First k rows in the given order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)
