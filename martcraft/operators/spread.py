"""Rows dealt by key so that no task has to hold a large share of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def spread(df: DataFrame, *keys: str | Column) -> DataFrame:
    """``df`` with equal keys in one task, over all of the session's shuffle partitions.

    The partitions aren't merged into larger ones afterwards, so what a task
    sorts or hashes depends on their number and not on the size of input files.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row for each value of ``key``, for tables whose rows of equal key are copies.

    Copies are few, so looking for them before the shuffle would only fill memory
    with the keys of whole files.
    """
    return spread(df, key).dropDuplicates([key])
