"""Top-k selection with deterministic ties."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_rows(df: DataFrame, partition, value: str, tie: str = "make",
              alias: str = "rank") -> DataFrame:
    """Number rows per ``partition`` by ``value`` descending (NULL last),
    ties broken by ``tie`` ascending (NULL last)."""
    w = Window.partitionBy(*partition).orderBy(
        F.col(value).desc_nulls_last(), F.col(tie).asc_nulls_last())
    return df.withColumn(alias, F.row_number().over(w))


def top_k(df: DataFrame, partition, value: str, k: int, tie: str = "make",
          alias: str = "rank") -> DataFrame:
    """The first ``k`` rows per ``partition`` of :func:`rank_rows`.

    Spark plans the rank filter as a partial ``WindowGroupLimit`` before the
    shuffle, so each task forwards at most ``k`` rows per partition key.
    """
    return rank_rows(df, partition, value, tie, alias).where(F.col(alias) <= k)
