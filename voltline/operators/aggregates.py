"""Aggregations to the month grain.

Every view first reduces raw fact rows to a (country, date, ...) grain with a
hash aggregate; Spark does the partial aggregation on the map side, so a
country holding a large share of all rows never reaches one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sum_by(df: DataFrame, keys, value: str = "registrations",
           alias: str | None = None, count_rows: bool = False) -> DataFrame:
    """Sum ``value`` by ``keys``: NULLs ignored, NULL when no value is set."""
    aggs = [F.sum(value).alias(alias or value)]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return df.groupBy(*keys).agg(*aggs)


def sum_where(cond: Column, value: str = "registrations") -> Column:
    """Conditional sum: the sum of ``value`` over rows matching ``cond``."""
    return F.sum(F.when(cond, F.col(value)))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def last_update(df: DataFrame, keys=("country",), alias: str = "last_update") -> DataFrame:
    """Latest date with data per key."""
    return df.groupBy(*keys).agg(F.max("date").alias(alias))


def distinct_keys(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols).distinct()
