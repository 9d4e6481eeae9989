"""Shared first steps of the views: served rows reduced to the month grain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.operators.aggregates import sum_by
from voltline.operators.filters import filter_since, filter_supported
from voltline.schema import BEV


def served_rows(regs: DataFrame, countries: DataFrame, cols,
                need_makes: bool = False, since=None) -> DataFrame:
    """Fact rows of served countries, pruned to ``cols`` and date-floored."""
    df = regs.select(*cols)
    if since is not None:
        df = filter_since(df, since)
    return filter_supported(df, countries, need_makes)


def monthly_fuel_totals(regs: DataFrame, countries: DataFrame, since=None,
                        need_makes: bool = False) -> DataFrame:
    """(country, date, fuel_type) sums of registrations, NULL fuel a group."""
    rows = served_rows(regs, countries, ["country", "date", "fuel_type", "registrations"],
                       need_makes, since)
    return sum_by(rows, ["country", "date", "fuel_type"], count_rows=True)


def is_bev():
    """Rows whose fuel label is exactly the battery-electric label."""
    return F.col("fuel_type") == F.lit(BEV)
