"""Row filters of the served views."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltline.operators.joins import checked_broadcast


def as_date(value) -> Column:
    """A date literal from a ``date``, an ISO string or a Column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, date):
        return F.lit(value)
    return F.to_date(F.lit(value))


def supported_countries(countries: DataFrame, need_makes: bool = False) -> DataFrame:
    """Keys of the served countries, or of those that report makes."""
    keys = countries
    if need_makes:
        keys = keys.where(F.col("has_makes"))
    return keys.select("country").distinct()


def filter_supported(df: DataFrame, countries: DataFrame,
                     need_makes: bool = False) -> DataFrame:
    """Keep rows whose country key equals, exactly, a served country.

    Keys with other case or padding are not served and drop out.  The
    country list is a small dimension, broadcast after a size check, so the
    fact side is never shuffled for this filter.
    """
    keys = checked_broadcast(supported_countries(countries, need_makes))
    return df.join(keys, "country", "left_semi")


def filter_since(df: DataFrame, start) -> DataFrame:
    """Inclusive date floor; pushed down to the Parquet scan."""
    return df.where(F.col("date") >= as_date(start))


def drop_zero_counts(df: DataFrame, col: str = "registrations") -> DataFrame:
    """Drop zero counts; missing and negative values stay."""
    return df.where(~F.col(col).eqNullSafe(F.lit(0.0)))


def release_cutoff(as_of) -> Column:
    """First day of the month before ``as_of``'s month: the newest released month."""
    return F.add_months(F.trunc(as_date(as_of), "month"), -1)


def release_gate(df: DataFrame, as_of, col: str = "date") -> DataFrame:
    """Reject periods later than the month before ``as_of``."""
    return df.where(F.col(col) <= release_cutoff(as_of))


def filter_segment(df: DataFrame, fuel: str, makes=None) -> DataFrame:
    """Rows of one fuel label and, if given, one of the make spellings."""
    out = df.where(F.col("fuel_type") == F.lit(fuel))
    if makes is not None:
        out = out.where(F.col("make").isin(*list(makes)))
    return out
