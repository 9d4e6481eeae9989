"""Joins against small dimension tables, with a size check before broadcast."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it holds at most this many rows;
# beyond that the join is left to a shuffle (and to adaptive execution).
BROADCAST_ROW_LIMIT = 100_000


def checked_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even
    when the dimension turns out to be large.
    """
    if dim.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(dim)
    return dim


def keep_members(df: DataFrame, members: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key is in ``members`` (an IN-list as a semi join)."""
    return df.join(members, on, "left_semi")


def drop_members(df: DataFrame, members: DataFrame, on) -> DataFrame:
    """Rows of ``df`` whose key is not in ``members``."""
    return df.join(members, on, "left_anti")


def null_safe_condition(left: DataFrame, right: DataFrame, cols) -> Column:
    """Equality on every column of ``cols`` with NULL equal to NULL."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def anti_join_null_safe(df: DataFrame, existing: DataFrame, cols) -> DataFrame:
    """Rows of ``df`` with no row in ``existing`` equal on ``cols`` (NULL = NULL)."""
    right = existing.select(*cols)
    return df.join(right, null_safe_condition(df, right, cols), "left_anti")
