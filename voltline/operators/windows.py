"""Window operators over month-grain series.

Windows are only applied after aggregation to the month grain, so a
partition holds one country's months (a few hundred rows), never its raw
fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_mean(df: DataFrame, cols, window: int | None, keys=("country",),
                 order: str = "date") -> DataFrame:
    """Trailing mean of ``cols`` over ``window`` rows per ``keys``.

    Rows are the dates present (gaps are not filled).  A row is kept only
    when its window holds ``window`` non-NULL values of every column, so the
    first ``window - 1`` rows of a series and windows spanning a NULL drop
    out.  A falsy ``window`` returns ``df`` unchanged.
    """
    if not window:
        return df
    if window < 1:
        raise ValueError("window must be a positive number of rows")
    cols = [cols] if isinstance(cols, str) else list(cols)
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(1 - window, 0)
    out = df
    full = None
    for c in cols:
        n = f"__n_{c}"
        out = out.withColumn(n, F.count(c).over(w)).withColumn(c, F.avg(c).over(w))
        cond = F.col(n) == window
        full = cond if full is None else full & cond
    return out.where(full).drop(*[f"__n_{c}" for c in cols])


def number_dates_desc(df: DataFrame, keys=("country",), alias: str = "position") -> DataFrame:
    """Number each key's distinct dates from 1, newest first."""
    dates = df.select(*keys, "date").distinct()
    w = Window.partitionBy(*keys).orderBy(F.col("date").desc())
    return dates.withColumn(alias, F.row_number().over(w))
