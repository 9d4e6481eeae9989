"""Monthly fuel history, its smoothed forms, and calendar checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import pct_share
from voltline.functions.scalar import fuel_category
from voltline.operators.aggregates import sum_by
from voltline.operators.windows import rolling_mean
from voltline.plans.common import monthly_fuel_totals, served_rows
from voltline.schema import HISTORY_START


def monthly_by_fuel(regs: DataFrame, countries: DataFrame,
                    since=HISTORY_START) -> DataFrame:
    """Long monthly totals per served country and fuel label since ``since``.

    NULL fuel is its own group; a group whose values are all NULL sums to
    NULL.
    """
    return monthly_fuel_totals(regs, countries, since).select(
        "country", "date", "fuel_type", "registrations")


def fuel_category_history(regs: DataFrame, countries: DataFrame,
                          since=HISTORY_START) -> DataFrame:
    """Monthly totals per served country and common fuel category since
    ``since``, so that countries with different source labels compare.

    Labels without a category, and NULL, form the NULL category.  The labels
    are mapped after the monthly sums, a few per country and month.
    """
    return (monthly_fuel_totals(regs, countries, since)
            .groupBy("country", "date", fuel_category("fuel_type").alias("fuel_category"))
            .agg(F.sum("registrations").alias("registrations")))


def fuel_history(regs: DataFrame, countries: DataFrame,
                 since=HISTORY_START) -> DataFrame:
    """Monthly registrations per fuel, zero-filled over each country's
    grid of dates and fuels, with the country's last update date.

    The grid of a country is every date having a non-NULL-fuel row times
    every such fuel label.  One scan feeds it all: the (country, date,
    fuel) sums are gathered into one small fuel -> sum map per (country,
    date); a window over each country's months (a few hundred rows) adds its
    fuel list and last update; exploding the list emits exactly the grid,
    and a fuel missing from a month's map reads as 0.
    """
    monthly = (monthly_fuel_totals(regs, countries, since)
               .where(F.col("fuel_type").isNotNull()))
    per_month = monthly.groupBy("country", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("fuel_type", "registrations")))
        .alias("cells"))
    by_country = Window.partitionBy("country")
    fuels = F.array_sort(F.array_distinct(F.flatten(
        F.collect_list(F.map_keys("cells")).over(by_country))))
    with_lists = per_month.select(
        "country", "date", "cells",
        F.max("date").over(by_country).alias("last_update"),
        fuels.alias("fuels"))
    gridded = with_lists.select("country", "date", "cells", "last_update",
                                F.explode("fuels").alias("fuel_type"))
    return gridded.select(
        "country", "date", "fuel_type",
        F.coalesce(F.element_at("cells", F.col("fuel_type")), F.lit(0.0)).alias("registrations"),
        "last_update")


def pivot_fuels(history: DataFrame, fuels) -> DataFrame:
    """The fuel history in wide form: one row per (country, date), one
    column per fuel in ``fuels`` (zero when absent), plus ``last_update``.

    The fuel list is given explicitly, so no job is run to discover it;
    labels must already be distinct column names (canonicalise ``petrol``
    and ``Petrol`` first).
    """
    fuels = list(fuels)
    wide = (history.groupBy("country", "date", "last_update")
            .pivot("fuel_type", fuels).agg(F.sum("registrations")))
    return wide.fillna(0.0, subset=fuels)


def fuel_mix_trend(regs: DataFrame, countries: DataFrame, window: int = 3,
                   as_share: bool = True, since=HISTORY_START) -> DataFrame:
    """The zero-filled fuel history smoothed per fuel over ``window`` grid
    dates, as counts or as each fuel's share of the month.

    The first ``window - 1`` dates of each country are dropped.
    """
    grid = fuel_history(regs, countries, since)
    w = window or 1
    per_fuel = Window.partitionBy("country", "fuel_type").orderBy("date")
    smoothed = (grid
                .withColumn("pos", F.row_number().over(per_fuel))
                .withColumn("value", F.avg("registrations").over(per_fuel.rowsBetween(1 - w, 0)))
                .where(F.col("pos") >= w))
    if as_share:
        month_total = F.sum("value").over(Window.partitionBy("country", "date"))
        smoothed = smoothed.withColumn("value", pct_share(F.col("value"), month_total))
    return smoothed.select("country", "date", "fuel_type", "value")


def rolling_monthly_totals(regs: DataFrame, countries: DataFrame, window: int = 3,
                           since=HISTORY_START) -> DataFrame:
    """Trailing mean of each served country's monthly total over ``window``
    reported months; incomplete windows and windows holding a NULL total
    drop out, and ``window=1`` returns the totals themselves."""
    rows = served_rows(regs, countries, ["country", "date", "registrations"], since=since)
    totals = sum_by(rows, ["country", "date"])
    return rolling_mean(totals, ["registrations"], window).select(
        "country", "date", "registrations")


def peak_monthly_volume(regs: DataFrame, countries: DataFrame,
                        since=HISTORY_START) -> DataFrame:
    """Each served country's largest monthly total since ``since`` and its
    date (the earliest one on ties), used to scale the country's charts."""
    rows = served_rows(regs, countries, ["country", "date", "registrations"], since=since)
    totals = sum_by(rows, ["country", "date"], alias="total")
    order = Window.partitionBy("country").orderBy(
        F.col("total").desc_nulls_last(), F.col("date").asc())
    first = totals.withColumn("pos", F.row_number().over(order)).where(F.col("pos") == 1)
    return first.select("country", F.col("total").alias("peak"),
                        F.col("date").alias("peak_date"))


def series_gaps(regs: DataFrame, countries: DataFrame) -> DataFrame:
    """Calendar months inside each served country's reported history on
    which it has no row at all."""
    rows = served_rows(regs, countries, ["country", "date"])
    present = rows.distinct()
    span = present.groupBy("country").agg(F.min("date").alias("first"),
                                          F.max("date").alias("last"))
    months = span.select(
        "country",
        F.explode(F.sequence(F.trunc("first", "month"), F.col("last"),
                             F.expr("INTERVAL 1 MONTH"))).alias("date"))
    return months.join(present, ["country", "date"], "left_anti")


_LISTED = "SELECT * FROM monthly_registrations WHERE country IN (SELECT country FROM countries)"

MONTHLY_BY_FUEL_SQL = f"""
SELECT country, date, fuel_type, sum(registrations) AS registrations
FROM ({_LISTED}) x WHERE date >= DATE '2018-01-01' GROUP BY country, date, fuel_type
"""


def category_sql(label: str) -> str:
    """The fuel category of a label, stated in SQL."""
    f = f"lower(trim({label}))"
    return f"""CASE
         WHEN {f} IN ('bev', 'electricity', 'elektrisch', 'elektrisch/bev') THEN 'BEV'
         WHEN {f} IN ('phev', 'petrol/electricity (plug-in)', 'plug-in phev* + rex') THEN 'PHEV'
         WHEN {f} IN ('hev', 'petrol/electricity (hybrid)') THEN 'HEV'
         WHEN {f} IN ('fhev', 'hybrid hev + mhev') THEN 'FHEV'
         WHEN {f} IN ('petrol', 'benzin') THEN 'Petrol'
         WHEN {f} = 'diesel' THEN 'Diesel'
         WHEN {f} = 'ice' THEN 'ICE'
         WHEN {f} IN ('other', 'gas', 'cng', 'wasserstoff/elektrisch', 'diverse') THEN 'Other'
       END"""


FUEL_CATEGORY_HISTORY_SQL = f"""
SELECT country, date, {category_sql('fuel_type')} AS fuel_category,
       sum(registrations) AS registrations
FROM ({_LISTED}) x WHERE date >= DATE '2018-01-01' GROUP BY ALL
"""

FUEL_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM ({_LISTED}) x
           WHERE date >= DATE '2018-01-01' AND fuel_type IS NOT NULL),
d AS (SELECT DISTINCT country, date FROM r),
f AS (SELECT DISTINCT country, fuel_type FROM r),
s AS (SELECT country, date, fuel_type, sum(registrations) AS v FROM r GROUP BY 1, 2, 3),
lu AS (SELECT country, max(date) AS last_update FROM r GROUP BY country)
SELECT d.country, d.date, f.fuel_type, coalesce(s.v, 0) AS registrations, lu.last_update
FROM d JOIN f ON d.country = f.country JOIN lu ON lu.country = d.country
LEFT JOIN s ON s.country = d.country AND s.date = d.date AND s.fuel_type = f.fuel_type
"""

FUEL_MIX_TREND_SQL = f"""
WITH g AS ({FUEL_HISTORY_SQL}),
sm AS (SELECT country, date, fuel_type,
              avg(registrations) OVER (PARTITION BY country, fuel_type ORDER BY date
                                       ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS v,
              row_number() OVER (PARTITION BY country, fuel_type ORDER BY date) AS pos
       FROM g)
SELECT country, date, fuel_type,
       v / nullif(sum(v) OVER (PARTITION BY country, date), 0) * 100 AS value
FROM sm WHERE pos >= 3
"""

ROLLING_MONTHLY_TOTALS_SQL = f"""
WITH t AS (SELECT country, date, sum(registrations) AS total FROM ({_LISTED}) x
           WHERE date >= DATE '2018-01-01' GROUP BY country, date),
w AS (SELECT country, date,
             avg(total) OVER (PARTITION BY country ORDER BY date
                              ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS registrations,
             count(total) OVER (PARTITION BY country ORDER BY date
                                ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
      FROM t)
SELECT country, date, registrations FROM w WHERE n = 3
"""

PEAK_MONTHLY_VOLUME_SQL = f"""
WITH t AS (SELECT country, date, sum(registrations) AS total FROM ({_LISTED}) x
           WHERE date >= DATE '2018-01-01' GROUP BY country, date),
m AS (SELECT country, max(total) AS peak FROM t GROUP BY country)
SELECT m.country, m.peak,
       (SELECT min(t.date) FROM t WHERE t.country = m.country
          AND (t.total = m.peak OR m.peak IS NULL)) AS peak_date
FROM m
"""

SERIES_GAPS_SQL = f"""
WITH p AS (SELECT DISTINCT country, date FROM ({_LISTED}) x),
s AS (SELECT country, min(date) AS f, max(date) AS l FROM p GROUP BY country),
m AS (SELECT country, CAST(unnest(generate_series(f, l, INTERVAL 1 MONTH)) AS DATE) AS date FROM s)
SELECT m.country, m.date FROM m
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.country = m.country AND p.date = m.date)
"""
