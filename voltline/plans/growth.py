"""Growth tables: the latest periods against the ones before.

Both tables read one scan of the fact table: rows are reduced to
(country, date, fuel) sums first, and the two periods are compared with
conditional sums over that small grain instead of one scan per period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import pct_change, pct_share, zero_if_null
from voltline.operators.aggregates import count_where, sum_where
from voltline.operators.windows import number_dates_desc
from voltline.plans.common import is_bev, monthly_fuel_totals, served_rows

def _by_country():
    return Window.partitionBy("country")


def _compare_periods(monthly: DataFrame, in_cur, in_prev) -> DataFrame:
    """Per (country, fuel): current and previous sums, the growth between
    them and the fuel's share of everything sold in the current period.

    The share's denominator covers every fuel of the current period,
    including NULL fuel and fuels missing from the previous period, so the
    reported shares can sum below 100.
    """
    by_fuel = monthly.groupBy("country", "fuel_type").agg(
        sum_where(in_cur).alias("cur"),
        sum_where(in_prev).alias("prev"),
        count_where(in_cur).alias("n_cur"),
        count_where(in_prev).alias("n_prev"))
    with_total = by_fuel.withColumn("period_total", F.sum("cur").over(_by_country()))
    both = with_total.where(F.col("fuel_type").isNotNull()
                            & (F.col("n_cur") > 0) & (F.col("n_prev") > 0))
    return both.select(
        "country", "fuel_type",
        zero_if_null("cur").alias("total"),
        zero_if_null(pct_change("cur", "prev")).alias("perc_change"),
        zero_if_null(pct_share("cur", "period_total")).alias("share"))


def trailing_year_growth(regs: DataFrame, countries: DataFrame,
                         periods: int = 12) -> DataFrame:
    """Registrations over each served country's latest ``periods`` reported
    months against the ``periods`` before, per fuel, with the fuel's share.

    Periods follow the dates present (a gap stretches a period); a country
    with ``periods`` dates or fewer yields nothing.  NULL results, including
    division by zero, are reported as 0.
    """
    monthly = monthly_fuel_totals(regs, countries)
    ranked = monthly.withColumn(
        "position", F.dense_rank().over(_by_country().orderBy(F.col("date").desc())))
    ranked = ranked.where(F.col("position") <= 2 * periods)
    in_cur = F.col("position") <= periods
    in_prev = F.col("position") > periods
    return _compare_periods(ranked, in_cur, in_prev)


def latest_month_growth(regs: DataFrame, countries: DataFrame) -> DataFrame:
    """Each served country's latest month against the same calendar month a
    year earlier, per fuel, with the fuel's share of the latest month.

    The year-ago month is calendar-exact; if it has no rows the country
    yields nothing.
    """
    monthly = monthly_fuel_totals(regs, countries)
    latest = F.max("date").over(_by_country())
    dated = (monthly.withColumn("latest", latest)
             .where((F.col("date") == F.col("latest"))
                    | (F.col("date") == F.add_months(F.col("latest"), -12))))
    in_cur = F.col("date") == F.col("latest")
    return _compare_periods(dated, in_cur, ~in_cur)


def recent_periods(regs: DataFrame, countries: DataFrame, n: int = 12,
                   offset: int = 0) -> DataFrame:
    """Each served country's ``n`` latest reported months after skipping
    ``offset``, numbered from the newest: the periods growth tables compare."""
    rows = served_rows(regs, countries, ["country", "date"])
    numbered = number_dates_desc(rows)
    return numbered.where(F.col("position").between(offset + 1, offset + n)).select(
        "country", "date", F.col("position").cast("int").alias("position"))


def monthly_yoy_by_fuel(regs: DataFrame, countries: DataFrame) -> DataFrame:
    """Every served country, month and fuel against the same calendar month
    a year earlier (an exact calendar match, never a lag by row count)."""
    monthly = monthly_fuel_totals(regs, countries).where(F.col("fuel_type").isNotNull())
    cur = monthly.select("country", "fuel_type", "date",
                         F.col("registrations").alias("total"),
                         F.add_months("date", -12).alias("prev_date"))
    prev = monthly.select("country", "fuel_type", F.col("date").alias("prev_date"),
                          F.col("registrations").alias("prev_total"))
    joined = cur.join(prev, ["country", "fuel_type", "prev_date"], "inner")
    return joined.select("country", "date", "fuel_type", "total", "prev_total",
                         pct_change("total", "prev_total").alias("perc_change"))


def country_scorecard(regs: DataFrame, countries: DataFrame) -> DataFrame:
    """One line per served country with rows: last update, the latest
    month's total, its BEV share and its change against a year earlier."""
    rows = served_rows(regs, countries, ["country", "date", "fuel_type", "registrations"])
    monthly = rows.groupBy("country", "date").agg(
        F.sum("registrations").alias("total"),
        sum_where(is_bev()).alias("bev"),
        count_where(is_bev()).alias("n_bev"))
    monthly = monthly.withColumn("last_update", F.max("date").over(_by_country()))
    at_latest = F.col("date") == F.col("last_update")
    at_year_ago = F.col("date") == F.add_months(F.col("last_update"), -12)
    card = monthly.groupBy("country", "last_update").agg(
        F.max(F.when(at_latest, F.col("total"))).alias("total"),
        F.max(F.when(at_latest, F.col("bev"))).alias("bev"),
        F.max(F.when(at_latest, F.col("n_bev"))).alias("n_bev"),
        F.max(F.when(at_year_ago, F.col("total"))).alias("prev"))
    return card.select(
        "country", "last_update", "total",
        F.when(F.col("n_bev") > 0, pct_share("bev", "total")).alias("bev_share"),
        pct_change("total", "prev").alias("yoy_change"))


# DuckDB statements over the same tables stating what the growth views return.
_LISTED = "SELECT * FROM monthly_registrations WHERE country IN (SELECT country FROM countries)"

TRAILING_YEAR_GROWTH_SQL = f"""
WITH listed AS ({_LISTED}),
d AS (SELECT country, date,
             dense_rank() OVER (PARTITION BY country ORDER BY date DESC) AS pos
      FROM (SELECT DISTINCT country, date FROM listed) x),
cur AS (SELECT l.country, l.fuel_type, sum(l.registrations) AS cur
        FROM listed l JOIN d ON l.country = d.country AND l.date = d.date
        WHERE d.pos <= 12 GROUP BY l.country, l.fuel_type),
prev AS (SELECT l.country, l.fuel_type, sum(l.registrations) AS prev
         FROM listed l JOIN d ON l.country = d.country AND l.date = d.date
         WHERE d.pos BETWEEN 13 AND 24 GROUP BY l.country, l.fuel_type),
tot AS (SELECT country, sum(cur) AS s FROM cur GROUP BY country)
SELECT c.country, c.fuel_type, coalesce(c.cur, 0) AS total,
       coalesce((c.cur - p.prev) / nullif(p.prev, 0) * 100, 0) AS perc_change,
       coalesce(c.cur / nullif(t.s, 0) * 100, 0) AS share
FROM cur c JOIN prev p ON c.country = p.country AND c.fuel_type = p.fuel_type
JOIN tot t ON t.country = c.country
"""

LATEST_MONTH_GROWTH_SQL = f"""
WITH listed AS ({_LISTED}),
l AS (SELECT country, max(date) AS latest FROM listed GROUP BY country),
cur AS (SELECT r.country, r.fuel_type, sum(r.registrations) AS cur
        FROM listed r JOIN l ON r.country = l.country AND r.date = l.latest
        GROUP BY r.country, r.fuel_type),
prev AS (SELECT r.country, r.fuel_type, sum(r.registrations) AS prev
         FROM listed r JOIN l ON r.country = l.country
          AND r.date = CAST(l.latest - INTERVAL 1 YEAR AS DATE)
         GROUP BY r.country, r.fuel_type),
tot AS (SELECT country, sum(cur) AS s FROM cur GROUP BY country)
SELECT c.country, c.fuel_type, coalesce(c.cur, 0) AS total,
       coalesce((c.cur - p.prev) / nullif(p.prev, 0) * 100, 0) AS perc_change,
       coalesce(c.cur / nullif(t.s, 0) * 100, 0) AS share
FROM cur c JOIN prev p ON c.country = p.country AND c.fuel_type = p.fuel_type
JOIN tot t ON t.country = c.country
"""

RECENT_PERIODS_SQL = f"""
SELECT country, date, CAST(pos AS INTEGER) AS position FROM (
  SELECT country, date, row_number() OVER (PARTITION BY country ORDER BY date DESC) AS pos
  FROM (SELECT DISTINCT country, date FROM ({_LISTED}) x) y) z
WHERE pos BETWEEN 1 AND 12
"""

MONTHLY_YOY_BY_FUEL_SQL = f"""
WITH m AS (SELECT country, date, fuel_type, sum(registrations) AS total
           FROM ({_LISTED}) x WHERE fuel_type IS NOT NULL GROUP BY 1, 2, 3)
SELECT a.country, a.date, a.fuel_type, a.total, b.total AS prev_total,
       (a.total - b.total) / nullif(b.total, 0) * 100 AS perc_change
FROM m a JOIN m b ON a.country = b.country AND a.fuel_type = b.fuel_type
 AND b.date = CAST(a.date - INTERVAL 1 YEAR AS DATE)
"""

COUNTRY_SCORECARD_SQL = f"""
WITH listed AS ({_LISTED}),
l AS (SELECT country, max(date) AS last_update FROM listed GROUP BY country),
at_l AS (SELECT r.country, sum(r.registrations) AS total,
                sum(CASE WHEN r.fuel_type = 'BEV' THEN r.registrations END) AS bev,
                count(CASE WHEN r.fuel_type = 'BEV' THEN 1 END) AS n_bev
         FROM listed r JOIN l ON r.country = l.country AND r.date = l.last_update
         GROUP BY r.country),
at_p AS (SELECT r.country, sum(r.registrations) AS prev
         FROM listed r JOIN l ON r.country = l.country
          AND r.date = CAST(l.last_update - INTERVAL 1 YEAR AS DATE)
         GROUP BY r.country)
SELECT l.country, l.last_update, a.total,
       CASE WHEN a.n_bev > 0 THEN a.bev / nullif(a.total, 0) * 100 END AS bev_share,
       (a.total - p.prev) / nullif(p.prev, 0) * 100 AS yoy_change
FROM l JOIN at_l a ON a.country = l.country LEFT JOIN at_p p ON p.country = l.country
"""
