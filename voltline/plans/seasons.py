"""The yearly pattern and the recent end of registration series: seasonal adjustment,
forecasts in cars, and nowcasts of months that are still being completed.

All of them first reduce the facts to one row per country and month (and fuel); a series
has a few hundred such rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions.scalar import fuel_category
from voltline.operators.filters import as_date
from voltline.plans.common import served_rows
from voltline.plans.history import FUEL_CATEGORY_HISTORY_SQL, category_sql, fuel_category_history
from voltline.schema import BEV, HISTORY_START

#: Longest delay that rows are expected to arrive with, in months.
LONGEST_DELAY = 15
#: Months whose mean a forecast starts from, and the weight of the value a year before.
RECENT = 9
SEASONAL_PART = 0.2


def month_number(date) -> Column:
    """Months counted through, so that neighbouring months differ by one."""
    return F.year(date) * 12 + F.month(date)


def seasonal_adjustment(regs: DataFrame, countries: DataFrame, since=HISTORY_START) -> DataFrame:
    """Each country's monthly total and battery-electric registrations without their
    yearly pattern.

    The trend is the centred mean of twelve months (half of each end month); a calendar
    month's index is its mean ratio to the trend, scaled so that the twelve average 1.
    Series without an index for every calendar month give no rows.
    """
    rows = served_rows(regs, countries, ["country", "date", "fuel_type", "registrations"], since=since)
    electric = F.when(fuel_category("fuel_type") == BEV, F.col("registrations"))
    months = rows.groupBy("country", "date").agg(
        F.sum("registrations").alias("total"), F.sum(electric).alias("bev"))
    series = (months.unpivot(["country", "date"], ["total", "bev"], "measure", "registrations")
              .where("registrations IS NOT NULL"))
    whole = Window.partitionBy("country", "measure")
    around = whole.orderBy(month_number("date"))
    value = F.col("registrations")
    trend = F.when(F.count(value).over(around.rangeBetween(-6, 6)) == 13,
                   (F.sum(value).over(around.rangeBetween(-6, 6))
                    + F.sum(value).over(around.rangeBetween(-5, 5))) / 24)
    series = series.withColumn("ratio", F.try_divide(value, trend)).withColumn("month", F.month("date"))
    same = Window.partitionBy("country", "measure", "month")
    series = (series.withColumn("raw", F.avg("ratio").over(same))
              .withColumn("share", F.col("raw") / F.count(F.lit(1)).over(same))  # adds up to one index a month
              .withColumn("mean", F.sum("share").over(whole) / 12)
              .withColumn("known", F.size(F.collect_set(F.when(F.col("raw").isNotNull(), F.col("month")))
                                          .over(whole)))
              .where("known = 12 AND mean != 0").withColumn("seasonal_index", F.col("raw") / F.col("mean")))
    return series.select("country", "measure", "date", "registrations", "seasonal_index",
                         F.try_divide("registrations", "seasonal_index").alias("adjusted"))


def nowcast_recent_months(regs: DataFrame, countries: DataFrame, as_of) -> DataFrame:
    """What each country's last fifteen months will total once late rows have arrived.

    ``as_of`` is the first day of a month; only rows loaded before it count.  From one month
    of delay to the next, a country's older months grew by a certain factor; a recent month
    is expected to grow by the factors it still has ahead.
    """
    as_of = as_date(as_of)
    rows = served_rows(regs.where(F.col("loaded_at") < as_of), countries,
                       ["country", "date", "registrations", "loaded_at"])
    delay = F.greatest(F.lit(0), month_number("loaded_at") - month_number("date"))
    known = [F.coalesce(F.sum(F.when(delay <= k, F.col("registrations"))), F.lit(0.0)) for k in
             range(LONGEST_DELAY)] + [F.coalesce(F.sum("registrations"), F.lit(0.0))]
    months = rows.groupBy("country", "date").agg(F.array(*known).alias("known")).withColumn(
        "age", month_number(as_of) - month_number("date") - 1)
    country = Window.partitionBy("country")

    def growth(k: int) -> Column:
        def total(delay):
            return F.sum(F.when(F.col("age") > k, F.get("known", F.lit(delay)))).over(country)
        return F.coalesce(F.try_divide(total(k + 1), total(k)), F.lit(1.0))

    months = months.withColumn("growth", F.array(*[growth(k) for k in range(LONGEST_DELAY)]))
    months = months.where(F.col("age").between(0, LONGEST_DELAY - 1))
    ahead = F.slice("growth", F.col("age") + 1, F.lit(LONGEST_DELAY) - F.col("age"))
    now = F.get("known", F.col("age"))
    return months.select("country", "date", now.alias("known"),
                         F.aggregate(ahead, now, lambda total, factor: total * factor).alias("expected"))


def registrations_forecast(regs: DataFrame, countries: DataFrame) -> DataFrame:
    """Registrations per country, fuel category and month for the year after the latest month
    (``future``), and for the latest year as it would have been forecast before it
    (``held_out``).

    A forecast is the mean of the last months before the year, moved on by half of the trend
    between them and the same months a year earlier, and blended with the value of twelve
    months before.  Countries with less than two years of history give no rows.
    """
    cells = fuel_category_history(regs, countries).where("fuel_category IS NOT NULL")
    country = Window.partitionBy("country")
    cells = (cells.withColumn("latest", F.max("date").over(country))
             .withColumn("first", F.min("date").over(country))
             .where(F.col("first") <= F.add_months("latest", -24)))
    series = cells.groupBy("country", "fuel_category", "latest", "first").agg(F.map_from_entries(
        F.collect_list(F.struct("date", F.coalesce("registrations", F.lit(0.0))))).alias("sales"))
    rows = series.select("*", F.explode(F.sequence(F.lit(-11), F.lit(12))).alias("step")).withColumn(
        "date", F.add_months("latest", F.col("step")))
    held_out = F.col("step") <= 0
    # The last month that the forecast may know.
    rows = rows.withColumn("known", F.add_months("latest", F.when(held_out, -12).otherwise(0)))

    def sales(date: Column) -> Column:
        return F.coalesce(F.try_element_at("sales", date), F.lit(0.0))

    def mean(until: Column, months: int) -> Column:
        values = F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: sales(F.add_months(until, -i)))
        return F.aggregate(values, F.lit(0.0), lambda total, x: total + x) / months

    recent, earlier = mean(F.col("known"), RECENT), mean(F.add_months("known", -12), RECENT)
    long_enough = F.add_months("known", -11 - RECENT) >= F.col("first")
    ratio = F.when(long_enough & (earlier > 0), F.least(F.greatest(recent / earlier, F.lit(0.5)), F.lit(2.0)))
    trend = F.sqrt(F.coalesce(ratio, F.lit(1.0)))
    year_ago = sales(F.add_months("date", -12))
    forecast = (1 - SEASONAL_PART) * recent * trend + SEASONAL_PART * year_ago
    return rows.select("country", "fuel_category", "date",
                       F.when(held_out, "held_out").otherwise("future").alias("kind"),
                       F.when(held_out, sales(F.col("date"))).alias("actual"),
                       F.greatest(forecast, F.lit(0.0)).alias("forecast"))


# DuckDB statements over the same tables stating what the views return.
_LISTED = "SELECT * FROM monthly_registrations WHERE country IN (SELECT country FROM countries)"

SEASONAL_ADJUSTMENT_SQL = f"""
WITH m AS (SELECT country, date, 'total' AS measure, sum(registrations) AS v FROM ({_LISTED}) a
           WHERE date >= DATE '2018-01-01' GROUP BY ALL
           UNION ALL
           SELECT country, date, 'bev', sum(registrations) FROM ({_LISTED}) a
           WHERE date >= DATE '2018-01-01' AND {category_sql('fuel_type')} = 'BEV' GROUP BY ALL),
s AS (SELECT * FROM m WHERE v IS NOT NULL),
t AS (SELECT a.country, a.measure, a.date, a.v,
             sum(CASE WHEN abs(datediff('month', a.date, b.date)) = 6 THEN b.v / 2 ELSE b.v END) / 12 AS trend
      FROM s a JOIN s b ON a.country = b.country AND a.measure = b.measure
                       AND abs(datediff('month', a.date, b.date)) <= 6
      GROUP BY ALL HAVING count(*) = 13),
i AS (SELECT country, measure, month(date) AS mon, avg(v / trend) AS raw FROM t WHERE trend <> 0 GROUP BY ALL),
x AS (SELECT country, measure, avg(raw) AS mean FROM i GROUP BY ALL HAVING count(*) = 12 AND avg(raw) <> 0)
SELECT s.country, s.measure, s.date, s.v AS registrations, i.raw / x.mean AS seasonal_index,
       s.v / nullif(i.raw / x.mean, 0) AS adjusted
FROM s JOIN x ON s.country = x.country AND s.measure = x.measure
JOIN i ON i.country = s.country AND i.measure = s.measure AND i.mon = month(s.date)
"""

# The registered nowcast is for January 2025.
NOWCAST_RECENT_MONTHS_SQL = f"""
WITH r AS (SELECT country, date, coalesce(registrations, 0) AS v,
                  least(15, greatest(0, datediff('month', date, loaded_at))) AS delay,
                  datediff('month', date, DATE '2025-01-01') - 1 AS age
           FROM ({_LISTED}) a WHERE loaded_at < DATE '2025-01-01'),
c AS (SELECT country, date, age, k, coalesce(sum(v) FILTER (delay <= k), 0) AS c
      FROM r CROSS JOIN (SELECT unnest(range(16)) AS k) s GROUP BY ALL),
f AS (SELECT a.country, a.k, coalesce(sum(b.c) / nullif(sum(a.c), 0), 1) AS f
      FROM c a JOIN c b ON a.country = b.country AND a.date = b.date AND b.k = a.k + 1
      WHERE a.age >= a.k + 1 GROUP BY ALL)
SELECT c.country, c.date, c.c AS known,
       c.c * coalesce((SELECT product(f.f) FROM f WHERE f.country = c.country AND f.k BETWEEN c.age AND 14), 1)
         AS expected
FROM c WHERE c.k = c.age AND c.age BETWEEN 0 AND 14
"""

FORECAST_CELLS_SQL = f"SELECT * FROM ({FUEL_CATEGORY_HISTORY_SQL}) h WHERE fuel_category IS NOT NULL"
