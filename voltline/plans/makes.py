"""Manufacturer (make) views: the BEV top-makers summary, rankings, make
series for the charts, fuel shares and market share.

Rankings are taken over aggregates (one row per country and make, or per
country, month and make), and their results join back to the fact rows as
key lists bounded by construction (at most k makes, or one month, per
country), which are broadcast so the fact rows are never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.functions import (country_label, pct_share, round_half_away,
                                zero_if_null)
from voltline.functions.scalar import fuel_category
from voltline.operators.aggregates import count_where, sum_by, sum_where
from voltline.operators.filters import filter_supported
from voltline.operators.joins import checked_broadcast
from voltline.operators.topk import top_k
from voltline.operators.windows import rolling_mean
from voltline.plans.common import is_bev, served_rows
from voltline.plans.history import category_sql
from voltline.schema import BEV, FACT_COLUMNS, MAKE_SHARE_START, WORKBOOK_TOTAL_MARKER

_MEASURE = ["country", "date", "fuel_type", "make", "registrations"]


def build_top_makers(regs: DataFrame) -> DataFrame:
    """Monthly BEV sales and BEV percentage per (country, date, make).

    ``bev_percentage`` is BEV's share of the make's sales that month (NULL
    when the make's total is 0 or NULL).  Only makes with positive BEV
    sales are kept.
    """
    rows = regs.select(*_MEASURE).where(F.col("make").isNotNull())
    summary = rows.groupBy("country", "date", "make").agg(
        sum_where(is_bev()).alias("bev_sales"),
        F.sum("registrations").alias("total"))
    return summary.where(F.col("bev_sales") > 0).select(
        "country", "date", "make", "bev_sales",
        pct_share("bev_sales", "total").alias("bev_percentage"))


def latest_top_makers(summary: DataFrame, countries: DataFrame) -> DataFrame:
    """Summary rows of each make-reporting country at the summary's own
    latest date, NULL numbers reported as 0 (no limit, no order)."""
    rows = filter_supported(summary, countries, need_makes=True)
    # One row per served country: bounded by the country list.
    latest = F.broadcast(rows.groupBy("country").agg(F.max("date").alias("date")))
    at_latest = rows.join(latest, ["country", "date"], "left_semi")
    return at_latest.select("country", "make",
                            zero_if_null("bev_sales").alias("bev_sales"),
                            zero_if_null("bev_percentage").alias("bev_percentage"))


def monthly_bev_make_ranks(summary: DataFrame, k: int = 5) -> DataFrame:
    """The top ``k`` makes by BEV sales in every country and month."""
    ranked = top_k(summary, ["country", "date"], "bev_sales", k)
    return ranked.select("country", "date", "make", "bev_sales",
                         F.col("rank").cast("int").alias("rank"))


def top_makes_by_volume(regs: DataFrame, countries: DataFrame, k: int = 5) -> DataFrame:
    """Each make-reporting country's ``k`` best-selling makes over all
    months and fuels; a NULL make is one group and may hold a rank."""
    rows = served_rows(regs, countries, ["country", "make", "registrations"], need_makes=True)
    totals = sum_by(rows, ["country", "make"])
    return top_k(totals, ["country"], "registrations", k).select(
        "country", "make", "registrations", F.col("rank").cast("int").alias("rank"))


def top_make_fuel_mix(regs: DataFrame, countries: DataFrame, k: int = 5) -> DataFrame:
    """Fuel split inside each of the ``k`` best-selling makes of every
    make-reporting country's latest month, in percent to one decimal.

    Makes are ranked on all fuels; a NULL make can take a slot but is never
    reported.
    """
    rows = served_rows(regs, countries, _MEASURE, need_makes=True)
    # One row per served country (a narrow scan of country and date).
    latest = F.broadcast(rows.groupBy("country").agg(F.max("date").alias("date")))
    at_latest = rows.join(latest, ["country", "date"], "left_semi")
    by_fuel = sum_by(at_latest, ["country", "make", "fuel_type"])
    # Make totals and ranks by window over the latest month's (make, fuel)
    # sums, so those sums are computed once; make is part of the order, so
    # every make gets its own rank and its fuels share it.
    with_total = by_fuel.withColumn(
        "make_total", F.sum("registrations").over(Window.partitionBy("country", "make")))
    ranked = with_total.withColumn("make_rank", F.dense_rank().over(
        Window.partitionBy("country").orderBy(F.col("make_total").desc_nulls_last(),
                                              F.col("make").asc_nulls_last())))
    mix = ranked.where((F.col("make_rank") <= k) & F.col("make").isNotNull())
    share = round_half_away(pct_share("registrations", "make_total"), 1)
    return mix.select("country", "make", "fuel_type",
                      zero_if_null(share).alias("market_share"))


def _with_width(rows: DataFrame, width: str) -> DataFrame:
    return rows.select(*FACT_COLUMNS, F.lit(width).alias("width"))


def top_bev_make_series(regs: DataFrame, countries: DataFrame, k: int = 5) -> DataFrame:
    """Every BEV fact row of each make-reporting country's ``k`` all-time
    best-selling BEV makes, unaggregated, tagged ``thick``."""
    bev_rows = filter_supported(regs.select(*FACT_COLUMNS).where(is_bev()), countries,
                                need_makes=True)
    totals = sum_by(bev_rows, ["country", "make"])
    # At most k makes per served country.
    kept = F.broadcast(top_k(totals, ["country"], "registrations", k).select("country", "make"))
    return _with_width(bev_rows.join(kept, ["country", "make"], "left_semi"), "thick")


def ever_top_makes(summary: DataFrame, k: int = 5) -> DataFrame:
    """(country, make) pairs ranked in the top ``k`` by BEV sales in any month."""
    return monthly_bev_make_ranks(summary, k).select("country", "make").distinct()


def ever_top_make_series(regs: DataFrame, countries: DataFrame,
                         summary: DataFrame | None = None, k: int = 5) -> DataFrame:
    """Every BEV fact row of the makes that were top ``k`` in any month,
    unaggregated, tagged ``thin``."""
    if summary is None:
        summary = build_top_makers(regs)
    bev_rows = filter_supported(regs.select(*FACT_COLUMNS).where(is_bev()), countries,
                                need_makes=True)
    # At most k makes per country per calendar month of history.
    kept = F.broadcast(ever_top_makes(summary, k))
    return _with_width(bev_rows.join(kept, ["country", "make"], "left_semi"), "thin")


def _charted_sales(regs: DataFrame, countries: DataFrame, k: int) -> DataFrame:
    """Monthly BEV sales of the charted makes: the all-time top makes
    (``thick``) plus the ever-monthly-top makes not among them (``thin``).

    The facts are read once, for each make's monthly BEV sum; both rankings
    and the lines come from those sums.
    """
    bev_rows = filter_supported(regs.select(*_MEASURE).where(is_bev()), countries,
                                need_makes=True)
    monthly = sum_by(bev_rows, ["country", "date", "make"]).checkpoint()
    totals = sum_by(monthly, ["country", "make"])
    thick = top_k(totals, ["country"], "registrations", k).where(
        F.col("make").isNotNull()).select("country", "make", F.lit("thick").alias("width"))
    sold = monthly.where("make IS NOT NULL AND registrations > 0").withColumnRenamed(
        "registrations", "bev_sales")
    thin = (ever_top_makes(sold, k).join(thick, ["country", "make"], "left_anti")
            .select("country", "make", F.lit("thin").alias("width")))
    # At most k makes per country, and k more per month of its history.
    return monthly.join(F.broadcast(thick.unionByName(thin)), ["country", "make"])


def top_make_trend(regs: DataFrame, countries: DataFrame, window: int = 3,
                   k: int = 5) -> DataFrame:
    """Smoothed monthly BEV sales of the charted makes, one line per make."""
    smoothed = rolling_mean(_charted_sales(regs, countries, k), ["registrations"], window,
                            keys=("country", "make"))
    return smoothed.select("country", "date", "make", "width", "registrations")


def top_make_peak(regs: DataFrame, countries: DataFrame, k: int = 5) -> DataFrame:
    """The largest monthly BEV sales of any charted make per country, to scale
    its chart, and where it occurs (ties: earliest date, then first make).
    Sales are not smoothed, so that no window's line rises above the peak."""
    sales = _charted_sales(regs, countries, k).where(F.col("registrations").isNotNull())
    top = F.min(F.struct((-F.col("registrations")).alias("below"), "date", "make"))
    return sales.groupBy("country").agg(top.alias("top")).select(
        "country", (-F.col("top.below")).alias("peak"), "top.date", "top.make")


def harmonised_registrations(regs: DataFrame, countries: DataFrame,
                             aliases: DataFrame) -> DataFrame:
    """Analysis-ready facts of the served countries: one fuel vocabulary, one
    spelling per manufacturer, loads stored twice counted once, one row per
    (country, date, fuel_category, make)."""
    loads = filter_supported(regs.select(*FACT_COLUMNS), countries).distinct()
    return (resolve_make_aliases(loads, aliases)
            .groupBy("country", "date", fuel_category("fuel_type").alias("fuel_category"), "make")
            .agg(F.sum("registrations").alias("registrations"), F.count(F.lit(1)).alias("n_rows"),
                 F.max("loaded_at").alias("last_loaded_at")))


def manufacturer_volumes(regs: DataFrame, make_totals: DataFrame, countries: DataFrame,
                         aliases: DataFrame) -> DataFrame:
    """Each manufacturer's monthly registrations and share in every listed country.

    Countries that report makes come from the facts, where repeated rows count once; the
    others from the make table, where a revised figure replaces earlier ones.  Both tables
    break down the same cars, so no country takes rows from both.  Rows without a make and
    column totals are left out.
    """
    named = F.col("make").isNotNull() & (F.col("make") != WORKBOOK_TOTAL_MARKER)
    loads = filter_supported(regs.select(*FACT_COLUMNS).where(named), countries, need_makes=True).distinct()
    latest = F.max(F.struct("loaded_at", "registrations"))
    totals = (filter_supported(make_totals.where(named), countries.where(~F.col("has_makes")))
              .groupBy("country", "date", "make").agg(latest.alias("latest")))
    rows = (loads.select("country", "date", "make", "registrations", F.lit("monthly_registrations").alias("source"))
            .unionByName(totals.select("country", "date", "make", "latest.registrations",
                                       F.lit("make_totals").alias("source"))))
    spelled = checked_broadcast(aliases.select(F.col("alias").alias("make"), "label"))
    volumes = (rows.join(spelled, "make", "left")
               .groupBy("country", "date", F.coalesce("label", "make").alias("make"), "source")
               .agg(F.sum("registrations").alias("registrations")))
    month = F.sum("registrations").over(Window.partitionBy("country", "date"))
    return volumes.select("country", "date", "make", "registrations",
                          pct_share(F.col("registrations"), month).alias("share"), "source")


def make_fuel_shares(regs: DataFrame, countries: DataFrame) -> DataFrame:
    """Every make's monthly share of each fuel's registrations, for the
    make-reporting countries; a NULL make is its own group."""
    rows = served_rows(regs, countries, _MEASURE, need_makes=True).where(
        F.col("fuel_type").isNotNull())
    by_make = sum_by(rows, ["country", "date", "fuel_type", "make"])
    fuel_total = F.sum("registrations").over(Window.partitionBy("country", "date", "fuel_type"))
    return by_make.withColumn("share", pct_share(F.col("registrations"), fuel_total))


def _spelling_flag(rows: DataFrame, makes) -> DataFrame:
    if isinstance(makes, DataFrame):
        spellings = makes.select(F.col("make")).distinct().withColumn("__listed", F.lit(True))
        return rows.join(checked_broadcast(spellings), "make", "left").withColumn(
            "__listed", F.coalesce(F.col("__listed"), F.lit(False)))
    return rows.withColumn("__listed", F.coalesce(F.col("make").isin(*list(makes)), F.lit(False)))


def make_market_share(regs: DataFrame, countries: DataFrame, fuel: str = BEV,
                      makes=(), window: int | None = 3,
                      since=MAKE_SHARE_START) -> DataFrame:
    """Smoothed monthly share of one manufacturer, given by its exact
    spellings ``makes`` (a list, or a DataFrame with a ``make`` column), in
    one fuel's sales, per make-reporting country.

    Only dates where the manufacturer has a row count; gaps are not filled.
    Both the manufacturer's sum and the fuel's total are smoothed first,
    so the share is a ratio of means, not a mean of ratios.
    """
    rows = served_rows(regs, countries, _MEASURE, need_makes=True, since=since).where(
        F.col("fuel_type") == F.lit(fuel))
    flagged = _spelling_flag(rows, makes)
    monthly = flagged.groupBy("country", "date").agg(
        sum_where(F.col("__listed")).alias("partial"),
        F.sum("registrations").alias("total"),
        count_where(F.col("__listed")).alias("n_listed"))
    monthly = monthly.where(F.col("n_listed") > 0)
    smoothed = rolling_mean(monthly, ["partial", "total"], window)
    return smoothed.select("country", "date",
                           pct_share("partial", "total").alias("mkt_share"))


def missing_countries_notice(regs: DataFrame, countries: DataFrame,
                             aliases: DataFrame, fuels=(BEV,),
                             since=MAKE_SHARE_START) -> DataFrame:
    """For every manufacturer label of ``aliases`` and fuel, the
    make-reporting countries without any sale since ``since``, with the
    notice text shown to the user.

    Sold countries are collected per (label, fuel): at most one entry per
    country.  The list of all make-reporting countries is a scalar
    subquery, evaluated once.
    """
    fuels = list(fuels)
    rows = served_rows(regs, countries, ["country", "date", "fuel_type", "make"],
                       need_makes=True, since=since).where(F.col("fuel_type").isin(*fuels))
    spelled = checked_broadcast(aliases.select(F.col("alias").alias("make"), "label"))
    sold = (rows.join(spelled, "make")
            .groupBy("label", "fuel_type").agg(F.collect_set("country").alias("sold")))
    every = (countries.where(F.col("has_makes"))
             .agg(F.sort_array(F.collect_set("country"))).scalar())
    labels = aliases.select("label").distinct().withColumn(
        "fuel_type", F.explode(F.array(*[F.lit(f) for f in fuels])))
    keyed = labels.join(sold, ["label", "fuel_type"], "left")
    missing_keys = F.array_except(every, F.coalesce(F.col("sold"), F.array().cast("array<string>")))
    out = keyed.select("label", "fuel_type", missing_keys.alias("keys"))
    out = out.where(F.size("keys") > 0).select(
        "label", "fuel_type", F.transform("keys", country_label).alias("missing"))
    return out.withColumn("message", F.concat(
        F.col("label"), F.lit(", "), F.col("fuel_type"), F.lit(" not sold in: "),
        F.array_join("missing", ", ")))


def resolve_make_aliases(regs: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace every listed alternative spelling of a make by its label.

    Matching is exact (case, accents and spaces matter); unlisted spellings
    and NULL stay.  Aliases are unique, so the row count is unchanged; the
    alias table is broadcast after a size check.
    """
    spelled = checked_broadcast(aliases.select(F.col("alias").alias("__alias"),
                                               F.col("label").alias("__label")))
    joined = regs.select(*FACT_COLUMNS).join(
        spelled, F.col("make") == F.col("__alias"), "left")
    return joined.select(*[F.coalesce(F.col("__label"), F.col("make")).alias("make")
                           if c == "make" else F.col(c) for c in FACT_COLUMNS])


# DuckDB statements over the same tables stating what the make views return.
_MAKE_COUNTRIES = ("SELECT * FROM monthly_registrations WHERE country IN "
                   "(SELECT country FROM countries WHERE has_makes)")


def display_label_sql(key: str) -> str:
    """DuckDB expression for a country key's display label."""
    letter = r"'\p{L}'"
    title = (f"array_to_string(list_transform(range(1, length({key}) + 1), lambda i: "
             f"CASE WHEN regexp_matches(substr({key}, i, 1), {letter}) AND "
             f"(i = 1 OR NOT regexp_matches(substr({key}, i - 1, 1), {letter})) "
             f"THEN upper(substr({key}, i, 1)) ELSE lower(substr({key}, i, 1)) END), '')")
    return (f"CASE WHEN lower({key}) = 'nz' THEN 'New Zealand' "
            f"WHEN lower({key}) = 'hk' THEN 'Hong Kong' "
            f"WHEN lower({key}) IN ('us', 'uk') THEN upper({key}) ELSE {title} END")


BUILD_TOP_MAKERS_SQL = """
SELECT country, date, make, bev AS bev_sales, bev / nullif(total, 0) * 100 AS bev_percentage
FROM (SELECT country, date, make,
             sum(CASE WHEN fuel_type = 'BEV' THEN registrations END) AS bev,
             sum(registrations) AS total
      FROM monthly_registrations WHERE make IS NOT NULL GROUP BY country, date, make) s
WHERE bev > 0
"""

LATEST_TOP_MAKERS_SQL = f"""
WITH s AS ({BUILD_TOP_MAKERS_SQL}),
m AS (SELECT country, max(date) AS d FROM s
      WHERE country IN (SELECT country FROM countries WHERE has_makes) GROUP BY country)
SELECT s.country, s.make, coalesce(s.bev_sales, 0) AS bev_sales,
       coalesce(s.bev_percentage, 0) AS bev_percentage
FROM s JOIN m ON s.country = m.country AND s.date = m.d
"""

MONTHLY_BEV_MAKE_RANKS_SQL = f"""
SELECT country, date, make, bev_sales, CAST(rk AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY country, date ORDER BY bev_sales DESC, make) AS rk
  FROM ({BUILD_TOP_MAKERS_SQL}) s) x
WHERE rk <= 5
"""

TOP_MAKES_BY_VOLUME_SQL = f"""
SELECT country, make, registrations, CAST(rk AS INTEGER) AS rank FROM (
  SELECT country, make, sum(registrations) AS registrations,
         row_number() OVER (PARTITION BY country
                            ORDER BY sum(registrations) DESC NULLS LAST, make NULLS LAST) AS rk
  FROM ({_MAKE_COUNTRIES}) x GROUP BY country, make) y
WHERE rk <= 5
"""

TOP_MAKE_FUEL_MIX_SQL = f"""
WITH r AS ({_MAKE_COUNTRIES}),
at_l AS (SELECT r.* FROM r JOIN (SELECT country, max(date) AS d FROM r GROUP BY country) m
         ON r.country = m.country AND r.date = m.d),
mk AS (SELECT country, make, sum(registrations) AS mt,
              row_number() OVER (PARTITION BY country
                                 ORDER BY sum(registrations) DESC NULLS LAST, make NULLS LAST) AS rk
       FROM at_l GROUP BY country, make),
f AS (SELECT country, make, fuel_type, sum(registrations) AS fs FROM at_l
      GROUP BY country, make, fuel_type)
SELECT f.country, f.make, f.fuel_type,
       coalesce(sign(f.fs / nullif(mk.mt, 0) * 100)
                * floor(abs(f.fs / nullif(mk.mt, 0) * 100) * 10 + 0.5) / 10, 0) AS market_share
FROM f JOIN mk ON f.country = mk.country AND f.make = mk.make WHERE mk.rk <= 5
"""

_SERIES_COLUMNS = "country, date, fuel_type, make, registrations, feed, loaded_at"

TOP_BEV_MAKE_SERIES_SQL = f"""
WITH b AS (SELECT * FROM ({_MAKE_COUNTRIES}) x WHERE fuel_type = 'BEV'),
k AS (SELECT country, make FROM (
        SELECT country, make, row_number() OVER (PARTITION BY country
               ORDER BY sum(registrations) DESC NULLS LAST, make NULLS LAST) AS rk
        FROM b GROUP BY country, make) y WHERE rk <= 5)
SELECT {_SERIES_COLUMNS}, 'thick' AS width FROM b
WHERE EXISTS (SELECT 1 FROM k WHERE k.country = b.country AND k.make = b.make)
"""

EVER_TOP_MAKE_SERIES_SQL = f"""
WITH b AS (SELECT * FROM ({_MAKE_COUNTRIES}) x WHERE fuel_type = 'BEV'),
k AS (SELECT DISTINCT country, make FROM ({MONTHLY_BEV_MAKE_RANKS_SQL}) r)
SELECT {_SERIES_COLUMNS}, 'thin' AS width FROM b
WHERE EXISTS (SELECT 1 FROM k WHERE k.country = b.country AND k.make = b.make)
"""

TOP_MAKE_TREND_SQL = f"""
WITH th AS ({TOP_BEV_MAKE_SERIES_SQL}),
tn AS (SELECT * FROM ({EVER_TOP_MAKE_SERIES_SQL}) e
       WHERE NOT EXISTS (SELECT 1 FROM th WHERE th.country = e.country AND th.make = e.make)),
l AS (SELECT country, make, width, date, sum(registrations) AS v
      FROM (SELECT * FROM th UNION ALL SELECT * FROM tn) u GROUP BY 1, 2, 3, 4),
w AS (SELECT *, avg(v) OVER (PARTITION BY country, make ORDER BY date
                             ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS m,
                count(v) OVER (PARTITION BY country, make ORDER BY date
                               ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
      FROM l)
SELECT country, date, make, width, m AS registrations FROM w WHERE n = 3
"""

TOP_MAKE_PEAK_SQL = f"""
WITH k AS (SELECT country, make FROM ({TOP_BEV_MAKE_SERIES_SQL}) a
           UNION SELECT country, make FROM ({EVER_TOP_MAKE_SERIES_SQL}) b),
s AS (SELECT r.country, r.date, r.make, sum(r.registrations) AS v
      FROM monthly_registrations r JOIN k ON r.country = k.country AND r.make = k.make
      WHERE r.fuel_type = 'BEV' GROUP BY ALL HAVING v IS NOT NULL)
SELECT country, v AS peak, date, make FROM (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY v DESC, date, make) AS n FROM s) x
WHERE n = 1
"""

HARMONISED_REGISTRATIONS_SQL = f"""
SELECT r.country, r.date, {category_sql('r.fuel_type')} AS fuel_category,
       coalesce(a.label, r.make) AS make, sum(r.registrations) AS registrations,
       count(*) AS n_rows, max(r.loaded_at) AS last_loaded_at
FROM (SELECT DISTINCT * FROM monthly_registrations
      WHERE country IN (SELECT country FROM countries)) r
LEFT JOIN make_aliases a ON r.make = a.alias GROUP BY ALL
"""

MANUFACTURER_VOLUMES_SQL = """
WITH f AS (SELECT DISTINCT * FROM monthly_registrations
           WHERE country IN (SELECT country FROM countries WHERE has_makes)),
t AS (SELECT *, row_number() OVER (PARTITION BY country, date, make
                                   ORDER BY loaded_at DESC, registrations DESC NULLS LAST) AS n
      FROM make_totals WHERE country IN (SELECT country FROM countries WHERE NOT has_makes)),
u AS (SELECT country, date, make, registrations, 'monthly_registrations' AS source FROM f
      UNION ALL SELECT country, date, make, registrations, 'make_totals' FROM t WHERE n = 1),
g AS (SELECT u.country, u.date, coalesce(a.label, u.make) AS make, sum(u.registrations) AS registrations, source
      FROM u LEFT JOIN make_aliases a ON u.make = a.alias
      WHERE u.make IS NOT NULL AND u.make <> 'Total' GROUP BY ALL)
SELECT country, date, make, registrations,
       registrations / nullif(sum(registrations) OVER (PARTITION BY country, date), 0) * 100 AS share, source
FROM g
"""

MAKE_FUEL_SHARES_SQL = f"""
WITH g AS (SELECT country, date, fuel_type, make, sum(registrations) AS registrations
           FROM ({_MAKE_COUNTRIES}) x WHERE fuel_type IS NOT NULL GROUP BY 1, 2, 3, 4),
t AS (SELECT country, date, fuel_type, sum(registrations) AS s FROM g GROUP BY 1, 2, 3)
SELECT g.*, g.registrations / nullif(t.s, 0) * 100 AS share
FROM g JOIN t ON g.country = t.country AND g.date = t.date AND g.fuel_type = t.fuel_type
"""

# The registered market-share query follows the first manufacturer label of
# the alias table, with all of its spellings.
MAKE_MARKET_SHARE_SQL = f"""
WITH sp AS (SELECT alias FROM make_aliases WHERE label = (SELECT min(label) FROM make_aliases)),
r AS (SELECT * FROM ({_MAKE_COUNTRIES}) x WHERE date >= DATE '2019-01-01' AND fuel_type = 'BEV'),
d AS (SELECT country, date,
             sum(CASE WHEN make IN (SELECT alias FROM sp) THEN registrations END) AS partial,
             sum(registrations) AS total
      FROM r GROUP BY country, date
      HAVING count(CASE WHEN make IN (SELECT alias FROM sp) THEN 1 END) > 0),
w AS (SELECT country, date,
             avg(partial) OVER (PARTITION BY country ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS p,
             avg(total) OVER (PARTITION BY country ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS t,
             count(partial) OVER (PARTITION BY country ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS np,
             count(total) OVER (PARTITION BY country ORDER BY date ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS nt
      FROM d)
SELECT country, date, p / nullif(t, 0) * 100 AS mkt_share FROM w WHERE np = 3 AND nt = 3
"""

MISSING_COUNTRIES_NOTICE_SQL = f"""
WITH mc AS (SELECT country FROM countries WHERE has_makes),
lab AS (SELECT DISTINCT label FROM make_aliases),
sold AS (SELECT DISTINCT a.label, r.country FROM monthly_registrations r
         JOIN make_aliases a ON r.make = a.alias
         WHERE r.date >= DATE '2019-01-01' AND r.fuel_type = 'BEV'),
miss AS (SELECT lab.label, mc.country, {display_label_sql('mc.country')} AS shown
         FROM lab, mc
         WHERE NOT EXISTS (SELECT 1 FROM sold WHERE sold.label = lab.label
                           AND sold.country = mc.country))
SELECT label, 'BEV' AS fuel_type, list(shown ORDER BY country) AS missing,
       label || ', BEV not sold in: ' || array_to_string(list(shown ORDER BY country), ', ')
         AS message
FROM miss GROUP BY label
"""

RESOLVE_MAKE_ALIASES_SQL = """
SELECT r.country, r.date, r.fuel_type, coalesce(a.label, r.make) AS make, r.registrations,
       r.feed, r.loaded_at
FROM monthly_registrations r LEFT JOIN make_aliases a ON r.make = a.alias
"""


def make_label_market_share(regs: DataFrame, countries: DataFrame, aliases: DataFrame,
                            window: int | None = 3, since=MAKE_SHARE_START) -> DataFrame:
    """Every manufacturer label's smoothed share of each fuel's sales, all
    spellings of a label together, for all make-reporting countries.

    The same rules as :func:`make_market_share`, for every (label, fuel) at
    once: fuel totals are summed once per (country, date, fuel) and joined
    to the labels' partial sums, both small month-grain aggregates.
    """
    rows = served_rows(regs, countries, _MEASURE, need_makes=True, since=since).where(
        F.col("fuel_type").isNotNull())
    totals = sum_by(rows, ["country", "date", "fuel_type"], alias="total")
    spelled = checked_broadcast(aliases.select(F.col("alias").alias("make"), "label"))
    partials = sum_by(rows.join(spelled, "make"), ["label", "country", "date", "fuel_type"],
                      alias="partial")
    monthly = partials.join(totals, ["country", "date", "fuel_type"])
    smoothed = rolling_mean(monthly, ["partial", "total"], window,
                            keys=("label", "fuel_type", "country"))
    return smoothed.select("label", "fuel_type", "country", "date",
                           pct_share("partial", "total").alias("mkt_share"))


MAKE_LABEL_MARKET_SHARE_SQL = f"""
WITH r AS (SELECT * FROM ({_MAKE_COUNTRIES}) x
           WHERE date >= DATE '2019-01-01' AND fuel_type IS NOT NULL),
t AS (SELECT country, date, fuel_type, sum(registrations) AS total FROM r GROUP BY 1, 2, 3),
p AS (SELECT a.label, r.country, r.date, r.fuel_type, sum(r.registrations) AS partial
      FROM r JOIN make_aliases a ON r.make = a.alias GROUP BY 1, 2, 3, 4),
m AS (SELECT p.*, t.total FROM p JOIN t USING (country, date, fuel_type)),
w AS (SELECT label, fuel_type, country, date,
             avg(partial) OVER win AS pm, avg(total) OVER win AS tm,
             count(partial) OVER win AS np, count(total) OVER win AS nt
      FROM m WINDOW win AS (PARTITION BY label, fuel_type, country ORDER BY date
                            ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT label, fuel_type, country, date, pm / nullif(tm, 0) * 100 AS mkt_share
FROM w WHERE np = 3 AND nt = 3
"""
