"""Which months a load touched, and the stored summaries brought up to date for them.

Summaries hold one row per group and month, so that a load only makes its own months
stale.  The facts of those months are read again; all other months stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, DoubleType, LongType, StringType, StructField, StructType

from voltline.operators.joins import checked_broadcast
from voltline.plans.common import is_bev
from voltline.plans.makes import build_top_makers
from voltline.sources.versions import VersionedTable

#: Monthly sums per country and fuel, which most views need instead of the facts.
MONTHLY_TOTALS = StructType([
    StructField("country", StringType()), StructField("date", DateType()),
    StructField("fuel_type", StringType()), StructField("registrations", DoubleType()),
    StructField("n_rows", LongType())])

#: A sketch of the makes of each country's month; sketches of any months can be merged.
MAKE_SKETCHES = StructType([
    StructField("country", StringType()), StructField("date", DateType()),
    StructField("makes", BinaryType())])


def changed_months(regs: DataFrame, since) -> DataFrame:
    """Every country and month with a row loaded at ``since`` or later: the number of such
    rows, and the month's registrations, all and battery-electric, without and with them."""
    new = F.col("loaded_at") >= F.lit(since).cast("timestamp_ntz")

    def total(*conditions: Column) -> Column:
        value = F.col("registrations")
        for condition in conditions:
            value = F.when(condition, value)
        return F.sum(value)

    return regs.groupBy("country", "date").agg(
        F.count_if(new).alias("n_new"),
        total(~new).alias("total_before"), total().alias("total_after"),
        total(~new, is_bev()).alias("bev_before"), total(is_bev()).alias("bev_after")).where("n_new > 0")


def rows_of(regs: DataFrame, months: DataFrame) -> DataFrame:
    """The facts of the given months (``country, date``)."""
    return regs.join(checked_broadcast(months.select("country", "date")), ["country", "date"], "left_semi")


def group_sums(regs: DataFrame, months: DataFrame) -> DataFrame:
    """The given months' registrations and number of facts per fuel and make; every summary
    can be worked out from them."""
    return rows_of(regs, months).groupBy("country", "date", "fuel_type", "make").agg(
        F.sum("registrations").alias("registrations"), F.count(F.lit(1)).alias("n_rows"))


def refresh_top_makers(table: VersionedTable, regs: DataFrame, months: DataFrame) -> None:
    """Work out the top-makers summary of the given months anew, groups that are gone
    included."""
    months = months.select("country", "date")
    table.replace(build_top_makers(rows_of(regs, months)), months)


def refresh_monthly_totals(table: VersionedTable, regs: DataFrame, months: DataFrame) -> None:
    """Work out the given months' sums per fuel anew, from facts or :func:`group_sums`."""
    months = months.select("country", "date")
    n_rows = F.sum("n_rows") if "n_rows" in regs.columns else F.count(F.lit(1))
    table.replace(rows_of(regs, months).groupBy("country", "date", "fuel_type").agg(
        F.sum("registrations").alias("registrations"), n_rows.alias("n_rows")), months)


def refresh_make_sketches(table: VersionedTable, regs: DataFrame, months: DataFrame,
                          lg_config_k: int = 14) -> None:
    """Sketch the given months' makes anew."""
    months = months.select("country", "date")
    makes = rows_of(regs, months).where("make IS NOT NULL").select("country", "date", "make").distinct()
    table.replace(makes.groupBy("country", "date").agg(
        F.hll_sketch_agg("make", lg_config_k).alias("makes")), months)


def distinct_makes_between(sketches: DataFrame, first, last) -> DataFrame:
    """Estimated number of different makes per country over a range of months."""
    period = sketches.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return period.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_union_agg("makes")).cast("double").alias("n_makes"))


CHANGED_MONTHS_SQL = """
SELECT country, date, count(*) FILTER (new) AS n_new, sum(registrations) FILTER (NOT new) AS total_before,
       sum(registrations) AS total_after,
       sum(registrations) FILTER (NOT new AND fuel_type = 'BEV') AS bev_before,
       sum(registrations) FILTER (fuel_type = 'BEV') AS bev_after
FROM (SELECT *, loaded_at >= TIMESTAMP '2024-12-01' AS new FROM monthly_registrations) r
GROUP BY country, date HAVING count(*) FILTER (new) > 0
"""
