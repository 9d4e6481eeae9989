"""Building blocks: landed-file reader, schema conform, pivot, properties."""

import os
import tempfile
from datetime import date

from pyspark.sql import functions as F

from voltline.plans import growth, history
from voltline.schema import DASHBOARD_FUELS, MAKE_TOTALS
from voltline.sources.sinks import conform_schema
from voltline.sources.tables import Warehouse, scan_table


def test_conform_schema(spark):
    df = spark.createDataFrame([("ch", "2024-02-01", "Audi", "50")],
                               "country string, date string, make string, registrations string")
    out = conform_schema(df, MAKE_TOTALS)
    assert out.schema.fieldNames() == MAKE_TOTALS.fieldNames()
    row = out.first()
    assert row.date == date(2024, 2, 1) and row.registrations == 50.0 and row.loaded_at is None


def test_pivot_matches_long_history(spark, sf001):
    w = Warehouse(spark, sf001)
    # Labels differing only in case or spaces are not distinct column names,
    # so the wide form is taken over the canonical labels.
    long = history.fuel_history(w.registrations, w.countries).where(
        F.col("fuel_type").isin(*DASHBOARD_FUELS))
    fuels = sorted(r.fuel_type for r in long.select("fuel_type").distinct().collect())
    wide = history.pivot_fuels(long, fuels)
    assert wide.count() == long.select("country", "date").distinct().count()
    total_long = long.agg(F.sum("registrations")).first()[0]
    assert abs(wide.select(sum(F.col(f"`{f}`") for f in fuels).alias("s"))
               .agg(F.sum("s")).first()[0] - total_long) < 1e-6


def test_one_country_at_a_time_equals_all_at_once(spark, odd):
    w = Warehouse(spark, odd)
    every = growth.trailing_year_growth(w.registrations, w.countries)
    for country in ["germany", "norway", "switzerland"]:
        alone = growth.trailing_year_growth(
            scan_table(spark, f"{odd}/monthly_registrations.parquet", [country]), w.countries)
        a = sorted(tuple(r) for r in alone.collect())
        b = sorted(tuple(r) for r in every.where(F.col("country") == country).collect())
        assert a == b


def test_row_order_does_not_matter(spark, odd):
    w = Warehouse(spark, odd)
    shuffled = w.registrations.repartition(7).orderBy(F.rand(3))
    a = sorted(tuple(r) for r in history.fuel_history(w.registrations, w.countries).collect())
    b = sorted(tuple(r) for r in history.fuel_history(shuffled, w.countries).collect())
    assert a == b
