"""Seasons, forecasts, lags, volumes and the archive of landed files."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from voltline import jobs
from voltline.plans import archive, makes, publish, seasons
from voltline.sources.tables import Warehouse


def test_forecast_beats_last_year_and_knows_no_later_months(spark, sf001):
    w = Warehouse(spark, sf001)
    rows = jobs.registrations_forecast_job(spark, sf001).collect()
    held = {(r.country, r.fuel_category, r.date): r for r in rows if r.kind == "held_out"}
    future = [r for r in rows if r.kind == "future"]
    assert len(held) == len(future) > 0 and all(r.actual is None and r.forecast >= 0 for r in future)
    sales = {(r.country, r.fuel_category, r.date): r.registrations or 0.0 for r in
             jobs.fuel_category_history_job(spark, sf001).collect()}
    error = sum(abs(r.forecast - r.actual) for r in held.values())
    year_ago = sum(abs(sales.get((c, f, date(d.year - 1, d.month, 1)), 0.0) - r.actual)
                   for (c, f, d), r in held.items())
    assert error < 0.9 * year_ago
    assert all(r.actual == sales.get(key, 0.0) for key, r in held.items())
    # Without the year that was held out, the future is forecast as the held-out year was.
    latest = w.registrations.join(spark.createDataFrame(
        sorted({(r.country, min(d for c, _, d in held if c == r.country)) for r in future}),
        "country string, start date"), "country")
    before = seasons.registrations_forecast(latest.where("date < start"), w.countries)
    again = {(r.country, r.fuel_category, r.date): r.forecast
             for r in before.where("kind = 'future'").collect()}
    same = [key for key in held if key in again]
    assert len(same) > len(held) / 2
    assert all(held[key].forecast == pytest.approx(again[key]) for key in same)


def test_chosen_backtests_are_exported(spark, sf001):
    got = jobs.export_s_curve_csv_job(spark, sf001, months_back=[0, 5], as_of="2024-12-01", window=4)
    want = jobs.s_curve_backtest_job(spark, sf001, [0, 5], "2024-12-01", 4)
    name = F.concat("country", F.lit("_s_curve_like_adoption_rw4.csv"))
    assert {r.month_label for r in got.select("month_label").distinct().collect()} == {None, "Jun 2024"}
    key = lambda r: (r[0], r[1], r[3], r[4])
    got = sorted(map(tuple, got.collect()), key=key)
    want = sorted(map(tuple, want.withColumn("country", name).collect()), key=key)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert [r[6] for r in got] == pytest.approx([r[6] for r in want])


def test_labels_never_share_a_file(spark):
    labels = spark.createDataFrame([("Ab",), ("AB",), ("a/b",), ("a:b",)], "label string")
    countries = spark.createDataFrame([("us", True), ("fi", True), ("ch", False)],
                                      "country string, has_makes boolean")
    names = {r.label: r.file_name for r in
             publish.market_share_file_names(labels, countries, "BEV", 3).collect()}
    assert names == {"AB": "ab_BEV_fi_us_rw3.csv", "Ab": "ab_BEV-2_fi_us_rw3.csv",
                     "a/b": "a_b_BEV_fi_us_rw3.csv", "a:b": "a_b_BEV-2_fi_us_rw3.csv"}
