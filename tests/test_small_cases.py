"""Hand-worked cases on a small fact table built here (all rows invented)."""

from datetime import date, datetime

import pytest

from voltline.plans import growth, history, makes
from voltline.schema import REGISTRATIONS

ROWS = [
    ("aa", "2023-03-01", "BEV", "Tesla", 10), ("aa", "2023-03-01", "Petrol", "Volvo", 40),
    ("aa", "2023-03-01", "PHEV", "Volvo", 0), ("aa", "2023-03-01", "Diesel", "Volvo", 20),
    ("aa", "2024-01-01", "BEV", "TESLA", 10), ("aa", "2024-01-01", "BEV", "Volvo", 90),
    ("aa", "2024-02-01", "Petrol", "Volvo", 50), ("aa", "2024-03-01", "BEV", "Tesla", 30),
    ("aa", "2024-03-01", "BEV", "Volvo", 10), ("aa", "2024-03-01", "Petrol", "Volvo", 30),
    ("aa", "2024-03-01", "PHEV", "Volvo", 10), ("aa", "2024-03-01", "HEV", "Volvo", 20),
    ("bb", "2017-12-01", "BEV", "Volvo", 5), ("bb", "2024-02-01", "BEV", "Volvo", 7),
]


def _facts(spark, rows):
    data = [(c, date.fromisoformat(d), f, m, None if r is None else float(r), "api",
             datetime(2024, 4, 1)) for c, d, f, m, r in rows]
    return spark.createDataFrame(data, REGISTRATIONS)


@pytest.fixture(scope="module")
def small(spark):
    countries = spark.createDataFrame([("aa", True, "api"), ("bb", True, "api")],
                                      "country string, has_makes boolean, feed string")
    return _facts(spark, ROWS), countries


def _by(rows, *keys):
    return {tuple(getattr(r, k) for k in keys): r for r in rows}


def test_trailing_growth_two_periods(small):
    regs, countries = small
    got = _by(growth.trailing_year_growth(regs, countries, periods=2).collect(),
              "country", "fuel_type")
    assert set(got) == {("aa", "Petrol"), ("aa", "BEV"), ("aa", "PHEV")}
    petrol, bev, phev = got[("aa", "Petrol")], got[("aa", "BEV")], got[("aa", "PHEV")]
    assert (petrol.total, petrol.perc_change, round(petrol.share, 2)) == (80, 100, 53.33)
    assert (bev.total, round(bev.perc_change, 2), round(bev.share, 2)) == (40, -63.64, 26.67)
    assert (phev.total, phev.perc_change, round(phev.share, 2)) == (10, 0, 6.67)


def test_latest_month_growth(small):
    regs, countries = small
    got = _by(growth.latest_month_growth(regs, countries).collect(), "country", "fuel_type")
    assert {k: (r.total, r.perc_change, r.share) for k, r in got.items()} == {
        ("aa", "BEV"): (40, 300, 40), ("aa", "Petrol"): (30, -25, 30), ("aa", "PHEV"): (10, 0, 10)}


def test_top_make_fuel_mix(small):
    regs, countries = small
    got = {(r.country, r.make, r.fuel_type): r.market_share
           for r in makes.top_make_fuel_mix(regs, countries).collect()}
    assert got == {("aa", "Tesla", "BEV"): 100.0, ("aa", "Volvo", "BEV"): 14.3,
                   ("aa", "Volvo", "Petrol"): 42.9, ("aa", "Volvo", "PHEV"): 14.3,
                   ("aa", "Volvo", "HEV"): 28.6, ("bb", "Volvo", "BEV"): 100.0}


def test_market_share_is_ratio_of_means(small, spark):
    regs, countries = small
    got = {(r.country, r.date.isoformat()): round(r.mkt_share, 2)
           for r in makes.make_market_share(regs, countries, "BEV", ["Tesla", "TESLA"],
                                            window=2).collect()}
    assert got == {("aa", "2024-01-01"): 18.18, ("aa", "2024-03-01"): 28.57}
    aliases = spark.createDataFrame([("Tesla", "Tesla"), ("TESLA", "Tesla")], "alias string, label string")
    notice = makes.missing_countries_notice(regs, countries, aliases).collect()
    assert [(r.label, r.missing, r.message) for r in notice] == [
        ("Tesla", ["Bb"], "Tesla, BEV not sold in: Bb")]


def test_top_series(small):
    regs, countries = small
    thick = makes.top_bev_make_series(regs, countries, k=1).collect()
    assert sorted((r.country, r.make, r.date.isoformat()) for r in thick) == [
        ("aa", "Volvo", "2024-01-01"), ("aa", "Volvo", "2024-03-01"),
        ("bb", "Volvo", "2017-12-01"), ("bb", "Volvo", "2024-02-01")]
    assert {r.width for r in thick} == {"thick"}
    thin = makes.ever_top_make_series(regs, countries, k=1).collect()
    assert sorted((r.country, r.make) for r in thin) == [
        ("aa", "Tesla"), ("aa", "Tesla"), ("aa", "Volvo"), ("aa", "Volvo"),
        ("bb", "Volvo"), ("bb", "Volvo")]


def test_latest_top_makers(small):
    regs, countries = small
    got = {(r.country, r.make): (r.bev_sales, round(r.bev_percentage, 2))
           for r in makes.latest_top_makers(makes.build_top_makers(regs), countries).collect()}
    assert got == {("aa", "Tesla"): (30, 100), ("aa", "Volvo"): (10, 14.29), ("bb", "Volvo"): (7, 100)}


def test_fuel_history_zero_fills(small):
    regs, countries = small
    rows = history.fuel_history(regs, countries).collect()
    aa = [r for r in rows if r.country == "aa"]
    assert len({r.date for r in aa}) == 4
    feb = {r.fuel_type: r.registrations for r in aa if r.date == date(2024, 2, 1)}
    assert feb["Petrol"] == 50 and feb["BEV"] == 0 and feb["HEV"] == 0
    assert {r.last_update for r in aa} == {date(2024, 3, 1)}
    assert [r.date for r in rows if r.country == "bb"] == [date(2024, 2, 1)]


def test_ties_null_make_and_null_fuel(spark, small):
    _, countries = small
    regs = _facts(spark, [
        ("aa", "2024-01-01", "BEV", "Yarra", 10), ("aa", "2024-01-01", "BEV", "Xeno", 10),
        ("aa", "2024-01-01", "BEV", None, 60), ("aa", "2024-01-01", None, "Xeno", 40),
        ("aa", "2023-01-01", "BEV", "Xeno", 5)])
    ranked = makes.top_makes_by_volume(regs, countries, k=2).collect()
    assert [(r.make, r.rank) for r in sorted(ranked, key=lambda r: r.rank)] == [(None, 1), ("Xeno", 2)]
    mix = makes.top_make_fuel_mix(regs, countries, k=2).collect()
    assert {r.make for r in mix} == {"Xeno"}
    assert {r.fuel_type: r.market_share for r in mix} == {"BEV": 20.0, None: 80.0}
    yoy = growth.latest_month_growth(regs, countries).collect()
    assert [(r.fuel_type, r.total, r.share) for r in yoy] == [("BEV", 80.0, 80 / 120 * 100)]
    ranks = makes.monthly_bev_make_ranks(makes.build_top_makers(regs), k=1).collect()
    assert [(r.date.year, r.make) for r in sorted(ranks, key=lambda r: r.date)] == [
        (2023, "Xeno"), (2024, "Xeno")]


def test_window_one_is_identity(small):
    regs, countries = small
    totals = {(r.country, r.date): r.registrations
              for r in history.rolling_monthly_totals(regs, countries, window=1).collect()}
    assert totals[("aa", date(2024, 3, 1))] == 100 and len(totals) == 5
