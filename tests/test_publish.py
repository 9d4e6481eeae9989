import json
import os

import pytest

from tests.compare import assert_same
from tests.conftest import duck
from voltline import jobs
from voltline.plans import history
from voltline.sources.tables import Warehouse


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_matches_trend(spark, request, which):
    tables = request.getfixturevalue(which)
    got = jobs.export_fuel_mix_csv_job(spark, tables)
    want = duck(tables).sql(
        f"SELECT country || '_national_car_sales_rw3.csv', date, fuel_type, value "
        f"FROM ({history.FUEL_MIX_TREND_SQL}) t")
    assert_same(got, want, rel=1e-12)


def test_export_writes_one_named_file_per_country(spark, sf001):
    from voltline.plans import publish
    from voltline.session import run_dir
    w = Warehouse(spark, sf001)
    trend = history.fuel_mix_trend(w.registrations, w.countries, window=2, as_share=False)
    out = run_dir(spark, "export-test")
    publish.export_fuel_mix_csv(spark, trend, out, 2)
    local = out.replace("file:", "")
    names = sorted(n for n in os.listdir(local) if not n.startswith("."))
    n_countries = trend.select("country").distinct().count()
    assert len(names) == n_countries
    assert all(n.endswith("_national_car_sales_rw2.csv") for n in names)
    with open(os.path.join(local, names[0])) as f:
        assert f.readline().strip() == "date,fuel_type,value"


def test_documents_round_trip(spark, sf001):
    docs = {(r.country, r.document): json.loads(r.body)
            for r in jobs.publish_api_documents_job(spark, sf001).collect()}
    w = Warehouse(spark, sf001)
    growth_rows = jobs.trailing_year_growth_job(spark, sf001).collect()
    for r in growth_rows:
        doc = docs[(r.country, "table")]
        i = doc["fuel_type"].index(r.fuel_type)
        assert doc["total"][i] == pytest.approx(r.total)
        assert doc["share"][i] == pytest.approx(r.share)
    totals = [docs[k]["total"] for k in docs if k[1] == "table"]
    assert all(t == sorted(t, reverse=True) for t in totals)
    hist = history.fuel_history(w.registrations, w.countries).collect()
    for r in hist[:200]:
        doc = docs[(r.country, "historicals")]
        i = doc["date"].index(r.date.isoformat())
        assert doc[r.fuel_type][i] == pytest.approx(r.registrations)
        assert doc["last_update"] == r.last_update.isoformat()
    assert {k[1] for k in docs} == {"historicals", "top_makers", "table", "table2", "top_makers2"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_top_make_export_matches_trend(spark, request, which):
    from voltline.plans import makes
    tables = request.getfixturevalue(which)
    got = jobs.export_top_make_trend_csv_job(spark, tables)
    want = duck(tables).sql(
        f"SELECT country || '_top_BEV_manufacturers_rw3.csv', date, make, width, registrations "
        f"FROM ({makes.TOP_MAKE_TREND_SQL}) t")
    assert_same(got, want, rel=1e-12)
