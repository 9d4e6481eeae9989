"""Writes to stored tables: what an append reads, and merges that a crash cuts off."""

import datetime
import shutil

import pytest

from tests.compare import assert_same
from tests.conftest import duck
from voltline import jobs
from voltline.plans import publish
from voltline.sources.sinks import append_unique, same_months
from voltline.schema import MAKE_TOTALS
from voltline.streaming import merge
from voltline.streaming.summaries import MONTHLY_TOTALS

MAY, JUNE = datetime.date(2024, 5, 1), datetime.date(2024, 6, 1)


def test_append_reads_only_the_months_and_countries_it_needs(spark, tmp_path):
    table, keys = f"{tmp_path}/makes", ["country", "date", "make", "registrations"]
    rows = lambda *r: spark.createDataFrame([(*x, None) for x in r], MAKE_TOTALS)
    old, new = ("aa", MAY, "X", 1.0), ("aa", JUNE, None, 2.0)
    append_unique(spark, rows(old, ("bb", JUNE, "X", 3.0)), table, keys, MAKE_TOTALS,
                  partition_by=["country"])
    again = rows(old, new, new)
    stored = spark.read.schema(MAKE_TOTALS).parquet(table)
    plan = same_months(stored, again.checkpoint())._jdf.queryExecution().toString()
    assert "dynamicpruning" in plan and "GreaterThanOrEqual(date" in plan
    for expected in (1, 0):
        assert append_unique(spark, again, table, keys, MAKE_TOTALS,
                             partition_by=["country"]).count() == expected
    assert spark.read.parquet(table).count() == 3


def test_a_merge_cut_off_in_its_swap_is_finished_by_the_replay(spark, tmp_path, monkeypatch):
    table, keys = f"{tmp_path}/totals", ["country", "date", "fuel_type"]
    rows = lambda *r: spark.createDataFrame(r, MONTHLY_TOTALS)
    first = rows(("aa", MAY, "BEV", 1.0, 1), ("aa", MAY, None, 2.0, 1), ("bb", MAY, "BEV", 3.0, 1))
    merge.merge_partitions(spark, first, table, keys, MONTHLY_TOTALS, f"{tmp_path}/merged/0")

    def cut_off(*_):
        shutil.rmtree(f"{table}/country=aa")
        raise OSError("lost")

    second = rows(("aa", MAY, "BEV", 5.0, 2))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(merge, "replace_partitions", cut_off)
        merge.merge_partitions(spark, second, table, keys, MONTHLY_TOTALS, f"{tmp_path}/merged/1")
    merge.merge_partitions(spark, second, table, keys, MONTHLY_TOTALS, f"{tmp_path}/merged/1")
    got = {tuple(r) for r in spark.read.schema(MONTHLY_TOTALS).parquet(table)
           .select("country", "fuel_type", "registrations").collect()}
    assert got == {("aa", "BEV", 5.0), ("aa", None, 2.0), ("bb", "BEV", 3.0)}


@pytest.mark.parametrize("job,sql", [
    (jobs.export_market_share_csv_job, publish.EXPORT_MARKET_SHARE_CSV_SQL),
    (jobs.export_s_curve_csv_job, publish.EXPORT_S_CURVE_CSV_SQL)])
def test_downloads_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), duck(sf001).sql(sql))


def test_one_choice_of_make_fuel_and_window(spark, sf001):
    make = spark.read.parquet(f"{sf001}/make_aliases.parquet").selectExpr("max(label)").first()[0]
    found = jobs.make_market_share_job(spark, sf001, make, "Petrol", 1)
    want = duck(sf001).sql(f"""
        SELECT r.country, r.date, 100 * sum(registrations) FILTER (label = '{make}')
               / nullif(sum(registrations), 0) AS mkt_share
        FROM monthly_registrations r JOIN countries c ON r.country = c.country AND has_makes
        LEFT JOIN make_aliases a ON r.make = a.alias
        WHERE fuel_type = 'Petrol' AND r.date >= DATE '{jobs.makes.MAKE_SHARE_START}'
        GROUP BY ALL HAVING count(*) FILTER (label = '{make}') > 0""")
    assert_same(found, want)
