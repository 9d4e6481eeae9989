"""Checks on the physical plans: pruning, pushdown, broadcast, no Python."""

import contextlib
import io

import pytest

from voltline import jobs
from voltline.plans import history
from voltline.sources.tables import Warehouse

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")

SQL_ONLY = [
    jobs.trailing_year_growth_job, jobs.latest_month_growth_job, jobs.fuel_history_job,
    jobs.fuel_mix_trend_job, jobs.bev_adoption_job, jobs.top_make_fuel_mix_job,
    jobs.top_make_trend_job, jobs.make_market_share_job, jobs.missing_countries_notice_job,
    jobs.s_curve_job, jobs.s_curve_backtest_job, jobs.backtest_error_summary_job,
    jobs.wide_csv_cells_job, jobs.approx_distinct_makes_job,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", SQL_ONLY, ids=[j.__name__ for j in SQL_ONLY])
def test_views_run_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_date_floor_and_columns_reach_the_scan(spark, sf001):
    w = Warehouse(spark, sf001)
    plan = _plan(history.monthly_by_fuel(w.registrations, w.countries))
    scan = [line for line in plan.splitlines() if "monthly_registrations" in line][0]
    assert "GreaterThanOrEqual(date,2018-01-01)" in scan
    assert "make" not in scan.split("ReadSchema")[1] and "loaded_at" not in scan


def test_country_list_is_broadcast(spark, sf001):
    plan = _plan(jobs.monthly_by_fuel_job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_top_k_is_limited_before_the_shuffle(spark, sf001):
    df = jobs.top_makes_by_volume_job(spark, sf001)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_table_prunes_country_partitions(spark, sf001):
    import tempfile
    from voltline.sources.tables import scan_table
    path = tempfile.mkdtemp(prefix="voltline-scan-") + "/facts"
    Warehouse(spark, sf001).registrations.write.partitionBy("country").parquet(path)
    df = scan_table(spark, path, ["germany", "norway"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    filters = [line for line in out.getvalue().splitlines() if line.startswith("PartitionFilters")]
    assert filters and "germany" in filters[0] and "norway" in filters[0]
    assert {r.country for r in df.select("country").distinct().collect()} == {"germany", "norway"}
