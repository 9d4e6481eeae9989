import pytest

from tests.compare import assert_same
from tests.conftest import duck
from voltline import jobs
from voltline.plans import makes

CASES = [
    (jobs.build_top_makers_job, makes.BUILD_TOP_MAKERS_SQL),
    (jobs.latest_top_makers_job, makes.LATEST_TOP_MAKERS_SQL),
    (jobs.monthly_bev_make_ranks_job, makes.MONTHLY_BEV_MAKE_RANKS_SQL),
    (jobs.top_makes_by_volume_job, makes.TOP_MAKES_BY_VOLUME_SQL),
    (jobs.top_make_fuel_mix_job, makes.TOP_MAKE_FUEL_MIX_SQL),
    (jobs.top_bev_make_series_job, makes.TOP_BEV_MAKE_SERIES_SQL),
    (jobs.ever_top_make_series_job, makes.EVER_TOP_MAKE_SERIES_SQL),
    (jobs.top_make_trend_job, makes.TOP_MAKE_TREND_SQL),
    (jobs.make_fuel_shares_job, makes.MAKE_FUEL_SHARES_SQL),
    (jobs.make_market_share_job, makes.MAKE_MARKET_SHARE_SQL),
    (jobs.missing_countries_notice_job, makes.MISSING_COUNTRIES_NOTICE_SQL),
    (jobs.resolve_make_aliases_job, makes.RESOLVE_MAKE_ALIASES_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables).sql(sql))


def test_resolving_twice_equals_once(spark, odd):
    from voltline.sources.tables import Warehouse
    w = Warehouse(spark, odd)
    once = makes.resolve_make_aliases(w.registrations, w.make_aliases)
    twice = makes.resolve_make_aliases(once, w.make_aliases)
    assert once.count() == w.registrations.count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
