import pytest

from tests.compare import assert_same
from tests.conftest import duck
from voltline import jobs
from voltline.plans import growth

CASES = [
    (jobs.trailing_year_growth_job, growth.TRAILING_YEAR_GROWTH_SQL),
    (jobs.latest_month_growth_job, growth.LATEST_MONTH_GROWTH_SQL),
    (jobs.recent_periods_job, growth.RECENT_PERIODS_SQL),
    (jobs.monthly_yoy_by_fuel_job, growth.MONTHLY_YOY_BY_FUEL_SQL),
    (jobs.country_scorecard_job, growth.COUNTRY_SCORECARD_SQL),
]


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    tables = request.getfixturevalue(which)
    assert_same(job(spark, tables), duck(tables).sql(sql))
