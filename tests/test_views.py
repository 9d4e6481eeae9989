import pytest
from tests.conftest import duck
from voltline import jobs


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_approx_distinct_makes_within_five_percent(spark, request, which):
    tables = request.getfixturevalue(which)
    got = {(r.country, r.date): r.n_makes
           for r in jobs.approx_distinct_makes_job(spark, tables).collect()}
    exact = dict(((c, d), n) for c, d, n in duck(tables).sql(
        "SELECT country, date, count(DISTINCT make) FROM monthly_registrations GROUP BY 1, 2"
    ).fetchall())
    assert got.keys() == exact.keys()
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key
