import pytest
from voltline import jobs


def _known_series(spark, ceiling=100.0, n=48):
    import math
    from datetime import date
    rows = []
    for t in range(n):
        d = date(2018 + t // 12, t % 12 + 1, 1)
        total = 10000.0
        rows.append(("kk", d, ceiling / 100.0 * total / (1 + math.exp(4 - 0.1 * t)), total))
    return spark.createDataFrame(rows, "country string, date date, bev double, total double")


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_nonlinear_on_tables(spark, request, which):
    tables = request.getfixturevalue(which)
    rows = jobs.s_curve_nonlinear_job(spark, tables).collect()
    assert rows
    for r in rows:
        assert r.n_points >= 4 and 0 < r.ceiling <= 100 and r.rmse >= 0
