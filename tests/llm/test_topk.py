import random

from pyspark.sql import functions as F

from voltline.llm.topk import top_k


def test_equals_all_products(spark):
    rng = random.Random(8)
    rows = [(i, [rng.choice([0.0, rng.uniform(-2, 2)]) for _ in range(6)], i) for i in range(200)]
    rows += [(i + 200, rows[i][1], 0) for i in range(0, 60, 7)]
    odd = [(300, None, 0), (350, [float("nan")] * 6, 0), (400, [None] * 6, 0), (450, [1.0], 0),
           (460, [float("inf")] * 6, 0), (None, [1.0] * 6, 0)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id int")
    whole = {i: [int(x * 256 // 1) for x in v] for i, v, _ in rows}
    expected = set()
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i)
                        for i, v in whole.items() if i != q)
        expected |= {(q, r, i, -s) for r, (s, i) in enumerate(scores[:5], 1)}
    for block in (2048, 7):
        assert {tuple(r) for r in top_k(df.repartition(3), F.col("vec_id") % 10 == 0,
                                        block=block).collect()} == expected
    assert top_k(df.limit(0), F.lit(True)).count() == 0
    assert top_k(df.where("vec_id < 3"), F.lit(True)).count() == 6


def test_repeated_queries_leave_their_places_to_others(spark):
    rows = [(0, [9.0, 1.0])] * 8 + [(i, [float(i), 1.0]) for i in range(1, 7)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(1)
    got = top_k(df, df.vec_id == 0, k=3).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in got] == [(0, 6), (0, 5), (0, 4)]
