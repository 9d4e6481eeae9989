import hashlib
import math
import random

import numpy as np
import pytest

from voltline.llm.vector_codes import BLOCK, Blocks, encode_vectors, hilbert_order, vector_codes_report

SCHEMA = "vec_id long, embedding array<float>, label int, id string, v int"


def by_hand(rows, parts, entries, rounds):
    kept = sorted((r[0], [math.floor(256 * x) for x in r[1]], r[2]) for r in rows
                  if r[0] is not None and r[1] and all(x is not None and math.isfinite(x) for x in r[1]))
    size = len(kept[0][1]) // parts
    cut = lambda v: [v[i * size:(i + 1) * size] for i in range(parts)]
    books = [[cut(v)[p] for _, v, _ in kept[:entries]] for p in range(parts)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b, strict=True))
    nearest = lambda p, part: min(range(len(books[p])), key=lambda e: (away(books[p][e], part), e))
    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for _, v, _ in kept:
                groups.setdefault(nearest(p, cut(v)[p]), []).append(cut(v)[p])
            for e, members in groups.items():
                books[p][e] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    out = []
    for i, v, label in kept:
        code = [nearest(p, part) for p, part in enumerate(cut(v))]
        error = sum(away(books[p][e], part) for p, (e, part) in enumerate(zip(code, cut(v), strict=True)))
        out.append((i, label, "".join(f"{e:02x}" for e in code), error))
    return out, books


def vectors(seed, n, length):
    """Vectors around a few centres, with ties, and odd rows."""
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 1) for _ in range(length)] for _ in range(5)]
    rows = [(i * 2, [x + rng.choice([0, 0.25, -0.5]) for x in rng.choice(centres)],
             rng.choice([None, 1, 2]), "clash", 0) for i in range(n)]
    nan, inf = float("nan"), float("inf")
    return rows + rows[3:5] + [(1, None, 1, "", 0), (3, [nan] * length, 1, "", 0), (5, [], 1, "", 0),
                               (7, [inf] * length, 1, "", 0), (9, [None] * length, 1, "", 0),
                               (None, [0.0] * length, 1, "", 0)]


@pytest.mark.parametrize(("n", "length", "parts", "entries"), [(300, 32, 16, 64), (40, 6, 2, 64), (90, 12, 4, 3)])
def test_equals_brute_force(spark, n, length, parts, entries):
    rows = vectors(n, n, length)
    codes, books = encode_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), parts=parts,
                                  entries=entries)
    want, want_books = by_hand(rows, parts, entries, 2)
    order = lambda r: (r[0], r[2], str(r[1]))
    assert sorted(map(tuple, codes.collect()), key=order) == sorted(want, key=order)
    assert books.tolist() == want_books


def test_report(spark, tmp_path):
    rows = vectors(1, 200, 16)
    path = str(tmp_path / "embeddings.parquet")
    spark.createDataFrame(rows, SCHEMA).write.parquet(path)
    want, books = by_hand(rows, 16, 64, 2)
    errors = {}
    for _, label, _, error in want:
        errors[label] = errors.get(label, 0) + error
    digest = hashlib.sha256(",".join(str(c) for b in books for e in b for c in e).encode()).hexdigest()
    assert sorted(map(tuple, vector_codes_report(spark, str(tmp_path)).collect())) == \
        sorted((i, code, error, errors[label], digest) for i, label, code, error in want)


def test_hilbert_neighbours_touch():
    for size, bits in ((2, 4), (3, 3)):
        grid = np.stack(np.meshgrid(*[np.arange(1 << bits)] * size), axis=-1).reshape(-1, size)
        steps = np.abs(np.diff(grid[hilbert_order(grid)], axis=0)).sum(axis=1)
        assert (steps == 1).all()


def test_boxes_leave_out_most_entries():
    rng = np.random.default_rng(0)
    points = rng.integers(-200, 200, (8192, 4))
    blocks = Blocks(points[hilbert_order(points)].reshape(-1, BLOCK, 4), 8192)
    _, count = blocks.candidates(rng.integers(-200, 200, (64, 4)))
    assert count.mean() < 32


def test_empty_tables(spark):
    for rows in ([], [(1, None, 1, "", 0)]):
        codes, books = encode_vectors(spark.createDataFrame(rows, SCHEMA))
        assert codes.count() == 0 and books.size == 0
