"""Texts and labels are made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa

from voltline.llm.common import text_buffers
from voltline.llm.quality import fit, quality_report, quality_scores, term_vectors

SCHEMA = "doc_id long, text string, id string, label int"


def texts(n, seed=0):
    """Prose is good; capitals, tables, trailing signs and endless repeats are not."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices("aeinorst", k=rng.randint(1, 9)))
    spoil = [lambda w: [x.upper() + "!!" for x in w], lambda w: [x + " |" for x in w],
             lambda w: [x + rng.choice(["###", "%%%"]) for x in w], lambda w: w[:2] * len(w)]
    rows = []
    for i in range(n):
        words = [word() + rng.choice(["", "", ",", "."]) for _ in range(rng.randint(20, 200))]
        good = i % 4 > 0
        rows.append((i, " ".join(words if good else rng.choice(spoil)(words)), int(good)))
    return rows


def test_held_out_accuracy(spark, tmp_path):
    rows = texts(600)
    spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, good) for i, _, good in rows], "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in quality_report(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, *_ in rows)
    assert all(got[i].predicted == int(got[i].score >= 0.3) and 0 <= got[i].score <= 1 for i, *_ in rows)
    held = [got[i].predicted == good for i, _, good in rows if got[i].held_out]
    assert np.mean(held) > 0.97


def test_odd_rows_and_tables(spark):
    docs = spark.createDataFrame([(1, None, "", 0), (2, "", "", 0), (2, " \n", "", 0), (None, "x", "", 0),
                                  (3, "é " * 200_000, "", 0)], SCHEMA)
    labels = spark.createDataFrame([(i, 1) for i in range(9)] + [(1, None), (None, 0)],
                                   "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scores = quality_scores(docs, fit(docs, known)).collect()
        assert sorted(r.id for r in scores) == [1, 2, 2, 3]
        assert all(0 <= r.score <= 1 for r in scores)
    assert quality_scores(docs.limit(0), fit(docs.limit(0), labels)).count() == 0


def test_terms_do_not_depend_on_neighbours():
    rows = [t for _, t, _ in texts(20)] + ["", "a", "b c"]
    together = term_vectors(*text_buffers(pa.array(rows)))
    alone = np.concatenate([term_vectors(*text_buffers(pa.array([t]))) for t in rows])
    assert np.allclose(together, alone)
