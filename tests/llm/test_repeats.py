import random
from dataclasses import replace

import numpy as np
import pytest

from voltline.llm import windows
from voltline.llm.substring_dedup import remove_repeated_words, word_windows
from voltline.llm.suffix_dedup import byte_windows, cut_repeats

SCHEMA = "text string, doc_id long, id string, spans int"


def corpus(seed: int, size: int) -> list[tuple]:
    """Invented documents that share passages, with copies and empty texts."""
    rng = random.Random(seed)
    words = ["a", "bé", "cat", "dogs", "%%", "ee", "ü"]
    passages = [[rng.choice(words) for _ in range(rng.randint(3, size * 3))] for _ in range(6)]
    texts = [None, "", "a", " \n ", "a" * size * 5, "ab" * size * 3]
    for _ in range(40):
        parts = []
        for _ in range(rng.randint(1, 5)):
            part = list(rng.choice(passages)) if rng.random() < 0.5 else rng.choices(words, k=size)
            if rng.random() < 0.4:
                part[rng.randrange(len(part))] = "edit"
            parts += part
        texts.append(rng.choice([" ", "  ", "\n"]).join(parts))
    texts += texts[8:12]
    return [(t, i * 3, "clash", 1) for i, t in enumerate(texts)]


def cut_by_hand(rows, length):
    seen, out = set(), {}
    for text, doc, *_ in sorted(rows, key=lambda r: r[1]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out[doc] = (bytes(b for b, g in zip(data, gone, strict=True) if not g),
                    len(data), sum(gone), runs)
    return out


def words_by_hand(rows, length):
    texts = {doc: (text or "").encode().split() for text, doc, *_ in rows}
    places = {}
    for doc, words in texts.items():
        for i in range(len(words) - length + 1):
            places.setdefault(tuple(words[i:i + length]), []).append((doc, i))
    gone = {(doc, i + j) for found in places.values() if len(found) > 1
            for doc, i in found for j in range(length)}
    return {doc: (b" ".join(w for i, w in enumerate(words) if (doc, i) not in gone).decode(),
                  len(words), sum((doc, i) in gone for i in range(len(words))))
            for doc, words in texts.items()}


@pytest.mark.parametrize(("seed", "length"), [(1, 16), (2, 21), (3, 100)])
def test_cut_repeats_equals_brute_force(spark, seed, length):
    rows = corpus(seed, length // 4)
    got = cut_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5), length=length).collect()
    assert {r.id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == \
        cut_by_hand(rows, length)
    assert len(got) == len(rows)


@pytest.mark.parametrize(("seed", "length"), [(4, 1), (5, 6), (6, 35)])
def test_remove_repeated_words_equals_brute_force(spark, seed, length):
    rows = corpus(seed, length)
    got = remove_repeated_words(spark.createDataFrame(rows, SCHEMA).repartition(5),
                                length=length).collect()
    assert {r.id: (r.kept, r.n_words, r.n_removed) for r in got} == words_by_hand(rows, length)


@pytest.mark.parametrize("seed", [7, 8])
def test_split_anchors_equal_brute_force(spark, monkeypatch, seed):
    monkeypatch.setattr(windows, "ANCHOR_ROWS", 2)
    rows = corpus(seed, 5)
    df = spark.createDataFrame(rows + rows[9:12], SCHEMA).repartition(5)
    assert {r.id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans)
            for r in cut_repeats(df, length=20).collect()} == cut_by_hand(rows, 20)
    assert {r.id: (r.kept, r.n_words, r.n_removed)
            for r in remove_repeated_words(df, length=5).collect()} == words_by_hand(rows, 5)


@pytest.mark.parametrize("kind", [byte_windows(100), word_windows(35)])
def test_a_line_in_many_surroundings_is_not_compared_in_one_task(spark, kind):
    rng = random.Random(9)
    line = " ".join(f"line{i}" for i in range(20))
    rows = [(" ".join([*(str(rng.random()) for _ in range(30)), line,
                       *(str(rng.random()) for _ in range(30))]), i, "", 0) for i in range(3000)]

    def repeats(symbols, starts, groups):
        assert np.bincount(groups).max() <= 1000 * (kind.length - kind.prefix + 1)
        return kind.repeats(symbols, starts, groups)

    found = windows.repeated_windows(spark.createDataFrame(rows, SCHEMA), "doc_id", "text",
                                     replace(kind, repeats=repeats))
    assert found.where("spans IS NOT NULL").count() == (2999 if kind.keep_first else 0)


def test_empty_table_and_repeated_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert cut_repeats(empty).count() == remove_repeated_words(empty).count() == 0
    twice = spark.createDataFrame([("x y z " * 9, 7, "", 0)] * 2 + [("no id", None, "", 0)], SCHEMA)
    assert [r.n_removed for r in cut_repeats(twice, length=50).collect()] == \
        [r.n_removed for r in cut_repeats(twice.limit(1), length=50).collect()] * 2
