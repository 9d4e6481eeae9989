import random
import re

import pytest

from voltline.llm.decontaminate import benchmark_matches

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return WORD.findall(lower)


def by_hand(docs, items, length):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - length + 1) if w else 0):
            windows.setdefault(tuple(w[i:i + length]), set()).add(item)
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= names
        out[doc] = (len(w), sorted(hit), sorted(found))
    return out


@pytest.mark.parametrize(("length", "block_bytes"), [(10, 1 << 20), (4, 60)])
def test_equals_brute_force(spark, length, block_bytes):
    rng = random.Random(length)
    text = lambda n: " ".join(rng.choices(["The", "a", "é", "x1", "of,", "(b)", "Ü-z"], k=n))
    items = [(str(i), text(rng.choice([2, 9, 10, 30]))) for i in range(12)]
    items += [("20", None), ("21", ""), ("22", "?!"), ("30", items[0][1])]
    docs = [(1, None), (2, ""), (3, "the"), (4, "ab " * 50)]
    for i in range(10, 50):
        part = rng.choice(items)[1] or ""
        docs.append((i, text(rng.randrange(20)) + " " + part[rng.randrange(9):].upper() + " - " + text(5)))
    got = benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                            spark.createDataFrame(items, "item_id string, text string"),
                            length=length, block_bytes=block_bytes).collect()
    assert {r.id: (r.n_words, r.hits, r.items) for r in got} == by_hand(docs, items, length)


def test_longest_match_and_empty_tables(spark):
    item = [f"w{i}" for i in range(30)]
    text = " ".join(["x", *item[8:23], "y", *item[:12]])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    items = spark.createDataFrame([("a", " ".join(item))], "item_id string, text string")
    assert benchmark_matches(docs, items).first().longest == 15
    assert benchmark_matches(docs, items.limit(0)).first().hits == []
    assert benchmark_matches(docs.limit(0), items).count() == 0
