import random

import numpy as np
import xxhash

from voltline.llm.components import components
from voltline.llm.simhash import close_groups, near_duplicates

SCHEMA = "doc_id long, text string, print string"


def reference_print(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def reference_components(prints):
    root = {d: d for d in prints}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {d: find(d) for d in prints}


def test_equals_all_pairs(spark):
    rng = random.Random(5)
    rows = [(1, None, "x"), (9, "", "x"), (4, "One", "x"), (5, "two words", "x"), (6, "One", "x")]
    for i in range(10, 160):
        words = rng.choices("abcdefghijklmnop", k=rng.choice([3, 40, 300]))
        for copy in range(rng.choice([1, 1, 4])):
            rows.append((i * 10 + copy, " ".join(words), "x"))
            words[rng.randrange(len(words))] = "Ñ"
    prints = {d: reference_print(t) for d, t, _ in rows}
    expected = {d: (prints[d], c) for d, c in reference_components(prints).items()}
    df = spark.createDataFrame(rows, SCHEMA)
    for slice_size in (20_000, 3):
        got = {r.id: (r.print % 2**64, r.component)
               for r in near_duplicates(df, slice_size=slice_size).collect()}
        assert got == expected
    assert near_duplicates(df.limit(0)).count() == 0


def test_close_groups_links_chains_inside_a_bucket():
    prints = np.array([0, 7, 63, 1 << 40 | 63, 2**62 - 1, 0, 1], np.int64)
    assert close_groups(prints, np.array([1, 1, 1, 1, 1, 2, 2]), 3).tolist() == [0, 0, 0, 0, 4, 5, 5]


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 7), (5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long"))
           .collect()}
    assert got == {i: 100 for i in range(101, 161)} | {7: 3}
