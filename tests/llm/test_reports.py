"""Every report over a small folder of tables, against brute force."""

import base64
import os
import random
import zlib
from hashlib import sha1, sha256
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import test_decontaminate, test_repeats, test_simhash
from voltline.llm import (bpe, decontaminate, html_text, simhash, substring_dedup, suffix_dedup,
                          token_files, topk, toxicity, warc)


def texts() -> dict[int, str | None]:
    """Invented documents: passages that repeat, near and exact copies, and odd ones."""
    rng = random.Random(12)
    word = lambda: "".join(rng.choices("aeinrstloé", k=rng.randint(1, 9)))
    passages = [" ".join(word() for _ in range(n)) for n in (12, 40, 60)]
    out = {3: None, 5: "", 6: " \n ", 8: "one", 9: "one", 12: "Ab " * 700}
    for i in range(20, 60):
        out[i] = " ".join([*(word() for _ in range(rng.randint(5, 90))), rng.choice(passages),
                           *(word() for _ in range(rng.randint(0, 30)))])
    out[60], out[61] = out[20], out[21].replace(" ", "  ", 1).upper()
    return out


PAGES = [(1, "<p>a</p>"), (2, None), (3, "<p>a</p>"), (4, ""), (5, "WARC/1.1\r\n\r\n<p>é"), (9, "<p>a</p>")]


@pytest.fixture(scope="module")
def docs():
    return texts()


@pytest.fixture(scope="module")
def items(docs):
    return [("b", " ".join(docs[30].split()[3:16])), ("a", docs[31]), ("10", "one"), ("c", None)]


@pytest.fixture(scope="module")
def tables(spark, docs, items, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")

    write("documents", [(d, t, "en", "web") for d, t in docs.items()],
          "doc_id long, text string, lang string, source string")
    write("benchmark", items, "item_id string, text string")
    write("pages", [(p, f"http://x/{p}", h) for p, h in PAGES], "page_id long, url string, html string")
    write("labels", [(d, int(d % 3 == 0)) for d in docs], "doc_id long, toxic int")
    write("embeddings", [(i, [i % 7 - 3.3, i / 50, 0.0]) for i in range(0, 300, 5)] + [(301, None)],
          "vec_id long, embedding array<double>")
    return folder


def rows(df, *columns):
    found = [tuple(r) for r in df.select(*columns).collect()]
    assert len({r[0] for r in found}) == len(found) or columns[0] == "query_id"
    return {r[0]: r[1:] for r in found}


def hexed(text: str | bytes) -> str:
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def test_near_duplicates(spark, tables, docs):
    prints = {d: test_simhash.reference_print(t) for d, t in docs.items()}
    groups = test_simhash.reference_components(prints)
    assert rows(simhash.near_duplicate_report(spark, tables), "doc_id", "fingerprint", "component_id") == {
        d: (f"{p:016x}", groups[d]) for d, p in prints.items()}


def test_archive(spark, tables):
    payloads = {p: (h or "").encode() for p, h in PAGES}
    want = {}
    for page, payload in payloads.items():
        newest = max(p for p, other in payloads.items() if other == payload)
        want[page] = (len(payload), base64.b32encode(sha1(payload).digest()).decode(),
                      *(("response", None) if page == newest else ("revisit", newest)))
    assert rows(warc.archive_report(spark, tables), "page_id", "payload_bytes", "payload_digest",
                "record_type", "refers_to") == want


def test_repeated_passages(spark, tables, docs):
    pairs = [(t, d) for d, t in docs.items()]
    cut = test_repeats.cut_by_hand(pairs, 100)
    assert any(removed for _, _, removed, _ in cut.values())
    assert rows(suffix_dedup.repeated_bytes_report(spark, tables), "doc_id", "n_bytes", "n_removed",
                "n_spans", "kept_sha256") == {d: (*c[1:], hexed(c[0])) for d, c in cut.items()}
    kept = test_repeats.words_by_hand(pairs, 35)
    assert any(removed for _, _, removed in kept.values())
    assert rows(substring_dedup.repeated_words_report(spark, tables), "doc_id", "n_words", "n_removed",
                "kept_sha256") == {d: (*k[1:], hexed(k[0])) for d, k in kept.items()}


def test_tokens(spark, tables, docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    library.no_truncation()
    library.no_padding()
    ids = {d: library.encode(docs[d] or "", add_special_tokens=False).ids for d in sorted(docs)}
    assert rows(bpe.encoding_report(spark, tables), "doc_id", "n_tokens", "ids_sha256", "decoded_sha256") == {
        d: (len(i), hexed(" ".join(map(str, i))), hexed(library.decode(i, skip_special_tokens=False)))
        for d, i in ids.items()}
    start, want = 0, {}
    for d, i in ids.items():
        want[d] = (start, len(i) + 1, zlib.crc32(np.array([*i, 1], "<u4").tobytes()))
        start += len(i) + 1
    assert rows(token_files.token_files_report(spark, tables), "doc_id", "start", "n_tokens",
                "ids_crc32") == want


def test_contamination(spark, tables, docs, items):
    found = test_decontaminate.by_hand(docs.items(), items, 10)
    assert sum(bool(hits) for _, hits, _ in found.values()) > 3
    assert rows(decontaminate.contamination_report(spark, tables), "doc_id", "n_words", "n_hit", "n_items",
                "items_sha256", "contaminated") == {
        d: (n, len(hits), len(names), hexed(",".join(names)), bool(hits))
        for d, (n, hits, names) in found.items()}


def test_page_text(spark, tables):
    assert rows(html_text.page_text_report(spark, tables), "page_id", "url", "text", "n_chars") == {
        p: (f"http://x/{p}", t, len(t)) for p, t in
        [(1, "a"), (2, ""), (3, "a"), (4, ""), (5, "WARC/1.1\né"), (9, "a")]}


def test_nearest_vectors(spark, tables):
    whole = {i: [int(x * 256 // 1) for x in (i % 7 - 3.3, i / 50, 0.0)] for i in range(0, 300, 5)}
    want = set()
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i)
                        for i, v in whole.items() if i != q)
        want |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in topk.nearest_vectors_report(spark, tables).collect()} == want


def test_toxicity(spark, tables, docs):
    found = rows(toxicity.toxicity_report(spark, tables), "doc_id", "held_out", "score", "predicted")
    assert found.keys() == docs.keys()
    for d, (held_out, score, predicted) in found.items():
        assert held_out == (zlib.crc32(str(d).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == int(score >= 0.5)


def test_string_kernel_equals_enumeration():
    def shared(word: list[int]) -> dict[tuple[int, ...], float]:
        out = {}
        for places in combinations(range(len(word)), toxicity.LETTERS):
            if (span := places[-1] - places[0]) < toxicity.SPAN:
                key = tuple(word[p] for p in places)
                out[key] = out.get(key, 0) + toxicity.DECAY ** (span + 1 - toxicity.LETTERS)
        return out

    def kernel(a: dict, b: dict) -> float:
        return sum(weight * b.get(key, 0) for key, weight in a.items())

    words = ["blorfid", "bl-orxfid", "zwackel", "aaaaaaaaa", "no"]  # invented
    code = [[toxicity.START, *(ord(c) - 96 for c in w if c != "-")] for w in words]
    landmarks = np.array([[2, 12, 15, 18, 6, 9], [26, 23, 1, 3, 11, 5], [1] * 6], np.int32)
    data = " ".join(words).encode()
    text = toxicity.letters(np.frombuffer(data, np.uint8), np.array([0, len(data)]))
    machine = toxicity.Kernel(landmarks)
    marks = [shared(list(mark)) for mark in landmarks]
    want = np.array([[kernel(shared(c), m) / kernel(m, m) ** 0.5 for m in marks] for c in code])
    # The features of the landmarks themselves are the kernel matrix times the root.
    own = machine.table @ machine.table.T @ machine.root
    assert machine.features(text, np.arange(len(words))) @ own.T == pytest.approx(want)
    weights = machine.weights(np.arange(1.0, machine.root.shape[1] + 1))
    assert toxicity.word_scores(text, weights) == pytest.approx(
        want @ machine.root @ np.arange(1.0, machine.root.shape[1] + 1))
