"""Scores texts for toxicity with a string-kernel support vector machine.

Two words are alike if they share subsequences of four letters, each counted
less for every letter that it skips; insults with inserted characters, or spelt
with gaps, stay close to the plain ones.  The machine is trained on labelled
texts: a toxic text vouches for its worst word, a clean one for all of its words.
Landmarks (short strings that tell toxic texts from clean ones, and common ones
that don't) span the kernel's space by the Nyström method.

A trained machine is a weighted sum of kernels with the landmarks, and so a single
weight for each possible subsequence.  Scoring looks those up, in time
proportional to the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.common import id_text, on_executors, record_batch, text_chunks

#: Texts of each label that the machine learns from, at most.
TRAINING_TEXTS = 2000
LANDMARKS = 192
LETTERS = 4
#: Longest stretch of letters that a subsequence may span.
SPAN = 6
#: Factor for each skipped letter.
DECAY = 0.5

#: Letters by number: a-z from 1, then bytes beyond ASCII; digits and signs that
#: stand in for letters count as those. 0: white space, -1: skipped.
LETTER = np.full(256, -1, np.int32)
LETTER[[0x20, *range(0x09, 0x0E)]] = 0
LETTER[0x61:0x7B] = LETTER[0x41:0x5B] = np.arange(1, 27)
LETTER[0x80:0xC0] = 27 + np.arange(64) % 4
#: Stands before each word's first letter.
START = 31
#: Letters of a landmark.
LANDMARK = 6
#: Letters whose subsequences are worked out at once.
BLOCK = 1 << 20
#: Words whose features are worked out at once.
WORDS = 2000
for _sign, _letter in zip("013457@$!", "oieastasi", strict=True):
    LETTER[ord(_sign)] = LETTER[ord(_letter)]

SCORE = pa.schema([("id", pa.int64()), ("score", pa.float64())])


@dataclass
class Letters:
    """The letters of some texts in one array, with their words and rows."""

    code: np.ndarray
    word: np.ndarray
    row_of_word: np.ndarray


def letters(data: np.ndarray, offsets: np.ndarray) -> Letters:
    """Signs inside words are skipped; single letters in a row are one spelt-out word."""
    code = LETTER[data]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    gap = code == 0
    gap[offsets[:-1][np.diff(offsets) > 0]] = True
    word = np.cumsum(gap)
    keep = code > 0
    code, word, row = code[keep], word[keep], row[keep]
    if not len(code):
        return Letters(code, word, row)
    new = np.append(True, word[1:] != word[:-1])
    first = np.flatnonzero(new)
    single = np.diff(np.append(first, len(code))) == 1
    joined = np.append(False, single[1:] & single[:-1] & (row[first[1:]] == row[first[:-1]]))
    number = np.cumsum(~joined) - 1
    word = number[np.cumsum(new) - 1]
    begins = first[~joined]
    return Letters(np.insert(code, begins, START).astype(np.uint8),
                   np.insert(word, begins, np.arange(len(begins))).astype(np.int32), row[begins])


def subsequences(text: Letters) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(number of the subsequence, its word, its weight), one pattern of gaps at a time."""
    for first in range(0, len(text.code), BLOCK):
        code = text.code[first:first + BLOCK + SPAN - 1].astype(np.int32)
        word = text.word[first:first + BLOCK + SPAN - 1]
        for places in combinations(range(1, SPAN), LETTERS - 1):
            n = min(len(code) - places[-1], BLOCK)
            if n <= 0:
                continue
            inside = word[:n] == word[places[-1]:places[-1] + n]
            key = code[:n]
            for p in places:
                key = key << 5 | code[p:p + n]
            yield key[inside], word[:n][inside], DECAY ** (places[-1] - LETTERS + 1)


def word_scores(text: Letters, weights: np.ndarray) -> np.ndarray:
    out = np.zeros(len(text.row_of_word))
    for key, word, weight in subsequences(text):
        if len(word):
            part = np.bincount(word - word[0], weights[key]) * weight
            out[word[0]:word[0] + len(part)] += part
    return out


def worst_words(text: Letters, scores: np.ndarray, rows: int) -> np.ndarray:
    """Each row's highest word score (none: minus one)."""
    out = np.full(rows, -np.inf)
    np.maximum.at(out, text.row_of_word, scores)
    return np.where(np.isfinite(out), out, -1.0)


def _joined(texts: list[str]) -> Letters:
    """All texts' letters, worked out a slice at a time."""
    parts, words = [Letters(np.zeros(0, np.uint8), np.zeros(0, np.int32), np.zeros(0, int))], 0
    for row, _, data, offsets in text_chunks(pa.array(texts, pa.large_string())):
        part = letters(data, offsets)
        parts.append(Letters(part.code.astype(np.uint8), (part.word + words).astype(np.int32),
                             part.row_of_word + row))
        words += len(part.row_of_word)
    return Letters(*(np.concatenate([getattr(p, name) for p in parts])
                     for name in ("code", "word", "row_of_word")))


def choose_landmarks(toxic: Letters, clean: Letters, sizes: tuple[int, int], count: int) -> np.ndarray:
    """Strings of ``LANDMARK`` letters, as rows of codes: those that cover the toxic texts
    and are rare in clean ones, then the commonest of clean texts."""

    def grams(text: Letters) -> tuple[np.ndarray, np.ndarray]:
        """Each string and the texts that hold it."""
        found = [np.zeros(0, np.int64)]
        for first in range(0, len(text.code) - LANDMARK + 1, BLOCK):
            code = text.code[first:first + BLOCK + LANDMARK - 1].astype(np.int64)
            word = text.word[first:first + BLOCK + LANDMARK - 1]
            n = len(code) - LANDMARK + 1
            key = np.zeros(n, np.int64)
            for i in range(LANDMARK):
                key = key << 5 | code[i:i + n]
            inside = word[:n] == word[LANDMARK - 1:]
            found.append(np.unique(key[inside] << 24 | text.row_of_word[word[:n][inside]]))
        pairs = np.unique(np.concatenate(found))
        return pairs >> 24, pairs & (1 << 24) - 1

    keys, rows = grams(toxic)
    other, tally = np.unique(grams(clean)[0], return_counts=True)
    found, at, support = np.unique(keys, return_inverse=True, return_counts=True)
    common = np.zeros(len(found))
    if len(other):
        place = np.minimum(np.searchsorted(other, found), len(other) - 1)
        common = np.where(other[place] == found, tally[place], 0)
    telling = (support / sizes[0]) > 5 * (common + 1) / (sizes[1] + 1)
    covered, chosen = np.zeros(sizes[0], int), []
    while len(chosen) < count * 2 // 3:
        use = (covered[rows] < 4) & telling[at]
        gain = np.bincount(at[use], minlength=len(found))
        best = int(np.argmax(gain)) if len(gain) else 0
        if not len(gain) or gain[best] < 2:
            break
        chosen.append(found[best])
        telling[best] = False
        covered[rows[at == best]] += 1
    chosen += list(other[np.argsort(-tally, kind="stable")][:count - len(chosen)])
    keys = np.array(sorted({*chosen}), np.int64)
    return np.stack([keys >> 5 * i & 31 for i in range(LANDMARK - 1, -1, -1)], axis=1).astype(np.int32)


class Kernel:
    """Nyström features of words for given landmarks."""

    def __init__(self, landmarks: np.ndarray):
        count, size = landmarks.shape
        text = Letters(landmarks.ravel(), np.repeat(np.arange(count), size), np.arange(count))
        parts = list(subsequences(text))
        keys = np.concatenate([k for k, _, _ in parts])
        self.keys = np.unique(keys)
        self.table = np.zeros((count, len(self.keys)))
        for key, word, weight in parts:
            np.add.at(self.table, (word, np.searchsorted(self.keys, key)), weight)
        self.table /= np.linalg.norm(self.table, axis=1, keepdims=True)
        values, vectors = np.linalg.eigh(self.table @ self.table.T)
        good = values > 1e-6
        self.root = vectors[:, good] / np.sqrt(values[good])

    def features(self, text: Letters, words: np.ndarray) -> np.ndarray:
        """Features of some of the text's words."""
        project = self.table.T @ self.root
        out = []
        for first in range(0, len(words), WORDS):
            some = words[first:first + WORDS]
            place = np.full(len(text.row_of_word), -1)
            place[some] = np.arange(len(some))
            at = np.flatnonzero(place[text.word] >= 0)
            at = at[np.argsort(place[text.word[at]], kind="stable")]
            part = Letters(text.code[at], place[text.word[at]], some)
            found = np.zeros(len(some) * len(self.keys))
            for key, word, weight in subsequences(part):
                column = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                use = self.keys[column] == key
                found += weight * np.bincount(word[use] * len(self.keys) + column[use],
                                              minlength=len(found))
            out.append(found.reshape(len(some), -1) @ project)
        return np.concatenate(out)

    def weights(self, solution: np.ndarray) -> np.ndarray:
        """One weight for each possible subsequence."""
        out = np.zeros(1 << 5 * LETTERS)
        out[self.keys] = solution @ self.root.T @ self.table
        return out


def support_vectors(x: np.ndarray, y: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton's method; the last weight
    is the threshold's."""
    x = np.append(x, np.ones((len(x), 1), x.dtype), axis=1)
    w = np.zeros(x.shape[1])
    for _ in range(30):
        slack = 1 - y * (x @ w)
        on = slack > 0
        xs = x[on] * cost[on, None]
        step = np.linalg.solve(np.eye(len(w)) + xs.T @ x[on], w - xs.T @ (slack[on] * y[on]))
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn scores into probabilities."""
    y = np.where(y, (y.sum() + 1) / (y.sum() + 2), 1 / ((~y).sum() + 2))
    a = np.stack([x, np.ones(len(x))], axis=1)
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), a.T @ (p - y))
        w = w - np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


@dataclass
class Machine:
    weights: np.ndarray
    slope: float
    offset: float

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        text = letters(data, offsets)
        worst = worst_words(text, word_scores(text, self.weights), len(offsets) - 1)
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def train(toxic: list[str], clean: list[str], landmarks: int = LANDMARKS, rounds: int = 3) -> Machine:
    """Fit the machine; without texts of both labels, every text scores their share."""
    rate = (len(toxic) + 1) / (len(toxic) + len(clean) + 20)
    constant = Machine(np.zeros(1 << 5 * LETTERS), 0.0, float(np.log(rate / (1 - rate))))
    bad, good = _joined(toxic), _joined(clean)
    if not len(bad.code) or not len(good.code):
        return constant
    chosen = choose_landmarks(bad, good, (len(toxic), len(clean)), landmarks)
    if not len(chosen):
        return constant
    kernel = Kernel(chosen)
    rng = np.random.default_rng(0)
    # To begin with, a word counts by the unbroken subsequences that only toxic texts have.
    weights = np.zeros(1 << 5 * LETTERS)
    seen = [np.zeros(len(weights)) for _ in range(2)]
    for text, size, into in ((bad, len(toxic), seen[0]), (good, len(clean), seen[1])):
        for key, word, weight in subsequences(text):
            if weight == 1:
                pairs = np.unique(key.astype(np.int64) << 32 | text.row_of_word[word])
                into += np.bincount(pairs >> 32, minlength=len(into)) / size
    weights = np.clip(np.log((seen[0] + 2e-3) / (seen[1] + 2e-3)), -1, 3)
    for _ in range(rounds):
        scores = word_scores(bad, weights)
        order = np.lexsort((-scores, bad.row_of_word))
        worst = order[np.append(True, np.diff(bad.row_of_word[order]) != 0)]
        scores = word_scores(good, weights)
        hard = np.argsort(-scores, kind="stable")[:4000]
        others = np.unique(np.append(hard, rng.integers(0, len(scores), 4000)))
        x = np.concatenate([kernel.features(bad, worst), kernel.features(good, others)])
        y = np.append(np.ones(len(worst)), -np.ones(len(others)))
        solution = support_vectors(x, y, np.where(y > 0, len(others) / len(worst), 1.0))
        weights = kernel.weights(solution[:-1])
    raw = np.append(worst_words(bad, word_scores(bad, weights), len(toxic)),
                    worst_words(good, word_scores(good, weights), len(clean)))
    slope, offset = logistic(raw, np.arange(len(raw)) < len(toxic))
    return Machine(weights, slope, offset)


def held_out(ids: Column, folds: int = 5) -> Column:
    """The fifth of the documents that training never sees, by the CRC-32 of the id."""
    return F.crc32(ids.cast("string").cast("binary")) % folds == 0


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "toxic", training_texts: int = TRAINING_TEXTS) -> Machine:
    """Train on labelled documents outside the held-out fold: at most
    ``training_texts`` of each label, chosen by a hash of the id."""
    labelled = (labels.select(labels[id_col].cast("long").alias("id"),
                              labels[label_col].cast("int").alias("label"))
                .where("id IS NOT NULL AND label IS NOT NULL").where(~held_out(F.col("id"))))
    chosen = [labelled.where(F.col("label") == value).orderBy(F.xxhash64("id")).limit(training_texts)
              for value in (1, 0)]
    wanted = F.broadcast(chosen[0].unionByName(chosen[1]).distinct())  # at most twice the limit
    rows = id_text(docs, id_col, text_col).join(wanted, "id").select("id", "label", "text").collect()
    rows.sort()
    return train([r.text for r in rows if r.label == 1], [r.text for r in rows if r.label == 0])


def _scores(machine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column("text")):
                yield record_batch(SCORE, id=batch.column("id")[row:end],
                                   score=machine.value(data, offsets))
    return run


def toxicity_scores(docs: DataFrame, machine: Machine, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``id, score``: how likely each whole text is toxic, from 0 to 1.

    Null, empty and wordless texts score as the least toxic word does.
    """
    on_executors(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(machine)
    return id_text(docs, id_col, text_col).mapInArrow(_scores(sent), "id long, score double")


def _clean_rows(machine, text_col: str, limit: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).fill_null("")
            scores = [machine.value(data, offsets) for _, _, data, offsets in text_chunks(texts)]
            if scores:
                yield batch.filter(pa.array(np.concatenate(scores) < limit))
    return run


def without_toxic(docs: DataFrame, machine: Machine, text_col: str = "text",
                  limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""
    on_executors(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(machine)
    return docs.mapInArrow(_clean_rows(sent, text_col, limit), docs.schema)


def toxicity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, by a machine trained on the labelled ones."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    machine = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity_scores(docs, machine).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
