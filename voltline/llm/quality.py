"""Scores texts for quality by the labels of their nearest neighbours.

A text is a vector of term frequencies.  Terms are three neighbouring characters
by kind (letter, capital, digit, sign ...), hashed words, and how often words come
back.  The strongest directions of the labelled texts' term matrix (latent semantic
analysis) make short vectors of them.  Those of the labelled texts are broadcast;
every text is compared with all of them, and its closest neighbours vote, each by
its similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.common import id_text, on_executors, record_batch, text_chunks
from voltline.llm.hashing import NOT_SPACE, word_codes, words

#: Labelled texts that vote, at most, of each label.
VOTERS = 2000
NEIGHBOURS = 15
#: Length of the latent vectors.
DIMENSIONS = 48
#: Texts that are compared at once.
ROWS = 1024

#: Kinds of characters: white space, small letters, capitals, digits, the signs of
#: prose, the signs of tables and markup, other signs, line feeds.
KINDS = 8
KIND = np.full(256, 6, np.int64)
KIND[[0x20, *range(0x09, 0x0E)]] = 0
KIND[0x61:0x7B] = KIND[0x80:] = 1
KIND[0x41:0x5B] = 2
KIND[0x30:0x3A] = 3
KIND[[ord(c) for c in ".,;:?'\"-()"]] = 4
KIND[[ord(c) for c in "|<>{}[]\\/=_"]] = 5
KIND[0x0A] = 7
SHAPES = KINDS ** 3
HASHED = 512
#: A word's repeats are told apart up to 2 to this power.
REPEATS = 8
TERMS = SHAPES + HASHED + 2 * REPEATS

COUNTS = pa.schema([("id", pa.int64()), ("terms", pa.list_(pa.float32()))])
SCORE = pa.schema([("id", pa.int64()), ("score", pa.float64())])


def _shares(rows: np.ndarray, term: np.ndarray, n: int, terms: int) -> np.ndarray:
    """Root of each term's share in its row, so that all rows weigh the same."""
    counts = np.bincount(rows * terms + term, minlength=n * terms).reshape(n, terms)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def term_vectors(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``TERMS`` values per text; zeros for a text without words."""
    n = len(offsets) - 1
    kind, row = KIND[data], np.repeat(np.arange(n), np.diff(offsets))
    shape = (kind[:-2] * KINDS + kind[1:-1]) * KINDS + kind[2:]
    inside = row[2:] == row[:-2]
    starts, ends, of_row = words(data, offsets, NOT_SPACE)
    word = word_codes(data, starts, ends)
    word_row = np.repeat(np.arange(n), np.diff(of_row))
    order = np.lexsort((word, word_row))  # stable: a word's occurrences in text order
    new = np.ones(len(order), bool)
    new[1:] = (word[order][1:] != word[order][:-1]) | (np.diff(word_row[order]) != 0)
    at = np.arange(len(order))
    nth = at - np.maximum.accumulate(np.where(new, at, 0))
    often = np.minimum(np.log2(nth + 1).astype(np.int64), REPEATS - 1)
    after = np.zeros(len(word), np.int64)  # the same word as the one before
    after[1:] = (word[1:] == word[:-1]) & (word_row[1:] == word_row[:-1])
    return np.concatenate([
        _shares(row[2:][inside], shape[inside], n, SHAPES),
        0.5 * _shares(word_row, (word % np.uint64(HASHED)).astype(np.int64), n, HASHED),
        _shares(word_row[order], often + REPEATS * after[order], n, 2 * REPEATS)],
        axis=1).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@dataclass
class Voters:
    """Labelled latent vectors and the way from terms to such vectors."""

    mean: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    good: np.ndarray
    rate: float

    def __call__(self, terms: np.ndarray) -> np.ndarray:
        """How likely each text is good, from 0 to 1."""
        if not len(self.good):
            return np.full(len(terms), self.rate)
        close = _unit((terms - self.mean) @ self.directions) @ self.vectors.T
        k = min(NEIGHBOURS, close.shape[1])
        nearest = np.argpartition(-close, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(close, nearest, axis=1), 0).astype(np.float64) ** 4
        # One vote for the share of good texts decides where nothing is close.
        return ((weight * self.good[nearest]).sum(axis=1) + 0.1 * self.rate) / (weight.sum(axis=1) + 0.1)


def train(terms: np.ndarray, good: np.ndarray, dimensions: int = DIMENSIONS) -> Voters:
    """Latent vectors of labelled texts; without any, every text scores one half."""
    rate = (good.sum() + 1) / (len(good) + 2)
    if not len(good):
        return Voters(np.zeros(TERMS), np.zeros((TERMS, 0)), np.zeros((0, 0)), good, rate)
    mean = terms.mean(axis=0)
    centred = (terms - mean).astype(np.float64)
    directions = np.linalg.eigh(centred.T @ centred)[1]  # the strongest come last
    chosen = directions[:, ::-1][:, :dimensions].astype(np.float32)
    return Voters(mean, chosen, _unit(centred.astype(np.float32) @ chosen), good.astype(np.float64), rate)


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), ROWS):
            rows = batch.slice(part, ROWS)
            for row, end, data, offsets in text_chunks(rows.column("text")):
                yield record_batch(COUNTS, id=rows.column("id")[row:end],
                                   terms=list(term_vectors(data, offsets)))


def held_out(ids: Column, folds: int = 5) -> Column:
    """The fifth of the documents whose labels are never used, by the CRC-32 of the id."""
    return F.crc32(ids.cast("string").cast("binary")) % folds == 0


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        label_col: str = "quality", voters: int = VOTERS) -> Voters:
    """Learn from labelled documents outside the held-out fold: at most ``voters``
    of each label, chosen by a hash of the id.

    Only their term vectors, of fixed length, come to the driver.  A label that is
    null counts as none; an id that is labelled or stored more than once, as one text.
    """
    on_executors(docs.sparkSession)
    labelled = (labels.select(labels[id_col].cast("long").alias("id"),
                              labels[label_col].cast("int").alias("label"))
                .where("id IS NOT NULL AND label IS NOT NULL").where(~held_out(F.col("id")))
                .groupBy("id").agg(F.min("label").alias("label")))
    chosen = [labelled.where(F.col("label") == value).orderBy(F.xxhash64("id"), "id").limit(voters)
              for value in (1, 0)]
    wanted = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most twice the limit
    terms = (id_text(docs, id_col, text_col).join(wanted.select("id"), "id", "left_semi")
             .mapInArrow(_term_rows, "id long, terms array<float>")
             .groupBy("id").agg(F.min("terms").alias("terms")).join(wanted, "id").toArrow()
             .sort_by("id"))
    return train(np.array(terms["terms"].combine_chunks().flatten(), np.float32).reshape(-1, TERMS),
                 np.array(terms["label"]) == 1)


def _scores(voters):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), ROWS):
                rows = batch.slice(part, ROWS)
                for row, end, data, offsets in text_chunks(rows.column("text")):
                    yield record_batch(SCORE, id=rows.column("id")[row:end],
                                       score=voters.value(term_vectors(data, offsets)))
    return run


def quality_scores(docs: DataFrame, voters: Voters, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """``id, score``: how likely each whole text is a good one, from 0 to 1.

    One row per row of ``docs`` that has an id, repeated ones too.  Null, empty and
    wordless texts are scored like any other, by the texts closest to having no terms.
    """
    on_executors(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(voters)
    return id_text(docs, id_col, text_col).mapInArrow(_scores(sent), "id long, score double")


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality, judged by the labelled documents closest to it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    voters = fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return quality_scores(docs, voters).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))
