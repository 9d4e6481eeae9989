"""Compresses vectors to short codes, exactly and in parallel.

Vectors are cut into parts, and each part is replaced by the number of the nearest
entry in its position's codebook.  Codebooks start from the first vectors and move
to the mean of the parts assigned to them, as in k-means, in whole numbers only.

Each task sorts the parts of its vectors along a Hilbert curve and stores them in flat
blocks of neighbours, with every block's bounding box and sum, once.  In each round the
distances between a box and the entries tell which few entries can be nearest to any of
the block's parts.  If there is only one, the block's sum is all that is needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.common import on_executors, record_batch, written
from voltline.llm.topk import whole_numbers
from voltline.operators.joins import checked_broadcast

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: Parts of neighbouring vectors in one block.
BLOCK = 16
#: Vectors that are stored, and compared, together.
ROWS = 16384
#: Components must be smaller than this, so that squared distances fit 64 bits.
LARGEST = 1 << 26
#: Blocks whose distances are worked out at once.
SLICE = 256

STORED = pa.schema([("ids", pa.binary()), ("labels", pa.list_(pa.int64())), ("points", pa.binary()),
                    ("places", pa.binary())])
SUMS = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()),
                  ("total", pa.list_(pa.int64()))])
CODES = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("code", pa.string()),
                   ("error", pa.int64())])


def hilbert_order(points: np.ndarray) -> np.ndarray:
    """Order of points (whole numbers, a row each) along a Hilbert curve."""
    x = (points[:, :63] - points[:, :63].min(axis=0)).astype(np.int64).T
    width = max(int(x.max(initial=0)).bit_length(), 1)
    bits = max(min(width, 63 // len(x)), 1)
    x = list(x >> (width - bits))
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i in range(len(x)):
            turned = x[i] >> bit & 1 == 1
            swap = (x[0] ^ x[i]) & low
            x[i] = np.where(turned, x[i], x[i] ^ swap)
            x[0] = np.where(turned, x[0] ^ low, x[0] ^ swap)
    for i in range(1, len(x)):
        x[i] = x[i] ^ x[i - 1]
    flip = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1 == 1, (1 << bit) - 1, 0)
    key = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for column in x:
            key = key << 1 | ((column ^ flip) >> bit & 1)
    return np.argsort(key, kind="stable")


@dataclass
class Blocks:
    """One part of some vectors: neighbours in blocks, the last one filled up with
    copies of its last point."""

    points: np.ndarray  # blocks x BLOCK x components
    n: int

    def __post_init__(self):
        self.low, self.high = self.points.min(axis=1), self.points.max(axis=1)

    def candidates(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per block, the entries that may be nearest to one of its points before all
        others, in ascending order, and how many there are."""
        below, above = self.low[:, None] - book, book - self.high[:, None]
        nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
        farthest = (np.maximum(-below, -above) ** 2).sum(axis=2)
        possible = nearest <= farthest.min(axis=1, keepdims=True)
        return np.argsort(~possible, axis=1, kind="stable"), possible.sum(axis=1)

    def assign(self, book: np.ndarray, wanted: np.ndarray, listed: np.ndarray, count: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each point of the wanted blocks.

        Entries behind a shorter list are farther away than one on it, so they can't win.
        """
        entry = np.zeros((len(wanted), BLOCK), np.int64)
        least = np.zeros((len(wanted), BLOCK), np.int64)
        order = np.argsort(count[wanted], kind="stable")
        for at in range(0, len(order), SLICE):
            some = order[at:at + SLICE]
            blocks = wanted[some]
            names = listed[blocks, :count[blocks].max()]
            away = sum((self.points[blocks, :, None, c] - book[names, c][:, None]) ** 2
                       for c in range(book.shape[1]))
            first = away.argmin(axis=2)
            least[some] = np.take_along_axis(away, first[..., None], axis=2)[..., 0]
            entry[some] = np.take_along_axis(names, first, axis=1)
        return entry, least

    def sums(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and sum of the points nearest to each entry."""
        number, total = np.zeros(len(book), np.int64), np.zeros(book.shape, np.int64)
        listed, count = self.candidates(book)
        real = np.arange(self.points.shape[0] * BLOCK).reshape(-1, BLOCK) < self.n
        sure, open_ = np.flatnonzero(count == 1), np.flatnonzero(count > 1)
        inside = self.points * real[..., None]
        np.add.at(number, listed[sure, 0], real[sure].sum(axis=1))
        np.add.at(total, listed[sure, 0], inside[sure].sum(axis=1))
        entry, _ = self.assign(book, open_, listed, count)
        np.add.at(number, entry, real[open_])
        np.add.at(total, entry, inside[open_])
        return number, total


def _stored(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, len(batch), ROWS):
                rows = batch.slice(row, ROWS)
                values = np.asarray(rows.column("v").flatten()).reshape(len(rows), parts, -1)
                points, places = [], []
                for part in range(parts):
                    order = hilbert_order(values[:, part])
                    full = np.append(order, np.repeat(order[-1:], -len(order) % BLOCK))
                    points.append(values[full, part].astype(np.int32))
                    places.append(order.astype(np.int32))
                yield record_batch(STORED, ids=[np.asarray(rows.column("id")).tobytes()],
                                   labels=[rows.column("label").to_pylist()],
                                   points=[np.stack(points).tobytes()], places=[np.stack(places).tobytes()])
    return run


def _unpacked(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple]:
    """Ids, labels, every part's blocks and the parts' places, of each stored row."""
    parts, _, size = books.shape
    for row in range(len(batch)):
        ids = np.frombuffer(batch.column("ids")[row].as_py(), np.int64)
        points = np.frombuffer(batch.column("points")[row].as_py(), np.int32).astype(np.int64)
        places = np.frombuffer(batch.column("places")[row].as_py(), np.int32).reshape(parts, -1)
        blocks = [Blocks(p, len(ids)) for p in points.reshape(parts, -1, BLOCK, size)]
        yield ids, batch.column("labels")[row].as_py(), blocks, places


def _sums(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = sent.value
        parts, entries, size = books.shape
        number, total = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for _, _, blocks, _ in _unpacked(batch, books):
                for part, (some, book) in enumerate(zip(blocks, books, strict=True)):
                    n, t = some.sums(book)
                    number[part] += n
                    total[part] += t
        part, entry = np.nonzero(number)
        yield record_batch(SUMS, part=part, entry=entry, n=number[part, entry],
                           total=list(total[part, entry]))
    return run


def _codes(sent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = sent.value
        for batch in batches:
            for ids, labels, blocks, places in _unpacked(batch, books):
                code = np.zeros((len(ids), len(books)), np.uint8)
                error = np.zeros(len(ids), np.int64)
                for part, (some, book) in enumerate(zip(blocks, books, strict=True)):
                    listed, count = some.candidates(book)
                    entry, least = some.assign(book, np.arange(len(listed)), listed, count)
                    code[places[part], part] = entry.ravel()[:len(ids)]
                    error[places[part]] += least.ravel()[:len(ids)]
                text, width = code.tobytes().hex(), 2 * len(books)
                yield record_batch(CODES, id=ids, label=labels, error=error, code=[
                    text[i:i + width] for i in range(0, len(text), width)])
    return run


def encode_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", parts: int = PARTS, entries: int = ENTRIES,
                   rounds: int = ROUNDS, scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """``id, label, code, error`` of every vector, and the codebooks (part, entry, component).

    Components are scaled to whole numbers (``floor(scale * x)``).  A codebook starts as
    that part of the ``entries`` vectors with the smallest ids (at most 256); each round
    moves its entries to the floored mean of the parts nearest to them.  Ties go to the
    entry with the lower number, and entries that nothing is nearest to stay.  ``code`` has
    two hex digits a part, ``error`` is the squared distance to the coded vector.

    Vectors that are null or hold null, infinite, NaN or huge components (from ``LARGEST``
    on, once scaled) take no part, nor do rows without an id.  All vectors must be as long as
    the first one, in equal parts; others take no part either.  Repeated ids are
    coded row by row.
    """
    spark = df.sparkSession
    on_executors(spark)
    rows = (df.select(df[id_col].cast("long").alias("id"), df[label_col].cast("long").alias("label"),
                      whole_numbers(df[vector_col], scale).alias("v"))
            .where("id IS NOT NULL AND v IS NOT NULL").where(F.size("v") > 0)
            .where(F.size("v") % parts == 0).where(F.forall("v", lambda x: F.abs(x) < LARGEST)))
    first = rows.orderBy("id", "v").limit(entries).select("v").toArrow()["v"].to_pylist()
    length = len(first[0]) if first else parts
    first = [v for v in first if len(v) == length]
    books = np.array(first, np.int64).reshape(len(first), parts, length // parts).transpose(1, 0, 2)
    stored = written(rows.where(F.size("v") == length).mapInArrow(
        _stored(parts), "ids binary, labels array<long>, points binary, places binary"), "vectors")
    for _ in range(rounds):
        found = (stored.mapInArrow(_sums(spark.sparkContext.broadcast(books)),
                                   "part int, entry int, n long, total array<long>")
                 .groupBy("part", "entry")  # at most one row an entry comes to the driver
                 .agg(F.sum("n").alias("n"), *[F.sum(F.get("total", F.lit(c))).alias(f"c{c}")
                                               for c in range(books.shape[2])]).toArrow())
        books = books.copy()
        total = np.stack([np.asarray(found[f"c{c}"]) for c in range(books.shape[2])], axis=1)
        books[np.asarray(found["part"]), np.asarray(found["entry"])] = (
            total // np.asarray(found["n"])[:, None])
    codes = stored.mapInArrow(_codes(spark.sparkContext.broadcast(books)),
                              "id long, label long, code string, error long")
    return codes, books


def vector_codes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's code and error, its label's error, and a digest of the codebooks."""
    codes, books = encode_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
    codes = written(codes, "codes")
    labels = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    labels = checked_broadcast(labels.withColumnRenamed("label", "of"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias("vec_id"), "code", "error", "label_error",
                    F.lit(digest).alias("codebooks_sha256")))
