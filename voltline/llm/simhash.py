"""Groups documents whose SimHash fingerprints differ in a few bits only.

Fingerprints within ``BITS`` bits of each other agree in two of five blocks of
bits at least, so they meet in one of ten buckets.  In a bucket, a table of
distances to many reference fingerprints (pivots) discards pairs: the distances
of two close fingerprints to any pivot differ by no more than they do
themselves.  Pairs that the pivots leave are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.common import id_text, on_executors, record_batch, text_chunks, written
from voltline.llm.components import components
from voltline.llm.hashing import BASE, mix
from voltline.llm.windows import _whole_groups

SHINGLE_WORDS = 3
BITS = 3
PIVOTS = mix(np.arange(1, 17, dtype=np.uint64) * np.uint64(BASE))
#: First bit and width of the blocks; two of them must agree.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints of a bucket that are compared in one task; larger buckets are cut
#: into slices, and every pair of slices gets a task.
SLICE = 20_000

PRINT = pa.schema([("id", pa.int64()), ("print", pa.int64())])
LINK = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_hashes(text: bytes, size: int) -> np.ndarray:
    """XXH64 (seed 42) of each run of ``size`` lower-cased words."""
    parts = text.lower().split()
    if not parts:
        return np.zeros(0, np.uint64)
    if len(parts) >= size:
        parts = map(b" ".join, zip(*(parts[i:] for i in range(size)), strict=False))
    else:
        parts = [b" ".join(parts)]
    return np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(42)), np.uint64)


def fingerprint(hashes: np.ndarray) -> int:
    """The bits that are set in over half the hashes."""
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def _fingerprints(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column("text")):
                text = data.tobytes()
                prints = [fingerprint(shingle_hashes(text[a:b], size))
                          for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                yield record_batch(PRINT, id=batch.column("id")[row:end], print=prints)
    return run


def close_groups(prints: np.ndarray, buckets: np.ndarray, bits: int) -> np.ndarray:
    """For each fingerprint, the first one that it is linked to within its bucket.

    ``buckets`` is sorted.  Each is compared with the next, the one after that,
    and so on, while pairs that are linked already are left out.
    """
    prints = prints.view(np.uint64)
    table = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    group = np.arange(len(prints))
    ends = np.searchsorted(buckets, buckets, "right")
    live, step = np.arange(len(prints)), 1
    while len(live := live[live + step < ends[live]]):
        pair = live[group[live] != group[live + step]]
        for pivot in range(len(PIVOTS)):
            pair = pair[np.abs(table[pair, pivot] - table[pair + step, pivot]) <= bits]
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + step]) <= bits]
        for a, b in zip(pair.tolist(), (pair + step).tolist(), strict=True):
            while group[a] != a:
                a = group[a]
            while group[b] != b:
                b = group[b]
            group[max(a, b)] = min(a, b)
        while len(pair) and not np.array_equal(group, up := group[group]):
            group = up
        step += 1
    return group


def _links(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "bucket", 4 << 20):
            nodes = np.asarray(table["id"])
            group = close_groups(np.asarray(table["print"]), np.asarray(table["bucket"]), bits)
            linked = np.flatnonzero(group != np.arange(len(group)))
            yield record_batch(LINK, a=nodes[linked], b=nodes[group[linked]])
    return run


def near_duplicates(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, bits: int = BITS,
                    slice_size: int = SLICE) -> DataFrame:
    """``id, print, component`` for every document.

    ``print`` is the SimHash over runs of ``shingle_words`` lower-cased words (a
    shorter text is one run; one without words has fingerprint zero).  Documents
    are linked if their fingerprints differ in ``bits`` bits (at most 3) or
    fewer; ``component`` is the smallest id that links lead to.
    """
    if not 0 <= bits <= 3:
        raise ValueError("bits must be from 0 to 3")
    on_executors(df.sparkSession)
    prints = written(id_text(df, id_col, text_col)
                     .mapInArrow(_fingerprints(shingle_words), "id long, print long"), "prints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("id"))
    masks = [sum(((1 << width) - 1) << first for first, width in pair)
             for pair in combinations(BLOCKS, 2)]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("print").bitwiseAND(F.lit(signed(m))))
                     for i, m in enumerate(masks)))
    keyed = written(distinct.select("id", "print", F.explode(keys).alias("bucket")), "buckets")
    large = written(keyed.groupBy("bucket").count().where(F.col("count") > slice_size)
                    .select("bucket", F.expr(f"int(ceil(count / {slice_size}))").alias("slices")),
                    "large-buckets")
    part = "pmod(xxhash64(print), slices)"
    sliced = (keyed.join(large, "bucket")
              .select("id", "print", "bucket", F.expr(part).alias("mine"),
                      F.explode(F.expr("sequence(0, slices - 1)")).alias("other"))
              .select("id", "print", F.xxhash64("bucket", F.least("mine", "other"),
                                                F.greatest("mine", "other")).alias("bucket")))
    links = (keyed.join(large, "bucket", "left_anti").select("id", "print", "bucket")
             .unionByName(sliced).repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_links(bits), "a long, b long"))
    found = components(links).withColumnRenamed("node", "id")
    classes = (distinct.join(found, "id", "left")
               .select("print", F.coalesce("component", "id").alias("component")))
    return prints.join(classes, "print").select("id", "print", "component")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
