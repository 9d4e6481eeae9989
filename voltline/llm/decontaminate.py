"""Finds passages of benchmark items in training documents.

Every task sorts the suffixes of its shard of the documents (a suffix array, cut
off at the window's length) and looks up each suffix of the benchmark in it by
binary search.  Words outside the benchmark's vocabulary end a match, so only
suffixes that begin with enough known words are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm import hashing
from voltline.llm.common import id_text, on_executors, record_batch, text_buffers, text_chunks
from voltline.llm.hashing import words

WINDOW_WORDS = 10
#: Benchmark text that is broadcast at once; a larger benchmark takes several blocks.
BLOCK_BYTES = 16 << 20

#: Words are runs of digits, letters a-z and characters beyond ASCII.
WORD_BYTES = np.zeros(256, bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32

HITS = pa.schema([("id", pa.int64()), ("n_words", pa.int64()), ("hits", pa.list_(pa.int64())),
                  ("items", pa.list_(pa.string())), ("longest", pa.int64())])


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lower-cased words' codes and their offsets per row."""
    data = LOWER[data]
    starts, ends, rows = words(data, offsets, WORD_BYTES)
    return hashing.word_codes(data, starts, ends), rows


class Suffixes:
    """Sorted suffixes of a shard, each cut off after ``depth`` words.

    Word numbers (from 1; 0 ends a match) are packed into as few integer keys
    as they need.
    """

    def __init__(self, depth: int, vocabulary: int):
        self.bits = int(vocabulary + 1).bit_length()
        self.per, self.depth = 63 // self.bits, depth

    def keys(self, numbers: np.ndarray, at: np.ndarray) -> list[np.ndarray]:
        """Keys of the suffixes that start ``at``; ``numbers`` goes on for ``depth`` more."""
        out = []
        for first in range(0, self.depth, self.per):
            key = np.zeros(len(at), np.int64)
            for i in range(first, min(first + self.per, self.depth)):
                key = key << self.bits | numbers[at + i]
            out.append(key)
        return out

    def build(self, numbers: np.ndarray, least: int) -> None:
        """Sort the suffixes that begin with at least ``least`` known words."""
        known = np.append(0, np.cumsum(numbers > 0))
        at = np.flatnonzero(known[least:len(numbers) - self.depth + least + 1]
                            - known[:len(numbers) - self.depth + 1] == least)
        keys = self.keys(numbers, at)
        order = np.lexsort(keys[::-1])
        self.at, self.sorted = at[order], [k[order] for k in keys]

    def place(self, wanted: list[np.ndarray], after: bool) -> np.ndarray:
        """How many suffixes sort before each wanted one (``after``: or equal it)."""
        low = np.zeros(len(wanted[0]), np.int64)
        high = np.full(len(wanted[0]), len(self.at))
        while (open_ := low < high).any():
            mid = np.minimum((low + high) // 2, len(self.at) - 1)
            less, equal = np.zeros(len(low), bool), np.ones(len(low), bool)
            for have, want in zip(self.sorted, wanted, strict=True):
                less |= equal & (have[mid] < want)
                equal &= have[mid] == want
            right = (less | equal if after else less) & open_
            low, high = np.where(right, mid + 1, low), np.where(right | ~open_, high, mid)
        return low


class Benchmark:
    """A block of benchmark items, ready to be looked up in shards."""

    def __init__(self, items: list[tuple[str, str]], length: int):
        self.names = np.array([i for i, _ in items], object)
        texts = pa.array([t for _, t in items], pa.string())
        codes, rows = word_codes(*text_buffers(texts))
        self.vocabulary, numbers = np.unique(codes, return_inverse=True)
        self.length = length
        sizes = np.diff(rows)
        count = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
        self.item = np.repeat(np.arange(len(sizes)), count)
        self.nth = np.arange(len(self.item)) - np.repeat(np.cumsum(count) - count, count)
        self.size = np.minimum(sizes, length)[self.item]
        self.least = int(self.size.min()) if len(self.size) else 1
        order = self.order()
        numbers = np.append(numbers + 1, np.zeros(length, np.int64))
        at = rows[self.item] + self.nth
        inside = np.arange(length) < self.size[:, None]
        window = numbers[at[:, None] + np.arange(length)]
        flat = np.arange(len(at)) * length
        self.low = order.keys(np.where(inside, window, 0).ravel(), flat)
        self.high = order.keys(np.where(inside, window, (1 << order.bits) - 1).ravel(), flat)

    def order(self) -> Suffixes:
        return Suffixes(self.length, len(self.vocabulary))

    def find(self, codes: np.ndarray, rows: np.ndarray
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places of matches: window's number, row of the shard, word in the row."""
        none = np.zeros(0, np.int64)
        if not len(self.item) or not len(codes):
            return none, none, none
        number = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        number = np.where(self.vocabulary[number] == codes, number + 1, 0)
        row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
        gap = self.length  # so many ends of matches between rows
        spread = np.zeros(len(codes) + gap * len(rows), np.int64)
        spread[np.arange(len(codes)) + gap * row] = number
        suffixes = self.order()
        suffixes.build(spread, self.least)
        if not len(suffixes.at):
            return none, none, none
        first, last = suffixes.place(self.low, False), suffixes.place(self.high, True)
        found = last - first
        window = np.repeat(np.arange(len(found)), found)
        nth = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
        at = suffixes.at[first[window] + nth]
        bases = rows[:-1] + gap * np.arange(len(rows) - 1)
        hit = np.searchsorted(bases, at, "right") - 1
        return window, hit, at - bases[hit]

    def longest(self, window: np.ndarray, row: np.ndarray, word: np.ndarray, rows: int
                ) -> np.ndarray:
        """Words in each row's longest verbatim match: windows that follow each
        other in both texts belong to one match."""
        out = np.zeros(rows, np.int64)
        if len(window):
            item, shift = self.item[window], word - self.nth[window]
            order = np.lexsort((word, shift, item, row))
            key = np.stack([row, item, shift, word])[:, order]
            goes_on = (key[:3, 1:] == key[:3, :-1]).all(axis=0) & (key[3, 1:] == key[3, :-1] + 1)
            new = np.flatnonzero(np.append(True, ~goes_on))
            runs = np.diff(np.append(new, len(order)))
            np.maximum.at(out, key[0, new], runs - 1 + self.size[window[order[new]]])
        return out


def _matches(block):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tests: Benchmark = block.value
        for batch in batches:
            ids = batch.column("id")
            for first, end, data, offsets in text_chunks(batch.column("text")):
                codes, rows = word_codes(data, offsets)
                window, row, word = tests.find(codes, rows)
                order = np.argsort(row, kind="stable")
                window, row, word = window[order], row[order], word[order]
                cut = np.searchsorted(row, np.arange(end - first + 1))
                hits: list = [[]] * (end - first)
                items: list = [[]] * (end - first)
                for r in np.unique(row):
                    mine = slice(cut[r], cut[r + 1])
                    size = tests.size[window[mine]]
                    nth = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                    hits[r] = np.unique(np.repeat(word[mine], size) + nth)
                    items[r] = list(tests.names[np.unique(tests.item[window[mine]])])
                yield record_batch(HITS, id=ids[first:end], n_words=np.diff(rows), hits=hits,
                                   items=items,
                                   longest=tests.longest(window, row, word, end - first))
    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", length: int = WINDOW_WORDS,
                      block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``id, n_words, hits, items, longest`` for every document.

    A window is ``length`` consecutive words of an item, or the whole item if it
    has fewer.  ``hits`` numbers the document's words inside occurrences of
    windows, ``items`` lists the items they come from, as sorted strings, and
    ``longest`` is the longest verbatim match in words.  Case (A-Z) and
    punctuation don't count.  Texts that are null have no words; an item without
    an id or without words matches nothing.
    """
    spark = docs.sparkSession
    on_executors(spark)
    docs = id_text(docs, id_col, text_col)
    items = (benchmark.select(benchmark[item_col].cast("string").alias("item"),
                              benchmark[item_text_col].cast("string").alias("text"))
             .where("item IS NOT NULL AND text IS NOT NULL"))
    size = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = size // block_bytes + 1
    out = None
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == b).collect()
        tests = spark.sparkContext.broadcast(Benchmark([(r.item, r.text) for r in part], length))
        found = docs.mapInArrow(_matches(tests), "id long, n_words long, hits array<long>, "
                                                 "items array<string>, longest long")
        out = found if out is None else out.unionByName(found.where("size(hits) > 0"))
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    return out.groupBy("id").agg(F.max("n_words").alias("n_words"), merged("hits"),
                                 merged("items"), F.max("longest").alias("longest"))


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how much of it is benchmark text and from which items."""
    found = benchmark_matches(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                              spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.selectExpr("id AS doc_id", "n_words", "CAST(size(hits) AS BIGINT) AS n_hit",
                            "CAST(size(items) AS BIGINT) AS n_items",
                            "sha2(CAST(array_join(items, ',') AS BINARY), 256) AS items_sha256",
                            "size(hits) > 0 AS contaminated", "longest")
