"""Finds fixed-length windows that occur more than once in a corpus.

Shuffling every window would multiply the corpus, so each window is filed
under one *anchor*: the run of ``prefix`` symbols inside it with the smallest
fingerprint.  Equal windows choose equal anchors at equal places.  Windows
that follow each other mostly share their anchor and travel as one row (a
*stretch*), which holds fingerprints and places only.

1. Stretches meet by anchor.  Where a whole stretch occurs again, all of its
   windows repeat.  Where an anchor has one kind of stretch only, no other
   window can match.
2. What is left, one stretch of each kind where an anchor has several kinds
   (the edges of shared passages), travels with its symbols to be compared
   window by window; the caller says how.
3. An anchor with more kinds than a task should hold is split further: its
   windows are filed one by one under their whole length.  Equal ones are
   counted before they travel, so no group grows with the corpus.

A stretch occurs about once per document, so that even a passage which all
documents hold is a small share of the rows of a partition.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltline.llm.common import id_text, on_executors, record_batch, text_chunks, written
from voltline.llm.hashing import BASE, Runs, mix

STRETCH = pa.schema([("anchor", pa.int64()), ("stretch", pa.int64()),
                     ("id", pa.int64()), ("span", pa.int64()), ("known", pa.bool_())])
EDGES = pa.schema([("anchor", pa.int64()), ("id", pa.int64()), ("span", pa.int64()),
                   ("symbols", pa.binary()), ("whole", pa.int64())])
SPAN = pa.schema([("id", pa.int64()), ("span", pa.int64())])
#: A span is the first window's start times this, plus the number of windows.
SPAN_BASE = 1 << 12
#: Symbols compared at once in a task, unless one anchor alone has more.
COMPARE_BYTES = 4 << 20
#: Stretches of one anchor that are compared in one task; with more, the anchor is split.
ANCHOR_ROWS = 1000


@dataclass(frozen=True)
class Windows:
    """``length`` symbols a window, ``prefix`` symbols an anchor.

    ``codes(bytes, offsets)`` gives the symbols' 64-bit codes and their
    offsets per row; ``raw`` the symbols that are sent to be compared.
    ``repeats(codes, starts, groups)`` gets the symbols, the starts of windows
    in text order and their anchors' numbers, and tells which windows repeat.
    """

    length: int
    prefix: int
    codes: Callable
    raw: Callable
    raw_type: type
    repeats: Callable
    keep_first: bool


def _leftmost_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its leftmost minimum."""
    low, at, reach = values, np.arange(len(values), dtype=np.int32), 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = low[:-step], low[step:]
        take = right < left
        at = np.where(take, at[step:], at[:-step])
        low = np.where(take, right, left)
        reach += step
    return at


def stretches(codes: np.ndarray, offsets: np.ndarray, length: int, prefix: int
              ) -> tuple[np.ndarray, ...]:
    """Anchor, fingerprint, row, first window's start and number of windows."""
    none = np.zeros(0, np.int64)
    if len(codes) < length:
        return none, none, none, none, none
    run = Runs(codes)
    at = _leftmost_minimum(run.all_of(prefix), length - prefix + 1)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(at))
    valid = place + length <= offsets[1:][row[:len(at)]]
    place = place[valid]
    if not len(place):
        return none, none, none, none, none
    at = at[place]
    new = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    first, anchor = place[new], at[new]
    count = np.diff(np.append(new, len(place)))
    key = run(anchor, anchor + prefix).view(np.int64)
    whole = run(first, first + count - 1 + length) ^ (anchor - first).astype(np.uint64)
    rows = row[first]
    return key, whole.view(np.int64), rows, first - offsets[rows], count


def apart(anchor: np.ndarray, whole: np.ndarray, rows: np.ndarray, keep_first: bool
          ) -> tuple[np.ndarray, np.ndarray]:
    """Settle stretches that a document itself repeats: they are known to occur
    again, and all but the first leave their anchor for one of their own, so that a
    line repeated thousands of times doesn't gather in one task."""
    order = np.lexsort((whole, anchor, rows))  # stable: in text order
    key = np.stack([rows[order], anchor[order], whole[order]])
    same = (key[:, 1:] == key[:, :-1]).all(axis=0)
    known = np.zeros(len(anchor), bool)
    known[order[1:][same]] = True
    own = mix(anchor.view(np.uint64) + np.arange(1, len(anchor) + 1).astype(np.uint64)
              * np.uint64(BASE) + rows.astype(np.uint64)).view(np.int64)
    anchor = np.where(known, own, anchor)
    if not keep_first:
        known[order[:-1][same]] = True
    return anchor, known


def _stretch_rows(kind: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch.column("id"))
            for row, _, data, offsets in text_chunks(batch.column("text")):
                codes, ends = kind.codes(data, offsets)
                anchor, whole, rows, first, count = stretches(codes, ends, kind.length, kind.prefix)
                anchor, known = apart(anchor, whole, rows, kind.keep_first)
                yield record_batch(STRETCH, anchor=anchor, stretch=whole, id=ids[row + rows],
                                   span=first * SPAN_BASE + count, known=known)
    return run


def _edge_rows(kind: Windows):
    """The symbols of each stretch asked for, or the fingerprints of all its windows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, asked = batch.column("id").to_pylist(), batch.column("asked")
            for row, end, data, offsets in text_chunks(batch.column("text")):
                symbols, ends = kind.raw(data, offsets)
                out = {"anchor": [], "id": [], "span": [], "symbols": []}
                split = []
                for i in range(row, end):
                    base = ends[i - row]
                    for item in asked[i].as_py():
                        start, count = divmod(item["span"], SPAN_BASE)
                        if item["split"]:
                            split.append((item["anchor"], ids[i], base, start, count))
                            continue
                        out["anchor"].append(item["anchor"])
                        out["id"].append(ids[i])
                        out["span"].append(item["span"])
                        out["symbols"].append(
                            symbols[base + start:base + start + count - 1 + kind.length].tobytes())
                yield record_batch(EDGES, **out, whole=[None] * len(out["id"]))
                if split:
                    anchor, doc, base, start, count = np.array(split, np.int64).T
                    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                    start = np.repeat(start, count) + nth
                    at = np.repeat(base, count) + start
                    whole = Runs(kind.codes(data, offsets)[0])(at, at + kind.length)
                    yield record_batch(EDGES, anchor=np.repeat(anchor, count),
                                       id=np.repeat(doc, count), span=start * SPAN_BASE + 1,
                                       symbols=[None] * len(at), whole=whole.view(np.int64))
    return run


def _whole_groups(batches: Iterator[pa.RecordBatch], column: str, limit: int
                  ) -> Iterator[pa.Table]:
    """Tables of whole groups of a sorted column, of about ``limit`` bytes."""
    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        if not len(batch):
            continue
        key = np.asarray(batch.column(column))
        if size > limit and key[-1] != last:
            cut = int(np.argmax(key != last))
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, size, batch = [], 0, batch.slice(cut)
        held.append(batch)
        size, last = size + batch.nbytes, key[-1]
    if held:
        yield pa.Table.from_batches(held)


def _compared(kind: Windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches, "anchor", COMPARE_BYTES):
            key = np.stack([np.asarray(table[c]) for c in ("anchor", "id", "span")])
            once = np.append(True, (key[:, 1:] != key[:, :-1]).any(axis=0))  # repeated rows
            table = table.filter(pa.array(once))
            anchors, ids, spans = key[:, once]
            symbols = np.frombuffer(b"".join(table["symbols"].to_pylist()), kind.raw_type)
            first, count = np.divmod(spans, SPAN_BASE)
            bases = np.concatenate([[0], np.cumsum(count - 1 + kind.length)[:-1]])
            row = np.repeat(np.arange(len(ids)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            group = np.cumsum(np.concatenate([[0], anchors[1:] != anchors[:-1]]))
            found = kind.repeats(symbols, bases[row] + nth, group[row])
            row, nth = row[found], nth[found]
            if len(row):
                new = np.flatnonzero(np.concatenate(
                    [[True], (row[1:] != row[:-1]) | (nth[1:] != nth[:-1] + 1)]))
                runs = np.diff(np.append(new, len(row)))
                yield record_batch(SPAN, id=ids[row[new]],
                                   span=(first[row[new]] + nth[new]) * SPAN_BASE + runs)
    return run


def _equal_windows(windows: DataFrame, keep_first: bool) -> DataFrame:
    """``id, span`` of the windows whose fingerprint occurs elsewhere, or earlier."""
    place = F.struct("id", "span")
    places = (windows.groupBy("anchor", "whole")
              .agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last"))
    found = windows.join(places, ["anchor", "whole"])
    return (found.where(place != F.col("first")) if keep_first else found).select("id", "span")


def repeated_windows(df: DataFrame, id_col: str, text_col: str, kind: Windows) -> DataFrame:
    """``id, text, spans``: every document with its spans, null where no window repeats."""
    return (id_text(df, id_col, text_col)
            .join(repeated_spans(df, id_col, text_col, kind), "id", "left"))


def repeated_spans(df: DataFrame, id_col: str, text_col: str, kind: Windows) -> DataFrame:
    """``id, spans`` of the documents with windows that repeat; with ``keep_first``, a
    window's first occurrence (smallest id, then smallest start) doesn't count as one.

    Rows that share an id count as one document that is stored again."""
    on_executors(df.sparkSession)
    docs = id_text(df, id_col, text_col)
    kinds = Window.partitionBy("anchor", "stretch")
    order = kinds.orderBy("id", "span")
    marks = (docs.mapInArrow(_stretch_rows(kind), "anchor long, stretch long, id long, span long, "
                                                   "known boolean")
             .repartition("anchor")
             .withColumn("nth", F.rank().over(order)))
    if kind.keep_first:
        marks = marks.withColumn("again", F.col("known") | (F.col("nth") > 1))
    else:
        ends = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        marks = marks.withColumn("again", F.col("known") | (F.last("nth").over(ends) > 1))
    anchors = Window.partitionBy("anchor")
    marks = (marks.withColumn("kinds", F.min("stretch").over(anchors) != F.max("stretch").over(anchors))
             .withColumn("split", F.count_if(F.col("nth") == 1).over(anchors) > ANCHOR_ROWS))
    marks = written(marks.where("again OR (kinds AND nth = 1)")
                    .select("id", "span", "anchor", "again", "split",
                            (F.col("kinds") & (F.col("nth") == 1)).alias("open")), "repeats")
    asked = (marks.where("open").groupBy("id")
             .agg(F.collect_set(F.struct("anchor", "span", "split")).alias("asked")))
    edges = written(docs.join(asked, "id").mapInArrow(
        _edge_rows(kind), "anchor long, id long, span long, symbols binary, whole long"), "edges")
    compared = (edges.where("whole IS NULL").select("anchor", "id", "span", "symbols")
                .repartition("anchor").sortWithinPartitions("anchor", "id", "span")
                .mapInArrow(_compared(kind), "id long, span long"))
    equal = _equal_windows(edges.where("whole IS NOT NULL"), kind.keep_first)
    return (marks.where("again").select("id", "span").unionByName(compared).unionByName(equal)
            .groupBy("id").agg(F.collect_list("span").alias("spans")))


def covered(size: int, spans: np.ndarray, length: int) -> np.ndarray:
    """Which of ``size`` symbols a repeated window covers."""
    start, count = np.divmod(spans, SPAN_BASE)
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, np.minimum(start, size), 1)  # a shorter text may share the id
    np.add.at(edge, np.minimum(start + count - 1 + length, size), -1)
    return np.cumsum(edge[:-1]) > 0
