"""Cuts passages out of documents that an earlier document already holds.

The sort is a radix sort of suffixes from the most significant digit on that
stops at the threshold: digits are eight bytes, suffixes that are alone in
their group drop out after each pass, and the groups left after the last pass
are exactly the repeated windows.  The first digit is the anchor that
``windows`` picks inside each window, so that one suffix stands for a stretch
of neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.common import record_batch
from voltline.llm.hashing import BYTE_CODES
from voltline.llm.windows import Windows, covered, repeated_spans, repeated_windows

WINDOW_BYTES = 100

CUT = pa.schema([("id", pa.int64()), ("kept", pa.binary()), ("n_bytes", pa.int64()),
                 ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def later_equal_suffixes(symbols: np.ndarray, starts: np.ndarray, groups: np.ndarray,
                         depth: int) -> np.ndarray:
    """Which suffixes equal an earlier one of their group in ``depth`` bytes."""
    digit = np.zeros(len(symbols) + 8, np.uint64)
    for i in range(8):
        digit[:len(symbols) - i] |= symbols[i:].astype(np.uint64) << np.uint64(56 - 8 * i)
    live = np.arange(len(starts))
    steps = [*range(0, depth - 8, 8), depth - 8] if depth >= 8 else []
    for step in steps:
        key = digit[starts[live] + step]
        order = np.lexsort((key, groups))
        live, key, groups = live[order], key[order], groups[order]
        new = np.concatenate([[True], (key[1:] != key[:-1]) | (groups[1:] != groups[:-1])])
        groups = np.cumsum(new)
        alone = new & np.append(new[1:], True)
        live, groups = live[~alone], groups[~alone]
        if not len(live):
            break
    later = np.zeros(len(starts), bool)
    later[live[1:][groups[1:] == groups[:-1]]] = True
    return later


def byte_windows(length: int) -> Windows:
    """Windows of ``length`` bytes (at least 16)."""
    return Windows(length, max(8, length * 2 // 5),
                   codes=lambda data, offsets: (BYTE_CODES[data], offsets),
                   raw=lambda data, offsets: (data, offsets), raw_type=np.uint8,
                   repeats=lambda s, at, g: later_equal_suffixes(s, at, g, length),
                   keep_first=True)


def _without(text: bytes, spans: list[int] | None, length: int, characters: bool
             ) -> tuple[bytes, int, int]:
    """The bytes that stay, how many go, and in how many runs."""
    if not spans:
        return text, 0, 0
    gone = covered(len(text), np.array(spans), length)
    if characters:
        nth = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
        gone = (np.bincount(nth, gone) > 0)[nth]
    runs = int(gone[:1].sum()) + int((gone[1:] & ~gone[:-1]).sum())
    return np.frombuffer(text, np.uint8)[~gone].tobytes(), int(gone.sum()), runs


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256)
                texts = rows.column("text").cast(pa.binary()).to_pylist()
                cuts = [_without(text, spans, length, False)
                        for text, spans in zip(texts, rows.column("spans").to_pylist(), strict=True)]
                yield record_batch(CUT, id=rows.column("id"), n_bytes=[len(t) for t in texts],
                                   **{c: [cut[i] for cut in cuts]
                                      for i, c in enumerate(("kept", "n_removed", "n_spans"))})
    return run


def _texts_cut(length: int, text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, len(batch), 256):
                rows = batch.slice(part, 256)
                spans = rows.column(rows.num_columns - 1).to_pylist()
                texts = rows.column(text_col).fill_null("").cast(pa.binary()).to_pylist()
                at = rows.schema.get_field_index(text_col)
                kept = [_without(t, s, length, True)[0].decode() for t, s in zip(texts, spans, strict=True)]
                columns = rows.columns[:-1]
                columns[at] = pa.array(kept, rows.schema.field(at).type)
                yield pa.RecordBatch.from_arrays(columns, schema=rows.schema.remove(rows.num_columns - 1))
    return run


def cut_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                length: int = WINDOW_BYTES) -> DataFrame:
    """``id, kept, n_bytes, n_removed, n_spans`` for every document.

    Each byte that lies in a string of ``length`` bytes which also starts
    earlier (in a document with a smaller id, or further left in the same one)
    is removed; ``kept`` holds the remaining UTF-8 bytes.  Strings are judged on
    the input.  Null and short texts stay as they are; an exact copy of a
    document of at least ``length`` bytes loses everything.  Rows that share an id lose
    alike; rows without one are left out.
    """
    return (repeated_windows(df, id_col, text_col, byte_windows(length))
            .mapInArrow(_cut(length), "id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def without_repeats(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    length: int = WINDOW_BYTES) -> DataFrame:
    """All rows and columns of ``df``, with the texts that :func:`cut_repeats` leaves; a
    character that a cut would split goes whole.  Rows without an id keep their text."""
    found = repeated_spans(df, id_col, text_col, byte_windows(length)).toDF("__id", "__spans")
    return (df.join(found, df[id_col] == F.col("__id"), "left").select(*df.columns, "__spans")
            .mapInArrow(_texts_cut(length, text_col), df.schema))


def repeated_bytes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what cutting repeated passages removes and a digest of the rest."""
    cut = cut_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return cut.selectExpr("id AS doc_id", "n_bytes", "n_removed", "n_spans",
                          "sha2(kept, 256) AS kept_sha256")
