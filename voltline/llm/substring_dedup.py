"""Removes every copy of long word sequences that occur more than once.

Suffixes are split into groups by a prefix, one group a subtree of the corpus'
suffix tree.  A group too large for a task is split again, by the whole window,
so that each one fits in memory.  A subtree is kept in its array form: sorted
suffixes and the lengths of the prefixes that neighbours share.  A deep inner
node is a run of neighbours that share at least a whole window; its leaves are
the places of a maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from voltline.llm import hashing
from voltline.llm.common import record_batch, text_chunks
from voltline.llm.hashing import NOT_SPACE, words
from voltline.llm.windows import Windows, covered, repeated_windows

WINDOW_WORDS = 35

KEPT = pa.schema([("id", pa.int64()), ("kept", pa.string()), ("n_words", pa.int64()),
                  ("n_removed", pa.int64())])


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, rows = words(data, offsets, NOT_SPACE)
    return hashing.word_codes(data, starts, ends), rows


def leaves_of_deep_nodes(symbols: np.ndarray, starts: np.ndarray, groups: np.ndarray,
                         depth: int) -> np.ndarray:
    """Which suffixes hang below an inner node at ``depth`` words or deeper."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    reach = 1
    while reach < depth:  # prefix doubling: suffixes sorted by twice as many words each time
        step = min(reach, depth - reach)
        after = np.full(len(rank), -1, np.int64)
        after[:len(rank) - step] = rank[step:]
        rank = np.unique(rank * (len(rank) + 1) + after + 1, return_inverse=True)[1].astype(np.int64)
        reach += step
    order = np.lexsort((rank[starts], groups))
    node, group = rank[starts][order], groups[order]
    deep = (node[1:] == node[:-1]) & (group[1:] == group[:-1])
    found = np.zeros(len(starts), bool)
    found[order[1:][deep]] = True
    found[order[:-1][deep]] = True
    return found


def word_windows(length: int) -> Windows:
    """Windows of ``length`` words."""
    return Windows(length, max(1, length * 2 // 5), codes=word_codes, raw=word_codes,
                   raw_type=np.uint64,
                   repeats=lambda s, at, g: leaves_of_deep_nodes(s, at, g, length),
                   keep_first=False)


def _keep(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, data, offsets in text_chunks(batch.column("text")):
                out = {f.name: [] for f in KEPT}
                ids = batch.column("id")[row:end].to_pylist()
                for i, spans, a, b in zip(ids, batch.column("spans")[row:end].to_pylist(),
                                          offsets[:-1], offsets[1:], strict=True):
                    text = data[a:b].tobytes().split()
                    kept = text
                    if spans:
                        gone = covered(len(text), np.array(spans), length)
                        kept = [w for w, out_of in zip(text, gone, strict=True) if not out_of]
                    for name, value in zip(out, (i, b" ".join(kept).decode(), len(text),
                                                 len(text) - len(kept)), strict=True):
                        out[name].append(value)
                yield record_batch(KEPT, **out)
    return run


def remove_repeated_words(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          length: int = WINDOW_WORDS) -> DataFrame:
    """``id, kept, n_words, n_removed`` for every document.

    Words are split at ASCII white space.  Each word inside a window of
    ``length`` words that starts anywhere else as well, in the same document or
    another, is removed, the first copy too; ``kept`` joins the others by
    spaces.  Windows are judged on the input.  Null has no words.
    """
    return (repeated_windows(df, id_col, text_col, word_windows(length))
            .mapInArrow(_keep(length), "id long, kept string, n_words long, n_removed long"))


def repeated_words_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeated windows cover and a digest of the rest."""
    kept = remove_repeated_words(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.selectExpr("id AS doc_id", "n_words", "n_removed",
                           "sha2(CAST(kept AS BINARY), 256) AS kept_sha256")
