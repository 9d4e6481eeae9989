"""Byte-pair encoding of many words at once, and decoding.

The symbols of all new words lie in one flat array.  Each round finds every
word's lowest-ranked pair by binary search over the sorted keys of the merges,
and merges it wherever it stands in the word.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.common import id_text, on_executors, record_batch
from voltline.llm.pieces import PieceTokens, read_vocabulary

VOCABULARY = "word_bpe_49k.json"
TEXT_BYTES = 1 << 20

ENCODED = pa.schema([("id", pa.int64()), ("tokens", pa.list_(pa.int32())), ("decoded", pa.string())])


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class Merges:
    """A vocabulary's merges, ready for flat arrays of symbols."""

    def __init__(self, vocabulary: dict):
        model = vocabulary["model"]
        ids, end = model["vocab"], model["end_of_word_suffix"] or ""
        self.inner = np.array([ids.get(c, -1) for c in byte_characters()])
        self.last = np.array([ids.get(c + end, -1) for c in byte_characters()])
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.rank = keys[order], order
        self.merged = np.array([ids[a + b] for a, b in pairs])[order]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all words, and the words' offsets in them."""
        raw = [w.encode() for w in words]
        data = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.array([len(r) for r in raw])
        symbol, word = self.inner[data], np.repeat(np.arange(len(raw)), sizes)
        ends = np.cumsum(sizes) - 1
        symbol[ends] = self.last[data[ends]]
        known = symbol >= 0
        symbol, word = symbol[known], word[known]
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbol):
            key = symbol[:-1] << 32 | symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            rank = np.where((self.keys[at] == key) & (word[1:] == word[:-1]), self.rank[at],
                            len(self.keys))
            rank = np.append(rank, len(self.keys))
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first),
                               np.diff(np.append(first, len(word))))
            live = lowest < len(self.keys)
            done.append((word[~live], symbol[~live]))
            hit = np.flatnonzero((rank == lowest) & live)
            # In a row of one symbol, every other pair merges, from the left.
            new = np.append(True, hit[1:] != hit[:-1] + 1)[:len(hit)]
            start = np.maximum.accumulate(np.where(new, np.arange(len(hit)), 0))
            hit = hit[(np.arange(len(hit)) - start) % 2 == 0]
            symbol[hit] = self.merged[at[hit]]
            live[hit + 1] = False
            symbol, word = symbol[live], word[live]
        word = np.concatenate([w for w, _ in done])
        order = np.argsort(word, kind="stable")
        tokens = np.concatenate([s for _, s in done])[order].astype(np.int32)
        return tokens, np.searchsorted(word[order], np.arange(len(raw) + 1))


class Decoder:
    """Token ids to text as the vocabulary's file lays down: tokens joined by spaces."""

    def __init__(self, vocabulary: dict):
        if vocabulary["decoder"] is not None:
            raise ValueError("only vocabularies without a decoder step are decoded")
        names = vocabulary["model"]["vocab"] | {t["content"]: t["id"]
                                                for t in vocabulary["added_tokens"]}
        self.names = np.full(max(names.values()) + 1, None, object)
        for name, i in names.items():
            self.names[i] = name

    def __call__(self, tokens: np.ndarray) -> str:
        return " ".join(self.names[tokens].tolist())


@lru_cache(maxsize=1)
def coder(path: str) -> tuple[PieceTokens, Decoder]:
    vocabulary = read_vocabulary(path)
    return PieceTokens(vocabulary, Merges(vocabulary).encode), Decoder(vocabulary)


def text_groups(column: pa.Array, limit: int = TEXT_BYTES) -> Iterator[tuple[int, list[str]]]:
    """First row and texts of slices of about ``limit`` characters."""
    row, held, size = 0, [], 0
    for value in column:
        held.append(text := value.as_py())
        size += len(text)
        if size >= limit:
            yield row, held
            row, held, size = row + len(held), [], 0
    if held:
        yield row, held


def _encoded(path: str, decode: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, decoder = coder(path)
        for batch in batches:
            for row, texts in text_groups(batch.column("text")):
                tokens, ends = encode(texts)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens))
                decoded = [decoder(tokens[a:b]) if decode else None
                           for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield record_batch(ENCODED, id=batch.column("id")[row:row + len(texts)],
                                   tokens=lists, decoded=decoded)
        encode.forget()  # the worker goes on to other tasks
    return run


def encode_texts(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None, decode: bool = True) -> DataFrame:
    """``id, tokens, decoded`` for every document.

    ``vocabulary`` is a file's path that every executor can open (default:
    ``word_bpe_49k.json`` in the folder ``TOKENIZER_DIR`` names).  Null and empty
    texts have no tokens.  Rows with one id are encoded each on their own; rows without
    an id are left out.  ``decoded`` is null unless ``decode``.
    """
    on_executors(df.sparkSession)
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    return id_text(df, id_col, text_col).mapInArrow(
        _encoded(path, decode), "id long, tokens array<int>, decoded string")


def encoding_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and the decoded text."""
    coded = encode_texts(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    ids = F.array_join(F.col("tokens").cast("array<string>"), " ")
    return coded.select(F.col("id").alias("doc_id"), F.size("tokens").cast("long").alias("n_tokens"),
                        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
