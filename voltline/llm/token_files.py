"""Token ids of documents as Parquet files for training.

A file holds a stretch of documents in id order, one row each: ``id``,
``first`` (tokens that the same task wrote before it), ``n_tokens`` and the list
``tokens``.
Ids are dictionary encoded and counts delta encoded; row groups are small and
pages have indexes, so that a reader who asks for some ids or only for the
counts fetches just the pages that hold them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm.bpe import VOCABULARY, byte_characters, text_groups
from voltline.llm.common import id_text, on_executors, record_batch
from voltline.llm.pieces import PieceTokens, read_vocabulary
from voltline.session import run_dir

END = 1
#: Words whose tokens a task remembers; the library is slow on new ones.
REMEMBERED = 500_000
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}

ROWS = pa.schema([("id", pa.int64()), ("first", pa.int64()), ("n_tokens", pa.int64()),
                  ("tokens", pa.list_(pa.int32()))])
SUMS = pa.schema([("id", pa.int64()), ("file", pa.string()), ("first", pa.int64()),
                  ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())])


@lru_cache(maxsize=1)
def library_coder(path: str) -> PieceTokens:
    """Pieces encoded by the ``tokenizers`` library."""
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores are Spark's
    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()

    characters = byte_characters()
    model = read_vocabulary(path)["model"]
    last = np.zeros(library.get_vocab_size(), bool)  # tokens that end a piece
    last[[i for name, i in model["vocab"].items() if name.endswith(model["end_of_word_suffix"])]] = True

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(library.encode_batch_fast([" ".join(pieces)], add_special_tokens=False)[0].ids)
        ends = np.append(0, np.flatnonzero(last[ids]) + 1)
        if len(ends) == len(pieces) + 1:
            return ids, ends
        # A piece was split once more: encode them one by one.
        each = [[t.id for t in library.model.tokenize("".join(characters[b] for b in piece.encode()))]
                for piece in pieces]
        return np.array([i for ids in each for i in ids]), np.cumsum([0, *map(len, each)])

    return PieceTokens(read_vocabulary(path), encode, REMEMBERED)


def _rows(path: str, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = library_coder(path), 0
        for batch in batches:
            for row, texts in text_groups(batch.column("text")):
                tokens, ends = encode(texts)
                tokens = np.insert(tokens, ends[1:], end)
                ends = ends + np.arange(len(ends))
                yield record_batch(
                    ROWS, id=batch.column("id")[row:row + len(texts)], first=before + ends[:-1],
                    n_tokens=np.diff(ends),
                    tokens=pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(tokens)))
                before += int(ends[-1])
    return run


def write_tokens(df: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
                 vocabulary: str | None = None, end: int = END) -> None:
    """Encode every text, close it with the id ``end`` and write the files.

    Null and empty texts have only the closing id.  Rows with one id stand next to
    each other, in any order; rows without an id are left out.  ``vocabulary`` is as in
    ``bpe.encode_texts``.
    """
    on_executors(df.sparkSession)
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    (id_text(df, id_col, text_col).repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(_rows(vocabulary, end), "id long, first long, n_tokens long, tokens array<int>")
     .write.options(**LAYOUT).parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``id, first, n_tokens, tokens``; ask for few columns or ids to read little."""
    return spark.read.schema("id long, first long, n_tokens long, tokens array<int>").parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("tokens")
        ends = np.asarray(lists.offsets)
        data = memoryview(np.asarray(lists.values).astype("<u4")).cast("B")
        crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield record_batch(SUMS, ids_crc32=crc, **{
            c: batch.column(c) for c in ("id", "file", "first", "n_tokens")})


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, n_tokens, ids_crc32`` per document, read from the files.

    ``start`` counts the tokens of all documents with smaller ids; the checksum
    is over the ids as little-endian 32-bit integers.
    """
    on_executors(spark)
    tokens = read_tokens(spark, path)
    rows = (tokens.withColumn("file", F.col("_metadata.file_name"))
            .mapInArrow(_checksums, "id long, file string, first long, n_tokens long, ids_crc32 long"))
    files = (tokens.select("id", "first", "n_tokens", F.col("_metadata.file_name").alias("file"))
             .groupBy("file").agg(F.min("id").alias("low"), F.min("first").alias("offset"),
                                  F.sum("n_tokens").alias("size")))
    before = Window.orderBy("low", "offset").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", (F.coalesce(F.sum("size").over(before), F.lit(0))
                                  - F.col("offset")).alias("shift"))
    return (rows.join(F.broadcast(files), "file")  # one row per file
            .select("id", (F.col("shift") + F.col("first")).alias("start"), "n_tokens", "ids_crc32"))


def token_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' tokens and return where each document's tokens lie."""
    path = run_dir(spark, "tokens")
    write_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), path)
    return token_file_index(spark, path).withColumnRenamed("id", "doc_id")
