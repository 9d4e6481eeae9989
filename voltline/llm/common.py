"""Shared pieces: reading columns safely, Arrow text chunks, tables written once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.session import run_dir, ship_package

CHUNK_BYTES = 1 << 20


def id_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the id and the text, as ``id`` (bigint) and ``text`` (null: empty).

    Other columns, whatever their names, play no part.  A row without an id
    names no document and is left out.
    """
    return (df.select(df[id_col].cast("long").alias("id"),
                      F.coalesce(df[text_col].cast("string"), F.lit("")).alias("text"))
            .where("id IS NOT NULL"))


def on_executors(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers."""
    if not spark.sparkContext.master.startswith("local["):
        ship_package(spark)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: lost executors
    then cost a reread, not the steps before it."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string or binary column and the rows' offsets in them."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:
                                                           column.offset + len(column) + 1]
    data = column.buffers()[2]
    return (np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)), offsets


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES
                ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of slices of about ``limit`` bytes.

    A longer text is a slice of its own, whole.
    """
    if not len(column):
        return
    data, offsets = text_buffers(column)
    row, rows = 0, len(column)
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema)
