"""Exact search for the vectors with the largest inner products.

Scores are accumulated term at a time: for each dimension, a query's weight times
the postings of that dimension (the vectors that aren't zero there) is added into
a dense array of scores.  Queries are dealt into blocks and vectors into slots; each
pair of a block and a slot is scored on its own, on any executor.  It keeps the best
of its vectors for every query, and a ranking over those gives the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm.common import on_executors, record_batch

#: Queries that are scored at once, on average.
BLOCK = 2048
#: Vectors in a slot, on average; they pass through a task in chunks of ``ROWS``.
SLOT = 8192
ROWS = 2048

SCORED = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def add_postings(scores: np.ndarray, queries: np.ndarray, vectors: np.ndarray) -> None:
    """Scatter every query's weighted postings into its row of ``scores``."""
    for term in range(vectors.shape[1]):
        weights = vectors[:, term]
        posting, asked = np.flatnonzero(weights), np.flatnonzero(queries[:, term])
        if len(posting) == len(weights) and len(asked) == len(queries):
            scores += queries[:, term, None] * weights
        elif len(posting) and len(asked):
            scores[np.ix_(asked, posting)] += queries[asked, term, None] * weights[posting]


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Which scores may be among a row's ``k`` highest; ties at the edge all stay."""
    if scores.shape[1] <= k:
        return np.ones(scores.shape, bool)
    edge = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k, None]
    chosen = scores >= edge
    for row in np.flatnonzero(chosen.sum(axis=1) > k):
        at = np.flatnonzero(chosen[row])
        chosen[row, at[np.lexsort((ids[at], -scores[row, at]))[k:]]] = False
    return chosen


def _vectors(part: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors, one matrix for each length of vector."""
    ids, flat = np.asarray(part.column("id")), np.asarray(part.column("v").flatten())
    sizes = np.asarray(pc.list_value_length(part.column("v")))
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield ids[rows], flat[starts[rows][:, None] + np.arange(size)]


def _runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Stretches of rows of one pair, queries and vectors apart, of at most ``ROWS`` rows."""
    key = np.stack([np.asarray(batch.column(c).cast(pa.int64())) for c in ("block", "slot", "asks")])
    cuts = np.flatnonzero((key[:, 1:] != key[:, :-1]).any(axis=0)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        for row in range(start, end, ROWS):
            yield batch.slice(row, min(ROWS, end - row))


def _scored(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, queries = None, {}
        for part in (p for batch in batches if len(batch) for p in _runs(batch)):
            here = part.column("block")[0].as_py(), part.column("slot")[0].as_py()
            if here != pair:
                pair, queries = here, {}
            for ids, vectors in _vectors(part):
                size = vectors.shape[1]  # vectors of one length only match each other
                if part.column("asks")[0].as_py():
                    queries.setdefault(size, []).append((ids, vectors))
                elif size in queries:
                    for asked, weights in queries[size]:
                        scores = np.zeros((len(asked), len(ids)), np.int64)
                        add_postings(scores, weights, vectors)
                        own = asked[:, None] == ids
                        scores[own] = np.iinfo(np.int64).min + 1  # behind every other row
                        q, v = np.nonzero(best(scores, ids, k) & ~own)
                        yield record_batch(SCORED, query_id=asked[q], vec_id=ids[v],
                                           score=scores[q, v])
    return run


def whole_numbers(vectors: Column, scale: int) -> Column:
    """Each component as ``floor(scale * x)``; null where one is null or not finite."""
    return F.when(F.forall(vectors, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
                           & ~F.isnan(x)),
                  F.transform(vectors, lambda x: F.floor(x.cast("double") * scale)))


def top_k(df: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
          k: int = 5, scale: int = 256, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` highest inner products.

    Queries are the rows for which ``is_query`` holds; they are matched with every
    other row of the same length.  Components are scaled to whole numbers, so that
    scores are exact; ties go to the smaller id.  Vectors that are null or hold
    null, infinite or NaN components take no part; rows without an id neither.
    A query id that is repeated counts as one query and never matches itself.
    """
    spark = df.sparkSession
    on_executors(spark)
    rows = (df.select(df[id_col].cast("long").alias("id"),
                      whole_numbers(df[vector_col], scale).alias("v"), is_query.alias("asked"))
            .where("id IS NOT NULL AND v IS NOT NULL"))
    queries = rows.where("asked").groupBy("id").agg(F.min("v").alias("v"))
    size, asked = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks = -(-asked // block) or 1
    slots = max(-(-size // SLOT), int(spark.conf.get("spark.sql.shuffle.partitions")))

    def dealt(to: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(to)).cast("int")

    def each(of: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(of - 1)))

    pairs = (queries.select("id", "v", F.lit(True).alias("asks"), dealt(blocks).alias("block"),
                            each(slots).alias("slot"))
             .unionByName(rows.select("id", "v", F.lit(False).alias("asks"), each(blocks).alias("block"),
                                      dealt(slots).alias("slot"))))
    found = (pairs.repartition(slots, "block", "slot")  # a fixed number: small rows, much work
             .sortWithinPartitions("block", "slot", F.desc("asks"))  # queries before vectors
             .mapInArrow(_scored(k), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_k(vectors, F.col("vec_id") % 50 == 0)
