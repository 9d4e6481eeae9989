"""Turns raw documents into training tokens, one operator a stage.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one
before it kept.  All but the last return the columns of ``documents``: ``doc_id,
text, lang, source, n_chars``.

A document without an id gets a negative one, made from its content.  Rows that
share an id count as one document: the near-duplicate stage keeps the one whose text
sorts first, the other stages treat them alike.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.llm import bpe, decontaminate, simhash, suffix_dedup, toxicity
from voltline.llm.common import written


def with_ids(docs: DataFrame) -> DataFrame:
    """Every row with an id."""
    own = -F.shiftrightunsigned(F.xxhash64("text", "lang", "source"), 1) - 1
    return docs.withColumn("doc_id", F.coalesce(F.col("doc_id"), own))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    machine = toxicity.fit(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return toxicity.without_toxic(with_ids(docs), machine)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, in one row."""
    docs = with_ids(docs)
    first = simhash.near_duplicates(docs).where("id = component").select(F.col("id").alias("doc_id"))
    same = Window.partitionBy("doc_id").orderBy("text", "lang", "source")
    return (docs.join(first, "doc_id", "left_semi").withColumn("nth", F.row_number().over(same))
            .where("nth = 1").select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds.

    A character that a cut splits goes as a whole.
    """
    cut = suffix_dedup.without_repeats(with_ids(docs))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    docs = with_ids(docs)
    found = decontaminate.benchmark_matches(
        docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.join(found.where("size(hits) > 0").select(F.col("id").alias("doc_id")),
                     "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``doc_id, tokens, n_tokens, decoded``; ``decoded`` is the text that the tokens stand for."""
    return (bpe.encode_texts(with_ids(docs))
            .select(F.col("id").alias("doc_id"), "tokens", F.size("tokens").alias("n_tokens"), "decoded"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_contaminated),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and reread."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
