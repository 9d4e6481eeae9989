"""Merging a micro-batch of changed aggregates into a Parquet table.

In update mode a micro-batch holds the new, complete values of the groups
that changed.  The table is partitioned by country and year, and only the
partitions those groups fall in are read and rewritten: their current rows minus the changed keys (NULL keys equal), plus the changed
rows that should exist.  The merged partitions are staged in the batch's
folder beside the stream's progress and then swapped in with dynamic
partition overwrite, which deletes a partition before it moves the new one
in.  If a crash comes in between, the replayed batch finds its staged
partitions complete and swaps in those.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.operators.joins import anti_join_null_safe, checked_broadcast
from voltline.sources.sinks import replace_partitions, table_exists

PARTITION = ["country", "year"]


def _with_year(df: DataFrame) -> DataFrame:
    return df.withColumn("year", F.coalesce(F.year("date"), F.lit(0)))


def _finished(spark: SparkSession, batch_dir: str) -> str | None:
    """Partitions that an earlier attempt at the same batch staged to the end."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{batch_dir}/*/_SUCCESS")
    fs = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same batch, the mark
    of its completeness first."""
    jvm = spark.sparkContext._jvm
    for name in (f"{path}/_SUCCESS", path):
        hpath = jvm.org.apache.hadoop.fs.Path(name)
        hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def merge_partitions(spark: SparkSession, changed: DataFrame, table_path: str, keys,
                     schema, batch_dir: str) -> None:
    """Replace the rows of ``changed``'s keys in the table at ``table_path``,
    whose ``schema`` has the columns ``country`` and ``date``.

    ``batch_dir`` is a folder of this batch alone, the same when it is replayed.
    Groups are only added or updated, never removed, so every touched
    partition receives rows and is swapped in whole.
    """
    if staged := _finished(spark, batch_dir):
        replace_partitions(_with_year(spark.read.schema(schema).parquet(staged)), table_path, PARTITION)
        return
    changed = changed.select(*[f.name for f in schema.fields])
    if not table_exists(spark, table_path):
        # First batch: nothing stored yet, so the changed rows are the table.
        replace_partitions(_with_year(changed), table_path, PARTITION)
        return
    changed = changed.persist()
    try:
        touched = checked_broadcast(_with_year(changed).select(*PARTITION).distinct())
        current = spark.read.schema(schema).parquet(table_path).join(touched, PARTITION, "left_semi")
        survivors = anti_join_null_safe(current, changed, list(keys)).select(*changed.columns)
        staging = f"{batch_dir}/{uuid.uuid4().hex}"
        survivors.unionByName(changed).write.parquet(staging)
        staged = spark.read.schema(schema).parquet(staging)
        replace_partitions(_with_year(staged), table_path, PARTITION)
        _delete_own(spark, staging)
    finally:
        changed.unpersist()
