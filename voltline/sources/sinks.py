"""Writers: stored tables, keyed appends and partition replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.operators.joins import anti_join_null_safe, checked_broadcast
from voltline.sources.versions import VersionedTable


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Apply a declared schema on load: columns by name, in order, cast to
    the declared types (missing columns become NULL)."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, partition_by=None,
                mode: str = "overwrite") -> None:
    """Write ``df`` as a Parquet table, optionally partitioned.

    Overwriting replaces the whole table, also partitions that ``df`` lacks,
    whatever the session's setting.
    """
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        # Few files a partition; Spark splits large ones.
        writer = df.hint("rebalance", *partition_by).write.mode(mode) \
            .option("partitionOverwriteMode", "static")
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty DataFrame of ``schema``."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
    return spark.createDataFrame([], schema)


def replace_partitions(df: DataFrame, path: str, partition_by=("country",)) -> None:
    """Replace only the partitions present in ``df`` (dynamic overwrite).

    Other countries' partitions are left as they are, and rerunning with
    the same rows writes the same partitions again.
    """
    (df.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def append_unique(spark: SparkSession, df: DataFrame, path: str, keys,
                  schema, stored_filter=None, partition_by=None) -> DataFrame:
    """Append the rows of ``df`` whose key is not stored at ``path`` yet.

    Keys compare NULL equal to NULL, duplicates within ``df`` collapse, and
    stored rows are never changed.  ``stored_filter`` limits the stored
    rows the keys are compared with; ``partition_by`` keeps the table's
    partition layout.

    Only stored rows that share a country and month with the candidates are
    compared.  The candidates' range of dates is a filter on the stored
    table's scan, and their (country, date) list, broadcast after a size
    check, prunes a table partitioned by country, so a month's load reads
    the matching slice of the table rather than all of it.  Candidates and
    new rows are checkpointed, so the returned DataFrame lists exactly what
    was appended (re-evaluating the plan after the append would find nothing
    new).  A rerun with the same input appends nothing.
    """
    keys = list(keys)
    candidates = df.dropDuplicates(keys).checkpoint()
    stored = read_or_empty(spark, path, schema)
    if stored_filter is not None:
        stored = stored.where(stored_filter)
    new_rows = anti_join_null_safe(candidates, same_months(stored, candidates), keys).checkpoint()
    write_table(new_rows.select(*schema.fieldNames()), path, partition_by, mode="append")
    return new_rows


def append_new(table: VersionedTable, df: DataFrame, keys, stored_filter=None) -> DataFrame:
    """As :func:`append_unique`, for a versioned table: readers see all new rows or none.
    Returns the appended rows.

    Stored rows are read only for the months of rows that the table's key filters take for
    known ones.
    """
    keys = list(keys)
    new_rows = df.dropDuplicates(keys).checkpoint()
    span = F.min("date"), F.max("date"), F.collect_set("country")
    first, last, countries = new_rows.agg(*span).first()
    if first is None:
        return new_rows
    known = new_rows
    if keys == table.keys:
        known = table.maybe_stored(new_rows, countries, first, last).checkpoint()
        first, last, countries = known.agg(*span).first()
    if first is not None:
        stored = table.read(countries, first, last)
        if stored_filter is not None:
            stored = stored.where(stored_filter)
        new_rows = anti_join_null_safe(new_rows, same_months(stored, known), keys).checkpoint()
    if not new_rows.isEmpty():
        table.append(new_rows)
    return new_rows


def same_months(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """The stored rows of the candidates' countries and months."""
    first, last = candidates.agg(F.min("date"), F.max("date")).first()
    in_range = F.col("date").between(F.lit(first), F.lit(last))
    months = candidates.where(in_range).select("country", "date").distinct()
    return stored.where(in_range).join(checked_broadcast(months), ["country", "date"], "left_semi")
