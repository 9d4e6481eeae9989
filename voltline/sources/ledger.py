"""What became of every landed file.

A file counts as settled once the ledger holds an entry with its size and time that needs
no second look.  A corrected file has another size or time and is read again; so is one
that was refused for a reason that may pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from voltline.sources.sinks import read_or_empty

LEDGER = StructType([
    StructField("path", StringType()), StructField("length", LongType()),
    StructField("modified", TimestampType()), StructField("reason", StringType()),
    StructField("noted_at", TimestampType())])

#: Reasons that time may cure: the next run looks again.
PASSING = ["unreleased", "not current"]


def landed_files(spark: SparkSession, landing_dir: str, pattern: str) -> DataFrame:
    """``path, length, modified`` of the files under a folder; no content is read."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(landing_dir))
    return files.select("path", "length", F.col("modificationTime").alias("modified"))


def latest_entries(spark: SparkSession, ledger: str) -> DataFrame:
    """The newest entry of every file; ``reason`` is null for a file loaded in full."""
    newest = Window.partitionBy("path").orderBy(F.col("noted_at").desc(), F.col("modified").desc())
    return (read_or_empty(spark, ledger, LEDGER).withColumn("n", F.row_number().over(newest))
            .where("n = 1").drop("n"))


def unsettled(files: DataFrame, ledger: str) -> DataFrame:
    """The files that a run has to look at."""
    known = latest_entries(files.sparkSession, ledger).where(
        F.col("reason").isNull() | ~F.col("reason").isin(PASSING))
    return files.join(known.select("path", "length", "modified"), ["path", "length", "modified"], "left_anti")


def note(files: DataFrame, reasons: DataFrame, ledger: str, absent: str = "unreadable") -> None:
    """Add an entry for every file; ``reasons`` (``path, reason``) has a row for each one
    that could be read, with a null reason if it was loaded in full."""
    seen = reasons.select("path", "reason", F.lit(True).alias("seen"))
    (files.join(seen, "path", "left")
     .select("path", "length", "modified",
             F.when(F.col("seen"), F.col("reason")).otherwise(absent).alias("reason"),
             F.current_timestamp().alias("noted_at"))
     .write.mode("append").parquet(ledger))
