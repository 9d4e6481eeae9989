"""Incremental load of landed workbooks.

The landing folder is read as a stream of ``.xlsx`` files; each file is
processed once (the checkpoint records processed files), decoded into its
last sheet's rows and appended by key to the make table and the served
fact table.  Appends are keyed, so replaying a batch after a failure adds
nothing twice.  A ledger tells what became of every file.  One that was refused and has
been corrected since is loaded by the next run, although the stream has seen its name.
A workbook whose period is not yet released fails the batch rather than being skipped.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BinaryType, LongType, StringType, StructField,
                               StructType, TimestampType)

from voltline.functions import period_date
from voltline.operators.filters import release_cutoff
from voltline.plans import ingest
from voltline.sources import ledger
from voltline.sources.workbooks import decode_workbooks


# The fixed schema of Spark's binaryFile source.
BINARY_FILE = StructType([
    StructField("path", StringType(), False),
    StructField("modificationTime", TimestampType(), False),
    StructField("length", LongType(), False),
    StructField("content", BinaryType(), True),
])


#: Tasks that look up a micro-batch's files, at most; Spark starts one for every file otherwise.
LISTING_TASKS = 64
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def _few_listing_tasks(spark: SparkSession):
    """Spark reads the setting at every micro-batch; the session gets its own back."""
    before = spark.conf.get(_LISTING)
    spark.conf.set(_LISTING, str(min(int(before), LISTING_TASKS)))
    try:
        yield
    finally:
        spark.conf.set(_LISTING, before)


class UnreleasedPeriodError(RuntimeError):
    """A landed workbook names a period later than the newest released month."""


def landed_workbooks(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of workbook files, not decoded yet."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("pathGlobFilter", "*.xlsx")
              .option("recursiveFileLookup", "true"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def check_released(rows: DataFrame, as_of) -> None:
    late = (rows.select("path").distinct()
            .where(period_date(F.col("path")) > release_cutoff(as_of)).limit(10).collect())
    if late:
        names = ", ".join(r.path for r in late)
        raise UnreleasedPeriodError(f"workbooks for unreleased periods: {names}")


def corrected_files(spark: SparkSession, landing_dir: str, files_ledger: str) -> list[str]:
    """Files that have changed since the ledger's entry on them."""
    known = ledger.latest_entries(spark, files_ledger).select("path")
    landed = ledger.landed_files(spark, landing_dir, "*.xlsx").join(known, "path", "left_semi")
    return [r.path for r in ledger.unsettled(landed, files_ledger).select("path").collect()]


def ingest_landed_files(spark: SparkSession, landing_dir: str, make_table: str,
                        fact_table: str, checkpoint: str, as_of,
                        max_files_per_trigger: int | None = None,
                        files_ledger: str | None = None, available_now: bool = True):
    """Load every newly landed workbook once into both tables, and corrected ones again;
    returns the streaming query (finished when ``available_now``).

    ``files_ledger`` (default: beside the checkpoint) gets an entry for every file, with
    the reason if it wasn't loaded in full; see ``sources.ledger``.
    """
    files_ledger = files_ledger or f"{checkpoint.rstrip('/')}-files"

    def load(files: DataFrame, batch_id: int) -> None:
        check_released(files, as_of)
        rows = decode_workbooks(files).checkpoint()
        ingest.load_workbook_makes(spark, rows, make_table, as_of)
        ingest.load_workbook_fuels(spark, rows, fact_table, as_of)
        ledger.note(files.select("path", "length", F.col("modificationTime").alias("modified")),
                    ingest.workbook_reasons(rows, as_of), files_ledger)

    with _few_listing_tasks(spark):
        if again := corrected_files(spark, landing_dir, files_ledger):
            load(spark.read.format("binaryFile").load(again), -1)
        stream = landed_workbooks(spark, landing_dir, max_files_per_trigger)
        writer = stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        query = writer.start()
        if available_now:
            query.awaitTermination()
    return query
