"""Summaries kept current while fact rows stream in.

Fact rows land as files (in ``loaded_at`` order); each trigger aggregates
the new rows into the streaming state (checkpointed), and the groups that
changed are merged into the summary table.  Late rows for old months update
those months.  There is no watermark: a correction may arrive more than a
year late and must still count, and the state is bounded by the summary's
own grain (country x month x fuel, or x make), not by the fact rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType,
                               StructField, StructType)

from voltline.functions import pct_share
from voltline.operators.aggregates import sum_where
from voltline.schema import REGISTRATIONS
from voltline.sources.sinks import read_or_empty
from voltline.streaming.merge import merge_partitions

MONTHLY_TOTALS = StructType([
    StructField("country", StringType(), False),
    StructField("date", DateType(), False),
    StructField("fuel_type", StringType(), True),
    StructField("registrations", DoubleType(), True),
    StructField("n_rows", LongType(), False),
])

# The streamed top-makers table keeps every (country, date, make) group's
# running sums; the summary view keeps groups with positive BEV sales.
TOP_MAKERS_STATE = StructType([
    StructField("country", StringType(), False),
    StructField("date", DateType(), False),
    StructField("make", StringType(), False),
    StructField("bev_sales", DoubleType(), True),
    StructField("total", DoubleType(), True),
])


def fact_stream(spark: SparkSession, source_dir: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed fact-row Parquet files under ``source_dir`` as a stream, in
    file arrival order."""
    reader = spark.readStream.schema(REGISTRATIONS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(query_builder, checkpoint: str, available_now: bool):
    writer = query_builder.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def stream_monthly_totals(spark: SparkSession, source_dir: str, table_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Keep (country, date, fuel_type) sums and row counts current in the
    table at ``table_path``; returns the streaming query."""
    totals = fact_stream(spark, source_dir, max_files_per_trigger).groupBy(
        "country", "date", "fuel_type").agg(
        F.sum("registrations").alias("registrations"),
        F.count(F.lit(1)).alias("n_rows"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(spark, batch, table_path, ["country", "date", "fuel_type"],
                         MONTHLY_TOTALS, f"{checkpoint}/merged/{batch_id}")

    builder = totals.writeStream.outputMode("update").foreachBatch(merge)
    return _run(builder, checkpoint, available_now)


def stream_refresh_top_makers(spark: SparkSession, source_dir: str, table_path: str,
                              checkpoint: str, max_files_per_trigger: int | None = None,
                              available_now: bool = True):
    """Keep the top-makers sums current in the table at ``table_path``;
    :func:`top_makers_view` reads the summary from it (groups whose BEV
    sales fell to 0 or below through corrections drop out there).
    Returns the streaming query."""
    rows = fact_stream(spark, source_dir, max_files_per_trigger).where(
        F.col("make").isNotNull())
    state = rows.groupBy("country", "date", "make").agg(
        sum_where(F.col("fuel_type") == "BEV").alias("bev_sales"),
        F.sum("registrations").alias("total"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_partitions(spark, batch, table_path, ["country", "date", "make"],
                         TOP_MAKERS_STATE, f"{checkpoint}/merged/{batch_id}")

    builder = state.writeStream.outputMode("update").foreachBatch(merge)
    return _run(builder, checkpoint, available_now)


def read_monthly_totals(spark: SparkSession, table_path: str) -> DataFrame:
    return read_or_empty(spark, table_path, MONTHLY_TOTALS)


def top_makers_view(spark: SparkSession, table_path: str) -> DataFrame:
    """The top-makers summary from the streamed sums."""
    sums = read_or_empty(spark, table_path, TOP_MAKERS_STATE)
    return sums.where(F.col("bev_sales") > 0).select(
        "country", "date", "make", "bev_sales",
        pct_share("bev_sales", "total").alias("bev_percentage"))
