"""The monthly run: load every landed feed for one run date, then rebuild
the summaries and the published documents from the updated tables.

Warehouse layout (all Parquet):
  monthly_registrations/  served fact table, partitioned by country
  make_totals/            registrations by make of the workbook countries, partitioned by country
  top_makers/             BEV top-makers summary, partitioned by country
  world_adoption/         world BEV adoption series
  api_documents/          the website's JSON documents, by document
  rejected_workbooks/     workbooks refused by a loader, with the reason
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.functions.scalar import fuel_category
from voltline.plans import adoption, ingest, makes, publish
from voltline.schema import REGISTRATIONS
from voltline.sources.sinks import write_table


def monthly_refresh(spark: SparkSession, csv_lines: DataFrame, sheet_rows: DataFrame,
                    countries: DataFrame, warehouse: str, as_of) -> DataFrame:
    """Run the month's loads and rebuilds; returns one report row per step:
    ``step, table, n_rows`` (rows loaded, appended or written)."""
    base = warehouse.rstrip("/")
    facts, make_table = f"{base}/monthly_registrations", f"{base}/make_totals"
    rejected = f"{base}/rejected_workbooks"
    report = []
    loaded = ingest.load_wide_feed(spark, csv_lines, facts, as_of)
    report.append(("load_wide_feed", "monthly_registrations", loaded.count()))
    added = ingest.load_workbook_makes(spark, sheet_rows, make_table, as_of, rejected)
    report.append(("load_workbook_makes", "make_totals", added.count()))
    added = ingest.load_workbook_fuels(spark, sheet_rows, facts, as_of, rejected)
    report.append(("load_workbook_fuels", "monthly_registrations", added.count()))

    # The stored labels stay as the feeds wrote them; the summaries need one
    # vocabulary, or feeds that call battery-electric cars otherwise drop out.
    regs = spark.read.schema(REGISTRATIONS).parquet(facts).withColumn(
        "fuel_type", F.coalesce(fuel_category("fuel_type"), "fuel_type"))
    write_table(makes.build_top_makers(regs), f"{base}/top_makers", partition_by=["country"])
    summary = spark.read.parquet(f"{base}/top_makers")
    report.append(("build_top_makers", "top_makers", summary.count()))
    write_table(adoption.world_adoption(adoption.bev_adoption(regs, countries)),
                f"{base}/world_adoption")
    report.append(("build_world_adoption", "world_adoption",
                   spark.read.parquet(f"{base}/world_adoption").count()))
    docs = publish.publish_api_documents(spark, regs, countries, summary,
                                         f"{base}/api_documents")
    report.append(("publish_api_documents", "api_documents", docs.count()))
    return spark.createDataFrame(report, "step string, table string, n_rows bigint")
