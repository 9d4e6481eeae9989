"""The monthly run, from landed files to the website's documents.

The warehouse's tables are versioned: whoever reads them while the run is under way, or
after it was stopped, finds every country's old or new rows.  A ledger tells what became of
each landed file; the next run reads only files that are new, corrected or refused for a
reason that may have passed.  Summaries are renewed for the months that the run changed.

  monthly_registrations/  served facts      top_makers/, monthly_totals/, make_sketches/  summaries
  make_totals/            workbooks' makes  world_adoption/, api_documents/               rebuilt whole
  files/                  the ledger
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.functions.scalar import fuel_category
from voltline.plans import adoption, changes, ingest, publish
from voltline.schema import MAKE_TOTALS, REGISTRATIONS, TOP_MAKERS
from voltline.sources import ledger, wide_csv
from voltline.sources.sinks import append_new, table_exists, write_table
from voltline.sources.versions import VersionedTable
from voltline.sources.workbooks import read_workbooks

SUPERSEDED = "superseded"


@dataclass
class MonthlyWarehouse:
    """The tables of a warehouse folder."""

    spark: SparkSession
    path: str

    def __post_init__(self):
        def table(name, schema, keys=None):
            return VersionedTable(self.spark, f"{self.path.rstrip('/')}/{name}", schema, keys)
        self.facts = table("monthly_registrations", REGISTRATIONS, ingest.FUEL_KEYS)
        self.makes = table("make_totals", MAKE_TOTALS, ingest.MAKE_KEYS)
        self.top_makers = table("top_makers", TOP_MAKERS)
        self.totals = table("monthly_totals", changes.MONTHLY_TOTALS)
        self.sketches = table("make_sketches", changes.MAKE_SKETCHES)
        self.files = f"{self.path.rstrip('/')}/files"


def one_vocabulary(regs: DataFrame) -> DataFrame:
    """Facts with the common fuel categories, where a label has one."""
    return regs.withColumn("fuel_type", F.coalesce(fuel_category("fuel_type"), "fuel_type"))


def load_snapshots(warehouse: MonthlyWarehouse, landing_dir: str, as_of) -> DataFrame:
    """Replace the rows of each country whose newest snapshot is valid and current.

    Returns the months (``country, date``) that had rows before or have some now.
    """
    spark = warehouse.spark
    files = ledger.landed_files(spark, landing_dir, "*.csv")
    newest = Window.partitionBy(wide_csv.country_of("path")).orderBy(F.desc("modified"), F.desc("path"))
    files = files.withColumn("newest", F.row_number().over(newest) == 1).checkpoint()
    new = ledger.unsettled(files, warehouse.files).checkpoint()
    paths = [r.path for r in new.where("newest").select("path").collect()]  # one a country
    reasons = new.where("NOT newest").select("path", F.lit(SUPERSEDED).alias("reason"))
    months = spark.createDataFrame([], "country string, date date")
    if paths:
        lines = wide_csv.read_landed_csv(spark, paths).checkpoint()
        rows = ingest.wide_feed_rows(lines, as_of).checkpoint()
        countries = rows.select("country").distinct()
        if loaded := [r.country for r in countries.collect()]:
            old = warehouse.facts.read(loaded).select("country", "date")
            months = old.unionByName(rows.select("country", "date")).distinct().checkpoint()
            warehouse.facts.replace(rows, countries)
        reasons = reasons.unionByName(ingest.wide_file_reasons(lines, as_of))
    ledger.note(new.drop("newest"), reasons, warehouse.files)
    return months


def load_workbooks(warehouse: MonthlyWarehouse, landing_dir: str, as_of) -> DataFrame:
    """Append what new workbooks add to both tables; returns the facts' changed months.

    The paths of new files pass through the driver, as those of all files do when
    Spark lists a folder.
    """
    spark = warehouse.spark
    new = ledger.unsettled(ledger.landed_files(spark, landing_dir, "*.xlsx"), warehouse.files).checkpoint()
    paths = [r.path for r in new.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], "country string, date date")
    sheets = read_workbooks(spark, paths).checkpoint()
    makes, _ = ingest.workbook_make_rows(sheets, as_of)
    append_new(warehouse.makes, ingest.make_total_rows(makes), ingest.MAKE_KEYS)
    fuels, _ = ingest.workbook_fuel_rows(sheets, as_of)
    added = append_new(warehouse.facts, ingest.fuel_fact_rows(fuels), ingest.FUEL_KEYS,
                       stored_filter=F.col("make").isNull())
    ledger.note(new, ingest.workbook_reasons(sheets, as_of), warehouse.files)
    return added.select("country", "date").distinct()


def refresh_summaries(warehouse: MonthlyWarehouse, months: DataFrame) -> None:
    """Renew the summaries for the changed months; for all months if one isn't there yet.

    The months' facts are read once, for all summaries.
    """
    if not all(t.exists() for t in (warehouse.top_makers, warehouse.totals, warehouse.sketches)):
        months = warehouse.facts.read().select("country", "date").distinct()
    stale = months.where("date IS NOT NULL").checkpoint()
    countries, first, last = stale.agg(F.collect_set("country"), F.min("date"), F.max("date")).first()
    if first is not None:
        sums = changes.group_sums(one_vocabulary(warehouse.facts.read(countries, first, last)), stale).checkpoint()
        changes.refresh_top_makers(warehouse.top_makers, sums, stale)
        changes.refresh_monthly_totals(warehouse.totals, sums, stale)
        changes.refresh_make_sketches(warehouse.sketches, sums, stale)


def latest_make_facts(warehouse: MonthlyWarehouse, countries: DataFrame) -> DataFrame:
    """The facts of countries that report makes, from the first month on that is the latest
    of one of them; older files aren't opened."""
    latest = (warehouse.totals.read().join(countries.where("has_makes"), "country", "left_semi")
              .groupBy("country").agg(F.max("date").alias("date")))
    names, first = latest.agg(F.collect_set("country"), F.min("date")).first()
    return warehouse.facts.read(names, first)


def monthly_run(spark: SparkSession, landing_dir: str, warehouse_dir: str, countries: DataFrame,
                as_of) -> DataFrame:
    """Load what has landed for the run date ``as_of`` and, if that changed anything, renew the
    summaries and rebuild the world series and the documents.

    Returns the ledger's newest entry for every file: ``path, length, modified, reason,
    noted_at``, with a null reason for files loaded in full.  A run that was stopped can be
    repeated; repeating a finished one changes nothing.
    """
    warehouse = MonthlyWarehouse(spark, warehouse_dir)
    months = load_snapshots(warehouse, landing_dir, as_of).unionByName(
        load_workbooks(warehouse, landing_dir, as_of)).distinct().checkpoint()
    base = warehouse.path.rstrip("/")
    if not months.isEmpty() or not table_exists(spark, f"{base}/api_documents"):
        refresh_summaries(warehouse, months)
        totals = warehouse.totals.read()
        write_table(adoption.world_adoption(adoption.bev_adoption(totals, countries)),
                    f"{base}/world_adoption")
        # With the totals at hand, only the latest months' makes are read from the facts.
        publish.publish_api_documents(spark, one_vocabulary(latest_make_facts(warehouse, countries)), countries,
                                      warehouse.top_makers.read(), f"{base}/api_documents", totals)
    return ledger.latest_entries(spark, warehouse.files)
