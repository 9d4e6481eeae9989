"""The landed files as an archive: checked against themselves, and tables restored from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltline.functions import map_fuel
from voltline.operators.filters import drop_zero_counts
from voltline.plans import ingest
from voltline.schema import (MAKE_TOTALS, REGISTRATIONS, WORKBOOK_FUEL_BLOCK_ROWS, WORKBOOK_FUEL_CATEGORIES,
                             WORKBOOK_FUEL_MARKER, WORKBOOK_HEADER_ROW, WORKBOOK_TOTAL_MARKER)
from voltline.sources import wide_csv
from voltline.sources.sinks import write_table

#: A run date after every period, which lets all files through.
NO_GATE = "9999-01-01"


def workbook_reconciliation(sheet_rows: DataFrame) -> DataFrame:
    """Per workbook, the sums of its breakdowns by make and by fuel beside the totals it
    states, and whether all four agree.

    ``unmapped`` is the part of ``fuel_sum`` under labels that no fuel category has, which
    a load drops.
    """
    rows = ingest.last_sheet_rows(sheet_rows)
    book, at, label = Window.partitionBy("path"), F.col("row_idx"), F.col("label")

    def first(condition):
        return F.min(F.when(condition, at)).over(book)

    rows = rows.withColumn("fuels", first(label == WORKBOOK_FUEL_MARKER))
    end = F.col("fuels") + (WORKBOOK_FUEL_BLOCK_ROWS - 1)
    is_total = label == WORKBOOK_TOTAL_MARKER
    rows = (rows.withColumn("total", first(is_total & (at > WORKBOOK_HEADER_ROW)
                                           & (at < F.coalesce("fuels", at + 1))))
            .withColumn("fuel_end", first(is_total & (at > end))))
    is_make = (at > WORKBOOK_HEADER_ROW) & (at < F.coalesce("total", "fuels", at + 1))
    is_fuel = at.between(F.col("fuels"), end)
    dropped = is_fuel & map_fuel("label", WORKBOOK_FUEL_CATEGORIES).isNull()

    def total(condition):
        return F.sum(F.when(condition, F.col("registrations")))

    sums = rows.groupBy("path").agg(
        total(is_make).alias("make_sum"), total(at == F.col("total")).alias("make_total"),
        total(is_fuel).alias("fuel_sum"), total(at == F.col("fuel_end")).alias("fuel_total"),
        F.coalesce(total(dropped), F.lit(0.0)).alias("unmapped"))
    agree = ((F.col("make_sum") == F.col("make_total")) & (F.col("make_sum") == F.col("fuel_sum"))
             & (F.col("make_sum") == F.col("fuel_total")))
    return sums.withColumn("agrees", F.coalesce(agree, F.lit(False)))


def latest_valid_snapshots(lines: DataFrame) -> DataFrame:
    """Rows of each country's latest-landed valid file that has any, as the served table
    stores them."""
    rows = drop_zero_counts(wide_csv.valid_rows(wide_csv.cells(lines)))
    usable = wide_csv.landed_files(lines).join(rows.select("path").distinct(), "path", "left_semi")
    newest = F.max(F.struct("landed_at", "path")).alias("newest")
    # One file per country: bounded by the number of wide-feed countries.
    chosen = F.broadcast(usable.groupBy("country").agg(newest).select("country", "newest.*"))
    rows = drop_zero_counts(wide_csv.valid_rows(wide_csv.cells(lines.join(chosen, "path", "left_semi"))))
    return rows.join(chosen, "path").select(
        "country", "date", "fuel_type", "make", "registrations", F.lit(ingest.WIDE_FEED).alias("feed"),
        F.col("landed_at").alias("loaded_at"))


def latest_books(rows: DataFrame) -> DataFrame:
    """Rows of the latest-landed workbook of each country and month."""
    newest = F.max(F.struct("landed_at", "path")).over(Window.partitionBy("country", "date"))
    return rows.withColumn("newest", newest["path"]).where("path = newest").drop("newest")


def rebuild_from_archive(spark: SparkSession, lines: DataFrame, sheet_rows: DataFrame,
                         out_dir: str) -> DataFrame:
    """Write ``monthly_registrations`` and ``make_totals`` under ``out_dir`` from landed files
    alone, and return the rows read back with their table as ``target``.

    Only the latest usable file counts for each country (wide files) or each country and
    month (workbooks), so revised figures replace earlier ones.  Old and unreleased
    periods are restored too; files that a load would reject are not.
    """
    makes, _ = ingest.workbook_make_rows(sheet_rows, NO_GATE)
    fuels, _ = ingest.workbook_fuel_rows(sheet_rows, NO_GATE)
    tables = {
        "monthly_registrations": (REGISTRATIONS, latest_valid_snapshots(lines).unionByName(
            ingest.fuel_fact_rows(latest_books(fuels)))),
        "make_totals": (MAKE_TOTALS, ingest.make_total_rows(latest_books(makes)).distinct())}
    restored = None
    for name, (schema, rows) in tables.items():
        write_table(rows.select(*schema.fieldNames()), f"{out_dir}/{name}", partition_by=["country"])
        back = _restored(spark, f"{out_dir}/{name}", schema, name)
        restored = back if restored is None else restored.unionByName(back)
    return restored


def _restored(spark: SparkSession, path: str, schema: StructType, name: str) -> DataFrame:
    rows = spark.read.schema(schema).parquet(path)
    if "fuel_type" not in rows.columns:
        rows = rows.withColumn("fuel_type", F.lit(None).cast("string"))
    return rows.select(F.lit(name).alias("target"), "country", "date", "fuel_type", "make",
                       "registrations", "loaded_at")


# DuckDB statements over the landed rows stating what both jobs return.
_CATEGORY = "CASE label " + " ".join(
    f"WHEN '{label}' THEN '{category}'" for label, category in WORKBOOK_FUEL_CATEGORIES.items()) + " END"

_SHEET_SQL = """
s AS (SELECT path, row_idx, landed_at, cells[1] AS label, trim(coalesce(cells[4], '')) AS d,
             CASE WHEN isfinite(TRY_CAST(cells[4] AS DOUBLE)) THEN TRY_CAST(cells[4] AS DOUBLE) END AS v
      FROM sheet_rows r WHERE sheet = (SELECT max(sheet) FROM sheet_rows q WHERE q.path = r.path)),
b AS (SELECT path, min(row_idx) FILTER (label = 'Benzin') AS b FROM s GROUP BY path)"""

WORKBOOK_RECONCILIATION_SQL = f"""
WITH {_SHEET_SQL},
m AS (SELECT b.path, b.b, min(row_idx) FILTER (label = 'Total' AND row_idx > 9
                                               AND row_idx < coalesce(b, 1e9)) AS t,
             min(row_idx) FILTER (label = 'Total' AND row_idx > b + 7) AS ft
      FROM s JOIN b ON s.path = b.path GROUP BY ALL),
g AS (SELECT m.path, sum(v) FILTER (row_idx > 9 AND row_idx < coalesce(t, b, 1e9)) AS make_sum,
             sum(v) FILTER (row_idx = t) AS make_total,
             sum(v) FILTER (row_idx BETWEEN b AND b + 7) AS fuel_sum,
             sum(v) FILTER (row_idx = ft) AS fuel_total,
             coalesce(sum(v) FILTER (row_idx BETWEEN b AND b + 7 AND {_CATEGORY} IS NULL), 0) AS unmapped
      FROM s JOIN m ON s.path = m.path GROUP BY m.path)
SELECT *, coalesce(make_sum = make_total AND make_sum = fuel_sum AND make_sum = fuel_total, false) AS agrees
FROM g
"""

REBUILD_FROM_ARCHIVE_SQL = f"""
WITH {ingest.WIDE_CELLS_SQL},
r AS (SELECT * FROM good WHERE registrations IS DISTINCT FROM 0.0),
files AS (SELECT path, split_part(path, '/', 3) AS country, max(landed_at) AS landed_at
          FROM csv_lines WHERE path IN (SELECT path FROM r) GROUP BY path),
chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY country
                            ORDER BY landed_at DESC, path DESC) AS n FROM files) x WHERE n = 1),
{_SHEET_SQL},
k AS (SELECT s.path, split_part(s.path, '/', 3) AS country, max(landed_at) AS landed_at, b.b,
             CAST(try_strptime(regexp_extract(s.path, '/([0-9]{{4}}-[0-9]{{2}})_[^/]*$', 1) || '-01',
                               '%Y-%m-%d') AS DATE) AS date,
             min(row_idx) FILTER (label = 'Total' AND row_idx > 9) AS t,
             min(row_idx) FILTER (label = 'Benzin' AND row_idx > 9) AS mb
      FROM s JOIN b ON s.path = b.path GROUP BY s.path, b.b),
mk AS (SELECT k.*, s.label, s.v, s.d FROM s JOIN k ON s.path = k.path
       WHERE row_idx > 9 AND row_idx < least(t, coalesce(mb, t)) AND (trim(label) <> '' OR v IS NOT NULL)),
fu AS (SELECT k.*, s.label, s.v, s.d FROM s JOIN k ON s.path = k.path WHERE row_idx BETWEEN b AND b + 7),
mg AS (SELECT *, rank() OVER (PARTITION BY country, date ORDER BY landed_at DESC, path DESC) AS n FROM mk
       WHERE date IS NOT NULL AND path NOT IN (SELECT path FROM mk WHERE d <> '' AND v IS NULL)),
fg AS (SELECT *, {_CATEGORY} AS c, rank() OVER (PARTITION BY country, date
                                                ORDER BY landed_at DESC, path DESC) AS n FROM fu
       WHERE date IS NOT NULL AND {_CATEGORY} IS NOT NULL
         AND path NOT IN (SELECT path FROM fu WHERE d <> '' AND v IS NULL))
SELECT 'monthly_registrations' AS target, c.country, r.date, r.fuel_type, r.make, r.registrations,
       c.landed_at AS loaded_at
FROM r JOIN chosen c ON r.path = c.path
UNION ALL
SELECT 'monthly_registrations', country, date, c, NULL, coalesce(sum(v), 0), landed_at FROM fg WHERE n = 1
GROUP BY country, date, c, landed_at
UNION ALL
SELECT DISTINCT 'make_totals', country, date, NULL, label, v, landed_at FROM mg WHERE n = 1
"""
