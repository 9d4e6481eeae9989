from datetime import date

import pytest
from pyspark.sql import functions as F

from voltline.plans.changes import MONTHLY_TOTALS
from voltline.session import run_dir
from voltline.sources.key_filters import key_filter
from voltline.sources.sinks import append_new
from voltline.sources.versions import VersionedTable


def rows(spark, *keys, value=1.0):
    return spark.createDataFrame([(c, d, "BEV", value, 1) for c, d in keys], MONTHLY_TOTALS)


def stored(df):
    return sorted((r.country, str(r.date), r.registrations) for r in df.collect())


JAN, FEB, MAR = (date(2024, m, 1) for m in (1, 2, 3))


def test_replaces_countries_and_months(spark):
    table = VersionedTable(spark, run_dir(spark, "versions"), MONTHLY_TOTALS)
    assert not table.exists() and table.read().count() == 0
    table.append(rows(spark, ("fi", JAN), ("fi", FEB), ("no", JAN), ("no", None)))
    table.append(rows(spark, ("ch", JAN)))
    table.replace(rows(spark, ("fi", MAR), value=2.0), spark.createDataFrame([("fi",)], "country string"))
    rest = [("ch", "2024-01-01", 1.0), ("fi", "2024-03-01", 2.0)]
    assert stored(table.read()) == [*rest, ("no", "2024-01-01", 1.0), ("no", "None", 1.0)]
    months = spark.createDataFrame([("no", JAN), ("no", FEB)], "country string, date date")
    table.replace(rows(spark, ("no", FEB), value=3.0), months)
    assert stored(table.read()) == [*rest, ("no", "2024-02-01", 3.0), ("no", "None", 1.0)]
    table.replace(table.read().limit(0), months)
    assert stored(table.read(["no", "fi"], FEB, MAR)) == rest[1:]


def test_a_stopped_or_beaten_writer_changes_nothing(spark):
    path = run_dir(spark, "versions")
    table = VersionedTable(spark, path, MONTHLY_TOTALS)
    table.append(rows(spark, ("fi", JAN)))
    number, files = table._latest()
    late = table._write(rows(spark, ("fi", FEB)))  # written, but no list names it yet
    assert table.read().count() == 1
    with open(f"{path.removeprefix('file:')}/lists/{number + 2:08d}", "w") as f:
        f.write('[["data/')  # stopped while it wrote its list
    assert table.read().count() == 1
    table._switch(number, files)
    with pytest.raises(Exception, match="exist"):
        table._switch(number, files + late)


def test_a_month_is_read_from_few_files(spark):
    table = VersionedTable(spark, run_dir(spark, "versions"), MONTHLY_TOTALS)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        months = spark.range(120).select(F.add_months(F.lit("2015-01-01"), F.col("id").cast("int")).alias("date"))
        copies = spark.range(200).select(F.col("id").cast("double").alias("registrations"))
        table.append(months.crossJoin(copies).select(
            F.lit("de").alias("country"), "date", F.lit("BEV").alias("fuel_type"), "registrations",
            F.lit(1).cast("long").alias("n_rows")))
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    month = table.read(["de"], JAN, JAN)
    assert month.count() == 200
    assert len(month.inputFiles()) <= 2 < len(table.read().inputFiles())


KEYS = ["country", "date", "fuel_type", "registrations"]


def test_appends_read_stored_rows_for_possible_matches_only(spark, monkeypatch):
    table = VersionedTable(spark, run_dir(spark, "versions"), MONTHLY_TOTALS, KEYS)
    many = spark.range(20_000).select(
        F.lit("de").alias("country"), F.lit(JAN).alias("date"), F.lit(None).cast("string").alias("fuel_type"),
        F.col("id").cast("double").alias("registrations"), F.lit(1).cast("long").alias("n_rows"))
    assert append_new(table, many, KEYS).count() == 20_000
    reads = []
    read = VersionedTable.read
    monkeypatch.setattr(VersionedTable, "read", lambda self, *a: reads.append(a) or read(self, *a))
    later = many.where("registrations < 50").withColumn("date", F.lit(MAR))
    assert append_new(table, later, KEYS).count() == 50 and not reads
    shifted = many.withColumn("registrations", F.col("registrations") + 10_000)  # half are stored
    new = append_new(table, shifted.unionByName(later).unionByName(many.limit(0)), KEYS)
    assert new.count() == 10_000 and reads == [(["de"], JAN, MAR)]
    assert read(table).count() == read(table).distinct().count() == 30_050


def test_few_new_keys_are_taken_for_stored_ones(spark):
    table = VersionedTable(spark, run_dir(spark, "versions"), MONTHLY_TOTALS, KEYS)
    numbers = spark.range(40_000).select(
        F.lit("de").alias("country"), F.lit(JAN).alias("date"), F.lit("BEV").alias("fuel_type"),
        F.col("id").cast("double").alias("registrations"), F.lit(1).cast("long").alias("n_rows"))
    stored_half = F.col("registrations") % 2 == 0
    table.append(numbers.where(stored_half))
    found = table.maybe_stored(numbers, ["de"], JAN, JAN)
    assert found.where(stored_half).count() == 20_000
    assert found.where(~stored_half).count() < 20_000 * 0.02


def test_loads_without_key_filters_are_compared(spark):
    path = run_dir(spark, "versions")
    VersionedTable(spark, path, MONTHLY_TOTALS).append(rows(spark, ("fi", JAN)))
    table = VersionedTable(spark, path, MONTHLY_TOTALS, KEYS)
    assert append_new(table, rows(spark, ("fi", JAN), ("fi", FEB)), KEYS).count() == 1


def test_a_filter_block_is_built_in_one_place(spark):
    rows = spark.range(1000).select(F.col("id").cast("string").alias("make"))
    plan = key_filter(rows, ["make"], "load")._jdf.queryExecution().executedPlan().toString()
    before_shuffle = plan.split("Exchange hashpartitioning(block")[-1]
    assert "bitmap_construct_agg" in plan and "bitmap_construct_agg" not in before_shuffle
