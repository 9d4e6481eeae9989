"""Publishing: per-country CSV downloads and the website's JSON documents."""

from __future__ import annotations

import uuid
from urllib.parse import unquote as url_unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltline.functions.scalar import plain_path
from voltline.operators.joins import checked_broadcast
from voltline.plans import forecast, growth, history, makes
from voltline.plans.common import monthly_fuel_totals

CSV_COLUMNS = ["date", "fuel_type", "value"]
# Labels keep their spaces ("BEV " and "BEV" are different fuels).
_CSV_OPTIONS = {"header": True, "ignoreLeadingWhiteSpace": False,
                "ignoreTrailingWhiteSpace": False}


def fuel_mix_file_name(country, window: int) -> Column:
    """``<country>_national_car_sales_rw<window>.csv``."""
    return F.concat(country, F.lit(f"_national_car_sales_rw{window}.csv"))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def write_named_csv(spark: SparkSession, df: DataFrame, out_dir: str, name_col: str,
                    columns) -> None:
    """Write one CSV file with a header per value of ``name_col``, named by
    that value, directly under ``out_dir`` (``columns`` in that order, no
    index column, label spaces kept).

    Rows are clustered by file name so each file is written by one task;
    the part files are then renamed to their final names (file-system
    metadata only, nothing passes through the driver).
    """
    columns = list(columns)
    parts = f"{out_dir.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    (df.select(name_col, *columns)
     .repartition(name_col).sortWithinPartitions(name_col, *columns)
     .write.mode("overwrite").partitionBy(name_col).options(**_CSV_OPTIONS).csv(parts))
    fs, jvm = _fs(spark, parts)
    for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(parts)):
        folder = status.getPath()
        if not status.isDirectory() or "=" not in folder.getName():
            continue
        name = url_unquote(folder.getName().split("=", 1)[1])
        for part in fs.listStatus(folder):
            if part.getPath().getName().endswith(".csv"):
                target = jvm.org.apache.hadoop.fs.Path(f"{out_dir}/{name}")
                if not fs.rename(part.getPath(), target):
                    raise OSError(f"could not write {target}; is it there already?")
    fs.delete(jvm.org.apache.hadoop.fs.Path(parts), True)


def read_named_csv(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """Rows of every CSV file directly under ``out_dir`` with its file name."""
    fs, jvm = _fs(spark, out_dir)
    if not fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{out_dir}/*.csv")):
        return spark.createDataFrame([], f"file_name STRING, {schema}")
    back = spark.read.schema(schema).options(**_CSV_OPTIONS).csv(f"{out_dir}/*.csv")
    return back.select(plain_path("_metadata.file_name").alias("file_name"), "*")


def export_fuel_mix_csv(spark: SparkSession, trend: DataFrame, out_dir: str,
                        window: int) -> DataFrame:
    """Write each country's smoothed fuel mix as one downloadable CSV file
    (``date,fuel_type,value``) named after the country and window.
    Returns the rows read back from the written files, with their file name.
    """
    named = trend.withColumn("file_name", fuel_mix_file_name(F.col("country"), window))
    write_named_csv(spark, named, out_dir, "file_name", CSV_COLUMNS)
    return read_named_csv(spark, out_dir, "date DATE, fuel_type STRING, value DOUBLE")


def top_makers_file_name(country, window: int) -> Column:
    """``<country>_top_BEV_manufacturers_rw<window>.csv``."""
    return F.concat(country, F.lit(f"_top_BEV_manufacturers_rw{window}.csv"))


def export_top_make_trend_csv(spark: SparkSession, trend: DataFrame, out_dir: str,
                              window: int) -> DataFrame:
    """Write each country's smoothed top-make lines as one CSV file
    (``date,make,width,registrations``) named after the country and window;
    returns the rows read back with their file name."""
    named = trend.withColumn("file_name", top_makers_file_name(F.col("country"), window))
    write_named_csv(spark, named, out_dir, "file_name", ["date", "make", "width", "registrations"])
    return read_named_csv(spark, out_dir,
                          "date DATE, make STRING, width STRING, registrations DOUBLE")


def market_share_file_names(labels: DataFrame, countries: DataFrame, fuel: str, window: int) -> DataFrame:
    """``label, file_name`` for every manufacturer label:
    ``<label in lower case>_<fuel>_<countries>_rw<window>.csv``.

    Signs that file systems refuse become ``_``; labels that would share a name are numbered.
    """
    keys = countries.where("has_makes").agg(
        F.array_join(F.sort_array(F.collect_set("country")), "_")).scalar()
    stem = F.regexp_replace(F.concat_ws("_", F.lower("label"), F.lit(fuel)), r"[\x00-\x1f/\\\\:*?\"<>|%#]", "_")
    nth = F.row_number().over(Window.partitionBy("stem").orderBy("label"))
    named = labels.select("label").distinct().withColumn("stem", stem).withColumn("nth", nth)
    number = F.when(F.col("nth") == 1, "").otherwise(F.concat(F.lit("-"), F.col("nth").cast("string")))
    return named.select("label", F.concat("stem", number, F.lit("_"), keys, F.lit(f"_rw{window}.csv"))
                        .alias("file_name"))


def export_market_share_csv(spark: SparkSession, share: DataFrame, countries: DataFrame, out_dir: str,
                            fuel: str, window: int) -> DataFrame:
    """Write every manufacturer's smoothed market share in all countries as one CSV file
    (``date,mkt_share,country``).  ``share`` has the columns ``label, country, date,
    mkt_share``.  Returns the rows read back, with their label and file name."""
    # One row per manufacturer label.
    names = market_share_file_names(share.select("label"), countries, fuel, window).checkpoint()
    write_named_csv(spark, share.join(checked_broadcast(names), "label"), out_dir, "file_name",
                    ["date", "mkt_share", "country"])
    back = read_named_csv(spark, out_dir, "date DATE, mkt_share DOUBLE, country STRING")
    return back.join(checked_broadcast(names), "file_name").select(
        "label", "file_name", "country", "date", "mkt_share")


def export_s_curve_csv(spark: SparkSession, curves: DataFrame, out_dir: str, window: int) -> DataFrame:
    """Write each series' adoption curve, with its backtests, as one CSV file,
    ``<country>_s_curve_like_adoption_rw<window>.csv``; ``curves`` are rows of
    ``forecast.s_curve_backtest``.  Returns the rows read back with their file name."""
    schema = ("months_back INT, month_label STRING, date DATE, kind STRING, share DOUBLE, "
              "fitted DOUBLE")
    named = curves.withColumn("file_name", F.concat(
        "country", F.lit(f"_s_curve_like_adoption_rw{window}.csv")))
    write_named_csv(spark, named, out_dir, "file_name", [c.split()[0] for c in schema.split(", ")])
    return read_named_csv(spark, out_dir, schema)


def _field(name: str):
    return lambda row: row[name]


def to_column_json(df: DataFrame, cols, sort_keys, key: str = "country") -> DataFrame:
    """One ``{column: [values]}`` JSON document per ``key``, rows ordered by
    ``sort_keys`` (Columns; ascending).  Each document holds one country's
    rows of an aggregated view, so the collected list is bounded by the
    view's grain, never by the raw data."""
    fields = [c.alias(f"__k{i}") for i, c in enumerate(sort_keys)] + [F.col(c) for c in cols]
    rows = df.groupBy(key).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("rows"))
    body = F.struct(*[F.transform("rows", _field(c)).alias(c) for c in cols])
    return rows.select(key, F.to_json(body).alias("body"))


def history_document(hist: DataFrame) -> DataFrame:
    """The history document: ``{"date": [...], "<fuel>": [...], ...,
    "last_update": "..."}``, one value per date for every fuel."""
    per_fuel = hist.groupBy("country", "fuel_type").agg(
        F.array_sort(F.collect_list(F.struct("date", "registrations"))).alias("points"))
    per_fuel = per_fuel.select("country", "fuel_type",
                               F.transform("points", lambda p: p["registrations"]).alias("values"))
    fuels = per_fuel.groupBy("country").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("fuel_type", "values"))))
        .alias("fuels"))
    dates = hist.groupBy("country").agg(
        F.array_sort(F.collect_set("date")).alias("dates"),
        F.max("last_update").alias("last_update"))
    doc = dates.join(fuels, "country")
    fuel_json = F.to_json("fuels")
    inner = F.expr("substring(fuels_json, 2, length(fuels_json) - 2)")
    return doc.withColumn("fuels_json", fuel_json).select(
        "country",
        F.concat(F.lit('{"date":'), F.to_json(F.transform("dates", lambda d: d.cast("string"))),
                 F.when(F.size(F.map_keys("fuels")) > 0, F.concat(F.lit(","), inner))
                 .otherwise(F.lit("")),
                 F.lit(',"last_update":"'), F.col("last_update").cast("string"), F.lit('"}'))
        .alias("body"))


def _empty_json(*cols: str) -> str:
    return "{" + ",".join(f'"{c}":[]' for c in cols) + "}"


def api_documents(regs: DataFrame, countries: DataFrame, summary: DataFrame,
                  totals: DataFrame | None = None) -> DataFrame:
    """The documents of every supported country (three, and two more where makes
    are reported; a view without rows gives empty lists), as
    ``(country, document, body)``: ``historicals``, ``top_makers``,
    ``table`` (trailing-year growth), ``table2`` (latest-month growth) and
    ``top_makers2`` (fuel mix of the top makes).  The monthly sums per fuel are
    worked out once, for three of them; ``totals`` are such sums if they are stored."""
    monthly = monthly_fuel_totals(regs if totals is None else totals, countries).checkpoint()
    docs = [
        ("historicals", history_document(history.fuel_history(monthly, countries))),
        ("top_makers", to_column_json(
            makes.latest_top_makers(summary, countries),
            ["make", "bev_sales", "bev_percentage"], [F.col("make")])),
        ("table", to_column_json(
            growth.trailing_year_growth(monthly, countries),
            ["fuel_type", "total", "perc_change", "share"], [-F.col("total"), F.col("fuel_type")])),
        ("table2", to_column_json(
            growth.latest_month_growth(monthly, countries),
            ["fuel_type", "total", "perc_change", "share"], [-F.col("total"), F.col("fuel_type")])),
        ("top_makers2", to_column_json(
            makes.top_make_fuel_mix(regs, countries),
            ["make", "fuel_type", "market_share"], [F.col("make"), F.col("fuel_type")])),
    ]
    empty = {"historicals": '{"date":[],"last_update":null}',
             "top_makers": _empty_json("make", "bev_sales", "bev_percentage"),
             "table": _empty_json("fuel_type", "total", "perc_change", "share"),
             "table2": _empty_json("fuel_type", "total", "perc_change", "share"),
             "top_makers2": _empty_json("make", "fuel_type", "market_share")}
    out = None
    for name, doc in docs:
        wanted = countries.where("has_makes") if name.startswith("top_makers") else countries
        doc = (wanted.select("country").distinct().join(doc, "country", "left")
               .select("country", F.lit(name).alias("document"),
                       F.coalesce("body", F.lit(empty[name])).alias("body")))
        out = doc if out is None else out.unionByName(doc)
    return out


def publish_api_documents(spark: SparkSession, regs: DataFrame, countries: DataFrame,
                          summary: DataFrame, out_dir: str,
                          totals: DataFrame | None = None) -> DataFrame:
    """Write the documents as JSON lines partitioned by document name and
    return them as read back."""
    api_documents(regs, countries, summary, totals).write.mode("overwrite") \
        .partitionBy("document").json(out_dir)
    return spark.read.schema("country STRING, body STRING, document STRING").json(out_dir) \
        .select("country", "document", "body")


EXPORT_MARKET_SHARE_CSV_SQL = f"""
SELECT label, lower(label) || '_BEV_' || (SELECT string_agg(country, '_' ORDER BY country)
                                          FROM countries WHERE has_makes) || '_rw3.csv' AS file_name,
       country, date, mkt_share
FROM ({makes.MAKE_LABEL_MARKET_SHARE_SQL}) t WHERE fuel_type = 'BEV'
"""

EXPORT_S_CURVE_CSV_SQL = f"""
SELECT country || '_s_curve_like_adoption_rw3.csv' AS file_name, CAST(0 AS INTEGER) AS months_back,
       CAST(NULL AS VARCHAR) AS month_label, date, kind, share, fitted
FROM ({forecast.S_CURVE_SQL}) t
"""


# DuckDB statement stating what the top-make export returns (read back).
def _export_top_make_trend_sql() -> str:
    return (f"SELECT country || '_top_BEV_manufacturers_rw3.csv' AS file_name, date, make, "
            f"width, registrations FROM ({makes.TOP_MAKE_TREND_SQL}) t")


EXPORT_TOP_MAKE_TREND_CSV_SQL = _export_top_make_trend_sql()
