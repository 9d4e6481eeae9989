"""Jobs: each view or pipeline bound to a folder of Parquet tables.

Every function here takes ``(spark, tables_dir)``, reads the tables it
needs from ``tables_dir`` (``<name>.parquet``) and returns the result
DataFrame.  Parameters take their documented defaults; jobs that write a
table write it into a fresh folder under the session's shared folder
(``spark.checkpoint.dir``) and return it as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.plans import (adoption, archive, forecast, growth, history, ingest, makes,
                            publish, quality, seasons)
from voltline.schema import BEV
from voltline.session import run_dir
from voltline.sources.sinks import write_table
from voltline.sources.tables import Warehouse


def trailing_year_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return growth.trailing_year_growth(w.registrations, w.countries)


def latest_month_growth_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return growth.latest_month_growth(w.registrations, w.countries)


def recent_periods_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return growth.recent_periods(w.registrations, w.countries)


def monthly_yoy_by_fuel_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return growth.monthly_yoy_by_fuel(w.registrations, w.countries)


def country_scorecard_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return growth.country_scorecard(w.registrations, w.countries)


def fuel_category_history_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return history.fuel_category_history(w.registrations, w.countries)


def monthly_by_fuel_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return history.monthly_by_fuel(w.registrations, w.countries)


def fuel_history_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return history.fuel_history(w.registrations, w.countries)


def fuel_mix_trend_job(spark, tables_dir, window: int = 3):
    w = Warehouse(spark, tables_dir)
    return history.fuel_mix_trend(w.registrations, w.countries, window)


def rolling_monthly_totals_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return history.rolling_monthly_totals(w.registrations, w.countries)


def peak_monthly_volume_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return history.peak_monthly_volume(w.registrations, w.countries)


def series_gaps_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return history.series_gaps(w.registrations, w.countries)


def bev_adoption_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return adoption.bev_adoption(w.registrations, w.countries)


def build_world_adoption_job(spark, tables_dir):
    """Write the world series as a table and return it as read back."""
    w = Warehouse(spark, tables_dir)
    series = adoption.world_adoption(adoption.bev_adoption(w.registrations, w.countries))
    path = f"{run_dir(spark, 'world_adoption')}/world_adoption"
    write_table(series, path)
    return spark.read.parquet(path)


def bev_share_league_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return adoption.bev_share_league(w.registrations, w.countries)


def scan_supported_countries_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return quality.scan_supported_countries(w.registrations, w.countries)


def country_labels_job(spark, tables_dir):
    return quality.country_labels(Warehouse(spark, tables_dir).countries)


def freshness_report_job(spark, tables_dir):
    regs = Warehouse(spark, tables_dir).registrations
    return quality.freshness_report(regs, quality.default_as_of(regs))


def fuel_label_audit_job(spark, tables_dir):
    return quality.fuel_label_audit(Warehouse(spark, tables_dir).registrations)


def repeated_row_report_job(spark, tables_dir):
    return quality.repeated_row_report(Warehouse(spark, tables_dir).registrations)


def distinct_makes_per_country_job(spark, tables_dir):
    return quality.distinct_makes_per_country(Warehouse(spark, tables_dir).registrations)


def approx_distinct_makes_job(spark, tables_dir):
    return quality.approx_distinct_makes(Warehouse(spark, tables_dir).registrations)


def build_top_makers_job(spark, tables_dir):
    """Write the top-makers summary partitioned by country; return it read back."""
    summary = makes.build_top_makers(Warehouse(spark, tables_dir).registrations)
    path = f"{run_dir(spark, 'top_makers')}/top_makers"
    write_table(summary, path, partition_by=["country"])
    return spark.read.parquet(path).select("country", "date", "make", "bev_sales",
                                           "bev_percentage")


def latest_top_makers_job(spark, tables_dir):
    """The summary is materialized once (as the stored summary table would
    be), then read for its latest month."""
    w = Warehouse(spark, tables_dir)
    summary = makes.build_top_makers(w.registrations).checkpoint()
    return makes.latest_top_makers(summary, w.countries)


def monthly_bev_make_ranks_job(spark, tables_dir):
    regs = Warehouse(spark, tables_dir).registrations
    return makes.monthly_bev_make_ranks(makes.build_top_makers(regs))


def top_makes_by_volume_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return makes.top_makes_by_volume(w.registrations, w.countries)


def top_make_fuel_mix_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return makes.top_make_fuel_mix(w.registrations, w.countries)


def top_bev_make_series_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return makes.top_bev_make_series(w.registrations, w.countries)


def ever_top_make_series_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return makes.ever_top_make_series(w.registrations, w.countries)


def top_make_trend_job(spark, tables_dir, window: int = 3):
    w = Warehouse(spark, tables_dir)
    return makes.top_make_trend(w.registrations, w.countries, window)


def make_fuel_shares_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return makes.make_fuel_shares(w.registrations, w.countries)


def make_market_share_job(spark, tables_dir, make: str | None = None, fuel: str = BEV,
                          window: int = 3):
    """Market share of one manufacturer label (default: the alphabetically first),
    all its spellings, in one fuel."""
    w = Warehouse(spark, tables_dir)
    label = F.lit(make) if make else w.make_aliases.agg(F.min("label")).scalar()
    spellings = w.make_aliases.where(F.col("label") == label).select(F.col("alias").alias("make"))
    return makes.make_market_share(w.registrations, w.countries, fuel, spellings, window)


def export_market_share_csv_job(spark, tables_dir, fuel: str = BEV, window: int = 3):
    """One CSV per manufacturer label of its market share in all make-reporting countries."""
    w = Warehouse(spark, tables_dir)
    share = makes.make_label_market_share(w.registrations, w.countries, w.make_aliases, window)
    return publish.export_market_share_csv(spark, share.where(F.col("fuel_type") == fuel), w.countries,
                                           run_dir(spark, "market_share_csv"), fuel, window)


def missing_countries_notice_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return makes.missing_countries_notice(w.registrations, w.countries, w.make_aliases)


def resolve_make_aliases_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return makes.resolve_make_aliases(w.registrations, w.make_aliases)


def _series(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return w.registrations, forecast.adoption_series(w.registrations, w.countries)


def s_curve_job(spark, tables_dir, window: int = 3):
    _, series = _series(spark, tables_dir)
    return forecast.s_curve(series, window)


def export_s_curve_csv_job(spark, tables_dir, months_back=(0,), as_of=None, window: int = 3,
                           horizon: int = 60):
    """One CSV per country, and one for the world, of its adoption curve and the chosen
    backtests, labelled from ``as_of`` (default: the data's run date)."""
    curves = s_curve_backtest_job(spark, tables_dir, months_back, as_of, window, horizon)
    return publish.export_s_curve_csv(spark, curves, run_dir(spark, "s_curve_csv"), window)


def s_curve_backtest_job(spark, tables_dir, months_back=tuple(range(37)), as_of=None, window: int = 3,
                         horizon: int = 60):
    """Every cut from 0 to 36 months, labelled from the data's run date."""
    regs, series = _series(spark, tables_dir)
    return forecast.s_curve_backtest(series, months_back, as_of or quality.default_as_of(regs), window,
                                     horizon)


def backtest_error_summary_job(spark, tables_dir):
    _, series = _series(spark, tables_dir)
    return forecast.backtest_error_summary(series)


def s_curve_nonlinear_job(spark, tables_dir):
    _, series = _series(spark, tables_dir)
    return forecast.s_curve_nonlinear(series)


def wide_feed_bad_cells_job(spark, tables_dir):
    return ingest.wide_feed_bad_cells(Warehouse(spark, tables_dir).csv_lines)


def wide_csv_cells_job(spark, tables_dir):
    return ingest.wide_csv_cells(Warehouse(spark, tables_dir).csv_lines)


def load_wide_feed_job(spark, tables_dir):
    """Load the landed snapshots into a fresh served table, for the month
    after the newest landed snapshot; return the loaded rows."""
    lines = Warehouse(spark, tables_dir).csv_lines
    table = f"{run_dir(spark, 'wide_feed')}/monthly_registrations"
    return ingest.load_wide_feed(spark, lines, table, ingest.landed_run_date(lines))


def export_fuel_mix_csv_job(spark, tables_dir, window: int = 3):
    """One CSV per served country of its fuel shares in a fresh folder."""
    trend = fuel_mix_trend_job(spark, tables_dir, window)
    return publish.export_fuel_mix_csv(spark, trend, run_dir(spark, "fuel_mix_csv"), window)


def publish_api_documents_job(spark, tables_dir):
    """The summary is materialized once, as the stored summary table would be."""
    w = Warehouse(spark, tables_dir)
    summary = makes.build_top_makers(w.registrations).checkpoint()
    return publish.publish_api_documents(spark, w.registrations, w.countries, summary,
                                         run_dir(spark, "api_documents"))


def make_label_market_share_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return makes.make_label_market_share(w.registrations, w.countries, w.make_aliases)


def make_totals_revisions_job(spark, tables_dir):
    return quality.make_totals_revisions(Warehouse(spark, tables_dir).make_totals)


def breakdown_overlap_check_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return quality.breakdown_overlap_check(w.registrations, w.make_totals)


def export_top_make_trend_csv_job(spark, tables_dir):
    """One CSV per make-reporting country of its top-make lines (window 3)."""
    w = Warehouse(spark, tables_dir)
    trend = makes.top_make_trend(w.registrations, w.countries, window=3)
    return publish.export_top_make_trend_csv(spark, trend, run_dir(spark, "top_makes_csv"), 3)


def unlisted_make_spellings_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return quality.unlisted_make_spellings(w.registrations, w.make_aliases)


def top_make_peak_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return makes.top_make_peak(w.registrations, w.countries)


def build_harmonised_registrations_job(spark, tables_dir):
    """Write the analysis-ready facts partitioned by country, replacing the
    whole table; return it read back."""
    w = Warehouse(spark, tables_dir)
    facts = makes.harmonised_registrations(w.registrations, w.countries, w.make_aliases)
    path = f"{run_dir(spark, 'harmonised')}/harmonised_registrations"
    write_table(facts, path, partition_by=["country"])
    return spark.read.schema(facts.schema).parquet(path).select(*facts.columns)


def adoption_milestones_job(spark, tables_dir, window: int = 3):
    return forecast.adoption_milestones(s_curve_job(spark, tables_dir, window))


def wide_refresh_preview_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return ingest.wide_refresh_preview(w.csv_lines, w.registrations)


def landed_file_report_job(spark, tables_dir):
    """For the month after the newest period that any landed file names."""
    w = Warehouse(spark, tables_dir)
    as_of = ingest.landed_run_date(w.csv_lines.select("path").union(w.sheet_rows.select("path")))
    return ingest.landed_file_report(w.csv_lines, w.sheet_rows, as_of)


def adoption_lag_job(spark, tables_dir, window: int = 3):
    return forecast.adoption_lag(s_curve_job(spark, tables_dir, window))


def seasonal_adjustment_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return seasons.seasonal_adjustment(w.registrations, w.countries)


def nowcast_recent_months_job(spark, tables_dir, as_of: str = "2025-01-01"):
    w = Warehouse(spark, tables_dir)
    return seasons.nowcast_recent_months(w.registrations, w.countries, as_of)


def registrations_forecast_job(spark, tables_dir):
    w = Warehouse(spark, tables_dir)
    return seasons.registrations_forecast(w.registrations, w.countries)


def build_manufacturer_volumes_job(spark, tables_dir):
    """Write every manufacturer's monthly volumes partitioned by country; return them read back."""
    w = Warehouse(spark, tables_dir)
    volumes = makes.manufacturer_volumes(w.registrations, w.make_totals, w.countries, w.make_aliases)
    path = f"{run_dir(spark, 'manufacturer_volumes')}/manufacturer_volumes"
    write_table(volumes, path, partition_by=["country"])
    return spark.read.schema(volumes.schema).parquet(path).select(*volumes.columns)


def workbook_reconciliation_job(spark, tables_dir):
    return archive.workbook_reconciliation(Warehouse(spark, tables_dir).sheet_rows)


def rebuild_from_archive_job(spark, tables_dir):
    """Write both restored tables into a fresh folder; return their rows read back."""
    w = Warehouse(spark, tables_dir)
    return archive.rebuild_from_archive(spark, w.csv_lines, w.sheet_rows, run_dir(spark, "restored"))
