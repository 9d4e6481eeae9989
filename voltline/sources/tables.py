"""Reading the stored tables of a warehouse folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` (a file or a partitioned folder)."""
    return spark.read.parquet(table_path(base, name))


@dataclass
class Warehouse:
    """Lazy handles on the tables of one warehouse folder."""

    spark: SparkSession
    base: str

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @property
    def registrations(self) -> DataFrame:
        return self.table("monthly_registrations")

    @property
    def countries(self) -> DataFrame:
        return self.table("countries")

    @property
    def make_aliases(self) -> DataFrame:
        return self.table("make_aliases")

    @property
    def make_totals(self) -> DataFrame:
        return self.table("make_totals")

    @property
    def csv_lines(self) -> DataFrame:
        return self.table("csv_lines")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.table("sheet_rows")


def scan_table(spark: SparkSession, path: str, countries=None) -> DataFrame:
    """Read a fact or summary table, optionally only the listed countries.

    On a table partitioned by country the ``isin`` filter prunes
    partitions, so only those countries' files are listed and read.
    """
    df = spark.read.parquet(path)
    if countries is not None:
        df = df.where(F.col("country").isin(*list(countries)))
    return df
