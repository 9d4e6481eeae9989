"""Parquet tables whose readers see whole loads only and open few files.

Every load writes its rows, sorted by country and date, to files of its own.  A numbered
list names the files that make up the table, each with its first and last country and
month; writing the next list is the one step that switches readers over.  A run that stops
before it leaves the old rows, one that stops after it the new ones.  Files that no list
names any more may be deleted by hand.

A table with ``keys`` also has a filter of the keys in each load, by which
:meth:`VersionedTable.maybe_stored` tells new rows from known ones.

One writer at a time: a second one fails when it writes its list.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voltline.sources.key_filters import key_filter, maybe_stored


@dataclass(frozen=True)
class File:
    """A file and the (country, month) of its first and last row; a null month is ''."""

    name: str
    low: tuple[str, str]
    high: tuple[str, str]

    def may_hold(self, country: str, first: str = "", last: str = "9999") -> bool:
        return self.low <= (country, last) and (country, first) <= self.high


class VersionedTable:
    """The table under ``path``; ``schema`` needs the columns ``country`` and ``date``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, keys: list[str] | None = None):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys

    def _fs(self, path: str):
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), hpath

    def _latest(self) -> tuple[int, list[File]]:
        """Number and files of the newest finished list."""
        fs, hpath = self._fs(f"{self.path}/lists/*")
        for number in sorted((s.getPath().getName() for s in fs.globStatus(hpath) or []), reverse=True):
            text = self.spark.read.text(f"{self.path}/lists/{number}", wholetext=True).first()
            try:
                files = json.loads(text.value if text else "")
            except json.JSONDecodeError:  # its writer was stopped
                continue
            return int(number), [File(name, tuple(low), tuple(high)) for name, low, high in files]
        return 0, []

    def _switch(self, number: int, files: list[File]) -> None:
        """Make the files the table, unless another writer has been faster."""
        fs, hpath = self._fs(f"{self.path}/lists/{number + 1:08d}")
        out = fs.create(hpath, False)
        try:
            out.write(bytearray(json.dumps([astuple(f) for f in files]).encode()))
        finally:
            out.close()

    def _write(self, rows: DataFrame) -> list[File]:
        load = uuid.uuid4().hex
        folder = f"data/{load}"
        columns = self.schema.fieldNames()
        # The hash lets a month that is too large for one task be split.
        (rows.select(*columns).repartitionByRange("country", "date", F.xxhash64(*columns))
         .sortWithinPartitions("country", "date").write.parquet(f"{self.path}/{folder}"))
        written = self.spark.read.schema(self.schema).parquet(f"{self.path}/{folder}")
        if self.keys:
            key_filter(written, self.keys, load).write.parquet(f"{self.path}/keys/{load}")
        place = F.struct("country", F.coalesce(F.col("date").cast("string"), F.lit("")).alias("date"))
        # A file's few months first, without sorting its rows.
        months = written.select(F.col("_metadata.file_name").alias("name"), "country", "date").distinct()
        ranges = (months.groupBy("name").agg(F.min(place).alias("low"), F.max(place).alias("high"))
                  .collect())
        return [File(f"{folder}/{r.name}", tuple(r.low), tuple(r.high)) for r in ranges]

    def _read(self, files: list[File]) -> DataFrame:
        if not files:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{f.name}" for f in files])

    def exists(self) -> bool:
        return self._latest()[0] > 0

    def read(self, countries: list[str] | None = None, first=None, last=None) -> DataFrame:
        """The stored rows, or those of some countries and a range of dates; files without
        such rows aren't opened."""
        files = self._latest()[1]
        first, last = str(first or ""), str(last or "9999")
        if countries is not None:
            files = [f for f in files if any(f.may_hold(c, first, last) for c in countries)]
        rows = self._read(files)
        if countries is not None:
            rows = rows.where(F.col("country").isin(list(countries)))
        if first:
            rows = rows.where(F.col("date") >= F.lit(first).cast("date"))
        return rows if last == "9999" else rows.where(F.col("date") <= F.lit(last).cast("date"))

    def maybe_stored(self, rows: DataFrame, countries: list[str], first, last) -> DataFrame:
        """Those of the rows, from some countries and a range of dates, whose keys may be
        stored already; the stored rows aren't read.  All rows, if a load has no filter."""
        loads = {f.name.split("/")[1] for f in self._latest()[1]
                 if any(f.may_hold(c, str(first), str(last)) for c in countries)}
        paths = [f"{self.path}/keys/{load}" for load in sorted(loads)]
        if not paths:
            return rows.limit(0)
        if not self.keys or not all(fs.exists(p) for fs, p in map(self._fs, paths)):
            return rows
        keys = [F.col(k).cast(self.schema[k].dataType) for k in self.keys]
        return maybe_stored(rows, keys, self.spark.read.parquet(*paths))

    def append(self, rows: DataFrame) -> None:
        number, files = self._latest()
        self._switch(number, files + self._write(rows))

    def replace(self, rows: DataFrame, keys: DataFrame) -> None:
        """Put ``rows`` in the place of all rows of the given countries (``country``) or
        months (``country, date``), which may leave them empty.

        Files that hold none of them stay.  The keys come to the driver: a country's
        months at most.
        """
        number, files = self._latest()
        wanted = [tuple(map(str, key)) for key in keys.distinct().collect()]
        old = {f for f in files if any(f.may_hold(*key, *key[1:]) for key in wanted)}
        others = self._read([f for f in files if f in old]).join(F.broadcast(keys), keys.columns, "left_anti")
        columns = self.schema.fieldNames()
        new = self._write(rows.select(*columns).unionByName(others.select(*columns)))
        self._switch(number, [f for f in files if f not in old] + new)
