"""WARC archives of web pages: writing, and reading in parallel.

Archives are written by Spark's text writer, a record a row.  They are read in
splits, cut wherever the first bytes of a record header stand.  Page text may
hold those bytes too, so every cut is only a candidate: tasks work out where the
record that starts there would end, and pointer jumping from the file's start
keeps the candidates that a chain of records reaches.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltline.llm.common import on_executors, written
from voltline.session import run_dir

MAGIC = "WARC/1.1\r\n"
BREAK = "\r\n\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8" + BREAK
DATE = "1970-01-01T00:00:00Z"  # when no capture time is known
FILE_RECORDS = 50_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def base32_sha1(payload: Column) -> Column:
    """Bare upper-case base32 of the SHA-1: four letters for each five hex digits."""
    digits = F.sha1(payload)
    return F.translate(F.concat(*(F.lpad(F.conv(F.substring(digits, i, 5), 16, 32), 4, "0")
                                  for i in range(1, 41, 5))), DIGITS, BASE32)


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                  html_col: str = "html", file_records: int = FILE_RECORDS) -> None:
    """Write a record for every page; null html is an empty payload.

    Of pages with equal payloads, the one with the largest id is written whole,
    the others as revisits that name it.  Pages without an id are left out.
    """
    pages = (pages.select(pages[id_col].cast("long").alias("id"),
                          pages[url_col].cast("string").alias("url"),
                          F.coalesce(pages[html_col].cast("string"), F.lit("")).alias("html"))
             .where("id IS NOT NULL"))
    digests = pages.select("id", base32_sha1(F.col("html").cast("binary")).alias("digest"))
    shared = (digests.groupBy("digest").agg(F.max("id").alias("whole"), F.min("id").alias("least"))
              .where("whole > least").select("digest", "whole"))
    # A table of its own: Spark then knows its size and joins without moving the
    # pages where few of them are revisits.
    revisits = written(digests.join(shared, "digest").where("id < whole")
                       .select("id", "whole").distinct(), "revisits")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda i: F.concat(F.lit("<urn:page:"), i.cast("string"), F.lit(">"))
    again = F.col("whole").isNotNull()
    body = F.concat(F.lit(HTTP), F.when(again, "").otherwise(F.col("html")))
    record = F.concat(
        F.lit(MAGIC),
        line("WARC-Type", F.when(again, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("id"))),
        line("WARC-Date", F.lit(DATE)),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"),
                                             base32_sha1(F.col("html").cast("binary")))),
        F.coalesce(line("WARC-Refers-To", urn(F.col("whole"))), F.lit("")),
        F.when(again, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                      "identical-payload-digest\r\n").otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        F.lit("Content-Length: "), F.octet_length(body).cast("string"), F.lit(BREAK), body)
    (pages.join(revisits, "id", "left").select(record.alias("value"))
     .write.option("lineSep", BREAK).option("maxRecordsPerFile", file_records).text(path))


def reachable(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which records a chain from offset 0 reaches; ``end`` is where each one's
    successor starts."""
    after = np.searchsorted(start, end)
    after = np.where(np.append(start, -1)[after] == end, after, len(start))
    after = np.append(after, len(start))
    reached = np.zeros(len(after), bool)
    reached[0] = len(start) > 0 and start[0] == 0
    while True:  # each round doubles the chain's known part
        more = reached.copy()
        more[after[reached]] = True
        if (more == reached).all():
            return reached[:-1]
        reached, after = more, after[after]


def _chains(rows: pd.DataFrame) -> pd.DataFrame:
    """Of one file's cuts, those that start a record."""
    rows = rows.sort_values(["block", "nth"])
    start = np.append(0, np.cumsum(rows["size"].to_numpy() + len(MAGIC)))[:-1] - len(MAGIC)
    rows = rows.assign(start=start, end=start + rows["record"].to_numpy())
    rows = rows[rows["record"] > 0]
    return rows[reachable(rows["start"].to_numpy(), rows["end"].to_numpy())].drop(
        columns=["block", "nth", "size", "record"])


def _cuts(spark: SparkSession, path: str) -> DataFrame:
    """The archive's text between record headers' first bytes, in order of
    ``block, nth`` within a file."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.col("_metadata.file_name").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("nth")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """``page_id, record_type, refers_to, payload_bytes, payload_digest`` of each record.

    Length and digest are worked out from the payload itself; those of a revisit
    are its response's.
    """
    on_executors(spark)
    cuts = _cuts(spark, path)
    head = F.substring_index("value", BREAK, 1)
    field = lambda name, value: F.regexp_extract("head", rf"(?:^|\n){name}: {value}", 1)
    page = r"<urn:page:(-?\d+)>"
    skip = F.octet_length("head") + len(BREAK)
    payload = lambda value: F.substring(value.cast("binary"), skip + len(HTTP) + 1,
                                        F.col("length") - len(HTTP))
    parsed = (cuts.withColumn("head", head)
              .withColumn("length", field("Content-Length", r"(\d+)").try_cast("int"))
              .withColumn("record", F.when(F.col("length") >= len(HTTP), F.lit(len(MAGIC)) + skip
                                           + F.col("length") + len(BREAK)).otherwise(0))
              .withColumn("size", F.octet_length("value"))
              .withColumn("whole", F.col("record") == F.col("size") + len(MAGIC)))
    candidates = parsed.select(
        "file", "block", "nth", F.col("size").cast("long"), F.coalesce("record", F.lit(0)).cast("long")
        .alias("record"), (skip + len(HTTP)).cast("long").alias("skip"),
        field("WARC-Record-ID", page).try_cast("long").alias("page_id"),
        field("WARC-Type", r"(\w+)").alias("record_type"),
        field("WARC-Refers-To", page).try_cast("long").alias("refers_to"),
        (F.col("length") - len(HTTP)).cast("long").alias("payload_bytes"),
        F.when(F.col("whole"), base32_sha1(payload(F.col("value")))).alias("payload_digest"))
    records = written(candidates.groupBy("file").applyInPandas(
        _chains, "file string, skip long, page_id long, record_type string, refers_to double, "
                 "payload_bytes long, payload_digest string, start long, end long"), "records")
    # On its own, so that Spark knows how small it is before it moves any payload.
    cut_up = written(records.where("payload_digest IS NULL"), "cut-up-records")
    whole = records.where("payload_digest IS NOT NULL").unionByName(_rejoined(cuts, cut_up))
    whole = whole.withColumn("refers_to", F.col("refers_to").cast("long")).drop(
        "file", "skip", "start", "end")
    responses = whole.where("record_type <> 'revisit'")
    revisits = (whole.where("record_type = 'revisit'").drop("payload_bytes", "payload_digest")
                .join(responses.select(F.col("page_id").alias("refers_to"), "payload_bytes",
                                       "payload_digest").distinct(), "refers_to", "left"))
    return responses.unionByName(revisits)


def _rejoined(cuts: DataFrame, records: DataFrame) -> DataFrame:
    """Digests of records whose payload holds a header's first bytes: their parts,
    in order, from the files that have such records."""
    from pyspark.sql import Window

    order = Window.partitionBy("file").orderBy("block", "nth").rowsBetween(
        Window.unboundedPreceding, -1)
    parts = (cuts.join(records.select("file").distinct(), "file", "left_semi")
             .withColumn("at", F.coalesce(F.sum(F.octet_length("value") + len(MAGIC)).over(order),
                                          F.lit(0)) - len(MAGIC)))
    spans = records.select("file", "start", "end")
    joined = (parts.join(spans, "file").where("at >= start AND at < end")
              .groupBy("file", "start")
              .agg(F.array_sort(F.collect_list(F.struct("at", "value"))).alias("parts"))
              .withColumn("text", F.array_join("parts.value", MAGIC)))
    return (records.drop("payload_digest").join(joined, ["file", "start"])
            .withColumn("payload_digest", base32_sha1(F.substring(
                F.col("text").cast("binary"), F.col("skip").cast("int") + 1,
                F.col("payload_bytes").cast("int"))))
            .drop("parts", "text"))


def archive_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and return what the archives hold of each."""
    path = run_dir(spark, "warc")
    write_archive(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest",
                                            "record_type", "refers_to")
