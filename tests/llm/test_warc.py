import base64
import hashlib
import re

import numpy as np
import pytest

from voltline.llm.warc import BREAK, HTTP, MAGIC, reachable, read_archive, write_archive

FAKE = (f"{MAGIC}WARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\n"
        f"Content-Length: {len(HTTP) + 3}{BREAK}{HTTP}abc{BREAK}")
PAGES = [(1, None), (2, ""), (3, "<p>é</p>"), (4, "<p>é</p>"), (5, MAGIC), (6, f"a{MAGIC}b{MAGIC}"),
         (7, f"x{BREAK}{FAKE}"), (8, FAKE * 3 + "tail"), (9, f"x{BREAK}{FAKE}"), (10, "ü" * 5000),
         (11, BREAK), (12, "\n"), (-3, "<p>é</p>")]


@pytest.mark.parametrize("file_records", [50_000, 3])
def test_round_trip_rejects_headers_inside_payloads(spark, tmp_path, file_records):
    rows = [(f"http://é.example/{i}\r\nX: 1" if i % 2 else None, i, t, "x") for i, t in PAGES]
    pages = spark.createDataFrame(rows, "url string, page_id long, html string, value string")
    write_archive(pages.repartition(2), str(tmp_path / "a"), file_records=file_records)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        got = {r.page_id: r for r in read_archive(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got.keys() == {i for i, _ in PAGES}
    for i, text in PAGES:
        data = (text or "").encode()
        last = max(j for j, t in PAGES if (t or "") == (text or ""))
        assert (got[i].payload_bytes, got[i].payload_digest, got[i].record_type, got[i].refers_to) \
            == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                "response" if i == last else "revisit", None if i == last else last), i


def test_files_are_chains_of_records(spark, tmp_path):
    write_archive(spark.createDataFrame([(i, None, t) for i, t in PAGES],
                                        "page_id long, url string, html string"), str(tmp_path / "a"))
    found = 0
    for file in (tmp_path / "a").glob("*.txt"):
        data, at = file.read_bytes(), 0
        while at < len(data):
            assert data.startswith(MAGIC.encode(), at)
            head = data.index(BREAK.encode(), at) + 4
            at = head + int(re.search(rb"Content-Length: (\d+)", data[at:head])[1]) + 4
            found += 1
    assert found == len(PAGES)


def test_reachable_and_empty_table(spark, tmp_path):
    start, end = np.array([0, 5, 9, 12, 20]), np.array([9, 12, 20, 20, 31])
    assert reachable(start, end).tolist() == [True, False, True, False, True]
    none = spark.createDataFrame([], "page_id long, url string, html string")
    write_archive(none, str(tmp_path / "a"))
    assert read_archive(spark, str(tmp_path / "a")).count() == 0
