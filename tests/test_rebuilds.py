import json

import numpy as np

from voltline.functions import country_label
from voltline.plans.publish import api_documents
from voltline.schema import REGISTRATIONS
from voltline.sources.sinks import write_table


def test_a_full_rebuild_drops_partitions_that_the_table_lacks(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([("aa", 1), ("ee", 2)], "country string, n int"), path, ["country"])
    write_table(spark.createDataFrame([("aa", 3)], "country string, n int"), path, ["country"])
    assert [(r.country, r.n) for r in spark.read.parquet(path).collect()] == [("aa", 3)]


def test_countries_without_rows_get_documents_with_empty_lists(spark):
    countries = spark.createDataFrame([("aa", True, "api"), ("bb", False, "api")],
                                      "country string, has_makes boolean, feed string")
    summary = spark.createDataFrame([], "country string, date date, make string, bev_sales double, "
                                        "bev_percentage double")
    docs = api_documents(spark.createDataFrame([], REGISTRATIONS), countries, summary).collect()
    assert sorted((r.country, r.document) for r in docs) == sorted(
        [("aa", d) for d in ("historicals", "table", "table2", "top_makers", "top_makers2")]
        + [("bb", d) for d in ("historicals", "table", "table2")])
    assert all(v in ([], None) for r in docs for v in json.loads(r.body).values())


def test_only_exact_short_keys_have_fixed_labels(spark):
    rows = spark.createDataFrame([("us",), ("US",), ("nz",), ("NZ",)], "k string")
    assert [r[0] for r in rows.select(country_label("k")).collect()] == ["US", "Us", "New Zealand", "Nz"]
