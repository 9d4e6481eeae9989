import pytest
from voltline.plans import  makes


def test_label_share_agrees_with_single_make_share(spark, sf001):
    from pyspark.sql import functions as F
    from voltline.sources.tables import Warehouse
    w = Warehouse(spark, sf001)
    label = w.make_aliases.agg(F.min("label")).first()[0]
    spellings = [r.alias for r in w.make_aliases.where(F.col("label") == label).collect()]
    one = makes.make_market_share(w.registrations, w.countries, "BEV", spellings)
    every = makes.make_label_market_share(w.registrations, w.countries, w.make_aliases).where(
        (F.col("label") == label) & (F.col("fuel_type") == "BEV")).select(
        "country", "date", "mkt_share")
    a = sorted((r.country, r.date, round(r.mkt_share, 9)) for r in one.collect())
    b = sorted((r.country, r.date, round(r.mkt_share, 9)) for r in every.collect())
    assert a == b and a
