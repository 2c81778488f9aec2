"""JDBC serving: option handling and the bound drill-down over a serving-shaped frame."""

from __future__ import annotations

from pyspark.sql import functions as F

from weekpulse.plans import activity as A
from weekpulse.plans import drilldown as Dd
from weekpulse.sources import jdbc
from tests.oracle import as_multiset


def test_write_options_add_limits_only_when_given():
    # Made-up credentials for the test.
    base = {"user": "u", "password": "p", "driver": "org.postgresql.Driver"}
    assert jdbc.write_options(base, None, None) == base
    assert jdbc.write_options(base, 8, 5000) == {**base, "numPartitions": "8", "batchsize": "5000"}
    assert base == {"user": "u", "password": "p", "driver": "org.postgresql.Driver"}


def test_drill_down_binds_parameters(spark, medium, tmp_path):
    fact = A.weekly_activity(spark, medium, str(tmp_path))
    got = jdbc.drill_down(fact, Dd.NAME, Dd.CATEGORY)
    assert got.columns == ["week", "checkin_count", "average_stars", "checkin_count_trend"]
    want = Dd.business_series(spark, medium).select("week", "checkin_count", "average_stars", "checkin_count_trend")
    assert as_multiset(tuple(r) for r in got.collect()) == as_multiset(tuple(r) for r in want.collect())
    # A name holding a quote is bound, not pasted: it selects nothing and does not fail.
    assert jdbc.drill_down(fact, "x' OR '1'='1", Dd.CATEGORY).count() == 0


def test_json_arrays_round_trip(spark):
    df = spark.createDataFrame([("b1", ["Food", "", "Bars"]), ("b2", None)], "business_id string, categories array<string>")
    encoded = jdbc.encode_arrays(df)
    assert dict(encoded.dtypes)["categories"] == "string"
    decoded = encoded.select("business_id", F.from_json("categories", "array<string>").alias("categories"))
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
