"""Lookups from stored tables, and datasets that are replaced together."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from weekpulse.plans import drilldown as D
from weekpulse.plans.activity import build_fact
from weekpulse.sources.commits import Commits
from weekpulse.sources.serving import LookupTables
from weekpulse.sources.tables import Tables

LOOKUPS = [D.names_in_category, D.business_series, D.chart_series, D.chart_series_iso]


def test_lookups_read_only_stored_tables(spark, small, medium, out_root):
    before = [sorted(q(spark, small, out_root=out_root).collect()) for q in LOOKUPS]
    # The larger tables stand for events that arrived since; they don't show, nor are they read.
    for query, rows in zip(LOOKUPS, before):
        found = query(spark, medium, out_root=out_root)
        assert sorted(found.collect()) == rows
        assert all("/lookups/" in f for f in found.inputFiles())


def test_any_pair_from_one_stored_fact(spark, medium, out_root):
    LookupTables(out_root).store(spark, fact=build_fact(Tables(spark, medium)))
    pairs = spark.read.parquet(f"{medium}/business.parquet").where("name IS NOT NULL AND categories LIKE '%Coffee%'").select("name").distinct().limit(2).collect()
    for name in [r.name for r in pairs]:
        sql = D.BUSINESS_SERIES_SQL.replace(f"'{D.NAME}'", "'" + name.replace("'", "''") + "'")
        assert_same_rows(D.business_series(spark, "nowhere", name, out_root=out_root), medium, sql)


def test_files_hold_ranges_of_names(spark, medium, out_root):
    lookups = LookupTables(out_root)
    lookups.store(spark, fact=build_fact(Tables(spark, medium)).repartition(16))
    files = lookups.fact(spark).where("name IS NOT NULL").groupBy(F.input_file_name().alias("file")).agg(F.min("name").alias("low"), F.max("name").alias("high"))
    ranges = sorted((r.low, r.high) for r in files.collect())
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))


def test_datasets_are_replaced_together(spark, tmp_path):
    commits = Commits(str(tmp_path / "tables"))
    assert commits.current(spark) == {}
    commits.replace(spark, {"a": spark.range(3), "b": spark.range(5)})
    old = commits.read(spark, "a")
    commits.replace(spark, {"a": commits.read(spark, "a").where("id > 0")})
    assert (commits.read(spark, "a").count(), commits.read(spark, "b").count(), old.count()) == (2, 5, 3)


def test_a_stop_leaves_the_datasets_as_they_were(spark, tmp_path):
    commits = Commits(str(tmp_path / "tables"))
    commits.replace(spark, {"a": spark.range(3), "b": spark.range(5)})
    failing = spark.range(2).select(F.raise_error(F.lit("made up for the test")).alias("id"))
    with pytest.raises(Exception, match="made up for the test"):
        commits.replace(spark, {"a": spark.range(9), "b": failing})
    # A record whose writing broke off has no marker of completion.
    os.makedirs(tmp_path / "tables" / "commits" / "0000000002")
    assert (commits.read(spark, "a").count(), commits.read(spark, "b").count()) == (3, 5)
    commits.replace(spark, {"a": spark.range(9)})
    assert (commits.read(spark, "a").count(), commits.read(spark, "b").count()) == (9, 5)
