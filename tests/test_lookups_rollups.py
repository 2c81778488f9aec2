"""Drill-down and roll-up queries against reference SQL, on regular and odd tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from weekpulse.operators import lookups
from weekpulse.plans import drilldown as Dd
from weekpulse.plans import rollups as R
from tests.oracle import assert_same_rows

CASES = [
    ("names_in_category", Dd.names_in_category, Dd.NAMES_IN_CATEGORY_SQL),
    ("business_series", Dd.business_series, Dd.BUSINESS_SERIES_SQL),
    ("chart_series", Dd.chart_series, Dd.CHART_SERIES_SQL),
    ("chart_series_iso", Dd.chart_series_iso, Dd.CHART_SERIES_ISO_SQL),
    ("fact_preview", Dd.fact_preview, Dd.FACT_PREVIEW_SQL),
    ("running_totals_all", Dd.running_totals_all, Dd.RUNNING_TOTALS_ALL_SQL),
    ("week_key_map", Dd.week_key_map, Dd.WEEK_KEY_MAP_SQL),
    ("fact_orphans", R.fact_orphans, R.FACT_ORPHANS_SQL),
    ("inactive_businesses", R.inactive_businesses, R.INACTIVE_BUSINESSES_SQL),
    ("category_weekly_activity", R.category_weekly_activity, R.CATEGORY_WEEKLY_ACTIVITY_SQL),
    ("state_weekly_activity", R.state_weekly_activity, R.STATE_WEEKLY_ACTIVITY_SQL),
    ("name_weekly_activity", R.name_weekly_activity, R.NAME_WEEKLY_ACTIVITY_SQL),
    ("category_name_counts", R.category_name_counts, R.CATEGORY_NAME_COUNTS_SQL),
    ("business_activity_summary", R.business_activity_summary, R.BUSINESS_ACTIVITY_SUMMARY_SQL),
    ("top_businesses_per_category", R.top_businesses_per_category, R.TOP_BUSINESSES_PER_CATEGORY_SQL),
    ("peak_week_per_business", R.peak_week_per_business, R.PEAK_WEEK_PER_BUSINESS_SQL),
    ("tip_weekly_activity", R.tip_weekly_activity, R.TIP_WEEKLY_ACTIVITY_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, medium, name, query, sql):
    assert_same_rows(query(spark, medium), medium, sql)


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_odd_rows(spark, data_root, name, query, sql):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same_rows(query(spark, odd), odd, sql)


def test_more_series_are_dealt_to_more_tasks(spark, monkeypatch):
    """Businesses made up for the test."""
    rows = [(f"{chr(97 + i % 26)}{i}", 202001 + w, i, f"Cafe {i % 50}", ["Food", "Bars"]) for i in range(100) for w in range(3)]
    fact = spark.createDataFrame(rows, "business_id string, week int, checkin_count long, name string, categories array<string>")
    want = sorted(map(tuple, lookups.running_totals_all(fact).collect()))
    monkeypatch.setattr(lookups, "TASK_ROWS", 20)
    found = lookups.running_totals_all(fact)
    assert sorted(map(tuple, found.collect())) == want
    assert found.select(F.spark_partition_id()).distinct().count() > int(spark.conf.get("spark.sql.shuffle.partitions"))
