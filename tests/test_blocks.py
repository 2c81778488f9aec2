"""Each building block of the weekly jobs against reference SQL."""

from __future__ import annotations

import os

import pytest

from weekpulse.plans import blocks as B
from tests.oracle import assert_same_rows

CASES = [
    ("parquet_scan", B.parquet_scan, B.PARQUET_SCAN_SQL, False),
    ("parquet_sink", B.parquet_sink, B.PARQUET_SINK_SQL, True),
    ("zone_io", B.zone_io, B.ZONE_IO_SQL, True),
    ("stats_scan", B.stats_scan, B.STATS_SCAN_SQL, True),
    ("project_columns", B.project_columns, B.PROJECT_COLUMNS_SQL, False),
    ("filter_equals", B.filter_equals, B.FILTER_EQUALS_SQL, False),
    ("filter_has_tag", B.filter_has_tag, B.FILTER_HAS_TAG_SQL, False),
    ("fill_defaults", B.fill_defaults, B.FILL_DEFAULTS_SQL, False),
    ("weekly_outer_join", B.weekly_outer_join, B.WEEKLY_OUTER_JOIN_SQL, False),
    ("dimension_left_join", B.dimension_left_join, B.DIMENSION_LEFT_JOIN_SQL, False),
    ("list_categories", B.list_categories, B.LIST_CATEGORIES_SQL, True),
    ("forward_fill", B.forward_fill, B.FORWARD_FILL_SQL, False),
    ("running_total", B.running_total, B.RUNNING_TOTAL_SQL, False),
    ("multi_key_sort", B.multi_key_sort, B.MULTI_KEY_SORT_SQL, False),
    ("split_list", B.split_list_query, B.SPLIT_LIST_SQL, False),
    ("week_key", B.week_key_query, B.WEEK_KEY_SQL, False),
    ("round_half_up", B.round_half_up, B.ROUND_HALF_UP_SQL, False),
    ("explode_list", B.explode_list, B.EXPLODE_LIST_SQL, False),
    ("distinct_elements", B.distinct_elements, B.DISTINCT_ELEMENTS_SQL, False),
    ("week_to_date", B.week_to_date, B.WEEK_TO_DATE_SQL, False),
    ("week_label", B.week_label_query, B.WEEK_LABEL_SQL, False),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,query,sql,writes", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, data_root, tmp_path, folder_name, name, query, sql, writes):
    folder = os.path.join(data_root, folder_name)
    df = query(spark, folder, str(tmp_path / "lake")) if writes else query(spark, folder)
    assert_same_rows(df, folder, sql)


def test_positions_follow_the_order_across_partitions(spark, medium):
    rows = B.multi_key_sort(spark, medium).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    ordered = sorted(rows, key=lambda r: r.position)
    keys = [(r.business_id, r.week) for r in ordered]
    assert keys == sorted(keys)
