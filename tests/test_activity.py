"""The weekly activity fact and its building blocks against reference SQL."""

from __future__ import annotations

import pytest

from weekpulse.plans import activity as A
from tests.oracle import assert_same_rows

CASES = [
    ("checkin_events", A.checkin_events, A.CHECKIN_EVENTS_SQL),
    ("weekly_event_count", A.weekly_event_count, A.WEEKLY_EVENT_COUNT_SQL),
    ("weekly_mean_rating", A.weekly_mean_rating, A.WEEKLY_MEAN_RATING_SQL),
    ("merge_weekly_series", A.merge_weekly_series, A.MERGE_WEEKLY_SERIES_SQL),
    ("rating_staleness", A.rating_staleness, A.RATING_STALENESS_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_lazy_queries_match_sql(spark, medium, name, query, sql):
    assert_same_rows(query(spark, medium), medium, sql)


JOBS = [
    ("weekly_activity", A.weekly_activity, A.WEEKLY_ACTIVITY_SQL),
    ("weekly_activity_iso", A.weekly_activity_iso, A.WEEKLY_ACTIVITY_ISO_SQL),
    ("category_catalog", A.category_catalog, A.CATEGORY_CATALOG_SQL),
    ("category_bridge", A.category_bridge, A.CATEGORY_BRIDGE_SQL),
    ("rejected_events", A.rejected_events, A.REJECTED_EVENTS_SQL),
]


@pytest.mark.parametrize("name,query,sql", JOBS, ids=[j[0] for j in JOBS])
def test_jobs_match_sql(spark, medium, out_root, name, query, sql):
    assert_same_rows(query(spark, medium, out_root), medium, sql)
