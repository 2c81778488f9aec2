"""Repeated deliveries, sketches and the stars model."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest

from weekpulse.operators import model
from weekpulse.plans import reviews as P
from tests.oracle import assert_same_rows, duckdb_rows


def test_review_dedup_matches_sql(spark, medium):
    assert_same_rows(P.review_dedup(spark, medium), medium, P.REVIEW_DEDUP_SQL)


def test_duplicate_report_matches_sql(spark, medium):
    assert_same_rows(P.duplicate_reviews_report(spark, medium), medium, P.DUPLICATE_REVIEWS_REPORT_SQL)


def test_duplicate_report_law(spark, medium):
    review = spark.read.parquet(f"{medium}/review.parquet")
    report = P.duplicate_reviews_report(spark, medium).collect()
    distinct = review.select("review_id").distinct().count()
    assert review.count() == distinct + sum(r.copies - 1 for r in report)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_reviewer_estimate_within_bounds(spark, data_root, folder_name):
    medium = os.path.join(data_root, folder_name)
    got = {(r.business_id, r.week): (r.reviews, r.reviewers) for r in P.approx_distinct_reviewers(spark, medium).collect()}
    _, exact = duckdb_rows(medium, P.EXACT_DISTINCT_REVIEWERS_SQL)
    want = {(b, w): (n, d) for b, w, n, d in exact}
    assert set(got) == set(want)
    errors = []
    for key, (n, d) in want.items():
        g_n, g_d = got[key]
        assert g_n == n
        if d < 10:
            assert g_d == d, key
        errors.append(abs(g_d - d) / d)
    assert sum(errors) / len(errors) <= 0.05
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_rating_median_rank_within_tolerance(spark, data_root, folder_name):
    medium = os.path.join(data_root, folder_name)
    got = {r.category: (r.reviews, r.median_stars) for r in P.approx_rating_median(spark, medium).collect()}
    _, ranks = duckdb_rows(medium, P.RATING_RANKS_SQL)
    by_tag = {}
    for category, stars, first, last, n in ranks:
        by_tag.setdefault(category, {})[stars] = (first, last, n)
    assert set(got) == set(by_tag)
    for category, (n, median) in got.items():
        first, last, total = by_tag[category][median]
        assert n == total
        target, slack = n / 2, max(0.01 * n, 0.5)
        assert first - slack <= target + 0.5 and last + slack >= target, category


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_heavy_hitters_against_exact_counts(spark, data_root, folder_name):
    medium = os.path.join(data_root, folder_name)
    got = {r.business_id: r.approx_checkins for r in P.approx_checkin_heavy_hitters(spark, medium).collect()}
    _, counts = duckdb_rows(medium, f"WITH {P.Q.event_ctes()} SELECT business_id, count(*) FROM checkins GROUP BY 1")
    exact = dict(counts)
    total = sum(exact.values())
    for b, c in exact.items():
        if c >= 0.01 * total:
            assert b in got
        if c < 0.005 * total:
            assert b not in got
    for b, est in got.items():
        assert abs(est - exact[b]) <= 0.005 * total


def test_heavy_hitters_with_many_partitions(spark):
    # Made-up keys: one hot key among many cold ones, spread over many partitions.
    rows = [("hot",)] * 3000 + [(f"k{i % 997}",) for i in range(20000)]
    df = spark.createDataFrame(rows, "business_id string").repartition(16)
    from weekpulse.operators.reviews import heavy_hitters

    got = {r.business_id: r.approx_count for r in heavy_hitters(df, "business_id").collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 3000) <= 0.0025 * len(rows) + 1


def test_stars_model_beats_median_baseline(spark, medium):
    pred = {r.review_id: r.predicted_stars for r in P.review_stars_model(spark, medium).collect()}
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT DISTINCT review_id, stars FROM read_parquet('{medium}/review.parquet') WHERE stars IS NOT NULL"
    ).fetchall()
    test = {rid: s for rid, s in rows if rid[0] in "ABCDEF"}
    train = sorted(s for rid, s in rows if rid[0] not in "ABCDEF")
    median = train[len(train) // 2]
    assert set(pred) == set(test)
    assert all(1.0 <= v <= 5.0 for v in pred.values())
    mae = sum(abs(pred[r] - s) for r, s in test.items()) / len(test)
    base = sum(abs(median - s) for s in test.values()) / len(test)
    assert mae <= 0.6 * base, (mae, base)


def test_large_blocks_fit_the_same_stars_model(spark):
    """Reviews made up for the test."""
    texts = [("awful cold food", 1.0), ("fine but slow", 3.0), ("great warm food", 5.0)]
    reviews = spark.createDataFrame([texts[i % 3] for i in range(60)], "text string, label double").coalesce(1)
    pipeline = model.stars_pipeline(features=64, iterations=5)
    classes = pipeline.getStages()[-1]
    # A block's fixed cost, a pass over all features, has to be small beside that of its words.
    assert classes.getMaxBlockSizeInMB() >= 16
    large = pipeline.fit(reviews).stages[-1].coefficientMatrix.toArray()
    classes.setMaxBlockSizeInMB(0.001)
    assert np.allclose(large, pipeline.fit(reviews).stages[-1].coefficientMatrix.toArray(), atol=1e-6)
