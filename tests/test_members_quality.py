"""Erasing members, quality counts and spellings.  All rows built here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same_rows
from weekpulse.operators.spelling import spelling_variants
from weekpulse.plans import members, quality
from weekpulse.sources.commits import Commits

CASES = [(quality.dataset_quality_report, quality.DATASET_QUALITY_REPORT_SQL), (quality.spelling_variants, quality.SPELLING_VARIANTS_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, folder, query, sql):
    folder = os.path.join(data_root, folder)
    assert_same_rows(query(spark, folder), folder, sql)


def test_every_rule_has_a_row_without_data(spark, small, tmp_path):
    for name in ("business", "checkin", "review", "tip", "reviewer"):
        spark.read.parquet(f"{small}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = quality.dataset_quality_report(spark, str(tmp_path)).collect()
    assert len(rows) == 16 and {(r.rows, r.failed) for r in rows} == {(0, 0)}


def test_standard_spelling(spark):
    used = ["École  Bar"] * 2 + ["école bar"] * 2 + ["ÉCOLE BAR ", "Ecole Bar", "\t", " ", "alone"]
    found = spelling_variants(spark.createDataFrame([("name", s) for s in used], "kind string, spelling string")).collect()
    # É comes before é in character-code order.
    assert {(r.spelling, r.standard, r.businesses) for r in found} == {("École  Bar", "École  Bar", 2), ("école bar", "École  Bar", 2), ("ÉCOLE BAR ", "École  Bar", 1)}


REVIEWERS = [("a", "b,  c ,b"), ("b", "a, x"), ("c", "x , x"), ("d", "None"), ("e", "d ,d,, x"), ("f", "e ,  d")]


@pytest.fixture()
def datasets(spark, tmp_path):
    commits = Commits(str(tmp_path / "cleaned"))
    rows = lambda ids: spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "user_id string, n int")
    commits.replace(spark, {"reviewer": spark.createDataFrame(REVIEWERS, "user_id string, friends string"), "review": rows("aabx"), "tip": rows("bcdd")})
    return commits


def _state(spark, commits):
    return {name: sorted(map(tuple, commits.read(spark, name).collect())) for name in ("reviewer", "review", "tip")}


def test_erased_members_are_gone_everywhere(spark, datasets):
    request = spark.createDataFrame([("a",), ("x",), ("x",), (None,)], "user_id string")
    report = {r.dataset: tuple(r)[1:] for r in members.erase_members(spark, datasets, request).collect()}
    assert report == {"reviewer": (1, 3, 5), "review": (3, 0, 1), "tip": (0, 0, 4)}
    after = _state(spark, datasets)
    assert after["reviewer"] == [("b", "None"), ("c", "None"), ("d", "None"), ("e", "d, d, "), ("f", "e ,  d")]
    again = members.erase_members(spark, datasets, request).collect()
    assert {(r.rows_removed, r.rows_changed) for r in again} == {(0, 0)} and _state(spark, datasets) == after


def test_lists_of_friends_can_be_split_already(spark, datasets):
    split = datasets.read(spark, "reviewer").withColumn("friends", F.split("friends", r"\s*,\s*"))
    datasets.replace(spark, {"reviewer": split})
    members.erase_members(spark, datasets, spark.createDataFrame([("x",), ("a",)], "user_id string"))
    assert dict(_state(spark, datasets)["reviewer"]) == {"b": ["None"], "c": ["None"], "d": ["None"], "e": ["d", "d", ""], "f": ["e", "d"]}


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_a_stop_at_any_dataset_changes_nothing(spark, datasets, monkeypatch, writes):
    """The run stops before its first, second or third dataset is written."""
    before, left = _state(spark, datasets), [writes]
    request = spark.createDataFrame([("a",), ("x",)], "user_id string")
    real = Commits.replace

    def stopping(self, session, tables):
        class Stopping(dict):
            def items(self):
                for item in super().items():
                    left[0] -= 1
                    if not left[0]:
                        raise KeyboardInterrupt("made up for the test")
                    yield item

        return real(self, session, Stopping(tables))

    monkeypatch.setattr(Commits, "replace", stopping)
    with pytest.raises(KeyboardInterrupt):
        members.erase_members(spark, datasets, request)
    assert _state(spark, datasets) == before
    monkeypatch.setattr(Commits, "replace", real)
    report = {r.dataset: tuple(r)[1:] for r in members.erase_members(spark, datasets, request).collect()}
    assert report == {"reviewer": (1, 3, 5), "review": (3, 0, 1), "tip": (0, 0, 4)}
