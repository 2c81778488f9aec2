"""Exact duplicates against grouping in Python.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from weekpulse.llm.content_sort import exact_duplicates, sampled_splitters
from weekpulse.llm.ranges import count_below

SCHEMA = "doc_id long, text string, key string, range int"
ODD = [None, "", " \t\n\x0b\f\r", "a b", "ab", "a b", "A b", "a\x00b", "日本 語", "日本語", "x" * 300_000, "x " * 300_000]


def expected(rows) -> set[tuple]:
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        text = text or ""
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text), []).append((-len(text), doc_id))
    return {
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], hashlib.sha256(content.encode()).hexdigest())
        for content, group in groups.items()
        for _, doc_id in group
    }


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    words = [rng.choice("abc") * rng.randint(1, 3) for _ in range(6)]
    texts = ODD + [rng.choice(["", " "]).join(rng.choice(words) for _ in range(rng.randint(1, 5))) for _ in range(600)]
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    got = exact_duplicates(spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA).repartition(5)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected(rows)


def test_group_over_many_ranges(spark):
    """Most rows are copies of one text, so its group fills whole ranges and crosses their borders."""
    same = "one text that nearly every row holds"
    rows = [(i, same + " " * (i % 7) if i % 10 else f"{same} {i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = exact_duplicates(docs).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected(rows)


def test_repeated_rows_leave_one(spark):
    got = exact_duplicates(spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (2, "a ")], "doc_id long, text string")).collect()
    assert sorted((r.keep_id, r.group_size) for r in got if r.id == 1) == [(2, 3), (2, 3)]
    assert [r.id for r in got if r.kept] == [2, None] or [r.id for r in got if r.kept] == [None, 2]
    got = exact_duplicates(spark.createDataFrame([(1, "a")] * 3, "doc_id long, text string")).collect()
    assert sorted(r.kept for r in got) == [False, False, True] and {r.group_size for r in got} == {3}


def test_no_rows(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


@pytest.mark.parametrize("splitters", [[], ["b"], ["b", "d"], ["b", "d", "f", "h", "j"]])
def test_ranges_by_halving(spark, splitters):
    keys = spark.createDataFrame([(k,) for k in "abcdefghijk"], "key string")
    counts = [count_below(keys.key, splitters, "string", inclusive) for inclusive in (False, True)]
    got = {r[0]: (r[1], r[2]) for r in keys.select("key", *counts).collect()}
    assert got == {k: (sum(s < k for s in splitters), sum(s <= k for s in splitters)) for k in "abcdefghijk"}


def test_splitters_divide_copies(spark):
    docs = spark.range(2000).selectExpr("id", "'the same text' AS text")
    assert len(sampled_splitters(docs, 8)) == 7
