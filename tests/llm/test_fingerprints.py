"""Fingerprints and the next document, against Python.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from weekpulse.llm import fingerprints


@pytest.fixture(scope="module")
def short(spark):
    """Different texts of one to eight words, of which many hold no run with its lowest pair at an edge."""
    rng = random.Random(7)
    texts = {" ".join(f"w{rng.randrange(10_000)}" for _ in range(n)) for n in range(1, 9) for _ in range(60)}
    return spark.createDataFrame(enumerate(sorted(texts)), "doc_id long, text string")


def test_different_short_texts_are_told_apart(short):
    codes = short.select("text", fingerprints.fingerprint_codes(F.col("text")).alias("codes")).collect()
    assert min(len(r.codes) for r in codes) > 0
    assert len({tuple(r.codes) for r in codes}) == len(codes)


def test_anchors_equal_a_python_version(spark, short):
    """A run of five words is kept if the lowest hash of its four pairs is the first or the last one."""
    rows = short.select("text", fingerprints.syncmer_anchors(F.col("text")).alias("anchors")).collect()
    words = {w for r in rows for w in r.text.split()}
    hashed = {r.w: r.h for r in spark.createDataFrame([(w,) for w in words], "w string").select("w", F.xxhash64("w").alias("h")).collect()}
    pairs = {(hashed[a], hashed[b]) for r in rows for a, b in zip(r.text.split(), r.text.split()[1:])}
    codes = {(r.a, r.b): r.h for r in spark.createDataFrame(list(pairs), "a long, b long").select("a", "b", F.xxhash64("a", "b").alias("h")).collect()}
    for r in rows:
        row = [hashed[w] for w in r.text.split()]
        own = [codes[p] for p in zip(row, row[1:])]
        kept = [i for i in range(len(row) - 4) if min(own[i : i + 4]) in (own[i], own[i + 3])]
        assert [a.position for a in r.anchors] == (kept or [0])


@pytest.mark.parametrize("size", [0, 1, 2, 7, 300])
def test_query_keeps_its_contract(spark, tmp_path, size):
    rng = random.Random(size)
    ids = rng.sample(range(-1000, 1000), size)
    texts = [rng.choice([None, "", "😀é", "one", " ".join(rng.choices("abcdefgh", k=rng.randrange(40)))]) for _ in ids]
    spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, str(tmp_path)).collect()}
    order = sorted(zip(ids, [t or "" for t in texts]), reverse=True)
    assert len(got) == size
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        row = got[doc_id]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= row.near_edited <= 1 and 0 <= row.near_next <= 1
        assert edited.split() != text.split() or row.near_edited == 1


def test_plan_does_not_grow_with_the_partitions(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'t' AS text")
    sizes = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for parts in (8, 400):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        plan = fingerprints.with_next(docs, "doc_id", ["text"])._jdf.queryExecution().analyzed().treeString()
        sizes.append(len(plan.replace("\n", "").split("(")))
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sizes[1] < 1.2 * sizes[0]
