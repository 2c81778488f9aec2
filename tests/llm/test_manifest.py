"""The Merkle manifest against a hash tree built in Python.  All documents are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest

from weekpulse.llm import manifest

DOCUMENT = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row_hash(row) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def hash_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and what stands before and after each leaf's node on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            pair = nodes[i - i % 2 : i - i % 2 + 2]
            path.append(("".join(pair[: i % 2]), "".join(pair[i % 2 + 1 :])))
        at = [i // 2 for i in at]
        nodes = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], paths


def expected(rows) -> set[tuple]:
    trees: dict = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    hashed = {t: hash_tree([row_hash(r) for r in trees[t]]) for t in names}
    root, tops = hash_tree([hashed[t][0] for t in names])
    found = set()
    for name, top in zip(names, tops):
        for row, inside in zip(trees[name], hashed[name][1]):
            path = inside + top
            changed = zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None
            node = row_hash((*row[:3], row[3] + 1, row[4]) if changed else row)
            for before, after in path:
                node = digest(before, node, after)
            found.add((row[0], row_hash(row), hashed[name][0], root, digest(*[b + a for b, a in path]), node, node == root))
    return found


def documents(sizes: dict, seed: int = 3) -> list[tuple]:
    rng = random.Random(seed)
    ids = iter(rng.sample(range(-500, 20_000), sum(sizes.values())))
    texts = [None, "", "plain", "näïve 日本語 😀", "long " * 5000]
    return [(next(ids), rng.choice([None, "web", ""]), lang, rng.choice([None, 5, 70]), rng.choice(texts)) for lang, n in sizes.items() for _ in range(n)]


@pytest.mark.parametrize("levels", [1, 2, 8])
@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 2, "": 1}, {"en": 37, "de": 16, None: 5, "é": 1, "z": 3}, {"en": 300, "fr": 256}])
def test_manifest_equals_brute_force(spark, tmp_path, monkeypatch, sizes, levels):
    """Small blocks give trees of several rounds."""
    if levels == 1 and max(sizes.values()) > 100:
        pytest.skip("many rounds of tiny blocks")
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK_NODES", 1 << levels)
    rows = documents(sizes)
    spark.createDataFrame(rows, DOCUMENT).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    got = manifest.document_manifest(spark, str(tmp_path)).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == expected(rows)


def test_no_rows(spark):
    assert manifest.merkle_manifest(spark.createDataFrame([], "tree string, id long, leaf string")).count() == 0


def test_order_of_rows_does_not_matter(spark):
    """Repeated rows are leaves of their own; a column named like an inner one is carried along."""
    rows = [("a", i % 20, digest(str(i % 30)), i) for i in range(60)] + [("a", 1, digest("1"), 99)] * 2
    roots = set()
    for seed in range(2):
        random.Random(seed).shuffle(rows)
        got = manifest.merkle_manifest(spark.createDataFrame(rows, "tree string, id long, leaf string, n int"), ["n"]).collect()
        assert len(got) == len(rows)
        roots |= {r.root for r in got}
    assert len(roots) == 1
