"""Friendship edges, degrees and circles against SQL and a brute-force union-find."""

from __future__ import annotations

import os

import duckdb
import pytest

from weekpulse.operators.friends import connected_components
from weekpulse.plans import friends as P
from tests.oracle import assert_same_rows


def test_edges_match_sql(spark, medium):
    assert_same_rows(P.friend_edges(spark, medium), medium, P.FRIEND_EDGES_SQL)


def test_degree_matches_sql(spark, medium):
    assert_same_rows(P.friend_degree(spark, medium), medium, P.FRIEND_DEGREE_SQL)


def _union_find_components(folder):
    con = duckdb.connect()
    rows = con.execute(f"SELECT user_id, friends FROM read_parquet('{folder}/reviewer.parquet')").fetchall()
    members = {u for u, _ in rows}
    parent = {u: u for u in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    import re

    for u, friends in rows:
        if friends is None:
            continue
        for f in re.split(r"\s*,\s*", friends.strip(" ")):
            if f in ("", "None") or f == u or f not in members:
                continue
            a, b = find(u), find(f)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for u in members:
        groups.setdefault(find(u), []).append(u)
    out = {}
    for g in groups.values():
        smallest = min(g)
        for u in g:
            out[u] = (smallest, len(g))
    return out


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_root, folder_name):
    folder = os.path.join(data_root, folder_name)
    got = {r.user_id: (r.component_id, r.component_size) for r in P.friend_components(spark, folder).collect()}
    assert got == _union_find_components(folder)


def test_components_of_a_long_chain(spark):
    # A made-up path of 200 vertices plus isolated ones: many rounds of label passing.
    n = 200
    links = spark.createDataFrame([(f"v{i:04d}", f"v{i + 1:04d}") for i in range(n - 1)], "x string, y string")
    vertices = spark.createDataFrame([(f"v{i:04d}",) for i in range(n + 5)], "vertex string")
    got = {r.vertex: r.component for r in connected_components(vertices, links).collect()}
    assert all(got[f"v{i:04d}"] == "v0000" for i in range(n))
    assert all(got[f"v{i:04d}"] == f"v{i:04d}" for i in range(n, n + 5))
