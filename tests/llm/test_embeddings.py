"""Near-duplicate vectors in dense regions and crowds, against brute force.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from weekpulse.llm import embeddings


def region(rng, count: int, cosine: float, width: int = 64) -> np.ndarray:
    """Vectors of about the given cosine with one another."""
    centre = rng.normal(size=width)
    around = rng.normal(size=(count, width))
    around -= np.outer(around @ centre, centre) / (centre @ centre)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    return np.sqrt(cosine) * unit(centre) + np.sqrt(1 - cosine) * unit(around)


def beside(rng, x: np.ndarray, cosine: float) -> np.ndarray:
    other = rng.normal(size=x.shape)
    other -= (other * x).sum(1, keepdims=True) * x / (x * x).sum(1, keepdims=True)
    return cosine * x / np.linalg.norm(x, axis=1, keepdims=True) + np.sqrt(1 - cosine**2) * other / np.linalg.norm(other, axis=1, keepdims=True)


def brute_force(x: np.ndarray) -> np.ndarray:
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return np.concatenate([(x[i : i + 1000] @ x.T >= 0.9).sum(1) - 1 for i in range(0, len(x), 1000)])


@pytest.mark.parametrize("count,cosine,bucket", [(2000, 0.6, 1024), (2000, 0.7, 64), (20_000, 0.6, 1024)])
def test_links_in_dense_regions(spark, monkeypatch, count, cosine, bucket):
    monkeypatch.setattr(embeddings, "BUCKET_VECTORS", bucket)
    rng = np.random.default_rng(8)
    x = region(rng, count, cosine)
    x = np.concatenate([x, beside(rng, x[:400], 0.92), beside(rng, np.repeat(x[-1:], 600, 0), 0.99)])
    links = brute_force(x)
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>").repartition(8)
    got = np.zeros(len(x), int)
    for r in embeddings.near_duplicate_vectors(df).collect():
        got[r.vec_id] = r.n_links
    assert (got <= links).all() and got.sum() >= 0.999 * links.sum()
    assert (got[: count - 1] > 0).sum() >= 0.99 * (links[: count - 1] > 0).sum()


def test_extreme_components(spark):
    rows = [(0, [1e200, 2e200]), (1, [1e-200, 2e-200]), (2, [1.0, 2.01]), (3, [-1.0, -2.0]), (4, [5e-324, 0.0])]
    got = {r.vec_id: (r.component_id, r.n_links) for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got == {0: (0, 2), 1: (0, 2), 2: (0, 2), 3: (3, 0), 4: (4, 0)}
