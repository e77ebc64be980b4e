"""Vector operators against brute-force versions on small invented embeddings."""

from __future__ import annotations

import numpy as np
import pytest

from loomspark.llm import embedding_dedup, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int"


def _vectors() -> np.ndarray:
    draw = np.random.default_rng(8)
    vectors = draw.standard_normal((700, 16)).astype(np.float32)
    vectors[100:200] = vectors[100] + 0.1 * draw.standard_normal((100, 16))
    vectors[200:240] = vectors[200]
    return vectors


@pytest.fixture(scope="module")
def embeddings(spark):
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [1.0] * 15 + [float("nan")], 1), (1003, [None] * 16, 1),
           (1004, [1.0, 2.0], 1), (None, [1.0] * 16, 1), (1005, [], 1)]
    rows = [(n, v.tolist(), 0) for n, v in enumerate(_vectors())]
    return spark.createDataFrame([*rows, *odd], SCHEMA).repartition(3)


def test_nearest_neighbours_reach_the_true_ones(embeddings, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "BLOCK_ROWS", 250)
    found = nearest_neighbours.nearest_neighbours(embeddings.where("vec_id % 20 = 0"), embeddings).toPandas()
    vectors = _vectors().astype(float)
    hits = 0
    for query in range(0, 700, 20):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(700), distance))[:10]
        rows = found[found.query_id == query].sort_values("rank")
        assert list(rows["rank"]) == list(range(1, 11))
        assert np.allclose(rows.score, distance[rows.vec_id], rtol=1e-12)
        hits += len(set(best) & set(rows.vec_id))
    assert hits >= 0.95 * 350
    assert set(found.query_id) == set(range(0, 700, 20))
    assert nearest_neighbours.nearest_neighbours(embeddings.limit(0), embeddings.limit(0)).count() == 0


@pytest.mark.parametrize("part", [1500, 30])
def test_vector_links_match_brute_force(embeddings, monkeypatch, part):
    monkeypatch.setattr(embedding_dedup, "PART_ROWS", part)
    found = embedding_dedup.near_duplicate_vectors(embeddings).toPandas()
    unit = _vectors().astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    group = np.arange(700)
    for _ in range(20):
        group = np.where(links, group[None, :], 700).min(axis=1)
    rows = found[found.vec_id < 700].sort_values("vec_id")
    assert np.array_equal(rows.n_links, links.sum(axis=1) - 1)
    assert np.array_equal(rows.component_id, group)
    odd = found[~(found.vec_id < 700)]
    assert len(odd) == 7 and (odd.n_links == 0).all() and odd.kept.all()
    assert embedding_dedup.near_duplicate_vectors(embeddings.limit(0)).count() == 0
