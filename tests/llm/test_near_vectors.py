"""Near-duplicate embeddings against the full matrix of cosines."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.llm import near_vectors
from tests.conftest import tables_dir
from tests.llm.test_near_duplicates import smallest_reachable

SCHEMA = "vec_id bigint, embedding array<double>"


def truth(rows):
    good = {i: np.array(v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids = sorted(good)
    unit = np.array([good[i] / np.linalg.norm(good[i]) for i in ids])
    a, b = np.nonzero(np.triu(unit @ unit.T >= 0.95, 1))
    return ids, [(ids[i], ids[j]) for i, j in zip(a, b, strict=True)]


@pytest.mark.parametrize("block", [4096, 20])
def test_planted_copies(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    random = np.random.default_rng(3)
    centres = random.normal(size=(20, 48))
    vectors = [c + random.normal(size=48) * 0.12 for c in centres for _ in range(12)] + [centres[0] * s for s in (1, 1, 5, -1)]
    odd = [None, [], [0.0] * 48, [1.0, None] * 24, [float("nan")] * 48, [float("inf")] * 48, [1.0]]
    rows = [(i, v if v is None or isinstance(v, list) else v.tolist()) for i, v in enumerate([*vectors, *odd])]
    got = {r["vec_id"]: r for r in near_vectors.near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    ids, links = truth(rows[:-1])
    assert len(got) == len(rows)
    assert sum(r["n_links"] for r in got.values()) >= 0.98 * 2 * len(links) > 0
    wanted = smallest_reachable(range(len(rows)), links)
    assert np.mean([got[i]["component_id"] == wanted[i] for i in wanted]) > 0.98
    degree = {i: sum(i in x for x in links) for i in range(len(rows))}
    assert all(got[i]["n_links"] <= degree[i] for i in degree)
    assert all(got[i]["component_id"] == i and got[i]["kept"] for i in range(len(vectors), len(rows)))


def test_recall_on_all_embeddings(spark):
    table = spark.read.parquet(tables_dir("sf0.1") + "/embeddings.parquet")
    ids, links = truth([(r["vec_id"], r["embedding"]) for r in table.collect()])
    found = near_vectors.near_vector_groups(table).collect()
    assert len(found) == len(ids)
    assert 0.95 * 2 * len(links) <= sum(r["n_links"] for r in found) <= 2 * len(links)


def test_rows_without_id_and_empty_tables(spark):
    rows = spark.createDataFrame([(None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [1.0, 2.0])], SCHEMA)
    assert sorted((r["vec_id"] or 0, r["n_links"]) for r in near_vectors.near_vector_groups(rows).collect()) == [(0, 0), (4, 1), (4, 1)]
    assert near_vectors.near_vector_groups(rows.limit(0)).count() == 0
