"""Nearest neighbours against exact search over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorline.llm import neighbours


def exact(ids: np.ndarray, vectors: np.ndarray, k: int, every: int) -> dict[int, list[int]]:
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    found = {}
    for i in np.flatnonzero(ids % every == 0):
        score = (unit * unit[i]).sum(axis=1)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != ids[i]]
        found[int(ids[i])] = ids[order[:k]].tolist()
    return found


def search(spark, rows: list[tuple], k: int = 5, every: int = 10) -> dict[int, list[int]]:
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank string").repartition(3)
    found = {}
    for row in neighbours.nearest(table, F.col("vec_id") % every == 0, k).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
        assert row["rank"] == len(found[row.query_id])
    return found


@pytest.mark.parametrize("spread", [0.2, 3.0])
def test_recall_with_many_leaves(spark, monkeypatch, spread):
    """Clustered and evenly spread vectors, in a forest of 32 leaves a tree."""
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 128)
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((40, 16))[rng.integers(0, 40, 4000)] + spread * rng.standard_normal((4000, 16))).astype(np.float32)
    ids = np.arange(4000)
    want = exact(ids, vectors.astype(float), 5, 10)
    found = search(spark, [(int(i), v.tolist(), None) for i, v in zip(ids, vectors)])
    assert found.keys() == want.keys()
    assert np.mean([len({*found[q]} & {*want[q]}) / 5 for q in want]) >= 0.9


def test_copies_and_odd_vectors(spark):
    """Equal vectors rank by id; vectors without a direction or of another length take no part; repeated rows count once."""
    rng = np.random.default_rng(4)
    rows = [(i, rng.standard_normal(4).tolist(), None) for i in range(100)]
    rows += [(i, [1.0, 2.0, 3.0, 4.0], None) for i in range(100, 400)] * 2
    good = {i: v for i, v, _ in rows}
    rows += [(500, None, None), (510, [0.0] * 4, None), (520, [1.0, None, 1.0, 1.0], None), (530, [float("nan")] * 4, None),
             (540, [1.0, float("inf"), 0.0, 0.0], None), (550, [1.0, 2.0], None), (560, [], None)]
    want = exact(np.array([*good]), np.array([*good.values()], np.float32).astype(float), 5, 10)
    assert search(spark, rows) == want


def test_few_rows(spark):
    assert search(spark, []) == {}
    assert search(spark, [(0, [1.0, 0.0], None)]) == {}
    assert search(spark, [(0, [1.0, 0.0], None), (1, [0.0, 1.0], None)]) == {0: [1]}
