"""Links against all pairs."""

import numpy as np

from loadaudit.llm import embedding_dedup
from loadaudit.llm.embedding_dedup import near_duplicate_vectors


def test_against_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 40)
    rng = np.random.default_rng(0)
    base = rng.standard_normal((250, 64))
    vectors = np.concatenate([base, base[:120] + rng.normal(0, 0.3, (120, 64)), base[:60] * 7,
                              np.repeat(base[:1], 90, 0) + rng.normal(0, 0.2, (90, 64))])
    labels = rng.integers(0, 2, len(vectors))
    labels[370:] = labels[np.r_[0:60, np.zeros(90, int)]]
    rows = [(int(i), v.tolist(), int(z)) for i, (v, z) in enumerate(zip(vectors, labels))]
    odd = [(1000, None, 0), (1001, [], 0), (1002, [0.0] * 64, 0), (1003, [float("nan")] * 64, 0),
           (1004, [None] + [1.0] * 63, 0), (1005, base[3].tolist(), None), (None, base[3].tolist(), 1), (1006, [1.0, 2.0], 1),
           (1007, [2.0, 4.0], 1), (1008, [float("inf")] + [1.0] * 63, 0)]
    df = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, label int, kept string")
    got = {r.vec_id: r for r in near_duplicate_vectors(df.repartition(4)).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels) & ~np.eye(len(unit), dtype=bool)
    links = np.array([got[i].n_links for i in range(len(unit))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.97 * near.sum()
    root = np.arange(len(unit))
    for _ in range(50):
        root = np.minimum(root, np.where(near, root, len(unit)).min(1))
    assert np.mean([got[i].component_id == root[i] for i in range(len(unit))]) > 0.97
    assert all(r.kept == (r.vec_id == r.component_id) for r in got.values() if r.vec_id is not None)
    assert [got[i].n_links for i in (1000, 1001, 1002, 1003, 1004, 1005, None, 1008)] == [0] * 8
    assert got[1007].component_id == 1006


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
