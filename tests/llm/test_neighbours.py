"""Neighbour search against brute force."""

from __future__ import annotations

import numpy as np

from salesmart.llm.neighbours import nearest


def test_recall_and_odd_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 16)) + 2 * rng.normal(size=(20, 16))[rng.integers(0, 20, 3000)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] * 16), (9004, [1.0]), (None, [1.0] * 16), rows[7]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id % 20 = 0"), 10).collect()
    found = 0
    for query in range(0, 3000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        found += len({r.vec_id for r in got if r.query_id == query} & set(np.argsort(-scores)[:10].tolist()))
    assert found >= 0.9 * 1500
    assert len(got) == 1500 and {r.query_id for r in got} == set(range(0, 3000, 20))
    assert nearest(table.limit(0), table, 10).count() == 0


def test_ties_go_to_the_smaller_id(spark):
    vector = np.random.default_rng(1).normal(size=37).tolist()
    table = spark.createDataFrame([(i, vector) for i in range(30)], "vec_id long, embedding array<double>")
    got = nearest(table, table.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [r.vec_id for r in got] == [1, 2, 3, 4, 5]
