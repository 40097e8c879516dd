"""Nearest vectors against a brute-force version, with ties, repeats and unusable vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from regiscope.llm import neighbours


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CANDIDATES", 64)
    monkeypatch.setattr(neighbours, "QUERIES", 16)
    rng = random.Random(6)
    vectors = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(250)]
    vectors += [vectors[3]] * 60 + [[0.0] * 8, None, [math.nan] * 8, [None] * 8, [math.inf] * 8, [1.0, 2.0], [3.0, 4.0]]
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, size string")
    found = {}
    for r in neighbours.nearest_vectors(df.where("vec_id % 5 = 0"), df, 20).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, round(r.score, 9))
    usable = {i: np.array(v) for i, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    for q in [i for i in usable if i % 5 == 0]:
        scores = [(-round(float(usable[q] @ v), 9), i) for i, v in usable.items() if i != q and len(v) == len(usable[q])]
        expected = {rank: (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:20], 1)}
        assert found.pop(q, {}) == expected
    assert not found
    assert neighbours.nearest_vectors(df.limit(0), df).count() == 0
