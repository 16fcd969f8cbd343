"""Exact scores and hard negatives against brute force, on made-up vectors."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from episcope.llm import negatives


def test_products_are_exact_up_to_64_bits():
    rng = np.random.default_rng(1)
    for width, size in ((64, 300), (1, 2**30), (200, 2**26), (64, 2**28), (3, 0)):
        left, right = (rng.integers(-size, size + 1, (n, width)) for n in (7, 11))
        want = left.astype(object) @ right.T.astype(object)
        assert (negatives.exact_products(left, right) == want).all()
    extreme = np.full((1, 64), 2**28)
    assert negatives.exact_products(extreme, -extreme)[0, 0] == -(2**62)


def brute_force(rows, positives=5, kept=3):
    """The definition, row by row."""
    ints = {i: (label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows}
    out = set()
    for anchor in (i for i in ints if i % 5 == 0):
        label, own = ints[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), i, other) for i, (other, v) in ints.items() if i != anchor)
        for score, positive, _ in [x for x in scored if x[2] == label][:positives]:
            near = [x for x in scored if x[2] != label and 50 * -score <= 100 * -x[0] <= 95 * -score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(near[:kept], 1)}
    return out


def test_negatives_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "VECTORS", 40)
    monkeypatch.setattr(negatives, "ANCHORS", 7)
    rng = np.random.default_rng(2)
    centres = rng.standard_normal((4, 6))
    rows = [(i, i % 4, (centres[i % 4] * 0.3 + centres[0] + rng.standard_normal(6) * 0.6).round(1).tolist()) for i in range(200)]
    rows += [(i + 300, i % 3, rows[i][2]) for i in range(40)]  # equal vectors, and thus ties
    nan = float("nan")
    odd = [(1000, None, [1.0] * 6), (1005, 1, None), (1010, 1, [nan] * 6), (1015, 1, [None] * 6), (1020, 1, []),
           (1025, 1, [1e300] * 6), (None, 1, [1.0] * 6), (1030, 2, [1.0, 2.0]), rows[0], rows[0]]
    df = spark.createDataFrame([(*row, "x") for row in rows + odd],
                               "vec_id long, label int, embedding array<double>, width string")
    found = negatives.mine_negatives(df, F.col("vec_id") % 5 == 0).collect()
    assert len(found) > 100 and sorted(map(tuple, found)) == sorted(brute_force(rows))
    assert negatives.mine_negatives(df.limit(0), F.col("vec_id") % 5 == 0).count() == 0
