"""Hard negatives against a brute-force search. All vectors are made up for the tests."""

import numpy as np
from pyspark.sql import functions as F

from cardwise.llm import hard_negatives
from cardwise.llm.hard_negatives import LARGEST


def brute_force(rows, positives, negatives):
    """(anchor, positive, rank, negative, scores) from all pairs of rows (id, vector, label)."""
    out = []
    fixed = {i: np.floor(256 * np.array(v, float)) for i, v, _ in rows}
    labels = {i: label for i, _, label in rows}
    for anchor in (i for i in fixed if i % 10 == 0):
        scored = sorted((-int(fixed[anchor] @ fixed[i]), i) for i in fixed if i != anchor)
        for s, positive in [x for x in scored if labels[x[1]] == labels[anchor]][:positives]:
            inside = [(n, i) for n, i in scored if labels[i] != labels[anchor] and -30 * s <= -100 * n <= -90 * s]
            out += [(anchor, positive, rank, i, -s, -n) for rank, (n, i) in enumerate(inside[:negatives], 1)]
    return sorted(out)


def found(table, **settings):
    return sorted(map(tuple, hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, **settings).collect()))


def test_equals_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(240, 6)) + 0.8
    x[100:160] = x[100]  # many ties
    rows = [(i, [float(v) for v in row], int(i % 3 > 0)) for i, row in enumerate(x)]
    odd = [(1000, None, 0), (1010, [float("nan")] + [1.0] * 5, 0), (1020, [None] * 6, 1), (1030, [1.0] * 6, None), (1040, [1.0], 0)]
    table = spark.createDataFrame([(*r, 1.0) for r in rows + odd + rows[:30]],
                                  "vec_id long, embedding array<double>, label int, score double")
    expected = brute_force(rows, 3, 4)
    assert found(table, positives=3, negatives=4) == expected and len(expected) > 150
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)  # several blocks and parts, merged often
    monkeypatch.setattr(hard_negatives, "ROWS", 16)
    monkeypatch.setattr(hard_negatives, "CELLS", 50)
    assert found(table, positives=3, negatives=4) == expected


def test_odd_tables(spark):
    kind = "vec_id long, embedding array<double>, label int"
    assert found(spark.createDataFrame([], kind)) == []
    rows = [(0, [1e300, 1.0], 1), (1, [1e300, 1.0], 1), (None, [0.5, 0.0], 1), (None, [5e-287, 0.0], 2), (3, [0.0, 0.0], 2)]
    got = found(spark.createDataFrame(rows, kind))
    assert {r[1] for r in got} <= {1, None} and all(abs(r[4]) <= LARGEST for r in got)
