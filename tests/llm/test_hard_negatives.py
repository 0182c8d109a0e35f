import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from curbtrace.llm.hard_negatives import exact_scores, hard_negatives, primes_for


def brute_force(rows, anchors, positives=5, negatives=10):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor, label, vector in rows:
        if anchor not in anchors:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p]
            out += [(anchor, positive, k, i, -p, -n) for k, (n, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("part", F.lit("x"))


def test_scores_are_exact():
    rng = np.random.default_rng(1)
    for width, top in ((1, 1), (64, 256), (3000, 400), (8, 1 << 25)):
        a, b = (rng.integers(-top, top + 1, (n, width)) for n in (5, 7))
        a[0], b[0] = top, -top
        assert (exact_scores(a, b, primes_for(width * top * top)) == a @ b.T).all(), (width, top)


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_finds_what_all_pairs_show(spark, spread):
    rng = np.random.default_rng(2)
    rows = [(k, int(rng.integers(3)), (spread * rng.normal(size=6)).astype(np.float32).tolist()) for k in range(300)]
    rows += [(300 + k, k % 4, rows[0][2]) for k in range(40)]
    rows += [(400, None, [0.1] * 6), (401, 1, None), (402, 1, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (403, 1, [float("nan")] * 6), (404, 1, [float("inf")] * 6), (405, 9, [9.0] * 6), (406, 1, [0.0] * 6)]
    anchors = {k for k in range(0, 407, 9)} | {401, 405, 406}
    found = hard_negatives(table(spark, rows).repartition(5), F.col("vec_id").isin(anchors))
    assert sorted(map(tuple, found.collect())) == brute_force(rows, anchors)


def test_no_vectors(spark):
    assert hard_negatives(table(spark, []), F.lit(True)).count() == 0
