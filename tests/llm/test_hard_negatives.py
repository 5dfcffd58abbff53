"""Hard negatives against scores of all pairs."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from starflux.llm.hard_negatives import fill_windows, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, rank int, vector string"


def expected(rows, anchors, positives=5, negatives=5):
    known = [(i, [math.floor(256 * x) for x in v], label) for i, v, label, *_ in rows
             if i is not None and v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, va, la in known:
        if not anchors(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(va, v)), i, label) for i, v, label in known if i != a)
        for p, positive, _ in [s for s in scored if s[2] == la][:positives]:
            hard = [s for s in scored if s[2] != la and 80 * -p <= 100 * -s[0] <= 100 * -p][:negatives]
            out += [(a, positive, rank, n, -p, -s) for rank, (s, n, _) in enumerate(hard, 1)]
    return sorted(out)


def test_all_windows_match_brute_force(spark):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        vector = [rng.gauss(0, 1) * (3 if k < 3 else 0.5) for k in range(12)]
        if i % 9 == 0 and rows:
            vector = rows[-1][1]  # ties
        rows.append((i - 50, vector, rng.randrange(3), 1, "x"))
    rows += [(900, None, 1, 1, "x"), (901, [1.0, None], 1, 1, "x"), (902, [math.nan] * 12, 1, 1, "x"),
             (903, [math.inf] * 12, 2, 1, "x"), (904, [1.0] * 12, None, 1, "x"), (910, [], 1, 1, "x"),
             (920, [0.0] * 12, 2, 1, "x"), (930, [2.5], 0, 1, "x"), (940, [1.0] * 12, 77, 1, "x"),
             (950, [3e6] * 12, 1, 1, "x"), (951, [3e6] * 12, 1, 1, "x"), (952, [2.9e6] * 12, 2, 1, "x")]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(4), F.col("vec_id") % 10 == 0)
    wanted = expected(rows, lambda i: i % 10 == 0)
    assert sorted(map(tuple, found.collect())) == wanted and len(wanted) > 100


def test_thresholds_over_several_blocks_of_rows():
    rng = np.random.default_rng(2)
    rows, anchors = (np.floor(rng.normal(0, 40, (n, 16))) for n in (9000, 30))
    high = np.sort(anchors @ rows.T, axis=1)[:, [-1, -40, -4000]]
    best = fill_windows(anchors, rows, np.arange(9000), high - 900, high, lambda i, r: r % 3 > 0, 4)
    wanted = []
    for i, scores in enumerate(anchors @ rows.T):
        for j in range(3):
            inside = [(-s, r) for r, s in enumerate(scores) if r % 3 and high[i, j] - 900 <= s <= high[i, j]]
            wanted += [(i, j, -s, r) for s, r in sorted(inside)[:4]]
    assert list(map(tuple, best.T)) == wanted


def test_tables_without_rows_or_anchors(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert not mine_hard_negatives(none, F.lit(True)).collect()
    some = spark.createDataFrame([(1, [1.0], 1, 1, "x"), (2, [1.0], 1, 1, "x")], SCHEMA)
    assert not mine_hard_negatives(some, F.lit(False)).collect()
