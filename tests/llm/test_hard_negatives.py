"""Hard negatives against scoring every pair of rows; all vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import hard_negatives

ROWS = "vec_id long, embedding array<float>, label int, score string"


def brute(rows, anchors, positives=5, negatives=10):
    kept = {i: (np.floor(256 * np.array(v, np.float32).astype(float)).astype(int), label) for i, v, label, _ in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    found = set()
    for a in kept:
        if a % anchors == 0:
            scores = {i: int(v @ kept[a][0]) for i, (v, _) in kept.items() if len(v) == len(kept[a][0])}
            order = sorted(scores, key=lambda i: (-scores[i], i))
            for p in [i for i in order if i != a and kept[i][1] == kept[a][1]][:positives]:
                fit = [i for i in order if kept[i][1] != kept[a][1] and 30 * scores[p] <= 100 * scores[i] <= 90 * scores[p]]
                found |= {(a, p, n, i, scores[p], scores[i]) for n, i in enumerate(fit[:negatives], 1)}
    return found


@pytest.mark.parametrize("dims", [3, 64, 70])
def test_negatives_equal_brute_force(spark, dims):
    draws = np.random.default_rng(dims)
    base = draws.normal(size=(8, dims))
    rows = [(i, (base[i % 8] + draws.normal(size=dims)).tolist(), i % 3, "own") for i in range(600)]
    rows += [(600 + i, rows[i % 4][1], i % 3, "copy") for i in range(60)]
    rows += [(660, None, 1, ""), (661, [None] * dims, 1, ""), (662, [float("nan")] * dims, 1, ""), (670, rows[0][1], None, ""),
             (680, [0.0] * dims, 1, ""), (690, [1.0] * (dims + 1), 1, ""), (None, rows[0][1], 1, ""), (700, [], 1, ""), (701, [], 1, ""), (702, [], 2, "")]
    vectors = spark.createDataFrame(rows + rows[:50], ROWS).repartition(5).checkpoint()
    found = hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == brute(rows, 10)


def test_more_passes_and_an_empty_table(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BYTES", 2000)
    draws = np.random.default_rng(1)
    rows = [(i, draws.normal(size=8).tolist(), i % 2, "") for i in range(200)]
    vectors = spark.createDataFrame(rows, ROWS)
    assert set(map(tuple, hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())) == brute(rows, 10)
    assert hard_negatives.hard_negatives(vectors.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_intervals_hold_the_score_and_leave_out_most_rows():
    import pyarrow as pa

    draws = np.random.default_rng(5)
    rows = draws.normal(size=(4000, 64)) / 8
    batch = pa.RecordBatch.from_pydict({"vec_id": np.arange(4000), "label": np.zeros(4000, int), "embedding": pa.array(rows.tolist())})
    stored, = hard_negatives._decoded(hard_negatives.encode([batch]))
    anchor = hard_negatives.Anchor(0, 0, stored.vectors[0])
    low, high = anchor.bounds(stored)
    scores = stored.vectors @ anchor.vector
    assert ((low <= scores) & (scores <= high)).all()
    best = hard_negatives.Best(10)
    first = best.candidates(low, high, True)
    best.add(stored.ids[first], scores[first])
    assert first.mean() < 0.3 and best.candidates(low, high, True).mean() < 0.1
    assert best.scores.tolist() == sorted(scores.tolist(), reverse=True)[:10]
