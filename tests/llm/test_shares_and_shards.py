"""Source mixing and sharding against rules worked out in plain Python."""

from __future__ import annotations

import random
import zlib

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import mixing, sharding

DOCS = "doc_id long, text string, source string"


def wanted_shares(sizes, weights=(1, 2, 3), most=3):
    """Share the words by weight; sources that would pass their limit stop there and the others share what is left."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = left / sum(weight[s] for s in order if s not in full)
        over = {s for s in order if s not in full and level * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else level * weight[s] for s in order}
        full |= over


def test_small_sources_of_uneven_documents_come_near_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * int(rng.paretovariate(0.9) * 20), f"s{i % 12}" if i % 13 else None) for i in range(650)]
    found = mixing.plan_mix(spark.createDataFrame(rows, DOCS)).collect()
    sizes, taken = {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.mix_size
        taken[r.source] = taken.get(r.source, 0) + r.mix_size * r.mix_copies
    targets = wanted_shares(sizes)
    assert {r.source: r.mix_target for r in found} == pytest.approx(targets)
    assert all(r.mix_copies <= 3 for r in found)
    assert all(taken[s] == pytest.approx(targets[s], rel=0.15) for s in sizes)


def test_mix_of_no_documents_and_of_repeated_ones(spark):
    assert mixing.plan_mix(spark.createDataFrame([], DOCS)).count() == 0
    found = mixing.plan_mix(spark.createDataFrame([(1, "a b", "x")] * 9 + [(2, None, "y")], DOCS)).collect()
    assert len(found) == 10 and len({r.mix_copies for r in found if r.doc_id == 1}) == 1


def test_every_further_shard_takes_keys_only_into_itself(spark):
    rows = spark.range(20_000)
    for shards in range(40, 45):
        rows = sharding.place(rows, "id", sharding.cluster_tree(shards), f"of_{shards}")
    rows = rows.checkpoint()
    for shards in range(41, 45):
        moved = rows.where(F.col(f"of_{shards}") != F.col(f"of_{shards - 1}"))
        assert [r[0] for r in moved.select(f"of_{shards}").distinct().collect()] == [shards - 1]
        assert 300 < moved.count() < 700
    with pytest.raises(ValueError):
        sharding.cluster_tree(39)


def test_shard_map_of_odd_documents(spark, tmp_path):
    rows = [(1, "é"), (1, "é"), (2, None), (None, "x"), (3, "long " * 50_000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sharding.shard_map(spark, str(tmp_path)).collect()
    raw = [(i, (t or "").encode()) for i, t in rows]
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in found) == sorted((i or 0, len(t) + 16, zlib.crc32(t)) for i, t in raw)
    assert sorted(r.slot for r in found if r.doc_id == 1) == sorted(set(r.slot for r in found if r.doc_id == 1))
