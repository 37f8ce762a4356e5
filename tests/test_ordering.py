"""Ordered operators give the same answers as a brute-force computation.

Inputs have a hot sender holding a third of the rows, null senders, null
amounts and times, many equal amounts and several days, so groups and ties
are spread over bands, days and sorted parts.
"""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import asc, desc, positions, ranked_values, running_values, tile_of, value_band
from ledgerlens.operators.percentiles import exact_percentiles

SCHEMA = "h string, u string, ts timestamp_ntz, a double"


def skewed_rows(seed: int, n: int = 600):
    rnd = random.Random(seed)
    base = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(n):
        r = rnd.random()
        user = "hot" if r < 0.34 else (None if r < 0.38 else f"u{rnd.randint(0, 40)}")
        amount = None if rnd.random() < 0.05 else float(rnd.choice([5, 10, 10, 20, rnd.randint(1, 999)]))
        ts = None if rnd.random() < 0.02 else base + dt.timedelta(minutes=rnd.randint(0, 5000))
        rows.append((f"h{i:05d}", user, ts, amount))
    return rows


def brute_sequences(rows):
    """Per sender in (ts nulls first, hash) order: running sum, lag and 7-row mean."""
    key = lambda r: (r[2] is not None, r[2] or dt.datetime.min, r[0])
    out = {}
    by_user = {}
    for r in rows:
        by_user.setdefault(r[1], []).append(r)
    for user, items in by_user.items():
        items.sort(key=key)
        run = None
        for i, r in enumerate(items):
            if r[3] is not None:
                run = (run or 0.0) + r[3]
            prev = items[i - 1][3] if i else None
            window = [x[3] for x in items[max(0, i - 6): i + 1] if x[3] is not None]
            avg = sum(window) / len(window) if window else None
            out[r[0]] = (run, prev, avg)
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_running_values_match_brute_force(spark, seed):
    rows = skewed_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = running_values(df, ["u"], [asc("ts"), asc("h")], "a").collect()
    want = brute_sequences(rows)
    assert len(got) == len(rows)
    for r in got:
        run, prev, avg = want[r.h]
        assert r._running_sum == pytest.approx(run) if run is not None else r._running_sum is None
        assert r._prev == prev
        assert r._rolling_avg == pytest.approx(avg) if avg is not None else r._rolling_avg is None


@pytest.mark.parametrize("seed", [4, 5])
def test_positions_are_a_permutation_in_order(spark, seed):
    rows = skewed_rows(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    got = positions(df, ["u"], [desc("a"), asc("h")], size_col="n").collect()
    groups = {}
    for r in got:
        groups.setdefault(r.u, []).append(r)
    for user, items in groups.items():
        items.sort(key=lambda r: r.position)
        assert [r.position for r in items] == list(range(1, len(items) + 1))
        assert all(r.n == len(items) for r in items)
        keys = [(r.a is None, -(r.a or 0.0), r.h) for r in items]
        assert keys == sorted(keys)


def test_global_tiles_match_ntile_rule(spark):
    rows = skewed_rows(6, 203)
    df = spark.createDataFrame(rows, SCHEMA)
    out = positions(df, [], [asc("a"), asc("h")], size_col="n")
    got = {r.h: r.t for r in out.select("h", tile_of(F.col("position"), F.col("n"), 4).alias("t")).collect()}
    order = sorted(rows, key=lambda r: (r[3] is not None, r[3] or 0.0, r[0]))
    n, q, rem = len(order), len(order) // 4, len(order) % 4
    sizes = [q + 1 if i < rem else q for i in range(4)]
    expected, k = {}, 0
    for tile, size in enumerate(sizes, start=1):
        for r in order[k:k + size]:
            expected[r[0]] = tile
        k += size
    assert got == expected


def brute_percentile(values, q):
    xs = sorted(values)
    h = (len(xs) - 1) * q
    lo = int(h // 1)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_grouped_percentiles_match_brute_force(spark):
    rows = skewed_rows(7)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.u: r for r in exact_percentiles(df, "a", ["u"]).collect()}
    by_user = {}
    for r in rows:
        if r[3] is not None:
            by_user.setdefault(r[1], []).append(r[3])
    assert set(got) == set(by_user)
    for user, values in by_user.items():
        assert got[user].n == len(values)
        for name, q in (("median", 0.5), ("p95", 0.95), ("p99", 0.99)):
            assert getattr(got[user], name) == pytest.approx(brute_percentile(values, q), abs=1e-9)


def test_results_do_not_depend_on_partitioning(spark):
    rows = skewed_rows(9)
    one = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    many = spark.createDataFrame(rows, SCHEMA).repartition(7)
    a = running_values(one, ["u"], [asc("ts"), asc("h")], "a").select("h", "_running_sum", "_prev")
    b = running_values(many, ["u"], [asc("ts"), asc("h")], "a").select("h", "_running_sum", "_prev")
    assert sorted(a.collect()) == sorted(b.collect())


def test_bands_never_fall_as_values_grow(spark):
    rnd = random.Random(10)
    values = sorted({0.0, -0.0, float("-inf"), float("inf"), 5e-324, -5e-324, 1.7e308, 9999.99, 10_000.0, 10_000.01}
                    | {rnd.choice([-1, 1]) * 2 ** rnd.uniform(-1000, 1000) for _ in range(3000)} | {i / 100 for i in range(-2000, 2000)})
    bands = [r.b for r in spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double").select("i", value_band(F.col("v")).alias("b")).orderBy("i").collect()]
    assert bands == sorted(bands) and len(set(bands)) > 3000


def test_ranked_values_match_brute_force(spark):
    rows = skewed_rows(10, 500)
    found = {(r.u, r.a): (r._times, r._before, r._n) for r in ranked_values(spark.createDataFrame(rows, SCHEMA), "a", ["u"]).collect()}
    size = lambda a: float("-inf") if a is None else a
    for (user, value), figures in found.items():
        own = [size(r[3]) for r in rows if r[1] == user]
        assert figures == (own.count(size(value)), sum(a < size(value) for a in own), len(own))
    assert set(found) == {(r[1], r[3]) for r in rows}
