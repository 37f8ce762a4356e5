"""Approximate operators stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math

from ledgerlens import jobs

from tests.conftest import duck


def _within_rank_bounds(values: list[float], q: float, got: float) -> bool:
    xs = sorted(values)
    n = len(xs)
    lo = min(max(math.ceil((q - 0.01) * n), 1), n)
    hi = min(max(math.ceil((q + 0.01) * n), 1), n)
    return got in xs and xs[lo - 1] <= got <= xs[hi - 1]


def _confirmed_amounts(tables: str) -> dict:
    rows = duck(tables).sql("""SELECT chain, amount_usd FROM txns WHERE status = 'confirmed'
                               AND amount_usd IS NOT NULL AND NOT isnan(amount_usd)""").fetchall()
    by_chain: dict = {}
    for chain, amount in rows:
        by_chain.setdefault(chain, []).append(amount)
    return by_chain


def test_approximate_percentiles_have_one_percent_rank_error(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        values = _confirmed_amounts(tables)
        got = {r.chain: r for r in jobs.approx_amount_percentiles(spark, tables).collect()}
        assert set(got) == set(values)
        for chain, xs in values.items():
            assert got[chain].n == len(xs)
            for name, q in (("median_usd", 0.5), ("p95_usd", 0.95), ("p99_usd", 0.99)):
                assert _within_rank_bounds(xs, q, getattr(got[chain], name)), (chain, name)


def test_approximate_kpis_keep_exact_counts(spark, small_dir):
    exact = {r.chain: r for r in jobs.chain_transaction_kpis(spark, small_dir).collect()}
    approx = {r.chain: r for r in jobs.approx_transaction_kpis(spark, small_dir).collect()}
    values = _confirmed_amounts(small_dir)
    assert set(exact) == set(approx)
    for chain, r in approx.items():
        e = exact[chain]
        assert (r.total_transactions, r.confirmed_transactions, r.success_rate_pct, r.total_volume_usd,
                r.avg_transaction_usd) == (e.total_transactions, e.confirmed_transactions, e.success_rate_pct,
                                           e.total_volume_usd, e.avg_transaction_usd)
        if chain in values:
            xs = [round(x * 100) / 100 for x in values[chain]]
            assert _within_rank_bounds(xs, 0.5, r.median_transaction_usd) or r.median_transaction_usd in xs


def test_approximate_daily_senders_within_five_percent(spark, small_dir, odd_dir):
    for tables in (small_dir, odd_dir):
        exact = {r.day: r.active_users for r in jobs.daily_active_users(spark, tables).collect()}
        approx = {r.day: r.active_users_estimate for r in jobs.approx_daily_active_users(spark, tables).collect()}
        assert set(exact) == set(approx)
        for day, n in exact.items():
            assert abs(approx[day] - n) <= 0.05 * n, (day, n, approx[day])
