"""Round trips of funds and influence of addresses on small hand-worked rows and against exact solutions."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from ledgerlens import jobs
from ledgerlens.plans.flows import CIRCULAR_TRANSFERS_SQL, address_influence, circular_transfers

from tests.conftest import assert_same_rows, duck
from tests.helpers import DAY, delivered, txn


def moved(i, sender, receiver, amount, hours=0.0):
    return txn(i, amount, sender=sender, hours=hours) | {"to_address": receiver}


def test_only_the_transfer_whose_funds_return_is_listed(spark):
    rows = [moved(1, "A", "B", 20_000.0, 0), moved(2, "B", "C", 15_000.0, 1), moved(3, "C", "A", 12_000.0, 2)]
    rows += [moved(4, "X", "Y", 20_000.0, 0), moved(5, "Y", "X", 20_000.0, 24), moved(6, "P", "Q", 20_000.0, 0), moved(7, "Q", "P", 9_999.0, 1),
             moved(8, "S", "T", 20_000.0, 5), moved(9, "T", "S", 20_000.0, 5)]
    found = circular_transfers(delivered(spark, rows + rows[:3])).collect()
    assert [(r.transaction_hash, r.address, r.returned_at) for r in found] == [(rows[0]["transaction_hash"], "A", DAY + dt.timedelta(hours=2))]


def test_round_trips_equal_a_search_over_all_trails(spark, tmp_path):
    draws = np.random.default_rng(3)
    rows = [moved(i, f"a{draws.integers(9)}", f"a{draws.integers(9)}", 20_000.0, float(draws.integers(150))) for i in range(160)]
    delivered(spark, rows).coalesce(1).write.parquet(str(tmp_path / "txns"))
    part = next((tmp_path / "txns").glob("*.parquet"))
    for name in ("txns", "txn_landing", "experiments", "exp_observations", "exp_looks", "design_grid"):
        (tmp_path / f"{name}.parquet").symlink_to(part)
    found = circular_transfers(delivered(spark, rows)).collect()
    assert len(found) > 20
    assert_same_rows(found, duck(str(tmp_path)).sql(CIRCULAR_TRANSFERS_SQL).fetchall())


def exact_influence(moves):
    """Solve the defining equations."""
    names = sorted({a for m in moves for a in m[:2]})
    at, n = {a: i for i, a in enumerate(names)}, len(names)
    paid = np.zeros((n, n))
    for sender, receiver, amount in moves:
        paid[at[receiver], at[sender]] += amount
    total = paid.sum(axis=0)
    shares = np.where(total > 0, paid / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(names, np.linalg.solve(np.eye(n) - 0.85 * shares, np.full(n, 0.15 / n))))


def test_influence_of_a_single_transfer(spark):
    found = {r.address: r.influence for r in address_influence(delivered(spark, [moved(1, "A", "B", 5.0), moved(2, "B", "B", 9.0)])).collect()}
    assert found == {"A": pytest.approx(0.3509, abs=1e-4), "B": pytest.approx(0.6491, abs=1e-4)}
    assert address_influence(delivered(spark, [moved(2, "B", "B", 9.0)])).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_influence_is_close_to_the_exact_solution(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    moves = duck(tables).sql("""SELECT from_address, to_address, amount_usd FROM (SELECT DISTINCT * FROM txns) WHERE status = 'confirmed'
                                AND amount_usd > 0 AND NOT isnan(amount_usd) AND from_address <> to_address""").fetchall()
    exact = exact_influence(moves)
    found = {r.address: r.influence for r in jobs.address_influence(spark, tables).collect()}
    assert set(found) == set(exact) and sum(found.values()) == pytest.approx(1, abs=1e-6)
    assert max(abs(found[a] / exact[a] - 1) for a in exact) < 1e-3
