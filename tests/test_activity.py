"""Sessions, summaries of active senders and unusual days, in batch and from a stream."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens import jobs
from ledgerlens.plans import activity
from ledgerlens.streaming import sessions

from tests.conftest import assert_same_rows, duck
from tests.helpers import DAY, delivered, txn


def test_rows_half_an_hour_apart_are_one_session(spark):
    rows = [txn(i, 10.0, sender=s, hours=m / 60, status=status) for i, (s, m, status) in enumerate(
        [("A", 0, "confirmed"), ("A", 30, "failed"), ("A", 59, "confirmed"), ("B", 0, "confirmed"), ("B", 31, "confirmed"), ("C", 710, "pending"), ("C", 730, "confirmed"), (None, 0, "confirmed")])]
    found = {(r.from_address, (r.session_start - DAY).seconds // 60): ((r.session_end - DAY).total_seconds() / 60, r.transactions, r.confirmed_volume_usd)
             for r in activity.sender_sessions(delivered(spark, rows + rows)).collect()}
    assert found == {("A", 0): (59, 3, 20.0), ("B", 0): (0, 1, 10.0), ("B", 31): (31, 1, 10.0), ("C", 710): (730, 2, 10.0)}


def test_late_records_join_sessions_and_restarts_change_nothing(spark, tmp_path):
    rows = [txn(1, 10.0, hours=0), txn(2, 10.0, hours=0.9), txn(3, 10.0, hours=30), txn(4, 10.0, hours=0.45)]
    run = lambda: sessions.run(spark, f"{tmp_path}/feed/*", f"{tmp_path}/records", f"{tmp_path}/checkpoint")
    for n, part in enumerate((rows[:2], rows[2:3], rows[3:] + rows[:1])):
        delivered(spark, part).write.parquet(f"{tmp_path}/feed/{n}")
        run()
    found = run().collect()
    assert_same_rows(found, activity.sender_sessions(delivered(spark, rows)).collect())
    assert sorted(r.transactions for r in found) == [1, 3]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_active_senders_of_every_span(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    exact = {r[:2]: r[2] for r in duck(tables).sql(activity.ACTIVE_SENDERS_SQL).fetchall()}
    found = {(r.first_day, r.last_day): r.active_senders for r in jobs.active_sender_sketches(spark, tables).collect()}
    assert set(found) == set(exact) and all(abs(found[s] - n) <= 0.05 * n for s, n in exact.items())


def test_late_records_change_only_the_summary_of_their_day(spark):
    first = activity.daily_sender_sketches(delivered(spark, [txn(i, sender=f"s{i}", day=i % 2) for i in range(50)])).checkpoint()
    late = activity.daily_sender_sketches(delivered(spark, [txn(99, sender="new", day=1), txn(98, sender="s1", day=1), txn(97, sender="s1", day=4)]))
    merged = activity.merge_sketches(first, late).checkpoint()
    before, after = ({r.day: bytes(r.senders) for r in x.collect()} for x in (first, merged))
    day = DAY.date()
    assert before[day] == after[day] and before[day + dt.timedelta(1)] != after[day + dt.timedelta(1)]
    found = {(r.first_day.day, r.last_day.day): round(r.active_senders) for r in activity.active_senders(merged).collect()}
    assert (found[1, 1], found[2, 2], found[1, 2], found[3, 4], found[4, 5], found[1, 5]) == (25, 26, 51, 0, 1, 51)
    assert activity.active_senders(merged.limit(0)).count() == 0


def test_an_outage_is_unusual(spark):
    rows = [txn(d, 1000.0 + d % 5, day=d, chain=" Ethereum" if d % 2 else "ethereum") for d in range(28) if d != 10] + [txn(99, 5.0, day=3, chain="solana")]
    found = activity.volume_anomalies(delivered(spark, rows)).where("chain = 'ethereum'").collect()
    assert len(found) == 28 and [r.volume_usd for r in found if r.unusual] == [0.0]
