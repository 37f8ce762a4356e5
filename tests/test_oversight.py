"""Tracing of flagged funds, split payments and balance of experiment arms on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from ledgerlens import jobs
from ledgerlens.plans.oversight import dashboard_cube, experiment_balance, flagged_funds_trace, structuring_alerts

from tests.helpers import DAY, delivered, txn


def moved(i, sender, receiver, amount, hours):
    return txn(i, amount, sender=sender, hours=hours) | {"to_address": receiver}


def test_funds_are_followed_forward_in_time_only(spark):
    rows = [moved(1, "A", "B", 60_000.0, 0), moved(2, "B", "C", 5.0, -1), moved(3, "B", "D", 5.0, 1),
            moved(4, "D", "E", None, 2), moved(5, "B", "E", 1.0, 9), moved(6, "E", "B", 1.0, 3), moved(7, "X", "Y", float("nan"), 0)]
    found = {r.address: (r.first_exposed_at, r.hops) for r in flagged_funds_trace(delivered(spark, rows + rows)).collect()}
    later = [DAY + dt.timedelta(hours=h) for h in range(3)]
    assert found == {"B": (later[0], 1), "D": (later[1], 2), "E": (later[2], 2)}


def test_trace_equals_search_transfer_by_transfer(spark, small_dir):
    moves = spark.read.parquet(f"{small_dir}/txns.parquet").where(
        "status = 'confirmed' and from_address is not null and to_address is not null and timestamp is not null")
    since = {}
    for row in sorted(moves.collect(), key=lambda r: r.timestamp):
        if (row.amount_usd or 0) >= 50_000 or since.get(row.from_address, row.timestamp) < row.timestamp:
            since.setdefault(row.to_address, row.timestamp)
    found = {r.address: r.first_exposed_at for r in jobs.flagged_funds_trace(spark, small_dir).collect()}
    assert found == since


def test_split_payments_count_for_less_than_a_day(spark):
    rows = [txn(1, 6_000.0, sender="A"), txn(2, 4_000.0, sender="A", hours=24 - 1 / 60), txn(3, 6_000.0, sender="B"),
            txn(4, 4_000.0, sender="B", hours=24), txn(5, 9_000.0, sender="C")]
    found = structuring_alerts(delivered(spark, rows + rows[4:])).collect()
    assert [(r.from_address, r.alert_transactions, r.peak_24h_usd) for r in found] == [("A", 1, 10_000.0)]


def test_balance_of_arms(spark):
    experiments = spark.createDataFrame([("even",), ("uneven",), ("empty",)], "experiment string")
    sizes = spark.createDataFrame([("even", 6000, 12000), ("uneven", 5100, 10000)], "experiment string, split long, units long")
    seen = sizes.select("experiment", F.explode(F.sequence(F.lit(1), "units")).alias("unit_id"), "split").select(
        "experiment", "unit_id", F.when(F.col("unit_id") <= F.col("split"), "control").otherwise("treatment").alias("variant"))
    both = spark.createDataFrame([("even", -1, v) for v in ("control", "treatment", "holdout")], seen.schema)
    found = {r[0]: tuple(r)[1:] for r in experiment_balance(experiments, seen.union(both).union(seen)).collect()}
    assert found == {"even": (6000, 6000, 1, 1.0), "uneven": (5100, 4900, 0, 0.0455), "empty": (0, 0, 0, None)}


def test_dashboard_moves_a_sender_once_for_all_levels(spark):
    rows = [txn(1, 5.0, sender="A"), txn(2, 7.0, sender="A", token="X"), txn(3, 1.0, sender="A"), txn(4, None, sender=None, token="Y"), txn(5, 2.0, sender="B", day=1)]
    cube = dashboard_cube(delivered(spark, rows))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert {keys.split(",")[0].split("#")[0] for keys in re.findall(r"hashpartitioning\(([^)]*from_address[^)]*)\)", plan)} == {"from_address"}
    found = {(r.by_date, r.by_token, r.trade_date and r.trade_date.day, r.token_symbol): (r.total_transactions, r.active_senders)
             for r in cube.where("not by_chain and not by_type").collect()}
    assert found == {(False, False, None, None): (5, 2), (True, False, 1, None): (4, 1), (True, False, 2, None): (1, 1),
                     (False, True, None, "ETH"): (3, 2), (False, True, None, "X"): (1, 1), (False, True, None, "Y"): (1, 0),
                     (True, True, 1, "ETH"): (2, 1), (True, True, 1, "X"): (1, 1), (True, True, 1, "Y"): (1, 0), (True, True, 2, "ETH"): (1, 1)}
