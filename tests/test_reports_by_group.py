"""Means of amounts below a cent, reports of groups without current rows, retention and token shares."""

from __future__ import annotations

import datetime as dt

from ledgerlens import jobs, schemas
from ledgerlens.plans import experiments as exp
from ledgerlens.plans import kpis
from ledgerlens.plans.ledger_reports import cohort_retention, token_mix, user_cohorts
from ledgerlens.plans.reports import kpi_report, report_markdown
from tests.helpers import ledger, txn

WEEKS = (dt.date(2024, 6, 8), dt.date(2024, 6, 14)), (dt.date(2024, 6, 1), dt.date(2024, 6, 7))


def test_means_come_from_the_amounts(spark):
    rows = [txn(i, amount, sender=f"0x{i}", day=i) for i, amount in enumerate((1.004, 1.004, 1.009))]
    for parts in (1, 3):
        df = ledger(spark, rows).repartition(parts)
        assert kpis.transaction_kpis(df).first().avg_transaction_usd == 1.01
        assert kpis.revenue_kpis(df).first().avg_daily_volume_usd == 1.01
        assert kpis.user_kpis(df).first().avg_volume_per_user_usd == 1.01
    same_day = [txn(i, amount, sender=f"0x{i}") for i, amount in enumerate((1.004, 1.004, 1.009))]
    assert user_cohorts(ledger(spark, same_day)).first().avg_ltv_usd == 1.01


def test_daily_revenue_figures_need_no_sender(spark):
    plan = kpis.revenue_kpis(ledger(spark, [txn(1)]))._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [_day" not in plan and "_user" not in plan.replace("_users", "")


def test_a_chain_active_only_before_gets_a_report(spark):
    rows = [txn(1, chain="ethereum", day=8), txn(2, chain="solana", day=2, amount=50.0)]
    report = report_markdown(kpi_report(ledger(spark, rows), *WEEKS, by=["chain"]), ["chain"])
    found = {r.chain: r for r in report.collect()}
    assert set(found) == {"ethereum", "solana"}
    assert found["solana"].period_over_period.volume_delta_usd == -50.0
    assert "| volume delta usd | $-50.00 |" in found["solana"].markdown


def test_chain_reports_cover_every_chain(spark, small_dir):
    chains = {r.chain for r in jobs.load_transactions(spark, small_dir).select("chain").distinct().collect()}
    assert {r.chain for r in jobs.chain_reports(spark, small_dir).collect()} == chains


def test_all_designs_are_sized(spark):
    registry = spark.createDataFrame([("a", "proportion")], "experiment string, metric_type string")
    seen = spark.createDataFrame([("a", "control", 1.0), ("a", "control", 0.0)], "experiment string, variant string, value double")
    designs = spark.createDataFrame([(i / 1e6, 0.8, 0.05, True) for i in range(1, 10_002)], schemas.DESIGN_GRID)
    assert exp.power_analysis(registry, seen, designs).count() == 10_001


def test_retention_counts_whole_weeks_from_the_first_day(spark):
    rows = [txn(i, sender="0xa", day=day) for i, day in enumerate((0, 6, 15))] + [txn(9, sender=None, day=0), txn(10, sender="0xc", day=22)]
    found = {(r.cohort_date.day, r.week): (r.cohort_size, r.active_senders, r.retention_pct)
             for r in cohort_retention(ledger(spark, rows)).collect()}
    assert found == {(1, 1): (2, 0, 0.0), (1, 2): (2, 1, 50.0), (1, 3): (2, 0, 0.0)}


def test_token_shares_add_up(spark):
    rows = [txn(1, 30.0, token="ETH"), txn(2, 10.0, token="DAI"), txn(3, None, token="ETH", day=1)]
    found = {(r.trade_date.day, r.token_symbol): r.share_pct for r in token_mix(ledger(spark, rows)).collect()}
    assert found == {(1, "ETH"): 75.0, (1, "DAI"): 25.0, (2, "ETH"): None}
