"""Hand-worked cases for thresholds, tiers, gaps, percentiles, tiles, ranks, rounding and missing columns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import round_half_even, round_half_up
from ledgerlens.operators.aggregates import daily_volume_filled, user_lifetime
from ledgerlens.operators.filters import filter_high_value, risk_tier
from ledgerlens.operators.percentiles import exact_percentiles
from ledgerlens.operators.windows import amount_quartile
from ledgerlens.plans import kpis
from ledgerlens.plans.ledger_reports import daily_revenue, user_cohorts

from tests.helpers import ledger, txn


def test_high_value_boundaries_are_inclusive(spark):
    df = ledger(spark, [txn(i, a) for i, a in enumerate([9_999.99, 10_000.0, 49_999.99, 50_000.0, None])])
    got = sorted((r.amount_usd, r.flagged) for r in filter_high_value(df).collect())
    assert got == [(10_000.0, False), (49_999.99, False), (50_000.0, True)]
    c = kpis.compliance_kpis(df).first()
    assert (c.high_value_transaction_count, c.flagged_for_review) == (3, 1)


def test_risk_tiers(spark):
    df = spark.createDataFrame([(11, 3), (11, 2), (10, 3), (6, 1), (5, 4)], "n long, c long")
    got = [r.t for r in df.select(risk_tier(F.col("n"), F.col("c")).alias("t")).collect()]
    assert got == ["HIGH", "MEDIUM", "MEDIUM", "MEDIUM", "LOW"]


def test_status_mix_splits_volume_between_families(spark):
    rows = ([txn(i, 1.0, "confirmed") for i in range(100)] + [txn(100 + i, 1.0, "failed") for i in range(50)]
            + [txn(200 + i, 1.0, "pending") for i in range(25)])
    df = ledger(spark, rows)
    t = kpis.transaction_kpis(df).first()
    r = kpis.revenue_kpis(df).first()
    assert (t.total_volume_usd, t.success_rate_pct, r.total_volume_usd) == (100.0, 57.14, 175.0)


def test_gaps_fill_days_and_stretch_rolling_frames(spark):
    df = ledger(spark, [txn(1, 100.0, day=0), txn(2, 150.0, day=7)])
    r = kpis.revenue_kpis(df).first()
    assert (r.days_analyzed, r.avg_daily_volume_usd, r.peak_daily_volume_usd, r.wow_volume_growth_pct) == (
        8, 31.25, 150.0, 50.0)
    days = daily_volume_filled(df).orderBy("day").collect()
    assert len(days) == 8 and sum(d.volume_usd for d in days) == 250.0
    rolled = {x.trade_date.day: x.rolling_7d_volume_usd for x in daily_revenue(df).collect()}
    assert rolled[8] == 250.0
    assert kpis.user_kpis(df).first().avg_dau == 1.0


def test_short_series_has_no_week_over_week(spark):
    df = ledger(spark, [txn(i, 10.0, day=i) for i in range(7)])
    assert kpis.revenue_kpis(df).first().wow_volume_growth_pct is None


def test_percentiles_interpolate(spark):
    df = ledger(spark, [txn(i, a) for i, a in enumerate([1.0, 2.0, 3.0, 10.0])])
    p = exact_percentiles(df, "amount_usd").first()
    assert (p.median, round(p.p95, 10), round(p.p99, 10)) == (2.5, 8.95, 9.79)


def test_quartiles_of_six_rows(spark):
    df = ledger(spark, [txn(i, float(i)) for i in range(6)])
    got = [r.amount_quartile for r in amount_quartile(df).orderBy("amount_usd").collect()]
    assert got == [1, 1, 2, 2, 3, 4]


def test_growth_from_zero_base_uses_floor_of_one(spark):
    rows = [txn(1, 5.0, day=21)]
    df = ledger(spark, rows)
    p = kpis.period_over_period(df, (dt.date(2024, 6, 22), dt.date(2024, 6, 28)),
                                (dt.date(2024, 6, 15), dt.date(2024, 6, 21))).first()
    assert p.volume_growth_pct == 500.0


def test_rounding_rules(spark):
    df = spark.createDataFrame([(0.125,)], "x double")
    row = df.select(round_half_up("x", 2).alias("up"), round_half_even("x", 2).alias("even")).first()
    assert (row.up, row.even) == (0.13, 0.12)


def test_zero_volume_day_has_no_fee_rate(spark):
    df = ledger(spark, [txn(1, 0.0), txn(2, 0.0)])
    assert daily_revenue(df).first().fee_rate_pct is None


def test_missing_status_and_fee_columns(spark):
    df = ledger(spark, [txn(1, 10.0), txn(2, 20.0)]).drop("status", "gas_fee_usd")
    t = kpis.transaction_kpis(df).first()
    c = kpis.compliance_kpis(df).first()
    r = kpis.revenue_kpis(df).first()
    assert (t.success_rate_pct, c.failed_transaction_count, r.total_fee_revenue_usd) == (100.0, 0, 0.0)


def test_null_sender_is_ignored_by_user_kpis_but_counts_in_cohorts(spark):
    df = ledger(spark, [txn(1, 10.0, sender=None)])
    assert kpis.user_kpis(df).first().total_unique_users == 0
    assert user_cohorts(df).first().new_users == 1


def test_nan_money_is_missing(spark):
    df = ledger(spark, [txn(1, float("nan")), txn(2, 20_000.0)])
    assert kpis.compliance_kpis(df).first().high_value_transaction_count == 1
    assert user_lifetime(df).first().lifetime_volume_usd == 20_000.0


def test_case_and_space_variants_are_not_confirmed(spark):
    df = ledger(spark, [txn(1, status="CONFIRMED"), txn(2, status="Confirmed"), txn(3, status="confirmed "),
                        txn(4, status=None), txn(5, status="confirmed")])
    assert kpis.transaction_kpis(df).first().confirmed_transactions == 1
