"""Grouped aggregates over the transaction table.

Each is one ``groupBy`` with map-side partial aggregation, so a hot key
costs no more than its partial sums. ``by`` adds grouping columns (chain,
token, account...); empty gives the whole-table answer.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.columns import AMOUNT, CHAIN, FEE, TIME, USER, day_of
from ledgerlens.operators.filters import confirmed, confirmed_high_value
from ledgerlens.operators.ordering import null_safe_join


def daily_chain_volume(df: DataFrame, by: Sequence[str] = (CHAIN,)) -> DataFrame:
    """Confirmed count, volume, fees and mean amount per trade date and ``by`` group."""
    return (confirmed(df)
            .groupBy(day_of().alias("trade_date"), *by)
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum(AMOUNT).alias("total_volume_usd"),
                 F.sum(FEE).alias("total_fees_usd"),
                 F.avg(AMOUNT).alias("avg_txn_usd")))


def daily_volume(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Volume per dated calendar day and group, all statuses; days without rows are absent."""
    return (df.where(F.col(TIME).isNotNull())
              .groupBy(*by, day_of().alias("day"))
              .agg(F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("volume_usd")))


def daily_volume_filled(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Volume for every calendar day from each group's first to last date, 0 on empty days.

    The calendar spine has one row per group and day, so it grows with the
    date span, not with the data.
    """
    by = list(by)
    daily = daily_volume(df, by)
    spine = (daily.groupBy(*by).agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
                  .select(*by, F.explode(F.sequence("_first", "_last")).alias("day")))
    filled = null_safe_join(spine, daily, [*by, "day"], how="left")
    return filled.select(*by, "day", F.coalesce("volume_usd", F.lit(0.0)).alias("volume_usd"))


def user_totals(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per non-null sender: count of non-null amounts and their sum (0 when none), all statuses."""
    return (df.where(F.col(USER).isNotNull())
              .groupBy(*by, USER)
              .agg(F.count(AMOUNT).alias("txn_count"),
                   F.coalesce(F.sum(AMOUNT), F.lit(0.0)).alias("total_volume_usd")))


def daily_active_users(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Exact distinct non-null senders per dated day that has rows (0 when all senders are null)."""
    return (df.where(F.col(TIME).isNotNull())
              .groupBy(*by, day_of().alias("day"))
              .agg(F.count_distinct(USER).alias("active_users")))


def approx_daily_active_users(df: DataFrame, by: Sequence[str] = (), rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct senders per day; ``rsd`` is the relative standard deviation."""
    return (df.where(F.col(TIME).isNotNull())
              .groupBy(*by, day_of().alias("day"))
              .agg(F.approx_count_distinct(USER, rsd).cast("double").alias("active_users_estimate")))


def user_lifetime(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per sender on confirmed rows: first date, transaction count and lifetime volume."""
    return (confirmed(df)
            .groupBy(*by, USER)
            .agg(F.min(day_of()).alias("cohort_date"),
                 F.count(F.lit(1)).alias("total_txns"),
                 F.sum(AMOUNT).alias("lifetime_volume_usd")))


def cohort_summary(lifetime: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per first date (and group), unrounded: senders, mean transactions, mean and total lifetime value."""
    return (lifetime.groupBy(*by, "cohort_date")
                    .agg(F.count(F.lit(1)).alias("new_users"),
                         F.avg("total_txns").alias("avg_txns_per_user"),
                         F.avg("lifetime_volume_usd").alias("avg_ltv_usd"),
                         F.sum("lifetime_volume_usd").alias("cohort_total_volume_usd")))


def address_exposure(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per sender on confirmed high-value rows: count, total, largest amount and distinct chains."""
    return (confirmed_high_value(df)
            .groupBy(*by, USER)
            .agg(F.count(F.lit(1)).alias("high_value_count"),
                 F.sum(AMOUNT).alias("high_value_volume_usd"),
                 F.max(AMOUNT).alias("max_single_txn_usd"),
                 F.count_distinct(CHAIN).alias("chains_used")))


def report_period(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """First and last event date, all statuses; undated rows are ignored."""
    return df.groupBy(*by).agg(F.min(day_of()).alias("period_start"), F.max(day_of()).alias("period_end"))


# Reference SQL (DuckDB, over the delivered ``txns`` table) for the aggregates above.
CLEAN_TXNS_SQL = """
WITH t AS (
  SELECT transaction_hash, from_address, to_address, chain, token_symbol,
         CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amount_usd,
         CASE WHEN isnan(gas_fee_usd) THEN NULL ELSE gas_fee_usd END AS gas_fee_usd,
         tx_type, status, "timestamp", year, month, day, ingested_at
  FROM txns)
"""

DAILY_CHAIN_VOLUME_SQL = CLEAN_TXNS_SQL + """
SELECT CAST("timestamp" AS DATE) AS trade_date, chain, COUNT(*) AS txn_count,
       SUM(amount_usd) AS total_volume_usd, SUM(gas_fee_usd) AS total_fees_usd, AVG(amount_usd) AS avg_txn_usd
FROM t WHERE status = 'confirmed' GROUP BY 1, 2
"""

DAILY_VOLUME_FILLED_SQL = CLEAN_TXNS_SQL + """
, d AS (
  SELECT CAST("timestamp" AS DATE) AS day, COALESCE(SUM(amount_usd), 0.0) AS v
  FROM t WHERE "timestamp" IS NOT NULL GROUP BY 1)
, s AS (
  SELECT CAST(g.x AS DATE) AS day
  FROM (SELECT MIN(day) AS a, MAX(day) AS b FROM d) m,
       generate_series(CAST(m.a AS TIMESTAMP), CAST(m.b AS TIMESTAMP), INTERVAL 1 DAY) AS g(x))
SELECT s.day, COALESCE(d.v, 0.0) AS volume_usd FROM s LEFT JOIN d ON s.day = d.day
"""

USER_TOTALS_SQL = CLEAN_TXNS_SQL + """
SELECT from_address, COUNT(amount_usd) AS txn_count, COALESCE(SUM(amount_usd), 0.0) AS total_volume_usd
FROM t WHERE from_address IS NOT NULL GROUP BY from_address
"""

DAILY_ACTIVE_USERS_SQL = CLEAN_TXNS_SQL + """
SELECT CAST("timestamp" AS DATE) AS day, COUNT(DISTINCT from_address) AS active_users
FROM t WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

USER_LIFETIME_SQL = CLEAN_TXNS_SQL + """
SELECT from_address, MIN(CAST("timestamp" AS DATE)) AS cohort_date, COUNT(*) AS total_txns,
       SUM(amount_usd) AS lifetime_volume_usd
FROM t WHERE status = 'confirmed' GROUP BY from_address
"""

COHORT_SUMMARY_SQL = CLEAN_TXNS_SQL + """
, u AS (
  SELECT from_address, MIN(CAST("timestamp" AS DATE)) AS cohort_date, COUNT(*) AS total_txns,
         SUM(amount_usd) AS lifetime_volume_usd
  FROM t WHERE status = 'confirmed' GROUP BY from_address)
SELECT cohort_date, COUNT(*) AS new_users, AVG(total_txns) AS avg_txns_per_user,
       AVG(lifetime_volume_usd) AS avg_ltv_usd, SUM(lifetime_volume_usd) AS cohort_total_volume_usd
FROM u GROUP BY cohort_date
"""

ADDRESS_EXPOSURE_SQL = CLEAN_TXNS_SQL + """
SELECT from_address, COUNT(*) AS high_value_count, SUM(amount_usd) AS high_value_volume_usd,
       MAX(amount_usd) AS max_single_txn_usd, COUNT(DISTINCT chain) AS chains_used
FROM t WHERE status = 'confirmed' AND amount_usd >= 10000 GROUP BY from_address
"""

REPORT_PERIOD_SQL = CLEAN_TXNS_SQL + """
SELECT MIN(CAST("timestamp" AS DATE)) AS period_start, MAX(CAST("timestamp" AS DATE)) AS period_end FROM t
"""

APPROX_DAILY_ACTIVE_USERS_EXACT_SQL = CLEAN_TXNS_SQL + """
SELECT CAST("timestamp" AS DATE) AS day, CAST(COUNT(DISTINCT from_address) AS DOUBLE) AS active_users_estimate
FROM t WHERE "timestamp" IS NOT NULL GROUP BY 1
"""

WEEK_OVER_WEEK_SQL = DAILY_VOLUME_FILLED_SQL.replace(
    "SELECT s.day, COALESCE(d.v, 0.0) AS volume_usd FROM s LEFT JOIN d ON s.day = d.day",
    ", f AS (SELECT s.day, COALESCE(d.v, 0.0) AS volume_usd FROM s LEFT JOIN d ON s.day = d.day)") + """
SELECT MAX(day) AS last_day,
       MAX(volume_usd) FILTER (WHERE day = (SELECT MAX(day) FROM f)) AS last_day_volume_usd,
       CASE WHEN MAX(day) - MIN(day) >= 7 THEN
            COALESCE(MAX(volume_usd) FILTER (WHERE day = (SELECT MAX(day) FROM f) - 7), 0.0) END AS base_day_volume_usd,
       CASE WHEN MAX(day) - MIN(day) >= 7
             AND COALESCE(MAX(volume_usd) FILTER (WHERE day = (SELECT MAX(day) FROM f) - 7), 0.0) <> 0
            THEN (MAX(volume_usd) FILTER (WHERE day = (SELECT MAX(day) FROM f))
                  / MAX(volume_usd) FILTER (WHERE day = (SELECT MAX(day) FROM f) - 7) - 1) * 100 END AS wow_growth_pct
FROM f
"""
