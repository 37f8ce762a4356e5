"""Row filters and per-row predicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.columns import (
    AMOUNT, CONFIRMED, HASH, HIGH_VALUE_USD, REVIEW_MULTIPLE, STATUS, TIME, USER, CHAIN, day_of,
)


def status_is(value: str, status_col: str = STATUS) -> Column:
    """Exact, case-sensitive status test; null status is never a match."""
    return F.coalesce(F.col(status_col) == F.lit(value), F.lit(False))


def filter_status(df: DataFrame, value: str = CONFIRMED, status_col: str = STATUS) -> DataFrame:
    """Rows whose status equals ``value`` exactly; ``CONFIRMED``, ``Confirmed`` or ``confirmed `` do not."""
    return df.where(F.col(status_col) == F.lit(value))


def confirmed(df: DataFrame) -> DataFrame:
    return filter_status(df, CONFIRMED)


def is_high_value(threshold: float = HIGH_VALUE_USD, amount_col: str = AMOUNT) -> Column:
    """At or above the threshold; null amounts never qualify."""
    return F.coalesce(F.col(amount_col) >= F.lit(threshold), F.lit(False))


def filter_high_value(df: DataFrame, threshold: float = HIGH_VALUE_USD,
                      review_multiple: float = REVIEW_MULTIPLE, amount_col: str = AMOUNT) -> DataFrame:
    """Transactions of at least ``threshold`` (any status), with ``flagged`` at ``review_multiple`` times it."""
    return (df.where(F.col(amount_col) >= F.lit(threshold))
              .withColumn("flagged", F.col(amount_col) >= F.lit(threshold * review_multiple)))


def calendar_parts(df: DataFrame, ts: str = TIME) -> DataFrame:
    """Year, month and day of month from the event time alone; null when it is null."""
    return (df.withColumn("year", F.year(ts))
              .withColumn("month", F.month(ts))
              .withColumn("day", F.dayofmonth(ts)))


def risk_tier(count: Column, chains: Column) -> Column:
    """HIGH above 10 transfers on more than 2 chains, MEDIUM above 5 transfers, else LOW."""
    return (F.when((count > 10) & (chains > 2), F.lit("HIGH"))
             .when(count > 5, F.lit("MEDIUM"))
             .otherwise(F.lit("LOW")))


def confirmed_high_value(df: DataFrame, threshold: float = HIGH_VALUE_USD) -> DataFrame:
    return confirmed(df).where(F.col(AMOUNT) >= F.lit(threshold))


def confirmed_projection(df: DataFrame) -> DataFrame:
    """The columns most confirmed-only reports need."""
    return confirmed(df).select(HASH, USER, CHAIN, AMOUNT, STATUS, TIME).withColumn("trade_date", day_of())


# Reference SQL (DuckDB, over the delivered ``txns`` table) for the filters above.
_CLEAN = """
WITH t AS (
  SELECT *, CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amt FROM txns)
"""

FILTER_STATUS_SQL = _CLEAN + """
SELECT transaction_hash, from_address, chain, amt AS amount_usd, status, "timestamp"
FROM t WHERE status = 'confirmed'
"""

FILTER_HIGH_VALUE_SQL = _CLEAN + """
SELECT transaction_hash, from_address, chain, status, amt AS amount_usd, "timestamp", amt >= 50000 AS flagged
FROM t WHERE amt >= 10000
"""

CALENDAR_PARTS_SQL = """
SELECT transaction_hash, "timestamp", CAST(year("timestamp") AS INTEGER) AS year,
       CAST(month("timestamp") AS INTEGER) AS month, CAST(day("timestamp") AS INTEGER) AS day
FROM txns
"""

RISK_TIER_SQL = _CLEAN + """
, a AS (
  SELECT from_address, COUNT(*) AS high_value_count, COUNT(DISTINCT chain) AS chains_used
  FROM t WHERE status = 'confirmed' AND amt >= 10000 GROUP BY from_address)
SELECT from_address, high_value_count, chains_used,
       CASE WHEN high_value_count > 10 AND chains_used > 2 THEN 'HIGH'
            WHEN high_value_count > 5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM a
"""
