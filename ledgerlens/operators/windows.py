"""Window metrics: rolling chain volume, cumulative cohorts and per-sender sequences.

Chain-level windows run over daily aggregates (one row per chain and day),
so a window partition is a chain's calendar, never its transactions.
Per-sender windows run over transactions and go through ``ordering``, so a
hot wallet is spread over many tasks.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.columns import AMOUNT, CHAIN, HASH, TIME, USER
from ledgerlens.operators.ordering import SortKey, asc, desc, positions, running_values, tile_of

ROLLING_ROWS = 7


def rolling_daily(daily: DataFrame, by: Sequence[str] = (CHAIN,), value: str = "total_volume_usd",
                  rows: int = ROLLING_ROWS) -> DataFrame:
    """Sum and mean of ``value`` over each group's current and ``rows - 1`` earlier daily rows.

    The frame counts rows, not calendar days: a gap stretches it. Dates sort
    with null first.
    """
    w = (Window.partitionBy(*by).orderBy(F.col("trade_date").asc_nulls_first())
               .rowsBetween(-(rows - 1), 0))
    return (daily.withColumn("rolling_7d_volume_usd", F.sum(value).over(w))
                 .withColumn("rolling_7d_avg_daily_usd", F.avg(value).over(w)))


def cumulative_users(cohorts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Running total of ``new_users`` in cohort-date order (null first) within each group.

    Input has one row per cohort date, so the window spans a calendar.
    """
    w = (Window.partitionBy(*by).orderBy(F.col("cohort_date").asc_nulls_first())
               .rowsBetween(Window.unboundedPreceding, 0))
    return cohorts.withColumn("cumulative_users", F.sum("new_users").over(w).cast("long"))


# Each order ends with extra keys so that rows it calls equal are equal in
# every column the metrics report: a re-delivered hash may differ in amount,
# time or sender, and those copies must land in the same place every run.
TIME_ORDER = [asc(TIME), asc(HASH), asc(AMOUNT)]
AMOUNT_ORDER_DESC = [desc(AMOUNT), asc(HASH), asc(TIME)]
AMOUNT_ORDER_ASC = [asc(AMOUNT), asc(HASH), asc(TIME), asc(USER)]


def sender_sequences(df: DataFrame, by: Sequence[str] = (USER,), tie: Sequence[SortKey] = ()) -> DataFrame:
    """Per sender in time order: running total, seven-row mean, previous amount and change."""
    out = running_values(df, by, [*TIME_ORDER, *tie], AMOUNT, frame_rows=ROLLING_ROWS)
    return (out.withColumnRenamed("_running_sum", "running_total_usd")
               .withColumnRenamed("_rolling_avg", "rolling_7d_avg_usd")
               .withColumnRenamed("_prev", "prev_txn_usd")
               .withColumn("amount_delta_usd", F.col(AMOUNT) - F.col("prev_txn_usd")))


def amount_rank(df: DataFrame, by: Sequence[str] = (USER,), tie: Sequence[SortKey] = ()) -> DataFrame:
    """Numbers each sender's rows 1, 2, ... by amount descending (nulls last), hash ascending."""
    out = positions(df, by, [*AMOUNT_ORDER_DESC, *tie], pos_col="txn_rank_by_amount")
    return out.withColumn("txn_rank_by_amount", F.col("txn_rank_by_amount").cast("int"))


def amount_quartile(df: DataFrame, tiles: int = 4, by: Sequence[str] = (), tie: Sequence[SortKey] = ()) -> DataFrame:
    """Equal-count buckets by amount (null first, then hash) over all rows, earlier buckets larger."""
    out = positions(df, by, [*AMOUNT_ORDER_ASC, *tie], pos_col="_qpos", size_col="_qn")
    return (out.withColumn("amount_quartile", tile_of(F.col("_qpos"), F.col("_qn"), tiles))
               .drop("_qpos", "_qn"))


def ordered_positions(df: DataFrame, order: Sequence[SortKey], pos_col: str = "row_pos") -> DataFrame:
    """Rows numbered 1..n in ``order`` over the whole table, returned sorted by position."""
    return positions(df, [], order, pos_col=pos_col).orderBy(pos_col)


# Reference SQL (DuckDB, over the delivered ``txns`` table) for the window metrics above.
_CONFIRMED = """
WITH t AS (
  SELECT transaction_hash, from_address, "timestamp",
         CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amount_usd, chain
  FROM txns WHERE status = 'confirmed')
"""
_SENDER_TIME = ("PARTITION BY from_address ORDER BY \"timestamp\" ASC NULLS FIRST, transaction_hash ASC, "
                "amount_usd ASC NULLS FIRST")

_DAILY = _CONFIRMED + """
, d AS (
  SELECT CAST("timestamp" AS DATE) AS trade_date, chain, SUM(amount_usd) AS total_volume_usd
  FROM t GROUP BY 1, 2)
"""

ROLLING_CHAIN_VOLUME_SQL = _DAILY + """
SELECT trade_date, chain, total_volume_usd,
       SUM(total_volume_usd) OVER (PARTITION BY chain ORDER BY trade_date ASC NULLS FIRST
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_volume_usd
FROM d
"""

ROLLING_CHAIN_AVERAGE_SQL = _DAILY + """
SELECT trade_date, chain, total_volume_usd,
       AVG(total_volume_usd) OVER (PARTITION BY chain ORDER BY trade_date ASC NULLS FIRST
                                   ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_daily_usd
FROM d
"""

CUMULATIVE_USERS_SQL = _CONFIRMED + """
, u AS (SELECT from_address, MIN(CAST("timestamp" AS DATE)) AS cohort_date FROM t GROUP BY from_address)
, c AS (SELECT cohort_date, COUNT(*) AS new_users FROM u GROUP BY cohort_date)
SELECT cohort_date, new_users,
       CAST(SUM(new_users) OVER (ORDER BY cohort_date ASC NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_users
FROM c
"""

RUNNING_TOTAL_SQL = _CONFIRMED + f"""
SELECT transaction_hash, from_address, "timestamp", amount_usd,
       SUM(amount_usd) OVER ({_SENDER_TIME} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total_usd
FROM t
"""

ROLLING_USER_AVERAGE_SQL = _CONFIRMED + f"""
SELECT transaction_hash, from_address, "timestamp", amount_usd,
       AVG(amount_usd) OVER ({_SENDER_TIME} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_usd
FROM t
"""

PREVIOUS_AMOUNT_SQL = _CONFIRMED + f"""
SELECT transaction_hash, from_address, "timestamp", amount_usd,
       LAG(amount_usd) OVER ({_SENDER_TIME}) AS prev_txn_usd
FROM t
"""

AMOUNT_DELTA_SQL = _CONFIRMED + f"""
SELECT transaction_hash, from_address, "timestamp", amount_usd,
       amount_usd - LAG(amount_usd) OVER ({_SENDER_TIME}) AS amount_delta_usd
FROM t
"""

AMOUNT_RANK_SQL = _CONFIRMED + """
SELECT transaction_hash, from_address, amount_usd,
       CAST(ROW_NUMBER() OVER (PARTITION BY from_address ORDER BY amount_usd DESC NULLS LAST,
                               transaction_hash ASC, "timestamp" ASC NULLS FIRST) AS INTEGER) AS txn_rank_by_amount
FROM t
"""

AMOUNT_QUARTILE_SQL = _CONFIRMED + """
SELECT transaction_hash, amount_usd,
       CAST(NTILE(4) OVER (ORDER BY amount_usd ASC NULLS FIRST, transaction_hash ASC, "timestamp" ASC NULLS FIRST,
                           from_address ASC NULLS FIRST) AS INTEGER) AS amount_quartile
FROM t
"""

_TIE = _SENDER_TIME + ", rid ASC"
WINDOW_METRICS_SQL = _CONFIRMED.replace("FROM txns WHERE", ", ROW_NUMBER() OVER () AS rid FROM txns WHERE") + f"""
SELECT from_address, CAST("timestamp" AS DATE) AS trade_date, amount_usd,
       SUM(amount_usd) OVER ({_TIE} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_total_usd,
       AVG(amount_usd) OVER ({_TIE} ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS rolling_7d_avg_usd,
       CAST(ROW_NUMBER() OVER (PARTITION BY from_address ORDER BY amount_usd DESC NULLS LAST,
                               transaction_hash ASC, "timestamp" ASC NULLS FIRST, rid ASC) AS INTEGER)
         AS txn_rank_by_amount,
       LAG(amount_usd) OVER ({_TIE}) AS prev_txn_usd,
       amount_usd - LAG(amount_usd) OVER ({_TIE}) AS amount_delta_usd,
       CAST(NTILE(4) OVER (ORDER BY amount_usd ASC NULLS FIRST, transaction_hash ASC, "timestamp" ASC NULLS FIRST,
                           from_address ASC NULLS FIRST, rid ASC) AS INTEGER) AS amount_quartile
FROM t
"""

ORDERED_OUTPUT_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY "timestamp" ASC NULLS FIRST, transaction_hash ASC, ingested_at ASC,
                          from_address ASC NULLS FIRST, amount_usd ASC NULLS FIRST, status ASC NULLS FIRST) AS row_pos,
       transaction_hash, "timestamp", ingested_at, from_address,
       CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amount_usd, status
FROM txns
"""
