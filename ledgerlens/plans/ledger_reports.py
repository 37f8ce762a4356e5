"""The ledger reports: daily revenue, acquisition cohorts, risk tiers and window metrics.

Each report aggregates before it windows: the rolling and cumulative
figures run over daily or cohort rows, never over raw transactions, and the
per-transaction metrics never sort a wallet or the table in one task. Each ``*_SQL`` constant states the same answer in
DuckDB's dialect over the delivered ``txns`` table, for testing.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import cents, mean_cents_half_up, ratio_or_null, round_half_up
from ledgerlens.operators.aggregates import address_exposure, daily_chain_volume, user_lifetime
from ledgerlens.operators.columns import AMOUNT, CHAIN, HASH, TIME, TOKEN, USER, day_of
from ledgerlens.operators.filters import confirmed, risk_tier
from ledgerlens.operators.ordering import asc
from ledgerlens.operators.ranking import TOP_ADDRESSES, rank_within, top_by
from ledgerlens.operators.windows import amount_quartile, amount_rank, cumulative_users, rolling_daily, sender_sequences
from ledgerlens.session import materialize

ROW_ID = "_row_id"

# Delivered rows with NaN money as null, shared by the reference SQL below.
CLEAN_TXNS_SQL = """
WITH t AS (
  SELECT transaction_hash, from_address, to_address, chain, token_symbol,
         CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amount_usd,
         CASE WHEN isnan(gas_fee_usd) THEN NULL ELSE gas_fee_usd END AS gas_fee_usd,
         tx_type, status, "timestamp", year, month, day, ingested_at
  FROM txns)
"""


def daily_revenue(df: DataFrame, by: Sequence[str] = (CHAIN,)) -> DataFrame:
    """Confirmed daily volume and fees per group with seven-row rolling figures and the fee rate.

    ``fee_rate_pct`` is ``fees / volume * 100`` to 4 decimals (halves away
    from zero), null on zero or null volume.
    """
    by = list(by)
    return revenue_report(daily_chain_volume(df, by).drop("avg_txn_usd"), by)


def revenue_report(daily: DataFrame, by: Sequence[str] = (CHAIN,)) -> DataFrame:
    """The daily revenue report from daily totals (``trade_date``, ``by``, count, volume, fees)."""
    by = list(by)
    rolled = rolling_daily(daily, by)
    rate = round_half_up(ratio_or_null("total_fees_usd", "total_volume_usd") * F.lit(100.0), 4)
    return rolled.select("trade_date", *by, "txn_count", "total_volume_usd", "total_fees_usd",
                         "rolling_7d_volume_usd", "rolling_7d_avg_daily_usd", rate.alias("fee_rate_pct"))


DAILY_REVENUE_SQL = CLEAN_TXNS_SQL + """
, d AS (
  SELECT CAST("timestamp" AS DATE) AS trade_date, chain, COUNT(*) AS txn_count,
         SUM(amount_usd) AS total_volume_usd, SUM(gas_fee_usd) AS total_fees_usd
  FROM t WHERE status = 'confirmed' GROUP BY 1, 2)
SELECT trade_date, chain, txn_count, total_volume_usd, total_fees_usd,
       SUM(total_volume_usd) OVER w AS rolling_7d_volume_usd,
       AVG(total_volume_usd) OVER w AS rolling_7d_avg_daily_usd,
       CASE WHEN total_volume_usd IS NULL OR total_volume_usd = 0 THEN NULL
            ELSE round(total_fees_usd / total_volume_usd * 100 * 10000, 0) / 10000 END AS fee_rate_pct
FROM d
WINDOW w AS (PARTITION BY chain ORDER BY trade_date ASC NULLS FIRST ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

DAILY_REVENUE_BY_TOKEN_SQL = CLEAN_TXNS_SQL + """
, d AS (
  SELECT CAST("timestamp" AS DATE) AS trade_date, chain, token_symbol, COUNT(*) AS txn_count,
         SUM(amount_usd) AS total_volume_usd, SUM(gas_fee_usd) AS total_fees_usd
  FROM t WHERE status = 'confirmed' GROUP BY 1, 2, 3)
SELECT trade_date, chain, token_symbol, txn_count, total_volume_usd, total_fees_usd,
       SUM(total_volume_usd) OVER w AS rolling_7d_volume_usd,
       AVG(total_volume_usd) OVER w AS rolling_7d_avg_daily_usd,
       CASE WHEN total_volume_usd IS NULL OR total_volume_usd = 0 THEN NULL
            ELSE round(total_fees_usd / total_volume_usd * 100 * 10000, 0) / 10000 END AS fee_rate_pct
FROM d
WINDOW w AS (PARTITION BY chain, token_symbol ORDER BY trade_date ASC NULLS FIRST
             ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""


def daily_revenue_by_token(df: DataFrame) -> DataFrame:
    """The daily revenue report split by chain and token."""
    return daily_revenue(df, by=[CHAIN, TOKEN])


def user_cohorts(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Acquisition cohorts by first confirmed day with lifetime counts and value, and a running total.

    With ``by=["chain"]`` a sender belongs to a cohort on every chain it used.
    """
    by = list(by)
    lifetime = user_lifetime(df, by).withColumn("_ltv_cents", cents("lifetime_volume_usd"))
    cohorts = lifetime.groupBy(*by, "cohort_date").agg(
        F.count(F.lit(1)).alias("new_users"),
        F.avg("total_txns").alias("avg_txns_per_user"),
        F.sum("_ltv_cents").alias("_ltv_cents"), F.count("_ltv_cents").alias("_ltv_n"),
        F.sum("lifetime_volume_usd").alias("cohort_total_volume_usd"))
    out = cumulative_users(cohorts, by)
    return out.select(*by, "cohort_date", "new_users",
                      round_half_up("avg_txns_per_user", 2).alias("avg_txns"),
                      mean_cents_half_up(F.col("_ltv_cents"), F.col("_ltv_n")).alias("avg_ltv_usd"),
                      round_half_up("cohort_total_volume_usd", 2).alias("cohort_volume_usd"),
                      "cumulative_users")


USER_COHORTS_SQL = CLEAN_TXNS_SQL + """
, u AS (
  SELECT from_address, MIN(CAST("timestamp" AS DATE)) AS cohort_date, COUNT(*) AS total_txns,
         SUM(amount_usd) AS lifetime_volume_usd
  FROM t WHERE status = 'confirmed' GROUP BY from_address)
, c AS (
  SELECT cohort_date, COUNT(*) AS new_users, AVG(total_txns) AS a,
         AVG(CAST(round(lifetime_volume_usd * 100, 0) AS BIGINT)) AS l, SUM(lifetime_volume_usd) AS v
  FROM u GROUP BY cohort_date)
SELECT cohort_date, new_users, round(a * 100, 0) / 100 AS avg_txns, round(l, 0) / 100 AS avg_ltv_usd,
       round(v * 100, 0) / 100 AS cohort_volume_usd,
       CAST(SUM(new_users) OVER (ORDER BY cohort_date ASC NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_users
FROM c
"""

CHAIN_USER_COHORTS_SQL = CLEAN_TXNS_SQL + """
, u AS (
  SELECT chain, from_address, MIN(CAST("timestamp" AS DATE)) AS cohort_date, COUNT(*) AS total_txns,
         SUM(amount_usd) AS lifetime_volume_usd
  FROM t WHERE status = 'confirmed' GROUP BY chain, from_address)
, c AS (
  SELECT chain, cohort_date, COUNT(*) AS new_users, AVG(total_txns) AS a,
         AVG(CAST(round(lifetime_volume_usd * 100, 0) AS BIGINT)) AS l, SUM(lifetime_volume_usd) AS v
  FROM u GROUP BY chain, cohort_date)
SELECT chain, cohort_date, new_users, round(a * 100, 0) / 100 AS avg_txns,
       round(l, 0) / 100 AS avg_ltv_usd, round(v * 100, 0) / 100 AS cohort_volume_usd,
       CAST(SUM(new_users) OVER (PARTITION BY chain ORDER BY cohort_date ASC NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_users
FROM c
"""


def compliance_risk_tiers(df: DataFrame, k: int = TOP_ADDRESSES) -> DataFrame:
    """The ``k`` senders with the most confirmed high-value volume, ranked and tiered.

    The top ``k`` are taken first and ranked among themselves: every sender
    with a larger volume is among them, so the ranks equal ranks over all senders.
    """
    exposure = address_exposure(df)
    top = top_by(exposure, "high_value_volume_usd", k, position_col=None)
    ranked = rank_within(top, "high_value_volume_usd")
    return ranked.select(
        USER, "high_value_count",
        round_half_up("high_value_volume_usd", 2).alias("high_value_volume_usd"),
        round_half_up("max_single_txn_usd", 2).alias("max_single_txn_usd"),
        "chains_used", "volume_rank",
        risk_tier(F.col("high_value_count"), F.col("chains_used")).alias("risk_tier"))


COMPLIANCE_RISK_TIERS_SQL = CLEAN_TXNS_SQL + """
, a AS (
  SELECT from_address, COUNT(*) AS high_value_count, SUM(amount_usd) AS v, MAX(amount_usd) AS m,
         COUNT(DISTINCT chain) AS chains_used
  FROM t WHERE status = 'confirmed' AND amount_usd >= 10000 GROUP BY from_address)
, r AS (
  SELECT *, CAST(RANK() OVER (ORDER BY v DESC) AS INTEGER) AS volume_rank FROM a)
SELECT from_address, high_value_count, round(v * 100, 0) / 100 AS high_value_volume_usd,
       round(m * 100, 0) / 100 AS max_single_txn_usd, chains_used, volume_rank,
       CASE WHEN high_value_count > 10 AND chains_used > 2 THEN 'HIGH'
            WHEN high_value_count > 5 THEN 'MEDIUM' ELSE 'LOW' END AS risk_tier
FROM r ORDER BY v DESC, from_address ASC NULLS FIRST LIMIT 100
"""


def window_metrics(df: DataFrame) -> DataFrame:
    """Per confirmed transaction: the sender's running total, seven-row mean, amount rank,
    previous amount and change, and the amount's quartile over the whole table.
    """
    # Identical repeat rows are interchangeable in each order, but the three
    # orders must agree on which copy comes first, or a copy could pair one
    # order's figure with another copy's. A stored row id breaks those ties the
    # same way in all three.
    base = materialize(confirmed(df).select(HASH, USER, TIME, AMOUNT).withColumn(ROW_ID, F.monotonically_increasing_id()))
    tie = [asc(ROW_ID)]
    # The two that store sorted rows come first, while rows are narrow.
    out = sender_sequences(amount_rank(amount_quartile(base, tie=tie), tie=tie), tie=tie)
    return out.select(USER, day_of().alias("trade_date"), AMOUNT, "running_total_usd", "rolling_7d_avg_usd",
                      "txn_rank_by_amount", "prev_txn_usd", "amount_delta_usd", "amount_quartile")


def cohort_retention(df: DataFrame) -> DataFrame:
    """Share of each acquisition cohort's senders who are active again in each later week.

    Week 1 begins seven days after the cohort's first day. Weeks without a
    returning sender are listed up to the last one that the ledger reaches.
    """
    days = confirmed(df).where(F.col("timestamp").isNotNull()).select(
        "from_address", F.to_date("timestamp").alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("from_address"))
    active = (days.withColumn("cohort_date", first)
              .withColumn("week", F.floor(F.datediff("day", "cohort_date") / 7).cast("int"))
              .groupBy("cohort_date", "week", "from_address").agg(F.max("day").alias("day"))
              .groupBy("cohort_date", "week").agg(F.count(F.lit(1)).alias("active_senders"), F.max("day").alias("last_day")))
    # One row per calendar day from here on.
    latest = F.max("last_day").over(Window.partitionBy())
    cohorts = (active.withColumn("last_day", latest).where("week = 0")
               .withColumn("weeks", F.floor(F.datediff("last_day", "cohort_date") / 7).cast("int")).where("weeks >= 1")
               .select("cohort_date", F.col("active_senders").alias("cohort_size"), F.explode(F.expr("sequence(1, weeks)")).alias("week")))
    returned = F.coalesce(F.col("active_senders"), F.lit(0))
    return cohorts.join(active.drop("last_day"), ["cohort_date", "week"], "left").select(
        "cohort_date", "week", "cohort_size", returned.alias("active_senders"),
        (F.lit(100.0) * returned / F.col("cohort_size")).alias("retention_pct"))


def token_mix(df: DataFrame) -> DataFrame:
    """Share of each token in a chain's daily confirmed volume; null where the chain moved nothing that day."""
    volume = (confirmed(df).groupBy(F.to_date("timestamp").alias("trade_date"), CHAIN, TOKEN)
              .agg(F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("volume_usd")))
    total = F.sum("volume_usd").over(Window.partitionBy("trade_date", CHAIN))
    return volume.withColumn("share_pct", F.when(total != 0, F.lit(100.0) * F.col("volume_usd") / total))
