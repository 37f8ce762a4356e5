"""Keep the daily revenue report current while transaction records arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.columns import AMOUNT, CHAIN, FEE, day_of
from ledgerlens.operators.filters import confirmed
from ledgerlens.plans.ledger_reports import revenue_report
from ledgerlens.sources.ledger import clean_money
from ledgerlens.sources.sinks import read_latest, replace_table
from ledgerlens.streaming.runner import file_stream, run_batches
from ledgerlens.streaming.tables import VersionedState

KEYS = ["trade_date", CHAIN]
SUMS = ["txn_count", "vol_sum", "vol_n", "fee_sum", "fee_n"]


def daily_partials(batch: DataFrame) -> DataFrame:
    """Per trade date and chain: confirmed count, and sums and counts of non-null volume and fees."""
    return (confirmed(clean_money(batch))
            .groupBy(day_of().alias("trade_date"), CHAIN)
            .agg(F.count(F.lit(1)).alias("txn_count"),
                 F.sum(AMOUNT).alias("vol_sum"), F.count(AMOUNT).alias("vol_n"),
                 F.sum(FEE).alias("fee_sum"), F.count(FEE).alias("fee_n")))


def fold(previous: DataFrame | None, partials: DataFrame) -> DataFrame:
    """Add a batch's partial sums to the running state (null keys group together)."""
    rows = partials if previous is None else previous.unionByName(partials)
    return rows.groupBy(*KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


def report_from_state(state: DataFrame) -> DataFrame:
    daily = state.select(
        *KEYS, F.col("txn_count").cast("long").alias("txn_count"),
        F.when(F.col("vol_n") > 0, F.col("vol_sum")).alias("total_volume_usd"),
        F.when(F.col("fee_n") > 0, F.col("fee_sum")).alias("total_fees_usd"))
    return revenue_report(daily, [CHAIN])


def run(spark: SparkSession, source: str, report_path: str, state_path: str, checkpoint: str,
        max_files_per_trigger: int | None = 1, available_now: bool = True) -> DataFrame:
    """Stream delivered records from ``source``; after each batch the stored report is rewritten.

    The state is one row per trade date and chain, whatever the volume of
    records, and late records simply add to their own day.
    """
    state = VersionedState(spark, state_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        current = state.write(batch_id, fold(state.before(batch_id), daily_partials(batch)))
        replace_table(report_from_state(current), report_path)

    query = run_batches(file_stream(spark, source, schemas.DELIVERED_TRANSACTIONS, max_files_per_trigger), each,
                        checkpoint, available_now)
    if not available_now:
        return query
    return read_latest(spark, report_path)
