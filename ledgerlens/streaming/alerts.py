"""One review alert per transaction as soon as a large confirmed record arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.columns import AMOUNT, CHAIN, HASH, HIGH_VALUE_USD, INGESTED, REVIEW_MULTIPLE, TIME, USER
from ledgerlens.operators.filters import confirmed
from ledgerlens.sources.ledger import clean_money
from ledgerlens.streaming.runner import file_stream, run_batches
from ledgerlens.streaming.tables import append_new

ALERT_USD = HIGH_VALUE_USD * REVIEW_MULTIPLE


def alerts_in(batch: DataFrame, threshold: float = ALERT_USD) -> DataFrame:
    """Qualifying records of a batch, one per hash: the earliest ingested."""
    q = confirmed(clean_money(batch)).where(F.col(AMOUNT) >= F.lit(threshold))
    first = F.min_by(F.struct(USER, CHAIN, AMOUNT, TIME, INGESTED), F.col(INGESTED))
    return (q.groupBy(HASH).agg(first.alias("_a"))
             .select(HASH, "_a.from_address", "_a.chain", "_a.amount_usd", "_a.timestamp",
                     F.col("_a.ingested_at").alias("alerted_at")))


def run(spark: SparkSession, source: str, alerts_path: str, checkpoint: str, threshold: float = ALERT_USD,
        max_files_per_trigger: int | None = 1, available_now: bool = True) -> DataFrame:
    """Append each transaction's alert once, however often or late its record is delivered again."""

    def each(batch: DataFrame, _batch_id: int) -> None:
        append_new(alerts_in(batch, threshold), alerts_path, [HASH])

    query = run_batches(file_stream(spark, source, schemas.DELIVERED_TRANSACTIONS, max_files_per_trigger), each,
                        checkpoint, available_now)
    if not available_now:
        return query
    return spark.read.parquet(alerts_path)
