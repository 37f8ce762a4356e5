"""Merge arriving transaction records into a table keyed by hash."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.operators.columns import HASH, INGESTED
from ledgerlens.sources.ledger import clean_money
from ledgerlens.streaming.runner import file_stream, run_batches
from ledgerlens.streaming.tables import KeyedTable


def run(spark: SparkSession, source: str, table_path: str, checkpoint: str,
        max_files_per_trigger: int | None = 1, available_now: bool = True) -> DataFrame:
    """Each transaction shows its most recently ingested version; replayed batches change nothing."""
    table = KeyedTable(spark, table_path, key=HASH, version=INGESTED)

    def each(batch: DataFrame, _batch_id: int) -> None:
        table.merge(clean_money(batch))

    query = run_batches(file_stream(spark, source, schemas.DELIVERED_TRANSACTIONS, max_files_per_trigger), each,
                        checkpoint, available_now)
    if not available_now:
        return query
    return table.read()
