"""Validate raw feed records as files arrive: append valid ones to the ledger, quarantine the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.sources.landing import RECORD_KEY, split_landing
from ledgerlens.streaming.runner import file_stream, run_batches
from ledgerlens.streaming.tables import append_new


def run(spark: SparkSession, source: str, ledger_path: str, quarantine_path: str, checkpoint: str,
        max_files_per_trigger: int | None = 1, available_now: bool = True) -> DataFrame:
    """Each record (file and line) lands once in the ledger or the quarantine, across batches and restarts."""

    def each(batch: DataFrame, _batch_id: int) -> None:
        valid, bad = split_landing(batch)
        append_new(valid, ledger_path, RECORD_KEY)
        append_new(bad, quarantine_path, RECORD_KEY)

    query = run_batches(file_stream(spark, source, schemas.LANDING, max_files_per_trigger), each, checkpoint, available_now)
    if not available_now:
        return query
    return spark.read.parquet(ledger_path)
