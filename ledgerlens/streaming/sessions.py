"""Sender sessions over records that keep arriving.

The stream only stores what it reads, through Spark's file sink, which counts
every record once across restarts. Sessions are worked out from the stored
records when they are asked for, so records that are days late still join the
sessions they belong to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.plans.activity import sender_sessions
from ledgerlens.streaming.runner import file_stream


def run(spark: SparkSession, source: str, records_path: str, checkpoint: str, max_files_per_trigger: int | None = 1,
        available_now: bool = True) -> DataFrame:
    """Store what has arrived under ``source`` and return all sessions so far.

    With ``available_now`` false the stream keeps running and its handle is
    returned; ``sessions_in`` then gives the sessions at any time.
    """
    stream = file_stream(spark, source, schemas.DELIVERED_TRANSACTIONS, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", records_path).option("checkpointLocation", checkpoint)
    if not available_now:
        return writer.start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return sessions_in(spark, records_path)


def sessions_in(spark: SparkSession, records_path: str) -> DataFrame:
    return sender_sessions(spark.read.schema(schemas.DELIVERED_TRANSACTIONS).parquet(records_path))
