"""Starting a file-fed stream and running it until the available input is consumed."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, source: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving under ``source`` (a folder or glob), oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def run_batches(stream: DataFrame, each: Callable[[DataFrame, int], None], checkpoint: str,
                available_now: bool = True, name: str | None = None):
    """Feed every micro-batch to ``each``; progress is kept in ``checkpoint``.

    With ``available_now`` the query consumes what has arrived and stops;
    otherwise it keeps running and the handle is returned.
    """
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
