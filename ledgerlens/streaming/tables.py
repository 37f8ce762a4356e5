"""Stored tables that streaming and batch jobs merge into idempotently."""

from __future__ import annotations

from typing import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.versions import latest_versions
from ledgerlens.sources.sinks import VERSION, new_version

BUCKET = "_bucket"


def table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def append_new(rows: DataFrame, path: str, key: Sequence[str]) -> None:
    """Append the rows whose ``key`` is not yet stored at ``path``.

    Appending the same rows again adds nothing, so a replayed batch is harmless.
    """
    key = list(key)
    fresh = rows.dropDuplicates(key)
    if table_exists(rows.sparkSession, path):
        fresh = fresh.join(rows.sparkSession.read.parquet(path).select(*key), key, "left_anti")
    fresh.write.mode("append").parquet(path)


class KeyedTable:
    """A Parquet table with one row per key, stored in hash buckets with versions per bucket.

    A merge reads the latest version of the buckets the batch touches, keeps
    the greatest ``version`` per key and appends a new version of those
    buckets (``rows/_bucket=<b>/v=<label>``). Only when these are written does
    it enter them in ``merges``, and readers take the latest version entered
    there. So a merge that was cut off stays unseen, no merge removes files it
    is reading, and merging the same rows again, in any order or batching,
    leaves the same table.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, version: str, buckets: int = 64):
        self.spark, self.key, self.version, self.buckets = spark, key, version, buckets
        self.rows, self.merges = f"{path}/rows", f"{path}/merges"

    def _latest(self) -> dict[int, str]:
        """Latest finished version of each bucket (at most ``buckets`` entries)."""
        if not table_exists(self.spark, self.merges):
            return {}
        entries = self.spark.read.parquet(self.merges)
        return dict(tuple(r) for r in entries.groupBy("bucket").agg(F.max("label")).collect())

    def _read_buckets(self, wanted: set[int] | None = None) -> DataFrame | None:
        folders = [f"{self.rows}/{BUCKET}={b}/{VERSION}={v}" for b, v in sorted(self._latest().items())
                   if wanted is None or b in wanted]
        if not folders:
            return None
        return self.spark.read.option("basePath", self.rows).parquet(*folders)

    def read(self) -> DataFrame:
        stored = self._read_buckets()
        if stored is None:
            raise FileNotFoundError(f"no stored version under {self.rows}")
        return stored.drop(BUCKET, VERSION)

    def merge(self, batch: DataFrame) -> None:
        bucket = F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")
        incoming = batch.withColumn(BUCKET, bucket)
        # At most `buckets` values: the touched buckets are listed on the driver.
        touched = {r[0] for r in incoming.select(BUCKET).distinct().collect()}
        if not touched and self._latest():
            return
        stored = self._read_buckets(touched)
        candidates = incoming if stored is None else stored.select(*incoming.columns).unionByName(incoming)
        label = new_version()
        (latest_versions(candidates, self.key, self.version).hint("rebalance", BUCKET)
         .withColumn(VERSION, F.lit(label))
         .write.mode("append").partitionBy(BUCKET, VERSION).parquet(self.rows))
        entries = self.spark.createDataFrame([(b, label) for b in sorted(touched)], "bucket int, label string")
        entries.coalesce(1).write.mode("append").parquet(self.merges)


class VersionedState:
    """Snapshots of a small aggregate, one folder per stream batch.

    Batch ``n`` builds on the snapshot of the latest earlier batch and writes
    ``batch=n/v=<label>``; a replay of ``n`` writes another complete copy of
    the same rows, so state never counts a batch twice and nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _batches(self) -> dict[int, str]:
        if not table_exists(self.spark, f"{self.path}/batch=*/{VERSION}=*"):
            return {}
        found: dict[int, str] = {}
        pattern = f"{self.path}/batch=*/{VERSION}=*"
        for f in self.spark.read.option("basePath", self.path).parquet(pattern).inputFiles():
            parts = dict(p.split("=", 1) for p in f.split("/") if p.startswith(("batch=", f"{VERSION}=")))
            if "batch" in parts and VERSION in parts:
                n = int(parts["batch"])
                found[n] = max(found.get(n, ""), parts[VERSION])
        return found

    def _read(self, n: int, v: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/batch={n}/{VERSION}={v}")

    def before(self, batch_id: int) -> DataFrame | None:
        earlier = {n: v for n, v in self._batches().items() if n < batch_id}
        if not earlier:
            return None
        n = max(earlier)
        return self._read(n, earlier[n])

    def latest(self) -> DataFrame | None:
        found = self._batches()
        if not found:
            return None
        n = max(found)
        return self._read(n, found[n])

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        v = new_version()
        df.write.parquet(f"{self.path}/batch={batch_id}/{VERSION}={v}")
        return self.spark.read.schema(df.schema).parquet(f"{self.path}/batch={batch_id}/{VERSION}={v}")
