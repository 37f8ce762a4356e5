"""Table and file sinks for reports.

A stored table is a folder of versions, ``<path>/v=<version>/``, and a list of
those that were written to their end, ``<path>/finished/``. Writing adds a
version and deletes nothing. Readers take the latest finished one, so each
write replaces the previous run and one that was cut off is never seen. A
stored table can have a name in the catalog: a view that always shows the
latest version, for plain reads such as ``spark.table("daily_revenue")``.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION = "v"


def new_version() -> str:
    """A version label that sorts after every label made before it."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest finished version under ``path``, or None when there is none."""
    try:
        return spark.read.schema("label string").parquet(f"{path}/finished").agg(F.max("label")).first()[0]
    except AnalysisException:
        return None


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None, fmt: str = "parquet", view: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``path``; returns the version label.

    ``view`` names the table in the catalog, where it then shows this version.
    """
    version, spark = new_version(), df.sparkSession
    if partition_by:  # rows of a folder come together, so that each task writes few files
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/{VERSION}={version}")
    spark.createDataFrame([(version,)], "label string").coalesce(1).write.mode("append").parquet(f"{path}/finished")
    if view:
        spark.sql(f"CREATE OR REPLACE VIEW `{view}` AS SELECT * FROM {fmt}.`{path}/{VERSION}={version}`")
    return version


def read_latest(spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """The latest finished version of the table at ``path``."""
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no stored version under {path}")
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path}/{VERSION}={version}")


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None, view: str | None = None) -> DataFrame:
    """Store ``df`` as the new contents of the table at ``path``; return it read back.

    Reading back cuts the lineage, so later steps reuse the stored rows
    instead of recomputing the report.
    """
    version = write_version(df, path, partition_by, view=view)
    return df.sparkSession.read.schema(df.schema).parquet(f"{path}/{VERSION}={version}").select(*df.columns)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """One JSON object per row, null fields kept; returns the written lines read back as text."""
    line = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("value")
    version = write_version(df.select(line), path, fmt="text")
    return df.sparkSession.read.text(f"{path}/{VERSION}={version}")
