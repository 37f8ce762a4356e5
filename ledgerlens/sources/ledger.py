"""Delivered transaction records: reading, loading as the analytics table, persisting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.functions.numeric import nan_to_null
from ledgerlens.sources.sinks import VERSION, read_latest, write_version

TRANSACTIONS_VIEW = "transactions"
MONEY_COLUMNS = ("amount_usd", "gas_fee_usd")


def read_delivered(spark: SparkSession, path: str) -> DataFrame:
    """Delivered records as stored (thirteen columns plus ``ingested_at``), with a declared schema."""
    return spark.read.schema(schemas.DELIVERED_TRANSACTIONS).parquet(path)


def clean_money(df: DataFrame) -> DataFrame:
    """NaN amounts and fees become null; everything else is left as delivered."""
    out = df
    for c in MONEY_COLUMNS:
        if c in df.columns:
            out = out.withColumn(c, nan_to_null(c))
    return out


def load_transactions(df: DataFrame, view: str | None = TRANSACTIONS_VIEW) -> DataFrame:
    """The analytics table: whichever of the thirteen known columns exist, in canonical order.

    Missing money becomes null, no row is dropped or deduplicated, and the
    temporary view ``view`` is replaced, so loading twice never doubles rows.
    """
    keep = [c for c in schemas.TRANSACTION_COLUMNS if c in df.columns]
    out = clean_money(df.select(*keep))
    if view:
        out.createOrReplaceTempView(view)
    return out


def load_transactions_from(spark: SparkSession, path: str, view: str | None = TRANSACTIONS_VIEW) -> DataFrame:
    return load_transactions(read_delivered(spark, path), view)


def delivered_clean(spark: SparkSession, path: str) -> DataFrame:
    """Delivered records with all fourteen columns, money cleaned (for merges and audits)."""
    return clean_money(read_delivered(spark, path))


def persist_transactions(df: DataFrame, path: str, view: str | None = None) -> DataFrame:
    """Store the table partitioned by year, month and day as the new contents at ``path``.

    Each write adds a version and readers see only the latest, so writing
    twice still reads as one copy; ``view`` names it in the catalog for plain
    reads. Rows with null date parts land in Spark's
    null partition and are kept. Returns the stored table read back.
    """
    version = write_version(df.select(*schemas.TRANSACTION_COLUMNS), path, partition_by=["year", "month", "day"], view=view)
    stored = df.sparkSession.read.schema(schemas.TRANSACTIONS).parquet(f"{path}/{VERSION}={version}")
    return stored.select(*schemas.TRANSACTION_COLUMNS)


def read_persisted(spark: SparkSession, path: str) -> DataFrame:
    """The latest stored transaction table; filters on year/month/day prune folders."""
    return read_latest(spark, path, schemas.TRANSACTIONS).select(*schemas.TRANSACTION_COLUMNS)


def adhoc_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run caller-supplied SQL (CTEs included) against the loaded ``transactions`` view."""
    return spark.sql(query)


# Reference SQL (DuckDB, over the delivered ``txns`` table): the loaded analytics table.
LOAD_TRANSACTIONS_SQL = """
SELECT transaction_hash, from_address, to_address, chain, token_symbol,
       CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amount_usd,
       CASE WHEN isnan(gas_fee_usd) THEN NULL ELSE gas_fee_usd END AS gas_fee_usd,
       tx_type, status, "timestamp", year, month, day
FROM txns
"""
