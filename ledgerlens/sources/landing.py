"""Raw feed records: validation, parsing and quarantine.

Feed lines arrive as text. A record is one ``(source_file, line_no)``;
re-delivered files repeat lines exactly, so records are deduplicated on
that key. Validation names the first failing field, in a fixed order, and
the same checks decide whether a value is parsed, so a record is either
fully typed or quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.parsing import STATUSES, empty_to_null, is_decimal_text, parse_decimal, parse_event_time, stripped

RECORD_KEY = ["source_file", "line_no"]
# Fields checked, in order; the reason names the first that fails.
CHECK_ORDER = ["transaction_hash", "timestamp", "amount_usd", "gas_fee_usd", "status"]
PASSTHROUGH_TEXT = ["from_address", "to_address", "chain", "token_symbol", "tx_type"]


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.LANDING).parquet(path)


def records(landing: DataFrame) -> DataFrame:
    """One row per record: exact re-deliveries of a file line collapse to one."""
    return landing.dropDuplicates(RECORD_KEY)


def failure_reason(df: DataFrame) -> Column:
    """The first field that fails validation, or null for a valid record."""
    hash_text = stripped(F.coalesce(F.col("transaction_hash"), F.lit("")))
    fee = F.coalesce(F.col("gas_fee_usd"), F.lit(""))
    status = F.lower(stripped(F.coalesce(F.col("status"), F.lit(""))))
    return (F.when(hash_text == F.lit(""), F.lit("transaction_hash"))
             .when(parse_event_time(F.col("timestamp")).isNull(), F.lit("timestamp"))
             .when(~is_decimal_text(F.col("amount_usd")), F.lit("amount_usd"))
             .when((fee != F.lit("")) & ~is_decimal_text(fee), F.lit("gas_fee_usd"))
             .when(~status.isin(*STATUSES), F.lit("status")))


def parse_timestamps(landing: DataFrame) -> DataFrame:
    """Per record: the raw event-time text and its parsed value (null when malformed)."""
    return records(landing).select(
        *RECORD_KEY, F.col("timestamp").alias("timestamp_text"),
        parse_event_time(F.col("timestamp")).alias("parsed"))


def validated(landing: DataFrame) -> DataFrame:
    """Records with their failure reason (null when valid)."""
    return records(landing).withColumn("reason", failure_reason(landing))


def typed(valid: DataFrame) -> DataFrame:
    """Typed transactions from valid records, with their record key and arrival time."""
    ts = parse_event_time(F.col("timestamp"))
    return valid.select(
        *RECORD_KEY,
        stripped(F.col("transaction_hash")).alias("transaction_hash"),
        *[empty_to_null(F.col(c)).alias(c) for c in PASSTHROUGH_TEXT[:4]],
        parse_decimal(F.col("amount_usd")).alias("amount_usd"),
        parse_decimal(empty_to_null(F.col("gas_fee_usd"))).alias("gas_fee_usd"),
        empty_to_null(F.col("tx_type")).alias("tx_type"),
        F.lower(stripped(F.col("status"))).alias("status"),
        ts.alias("timestamp"),
        F.year(ts).alias("year"), F.month(ts).alias("month"), F.dayofmonth(ts).alias("day"),
        F.col("received_at").alias("ingested_at"))


def split_landing(landing: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid records, quarantined records with reason), each record once."""
    checked = validated(landing)
    valid = typed(checked.where(F.col("reason").isNull()))
    bad = checked.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "transaction_hash", "reason")
    return valid, bad


# Reference SQL (DuckDB, over the ``txn_landing`` table) for the landing checks above.
_LANDING_CHECKED = r"""
WITH r AS (
  SELECT * FROM txn_landing QUALIFY ROW_NUMBER() OVER (PARTITION BY source_file, line_no) = 1)
, p AS (
  SELECT *,
         CASE WHEN regexp_full_match("timestamp",
                   '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
              THEN TRY_CAST(regexp_replace(replace("timestamp", 'T', ' '), 'Z$', '') AS TIMESTAMP) END AS ts,
         regexp_full_match(COALESCE(amount_usd, ''), '[0-9]+(\.[0-9]+)?') AS amount_ok,
         COALESCE(gas_fee_usd, '') = '' OR regexp_full_match(gas_fee_usd, '[0-9]+(\.[0-9]+)?') AS fee_ok,
         lower(trim(COALESCE(status, ''))) IN ('confirmed', 'failed', 'pending') AS status_ok
  FROM r)
, c AS (
  SELECT *, CASE WHEN trim(COALESCE(transaction_hash, '')) = '' THEN 'transaction_hash'
                 WHEN ts IS NULL THEN 'timestamp'
                 WHEN NOT amount_ok THEN 'amount_usd'
                 WHEN NOT fee_ok THEN 'gas_fee_usd'
                 WHEN NOT status_ok THEN 'status' END AS reason
  FROM p)
"""

PARSE_TIMESTAMP_SQL = _LANDING_CHECKED + """
SELECT source_file, line_no, "timestamp" AS timestamp_text, ts AS parsed FROM c
"""

QUARANTINE_LANDING_SQL = _LANDING_CHECKED + """
SELECT source_file, line_no, transaction_hash, reason FROM c WHERE reason IS NOT NULL
"""

INGEST_LANDING_SQL = _LANDING_CHECKED + """
SELECT source_file, line_no, trim(transaction_hash) AS transaction_hash,
       NULLIF(from_address, '') AS from_address, NULLIF(to_address, '') AS to_address,
       NULLIF(chain, '') AS chain, NULLIF(token_symbol, '') AS token_symbol,
       CAST(amount_usd AS DOUBLE) AS amount_usd, CAST(NULLIF(gas_fee_usd, '') AS DOUBLE) AS gas_fee_usd,
       NULLIF(tx_type, '') AS tx_type, lower(trim(status)) AS status, ts AS "timestamp",
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       received_at AS ingested_at
FROM c WHERE reason IS NULL
"""
