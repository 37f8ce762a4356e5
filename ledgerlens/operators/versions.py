"""Repeated deliveries: latest version per key and an audit of repeated hashes."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.columns import HASH, INGESTED, STATUS


def latest_versions(df: DataFrame, key: str = HASH, version: str = INGESTED) -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    ``max_by`` aggregates partially on the map side, so a key delivered many
    times costs one partial row per task. Rows tied on key and version are
    identical repeats, and any one of them is kept.
    """
    cols = df.columns
    packed = F.struct(*[F.col(c) for c in cols])
    # Versions tied on arrival are told apart by their other columns, so the
    # pick is the same on every run and in every batching.
    rank = F.struct(F.col(version), *[F.col(c) for c in cols if c not in (key, version)])
    return (df.groupBy(key)
              .agg(F.max_by(packed, rank).alias("_row"))
              .select(*[F.col(f"_row.{c}").alias(c) for c in cols]))


def hash_conflicts(df: DataFrame, key: str = HASH, status_col: str = STATUS,
                   compare: Sequence[str] | None = None) -> DataFrame:
    """Keys stored in more than one row: rows, distinct versions and the sorted distinct statuses.

    Versions compare all columns with nulls equal and NaN equal to NaN, as
    grouping does. Rows are first collapsed to distinct versions (map-side),
    then counted per key.
    """
    cols = list(compare or df.columns)
    versions = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
    return (versions.groupBy(key)
                    .agg(F.sum("_rows").alias("n_rows"),
                         F.count(F.lit(1)).alias("n_versions"),
                         F.array_sort(F.collect_set(status_col)).alias("statuses"))
                    .where(F.col("n_rows") > 1))


# Reference SQL (DuckDB, over the delivered ``txns`` table) for the version operators above.
TRANSACTION_HASH_CONFLICTS_SQL = """
WITH v AS (SELECT *, COUNT(*) AS c FROM txns GROUP BY ALL)
SELECT transaction_hash, SUM(c) AS n_rows, COUNT(*) AS n_versions,
       COALESCE(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), CAST([] AS VARCHAR[]))
         AS statuses
FROM v GROUP BY transaction_hash HAVING SUM(c) > 1
"""

LATEST_VERSIONS_SQL = """
SELECT transaction_hash, from_address, to_address, chain, token_symbol,
       CASE WHEN isnan(amount_usd) THEN NULL ELSE amount_usd END AS amount_usd,
       CASE WHEN isnan(gas_fee_usd) THEN NULL ELSE gas_fee_usd END AS gas_fee_usd,
       tx_type, status, "timestamp", year, month, day, ingested_at
FROM txns
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY transaction_hash
  ORDER BY ingested_at DESC, from_address DESC NULLS LAST, to_address DESC NULLS LAST, chain DESC NULLS LAST,
           token_symbol DESC NULLS LAST, amount_usd DESC NULLS LAST, gas_fee_usd DESC NULLS LAST,
           tx_type DESC NULLS LAST, status DESC NULLS LAST, "timestamp" DESC NULLS LAST, year DESC NULLS LAST,
           month DESC NULLS LAST, day DESC NULLS LAST) = 1
"""
