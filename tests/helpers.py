"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import schemas
from ledgerlens.sources.ledger import load_transactions

DAY = dt.datetime(2024, 6, 1, 12, 0, 0)


def txn(i: int, amount: float | None = 100.0, status: str | None = "confirmed", sender: str | None = "0xa",
        chain: str | None = "ethereum", day: int | None = 0, fee: float | None = 1.0, hours: float = 0.0,
        token: str = "ETH", tx_hash: str | None = None, ingested_hours: float = 0.0) -> dict:
    ts = None if day is None else DAY + dt.timedelta(days=day, hours=hours)
    return {
        "transaction_hash": tx_hash or f"0x{i:064x}", "from_address": sender, "to_address": "0xb", "chain": chain,
        "token_symbol": token, "amount_usd": amount, "gas_fee_usd": fee, "tx_type": "transfer", "status": status,
        "timestamp": ts, "year": ts.year if ts else None, "month": ts.month if ts else None,
        "day": ts.day if ts else None,
        "ingested_at": (ts or DAY) + dt.timedelta(hours=ingested_hours, minutes=1),
    }


def delivered(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [f.name for f in schemas.DELIVERED_TRANSACTIONS.fields]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schemas.DELIVERED_TRANSACTIONS)


def ledger(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return load_transactions(delivered(spark, rows), view=None)
