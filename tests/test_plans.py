"""Plan shapes that matter at scale: pushed filters, pruned columns, no single-task window over transactions."""

from __future__ import annotations

import re

from ledgerlens import jobs
from ledgerlens.operators.filters import confirmed
from ledgerlens.operators.windows import amount_quartile, sender_sequences
from ledgerlens.plans.ledger_reports import daily_revenue
from ledgerlens.sources.ledger import load_transactions_from


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_daily_revenue_pushes_status_filter_and_prunes_columns(spark, small_dir):
    text = formatted(daily_revenue(load_transactions_from(spark, f"{small_dir}/txns.parquet", view=None)))
    assert re.search(r"PushedFilters: \[.*EqualTo\(status,confirmed\)", text)
    schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "to_address" not in schema and "tx_type" not in schema and "ingested_at" not in schema


def test_global_quartile_sorts_over_all_tasks(spark, small_dir):
    rows = confirmed(load_transactions_from(spark, f"{small_dir}/txns.parquet", view=None)).select(
        "transaction_hash", "from_address", "timestamp", "amount_usd")
    text = formatted(amount_quartile(rows))
    # The only windows run over one row per sorted part.
    windows = re.findall(r"windowspecdefinition\(([^)]*)\)", text)
    assert windows and all("amount_usd" not in w and "transaction_hash" not in w for w in windows)


def test_sender_windows_partition_by_sender_and_day(spark, small_dir):
    rows = confirmed(load_transactions_from(spark, f"{small_dir}/txns.parquet", view=None)).select(
        "transaction_hash", "from_address", "timestamp", "amount_usd")
    text = formatted(sender_sequences(rows))
    specs = re.findall(r"sum\(amount_usd#\d+\) windowspecdefinition\(([^)]*?), timestamp", text)
    assert specs and all("_day" in s and "from_address" in s for s in specs)


def test_top_addresses_is_a_bounded_top_k(spark, small_dir):
    text = plan(jobs.top_addresses(spark, small_dir))
    assert "TakeOrderedAndProject" in text or "limit=100" in text.lower() or "Limit" in text
