"""Sinks round-trip, merges are idempotent in any batching, and streams survive restarts."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from pyspark.sql import functions as F

from ledgerlens.operators.versions import latest_versions
from ledgerlens.plans.ledger_reports import daily_revenue
from ledgerlens.plans.reports import kpi_report, report_json, report_markdown
from ledgerlens.sources.ledger import clean_money, persist_transactions, read_persisted
from ledgerlens.sources.sinks import read_latest, write_json_lines
from ledgerlens.streaming import alerts, daily_revenue as stream_revenue, late_volume, upsert
from ledgerlens.streaming.tables import KeyedTable, append_new

from tests.conftest import assert_same_rows
from tests.helpers import delivered, ledger, txn


def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def sample_rows():
    rows = []
    for i in range(60):
        rows.append(txn(i, amount=float(10 * (i % 7) + 1), status="pending" if i % 5 == 0 else "confirmed",
                        sender=f"0x{i % 4}", chain=["ethereum", "polygon", None][i % 3], day=i % 9,
                        hours=i % 24, ingested_hours=1))
    # settled versions of the pending records arrive later
    for i in range(0, 60, 5):
        rows.append(txn(i, amount=float(10 * (i % 7) + 1), status="confirmed", sender=f"0x{i % 4}",
                        chain=["ethereum", "polygon", None][i % 3], day=i % 9, hours=i % 24, ingested_hours=30))
    rows.append(dict(rows[3]))  # an exact repeat
    rows.append(txn(99, amount=60_000.0, day=8, ingested_hours=2))
    rows.append(txn(98, amount=70_000.0, day=1, ingested_hours=90))  # arrives long after its day
    return rows


def feed(spark, rows, parts: int = 3) -> str:
    """Write rows as `parts` files in arrival order, one folder each."""
    root = scratch()
    ordered = sorted(rows, key=lambda r: r["ingested_at"])
    size = -(-len(ordered) // parts)
    for k in range(parts):
        chunk = ordered[k * size:(k + 1) * size]
        if chunk:
            delivered(spark, chunk).coalesce(1).write.parquet(f"{root}/{k:04d}")
    return f"{root}/*"


def test_persist_round_trip_keeps_null_partitions(spark):
    df = ledger(spark, [txn(1, 5.0), txn(2, 6.0, day=None), txn(3, float("nan"))])
    path = scratch() + "/t"
    persist_transactions(df, path)
    back = persist_transactions(df, path)
    assert back.columns == df.columns
    assert_same_rows(back.collect(), df.collect())
    assert read_persisted(spark, path).where(F.col("year").isNull()).count() == 1


def test_json_report_round_trip_keeps_nulls(spark):
    df = ledger(spark, [txn(i, 100.0 * i, day=i % 10) for i in range(1, 30)])
    rep = report_markdown(kpi_report(df, (dt.date(2024, 6, 8), dt.date(2024, 6, 14)),
                                     (dt.date(2024, 6, 1), dt.date(2024, 6, 7))))
    row = rep.first()
    assert row.markdown.startswith("# ") and "## Change on prior period" in row.markdown
    assert 2 <= len(row.narrative) <= 4
    lines = write_json_lines(rep.drop("markdown"), scratch() + "/j").collect()
    parsed = json.loads(lines[0].value)
    assert parsed["kpis"]["revenue"]["wow_volume_growth_pct"] is None
    assert parsed["period_over_period"]["transaction_count_delta"] == row.period_over_period.transaction_count_delta
    assert json.loads(rep.select(report_json(rep).alias("j")).first().j)["title"] == row.title


def test_keyed_merge_is_idempotent_in_any_batching(spark):
    rows = sample_rows()
    whole = clean_money(delivered(spark, rows))
    expected = latest_versions(whole).collect()
    one = KeyedTable(spark, scratch() + "/k", "transaction_hash", "ingested_at", buckets=4)
    one.merge(whole)
    one.merge(whole)
    assert_same_rows(one.read().select(*whole.columns).collect(), expected)
    late_first = KeyedTable(spark, scratch() + "/k", "transaction_hash", "ingested_at", buckets=4)
    by_arrival = sorted(rows, key=lambda r: r["ingested_at"], reverse=True)
    for chunk in (by_arrival[:20], by_arrival[20:50], by_arrival[50:], by_arrival[:10]):
        late_first.merge(clean_money(delivered(spark, chunk)))
    assert_same_rows(late_first.read().select(*whole.columns).collect(), expected)


def test_keyed_table_ignores_a_merge_that_was_cut_off(spark):
    path = scratch() + "/k"
    table = KeyedTable(spark, path, "transaction_hash", "ingested_at", buckets=2)
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(20)], "transaction_hash string, ingested_at long")
    table.merge(rows)
    # Part of a later version that was never entered, as a lost driver leaves it.
    (rows.limit(1).selectExpr("*", "0 AS _bucket", "'99999999999999999999-x' AS v")
     .write.mode("append").partitionBy("_bucket", "v").parquet(f"{path}/rows"))
    assert table.read().count() == 20
    table.merge(rows.selectExpr("transaction_hash", "ingested_at + 1 AS ingested_at"))
    assert table.read().agg({"ingested_at": "sum"}).first()[0] == sum(range(1, 21))


def test_append_new_adds_each_key_once(spark):
    df = spark.createDataFrame([("f", 1, "a"), ("f", 1, "a"), ("f", 2, "b")], "source_file string, line_no long, v string")
    path = scratch() + "/a"
    append_new(df, path, ["source_file", "line_no"])
    append_new(df, path, ["source_file", "line_no"])
    assert spark.read.parquet(path).count() == 2


def test_streaming_revenue_survives_restart_and_matches_batch(spark):
    rows = sample_rows()
    src, root = feed(spark, rows), scratch()
    args = (spark, src, f"{root}/report", f"{root}/state", f"{root}/ckpt")
    stream_revenue.run(*args)
    again = stream_revenue.run(*args)
    assert_same_rows(again.collect(), daily_revenue(ledger(spark, rows)).collect())


def test_streaming_upsert_and_alerts_after_restart(spark):
    rows = sample_rows()
    src, root = feed(spark, rows, parts=4), scratch()
    upsert.run(spark, src, f"{root}/table", f"{root}/ckpt-u")
    table = upsert.run(spark, src, f"{root}/table", f"{root}/ckpt-u")
    whole = clean_money(delivered(spark, rows))
    assert_same_rows(table.select(*whole.columns).collect(), latest_versions(whole).collect())
    alerts.run(spark, src, f"{root}/alerts", f"{root}/ckpt-a")
    out = alerts.run(spark, src, f"{root}/alerts", f"{root}/ckpt-a")
    assert sorted(r.amount_usd for r in out.collect()) == [60_000.0, 70_000.0]


def test_late_records_are_counted_not_added(spark):
    rows = sorted(sample_rows(), key=lambda r: r["ingested_at"])
    src, root = feed(spark, rows[:40]), scratch()
    args = (spark, src, f"{root}/state", f"{root}/finals", f"{root}/ckpt")
    stopped = late_volume.run(*args).count()
    assert spark.read.parquet(f"{root}/finals").count() < stopped
    delivered(spark, rows[40:]).coalesce(1).write.parquet(src.replace("*", "later"))
    out = {r.trade_date.day: r for r in late_volume.run(*args, input_ends=True).collect()}
    assert out[2].late_records >= 1
    confirmed = [r for r in rows if r["status"] == "confirmed"]
    on_time = [r for r in confirmed if (r["ingested_at"] - r["timestamp"].replace(hour=0, minute=0, second=0,
                                                                                   microsecond=0)).total_seconds()
               < 72 * 3600]
    assert sum(r.txn_count for r in out.values()) == len(on_time)
    assert sum(r.late_records for r in out.values()) == len(confirmed) - len(on_time)
    finals = spark.read.parquet(f"{root}/finals")
    assert {r.trade_date.day: r.txn_count for r in finals.collect()} == {d: r.txn_count for d, r in out.items()}
    assert finals.count() == len(out)


def test_continuous_stream_returns_its_query(spark):
    rows = sample_rows()
    src, root = feed(spark, rows), scratch()
    query = stream_revenue.run(spark, src, f"{root}/report", f"{root}/state", f"{root}/ckpt",
                               max_files_per_trigger=1, available_now=False)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(read_latest(spark, f"{root}/report").collect(), daily_revenue(ledger(spark, rows)).collect())
