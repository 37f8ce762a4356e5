"""Feed text validation and the figures quoted in report sentences."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.functions.parsing import parse_decimal, parse_event_time
from ledgerlens.plans.reports import kpi_report, report_markdown
from ledgerlens.sources.landing import split_landing

from tests.helpers import ledger, txn

# Made-up feed texts for the test, covering accepted layouts and malformed ones.
TIMES = [
    ("2024-06-01 04:45:21.889343", dt.datetime(2024, 6, 1, 4, 45, 21, 889343)),
    ("2024-06-01T03:27:12Z", dt.datetime(2024, 6, 1, 3, 27, 12)),
    ("2024-06-01T03:27:12", dt.datetime(2024, 6, 1, 3, 27, 12)),
    ("2024-02-29 10:00:00.5", dt.datetime(2024, 2, 29, 10, 0, 0, 500000)),
    ("2024-06-31 10:00:00", None),
    ("2023-02-29 10:00:00", None),
    ("2024-06-01 24:00:00", None),
    ("01/06/2024 10:00", None),
    ("unknown", None),
    ("", None),
    (" 2024-06-01 10:00:00", None),
    ("2024-06-01 10:00:00.1234567", None),
    ("2024-06-01", None),
    (None, None),
]

MONEY = [("73.50", 73.5), ("5", 5.0), ("007", 7.0), ("1,000.00", None), ("12 USD", None), ("-5.00", None),
         ("NaN", None), ("", None), ("12.", None), (".5", None), (None, None)]


def test_event_time_layouts(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = [r.p for r in df.select(parse_event_time(F.col("t")).alias("p")).collect()]
    assert got == [want for _, want in TIMES]


def test_money_texts(spark):
    df = spark.createDataFrame([(t,) for t, _ in MONEY], "t string")
    got = [r.p for r in df.select(parse_decimal(F.col("t")).alias("p")).collect()]
    assert got == [want for _, want in MONEY]


def landing_row(line, tx_hash="0xabc", ts="2024-06-01 00:00:00", amount="10.00", fee="", status="confirmed",
                source="feed/a.csv"):
    return (tx_hash, "0xa", "", "ethereum", "ETH", amount, fee, "transfer", status, ts, source, line,
            dt.datetime(2024, 6, 1, 1))


def test_white_space_around_feed_text(spark):
    rows = [landing_row(1, tx_hash="\t"), landing_row(2, ts="2024-06-01 00:00:00\n"), landing_row(3, amount="10.00\n"),
            landing_row(4, fee="1.5\n"), landing_row(5, tx_hash="0xdef\t", status="\r\nconfirmed\t")]
    valid, bad = split_landing(spark.createDataFrame(rows, schemas.LANDING))
    assert {r.line_no: r.reason for r in bad.collect()} == {1: "transaction_hash", 2: "timestamp", 3: "amount_usd", 4: "gas_fee_usd"}
    (ok,) = valid.collect()
    assert (ok.transaction_hash, ok.status) == ("0xdef", "confirmed")


def test_first_failing_field_and_parsed_record(spark):
    rows = [
        landing_row(1, tx_hash="  "),
        landing_row(2, tx_hash="  ", ts="bad"),
        landing_row(3, ts="2024-06-31 00:00:00", amount="-1"),
        landing_row(4, amount="1,000"),
        landing_row(5, fee="1.5 USD"),
        landing_row(6, status="settled"),
        landing_row(7, tx_hash=" 0xdef ", status=" CONFIRMED ", fee="0.25"),
        landing_row(7, tx_hash=" 0xdef ", status=" CONFIRMED ", fee="0.25"),
    ]
    valid, bad = split_landing(spark.createDataFrame(rows, schemas.LANDING))
    reasons = {r.line_no: r.reason for r in bad.collect()}
    assert reasons == {1: "transaction_hash", 2: "transaction_hash", 3: "timestamp", 4: "amount_usd",
                       5: "gas_fee_usd", 6: "status"}
    (ok,) = valid.collect()
    assert (ok.transaction_hash, ok.status, ok.gas_fee_usd, ok.to_address, ok.day) == ("0xdef", "confirmed", 0.25,
                                                                                       None, 1)


def test_narrative_quotes_the_kpis(spark):
    rows = ([txn(i, 1_000.0, day=7 + i % 7) for i in range(8)] + [txn(20, 20_000.0, day=8)]
            + [txn(30 + i, 500.0, day=i % 7) for i in range(4)] + [txn(40, 10.0, status="failed", day=9)])
    rep = report_markdown(kpi_report(ledger(spark, rows), (dt.date(2024, 6, 8), dt.date(2024, 6, 14)),
                                     (dt.date(2024, 6, 1), dt.date(2024, 6, 7)))).first()
    text = " ".join(rep.narrative)
    assert "$28,010" in text and "10 transactions" in text and "90.0%" in text
    assert "1 of high value" in text and "$20,000 or 71.4%" in text and "0 to review" in text
    assert "volume +1300.0%, transactions +150.0%, success rate -10.0 points" in text and "+$26,000" in text
    assert "| total transactions | 10 |" in rep.markdown and "| high value volume usd | $20,000.00 |" in rep.markdown
    assert "## Users figures" in rep.markdown
