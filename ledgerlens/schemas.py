"""Declared schemas of the ledger and experiment tables.

Reading with a declared schema keeps types stable whatever the files hold
and lets the scan skip footer-based inference.
"""

from pyspark.sql import types as T

# The thirteen analytics columns of a transaction, in canonical order.
TRANSACTION_COLUMNS = [
    "transaction_hash", "from_address", "to_address", "chain", "token_symbol",
    "amount_usd", "gas_fee_usd", "tx_type", "status", "timestamp",
    "year", "month", "day",
]

TRANSACTIONS = T.StructType([
    T.StructField("transaction_hash", T.StringType()),
    T.StructField("from_address", T.StringType()),
    T.StructField("to_address", T.StringType()),
    T.StructField("chain", T.StringType()),
    T.StructField("token_symbol", T.StringType()),
    T.StructField("amount_usd", T.DoubleType()),
    T.StructField("gas_fee_usd", T.DoubleType()),
    T.StructField("tx_type", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
])

# Delivered records carry their arrival time as well.
DELIVERED_TRANSACTIONS = T.StructType(
    TRANSACTIONS.fields + [T.StructField("ingested_at", T.TimestampNTZType())]
)

LANDING_TEXT_COLUMNS = [
    "transaction_hash", "from_address", "to_address", "chain", "token_symbol",
    "amount_usd", "gas_fee_usd", "tx_type", "status", "timestamp",
]

LANDING = T.StructType(
    [T.StructField(c, T.StringType()) for c in LANDING_TEXT_COLUMNS]
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

EXPERIMENTS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("metric_type", T.StringType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("owner_team", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("hypothesis", T.StringType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("unit_id", T.LongType()),
    T.StructField("experiment", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("observed_at", T.TimestampNTZType()),
])

LOOKS = T.StructType([
    T.StructField("experiment", T.StringType()),
    T.StructField("observation", T.IntegerType()),
    T.StructField("control_successes", T.LongType()),
    T.StructField("n_control", T.LongType()),
    T.StructField("treatment_successes", T.LongType()),
    T.StructField("n_treatment", T.LongType()),
])

DESIGN_GRID = T.StructType([
    T.StructField("mde_absolute", T.DoubleType()),
    T.StructField("power", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("two_tailed", T.BooleanType()),
])
