"""Column roles and business constants shared by the operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH = "transaction_hash"
USER = "from_address"
CHAIN = "chain"
TOKEN = "token_symbol"
AMOUNT = "amount_usd"
FEE = "gas_fee_usd"
STATUS = "status"
TIME = "timestamp"
INGESTED = "ingested_at"

# Settlement states, compared exactly as stored.
CONFIRMED = "confirmed"
FAILED = "failed"

# A transfer of at least this many dollars is high value; at least
# REVIEW_MULTIPLE times as much is flagged for compliance review.
HIGH_VALUE_USD = 10_000.0
REVIEW_MULTIPLE = 5


def day_of(ts: str = TIME) -> Column:
    """Calendar date of a naive event time (no time-zone shift)."""
    return F.to_date(F.col(ts))
