"""Validation and parsing of raw feed text.

The accepted layouts are stated once here as patterns and used both to
validate and to parse, so that a text is parsed only when it is valid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time: date, a space or T, time, an optional fraction of one to six
# digits and an optional trailing Z. Nothing may surround it.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?\z"

# Money: an unsigned decimal number, digits with an optional point and decimals.
DECIMAL_PATTERN = r"^[0-9]+(\.[0-9]+)?\z"

# Settlement states a record may carry, after trimming and lower-casing.
STATUSES = ["confirmed", "failed", "pending"]


def parse_event_time(text: Column) -> Column:
    """The naive timestamp the text names, or null when it is malformed or impossible.

    The layout is checked by pattern; the calendar (month lengths, hours
    below 24) by a non-failing cast. A final Z changes nothing.
    """
    normalized = F.regexp_replace(F.regexp_replace(text, "T", " "), r"Z\z", "")
    return F.when(text.rlike(TIMESTAMP_PATTERN), normalized.try_cast("timestamp_ntz"))


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(text.rlike(DECIMAL_PATTERN), F.lit(False))


def parse_decimal(text: Column) -> Column:
    """The number an unsigned decimal text names, or null."""
    return F.when(is_decimal_text(text), text.try_cast("double"))


def stripped(text: Column) -> Column:
    """The text without white space of any kind around it."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def empty_to_null(text: Column) -> Column:
    return F.when(text != F.lit(""), text)
