"""Number formatting for narratives and Markdown statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def grouped(c: Column, digits: int) -> Column:
    """Thousands separators and fixed decimals, e.g. ``1,234.50``."""
    return F.format_number(c.cast("double"), digits)


def money(c: Column, digits: int = 2) -> Column:
    """Dollar amount with separators, e.g. ``$1,234.50``; ``$0.00`` when null."""
    return F.concat(F.lit("$"), grouped(F.coalesce(c, F.lit(0.0)), digits))


def signed(c: Column, digits: int, prefix: str = "") -> Column:
    """Explicit sign, then optional prefix and separators: ``+$1,234`` or ``-3.5``."""
    v = F.coalesce(c.cast("double"), F.lit(0.0))
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit("+"))
    return F.concat(sign, F.lit(prefix), grouped(F.abs(v), digits))


def percent(c: Column, digits: int) -> Column:
    """Fixed decimals with a percent sign; ``N/A`` when null."""
    return F.coalesce(F.concat(grouped(c, digits), F.lit("%")), F.lit("N/A"))
