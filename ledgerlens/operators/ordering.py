"""Ordered computations that never sort a whole group, or the whole table, in one task.

A plain ``Window.partitionBy(sender)`` puts every row of a sender in one
task, and an unpartitioned window (``ntile`` over the table, a global
``row_number``) puts every row of the table there. Ledgers have hot wallets
holding a large share of all rows, so neither holds at scale. Three ways
avoid it:

- ``ranked_values`` counts how often each value occurs and ranks distinct
  values, first by bands of close values and then within each band.
- ``positions`` lets Spark sort the rows over all tasks and adds up how many
  rows each of the sorted parts holds.
- ``running_values`` cuts a group's rows by day and carries totals and last
  rows from one day to the next.
"""

from __future__ import annotations

from typing import NamedTuple, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Bands of values between a number and its double.
BANDS_PER_DOUBLING = 1024


class SortKey(NamedTuple):
    """One sort column: ascending with nulls first, or descending with nulls last."""

    name: str
    descending: bool = False

    def column(self) -> Column:
        return F.col(self.name).desc_nulls_last() if self.descending else F.col(self.name).asc_nulls_first()


def asc(column: str) -> SortKey:
    return SortKey(column)


def desc(column: str) -> SortKey:
    return SortKey(column, descending=True)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating nulls as equal; ``right``'s copies of the keys are dropped.

    Without keys every row of ``left`` meets the single row of ``right``.
    """
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    if keys:
        cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
        joined = left.join(renamed, on=cond, how=how)
    else:
        joined = left.join(F.broadcast(renamed), how=how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def value_band(value: Column) -> Column:
    """A whole number that never falls as ``value`` grows; numbers in one band differ by less than a thousandth."""
    size = F.floor(F.least(F.log2(F.abs(value)), F.lit(1100.0)) * BANDS_PER_DOUBLING) + 2_000 * BANDS_PER_DOUBLING
    return F.when(value == 0, 0).when(value > 0, size).otherwise(-size).cast("long")


def ranked_values(df: DataFrame, value: str, by: Sequence[str] = (), *measures: Column, times: Column | None = None) -> DataFrame:
    """The distinct values of each group, how often each occurs, and how many rows of the group lie before it.

    Returns ``by``, ``value``, ``measures`` (aggregates per value), ``_times``,
    ``_before`` and the group's size ``_n``. Null comes before all numbers.
    ``times`` is what a value counts, by default its rows. However many rows
    share a group or a value, a task sorts the bands of one group or the
    distinct values of one band.
    """
    by = list(by)
    counted = df.groupBy(*by, value).agg((F.count(F.lit(1)) if times is None else times).alias("_times"), *measures)
    counted = materialize(counted.withColumn("_band", value_band(F.col(value).cast("double"))))
    earlier = Window.partitionBy(*by).orderBy(F.col("_band").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bands = counted.groupBy(*by, "_band").agg(F.sum("_times").alias("_size"))
    bands = bands.select(*by, "_band", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_below"),
                         F.sum("_size").over(Window.partitionBy(*by)).alias("_n"))
    smaller = Window.partitionBy(*by, "_band").orderBy(F.col(value).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    within = counted.withColumn("_before", F.coalesce(F.sum("_times").over(smaller), F.lit(0)))
    return (null_safe_join(within, bands, [*by, "_band"])
            .withColumn("_before", F.col("_before") + F.col("_below")).drop("_band", "_below"))


def positions(df: DataFrame, by: Sequence[str], order: Sequence[SortKey], pos_col: str = "position",
              size_col: str | None = None) -> DataFrame:
    """Add the 1-based position of each row within its ``by`` group under ``order``, and the group's size if asked.

    Equal keys get consecutive positions in either order, as ``row_number``
    would. The sorted rows are stored once; then only their number per part,
    and per group where there are groups, is needed.
    """
    keys = [*(asc(c).column() for c in by), *(k.column() for k in order)]
    stored = materialize(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("_at", F.monotonically_increasing_id()))
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    # One row per partition of the sorted rows.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first"), F.sum("_rows").over(Window.partitionBy()).alias("_n"))
    placed = stored.withColumn("_part", part).join(F.broadcast(parts), "_part").withColumn("_pos", F.col("_first") + place + 1).drop("_part", "_first", "_at")
    if by:
        groups = placed.groupBy(*by).agg((F.min("_pos") - 1).alias("_first"), F.count(F.lit(1)).alias("_n"))
        placed = null_safe_join(placed.drop("_n"), groups, by).withColumn("_pos", F.col("_pos") - F.col("_first")).drop("_first")
    return placed.withColumnsRenamed({"_pos": pos_col} | ({"_n": size_col} if size_col else {})).drop("_n")


def tile_of(position: Column, size: Column, tiles: int) -> Column:
    """Bucket 1..``tiles`` of a 1-based position among ``size`` rows, earlier buckets larger.

    With ``q = n div k`` and ``r = n mod k`` the first ``r`` buckets hold ``q + 1`` rows.
    """
    q = (size / F.lit(tiles)).cast("long")
    r = size - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    in_big = position <= big
    first = ((position - F.lit(1)) / (q + F.lit(1))).cast("long") + F.lit(1)
    rest = r + ((position - big - F.lit(1)) / F.greatest(q, F.lit(1))).cast("long") + F.lit(1)
    return F.when(in_big, first).otherwise(rest).cast("int")


def running_values(df: DataFrame, by: Sequence[str], order: Sequence[SortKey], value: str, frame_rows: int = 7) -> DataFrame:
    """Per group in ``order``, whose first key is a timestamp: running sum, previous value and mean of the last ``frame_rows`` rows.

    Adds ``_running_sum`` (sum of non-null values so far, null while there are
    none), ``_prev`` (the preceding row's value, null on the first row) and
    ``_rolling_avg`` (mean of the non-null values among this row and the
    ``frame_rows - 1`` before it). A task sorts one day of a group.
    """
    by, back = list(by), frame_rows - 1
    day = Window.partitionBy(*by, "_day").orderBy(*(k.column() for k in order))
    so_far, recent = day.rowsBetween(Window.unboundedPreceding, 0), day.rowsBetween(-back, 0)
    rows = df.withColumn("_day", F.to_date(order[0].name)).withColumns({
        "_sum": F.sum(value).over(so_far), "_recent": F.collect_list(F.struct(F.col(value).alias("v"))).over(recent),
        "_is_last": F.lead(F.lit(True)).over(day).isNull()})

    # One row per group and day: what the following days need to know.
    days = Window.partitionBy(*by).orderBy(F.col("_day").asc_nulls_first())
    last = rows.where("_is_last").select(*by, "_day", "_sum", "_recent")
    tails = F.flatten(F.collect_list("_recent").over(days.rowsBetween(-back, -1)))
    carry = last.select(*by, "_day", F.sum("_sum").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("_carried"), tails.alias("_tail"))

    joined = null_safe_join(rows, carry, [*by, "_day"])
    values = F.reverse(F.concat("_tail", "_recent"))
    frame = F.filter(F.slice(values, 1, frame_rows)["v"], lambda v: v.isNotNull())
    total = F.aggregate(frame, F.lit(0.0), lambda a, b: a + b)
    return joined.withColumns({
        "_running_sum": F.coalesce(F.col("_carried") + F.col("_sum"), "_carried", "_sum"),
        "_prev": F.get(values, F.lit(1))["v"],
        "_rolling_avg": F.when(F.size(frame) > 0, total / F.size(frame)),
    }).drop("_day", "_sum", "_recent", "_is_last", "_carried", "_tail")
