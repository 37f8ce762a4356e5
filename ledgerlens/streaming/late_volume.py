"""Daily confirmed volume that accepts records up to a lateness limit and counts later ones.

A record is on time when it arrives before its event date's midnight plus
``24 + lateness_hours`` hours. The state is one row per event date; a day's
on-time figures are final once any arriving record passes that limit (or
the input ends for good), and it is then emitted once to the finals table. Later
records for the day only raise its ``late_records`` count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import schemas
from ledgerlens.operators.columns import AMOUNT, INGESTED, TIME, day_of
from ledgerlens.operators.filters import confirmed
from ledgerlens.sources.ledger import clean_money
from ledgerlens.streaming.runner import file_stream, run_batches
from ledgerlens.streaming.tables import VersionedState, append_new

LATENESS_HOURS = 48


def _limit(lateness_hours: int):
    return F.col("trade_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(24 + lateness_hours))


def partials(batch: DataFrame, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    rows = confirmed(clean_money(batch)).where(F.col(TIME).isNotNull()).withColumn("trade_date", day_of())
    on_time = F.col(INGESTED) < _limit(lateness_hours)
    return rows.groupBy("trade_date").agg(
        F.count_if(on_time).alias("txn_count"),
        F.sum(F.when(on_time, F.col(AMOUNT))).alias("volume_usd"),
        F.count_if(~on_time).alias("late_records"),
        F.max(INGESTED).alias("seen_until"))


def fold(previous: DataFrame | None, part: DataFrame) -> DataFrame:
    rows = part if previous is None else previous.unionByName(part)
    return rows.groupBy("trade_date").agg(
        F.sum("txn_count").cast("long").alias("txn_count"),
        F.sum("volume_usd").alias("volume_usd"),
        F.sum("late_records").cast("long").alias("late_records"),
        F.max("seen_until").alias("seen_until"))


def report(state: DataFrame) -> DataFrame:
    return state.select("trade_date", "txn_count", F.coalesce("volume_usd", F.lit(0.0)).alias("volume_usd"),
                        "late_records")


def run(spark: SparkSession, source: str, state_path: str, finals_path: str, checkpoint: str,
        lateness_hours: int = LATENESS_HOURS, max_files_per_trigger: int | None = 1,
        available_now: bool = True, input_ends: bool = False) -> DataFrame:
    """Returns one row per event date.

    Days that may still get records on time stay out of the finals table when
    the job stops, unless ``input_ends`` says that nothing more will arrive.
    """
    state = VersionedState(spark, state_path)

    def each(batch: DataFrame, batch_id: int) -> None:
        current = state.write(batch_id, fold(state.before(batch_id), partials(batch, lateness_hours)))
        clock = current.agg(F.max("seen_until")).first()[0]
        if clock is not None:
            ready = current.where(_limit(lateness_hours) <= F.lit(clock))
            append_new(report(ready), finals_path, ["trade_date"])

    query = run_batches(file_stream(spark, source, schemas.DELIVERED_TRANSACTIONS, max_files_per_trigger), each,
                        checkpoint, available_now)
    if not available_now:
        return query
    final = state.latest()
    if input_ends:
        append_new(report(final), finals_path, ["trade_date"])
    return report(final)
