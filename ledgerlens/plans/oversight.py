"""Reports for dashboards, compliance reviewers and experiment owners."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import cents, ratio_or_null, round_half_even
from ledgerlens.functions.stats import normal_two_sided_p
from ledgerlens.operators.columns import (
    AMOUNT, CHAIN, CONFIRMED, FAILED, HASH, HIGH_VALUE_USD, INGESTED, REVIEW_MULTIPLE, STATUS, TIME, TOKEN, USER, day_of,
)
from ledgerlens.operators.dealing import deal
from ledgerlens.operators.filters import confirmed
from ledgerlens.operators.percentiles import exact_percentiles
from ledgerlens.session import materialize

_DAY_MICROS = 86_400_000_000


def dashboard_cube(txns: DataFrame) -> DataFrame:
    """Activity for every combination of day, chain, token and transaction type, from the grand total down.

    Counts and sums of a level come from the rows per day, chain, token and
    type. Senders are counted exactly: what a sender took part in is gathered
    once, and gives each level one row for each of its groups with that sender.
    """
    levels = {"by_date": "trade_date", "by_chain": CHAIN, "by_token": TOKEN, "by_type": "tx_type"}
    dims = list(levels.values())
    sets = [[d for i, d in enumerate(dims) if level >> i & 1] for level in range(1 << len(dims))]
    settled = F.col(STATUS) == CONFIRMED
    rows = txns.withColumn("trade_date", day_of())
    finest = rows.groupBy(*dims).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(settled).alias("settled"),
        F.sum(F.when(settled & ~F.isnan(AMOUNT), F.col(AMOUNT))).alias("volume"))
    sums = finest.groupingSets(sets, *dims).agg(
        F.sum("total").alias("total"), F.sum("settled").alias("settled"), F.sum("volume").alias("volume"),
        *[(F.grouping(d) == 0).alias(flag) for flag, d in levels.items()]).withColumn("senders", F.lit(0).cast("long"))

    def groups(used: list[str]) -> Column:
        """The distinct groups that a sender is in at the level of ``used``."""
        flags = [F.lit(d in used).alias(flag) for flag, d in levels.items()]
        own = F.array_sort(F.transform("seen", lambda s: F.struct(*flags, *[(s[d] if d in used else F.when(F.lit(False), s[d])).alias(d) for d in dims])))
        return F.transform(F.array(own), lambda g: F.filter(g, lambda one, i: ~one.eqNullSafe(F.get(g, i - 1))))[0]

    seen = rows.where(F.col(USER).isNotNull()).groupBy(USER).agg(F.collect_set(F.struct(*dims)).alias("seen"))
    senders = (seen.select(F.explode(F.array(*map(groups, sets))).alias("level")).select(F.explode("level").alias("g")).select("g.*")
               .groupBy(*levels, *dims).agg(F.count(F.lit(1)).alias("senders")))
    return sums.unionByName(senders, allowMissingColumns=True).groupBy(*levels, *dims).agg(
        F.sum("total").alias("total_transactions"), F.sum("settled").alias("confirmed_transactions"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume_usd"), F.sum("senders").alias("active_senders"))


def settlement_times(txns: DataFrame) -> DataFrame:
    """How the pending transactions of each chain end, and how long settling takes."""
    own = Window.partitionBy(HASH, CHAIN)
    states = txns.where(F.col(STATUS).isin("pending", CONFIRMED, FAILED)).select(HASH, CHAIN, STATUS, INGESTED).distinct()
    later = states.withColumn("start", F.min(F.when(F.col(STATUS) == "pending", F.col(INGESTED))).over(own)).where("start is not null")
    # Of two outcomes at the same instant the confirmation counts, as it sorts first.
    outcome = F.when((F.col(STATUS) != "pending") & (F.col(INGESTED) > F.col("start")), F.struct(INGESTED, STATUS))
    ended = later.groupBy(HASH, CHAIN).agg(F.min("start").alias("start"), F.min(outcome).alias("end"))
    micros = [F.unix_micros(F.col(c).cast("timestamp")) for c in (f"end.{INGESTED}", "start")]
    ended = materialize(ended.select(CHAIN, F.col(f"end.{STATUS}").alias("result"), ((micros[0] - micros[1]) / 1e6).alias("seconds")))
    counts = ended.groupBy(CHAIN).agg(
        F.count(F.lit(1)).alias("pending_transactions"), F.count_if(F.col("result") == CONFIRMED).alias("confirmed_transactions"),
        F.count_if(F.col("result") == FAILED).alias("failed_transactions"), F.count_if(F.col("result").isNull()).alias("open_transactions"))
    times = exact_percentiles(ended, "seconds", [CHAIN], {"median_settle_seconds": 0.5, "p95_settle_seconds": 0.95})
    times = times.withColumnRenamed(CHAIN, "_chain")
    return counts.join(times, F.col(CHAIN).eqNullSafe(F.col("_chain")), "left").select(
        *counts.columns, "median_settle_seconds", "p95_settle_seconds")


def structuring_alerts(txns: DataFrame, threshold: float = HIGH_VALUE_USD) -> DataFrame:
    """Senders whose transfers, each below ``threshold``, reach it together within 24 hours.

    An amount counts from its transfer on and is taken off again 24 hours
    later, so a running sum is the 24-hour total. A total reaches back one day
    at most: every day of a sender is summed by itself, starting with what the
    day before brings in.
    """
    small = confirmed(txns).where(F.col(USER).isNotNull() & F.col(TIME).isNotNull() & (F.col(AMOUNT) < threshold)).distinct()
    at = F.unix_micros(F.col(TIME).cast("timestamp"))
    day = F.floor(at / _DAY_MICROS)

    def change(day, at, amount, transfers):
        return F.struct(day.alias("day"), at.alias("at"), amount.alias("amount"), F.lit(transfers).alias("transfers"))

    changes = F.array(change(day, at, cents(AMOUNT), 1), change(day + 1, (day + 1) * _DAY_MICROS, cents(AMOUNT), 0),
                      change(day + 1, at + _DAY_MICROS, -cents(AMOUNT), 0))
    moments = small.select(USER, F.explode(changes).alias("c")).groupBy(USER, "c.day", "c.at").agg(
        F.sum("c.amount").alias("amount"), F.sum("c.transfers").alias("transfers"))
    so_far = Window.partitionBy(USER, "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.round(F.sum("amount").over(so_far), 0).cast("double") / 100
    reached = moments.withColumn("total", total).where((F.col("transfers") > 0) & (F.col("total") >= threshold))
    return reached.groupBy(USER).agg(
        F.timestamp_micros(F.min("at")).cast("timestamp_ntz").alias("first_alert_at"),
        F.sum("transfers").alias("alert_transactions"), F.max("total").alias("peak_24h_usd"))


def flagged_funds_trace(txns: DataFrame, threshold: float = HIGH_VALUE_USD * REVIEW_MULTIPLE) -> DataFrame:
    """Addresses that funds of a transfer of at least ``threshold`` could have reached, however many transfers later.

    Each pass follows the transfers that leave the addresses reached earlier
    than known before. An address is thus first met over the fewest transfers.
    """
    moves = materialize(confirmed(txns).where(f"{USER} is not null and to_address is not null and {TIME} is not null")
                        .groupBy(F.col(USER).alias("sender"), F.col("to_address").alias("address"), F.col(TIME).alias("at"))
                        .agg(F.max(F.coalesce((F.col(AMOUNT) >= threshold) & ~F.isnan(AMOUNT), F.lit(False))).alias("flagged")))
    onwards = deal(moves.select("sender", "address", "at"), "sender", "address")
    hops = 1
    fresh = moves.where("flagged").groupBy("address").agg(F.min("at").alias("since"))
    reached = materialize(fresh.select("address", F.col("since").alias("first_exposed_at"), F.lit(hops).alias("hops"), F.lit(True).alias("fresh")))
    while not (fresh := reached.where("fresh")).isEmpty():
        hops += 1
        front = fresh.select(F.col("address").alias("sender"), F.col("first_exposed_at").alias("since"))
        onward = onwards.meet(front).where("at > since").groupBy("address").agg(F.min("at").alias("next"))
        earlier = F.col("next").isNotNull() & (F.col("first_exposed_at").isNull() | (F.col("next") < F.col("first_exposed_at")))
        reached = materialize(reached.drop("fresh").join(onward, "address", "full").select(
            "address", F.least("first_exposed_at", "next").alias("first_exposed_at"),
            F.coalesce("hops", F.lit(hops)).alias("hops"), earlier.alias("fresh")))
    onwards.rows.unpersist()
    return reached.drop("fresh")


def experiment_balance(experiments: DataFrame, observations: DataFrame) -> DataFrame:
    """Units per arm of every registered experiment, units seen in both, and the test of an even split."""
    arms = observations.where(F.col("variant").isin("control", "treatment") & F.col("unit_id").isNotNull())
    units = arms.groupBy("experiment", "unit_id").agg(F.min("variant").alias("low"), F.max("variant").alias("high"))
    sizes = units.groupBy("experiment").agg(
        F.count_if(F.col("high") == "control").alias("control_units"), F.count_if(F.col("low") == "treatment").alias("treatment_units"),
        F.count_if(F.col("low") != F.col("high")).alias("crossed_units"))
    known = experiments.select("experiment").join(sizes, "experiment", "left").fillna(0)
    control, treatment = F.col("control_units"), F.col("treatment_units")
    z = ratio_or_null(F.abs(control - treatment), F.sqrt(control + treatment))
    return known.withColumn("p_value", round_half_even(normal_two_sided_p(z), 6))


# Reference SQL (DuckDB, over the delivered ``txns`` table) for the reports above.
DASHBOARD_CUBE_SQL = """
SELECT grouping(trade_date) = 0 AS by_date, grouping(chain) = 0 AS by_chain, grouping(token_symbol) = 0 AS by_token,
       grouping(tx_type) = 0 AS by_type, trade_date, chain, token_symbol, tx_type, count(*) AS total_transactions,
       count(*) FILTER (status = 'confirmed') AS confirmed_transactions,
       coalesce(sum(amount_usd) FILTER (status = 'confirmed' AND NOT isnan(amount_usd)), 0) AS total_volume_usd,
       count(DISTINCT from_address) AS active_senders
FROM (SELECT *, timestamp::DATE AS trade_date FROM txns) GROUP BY CUBE (trade_date, chain, token_symbol, tx_type)
"""

SETTLEMENT_TIMES_SQL = """
WITH p AS (SELECT transaction_hash h, chain c, min(ingested_at) s FROM txns WHERE status = 'pending' GROUP BY ALL),
e AS (
  SELECT h, c, s, min(ingested_at) AS done, arg_min(status, (ingested_at, status)) AS result
  FROM p LEFT JOIN txns t ON h IS NOT DISTINCT FROM transaction_hash AND c IS NOT DISTINCT FROM chain
    AND status IN ('confirmed', 'failed') AND ingested_at > s GROUP BY ALL)
SELECT c AS chain, count(*) AS pending_transactions, count(*) FILTER (result = 'confirmed') AS confirmed_transactions,
       count(*) FILTER (result = 'failed') AS failed_transactions, count(*) FILTER (result IS NULL) AS open_transactions,
       quantile_cont((epoch_us(done) - epoch_us(s)) / 1e6, 0.5) AS median_settle_seconds,
       quantile_cont((epoch_us(done) - epoch_us(s)) / 1e6, 0.95) AS p95_settle_seconds
FROM e GROUP BY c
"""

STRUCTURING_ALERTS_SQL = """
WITH t AS (
  SELECT DISTINCT * FROM txns
  WHERE status = 'confirmed' AND from_address IS NOT NULL AND timestamp IS NOT NULL AND amount_usd < 10000),
w AS (
  SELECT from_address, timestamp, round(sum(amount_usd) OVER (PARTITION BY from_address ORDER BY timestamp
    RANGE BETWEEN INTERVAL 86399999999 MICROSECONDS PRECEDING AND CURRENT ROW), 2) AS total FROM t)
SELECT from_address, min(timestamp) AS first_alert_at, count(*) AS alert_transactions, max(total) AS peak_24h_usd
FROM w WHERE total >= 10000 GROUP BY from_address
"""
