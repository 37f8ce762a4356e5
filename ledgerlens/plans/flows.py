"""How money moves between addresses: round trips, and where it gathers.

Both reports follow transfers from address to address in passes over a stored
table, each pass a join and an aggregate with partial sums, until nothing
changes any more. Each ``*_SQL`` constant states the same answer in DuckDB's
dialect over the delivered ``txns`` table, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.columns import AMOUNT, HASH, HIGH_VALUE_USD, TIME, USER
from ledgerlens.operators.dealing import deal
from ledgerlens.operators.filters import confirmed
from ledgerlens.session import materialize


def _transfers(txns: DataFrame, least: float) -> DataFrame:
    """Confirmed transfers of ``least`` dollars or more from one address to another."""
    return confirmed(txns).where(
        F.col(USER).isNotNull() & F.col("to_address").isNotNull() & (F.col(USER) != F.col("to_address"))
        & (F.col(AMOUNT) >= least) & ~F.isnan(AMOUNT))


def circular_transfers(txns: DataFrame, threshold: float = HIGH_VALUE_USD, hours: int = 24) -> DataFrame:
    """High-value transfers whose funds could be back with their sender in less than ``hours`` hours.

    Returns ``transaction_hash``, ``address`` (the sender), ``sent_at`` and
    ``returned_at``, the earliest return. Funds may pass through any number of
    addresses, each of which sends them on after it got them. For every
    transfer only the earliest arrival at an address is kept, and a pass
    follows only arrivals that are new or earlier than before.
    """
    large = _transfers(txns, threshold).where(F.col(TIME).isNotNull())
    sent = materialize(large.select(HASH, F.col(USER).alias("address"), F.col(TIME).alias("sent_at"), F.col("to_address").alias("receiver")).distinct())
    hops = sent.select(F.col("address").alias("sender"), F.col("receiver").alias("place"), F.col("sent_at").alias("at")).distinct()
    start = ["address", "receiver", "sent_at"]
    first = sent.select(*start).distinct()
    reached = materialize(first.select(*start, F.col("receiver").alias("place"), F.col("sent_at").alias("since"), F.lit(True).alias("fresh")))
    in_time = F.col("at") < F.col("sent_at") + F.make_dt_interval(hours=F.lit(hours))
    while not (front := reached.where("fresh and place != address")).isEmpty():
        moved = front.withColumnRenamed("place", "sender").join(hops, "sender").where((F.col("at") > F.col("since")) & in_time)
        onward = moved.groupBy(*start, "place").agg(F.min("at").alias("next"))
        earlier = F.col("next").isNotNull() & (F.col("since").isNull() | (F.col("next") < F.col("since")))
        reached = materialize(reached.drop("fresh").join(onward, [*start, "place"], "full").select(
            *start, "place", F.least("since", "next").alias("since"), earlier.alias("fresh")))
    back = reached.where("place = address").select(*start, F.col("since").alias("returned_at"))
    return sent.join(back, start).groupBy(HASH, "address", "sent_at").agg(F.min("returned_at").alias("returned_at"))


def address_influence(txns: DataFrame, damping: float = 0.85, tolerance: float = 5e-4) -> DataFrame:
    """Share of influence of every address that confirmed money comes from or goes to.

    An address has an equal part of ``1 - damping``, and passes ``damping``
    times its influence on to those it sends to, by dollars. What addresses
    that send nothing would pass on is spread over all. Passes end once no
    address changes by more than ``tolerance`` times its equal part: as every
    address has at least that part, each value is then within about
    ``tolerance`` of the exact one, relative to its size.
    """
    moves = _transfers(txns.distinct(), 0.0).where(F.col(AMOUNT) > 0)
    paid = materialize(moves.groupBy(F.col(USER).alias("address"), F.col("to_address").alias("receiver")).agg(F.sum(AMOUNT).alias("paid")))
    total = paid.groupBy("address").agg(F.sum("paid").alias("total"))
    # Passes move short numbers instead of addresses.
    names = materialize(paid.select("address", F.lit(True).alias("sends")).union(paid.select("receiver", F.lit(False)))
                        .groupBy("address").agg(F.max("sends").alias("sends")).withColumn("id", F.monotonically_increasing_id()))
    shares = deal(paid.join(total, "address").join(names, "address").select("id", "receiver", (F.col("paid") / F.col("total")).alias("share"))
                  .join(names.select(F.col("address").alias("receiver"), F.col("id").alias("to")), "receiver").select("id", "to", "share"), "id", "to")
    count = names.count()
    ranks, change = names.select("id", "sends", (F.lit(1.0) / F.lit(float(max(1, count)))).alias("influence")), float("inf")
    while count and change > tolerance * (1 - damping) / count:
        kept = ranks.agg(F.sum(F.when(~F.col("sends"), F.col("influence")))).first()[0] or 0.0
        equal = (1 - damping) / count + damping * kept / count
        passed = shares.meet(ranks.where("sends").select("id", "influence")).select(
            F.col("to").alias("id"), F.lit(None).cast("boolean").alias("sends"), F.lit(None).cast("double").alias("before"),
            (damping * F.col("influence") * F.col("share")).alias("part"))
        own = ranks.select("id", "sends", F.col("influence").alias("before"), F.lit(equal).alias("part"))
        ranks = materialize(own.union(passed).groupBy("id").agg(F.max("sends").alias("sends"), F.max("before").alias("before"), F.sum("part").alias("influence"))
                            .select("id", "sends", "influence", F.abs(F.col("influence") - F.col("before")).alias("change")))
        change = ranks.agg(F.max("change")).first()[0]
    shares.rows.unpersist()
    return names.join(ranks.select("id", "influence"), "id").select("address", "influence")


CIRCULAR_TRANSFERS_SQL = """
WITH RECURSIVE m AS (
  SELECT DISTINCT transaction_hash h, from_address s, to_address r, timestamp t FROM txns
  WHERE status = 'confirmed' AND amount_usd >= 10000 AND NOT isnan(amount_usd) AND timestamp IS NOT NULL AND from_address <> to_address),
trail(h, s, t, place, since) AS (
  SELECT h, s, t, r, t FROM m
  UNION
  SELECT a.h, a.s, a.t, m.r, m.t FROM trail a JOIN m ON m.s = a.place AND m.t > a.since AND m.t < a.t + INTERVAL 24 HOUR
  WHERE a.place <> a.s)
SELECT h AS transaction_hash, s AS address, t AS sent_at, min(since) AS returned_at FROM trail WHERE place = s GROUP BY ALL
"""
