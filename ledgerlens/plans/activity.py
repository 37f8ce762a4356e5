"""Who was active when, and which days were unusual.

Each ``*_SQL`` constant states the same answer in DuckDB's dialect over the
delivered ``txns`` table, for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.columns import AMOUNT, CHAIN, CONFIRMED, HASH, STATUS, TIME, USER, day_of
from ledgerlens.operators.filters import confirmed

#: Minutes without a transaction after which a sender's next one begins a new session.
SESSION_MINUTES = 30
#: Size of a daily summary, as a power of two; 14 keeps estimates within about one percent.
SKETCH_BITS = 14
#: Distance from the usual volume, in robust standard deviations, beyond which a day is unusual.
UNUSUAL_SCORE = 3.5


def sender_sessions(txns: DataFrame, minutes: int = SESSION_MINUTES) -> DataFrame:
    """Sessions of every sender: rows that follow each other by at most ``minutes`` minutes belong together.

    Returns ``from_address``, ``session_start``, ``session_end``,
    ``transactions`` (distinct hashes) and ``confirmed_volume_usd``. Repeated
    rows count once. Only the rows of one sender and day are sorted together;
    what a day needs to know of earlier ones is the time of the last row and
    the start of the last session.
    """
    rows = txns.distinct().where(F.col(USER).isNotNull() & F.col(TIME).isNotNull()).select(
        USER, HASH, F.col(TIME).alias("at"), day_of().alias("day"),
        F.when((F.col(STATUS) == CONFIRMED) & ~F.isnan(AMOUNT), F.col(AMOUNT)).alias("paid"))
    days = rows.groupBy(USER, "day").agg(F.max("at").alias("last"))
    days = days.withColumn("before", F.lag("last").over(Window.partitionBy(USER).orderBy("day"))).drop("last")

    own = Window.partitionBy(USER, "day").orderBy("at")
    previous = F.coalesce(F.lag("at").over(own), "before")
    begins = previous.isNull() | (F.col("at") > previous + F.make_dt_interval(mins=F.lit(minutes)))
    marked = rows.join(days, [USER, "day"]).withColumn("begins", F.when(begins, F.col("at")))
    started = marked.withColumn("begun", F.max("begins").over(own))
    opened = marked.groupBy(USER, "day").agg(F.max("begins").alias("open"))
    earlier = Window.partitionBy(USER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opened = opened.select(USER, "day", F.max("open").over(earlier).alias("open"))
    return (started.join(opened, [USER, "day"]).groupBy(USER, F.coalesce("begun", "open").alias("session_start"))
            .agg(F.max("at").alias("session_end"), F.count_distinct(HASH).alias("transactions"), F.coalesce(F.sum("paid"), F.lit(0.0)).alias("confirmed_volume_usd")))


def daily_sender_sketches(txns: DataFrame) -> DataFrame:
    """One summary of bounded size per day, from which distinct senders can be counted over any days."""
    active = txns.where(F.col(USER).isNotNull() & F.col(TIME).isNotNull())
    return active.groupBy(day_of().alias("day")).agg(F.hll_sketch_agg(USER, SKETCH_BITS).alias("senders"))


def merge_sketches(stored: DataFrame, late: DataFrame) -> DataFrame:
    """``stored`` summaries with those of records that arrived later; days without late records stay as they are."""
    both = stored.join(late.withColumnRenamed("senders", "more"), "day", "full")
    return both.select("day", F.when(F.col("more").isNull(), F.col("senders")).when(F.col("senders").isNull(), F.col("more"))
                       .otherwise(F.hll_union("senders", "more")).alias("senders"))


def active_senders(sketches: DataFrame) -> DataFrame:
    """Estimated distinct senders for every span of days between the first and the last summary.

    ``first_day``, ``last_day``, ``active_senders``. For each first day the
    summaries are merged day by day.
    """
    ends = sketches.agg(F.min("day").alias("from"), F.max("day").alias("to")).where(F.col("from").isNotNull())
    calendar = ends.select(F.explode(F.sequence("from", "to")).alias("day"), "from")
    days = calendar.join(sketches, "day", "left")
    spans = days.select(F.explode(F.sequence("from", "day")).alias("first_day"), F.col("day").alias("last_day"), "senders")
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    merged = spans.withColumn("merged", F.when(F.max(F.col("senders").isNotNull()).over(so_far), F.hll_union_agg("senders").over(so_far)))
    return merged.select("first_day", "last_day", F.coalesce(F.hll_sketch_estimate("merged").cast("double"), F.lit(0.0)).alias("active_senders"))


def volume_anomalies(txns: DataFrame) -> DataFrame:
    """Every day of every chain with its confirmed volume, what is usual for the weekday, and whether the day stands out.

    The score is the distance from the weekday's median in robust standard
    deviations (the median distance of all the chain's days). Case and outer
    spaces of ``chain`` don't matter.
    """
    paid = confirmed(txns).where(F.col(CHAIN).isNotNull() & F.col(TIME).isNotNull())
    daily = paid.groupBy(F.lower(F.trim(CHAIN)).alias(CHAIN), day_of().alias("trade_date")).agg(
        F.sum(F.when(~F.isnan(AMOUNT), F.col(AMOUNT))).alias("volume_usd"))
    # One row per chain and calendar day from here on.
    chains = daily.groupBy(CHAIN).agg(F.min("trade_date").alias("from"), F.max("trade_date").alias("to"))
    every = Window.partitionBy()
    chains = chains.withColumns({"from": F.min("from").over(every), "to": F.max("to").over(every)})
    calendar = chains.select(CHAIN, F.explode(F.sequence("from", "to")).alias("trade_date"))
    filled = calendar.join(daily, [CHAIN, "trade_date"], "left").withColumn("volume_usd", F.coalesce(F.round("volume_usd", 2), F.lit(0.0)))
    usual = filled.withColumn("expected_volume_usd", F.median("volume_usd").over(Window.partitionBy(CHAIN, F.weekday("trade_date"))))
    distance = F.col("volume_usd") - F.col("expected_volume_usd")
    spread = F.median(F.abs(distance)).over(Window.partitionBy(CHAIN))
    scored = usual.withColumn("spread", spread).withColumn("score", F.round(F.try_divide(0.6745 * distance, F.col("spread")), 4))
    return scored.select(CHAIN, "trade_date", "volume_usd", "expected_volume_usd", "score",
                         F.coalesce(F.abs("score") > UNUSUAL_SCORE, F.lit(False)).alias("unusual"))


SENDER_SESSIONS_SQL = """
WITH t AS (
  SELECT from_address, timestamp AS moment, transaction_hash AS h,
         CASE WHEN status = 'confirmed' AND NOT isnan(amount_usd) THEN amount_usd END AS paid
  FROM (SELECT DISTINCT * FROM txns) WHERE from_address IS NOT NULL AND timestamp IS NOT NULL),
g AS (SELECT *, moment > lag(moment) OVER (PARTITION BY from_address ORDER BY moment) + INTERVAL 30 MINUTE AS new FROM t),
s AS (SELECT *, count(*) FILTER (new) OVER (PARTITION BY from_address ORDER BY moment) AS n FROM g)
SELECT from_address, min(moment) AS session_start, max(moment) AS session_end, count(DISTINCT h) AS transactions, coalesce(sum(paid), 0) AS confirmed_volume_usd
FROM s GROUP BY from_address, n
"""

ACTIVE_SENDERS_SQL = """
WITH a AS (SELECT DISTINCT from_address AS s, timestamp::DATE AS d FROM txns WHERE from_address IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM a)
SELECT f.d AS first_day, l.d AS last_day, count(DISTINCT s)::DOUBLE AS active_senders
FROM c f JOIN c l ON f.d <= l.d LEFT JOIN a ON a.d BETWEEN f.d AND l.d GROUP BY f.d, l.d
"""

VOLUME_ANOMALIES_SQL = """
WITH t AS (SELECT lower(trim(chain)) AS chain, timestamp::DATE AS d, CASE WHEN NOT isnan(amount_usd) THEN amount_usd END AS a
           FROM txns WHERE status = 'confirmed' AND chain IS NOT NULL AND timestamp IS NOT NULL),
c AS (SELECT DISTINCT t.chain, x.d FROM t, (SELECT unnest(generate_series(min(d), max(d), INTERVAL 1 DAY))::DATE AS d FROM t) x),
v AS (SELECT chain, d, coalesce(round(sum(a), 2), 0) AS v FROM c LEFT JOIN t USING (chain, d) GROUP BY chain, d),
e AS (SELECT *, median(v) OVER (PARTITION BY chain, dayofweek(d)) AS e FROM v),
m AS (SELECT *, median(abs(v - e)) OVER (PARTITION BY chain) AS m FROM e),
s AS (SELECT *, CASE WHEN m > 0 THEN round(0.6745 * (v - e) / m, 4) END AS score FROM m)
SELECT chain, d AS trade_date, v AS volume_usd, e AS expected_volume_usd, score, coalesce(abs(score) > 3.5, false) AS unusual FROM s
"""
