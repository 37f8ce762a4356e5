"""Steps that several text operators share: table access, sized broadcasts and connected components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows up to which a side of narrow rows (a few dozen bytes each) is sent to every executor.
BROADCAST_ROWS = 100_000
#: Bytes of rows that go to a Python function at once.
BATCH_BYTES = 1 << 22


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def bound_batches(spark: SparkSession) -> None:
    """Cut what Python functions get at once by bytes, for the rest of the session.

    By default up to 64 MB of texts go together, which executors hold several
    times over. A limit that the session's owner has set stays.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name) == f"{1 << 26}b":
        spark.conf.set(name, str(BATCH_BYTES))


def unit_draw(*key: Column | str, seed: int | Column) -> Column:
    """A number strictly between 0 and 1 that depends on ``key`` and ``seed`` alone."""
    hashed = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 11)
    return (hashed.cast("double") + F.lit(0.5)) * F.lit(2.0 ** -53)


def sized_side(df: DataFrame) -> DataFrame:
    """``df`` computed once, to be joined to a large table.

    It is broadcast when its counted rows stay within ``BROADCAST_ROWS``;
    beyond that Spark plans the join by shuffling both sides.
    """
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept


def paired_blocks(rows: DataFrame, key: list[str], item: str, size: int) -> DataFrame:
    """Rows dealt out so that within each ``key`` every row meets every other one, without a task for a whole key.

    The rows of a key are cut into blocks of about ``size`` by a hash of
    ``item``. Each row is repeated for every pair of blocks, ``first`` and
    ``second``, that has its own; ``side`` says whether the row belongs to the
    first (0), the second (1) or, where both are the same block, to both (2).
    """
    sizes = sized_side(rows.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias("_blocks")))
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda other: F.struct(
        F.least(other, F.col("_block")).alias("first"), F.greatest(other, F.col("_block")).alias("second"),
        F.when(other == F.col("_block"), 2).when(F.col("_block") < other, 0).otherwise(1).alias("side")))
    return (rows.join(sizes, key).withColumn("_block", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
            .withColumn("_pair", F.explode(pairs)).select(*rows.columns, "_pair.*"))


def connected(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as rows ``(a, b)`` of long node ids.

    Returns ``(node, component)`` for every node with a link to another one,
    ``component`` being the smallest node id reachable. Neighbour lists are
    never gathered: each pass reconnects every node to the smallest id among
    its neighbours, so a hub costs one partial aggregate and a join that Spark
    may split. The number of passes grows with the logarithm of the longest
    chain.
    """
    links = (links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .where("a <> b").distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if before == state or state[0] == 0:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _to_least(ways, larger_only=True)
        links = _to_least(links, larger_only=False).distinct().checkpoint()


def _to_least(links: DataFrame, larger_only: bool) -> DataFrame:
    """Connect neighbours ``b`` of each ``a`` (only those above it, if asked) to the least node around ``a``."""
    least = links.groupBy(F.col("a").alias("hub")).agg(F.min("b").alias("low"))
    least = least.withColumn("low", F.least("hub", "low"))
    joined = links.join(least, F.col("a") == F.col("hub"))
    if larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            least.select(F.col("hub").alias("a"), F.col("low").alias("b")))
    return moved.where("a <> b")
