"""Large tables that a loop joins again and again, dealt out by key only once."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize

#: Rows of one key that stay together.
TOGETHER = 500_000
PART = "_part"


class Dealt(NamedTuple):
    """``rows`` kept where their ``key`` and part put them; ``large`` has the number of parts of keys with several."""
    rows: DataFrame
    key: str
    large: DataFrame

    def meet(self, other: DataFrame) -> DataFrame:
        """Inner join on the key. Only ``other``, with one row per key, moves."""
        parts = F.sequence(F.lit(0), F.coalesce("_parts", F.lit(1)) - 1)
        sent = other.join(F.broadcast(self.large), self.key, "left").select(*other.columns, F.explode(parts).alias(PART))
        return self.rows.join(sent, [self.key, PART]).drop(PART)


def deal(rows: DataFrame, key: str, item: str, together: int = TOGETHER) -> Dealt:
    """Deal ``rows`` by ``key``, those of a frequent key also by ``item``, and keep them until ``rows.unpersist()``."""
    parts = F.ceil(F.count(F.lit(1)) / together).cast("int").alias("_parts")
    large = materialize(rows.groupBy(key).agg(parts).where("_parts > 1"))
    part = F.pmod(F.xxhash64(item), F.coalesce("_parts", F.lit(1))).cast("int").alias(PART)
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.join(F.broadcast(large), key, "left").select(*rows.columns, part).repartition(tasks, key, PART)
    return Dealt(dealt.sortWithinPartitions(key, PART).persist(), key, large)
