"""Place documents in shards by descending a weighted tree of regions, racks and shards.

At every level a key draws one number per child, stretched by the child's
weight, and follows the best. A change of weights moves only the keys whose
best child changed, so data moves only into or out of the subtrees whose
weights changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import sized_side, table

#: Runs into which each shard is cut to number its rows, so no task sorts a whole shard.
RUNS_PER_SHARD = 256


class Shard(NamedTuple):
    region: int
    rack: int
    shard: int
    weight: float = 1.0


def even_tree(shards: int, racks_per_region: int = 2, shards_per_rack: int = 4) -> list[Shard]:
    """``shards`` equal shards, filling racks and regions in order."""
    return [Shard(i // (racks_per_region * shards_per_rack), i // shards_per_rack, i) for i in range(shards)]


def with_new_shard(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` and one more shard in a rack and region of its own.

    No other subtree changes its weight, so keys move into the new shard and
    nowhere else.
    """
    return [*tree, Shard(max(s.region for s in tree) + 1, max(s.rack for s in tree) + 1,
                         max(s.shard for s in tree) + 1, weight)]


def cluster_tree(shards: int, laid_out: int = 40) -> list[Shard]:
    """The tree of a cluster that began with ``laid_out`` equal shards and has ``shards`` now.

    Shards added since then have a rack and region of their own each, so every
    step from ``laid_out`` on moves keys into the new shard and nowhere else.
    """
    if shards < laid_out:
        raise ValueError(f"a cluster laid out with {laid_out} shards can't have {shards}")
    tree = even_tree(laid_out)
    for _ in range(shards - laid_out):
        tree = with_new_shard(tree)
    return tree


def _children(tree: Sequence[Shard], parent: str | None, child: str) -> dict[int, list[tuple[int, float]]]:
    found: dict[int, dict[int, float]] = {}
    for s in tree:
        below = found.setdefault(getattr(s, parent) if parent else 0, {})
        below[getattr(s, child)] = below.get(getattr(s, child), 0.0) + s.weight
    return {p: sorted(c.items()) for p, c in found.items()}


def _best(key: Column, level: str, choices: list[tuple[int, float]]) -> Column:
    """The child whose weighted draw is largest: ``ln(u) / weight`` over one hash per child."""
    draws = []
    for name, weight in choices:
        if weight > 0:
            u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(f"{level}:{name}")), 11).cast("double") + 0.5) * 2.0 ** -53
            draws.append(F.struct((F.ln(u) / F.lit(float(weight))).alias("draw"), F.lit(name).alias("name")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["name"]


def place(rows: DataFrame, key: str, tree: Sequence[Shard], name: str = "shard") -> DataFrame:
    """Add column ``name``, the shard that ``key`` descends to; a column of that name is replaced.

    All rows with an equal key, null included, share a shard. Each level is a
    column of its own, so its draws are made once per row.
    """
    rows = rows.withColumn("_region", _best(F.col(key), "region", _children(tree, None, "region")[0]))
    for level, parent in (("rack", "region"), ("shard", "rack")):
        picked = F
        for at, choices in _children(tree, parent, level).items():
            if any(weight > 0 for _, weight in choices):
                picked = picked.when(F.col(f"_{parent}") == at, _best(F.col(key), level, choices))
        rows = rows.withColumn(f"_{level}", picked)
    return rows.withColumn(name, F.col("_shard")).drop("_region", "_rack", "_shard")


def number_slots(rows: DataFrame, shard: str = "shard", order: Sequence[str] = (), runs: int = RUNS_PER_SHARD) -> DataFrame:
    """Add ``slot``: 0, 1, 2 ... without gaps within each shard.

    A shard's rows are cut into ``runs`` by hash; a run starts where the
    counts of the earlier ones end. ``rows`` should be stored, as it is read
    twice.
    """
    run = F.pmod(F.xxhash64(*order), F.lit(runs)).cast("int")
    rows = rows.withColumn("_run", run)
    before = Window.partitionBy("_at").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    starts = sized_side(
        rows.groupBy(F.col(shard).alias("_at"), F.col("_run").alias("_of")).agg(F.count(F.lit(1)).alias("_n"))
        .select("_at", "_of", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(shard, "_run").orderBy(*order)) - 1
    return (rows.withColumn("slot", within.cast("long"))
            .join(starts, (F.col(shard) == F.col("_at")) & (F.col("_run") == F.col("_of")))
            .withColumn("slot", F.col("slot") + F.col("_start")).drop("_run", "_at", "_of", "_start"))


def shard_map(spark: SparkSession, tables_dir: str, shards: int = 40, laid_out: int = 40) -> DataFrame:
    """Shard and slot of every document, and the shard it would have with one shard more.

    The key is ``doc_id`` alone: documents stay where they are when texts,
    sizes or other documents change. Null text counts as empty. Repeated rows
    share a shard and have slots of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = place(rows, "doc_id", cluster_tree(shards, laid_out))
    placed = place(placed, "doc_id", cluster_tree(shards + 1, laid_out), "grown_shard").checkpoint()
    return number_slots(placed, order=["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
