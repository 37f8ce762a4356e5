"""Mix documents of several sources so that each source contributes a wanted share of words.

The words of every source are counted first; the share a source should have
then fixes how often its documents repeat. A rate of 2.3 writes each document
twice and a third copy for 30% of them, chosen by a hash of the document, so
a rerun writes the same mix. A few long documents can hold most of a small
source, where one draw per document may miss the wanted share by far. So every
source tries several seeds and keeps the one that comes nearest to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import sized_side, table, unit_draw

WORD = r"[^\x20\x09-\x0D]+"
#: Seeds that each source tries.
SEEDS = 16


def source_targets(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3) -> DataFrame:
    """One row per source: ``mix_key``, ``mix_source_size`` and ``mix_target``, in words.

    Sources in code-point order, null last, take ``weights`` in turn. Together
    the targets equal all words there are. No target exceeds ``most_repeats``
    times its source; what such a source can't supply goes to the others by
    weight. With the sources sorted by how soon they fill up, those that fill
    are a prefix, so one pass over the running sums finds them.
    """
    sizes = docs.groupBy(F.col("source").alias("mix_key")).agg(
        F.coalesce(F.sum(F.regexp_count("text", F.lit(WORD))), F.lit(0)).cast("long").alias("mix_source_size"))
    place = F.row_number().over(Window.orderBy(F.col("mix_key").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    everything = Window.orderBy("fills_at", F.col("mix_key").asc_nulls_last())
    earlier = everything.rowsBetween(Window.unboundedPreceding, -1)
    onward = everything.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    filled = (
        sizes.withColumn("weight", F.get(cycle, (place % len(weights)).cast("int")))
        .withColumn("most", F.lit(float(most_repeats)) * F.col("mix_source_size"))
        .withColumn("fills_at", F.col("most") / F.col("weight"))
        .withColumn("level", (F.sum("mix_source_size").over(whole) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
                    / F.sum("weight").over(onward))
        .withColumn("open_level", F.when(F.col("fills_at") > F.col("level"), F.col("level")))
        .withColumn("open_level", F.first("open_level", ignorenulls=True).over(whole))
    )
    return filled.select("mix_key", "mix_source_size", F.when(
        F.col("fills_at") <= F.col("level"), F.col("most")
    ).otherwise(F.col("weight") * F.col("open_level")).alias("mix_target"))


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")


def _rate() -> Column:
    return F.when(F.col("mix_source_size") > 0, F.col("mix_target") / F.col("mix_source_size")).otherwise(0.0)


def _nearest_seeds(docs: DataFrame, targets: DataFrame, seed: int) -> DataFrame:
    """``targets`` with ``mix_seed``, the seed whose extra copies bring the source nearest to its target.

    All seeds are tried in one pass that keeps a sum for each of them.
    """
    known = docs.join(targets, docs["source"].eqNullSafe(targets["mix_key"])).select(
        *targets.columns, _size().alias("size"), F.xxhash64("doc_id", "text").alias("document"), (_rate() - F.floor(_rate())).alias("chance"))
    extra = [F.sum((unit_draw("document", seed=seed + i) < F.col("chance")).cast("long") * F.col("size")).alias(f"extra_{i}")
             for i in range(SEEDS)]
    wanted = F.col("mix_target") - F.floor(_rate()) * F.col("mix_source_size")
    misses = F.array(*[F.struct(F.abs(F.col(f"extra_{i}") - wanted).alias("miss"), F.lit(seed + i).alias("seed")) for i in range(SEEDS)])
    return known.groupBy(*targets.columns).agg(*extra).select(*targets.columns, F.array_min(misses)["seed"].alias("mix_seed"))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3, seed: int = 17) -> DataFrame:
    """``docs`` with the number of times each document enters the mix.

    Adds ``mix_size`` (words), ``mix_source_size``, ``mix_target`` and
    ``mix_copies``; columns of those names are replaced. Null text has no
    words. Null is a source like any other. Repeated rows get the same number
    of copies; an empty table stays empty.
    """
    own = ["mix_size", "mix_key", "mix_source_size", "mix_target", "mix_copies", "mix_seed"]
    docs = docs.drop(*own)
    targets = sized_side(source_targets(docs, weights, most_repeats))
    targets = sized_side(_nearest_seeds(docs, targets, seed))
    extra = unit_draw(F.xxhash64("doc_id", "text"), seed=F.col("mix_seed")) < _rate() - F.floor(_rate())
    return (
        docs.join(targets, docs["source"].eqNullSafe(targets["mix_key"]))
        .withColumn("mix_size", _size()).withColumn("mix_copies", F.floor(_rate()) + extra.cast("long"))
        .drop("mix_key", "mix_seed")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most_repeats: float = 3, seed: int = 17) -> DataFrame:
    """The mixed documents themselves: the columns of ``docs``, each row as often as the mix takes it."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    planned = plan_mix(rows, weights, most_repeats, seed)
    return planned.select(F.explode(F.array_repeat("row", F.col("mix_copies").cast("int"))).alias("row")).select("row.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of every document, with the totals of its source."""
    return plan_mix(table(spark, tables_dir, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))
