"""What each of several document filters removes in every order in which they could run.

Four filters look at a text alone; the fifth drops texts that an earlier
document has word for word. A counting sketch of all texts clears those that
are certainly unique, so only possible repeats are shuffled and compared in
full. Documents are then counted by the set of filters that they fail, and
everything the report says about an order of filters follows from these counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shared import sized_side, table

SPACES = r"[\x20\x09-\x0D]+"
FILTERS = "ABCDE"
#: Cells of the sketch for each document, cells that a text is counted in, and documents that share one sketch.
CELLS, PROBES, TOGETHER = 8, 2, 1 << 23
_PIECE = 1 << 16


def text_faults(text: Column) -> Column:
    """Letters of the filters that a text fails by itself.

    A: fewer than 200 words. B: fewer than half of its words are distinct.
    C: more than 3% of its characters are A-Z. D: it holds one of ``#$%&*|``.
    """
    words = F.filter(F.split(text, SPACES), lambda w: w != "")
    size, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = {"A": size < 200, "B": 100 * distinct < 50 * size, "C": 100 * capitals > 3 * F.length(text), "D": text.rlike("[#$%&*|]")}
    return F.concat(*(F.when(c, name).otherwise("") for name, c in fails.items()))


def _spots(hashes: np.ndarray, cells: int) -> list[np.ndarray]:
    """The cells in which a text is counted."""
    low, high = hashes & np.uint64(0xFFFFFFFF), hashes >> np.uint64(32)
    return [((low + np.uint64(n) * (high | np.uint64(1))) % np.uint64(cells)).astype(np.int64) for n in range(PROBES)]


def _counted(cells: int) -> Callable:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """This task's counts, 0 to 2 in each cell, in pieces; pieces without a text are left out."""
        counts = np.zeros(-(-cells // _PIECE) * _PIECE, np.uint8)
        for batch in batches:
            for spots in _spots(np.asarray(batch["hash"]).view(np.uint64), cells):
                counts = np.minimum(counts + np.minimum(np.bincount(spots, minlength=len(counts)), 2), 2).astype(np.uint8)
        pieces = counts.reshape(-1, _PIECE)
        used = np.flatnonzero(pieces.any(axis=1))
        yield pa.RecordBatch.from_pydict({"piece": used.astype(np.int32), "counts": pa.array([pieces[i].tobytes() for i in used], pa.binary())})
    return sketch


def _merged(pieces: pa.Table) -> pa.Table:
    """Add the counts of all tasks for one piece; one bit per cell remains: whether two texts or more fell there."""
    total = np.zeros(_PIECE, np.uint8)
    for counts in pieces["counts"]:
        total = np.minimum(total + np.frombuffer(counts.as_py(), np.uint8), 2)
    return pa.table({"piece": pieces["piece"][:1], "shared": pa.array([np.packbits(total == 2).tobytes()], pa.binary())})


def _repeated(sketch, cells: int) -> Callable:
    @F.arrow_udf("boolean")
    def repeated(hashes: pa.Array) -> pa.Array:
        spots = _spots(np.asarray(hashes).view(np.uint64), cells)
        return pa.array(np.logical_and.reduce([sketch.value[s >> 3] >> (7 - (s & 7)).astype(np.uint8) & 1 for s in spots]).astype(bool))
    return repeated


def possible_repeats(hashed: DataFrame) -> DataFrame:
    """The rows of ``hashed`` whose ``hash`` may occur in another row too; rows left out are certainly unique.

    Each sketch serves a share of the hash values, about ``TOGETHER`` rows, so
    its size is bounded and it clears as many rows for a large table as for a
    small one.
    """
    spark, rows = hashed.sparkSession, hashed.count()
    shares = rows // TOGETHER + 1
    cells = CELLS * (rows // shares + 1)
    found = None
    for share in range(shares):
        own = hashed.where(F.pmod(F.xxhash64("hash"), F.lit(shares)) == share)
        merged = own.select("hash").mapInArrow(_counted(cells), "piece int, counts binary").groupBy("piece").applyInArrow(_merged, "piece int, shared binary").toArrow()
        bits = np.zeros((-(-cells // _PIECE), _PIECE // 8), np.uint8)
        for piece, shared in zip(merged["piece"].to_pylist(), merged["shared"].to_pylist()):
            bits[piece] = np.frombuffer(shared, np.uint8)
        sketch = spark.sparkContext.broadcast(bits.reshape(-1))
        own = own.where(_repeated(sketch, cells)("hash"))
        found = own if found is None else found.unionByName(own)
    return found


def document_faults(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, fails)``: the language of each document, and the letters of the filters that it fails.

    E: its text is that of a document with a smaller id. Null texts are empty,
    and so equal to each other. Documents without an id never fail E.
    """
    text = F.coalesce("text", F.lit(""))
    flagged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_faults(text).alias("fails"), F.xxhash64(text).alias("hash")).checkpoint()
    doubtful = possible_repeats(flagged.where("doc_id is not null").select("doc_id", "hash"))
    named = sized_side(doubtful.select(F.col("doc_id").alias("id"), F.col("hash").alias("sum")).distinct())
    texts = docs.select("doc_id", text.alias("text"))
    full = texts.join(named, (texts["doc_id"] == named["id"]) & (F.xxhash64("text") == named["sum"]), "left_semi")
    first = full.groupBy("text").agg(F.min("doc_id").alias("id")).select("id", F.xxhash64("text").alias("sum")).distinct()
    later = named.join(first, ["id", "sum"], "left_anti").withColumn("later", F.lit("E"))
    return flagged.join(later, (flagged["doc_id"] == later["id"]) & (flagged["hash"] == later["sum"]), "left").select(
        "doc_id", "part", F.concat("fails", F.coalesce("later", F.lit(""))).alias("fails"))


def filter_orders(faults: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per ``part``, order of the filters and step, from ``document_faults`` and ``labels`` (``doc_id``, ``quality``, ``toxic``).

    ``kept`` documents remain after the step and ``removed`` ones go in it.
    ``redundant`` ones fail its filter but went earlier, ``unique_fails`` fail
    no other. ``good_lost`` and ``toxic_lost`` are removed documents with
    ``quality`` or ``toxic`` 1, and ``shapley`` is what the filter removes,
    summed over all orders. A document counts as labelled if any of its labels
    says so.
    """
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"), F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    joined = faults.join(marks, faults["doc_id"] == marks["id"], "left")
    counts = joined.groupBy("part", "fails").agg(F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("sets"))

    orders = F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))
    steps = parts.select("part", "sets", F.explode(orders).alias("filter_order")).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = steps.withColumns({"own": F.expr("substring(filter_order, step, 1)"), "before": F.expr("substring(filter_order, 1, step - 1)")})

    def total(of: str, where: Callable[[Column], Column], share: Callable[[Column], Column] = lambda s: F.lit(1)) -> Column:
        return F.aggregate("sets", F.lit(0).cast("long"), lambda sum_, s: sum_ + F.when(where(s["fails"]), s[of] * share(s["fails"])).otherwise(0))

    own = lambda fails: fails.contains(F.col("own"))
    passed = lambda fails: F.call_function("translate", fails, F.col("before"), F.lit("")) == fails
    here = lambda fails: own(fails) & passed(fails)
    first = lambda fails: (F.lit(factorial(len(FILTERS))) / F.length(fails)).cast("long")  # orders in which one of these filters comes before the others
    return steps.select(
        "part", "filter_order", "step", total("n", lambda f: passed(f) & ~own(f)).alias("kept"), total("n", here).alias("removed"),
        total("n", lambda f: own(f) & ~passed(f)).alias("redundant"), total("n", lambda f: f == F.col("own")).alias("unique_fails"),
        total("good", here).alias("good_lost"), total("toxic", here).alias("toxic_lost"), total("n", own, first).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit of all orders of the five filters over the stored documents, per language."""
    return filter_orders(document_faults(table(spark, tables_dir, "documents")), table(spark, tables_dir, "labels"))
