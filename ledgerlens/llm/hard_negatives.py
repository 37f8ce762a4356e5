"""Hard negatives for contrastive training: vectors of another label that score almost as high as a true match.

Every vector is stored as a few one-bit codes: it is rotated, its signs are
kept with the scale at which they align best with it, and what they leave over
is rotated and coded again. For a given anchor, popcounts of the codes
estimate a vector's inner product, and the length of the last remainder bounds
the error (Cauchy-Schwarz). Only vectors whose interval can still reach the
anchor's best are scored, in integers, so the result is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.session import run_scoped_path

#: One-bit codes for each vector, and bits to which an anchor is rounded before it meets them.
CODES, BITS = 4, 8
#: Bytes of anchor vectors that are sought together; more anchors mean more passes over the stored codes.
ANCHOR_BYTES = 1 << 24
STORED = "vec_id long, label {label}, dims int, vector binary, codes binary, scales binary, rest double"


class Stored(NamedTuple):
    """Rows of equal dimension, with their codes (rows, codes, words) and the scale of each code."""
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    rest: np.ndarray


class Anchor:
    """One anchor, rotated and rounded to bit planes that popcounts can use."""

    def __init__(self, vec_id: int, label: object, vector: np.ndarray):
        self.vec_id, self.label, self.vector = vec_id, label, vector
        turned, planes, self.low, self.step, self.error = vector.astype(np.float64), [], [], [], []
        self.length = np.linalg.norm(turned)
        for turn in rotations(len(vector)):
            turned = turned @ turn
            low = turned.min(initial=0.0)
            step = (turned.max(initial=0.0) - low) / (2 ** BITS - 1) or 1.0
            units = np.rint((turned - low) / step).astype(np.uint8)
            planes.append([packed(units >> bit & 1) for bit in range(BITS)])
            self.low.append(low)
            self.step.append(step)
            self.error.append(np.linalg.norm(turned - low - step * units) * len(vector) ** 0.5)
        self.planes = np.array(planes, np.uint64)  # codes, bits, words
        self.whole = np.bitwise_count(self.planes).sum(axis=2) @ 2.0 ** np.arange(BITS)

    def bounds(self, rows: Stored) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that each row can have with the anchor."""
        low, step, dims = np.array(self.low), np.array(self.step), len(self.vector)
        common = np.bitwise_count(rows.codes[:, :, None] & self.planes).sum(axis=3, dtype=np.uint32)
        common = common @ 2.0 ** np.arange(BITS)
        ones = np.bitwise_count(rows.codes).sum(axis=2, dtype=np.uint32)
        signed = low * (2.0 * ones - dims) + step * (2.0 * common - self.whole)
        middle = (rows.scales * signed).sum(axis=1)
        reach = rows.rest * self.length + rows.scales @ np.array(self.error)
        reach = reach * (1 + 1e-6) + np.abs(middle) * 1e-6 + 1
        return middle - reach, middle + reach


@lru_cache(maxsize=8)
def rotations(dims: int) -> list[np.ndarray]:
    """The same random rotations in every task."""
    draws = np.random.default_rng(11)
    return [np.linalg.qr(draws.normal(size=(dims, dims)))[0] for _ in range(CODES)]


def packed(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis as 64-bit words."""
    pad = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.packbits(np.pad(bits, pad).astype(bool), axis=-1).view(np.uint64)


def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Integer components, codes, scales and the length of the remainder of every vector."""
    for batch in batches:
        sizes = np.asarray(batch["embedding"].value_lengths())
        for dims in np.unique(sizes).tolist():
            rows = batch.take(pa.array(np.flatnonzero(sizes == dims)))
            vectors = np.floor(256 * np.asarray(rows["embedding"].flatten(), np.float64)).reshape(len(rows), dims)
            rest, codes, scales = vectors, [], []
            for turn in rotations(dims):
                rest = rest @ turn
                scale = np.abs(rest).sum(axis=1) / max(1, dims)
                codes.append(packed(rest >= 0))
                scales.append(scale)
                rest = rest - scale[:, None] * np.where(rest >= 0, 1, -1)
            whole = vectors.astype(np.int64)
            coded, scaled = np.stack(codes, axis=1), np.stack(scales, axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows["vec_id"], rows["label"], pa.array(np.full(len(rows), dims, np.int32)),
                 *(pa.array([r.tobytes() for r in part], pa.binary()) for part in (whole, coded, scaled)),
                 pa.array(np.linalg.norm(rest, axis=1))],
                ["vec_id", "label", "dims", "vector", "codes", "scales", "rest"])


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[Stored]:
    for batch in batches:
        sizes = np.asarray(batch["dims"])
        for dims in np.unique(sizes).tolist():
            rows = batch.take(pa.array(np.flatnonzero(sizes == dims)))

            def numbers(name: str, kind: type, *shape: int) -> np.ndarray:
                return np.frombuffer(b"".join(rows[name].to_pylist()), kind).reshape(len(rows), *shape)
            yield Stored(np.asarray(rows["vec_id"]), np.array(rows["label"].to_pylist()), numbers("vector", np.int64, dims),
                         numbers("codes", np.uint64, CODES, -(-dims // 64)), numbers("scales", np.float64, CODES), np.asarray(rows["rest"]))


class Best:
    """The ``k`` best rows so far with scores in a range: higher scores first, then smaller ids; an id counts once."""

    def __init__(self, k: int, least: int = -(1 << 62), most: int = 1 << 62):
        self.k, self.least, self.most = k, least, most
        self.ids = self.scores = np.empty(0, np.int64)

    def floor(self) -> int:
        return self.scores[-1] if len(self.ids) == self.k else self.least

    def candidates(self, low: np.ndarray, high: np.ndarray, distinct: bool) -> np.ndarray:
        """Rows whose interval can still bring them among the best."""
        floor = self.floor()
        if distinct and len(self.ids) < self.k:
            sure = low[(low >= self.least) & (high <= self.most)]
            if len(sure) >= self.k:
                floor = max(floor, np.partition(sure, -self.k)[-self.k])
        return (high >= floor) & (low <= self.most)

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        fit = (scores >= self.floor()) & (scores <= self.most)
        if fit.any():
            ids, scores = np.append(self.ids, ids[fit]), np.append(self.scores, scores[fit])
            order = np.lexsort((ids, -scores))
            order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:self.k]]
            self.ids, self.scores = ids[order], scores[order]


def _search(shared, same_label: bool) -> Callable:
    """Find for each anchor, in each of its ranges, the best rows of this task: of its own label or of all others."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [(Anchor(*anchor), [Best(*r) for r in ranges]) for anchor, ranges in shared.value]
        for rows in _decoded(batches):
            distinct = len(np.unique(rows.ids)) == len(rows.ids)
            for anchor, best in asked:
                if len(anchor.vector) != rows.vectors.shape[1]:
                    continue
                fit = np.flatnonzero((rows.labels == anchor.label) & (rows.ids != anchor.vec_id) if same_label else rows.labels != anchor.label)
                some = Stored(*(part[fit] for part in rows)) if same_label else rows
                low, high = anchor.bounds(some)
                if not same_label:
                    low, high = low[fit], high[fit]
                able = fit[np.logical_or.reduce([b.candidates(low, high, distinct) for b in best])]
                scores = rows.vectors[able] @ anchor.vector
                for b in best:
                    b.add(rows.ids[able], scores)
        for anchor, best in asked:
            for place, b in enumerate(best):
                if len(b.ids):
                    yield pa.RecordBatch.from_pydict({
                        "anchor_id": np.full(len(b.ids), anchor.vec_id), "place": np.full(len(b.ids), place, np.int32), "vec_id": b.ids, "score": b.scores})
    return searched


def _best(stored: DataFrame, asked: list, same_label: bool, k: int) -> DataFrame:
    """``(anchor_id, place, vec_id, score, rank)``: the best ``k`` rows of all tasks for each range of each anchor."""
    shared = stored.sparkSession.sparkContext.broadcast(asked)
    found = (stored.mapInArrow(_search(shared, same_label), "anchor_id long, place int, vec_id long, score long")
             .repartition("anchor_id").groupBy("anchor_id", "place", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)`` for rows ``(vec_id, embedding, label)``.

    A score is the inner product of two vectors whose components are
    ``floor(256 * x)``. The positives of an anchor are its best other rows of
    the same label. The negatives of each positive are the best rows of other
    labels whose score is between ``least_percent`` and ``most_percent`` of the
    positive's. Equal scores rank by smaller ``vec_id``.

    Rows without id or label take no part, nor do vectors that are null or
    hold null or non-finite components. Only vectors of equal length meet. An
    id that occurs more than once counts once, with its best score; as an
    anchor, with its least vector. Scores must fit in a long.
    """
    spark = vectors.sparkSession
    sound = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    sound = sound.select(F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    stored = sound.mapInArrow(encode, STORED.format(label=sound.schema["label"].dataType.simpleString())).checkpoint()
    anchors = stored.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*").checkpoint()
    size = anchors.agg(F.sum(F.octet_length("vector") + 64)).first()[0] or 0
    passes = int(size // ANCHOR_BYTES) + 1
    path = run_scoped_path(spark, "hard_negatives")
    for part in range(passes):
        rows = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == part).toArrow().to_pylist()
        named = {r["vec_id"]: (r["vec_id"], r["label"], np.frombuffer(r["vector"], np.int64)) for r in rows}
        true = _best(stored, [(a, [(positives,)]) for a in named.values()], True, positives)
        true = true.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
        ranges = {}
        for r in true.orderBy("anchor_id", "place").toArrow().to_pylist():
            score = r["positive_score"]
            ranges.setdefault(r["anchor_id"], []).append((negatives, -(-least_percent * score // 100), most_percent * score // 100))
        found = _best(stored, [(named[a], own) for a, own in ranges.items()], False, negatives)
        found.join(true, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
        ).write.mode("append").parquet(path)
    return spark.read.parquet(path)
