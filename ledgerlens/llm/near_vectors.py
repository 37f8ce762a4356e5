"""Near duplicates among embedding vectors of one label.

Spherical k-means, fitted on a bounded sample, puts every vector in the cell
of its nearest centre. Vectors are compared within cells by blocked matrix
products in double precision. A vector close to the border of a lower cell is
compared there too, or a pair that a border parts would be missed. Equal
vectors are compared once and counted as often as they occur.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shared import connected, paired_blocks, table, unit_draw

#: Vectors that the centres are fitted on, about.
SAMPLE = 20_000
#: Vectors for each cell, and the most cells; larger cells only mean more blocks.
PER_CELL, MOST_CELLS = 500, 1024
BLOCK = 2048


def fit_centres(vectors: np.ndarray, cells: int, rounds: int = 8, seed: int = 3) -> np.ndarray:
    """Spherical k-means on rows of length one."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:cells]]
    for _ in range(rounds):
        nearest = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.where(lengths > 0, lengths, 1), centres)
    return centres


def _unit_rows(lists: pa.Array) -> np.ndarray:
    """Vectors of equal dimension as rows of length one, in double precision."""
    rows = np.asarray(lists.flatten(), np.float64).reshape(len(lists), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(distinct: DataFrame, count: int, threshold: float) -> Callable:
    """A function that gives the cell of each vector, and then the lower cells that may hold a vector it links to.

    Vectors of length one with a cosine of ``threshold`` lie sqrt(2 - 2 * threshold)
    apart, so no link reaches a cell whose border is further away.
    """
    border = max(0.0, 2 - 2 * threshold) ** 0.5 + 1e-6
    spark = distinct.sparkSession
    sample = distinct.where(unit_draw("node", seed=1) < min(1.0, SAMPLE / max(1, count))).select("dims", "embedding").toArrow()
    centres = {}
    for dims in set(sample["dims"].to_pylist()):
        rows = _unit_rows(sample.filter(pa.compute.equal(sample["dims"], dims))["embedding"].combine_chunks())
        centres[dims] = fit_centres(rows, min(len(rows), MOST_CELLS, count // PER_CELL + 1))
    shared = spark.sparkContext.broadcast(centres)

    @F.arrow_udf("array<int>")
    def cells(vectors: pa.Array) -> pa.Array:
        found = []
        for vector in vectors:
            middle = shared.value.get(len(vector))
            if middle is None:
                found.append([0])
                continue
            close = middle @ _unit_rows(pa.array([vector.as_py()]))[0]
            home = int(close.argmax())
            lower = np.flatnonzero(close[home] - close[:home] <= border * np.linalg.norm(middle[home] - middle[:home], axis=1))
            found.append([home, *lower.tolist()])
        return pa.array(found, pa.list_(pa.int32()))

    return cells


def _compare(threshold: float) -> Callable[[pa.Table], pa.Table]:
    def compared(rows: pa.Table) -> pa.Table:
        """Links of one pair of blocks: for each vector their number and the least vector it is joined to."""
        node, copies, side, guest = (np.asarray(rows[c]) for c in ("node", "copies", "side", "guest"))
        unit = _unit_rows(rows["embedding"].combine_chunks())
        left = np.flatnonzero(side != 1)
        right = np.flatnonzero(side != 0)
        near = unit[left] @ unit[right].T >= threshold
        near &= ~(guest[left][:, None] & guest[right][None])
        near &= left[:, None] != right[None]
        links = np.zeros(len(node), np.int64)
        links[left] += near @ copies[right]
        if not (side == 2).all():  # two different blocks; a block against itself has each pair twice
            links[right] += near.T @ copies[left]
        near = near[near.any(axis=1)], left[near.any(axis=1)]
        low, before = node.copy(), None
        while before is None or (low != before).any():
            before = low.copy()
            for joined, at in zip(near[0], near[1]):
                group = np.append(right[joined], at)
                low[group] = low[group].min()
        linked = links > 0
        return pa.table({"node": node[linked], "links": links[linked], "low": low[linked]})
    return compared


def near_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` per row of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    Vectors link if their labels and dimensions are equal and their cosine is
    at least ``threshold``. Null labels, null or zero vectors and vectors with
    null or non-finite components link with nothing. ``component_id`` is the
    smallest ``vec_id`` reachable; that vector represents the group.
    """
    sound = F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    named = vectors.select("vec_id", "embedding", "label").withColumn("node", F.when(sound, F.xxhash64("label", "embedding")))
    distinct = (named.where("node is not null").groupBy("node")
                .agg(F.min("vec_id").alias("least"), F.count(F.lit(1)).alias("copies"),
                     F.first("label").alias("label"), F.first("embedding").alias("embedding"))
                .withColumn("dims", F.size("embedding")).checkpoint())
    count = distinct.count()
    if not count:
        return named.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    cells = distinct.withColumn("cells", _cells(distinct, count, threshold)("embedding"))
    placed = cells.select("node", "copies", "label", "dims", "embedding", F.posexplode("cells").alias("place", "cell"))
    placed = placed.withColumn("guest", F.col("place") > 0).drop("place").checkpoint()
    key = ["label", "dims", "cell"]
    met = (paired_blocks(placed, key, "node", BLOCK).groupBy(*key, "first", "second")
           .applyInArrow(_compare(threshold), "node long, links long, low long").checkpoint())

    parts = connected(met.select(F.col("node").alias("a"), F.col("low").alias("b")))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    groups = (distinct.select("node", "least", "copies").join(links, "node", "left").join(parts, "node", "left")
              .withColumn("component", F.coalesce("component", "node")).checkpoint())
    least = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    groups = groups.join(least, "component").select(
        F.col("node").alias("_node"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return (named.select("vec_id", "node").join(groups, F.col("node") == F.col("_node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, group and representative of every stored embedding."""
    return near_vectors(table(spark, tables_dir, "embeddings"))
