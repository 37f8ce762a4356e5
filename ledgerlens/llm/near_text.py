"""Exact join of documents whose sets of five-word shingles overlap by at least 80%.

The universe of shingles is cut into segments by hash. Two sets that differ in
at most H shingles agree in all but H of the segments, so among more than H
segments they share one whole. Every document is therefore filed under the
content of each segment, and only documents filed together are compared.

- How many segments are needed grows with the size of the sets, so there is
  one cutting per band of sizes. A document files under its own band and, if a
  smaller partner may lie there, under the band below.
- Sets so small that they may differ in one shingle only aren't cut; they file
  under the whole set and under each set that lacks one shingle, which costs
  less than segments of one or two shingles that many documents share.
- There are more segments than needed. The spare ones let a document do
  without its empty segments and without contents that very many documents
  share. A document that can't do without them is compared across those large
  groups too, after the groups have been linked through one member each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import bound_batches, connected, paired_blocks, sized_side, table
from ledgerlens.llm.shingles import chunks, mix, shingle_sets

#: Documents under one segment content up to which all pairs are compared.
SMALL_GROUP = 8
#: Members of a larger group that are compared with as many others at a time.
CROWD_BLOCK = 2048
#: Filed entries that one task sorts, about.
ENTRIES_PER_TASK = 500_000
#: A text of which there are more copies than this share of all documents is filed once.
COMMON_SHARE = 1e-4
#: Least sizes of the bands. A partner is at most a quarter larger, so it lies in the same band or the next.
BANDS = [4, 8]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 25 // 16)
_EDGES = np.array(BANDS)
#: Segments per band: H + 1 and the spare ones. H is a quarter of the smaller set, as union and overlap bound it.
_SEGMENTS = np.array([0] + [(h := (top - 1) // 4) + h // 5 + 4 for top in BANDS[2:]] + [0])


def _node(found: np.ndarray) -> int:
    """A number for the whole set."""
    return int(mix(mix(found.sum(keepdims=True, dtype=np.uint64)) + np.uint64(len(found))).view(np.int64)[0])


def _parity(found: np.ndarray) -> bytes:
    """One bit per hash slot, set if an odd number of shingles falls there; two to four slots per shingle."""
    slots = max(64, 1 << (2 * len(found)).bit_length())
    return np.packbits(np.bincount((found & np.uint64(slots - 1)).astype(np.int64), minlength=slots).astype(np.uint8) & 1,
                       bitorder="little").tobytes()


def _least_difference(a: bytes, b: bytes) -> int:
    """Shingles that two sets surely don't share: slots of different parity, with the finer slots folded onto the coarser."""
    x, y = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(x ^ np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)).sum())


def shingle_table(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, n_shingles, node, parity)`` per row of ``docs``.

    Documents with equal sets share ``node``; without words it is null.
    """
    @F.arrow_udf("n long, node long, parity binary")
    def measured(texts: pa.Array) -> pa.Array:
        found = [(len(s), _node(s), _parity(s)) if len(s) else (0, None, None) for s in shingle_sets(t.as_py() for t in texts)]
        return pa.StructArray.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in
                                           enumerate((pa.int64(), pa.int64(), pa.binary()))], ["n", "node", "parity"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), measured("text").alias("s")).select(
        "doc_id", "text_hash", F.col("s.n").alias("n_shingles"), "s.node", "s.parity")


def _filings(found: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
    """``(band, spare segments, hashes to file under)`` of one set."""
    n = len(found)
    own = int(np.searchsorted(_EDGES, n, side="right")) - 1
    scattered = mix(found ^ np.uint64(0x5851F42D4C957F2D))
    for band in (own - 1, own):
        if band < 0 or band < own and 4 * n > 5 * (BANDS[own] - 1):
            continue
        if band == 0:
            whole = scattered.sum(dtype=np.uint64)
            yield 0, 0, mix(np.append(whole - scattered, whole))
            continue
        count = int(_SEGMENTS[band])
        segment = (scattered % np.uint64(count)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        first = np.flatnonzero(np.diff(segment[order], prepend=-1))
        content = np.add.reduceat(found[order], first)
        names = segment[order][first]
        differ = n // 4 if band == own else (n + BANDS[own] - 1) // 9
        spare = len(first) - differ - 1
        if spare < 0:
            empty = np.setdiff1d(np.arange(count), names)
            names, content = np.append(names, empty), np.append(content, np.zeros(len(empty), np.uint64))
        yield band, spare, mix(content + mix(names.astype(np.uint64) + np.uint64(band << 32)))


def _tasks_by_band(owners: DataFrame) -> np.ndarray:
    """The first task of every band, and after them the number of all tasks.

    Documents meet within a band only. With tasks of its own for each band, in
    proportion to the shingles there, a document's entries go to few tasks
    however many there are in all.
    """
    band = F.size(F.filter(F.lit(BANDS), lambda least: least <= F.col("n"))) - 1
    held = np.zeros(len(BANDS) + 1)
    for at, shingles in owners.groupBy(band.alias("band")).agg(F.sum("n")).where("band >= 0").collect():
        held[at] = shingles
    filed = held[:-1] + held[1:] / 2
    least = int(owners.sparkSession.conf.get("spark.sql.shuffle.partitions")) * filed / max(1.0, filed.sum())
    tasks = np.ceil(np.maximum(least, filed / (2 * ENTRIES_PER_TASK))).astype(np.int64)
    return np.concatenate([[0], np.cumsum(np.maximum(1, tasks))])


def _file(docs: DataFrame, first_task: np.ndarray, common: dict[int, int | None]) -> DataFrame:
    """Rows ``(task, node, tag, entry)``: what a document files under, dealt to the tasks of the band by hash.

    ``tag`` holds the band and how many large groups are too many for the document.
    There is one row per entry, so their number doesn't depend on that of the tasks.
    """
    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _parts(batches):
            rows = [(np.empty(0, np.uint64), 0, 0, 0, 1)]
            for doc, found in zip(ids, shingle_sets(texts)):
                node = _node(found) if len(found) >= BANDS[0] else None
                if node is None or common.get(node, doc) != doc:
                    continue
                for band, spare, hashes in _filings(found):
                    start, end = first_task[band:band + 2].tolist()
                    rows.append((hashes, node, band << 20 | min(max(0, spare + 1), 0xFFFFF), start, end - start))
            hashes, *others = zip(*rows)
            node, tag, start, tasks = (np.repeat(np.array(x, np.int64), [len(h) for h in hashes]) for x in others)
            hashes = np.concatenate(hashes)
            task = start + ((hashes >> np.uint64(32)) % tasks.astype(np.uint64)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"task": task.astype(np.int32), "node": node, "tag": tag.astype(np.int32),
                                              "entry": hashes.astype(np.uint32).view(np.int32)})

    return docs.select("doc_id", "text").mapInArrow(filed, "task int, node long, tag int, entry int")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str | None]]]:
    """Ids and texts of a few documents at a time, which bounds what a task holds."""
    for batch in batches:
        ids, at = batch.column(0).to_pylist(), 0
        for texts in chunks(t.as_py() for t in batch["text"]):
            yield ids[at:at + len(texts)], texts
            at += len(texts)


def _batch(rows: list[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _meet(rows: pa.Table) -> pa.Table:
    """Documents filed under the same entry.

    Small groups give all their pairs ``(a, b)``. Larger ones link every member
    to the least one and list the membership as well, in ``spot``, ``tag``.
    """
    tags, nodes = np.asarray(rows["tag"]), np.asarray(rows["node"])
    keys = np.asarray(rows["entry"]).view(np.uint32).astype(np.int64) | (tags.astype(np.int64) >> 20) << 32
    row = np.argsort(keys, kind="stable")
    keys = keys[row]
    again = np.flatnonzero((keys[1:] == keys[:-1]))
    shared = np.unique(np.concatenate([again, again + 1]))
    keys, row = keys[shared], row[shared]
    order = np.lexsort((nodes[row], keys))
    keys, row = keys[order], row[order]
    node = nodes[row]
    fresh = np.concatenate([[True], (keys[1:] != keys[:-1]) | (node[1:] != node[:-1])]) if len(keys) else np.empty(0, bool)
    keys, row, node = keys[fresh], row[fresh], node[fresh]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    members = np.diff(np.append(first, len(keys)))
    place = np.arange(len(keys)) - np.repeat(first, members)
    large = np.repeat(members > SMALL_GROUP, members)
    pairs = [np.empty((0, 2), np.int64)]
    for back in range(1, SMALL_GROUP):
        at = np.flatnonzero((place >= back) & ~large)
        pairs.append(np.stack([node[at - back], node[at]], 1))
    at = np.flatnonzero(large & (place > 0))
    pairs.append(np.stack([node[(np.arange(len(keys)) - place)[at]], node[at]], 1))
    found = np.unique(np.concatenate(pairs), axis=0)
    crowd = np.flatnonzero(large)
    task = int(rows["task"][0].as_py()) << 40
    return pa.table({
        "a": pa.concat_arrays([pa.array(found[:, 0]), pa.array(node[crowd])]),
        "b": pa.concat_arrays([pa.array(found[:, 1]), pa.nulls(len(crowd), pa.int64())]),
        "spot": pa.concat_arrays([pa.nulls(len(found), pa.int64()), pa.array(keys[crowd] | task)]),
        "tag": pa.concat_arrays([pa.nulls(len(found), pa.int32()), pa.array(tags[row[crowd]], pa.int32())])})


def _tightest(crowds: DataFrame) -> DataFrame:
    """The memberships ``(a, spot)`` in large groups that have to be searched.

    A partner that isn't found otherwise shares more large groups than the
    document can spare. So the document may leave out as many as it can
    spare; it leaves out its largest. Of the groups that two partners share
    neither leaves out the smallest.
    """
    sizes = crowds.groupBy("spot").agg(F.count(F.lit(1)).alias("size"))
    own = Window.partitionBy("a", "tag")
    return (crowds.join(sizes, "spot").withColumn("place", F.row_number().over(own.orderBy("size", "spot")))
            .withColumn("all", F.count(F.lit(1)).over(own))
            .where("place <= all - greatest(0, (tag & 1048575) - 1)").select("a", "spot").distinct())


def _across(rows: pa.Table) -> pa.Table:
    """Pairs from different components in two blocks of a large group that may overlap enough (see ``_possible``)."""
    node, part, n, side = (np.asarray(rows[c]) for c in ("a", "a_part", "n", "side"))
    slots = [np.frombuffer(p, np.uint64) for p in rows["parity"].to_pylist()]
    width = min(map(len, slots))
    slots = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in slots])
    right = np.flatnonzero(side != 0)
    pairs = [np.empty((0, 2), np.int64)]
    for i in np.flatnonzero(side != 1):
        other = right[(part[right] != part[i]) & (5 * n[right] >= 4 * n[i]) & (4 * n[right] <= 5 * n[i])]
        apart = np.bitwise_count(slots[other] ^ slots[i]).sum(axis=1, dtype=np.int64)
        other = node[other[9 * apart <= n[other] + n[i]]]
        pairs.append(np.stack([np.minimum(other, node[i]), np.maximum(other, node[i])], 1))
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def _possible(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    """Drop the ``pairs`` that can't overlap enough, going by the sizes and parities of their sets; none that can is lost."""
    @F.arrow_udf("boolean")
    def near(n: pa.Array, left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([9 * _least_difference(a.as_py(), b.as_py()) <= total.as_py() for total, a, b in zip(n, left, right)], pa.bool_())

    left = sizes.select(F.col("node").alias("a"), F.col("n").alias("a_n"), F.col("parity").alias("a_parity"))
    right = sizes.select(F.col("node").alias("b"), F.col("n").alias("b_n"), F.col("parity").alias("b_parity"))
    return (pairs.join(left, "a").join(right, "b").where("5 * a_n >= 4 * b_n and 5 * b_n >= 4 * a_n")
            .where(near(F.col("a_n") + F.col("b_n"), "a_parity", "b_parity")).select("a", "b").checkpoint())


def _linked(pairs: DataFrame, docs: DataFrame, owners: DataFrame) -> DataFrame:
    """Those of ``pairs`` ``(a, b)`` whose sets overlap enough, by comparing the whole sets."""
    wanted = sized_side(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(owners, "node"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for nodes, texts in _parts(batches):
            rows = [(node, found.tobytes()) for node, found in zip(nodes, shingle_sets(texts)) if node == _node(found)]
            yield _batch(rows, node=pa.int64(), found=pa.binary())

    @F.arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        told = []
        for a, b in zip(left, right):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.sort(np.concatenate([a, b]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            told.append(100 * common >= 80 * (len(both) - common))
        return pa.array(told)

    texts = docs.select("doc_id", "text").join(wanted, docs["doc_id"].eqNullSafe(wanted["owner"]))
    found = texts.select("node", "text").mapInArrow(sets, "node long, found binary").dropDuplicates(["node"])
    return (pairs.join(found.select(F.col("node").alias("a"), F.col("found").alias("left")), "a")
            .join(found.select(F.col("node").alias("b"), F.col("found").alias("right")), "b")
            .where(alike("left", "right")).select("a", "b").checkpoint())


def similar_documents(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, component_id, text_hash)`` per row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, itself
    included. Null and empty texts link with nothing. Rows with a null
    ``doc_id`` take part; their own id counts only if the component has no
    other.
    """
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    measured = shingle_table(docs).checkpoint()
    owners = (measured.where("node is not null").groupBy("node")
              .agg(F.min("doc_id").alias("owner"), F.count(F.lit(1)).alias("copies"), F.first("n_shingles").alias("n"), F.first("parity").alias("parity")).checkpoint())
    rows = owners.agg(F.coalesce(F.sum("copies"), F.lit(0))).first()[0]
    # At most 1 / COMMON_SHARE nodes have so many copies.
    common = {r[0]: r[1] for r in owners.where(F.col("copies") > max(8, COMMON_SHARE * rows)).select("node", "owner").collect()}

    first_task = _tasks_by_band(owners)
    met = (_file(docs, first_task, common).repartition(int(first_task[-1]), "task").groupBy("task")
           .applyInArrow(_meet, "a long, b long, spot long, tag int").checkpoint())
    sizes, owners = owners.select("node", "n", "parity"), owners.select("node", "owner")
    pairs = _possible(met.where("b is not null").select("a", "b").distinct(), sizes)

    # One partner for each document first; what that brings together needs no further comparison.
    links = _linked(pairs.groupBy("b").agg(F.min("a").alias("a")), docs, owners)
    parts = connected(links)
    links = links.unionByName(_linked(_apart(pairs, parts), docs, owners))
    parts = connected(links).checkpoint()

    # Documents that share more segments with crowds than they can spare are compared within these crowds.
    crowds = _tightest(met.where("spot is not null").select("a", "spot", "tag"))
    placed = _with_part(crowds, parts, "a").checkpoint()
    split = placed.groupBy("spot").agg(F.min("a_part").alias("low"), F.max("a_part").alias("high")).where("low <> high").select("spot")
    mixed = placed.join(split, "spot").join(sizes.withColumnRenamed("node", "a"), "a")
    across = (paired_blocks(mixed, ["spot"], "a", CROWD_BLOCK).groupBy("spot", "first", "second")
              .applyInArrow(_across, "a long, b long").distinct().checkpoint())
    if not across.isEmpty():
        links = links.unionByName(_linked(across, docs, owners))
        parts = connected(links)

    named = _with_part(owners.withColumnRenamed("node", "a"), parts, "a")
    named = named.join(named.groupBy("a_part").agg(F.min("owner").alias("component_id")), "a_part").select("a", "component_id")
    return (measured.join(named, measured["node"] == named["a"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash"))


def _with_part(rows: DataFrame, parts: DataFrame, column: str) -> DataFrame:
    """Add the component of ``column``, which is the node itself where it has no link."""
    named = parts.select(F.col("node").alias(column), F.col("component").alias("_part"))
    return rows.join(named, column, "left").withColumn(f"{column}_part", F.coalesce("_part", column)).drop("_part")


def _apart(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Pairs whose ends aren't connected yet."""
    return _with_part(_with_part(pairs, parts, "a"), parts, "b").where("a_part <> b_part").select("a", "b").checkpoint()


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` without near copies: of each group the row with the smallest ``doc_id`` stays, once.

    Documents without words or without an id aren't copies of each other and stay.
    """
    found = similar_documents(docs).where("doc_id is not null and n_shingles > 0").checkpoint()
    first = (found.where("doc_id = component_id").groupBy(F.col("component_id").alias("_group"))
             .agg(F.min("text_hash").alias("_first"), F.count(F.lit(1)).alias("_times")))
    marked = found.join(first, found["component_id"] == first["_group"])
    stays = F.expr("doc_id = component_id and text_hash = _first")
    named = [F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")]
    gone = sized_side(marked.where(~stays).select(*named).distinct())
    several = sized_side(marked.where(stays & (F.col("_times") > 1)).select(*named).distinct())
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))

    def same(side: DataFrame):
        return (rows["doc_id"] == side["_id"]) & (rows["text_hash"] == side["_hash"])

    rows = rows.join(gone, same(gone), "left_anti")
    once = rows.join(several, same(several), "left_anti")
    return once.unionByName(rows.join(several, same(several), "left_semi").dropDuplicates(["doc_id", "text_hash"])).select("row.*")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of every document's shingle set and the group of near copies it belongs to."""
    return similar_documents(table(spark, tables_dir, "documents")).drop("text_hash")
