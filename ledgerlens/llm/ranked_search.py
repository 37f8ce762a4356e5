"""Exact top-k search by BM25 over documents that stay where they lie.

Each task turns its documents into small inverted indexes, one after another.
The lists of an index give what the rare words of a query add to each score.
Frequent words have no lists but matrices, one for each block of documents, and
the best score each of them can reach in a block. These bounds tell which blocks
can still hold one of a query's k best documents; only those are multiplied.
Like documents lie side by side in an index, which keeps the bounds tight.
A first search of some documents gives every query a score that its k best
reach at least, and all tasks start from it. Word weights come from all
documents, so the best of every task merge exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.shared import table
from ledgerlens.llm.shingles import chunks, word_hashes

K1, B = 1.2, 0.75
#: Distinct words of the queries that are sought together, about; more queries mean more passes.
WORDS_PER_PASS = 10_000_000
SHARD_CHARACTERS = 1 << 23
BLOCK = 64
#: One in so many documents is searched first.
FIRST_SEARCH = 16
#: Queries that are scored together.
TOGETHER = 256
#: Share of an index's documents from which on a word is frequent.
FREQUENT = 0.04
#: Decimals of a score. Sums of equal texts may differ beyond them, as their order does.
DECIMALS = 9
_SLACK = 1e-8
_BITS = 24


class Queries(NamedTuple):
    """Queries of one pass: ``words`` sorted, and for each query the places of its words there."""
    ids: np.ndarray
    words: np.ndarray
    places: list[np.ndarray]


class Index:
    """Inverted index of a few thousand documents over the words that queries ask for."""

    def __init__(self, ids: np.ndarray, texts: list[str | None], words: np.ndarray):
        hashes, begins = _all_words(texts)
        self.ids, self.lengths = ids, np.diff(begins)
        at = np.searchsorted(words, hashes)
        at[at == len(words)] = 0
        known = words[at] == hashes
        doc = np.repeat(np.arange(len(texts)), self.lengths)
        posting, self.times = np.unique(at[known] << _BITS | doc[known], return_counts=True)
        self.word, self.doc = posting >> _BITS, posting & ((1 << _BITS) - 1)

    def weigh(self, weights: np.ndarray, mean_length: float) -> None:
        """Score of each posting, and those of frequent words as matrices."""
        self._put_like_documents_together()
        long = K1 * (1 - B + B * self.lengths[self.doc] / mean_length)
        self.scores = weights[self.word] * self.times * (K1 + 1) / (self.times + long)
        self.word_first = np.searchsorted(self.word, np.arange(len(weights) + 1))
        self._spread_frequent_words(len(weights))
        named, self.owner = np.unique(self.ids, return_inverse=True)
        self.repeated = len(named) < len(self.ids)

    def _put_like_documents_together(self) -> None:
        """Number the documents by their most frequent word, which tells languages apart, and then by length."""
        frequent = np.full(len(self.lengths), -1)
        rising = np.argsort(self.times, kind="stable")
        frequent[self.doc[rising]] = self.word[rising]
        order = np.lexsort((self.lengths, frequent))
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids, self.lengths, self.doc = self.ids[order], self.lengths[order], place[self.doc]
        sort = np.argsort(self.word << _BITS | self.doc)
        self.word, self.doc, self.times = self.word[sort], self.doc[sort], self.times[sort]

    def _spread_frequent_words(self, words: int) -> None:
        """Matrices of the scores and bounds of frequent words, block by block; ``column`` is a word's place there, else -1."""
        frequent = np.flatnonzero(np.diff(self.word_first) >= FREQUENT * len(self.lengths))
        self.column = np.full(words, -1)
        self.column[frequent] = np.arange(len(frequent))
        self.spread = np.zeros((-(-len(self.lengths) // BLOCK), len(frequent), BLOCK))
        of = self.column[self.word]
        self.spread[self.doc[of >= 0] // BLOCK, of[of >= 0], self.doc[of >= 0] % BLOCK] = self.scores[of >= 0]
        self.spread_best = self.spread.max(axis=2).T

    def search(self, places: list[np.ndarray], k: int, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(query, id, score)`` of all documents that may be among a query's ``k`` best; none below its floor needs to be found."""
        blocks, queries = len(self.spread), len(places)
        word, query = np.concatenate(places), np.repeat(np.arange(queries), [len(p) for p in places])
        column = self.column[word]
        asks = np.zeros((queries, self.spread.shape[1]))
        asks[query[column >= 0], column[column >= 0]] = 1
        word, query = word[column < 0], query[column < 0]

        starts, ends = self.word_first[word], self.word_first[word + 1]
        postings = _runs(starts, ends)
        spot = np.repeat(query * (blocks * BLOCK), ends - starts) + self.doc[postings]
        totals = np.bincount(spot, self.scores[postings], queries * blocks * BLOCK).astype(float, copy=False)
        totals = totals.reshape(queries, blocks * BLOCK)

        bounds = totals.reshape(queries, blocks, BLOCK).max(axis=2) + asks @ self.spread_best
        live = (bounds >= floors[:, None] - _SLACK) & (bounds > 0)
        for block in np.flatnonzero(live.any(axis=0)):
            rows = np.flatnonzero(live[:, block])
            totals[rows, block * BLOCK:(block + 1) * BLOCK] += asks[rows] @ self.spread[block]

        hits = (totals >= floors[:, None] - _SLACK) & (totals > 0)
        for row in np.flatnonzero(hits.sum(axis=1) > k):
            hits[row] &= totals[row] >= self._kth(totals[row, :len(self.ids)], k) - _SLACK
        query, doc = np.nonzero(hits)
        return query, self.ids[doc], np.round(totals[query, doc], DECIMALS)

    def _kth(self, totals: np.ndarray, k: int) -> float:
        """The ``k``-th best score; an id that repeats counts once."""
        if self.repeated:
            best = np.zeros(self.owner.max() + 1)
            np.maximum.at(best, self.owner, totals)
            totals = best
        return np.partition(totals, -k)[-k] if len(totals) >= k else 0.0


def _all_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    words, sizes = [np.empty(0, np.uint64)], [np.zeros(1, np.int64)]
    for part in chunks(texts):
        hashes, begins = word_hashes(part)
        words.append(hashes)
        sizes.append(np.diff(begins))
    return np.concatenate(words), np.cumsum(np.concatenate(sizes))


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sizes = ends - starts
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(int(sizes.sum()))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[str | None]]]:
    for batch in batches:
        ids, at = np.asarray(batch["doc_id"]), 0
        for texts in chunks((t.as_py() for t in batch["text"]), SHARD_CHARACTERS):
            yield ids[at:at + len(texts)], texts
            at += len(texts)


def _frequencies(queries) -> Callable:
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How many documents have each word; under -1 and -2 the numbers of documents and words."""
        words = queries.value.words
        having, docs, length = np.zeros(len(words), np.int64), 0, 0
        for ids, texts in _shards(batches):
            index = Index(ids, texts, words)
            having += np.bincount(index.word, minlength=len(words))
            docs, length = docs + len(ids), length + int(index.lengths.sum())
        used = np.flatnonzero(having)
        yield pa.RecordBatch.from_pydict({"word": np.append(used, [-1, -2]), "n": np.append(having[used], [docs, length])})
    return counted


def _search(queries, weights, mean_length: float, k: int, floors=None) -> Callable:
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``k`` best documents of this task for each query, as far as they reach its floor."""
        asked = queries.value
        least = np.zeros(len(asked.ids)) if floors is None else floors.value.copy()
        best: list[dict[int, float]] = [{} for _ in asked.ids]
        for ids, texts in _shards(batches):
            index = Index(ids, texts, asked.words)
            index.weigh(weights.value, mean_length)
            for at in range(0, len(asked.places), TOGETHER):
                part = slice(at, at + TOGETHER)
                changed = set()
                for q, i, score in zip(*(x.tolist() for x in index.search(asked.places[part], k, least[part]))):
                    best[at + q][i] = max(score, best[at + q].get(i, 0.0))
                    changed.add(at + q)
                for q in changed:
                    if len(best[q]) >= k:
                        best[q] = dict(sorted(best[q].items(), key=lambda hit: (-hit[1], hit[0]))[:k])
                        least[q] = max(least[q], min(best[q].values()))
        rows = [(int(asked.ids[q]), i, score) for q, top in enumerate(best) for i, score in top.items()]
        yield pa.RecordBatch.from_pydict({name: pa.array([r[n] for r in rows], kind) for n, (name, kind) in enumerate(
            (("query_id", pa.int64()), ("doc_id", pa.int64()), ("score", pa.float64())))})
    return searched


def _ranked(found: DataFrame) -> DataFrame:
    """Add ``rank``, by score and then ``doc_id``; rows of one document count once, with the best score."""
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.groupBy("query_id", "doc_id").agg(F.max("score").alias("score")).withColumn("rank", place)


def _floors(found: DataFrame, ids: np.ndarray, k: int) -> np.ndarray:
    """For each of ``ids`` the score of its ``k``-th best document so far, 0 if there are fewer."""
    reached = _ranked(found).where(F.col("rank") == k).select("query_id", "score").toArrow()
    score = dict(zip(reached["query_id"].to_pylist(), reached["score"].to_pylist()))
    return np.array([score.get(i, 0.0) for i in ids.tolist()])


def _searched_first(docs: DataFrame) -> DataFrame:
    """Some of the documents, in as many tasks as run at once; more would only return more rows, ``k`` a query each."""
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SEARCH)) == 0)
    tasks = -(-some.rdd.getNumPartitions() // FIRST_SEARCH)
    return some.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, tasks))


def _passes(queries: DataFrame) -> Iterator[Queries]:
    """The queries in groups of bounded size, dealt by a hash of their id."""
    @F.arrow_udf("binary")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([np.unique(_all_words([t.as_py()])[0]).tobytes() for t in texts], pa.binary())

    asked = queries.where("query_id is not null").select("query_id", words("text").alias("words")).checkpoint()
    total = asked.agg(F.sum(F.octet_length("words") / 8)).first()[0] or 0
    passes = int(total // WORDS_PER_PASS) + 1
    for part in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == part).toArrow()
        lists = [np.frombuffer(w, np.uint64) for w in rows["words"].to_pylist()]
        known = np.unique(np.concatenate([np.empty(0, np.uint64), *lists]))
        if len(known):
            yield Queries(np.asarray(rows["query_id"]), known, [np.searchsorted(known, w).astype(np.int32) for w in lists])


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``k`` best documents for each query (``query_id``, ``text``).

    A query is all distinct words of its text. Equal scores rank by
    ``doc_id``. Documents that share no word with a query aren't listed;
    queries without words or id have no results. Documents without an id take
    no part. Rows with one id take one place, that of the best among them.
    """
    spark, docs = docs.sparkSession, docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    some = _searched_first(docs)
    kind = "query_id long, doc_id long, score double"
    found = spark.createDataFrame([], kind)
    for asked in _passes(queries):
        shared = spark.sparkContext.broadcast(asked)
        counts = docs.mapInArrow(_frequencies(shared), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
        word, n = np.asarray(counts["word"]), np.asarray(counts["n"])
        total, length = int(n[word == -1].sum()), int(n[word == -2].sum())
        having = np.zeros(len(asked.words))
        having[word[word >= 0]] = n[word >= 0]
        weights = spark.sparkContext.broadcast(np.log(1 + (total - having + 0.5) / (having + 0.5)))
        asking = (shared, weights, length / max(1, total), k)
        floors = spark.sparkContext.broadcast(_floors(some.mapInArrow(_search(*asking), kind), asked.ids, k))
        found = found.unionByName(docs.mapInArrow(_search(*asking, floors), kind))
    return _ranked(found).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def similar_by_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth document id, the ten documents that match its whole text best, itself among them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return search(docs, docs.where("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"))
