"""Byte-level BPE: texts to token ids and back.

Texts are split by a pattern and every distinct piece is merged once per batch,
every distinct word once per worker. Pieces of equal length lie in the rows of one matrix; in each round every row joins
its leftmost pair of lowest rank, rows without a known pair leave, and the
matrix loses a column. Pairs are looked up in a hash table held in arrays.
"""

from __future__ import annotations

import base64
import heapq
import itertools
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shared import bound_batches, table

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: Bytes from which on a piece is merged alone with a heap, as its matrix rounds would cost the square of its length.
LONG_PIECE = 1024
#: Bytes of words that a worker remembers, about, before it starts anew. Each word costs ``_PER_WORD`` beside its text.
REMEMBERED = 40_000_000
_PER_WORD = 200
_CELLS = 1 << 20
_WORDS_AT_ONCE = 200_000
_LONG_TEXT = 1 << 21
_NONE = np.int32(2**31 - 1)


class Vocabulary:
    """Ranks of a vocabulary file with the arrays that merging and decoding need."""

    def __init__(self, ranks_file: bytes):
        pairs = (line.split() for line in ranks_file.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(self.lengths)[:-1]])
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        merges = {}
        for token, rank in self.ranks.items():
            for cut in range(1, len(token)):
                left, right = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left << 32 | right] = rank
        self._fill(merges)
        self.forget()

    def _fill(self, merges: dict[int, int]) -> None:
        """Open addressing: a pair is at its hashed place or one of the next ``probes``."""
        keys, ranks = np.array(list(merges), np.int64), np.array(list(merges.values()), np.int32)
        self.bits = max(4, int(len(keys) * 8).bit_length())
        self.keys, self.merged = np.full((1 << self.bits) + 64, -1, np.int64), np.full((1 << self.bits) + 64, _NONE)
        self.probes, at = 0, self._place(keys)
        while len(keys):
            if self.probes == 64:
                raise ValueError("the merge table can't be filled")
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]  # of several keys at one place the last stays
            done = self.keys[at] == keys
            self.merged[at[done]] = ranks[done]
            keys, ranks, at, self.probes = keys[~done], ranks[~done], at[~done] + 1, self.probes + 1

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = self._place(keys)
        found = np.where(self.keys[at] == keys, self.merged[at], _NONE)
        for step in range(1, self.probes):
            hit = self.keys[at + step] == keys
            if hit.any():
                found[hit] = self.merged[at[hit] + step]
        return found

    def merge_rows(self, pieces: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge pieces that all have the same number of bytes.

        Yields ``(places in the list, one row of ids each)`` as rows run out of pairs.
        """
        ids = self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)].reshape(len(pieces), -1)
        rows = np.arange(len(pieces))
        ranks = self.pair_ranks(ids[:, :-1], ids[:, 1:])
        while ranks.shape[1]:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            stay = best < _NONE
            if not stay.all():
                yield rows[~stay], ids[~stay]
                rows, ids, ranks, at, best = rows[stay], ids[stay], ranks[stay], at[stay], best[stay]
                if not len(rows):
                    return
            every, width = np.arange(len(rows)), ids.shape[1]
            ids[every, at] = best
            kept = np.ones(ids.shape, bool)
            kept[every, at + 1] = False
            ids = ids[kept].reshape(len(rows), width - 1)
            ranks = ranks[kept[:, 1:]].reshape(len(rows), width - 2)
            for near in (at - 1, at):
                ok = (near >= 0) & (near < width - 2)
                r, c = every[ok], near[ok]
                ranks[r, c] = self.pair_ranks(ids[r, c], ids[r, c + 1])
        yield rows, ids

    def merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, taken from a heap of ``(rank, place)``."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)]
        first = self.pair_ranks(ids[:-1], ids[1:])
        ids, after, before = ids.tolist(), list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first.tolist()) if rank < _NONE]
        heapq.heapify(heap)
        token_of = self.token

        def offer(i: int) -> None:
            j = after[i]
            if j < len(ids) and (rank := self.ranks.get(token_of(ids[i]) + token_of(ids[j]))) is not None:
                heapq.heappush(heap, (rank, i, ids[i], ids[j]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return np.array([x for x in ids if x >= 0], np.int32)

    def token(self, rank: int) -> bytes:
        return self.bytes[self.starts[rank]:self.starts[rank] + self.lengths[rank]].tobytes()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.held = 0
        self.pool, self.starts_of, self.sizes_of = (np.empty(0, t) for t in (np.int32, np.int64, np.int64))

    def merge(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of distinct pieces in one pool, with the start and size of each."""
        starts, sizes = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        pool, filled = [np.empty(0, np.int32)], 0

        def keep(places: np.ndarray, ids: np.ndarray) -> None:
            nonlocal filled
            starts[places] = filled + np.arange(len(ids)) * ids.shape[1]
            sizes[places] = ids.shape[1]
            pool.append(ids.ravel())
            filled += ids.size

        whole: list[tuple[int, int]] = []
        by_length: dict[int, list[int]] = {}
        raw = [p.encode() for p in pieces]
        for i, piece in enumerate(raw):
            if (rank := self.ranks.get(piece)) is not None:
                whole.append((i, rank))
            elif len(piece) >= LONG_PIECE:
                keep(np.array([i]), self.merge_long(piece)[None])
            else:
                by_length.setdefault(len(piece), []).append(i)
        if whole:
            places, ranks = np.array(whole).T
            keep(places, ranks[:, None].astype(np.int32))
        for length, places in by_length.items():
            for part in itertools.batched(places, max(1, _CELLS // length)):
                for rows, ids in self.merge_rows([raw[i] for i in part]):
                    keep(np.array(part)[rows], ids)
        return np.concatenate(pool), starts, sizes

    def learn(self, keys: Iterable[str]) -> None:
        """Find and remember the ids of words (see ``_keys``) that aren't known yet."""
        if self.held > REMEMBERED:
            self.forget()
        new = [k for k in dict.fromkeys(keys) if k not in self.known]
        self.held += sum(map(len, new)) * 4 + len(new) * _PER_WORD
        split = _splitter().findall
        pieces = [split(k[1:] if k[:1] == " " else " " + k) for k in new]
        every = list(itertools.chain.from_iterable(pieces))
        distinct = {p: i for i, p in enumerate(dict.fromkeys(every))}
        pool, starts, sizes = self.merge(list(distinct))
        which = np.fromiter(map(distinct.__getitem__, every), np.int64, len(every))
        ends = np.concatenate([[0], np.cumsum(sizes[which])])[np.cumsum([0, *map(len, pieces)])]
        self.known.update((k, -1 if _unclear(k) else i) for i, k in enumerate(new, len(self.starts_of)))
        self.starts_of = np.concatenate([self.starts_of, len(self.pool) + ends[:-1]])
        self.sizes_of = np.concatenate([self.sizes_of, np.diff(ends)])
        self.pool = np.concatenate([self.pool, _gather(pool, starts[which], sizes[which])])

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Ids of every text. Words of many texts are merged together, those of a long text in parts."""
        found: list[list[np.ndarray]] = []
        for group in _grouped(texts):
            self.learn(itertools.chain.from_iterable(keys for _, text, keys in group if text is not None))
            for i, text, keys in group:
                if i == len(found):
                    found.append([])
                if text is not None:
                    which = np.fromiter(map(self.known.__getitem__, keys), np.int64, len(keys))
                    if not len(which) or which.min() >= 0:
                        found[i].append(_gather(self.pool, self.starts_of[which], self.sizes_of[which]))
                        continue
                    keys = _splitter().findall(text)
                distinct = {k: n for n, k in enumerate(dict.fromkeys(keys))}
                pool, starts, sizes = self.merge(list(distinct))
                which = np.fromiter(map(distinct.__getitem__, keys), np.int64, len(keys))
                found[i].append(_gather(pool, starts[which], sizes[which]))
        return [parts[0] if len(parts) == 1 else np.concatenate(parts) for parts in found]


def _unclear(key: str) -> bool:
    """Whether white space touches the spaces around a word, so that pieces may reach across them."""
    word = key[1:] if key[:1] == " " else key
    return not word or word[0].isspace() or word[-1].isspace()


def _keys(text: str) -> list[str]:
    """The words between single spaces.

    A word stands for itself with the space before it; the first, which has
    none, is marked by one. No piece reaches across a single space between
    other characters, so words can be split into pieces one by one.
    """
    first, *words = text.split(" ")
    return [" " + first, *words]


def _grouped(texts: Iterable[str]) -> Iterator[list[tuple[int, str | None, list[str]]]]:
    """Lists of ``(number of the text, text, keys)`` with a bounded number of keys together.

    A text too long for one list comes in parts, without the text and with pieces in place of keys.
    """
    group, held = [], 0
    for i, text in enumerate(texts):
        if len(text) > _LONG_TEXT:
            parts = ((None, list(part))
                     for part in itertools.batched((m[0] for m in _splitter().finditer(text)), _WORDS_AT_ONCE))
        else:
            parts = [(text, _keys(text) if text else [])]
        for whole, keys in parts:
            group.append((i, whole, keys))
            held += len(keys)
            if held >= _WORDS_AT_ONCE:
                yield group
                group, held = [], 0
    yield group


def _gather(pool: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``pool[start:start + size]`` one after another."""
    before = np.cumsum(sizes) - sizes
    return pool[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


@lru_cache(maxsize=1)
def _splitter() -> regex.Pattern:
    return regex.compile(SPLIT)


@lru_cache(maxsize=2)
def vocabulary(ranks_file: bytes) -> Vocabulary:
    return Vocabulary(ranks_file)


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """A vocabulary file (under a megabyte) from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def encode(spark: SparkSession, text: Column, ranks_file: bytes) -> Column:
    """Token ids of ``text`` as ``array<int>``; null and empty text give an empty array."""
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(ranks_file)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        words = vocabulary(shared.value)
        found = words.encode(t.as_py() or "" for t in texts)
        ends = np.cumsum([0, *map(len, found)])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int32), *found])))

    return ids(text)


def decode(spark: SparkSession, ids: Column, ranks_file: bytes) -> Column:
    """Bytes that an array of token ids stands for; null gives none."""
    shared = spark.sparkContext.broadcast(ranks_file)

    @F.arrow_udf("binary")
    def back(lists: pa.Array) -> pa.Array:
        words = vocabulary(shared.value)
        found = []
        for tokens in lists:
            which = np.asarray(tokens.values) if tokens.is_valid else np.empty(0, np.int32)
            found.append(_gather(words.bytes, words.starts[which], words.lengths[which]).tobytes())
        return pa.array(found, pa.binary())

    return back(ids)


def tokenize(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole ``text``; a column of that name is replaced."""
    return docs.withColumn("token_ids", encode(docs.sparkSession, F.col("text"), ranks_file))


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text that they decode to."""
    ranks = read_ranks()
    tokens = tokenize(table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed.cast("binary"), 256).alias("ids_sha256"),
        F.sha2(decode(spark, F.col("token_ids"), ranks), 256).alias("decoded_sha256"))
