"""Hash the word runs of texts, many texts at a time, in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_CHUNK = 1 << 18


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit numbers so that every bit depends on every bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and their inverses."""
    base = 0x9E3779B97F4A7C15
    up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and the place where each text's words begin (one more than texts).

    Words are runs of anything but space, tab, line feed, vertical tab, form
    feed and carriage return.
    """
    raw = [(t or "").encode("utf-8", "replace") for t in texts]
    joined = np.frombuffer(b" ".join([b"", *raw, b""]).translate(_LOWER), np.uint8)
    size = max(_CHUNK * 2, 1 << len(joined).bit_length())
    up, down = _powers(size)
    inside = ~_SPACE[joined]
    turns = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = turns[::2], turns[1::2]
    sums = np.zeros(len(joined) + 1, np.uint64)
    np.cumsum((joined.astype(np.uint64) + np.uint64(1)) * up[:len(joined)], out=sums[1:])
    words = mix((sums[ends] - sums[starts]) * down[starts])
    begins = np.cumsum([1, *(len(r) + 1 for r in raw)])
    return words, np.searchsorted(starts, begins)


def chunks(texts: Iterable[str | None], size: int = _CHUNK) -> Iterator[list[str | None]]:
    """Lists of texts of about ``size`` characters together; a longer text is a list of its own."""
    group, held = [], 0
    for text in texts:
        group.append(text)
        held += len(text or "")
        if held >= size:
            yield group
            group, held = [], 0
    if group:
        yield group


def shingle_sets(texts: Iterable[str | None], length: int = 5) -> Iterator[np.ndarray]:
    """For every text the sorted hashes of its distinct runs of ``length`` words.

    A shorter text is one run; a text without words gives none.
    """
    for group in chunks(texts):
        words, begins = word_hashes(group)
        runs = np.zeros(max(0, len(words) - length + 1), np.uint64)
        for i in range(length):
            runs += words[i:i + len(runs)] * np.uint64(2 * (i * 0x632BE59BD9B4E019 % (1 << 62)) + 3)
        runs = mix(runs)
        for first, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
            if end - first >= length:
                yield np.unique(runs[first:end - length + 1])
            elif end > first:
                few = words[first:end] * np.arange(7, 7 + 2 * (end - first), 2, dtype=np.uint64)
                yield mix(few.sum(keepdims=True, dtype=np.uint64) + np.uint64(end - first))
            else:
                yield np.empty(0, np.uint64)
