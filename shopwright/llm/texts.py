"""Whole texts as hashed words, in NumPy arrays that cover many documents.

A word is a run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

#: Odd base of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Words that a group dealt by hash holds on average, at most; bounds a task's memory.
GROUP_WORDS = 1_000_000


def groups(spark: SparkSession, words: float) -> int:
    """Into how many groups to deal ``words`` words.

    There is at least one group for each shuffle partition. A task that gets
    several works on them one after another.
    """
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-int(words) // GROUP_WORDS))


def pieces(batches: Iterable[pa.RecordBatch], text: str = "text",
           max_bytes: int = 4 << 20, max_rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``max_bytes`` of text and ``max_rows`` rows at most.

    Working memory then depends on the longest text, not on how many rows
    Spark puts into a batch. A longer single text makes a piece of its own.
    """
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            stop = min(stop, start + (max_rows or stop))
            yield batch.slice(start, stop - start)
            start = stop


def raw_texts(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of every text; null counts as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and where each text's words start.

    The second array has one entry more than there are texts.
    """
    # bytes.split() splits on exactly the six characters named above.
    words = [t.split() for t in texts]
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(w) for w in words], out=bounds[1:])
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)),
                         np.uint64, int(bounds[-1]))
    return hashes, bounds


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rabin-Karp hashes of every run of ``size`` words within one text.

    Returns the position of each run's first word and the run's hash. The
    hash is a polynomial in ``BASE`` modulo 2**64, taken from prefix sums,
    so its cost does not depend on ``size``.
    """
    n = len(hashes)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    first = np.flatnonzero(np.arange(n) + size <= ends)
    if not len(first):
        return first, np.empty(0, np.uint64)
    powers = np.full(n, BASE, np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * powers, out=sums[1:])
    back = np.full(n, INVERSE, np.uint64)
    back[0] = 1
    np.cumprod(back, out=back)
    return first, (sums[first + size] - sums[first]) * back[first]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys over all their bits (the finaliser of SplitMix64)."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def covered(first: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``size`` words starting at ``first``."""
    edges = np.bincount(first, minlength=total + 1)[:total + 1]
    edges = edges - np.bincount(first + size, minlength=total + 1)[:total + 1]
    return np.cumsum(edges[:total]) > 0


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of ``values`` (one per word) over each text."""
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes, in
    order, get the characters from U+0100 on.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
