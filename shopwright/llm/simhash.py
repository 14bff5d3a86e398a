"""SimHash fingerprints and exact search for near-equal ones.

A fingerprint has a bit set where over half of a text's shingles have it
set in their XXH64 hash. Two texts are linked when their fingerprints differ
in at most three bits.

Links are found with anchor points. If two fingerprints differ in three bits
at most, one of their 32-bit halves differs in one bit at most. In each half
the anchors are the words of the perfect Hamming code on 31 bits, with the
last bit free: every value lies within one bit of exactly one anchor with its
own last bit, its home. A value is copied to every anchor within two bits
(the covering radius of one plus the one bit by which a neighbour may
differ), 17 at most. So of two linked fingerprints, one always meets the
other at its home, and only values at one anchor are compared. All comparing
is exact: no link is lost and none is made up.

Distinct fingerprints are searched, so any number of equal texts costs as
much as one. At each anchor only a spanning forest of the links is kept,
which has fewer rows than the anchor has values.

Edge cases: a text with fewer words than a shingle is one shingle; null texts
and texts without words have fingerprint zero and are linked like any other;
rows with a null ``doc_id`` belong to no component (``component_id`` null).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.texts import pieces, raw_texts
from shopwright.operators.components import components
from shopwright.operators.materialize import materialize

SHINGLE_WORDS = 3
#: Most differing bits of linked fingerprints; the anchors are built for it.
MAX_BITS = 3
SEED = 42
#: Pairs compared at once, which bounds working memory.
BLOCK_PAIRS = 1_000_000


def fingerprint(texts: list[bytes], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprints of texts, letters A to Z in lower case."""
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    counts, hashes = np.zeros(len(texts), np.int64), []
    for i, text in enumerate(texts):
        words = text.lower().split()
        if words:
            shingles = zip(*(words[k:] for k in range(shingle_words))) \
                if len(words) >= shingle_words else [words]
            before = len(hashes)
            hashes += map(digest, map(b" ".join, shingles))
            counts[i] = len(hashes) - before
    result = np.zeros(len(texts), np.uint64)
    full = np.flatnonzero(counts)
    if len(full):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        starts = np.concatenate([[0], np.cumsum(counts[full])[:-1]])
        ones = np.add.reduceat(bits, starts, axis=0, dtype=np.uint32)
        majority = 2 * ones.astype(np.int64) > counts[full, None]
        result[full] = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()
    return result


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) of every document."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, max_bytes=2 << 20):
            marks = fingerprint(raw_texts(piece["text"]), shingle_words)
            yield pa.record_batch([piece["doc_id"], pa.array(marks.view(np.int64))],
                                  names=["doc_id", "fingerprint"])

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(score, "doc_id long, fingerprint long"))


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors within two bits of each 32-bit value: (values by 17, valid).

    The first column is the value's home. The syndrome of the Hamming code
    on bits 0 to 30 is the exclusive or of the numbers, from 1, of the set
    bits; flipping the bit it names leads to the home, and flipping any two
    bits whose numbers have it as exclusive or leads to another anchor.
    """
    one, number = np.uint64(1), np.arange(1, 32)
    odd = np.zeros(len(half), np.int64)
    for i in number:
        odd ^= np.where((half >> np.uint64(i - 1)) & one, i, 0)
    flip = np.concatenate([[0], one << np.arange(31, dtype=np.uint64)]).astype(np.uint64)
    home = half ^ flip[odd]
    # Pairs {i, i ^ odd} with i below its partner; 15 of them unless odd is 0.
    pairs = np.zeros((32, 15), np.uint64)
    for s in number:
        pairs[s] = [flip[i] ^ flip[i ^ s] for i in number if i < i ^ s]
    around = np.column_stack([home, home ^ (one << np.uint64(31)), half[:, None] ^ pairs[odd]])
    valid = np.ones(around.shape, bool)
    valid[odd == 0, 2:] = False
    return around, valid


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect what is within ``MAX_BITS`` bits.

    ``prints`` has distinct values in its long column ``fingerprint``.
    """
    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["fingerprint"].to_numpy(zero_copy_only=False)
            for part in range(2):
                half = (values.view(np.uint64) >> np.uint64(32 * part)) & np.uint64(0xFFFFFFFF)
                around, valid = anchors(half)
                row, column = np.nonzero(valid)
                keys = (around[row, column] << np.uint64(1)) | np.uint64(part)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(column == 0),
                                       pa.array(values[row])],
                                      names=["anchor", "home", "fingerprint"])

    return (prints.select("fingerprint").mapInArrow(spread, "anchor long, home boolean, fingerprint long")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(_compare, "a long, b long"))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the rows of each anchor; rows come sorted by anchor."""
    rest: tuple[np.ndarray, ...] | None = None
    for batch in batches:
        rows = tuple(c.to_numpy(zero_copy_only=False) for c in batch.columns)
        if rest:
            rows = tuple(map(np.concatenate, zip(rest, rows)))
        last = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0
        rest = tuple(c[last:] for c in rows)  # this anchor may go on
        yield _forest(*(c[:last] for c in rows))
    if rest:
        yield _forest(*rest)


def _forest(anchor: np.ndarray, home: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    n = len(anchor)
    starts = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]])) if n else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, n))
    # Only homes are compared with the others at their anchor.
    begin, size = np.repeat(starts, sizes), np.repeat(sizes, sizes)
    at = np.flatnonzero(home & (size > 1))
    root = np.arange(n)
    pairs = np.cumsum(size[at])
    done = 0
    while done < len(at):
        upto = max(done + 1, int(np.searchsorted(pairs, (pairs[done - 1] if done else 0) + BLOCK_PAIRS)))
        some = at[done:upto]
        left = np.repeat(some, size[some])
        step = np.arange(len(left)) - np.repeat(np.cumsum(size[some]) - size[some], size[some])
        right = begin[left] + step
        near = np.bitwise_count(values[left].view(np.uint64) ^ values[right].view(np.uint64)) <= MAX_BITS
        _join(root, left[near], right[near])
        done = upto
    moved = np.flatnonzero(root != np.arange(n))
    return pa.record_batch([pa.array(values[moved]), pa.array(values[root[moved]])], names=["a", "b"])


def _join(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the sets that ``left`` and ``right`` link; ``root`` names each set's smallest row."""
    while len(left):
        a, b = root[left], root[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while True:
            higher = root[root]
            if np.array_equal(higher, root):
                break
            root[:] = higher


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, the
    document's own included.
    """
    marked = materialize(fingerprints(documents, shingle_words), "fingerprints")
    first = marked.where("doc_id IS NOT NULL").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = components(links(first))
    # The smallest id of a component need not belong to its smallest fingerprint.
    placed = first.join(groups, first["fingerprint"] == groups["node"], "left") \
        .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    # Written first, so that Spark can split a fingerprint that many documents share.
    named = materialize(placed.join(smallest, "root").select("fingerprint", "component_id"), "components")
    return (marked.join(named, "fingerprint", "left")
            .select("doc_id", "fingerprint",
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
