"""Removing passages that occurred before, at any place in the corpus.

Every run of 20 words is a window with a Rabin-Karp hash. A window is
repeated when the same words start earlier: in a document with a smaller
``doc_id``, or earlier in the same document. All words that repeated windows
cover go, so overlapping and adjoining windows merge into the longest
possible removals. Windows are judged on the input, not on what is left.

How the windows travel: a task hashes its texts in blocks. Of equal windows in
one block only the first is sent on, the others are known to be repeats. So a
passage that a third of all documents share sends one entry per block, not
one per document. Entries go, many per row and with their bytes laid out in
planes that compress well, to a task chosen by hash, which marks all but the
first of equal windows. The number of groups that entries are dealt into grows with
the corpus, so that each fits in memory. The repeated positions, packed again, are
gathered by document and merged into stretches of words to remove.

Equal words always give equal hashes. Different windows get the same 64-bit
hash with a chance of n * n / 2**65 for n windows in all.

Edge cases: null texts and texts shorter than a window stay as they are. Rows
without a key are not compared and stay as they are. The key is expected to be
unique; rows that repeat one count as one document, and a table in which that may
happen needs another key column.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopwright.llm.texts import groups, hashed_words, mixed, pieces, raw_texts, windows

WINDOW = 20
#: Text hashed as one block.
BLOCK_BYTES = 4 << 20
#: Low guess of a word's length with the space behind it; only sizes the groups.
WORD_BYTES = 4

_WORD = re.compile(rb"[^ \t-\r]+")


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers as bytes, all lowest bytes first; high zeros then compress away."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def _from_planes(data: bytes, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, -1).T).view(kind).ravel()


def _steps(values: np.ndarray) -> np.ndarray:
    """Differences of neighbours, the first from zero (modulo 2**64)."""
    return np.diff(values, prepend=values.dtype.type(0))


def _positions(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and word positions of windows packed into many rows."""
    return (np.concatenate([np.cumsum(_from_planes(r["ids"], np.int64)) for r in rows]),
            np.concatenate([np.cumsum(_from_planes(r["starts"], np.uint32), dtype=np.uint32) for r in rows]))


def merged(starts: np.ndarray, window: int) -> np.ndarray:
    """First and end of every stretch of words that windows at ``starts`` (ascending) cover."""
    new = np.flatnonzero(np.diff(starts, prepend=-window - 1) > window)
    last = np.append(new[1:], len(starts)) - 1
    return np.column_stack([starts[new], starts[last] + window])


def repeated_stretches(documents: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """(doc_id, stretches): the words of each document that repeated windows cover.

    ``doc_id`` is the value of ``key``; ``stretches`` holds the first word of each stretch
    and the one behind it, as packed 32-bit numbers. Documents without repeats have no row.
    """
    size = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = groups(documents.sparkSession, size / WORD_BYTES)

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in pieces(batches, max_bytes=BLOCK_BYTES):
            block = block.take(pa.array(np.argsort(block["doc_id"].to_numpy(), kind="stable")))
            ids = block["doc_id"].to_numpy()
            hashes, bounds = hashed_words(raw_texts(block["text"]))
            first, keys = windows(hashes, bounds, window)
            if not len(first):
                continue
            keys = mixed(keys)
            of = np.repeat(np.arange(len(ids)), np.diff(bounds))[first]
            starts = (first - bounds[of]).astype(np.uint32)
            # Equal windows all but the first, or but one place that rows with one id share.
            _, lead, group = np.unique(keys, return_index=True, return_inverse=True)
            lead = lead[group]
            known = (ids[of] != ids[of[lead]]) | (starts != starts[lead])
            # Known repeats need no comparing; they are dealt by position.
            bucket = np.where(known, first // 4096, keys % np.uint64(buckets)).astype(np.int64) % buckets
            order = np.argsort(bucket * 2 + known, kind="stable")
            cuts = np.flatnonzero(np.diff((bucket * 2 + known)[order])) + 1
            parts = np.split(order, cuts)
            yield pa.record_batch([
                pa.array([int(bucket[p[0]]) for p in parts]),
                pa.array([bool(known[p[0]]) for p in parts]),
                pa.array([_planes(_steps(ids[of[p]])) for p in parts]),
                pa.array([_planes(_steps(starts[p])) for p in parts]),
                # The bucket is the remainder, so the quotient tells keys apart.
                pa.array([b"" if known[p[0]] else _planes(keys[p] // np.uint64(buckets)) for p in parts])],
                names=["bucket", "known", "ids", "starts", "keys"])

    def marked(group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        ids, starts = _positions(rows)
        known = np.repeat([r["known"] for r in rows], [len(r["starts"]) // 4 for r in rows])
        repeat = known.copy()
        new = np.flatnonzero(~known)
        if len(new):
            keys = np.concatenate([_from_planes(r["keys"], np.uint64) for r in rows if not r["known"]])
            order = np.argsort(keys, kind="stable")
            again = np.concatenate([[False], keys[order][1:] == keys[order][:-1]])
            # Only windows that occur twice need putting in order of position.
            again[:-1] |= again[1:]
            order = order[again]
            order = order[np.lexsort((starts[new[order]], ids[new[order]], keys[order]))]
            head = np.concatenate([[True], keys[order][1:] != keys[order][:-1]])[:len(order)]
            lead = new[order[np.flatnonzero(head)]][np.cumsum(head) - 1]
            at = new[order]
            repeat[at[(ids[at] != ids[lead]) | (starts[at] != starts[lead])]] = True
        ids, starts = ids[repeat], starts[repeat]
        part = (mixed(ids.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((starts, ids, part))
        parts = np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []
        return pa.table({"part": pa.array([int(part[g[0]]) for g in parts], pa.int64()),
                         "ids": pa.array([_planes(_steps(ids[g])) for g in parts], pa.binary()),
                         "starts": pa.array([_planes(_steps(starts[g])) for g in parts], pa.binary())})

    def gathered(group: pa.Table) -> pa.Table:
        ids, starts = _positions(group.to_pylist())
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        cuts = np.flatnonzero(np.diff(ids)) + 1
        found = [merged(s.astype(np.int64), window).astype(np.uint32).tobytes() for s in np.split(starts, cuts)]
        return pa.table({"doc_id": ids[np.concatenate([[0], cuts])], "stretches": pa.array(found, pa.binary())})

    return (documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), "text")
            .mapInArrow(hashed, "bucket long, known boolean, ids binary, starts binary, keys binary")
            .groupBy("bucket").applyInArrow(marked, "part long, ids binary, starts binary")
            .groupBy("part").applyInArrow(gathered, "doc_id long, stretches binary"))


def cut(text: bytes, stretches: np.ndarray) -> tuple[bytes, int, int]:
    """``text`` without the words of ``stretches``; words before, words removed.

    A removed word takes the white space behind it along.
    """
    places = np.array([m.start() for m in _WORD.finditer(text)] + [len(text)])
    kept, at = [], 0
    for begin, end in stretches:
        kept.append(text[at:places[begin]])
        at = places[end]
    return b"".join([*kept, text[at:]]), len(places) - 1, int(np.diff(stretches).sum())


def remove_repeats(documents: DataFrame, key: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, plus ``n_words`` and ``n_removed``.

    ``key`` names the column that tells documents apart and puts them in order. ``n_words``
    counts the words before the cut. Existing columns of these two names are replaced.
    """
    rest = documents.drop("n_words", "n_removed")
    found = repeated_stretches(documents, key, window).toDF("__doc_id", "__stretches")
    joined = rest.join(found, F.col(key) == F.col("__doc_id"), "left").drop("__doc_id")
    schema = T.StructType([*rest.schema.fields, T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType())])
    at = rest.columns.index("text")

    def cleaned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts, counts = [], []
            for text, found in zip(piece["text"].cast(pa.binary()).to_pylist(), piece["__stretches"].to_pylist()):
                if found:
                    text, total, gone = cut(text, np.frombuffer(found, np.uint32).astype(np.int64).reshape(-1, 2))
                else:
                    total, gone = len((text or b"").split()), 0
                texts.append(text)
                counts.append((total, gone))
            columns = piece.columns[:-1]
            columns[at] = pa.array(texts, pa.binary()).cast(pa.string())
            total, gone = np.array(counts, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([*columns, pa.array(total), pa.array(gone)], names=schema.names)

    return joined.mapInArrow(cleaned, schema)
