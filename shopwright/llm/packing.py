"""Packing tokenized examples into training sequences under several limits.

A sequence has room for so many tokens, so many segments and so many tokens
that bear loss. Sequences are filled one after another with the dot-product
heuristic of vector bin packing: of all examples that fit, the one whose needs
point most in the direction of the room that is left is placed. When none fits
whole, the one that fills most of the gap is cut. A sequence that cannot be
filled ends at a power of two, where it needs no padding, and what is left over
goes back to the pool.

Each task packs its own documents, so texts are never shuffled, and a task that
runs again gives the same sequences. At a task's end, what is left forms a few
sequences whose lengths are powers of two.

Edge cases: a null text is one end token; tokens of a prompt bear no loss; a
null prompt is empty. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.llm.texts import byte_letters, pieces, raw_texts

MAX_TOKENS = 4096
MAX_SEGMENTS = 256
#: Tokens waiting in the pool before sequences are filled; gives the heuristic a choice.
POOL_TOKENS = 64 * MAX_TOKENS
#: Distinct chunks and distinct words whose ids a worker remembers, each.
REMEMBERED = 600_000

# Text in these letters needs no Unicode normalisation, and the tokenizer's own
# rule for cutting it into words reads as below.
_PLAIN = re.compile("[!-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+")
_WORD = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]"
                   "|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+")

PIECE = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
         "loss_tokens long, ids binary")


class Words(dict):
    """Ids, as little-endian 32-bit bytes, of single words in plain lower-case letters."""

    def __init__(self, tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        # The model alone, without the steps that plain words do not need, is much faster.
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        self[word] = data = np.array([t.id for t in tokens], "<u4").tobytes()
        return data


class Encoder(dict):
    """Ids of chunks, which are text between white space.

    The tokenizer drops white space before it looks for tokens, so each chunk can
    be encoded once and remembered. Most chunks not seen before, like a known word
    with another full stop or capital, are put together from known words.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.words = Words(tokenizer)

    def __missing__(self, chunk: bytes) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        text = chunk.decode()
        if _PLAIN.fullmatch(text) and "<|" not in text:
            data = b"".join(map(self.words.__getitem__, _WORD.findall(text.lower())))
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            data = np.array(ids, "<u4").tobytes()
        self[chunk] = data
        return data

    def ids(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)


class Pool:
    """Examples that wait for a place; numbers of tokens, and of those before the loss starts."""

    def __init__(self, limits: tuple[int, int, int]):
        self.limits = np.array(limits, np.float64)
        self.names: list[int] = []
        self.start = np.empty(0, np.int64)
        self.left = np.empty(0, np.int64)
        self.quiet = np.empty(0, np.int64)

    def add(self, names: list[int], tokens: np.ndarray, quiet: np.ndarray) -> None:
        keep = self.left > 0
        self.names = [n for n, k in zip(self.names, keep) if k] + names
        self.start = np.concatenate([self.start[keep], np.zeros(len(names), np.int64)])
        self.left = np.concatenate([self.left[keep], tokens])
        self.quiet = np.concatenate([self.quiet[keep], quiet])

    def fill(self) -> list[tuple[int, int, int, int]]:
        """One sequence: (name, start, length, loss tokens) of each piece, in order."""
        placed: list[tuple[int, int, int]] = []
        used = np.zeros(3)
        while True:
            room = self.limits - used
            loss = np.maximum(0, self.left - self.quiet)
            most = np.minimum(np.minimum(self.left, room[0]), self.quiet + room[2])
            if room[1] < 1 or not len(most) or most.max() < 1:
                break
            whole = (most == self.left) & (self.left > 0)
            if whole.any() and (room[1] > 1 or most[whole].max() == room[0]):
                weight = room / self.limits ** 2
                match = self.left * weight[0] + weight[1] + loss * weight[2]
                i = int(np.argmax(np.where(whole, match, -1)))
            else:
                i = int(np.argmax(most))
            used += self._take(placed, i, int(most[i]))
        length = int(used[0])
        if length < self.limits[0] and length & (length - 1):
            self._trim(placed, length - (1 << length.bit_length() - 1))
        return [(self.names[i], start, n, loss) for i, start, n, loss in placed]

    def _take(self, placed: list, i: int, n: int) -> tuple[int, int, int]:
        quiet = min(n, int(self.quiet[i]))
        placed.append((i, int(self.start[i]), n, n - quiet))
        self.start[i] += n
        self.left[i] -= n
        self.quiet[i] -= quiet
        return n, 1, n - quiet

    def _trim(self, placed: list, surplus: int) -> None:
        """Put the last ``surplus`` tokens back into the pool."""
        while surplus:
            i, start, n, loss = placed.pop()
            back = min(n, surplus)
            # Loss tokens are a piece's last, so they are the first to go back.
            quiet = max(0, back - loss)
            self.start[i] -= back
            self.left[i] += back
            self.quiet[i] += quiet
            surplus -= back
            if back < n:
                placed.append((i, start, n - back, loss - (back - quiet)))


def pack(documents: DataFrame, tokenizer: str, end_id: int = 2, prompt: str | None = None,
         max_tokens: int = MAX_TOKENS, max_segments: int = MAX_SEGMENTS,
         max_loss_tokens: int | None = None) -> DataFrame:
    """One row per piece of a document, with its place in a sequence and its ids.

    ``tokenizer`` is the path of a tokenizer file whose tokens never hold white
    space. ``end_id`` closes each document. ``prompt`` names a text column that
    goes before ``text`` and bears no loss. ``ids`` holds little-endian
    unsigned 32-bit numbers.
    """
    limits = (max_tokens, max_segments, max_loss_tokens or max_tokens)
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        context = TaskContext.get()
        sequence = (context.partitionId() if context else 0) << 33
        pool, ids, number = Pool(limits), {}, 0

        def sequences(least: int) -> pa.RecordBatch:
            nonlocal sequence
            rows, waiting = [], int(pool.left.sum())
            while waiting > least:
                offset = 0
                for name, start, n, loss in pool.fill():
                    doc_id, data = ids[name]
                    rows.append((doc_id, start, n, len(data) // 4, sequence, offset, loss,
                                 data[4 * start:4 * (start + n)]))
                    offset += n
                waiting -= offset
                sequence += 1
            columns = list(zip(*rows)) if rows else [()] * 8
            return pa.record_batch([pa.array(c, pa.binary() if k == 7 else pa.int64())
                                    for k, c in enumerate(columns)],
                                   names=[c.split()[0] for c in PIECE.split(", ")])

        for piece in pieces(batches, max_bytes=2 << 20):
            texts = raw_texts(piece["text"])
            before = [encoder.ids(p) for p in raw_texts(piece["prompt"])] if prompt else [b""] * len(texts)
            data = [b + encoder.ids(t) + end for b, t in zip(before, texts)]
            names = list(range(number, number + len(data)))
            number += len(data)
            ids = {n: ids[n] for n, left in zip(pool.names, pool.left) if left}
            ids.update(zip(names, zip(piece["doc_id"].to_pylist(), data)))
            pool.add(names, np.array([len(d) // 4 for d in data], np.int64),
                     np.array([len(b) // 4 for b in before], np.int64))
            yield sequences(POOL_TOKENS)
        yield sequences(0)

    columns = [F.col("doc_id").cast("long"), "text"] + ([F.col(prompt).alias("prompt")] if prompt else [])
    return documents.select(*columns).mapInArrow(packed, PIECE)
