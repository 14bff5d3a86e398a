"""Finding stretches of text that repeat one and the same phrase.

A run is a stretch of consecutive words with a smallest period: words that far apart
are identical, and neither neighbour of the stretch extends it. Only runs of at least
``LEAST_WORDS`` words and ``LEAST_TIMES`` periods count.

Every run holds a root, one period long, that is a Lyndon word: the smallest of its
rotations, in the order of words or in the reverse order. There, the root is also the
longest Lyndon word that starts at its place, which ends where the next smaller suffix
starts. So each word gives one candidate for each order, and extending it as far as it
repeats to both sides gives the whole run. How far two places agree is the depth of the
lowest common ancestor of their leaves in a suffix tree, built with Ukkonen's algorithm,
and the least depth between them on an Euler tour of that tree, found in constant time
from tables of minima. A second tree, of the reversed words, serves for the left side.

In a run, any window of as many words as two thirds of the shortest run occurs again one
period further on or back, and such windows cover all its words. Words outside all windows
that occur twice in their document are therefore in no run, and are left out of the trees.

Words are compared by 64-bit hashes. Edge cases: null texts have no words; rows that repeat
an id, or have none, are judged on their own, like any other.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopwright.llm.texts import covered, hashed_words, mixed, pieces, raw_texts, windows

LEAST_WORDS = 24
LEAST_TIMES = 3
#: Neighbours on a tour whose minima are kept together.
BLOCK = 16

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def suffix_tree(symbols: list[int]) -> tuple[list[dict[int, int] | None], list[int], list[int]]:
    """Ukkonen's algorithm: the arcs of each node, and where each node's label starts and ends.

    The last symbol must occur nowhere else. Leaves have no arcs; node 0 is the root.
    """
    size = len(symbols)
    arcs: list[dict[int, int] | None] = [{}]
    begin, end, link = [0], [0], [0]
    node = edge = length = waiting = 0
    for at, symbol in enumerate(symbols):
        waiting += 1
        last = 0
        while waiting:
            if not length:
                edge = at
            child = arcs[node].get(symbols[edge])
            if child is None:
                arcs[node][symbols[edge]] = len(arcs)
                arcs.append(None)
                begin.append(at)
                end.append(size)
                link.append(0)
                if last:
                    link[last] = node
                last = node
            else:
                span = min(end[child], at + 1) - begin[child]
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                middle = begin[child] + length
                if symbols[middle] == symbol:
                    length += 1
                    if last:
                        link[last] = node
                    break
                split = len(arcs)
                arcs[node][symbols[edge]] = split
                arcs += {symbol: split + 1, symbols[middle]: child}, None
                begin += begin[child], at
                end += middle, size
                link += 0, 0
                begin[child] = middle
                if last:
                    link[last] = split
                last = split
            waiting -= 1
            if node:
                node = link[node]
            elif length:
                length -= 1
                edge = at - waiting + 1
    return arcs, begin, end


class Agreement:
    """How many symbols any two places of a sequence have in common, read to the right."""

    def __init__(self, symbols: np.ndarray):
        """``symbols`` are whole numbers from 1."""
        self.size = len(symbols)
        arcs, begin, end = suffix_tree([*symbols.tolist(), 0])
        # The Euler tour notes a node's depth on entering it and after each of its children.
        tour, leaves, places = [], [], []
        ahead = [(0, 0)]
        while ahead:
            node, depth = ahead.pop()
            tour.append(depth)
            if node < 0:
                continue
            below = arcs[node]
            if below is None:
                leaves.append(self.size + 1 - depth)
                places.append(len(tour) - 1)
                continue
            for _, child in sorted(below.items(), reverse=True):
                ahead.append((-1, depth))
                ahead.append((child, depth + end[child] - begin[child]))
        #: Suffixes in their order, and the rank of each.
        self.rank = np.empty(self.size + 1, np.int64)
        self.rank[leaves] = np.arange(len(leaves))
        self.place = np.empty(self.size + 1, np.int64)
        self.place[leaves] = places
        blocks = -(-len(tour) // BLOCK)
        self.tour = np.zeros((blocks, BLOCK), np.int32)
        self.tour.ravel()[:len(tour)] = tour
        self.ahead = np.minimum.accumulate(self.tour, axis=1)
        self.back = np.minimum.accumulate(self.tour[:, ::-1], axis=1)[:, ::-1]
        self.least = [self.tour.min(axis=1)]
        while 2 << len(self.least) - 1 <= blocks:
            half = 1 << len(self.least) - 1
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Common symbols from each place of ``left`` and the different one of ``right`` on."""
        a, b = self.place[left], self.place[right]
        a, b = np.minimum(a, b), np.maximum(a, b)
        first, last = a // BLOCK, b // BLOCK
        result = np.minimum(self.back.ravel()[a], self.ahead.ravel()[b])
        between = last - first - 1
        for level in np.unique(np.frexp(between[between > 0])[1]) - 1:
            some = np.flatnonzero((between > 0) & (between >> level == 1))
            table = self.least[level]
            result[some] = np.minimum(result[some], np.minimum(
                table[first[some] + 1], table[last[some] - (1 << level)]))
        same = np.flatnonzero(first == last)
        inside = np.arange(BLOCK)
        rows = np.where((inside >= a[same, None] % BLOCK) & (inside <= b[same, None] % BLOCK),
                        self.tour[first[same]], np.iinfo(np.int32).max)
        result[same] = rows.min(axis=1)
        return result.astype(np.int64)


def next_smaller(rank: list[int]) -> np.ndarray:
    """For each place, the next one with a smaller rank; the end if there is none."""
    found, waiting = [len(rank)] * len(rank), []
    for at, value in enumerate(rank):
        while waiting and rank[waiting[-1]] > value:
            found[waiting.pop()] = at
        waiting.append(at)
    return np.array(found, np.int64)


def runs(symbols: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> np.ndarray:
    """(start, length, period) of each run among ``symbols``, by start, then period."""
    size = len(symbols)
    if size < least:
        return np.empty((0, 3), np.int64)
    symbols = np.unique(symbols, return_inverse=True)[1] + 1
    ahead, back = Agreement(symbols), Agreement(symbols[::-1])
    found = []
    for rank in (ahead.rank, size - ahead.rank):
        period = next_smaller(rank.tolist())[:size] - np.arange(size)
        start = np.flatnonzero((period * times <= size) & (np.arange(size) + period < size))
        period = period[start]
        right = ahead(start, start + period)
        # In the reversed sequence, place i lies at size - 1 - i; what comes before it starts at size - i.
        left = np.where(start > 0, back(size - start, size - start - period), 0)
        length = left + period + right
        long = length >= np.maximum(least, times * period)
        found.append(np.column_stack([start - left, length, period])[long])
    found = np.unique(np.concatenate(found), axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def repeated_stretches(hashes: np.ndarray, bounds: np.ndarray, least: int, times: int) -> np.ndarray:
    """Which words lie in a window that occurs twice in their text; all words of runs do."""
    size = least - least // times
    first, keys = windows(hashes, bounds, size)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[first]
    keys = mixed(keys + mixed(text.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    again = np.zeros(len(keys) + 1, bool)
    again[1:-1] = keys[order][1:] == keys[order][:-1]
    return covered(first[order[again[1:] | again[:-1]]], size, len(hashes))


def text_runs(hashes: np.ndarray, repeated: np.ndarray, least: int, times: int) -> np.ndarray:
    """The runs of one text, from its stretches of ``repeated`` words."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], repeated, [False]]))).reshape(-1, 2)
    edges = edges[np.diff(edges)[:, 0] >= least]
    if not len(edges):
        return np.empty((0, 3), np.int64)
    # Stretches stand in one sequence, each followed by a symbol of its own.
    known, symbols = np.unique(hashes, return_inverse=True)
    parts = [np.append(symbols[a:b], len(known) + i) for i, (a, b) in enumerate(edges)]
    found = runs(np.concatenate(parts), least, times)
    sizes = np.array([len(p) for p in parts])
    starts = np.cumsum(sizes) - sizes
    part = np.searchsorted(starts, found[:, 0], side="right") - 1
    found[:, 0] += edges[part, 0] - starts[part]
    return found


def find_runs(documents: DataFrame, least: int = LEAST_WORDS, times: int = LEAST_TIMES) -> DataFrame:
    """``documents`` with ``runs`` (start, length, period) and ``collapsed``.

    ``start`` counts words from 0. ``collapsed`` is the text with one space between words
    and without the words that a run repeats: of each run, only the first period stays,
    unless another run drops it. Existing columns of these names are replaced.
    ``times`` must be 2 at least.
    """
    rest = documents.drop("runs", "collapsed")
    schema = T.StructType([*rest.schema.fields, T.StructField("runs", T.DataType.fromDDL(RUNS)),
                           T.StructField("collapsed", T.StringType())])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = raw_texts(piece["text"])
            hashes, bounds = hashed_words(texts)
            repeated = repeated_stretches(hashes, bounds, least, times)
            any_repeated = np.add.reduceat(np.append(repeated, False), bounds[:-1]) * (np.diff(bounds) > 0)
            lists, kept = [], []
            for i, text in enumerate(texts):
                words, found = text.split(), ()
                if any_repeated[i]:
                    own = slice(bounds[i], bounds[i + 1])
                    found = text_runs(hashes[own], repeated[own], least, times)
                    gone = np.zeros(len(words) + 1, np.int64)
                    np.add.at(gone, found[:, 0] + found[:, 2], 1)
                    np.add.at(gone, found[:, 0] + found[:, 1], -1)
                    words = [w for w, g in zip(words, np.cumsum(gone).tolist()) if not g]
                    found = found.tolist()
                lists.append([dict(zip(("start", "length", "period"), run)) for run in found])
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [*piece.columns, pa.array(lists, kind), pa.array(kept, pa.binary()).cast(pa.string())],
                names=schema.names)

    return rest.mapInArrow(searched, schema)
