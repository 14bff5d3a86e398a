"""Nearest vectors by inner product, with an inverted multi-index.

Vectors are cut in two halves, and each half is quantised with its own
centroids. A pair of centroids is a cell. For a query, cells are visited in
the order of the summed inner products of its halves with the two centroids,
taken from a heap, until they hold the wanted share of all different vectors, and
rows enough for all neighbours.
The vectors found there are ranked by their exact inner product.

``share`` trades time for recall. Embeddings with clear clusters need a small
share. The default suits the hardest case, directions without structure, where
it finds over nine in ten of the true neighbours.

Cells are gathered into blocks of bounded size, and a large cell fills several
blocks, so no vector that occurs very often burdens one task. Each query goes
once to every block that holds a cell it visits.

Edge cases: vectors that are null, zero, of another length than most, or that hold
null or non-finite components take no part, as queries or as neighbours. Ties go to
the smaller id. A query never finds rows with its own id. With fewer candidates
than asked for, all of them are returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.operators.materialize import materialize

#: Vectors that the centroids are fitted on, at most.
SAMPLE_ROWS = 20_000
#: Share of all different vectors that a query looks at.
SHARE = 0.75
#: Centroids of each half, at most; bounds the table of cells.
MAX_CENTROIDS = 512
#: Vectors, and queries, that one task handles together.
BLOCK_ROWS = 8192
BLOCK_QUERIES = 50_000


@dataclass
class Index:
    """``centroids`` holds one table per half; ``different`` and ``rows`` count each cell's vectors."""

    centroids: tuple[np.ndarray, np.ndarray]
    different: np.ndarray
    rows: np.ndarray
    first_block: np.ndarray
    blocks: np.ndarray


def kmeans(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced starting points."""
    centres = points[np.linspace(0, len(points) - 1, k).astype(int)].copy()
    for _ in range(rounds):
        nearest = quantise(points, centres)
        counts = np.bincount(nearest, minlength=k)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def quantise(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


def usable(vectors: DataFrame, size: int) -> DataFrame:
    """(vec_id, query, vector) of the rows that take part; ``vector`` as packed doubles."""
    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array(batch["vector"].to_pylist(), np.float64).reshape(batch.num_rows, size)
            yield pa.record_batch([batch["vec_id"], batch["query"],
                                   pa.array([r.tobytes() for r in rows], pa.binary())],
                                  names=["vec_id", "query", "vector"])

    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where((F.size("vector") == size) & ~bad & F.exists("vector", lambda x: x != 0))
            .mapInArrow(packed, "vec_id long, query boolean, vector binary"))


def _matrix(column: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.float64).reshape(-1, size)


def visit(scores: tuple[np.ndarray, np.ndarray], index: Index, wanted: float, least: int) -> list[int]:
    """Cells in the order of summed scores until they hold ``wanted`` different vectors and ``least`` rows."""
    k = len(scores[0])
    left, right = np.argsort(-scores[0], kind="stable"), np.argsort(-scores[1], kind="stable")
    a, b = scores[0][left].tolist(), scores[1][right].tolist()
    left, right = left.tolist(), right.tolist()
    heap, cells, held, found = [(-a[0] - b[0], 0, 0)], [], 0, 0
    while heap and (held < wanted or found < least):
        _, i, j = heapq.heappop(heap)
        cell = left[i] * k + right[j]
        if index.rows[cell]:
            cells.append(cell)
            held += index.different[cell]
            found += index.rows[cell]
        # Each row of the table of pairs goes on to the right; the next row opens with its first pair.
        if j + 1 < k:
            heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if j == 0 and i + 1 < k:
            heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))
    return cells


def search(vectors: DataFrame, vec_id: str, vector: str, is_query: Column, neighbours: int = 20,
           share: float = SHARE) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for each query row."""
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.coalesce(is_query, F.lit(False)).alias("query"),
                          F.col(vector).cast("array<double>").alias("vector")).where("vec_id IS NOT NULL")
    usual = rows.where(F.size("vector") > 0).groupBy(F.size("vector").alias("size")).count() \
        .orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, half = usual["size"], usual["size"] // 2
    rows = usable(rows, size)
    sample = _matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector")
                     .toArrow()["vector"], size)
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    k = int(min(MAX_CENTROIDS, len(sample), max(1, round(usual["count"] ** 0.5 / 8))))
    centroids = kmeans(sample[:, :half], k), kmeans(sample[:, half:], k)

    def placed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = _matrix(batch["vector"], size)
            cells = quantise(data[:, :half], centroids[0]) * k + quantise(data[:, half:], centroids[1])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)],
                                             names=["vec_id", "query", "vector", "cell"])

    stored = materialize(rows.mapInArrow(placed, "vec_id long, query boolean, vector binary, cell long"), "vectors")
    # Equal vectors are counted once, so that a frequent one does not end a search early.
    cells = (stored.groupBy("cell", F.xxhash64("vector").alias("hash"))
             .agg(F.count("*").alias("rows"), F.count_if("query").alias("queries"))
             .groupBy("cell").agg(F.count("*").alias("different"), F.sum("rows").alias("rows"),
                                  F.sum("queries").alias("queries")).toArrow())
    index = _index(centroids, *(cells[c].to_numpy() for c in ("cell", "different", "rows")))
    parts = max(1, -(-int(np.sum(cells["queries"].to_numpy())) // BLOCK_QUERIES))
    wanted = share * index.different.sum()

    def dealt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, ids = batch["cell"].to_numpy(), batch["vec_id"].to_numpy()
            blocks = index.first_block[at] + ids % index.blocks[at]
            yield pa.RecordBatch.from_arrays([pa.array(blocks), *(batch[c] for c in ("vec_id", "vector", "cell"))],
                                             names=["block", "vec_id", "vector", "cell"])

    def asked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in range(batch.num_rows):
                row = batch.slice(one, 1)
                data = _matrix(row["vector"], size)[0]
                found = np.array(visit((centroids[0] @ data[:half], centroids[1] @ data[half:]),
                                       index, wanted, neighbours + 1), np.int64)
                owners = np.concatenate([index.first_block[c] + np.arange(index.blocks[c]) for c in found])
                which = np.repeat(found, index.blocks[found])
                order = np.argsort(owners, kind="stable")
                blocks, starts = np.unique(owners[order], return_index=True)
                lists = [c.tobytes() for c in np.split(which[order], starts[1:])]
                n = len(blocks)
                yield pa.record_batch([pa.array(blocks), pa.array([row["vec_id"][0].as_py()] * n, pa.int64()),
                                       pa.array([row["vector"][0].as_py()] * n, pa.binary()),
                                       pa.array(lists, pa.binary())],
                                      names=["block", "query_id", "vector", "cells"])

    def ranked(rows: pa.Table, queries: pa.Table) -> pa.Table:
        return _nearest(rows, queries, size, neighbours)

    sides = (stored.mapInArrow(dealt, "block long, vec_id long, vector binary, cell long")
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))),
             stored.where("query").mapInArrow(asked, "block long, query_id long, vector binary, cells binary")
             .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int")))
    found = (sides[0].groupBy("block", "part").cogroup(sides[1].groupBy("block", "part"))
             .applyInArrow(ranked, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))


def _index(centroids: tuple[np.ndarray, np.ndarray], cells: np.ndarray, different: np.ndarray,
           rows: np.ndarray) -> Index:
    """Lay cells side by side into blocks; a cell of more than ``BLOCK_ROWS`` rows gets its own."""
    total = len(centroids[0]) ** 2
    counts = np.zeros((2, total), np.int64)
    counts[:, cells] = different, rows
    first, blocks = np.zeros(total, np.int64), np.ones(total, np.int64)
    block, filled = 0, 0
    for cell, n in enumerate(counts[1].tolist()):
        if filled and filled + n > BLOCK_ROWS:
            block, filled = block + 1, 0
        first[cell], blocks[cell] = block, max(1, -(-n // BLOCK_ROWS))
        filled += n
        if n > BLOCK_ROWS:
            block, filled = block + blocks[cell], 0
    return Index(centroids, counts[0], counts[1], first, blocks)


def _nearest(rows: pa.Table, queries: pa.Table, size: int, neighbours: int) -> pa.Table:
    """The best of a block's vectors for each query that visits it."""
    results = []
    if rows.num_rows and queries.num_rows:
        order = np.argsort(rows["vec_id"].to_numpy(), kind="stable")
        ids, cells = rows["vec_id"].to_numpy()[order], rows["cell"].to_numpy()[order]
        data = _matrix(rows["vector"], size)[order]
        # Of equal vectors, only those with the smallest ids can be among the nearest.
        same = np.unique(data.view(f"V{8 * size}").ravel(), return_inverse=True)[1]
        grouped = np.argsort(same, kind="stable")
        place = np.arange(len(same)) - np.searchsorted(same[grouped], same[grouped])
        kept = np.sort(grouped[place <= neighbours])
        ids, cells, data = ids[kept], cells[kept], data[kept]
        names, local = np.unique(cells, return_inverse=True)
        query_ids, points = queries["query_id"].to_numpy(), _matrix(queries["vector"], size)
        lists = queries["cells"].to_pylist()
        for start in range(0, len(points), 256):
            some = slice(start, start + 256)
            visited = np.zeros((len(query_ids[some]), len(names)), bool)
            for i, cell in enumerate(lists[some]):
                visited[i] = np.isin(names, np.frombuffer(cell, np.int64))
            open_ = visited[:, local] & (ids != query_ids[some, None])
            scores = np.where(open_, points[some] @ data.T, -np.inf)
            cut = min(neighbours, scores.shape[1]) - 1
            least = -np.partition(-scores, cut, axis=1)[:, cut]
            q, r = np.nonzero(open_ & (scores >= least[:, None] - 1e-9 * (1 + np.abs(np.where(np.isfinite(least), least, 0)))[:, None]))
            # Summed the same way for every pair, so that equal vectors tie exactly.
            results.append((query_ids[some][q], ids[r], (points[some][q] * data[r]).sum(1)))
    columns = [np.concatenate(c) for c in zip(*results)] if results else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))
