"""Exact top-k inner-product search over integer vectors with block-at-a-time pruning."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def quantized(vector: Column, scale: float = 64) -> Column:
    """``floor(scale * x)`` of every component; null for a vector with a missing or non-finite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(F.lit(scale) * x.cast("double"))))


class TopK:
    """The best candidates seen so far of many queries."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))
        self.least = np.full(len(queries), np.iinfo(np.int64).min)  # the k-th best score, once there are k

    def add(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray) -> None:
        query, ids, score = (np.concatenate(x) for x in ((self.query, query), (self.id, ids), (self.score, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        best = place < self.k
        self.query, self.id, self.score = query[best], ids[best], score[best]
        full = place == self.k - 1
        self.least[query[full]] = score[full]

    def search(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int) -> None:
        """Score candidates in blocks of neighbouring ids.

        A block's bound for a query sums, over the query's terms, what the block's largest (for a negative
        weight, smallest) value of that term could give.  Each query takes the blocks from the highest bound
        down and stops when a bound falls below its k-th best score.
        """
        starts = np.arange(0, len(ids), block_rows)
        highest, lowest = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        bounds = _product(np.maximum(self.queries, 0), highest) + _product(np.minimum(self.queries, 0), lowest)
        order = np.argsort(-bounds, axis=1, kind="stable")
        active = np.arange(len(self.queries))
        for turn in range(len(starts)):
            # An equal score may still win by its smaller id.
            active = active[bounds[active, order[active, turn]] >= self.least[active]]
            if not len(active):
                return
            found = []
            for block in np.unique(order[active, turn]):
                asking = active[order[active, turn] == block]
                rows = slice(starts[block], starts[block] + block_rows)
                scores = _product(self.queries[asking], vectors[rows])
                good = (scores >= self.least[asking][:, None]) & (self.query_ids[asking][:, None] != ids[rows])
                query, candidate = np.nonzero(good)
                found.append((asking[query], ids[rows][candidate], scores[query, candidate]))
            self.add(*(np.concatenate(x) for x in zip(*found)))


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact ``a @ b.T`` of integers, in floating point where no sum can exceed its 53 bits."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2 ** 53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector",
          block_rows: int = 256, queries_per_search: int = 20_000) -> DataFrame:
    """The ``k`` candidates with the highest inner product for each query: ``query_id``, ``rank``, ``id``, ``score``.

    Vectors are arrays of long; ids are long.  A query's own id is no candidate for it.  Ties go to the smaller id.
    Null vectors take no part, and a shorter vector counts as padded with zeros.  Ids are taken to be
    unique among queries; a candidate id that repeats counts each time.  Scores must fit a long.

    Queries go to the workers ``queries_per_search`` at a time, so a task never holds more of them; each such
    round reads the candidates once.
    """
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")]
    asked, stored = (df.select(*columns).where("id IS NOT NULL AND vector IS NOT NULL") for df in (queries, candidates))
    ranges = stored.repartitionByRange("id").sortWithinPartitions("id")
    searches, part = [], []
    for row in asked.toLocalIterator():
        part.append(row)
        if len(part) == queries_per_search:
            searches.append(_search(ranges, part, k, block_rows))
            part = []
    if part or not searches:
        searches.append(_search(ranges, part, k, block_rows))
    found = functools.reduce(DataFrame.union, searches)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _matrix(vectors: list, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector[:width]
    return matrix


def _search(ranges: DataFrame, queries: list, k: int, block_rows: int) -> DataFrame:
    width = max((len(q["vector"]) for q in queries), default=0)
    shared = ranges.sparkSession.sparkContext.broadcast(
        (np.array([q["id"] for q in queries], np.int64), _matrix([q["vector"] for q in queries], width)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = shared.value
        best = TopK(ids, vectors, k)
        for batch in batches:
            if len(batch) and len(ids):
                lists = batch.column("vector")
                values, sizes = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
                matrix = values.reshape(len(batch), -1) if (sizes == width).all() else _matrix(
                    np.split(values, np.cumsum(sizes)[:-1]), width)
                best.search(batch.column("id").to_numpy(), matrix, block_rows)
        yield pa.RecordBatch.from_arrays([pa.array(ids[best.query]), pa.array(best.id), pa.array(best.score)],
                                         ["query_id", "id", "score"])

    return ranges.mapInArrow(run, "query_id long, id long, score long")
