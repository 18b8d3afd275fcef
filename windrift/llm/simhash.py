"""Near-duplicate documents by 64-bit SimHash fingerprints and a Gray-order hierarchical index."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices
from windrift.llm.components import connected_components
from windrift.llm.storage import store

_LOW_BITS = np.uint64(0x0101010101010101)
_ALL = (1 << 64) - 1


def fingerprint(text: str, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a whole text: bit k is set if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, A-Z in lower case.  A text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = np.concatenate([[0], ends + 1])[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(first.tolist(), last.tolist())),
                         np.uint64, len(last))
    ones = np.zeros((8, 8), np.int64)  # [k, byte]: how often bit k of that byte is set
    for k in range(8):
        lanes = (hashes >> np.uint64(k)) & _LOW_BITS
        # Eight counters of one byte each in every sum: none overflows within 255 hashes.
        sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        ones[k] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    bits = (ones.T.reshape(-1) * 2 > len(hashes))
    return int(np.packbits(bits, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = 3) -> DataFrame:
    """``id`` and signed 64-bit ``fingerprint`` of every row; a missing text counts as one without words."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            found = np.array([fingerprint(t, shingle_words) for t in texts.to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found.view(np.int64))],
                                             ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit code in the reflected Gray sequence, where neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Fingerprints in Gray order under a tree of shared bit patterns.

    Every node knows the bits on which all fingerprints below it agree.  A node keeps only those bits that
    its parent does not settle already, so a search adds up differences on its way down and leaves a whole
    group as soon as the sum exceeds the limit.
    """

    FANOUT = 8

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes), kind="stable")]
        every, some = [self.codes], [self.codes]
        while len(every[-1]) > self.FANOUT:
            groups = np.arange(0, len(every[-1]), self.FANOUT)
            every.append(np.bitwise_and.reduceat(every[-1], groups))
            some.append(np.bitwise_or.reduceat(some[-1], groups))
        self.levels = []  # from the top: the agreed bits' values, and which bits are new at this level
        settled = np.zeros(1, np.uint64)
        for high, low in zip(reversed(every), reversed(some)):
            agreed = ~(high ^ low)
            parents = np.arange(len(high)) // self.FANOUT if self.levels else np.zeros(len(high), np.int64)
            self.levels.append((high, agreed & ~settled[parents]))
            settled = agreed

    def pairs_within(self, limit: int, same: np.ndarray | None = None,
                     chunk: int = 1 << 11) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions ``i < j`` in :attr:`codes` of all pairs that differ in at most ``limit`` bits.

        ``same``: bits in which the two must not differ at all.
        """
        exact = np.uint64(0) if same is None else same
        for start in range(0, len(self.codes), chunk):
            sought = self.codes[start:start + chunk]
            query = np.repeat(np.arange(len(sought)), len(self.levels[0][0]))
            node = np.tile(np.arange(len(self.levels[0][0])), len(sought))
            apart = np.zeros(len(query), np.uint8)
            for depth, (values, new) in enumerate(self.levels):
                if depth:
                    query, apart = np.repeat(query, self.FANOUT), np.repeat(apart, self.FANOUT)
                    node = (node[:, None] * self.FANOUT + np.arange(self.FANOUT)).reshape(-1)
                    inside = node < len(values)
                    query, apart, node = query[inside], apart[inside], node[inside]
                # A node whose last fingerprint stands before the sought one only repeats earlier pairs.
                size = self.FANOUT ** (len(self.levels) - 1 - depth)
                differs = (sought[query] ^ values[node]) & new[node]
                apart = apart + np.bitwise_count(differs)
                keep = (apart <= limit) & ((differs & exact) == 0) & ((node + 1) * size - 1 > query + start)
                query, apart, node = query[keep], apart[keep], node[keep]
            yield query + start, node


def forest(codes: np.ndarray, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, root) that connect the same codes as all ``pairs`` do, one per linked code."""
    root = np.arange(len(codes))

    def top(nodes: np.ndarray) -> np.ndarray:
        above = root[nodes]
        while not np.array_equal(above, root[above]):
            above = root[above]
        root[nodes] = above
        return above

    for a, b in pairs:
        while len(a):
            a_root, b_root = top(a), top(b)
            apart = a_root != b_root
            a, b, a_root, b_root = a[apart], b[apart], a_root[apart], b_root[apart]
            np.minimum.at(root, np.maximum(a_root, b_root), np.minimum(a_root, b_root))
    top(np.arange(len(codes)))
    linked = np.flatnonzero(root != np.arange(len(codes)))
    return codes[linked], codes[root[linked]]


def _split(settled: int) -> list[int]:
    """``settled`` bits with each third of the others: two codes that differ in two bits agree on one of these."""
    free = [k for k in range(64) if not settled >> k & 1]
    return [settled | sum(1 << k for k in free[i * len(free) // 3:(i + 1) * len(free) // 3]) for i in range(3)]


def _signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def near_links(codes: DataFrame, group_rows: int = 100_000) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints differing in at most two bits.

    ``codes`` holds each ``fingerprint`` once.  Two codes with at most two differing bits agree on a third of
    the bits, so each code joins three groups, one per third, and every group is searched by itself.  A
    group of over ``group_rows`` codes is divided again by thirds of its remaining bits, twice if need be,
    after which fewer than 20 bits are free: no group exceeds 2**20 codes, however the corpus looks.
    """
    masks = [_split(0)]
    masks.append([m for settled in masks[0] for m in _split(settled)])
    masks.append([m for settled in masks[1] for m in _split(settled)])

    def grouped(rows: DataFrame, options: F.Column) -> DataFrame:
        return (rows.select("fingerprint", F.explode(options).alias("mask"))
                .withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask"))))

    def finer(level: int) -> F.Column:
        return F.create_map(*[x for i, m in enumerate(masks[level - 1]) for x in (
            F.lit(_signed(m)), F.array(*[F.lit(_signed(k)) for k in masks[level][3 * i:3 * i + 3]]))])[F.col("mask")]

    groups = store(grouped(codes, F.array(*[F.lit(_signed(m)) for m in masks[0]])), "fingerprint-groups")
    searched = []
    for level in (1, 2):
        large = store(groups.groupBy("mask", "value").count().where(F.col("count") > group_rows)
                      .select("mask", "value"), "large-groups")
        if large.isEmpty():
            break
        searched.append(groups.join(large, ["mask", "value"], "left_anti").select("fingerprint", "mask", "value"))
        divided = groups.join(large, ["mask", "value"], "left_semi")
        groups = store(grouped(divided, finer(level)), "fingerprint-groups")
    groups = functools.reduce(DataFrame.union, searched, groups).repartition("mask", "value")

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not len(table):
            return
        found = table["fingerprint"].to_numpy().view(np.uint64)
        mask = table["mask"].to_numpy()
        for settled in np.unique(mask):
            index = GrayIndex(found[mask == settled])
            pairs = index.pairs_within(2, np.array(settled).view(np.uint64))
            a, b = forest(index.codes, pairs)
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return groups.select("fingerprint", "mask").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """The group of every document: ``id_col``, ``fingerprint`` (16 hex digits), ``component_id``.

    Documents whose fingerprints differ in at most two bits are linked; ``component_id`` is the smallest id
    that links lead to.  One row per input row, repeated ids included.  Missing and empty texts share
    fingerprint 0 and are linked like any other.  Equal fingerprints are merged before the search, so a
    group of exact copies costs one row whatever its size.
    """
    marked = store(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    firsts = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(firsts.select("fingerprint")))
    nodes = firsts.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    nodes = store(nodes, "fingerprint-nodes")
    smallest = store(nodes.groupBy("root").agg(F.min("first").alias("component_id")), "fingerprint-components")
    groups = store(nodes.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(groups, "fingerprint").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
