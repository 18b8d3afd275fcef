"""Exact ranked search for words over all documents, by intervals of documents and range maxima.

The index cuts the corpus into shards of a few thousand documents and keeps, for each word of a shard, the list
of documents holding it.  For a search every list gets a table of maxima over all runs whose length is a power of
two, which answers for any interval of documents what the word can add to a score there at most.  These answers,
summed over the words of a query, bound every score in the interval.  The intervals with the highest bounds go first:
each is split at the document where a single word adds most, that document is scored, and what lies to its left and
right is bounded anew.  The search ends when no bound reaches the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices
from windrift.llm.storage import store

#: Digits, letters and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for UTF-8 bytes: A-Z in lower case, all that is no part of a word a blank.
_LOWERED = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()

SHARD_BYTES = 8 << 20
QUERY_BLOCK = 4096
#: Up to so many words of queries (some 30 MB) are broadcast.
BROADCAST_WORDS = 1_000_000
SHARD_GROUPS = 1024
_LOW = (1 << 32) - 1


def build_word_lists(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """An index of the words of every whole text, one row per shard of about ``shard_bytes`` of text.

    ``ids`` and ``sizes`` (words, repeats included) of its documents in ascending ``id_col`` order; ``words``, and
    for each the number of documents that hold it (``held_by``); then, word by word, these documents' places in
    ``ids`` (``places``) and how often each holds the word (``times``).  A missing text has no words.  Store the
    result before searching it more than once.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=shard_bytes):
            order = pc.sort_indices(batch.column("id"), null_placement="at_start")
            numbers: dict[bytes, int] = {}
            found = []
            for text in texts.cast(pa.large_binary()).take(order):
                words = text.as_py().translate(_LOWERED).split()
                found.append(np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words)))
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            document = np.repeat(np.arange(len(found)), sizes)
            pair, times = np.unique(np.concatenate(found) * len(found) + document, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "ids": _one_list(batch.column("id").take(order)), "sizes": _one_list(pa.array(sizes)),
                "words": _one_list(pa.array(list(numbers), pa.binary()).cast(pa.string())),
                "held_by": _one_list(pa.array(np.bincount(pair // len(found), minlength=len(numbers)), pa.int32())),
                "places": _one_list(pa.array(pair % len(found), pa.int32())),
                "times": _one_list(pa.array(times, pa.int32()))})

    return rows.mapInArrow(run, f"ids array<{rows.schema['id'].dataType.simpleString()}>, sizes array<long>, "
                                "words array<string>, held_by array<int>, places array<int>, times array<int>")


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _weighted_words(queries: DataFrame, index: DataFrame, n_docs: int, id_col: str, text_col: str) -> DataFrame:
    """The words of every query that have a weight: ``query``, ``word`` and ``weight``."""
    lowered = F.translate(text_col, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    asked = (queries.select(F.col(id_col).alias("query"),
                            F.explode(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))).alias("word"))
             .groupBy("query", "word").agg(F.count("word").alias("repeats")))
    held = (index.select(F.explode(F.arrays_zip("words", "held_by")).alias("w"))
            .select(F.col("w.words").alias("word"), F.col("w.held_by").alias("held_by"))
            .join(asked.select("word").distinct(), "word", "left_semi")
            .groupBy("word").agg(F.sum("held_by").alias("held_by")))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_docs + 2) / (2 * F.col("held_by") + 1))) * F.col("repeats")
    return asked.join(held, "word").select("query", "word", weight.alias("weight")).where("weight > 0")


class _Lists:
    """Lists of documents, end to end, with what each entry adds per unit of weight, and their range maxima."""

    def __init__(self, bounds: np.ndarray, places: np.ndarray, impact: np.ndarray, n_docs: int):
        self.bounds, self.places, self.impact, self.n_docs = bounds, np.append(places, -1), np.append(impact, 0), n_docs
        #: Orders the entries of all lists by list and document.
        self.keys = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)) * n_docs + places
        # Entry i of level j tells the highest impact from i on over 2 ** j entries, and its first place.
        self.highest = [impact << 32 | (_LOW - np.arange(len(places)))]
        longest = int(np.diff(bounds).max(initial=0))
        for j in range(longest.bit_length() - 1):
            last = self.highest[-1]
            self.highest.append(np.append(np.maximum(last[:-(1 << j)], last[1 << j:]), last[-(1 << j):]))
        self.highest = np.array(self.highest)

    def bounded(self, weights: np.ndarray, first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For entries ``first`` to before ``end`` of some lists (rows) and intervals (columns): the bound of each
        interval, and the document to split it at."""
        length = end - first
        j = np.frexp(np.maximum(length, 1))[1] - 1
        first = np.where(length > 0, first, 0)
        best = np.maximum(self.highest[j, first], self.highest[j, np.maximum(end - (1 << j), 0)])
        added = np.where(length > 0, weights * (best >> 32), 0)
        most = added.argmax(axis=0), np.arange(added.shape[1])
        return added.sum(axis=0), self.places[np.where(length[most] > 0, _LOW - (best[most] & _LOW), -1)]

    def search(self, lists: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest scores from ``least`` on, and these scores; ties to the first ones."""
        lists, weights = lists[:, None], weights[:, None]
        first, end = self.bounds[lists], self.bounds[lists + 1]
        bound, split = self.bounded(weights, first, end)
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        at_once = max(1, (1 << 12) // len(lists))
        while True:
            open_ = np.flatnonzero(bound >= least)
            if not len(open_):
                return found, scores
            if len(open_) > at_once:
                open_ = open_[np.argpartition(-bound[open_], at_once)]
            now, later = open_[:at_once], open_[at_once:]
            a, b, document = first[:, now], end[:, now], split[now]
            entry = np.searchsorted(self.keys, lists * self.n_docs + document)
            holds = (entry < b) & (self.places[entry] == document)
            score = (weights * self.impact[entry] * holds).sum(axis=0)
            found, scores = np.append(found, document), np.append(scores, score)
            best = np.lexsort([found, -scores])[:k]
            found, scores = found[best], scores[best]
            if len(found) == k:
                least = max(least, int(scores[-1]))
            a, b = np.hstack([a, entry + holds]), np.hstack([entry, b])
            new_bound, new_split = self.bounded(weights, a, b)
            kept = new_bound >= least
            first, end = np.hstack([first[:, later], a[:, kept]]), np.hstack([end[:, later], b[:, kept]])
            bound, split = np.append(bound[later], new_bound[kept]), np.append(split[later], new_split[kept])


def search(index: DataFrame, queries: DataFrame, id_col: str, text_col: str = "text", k: int = 20) -> DataFrame:
    """The ``k`` best documents of ``index`` for the text of every query: ``query``, ``rank``, ``id``, ``score``.

    Let N documents have words, L in all, and d of them hold a certain word.  The word weighs
    floor(1000 * ln((2N + 2) / (2d + 1))) for each time the query holds it.  With m = 75 + 25 * n * N div L, a document
    of n words that holds it t times gains weight * (1,000,000,000 * t div (1,000 * t + 12 * m)).  Equal scores rank by
    ascending id.  Documents without a score are left out, and so are queries without words.  Queries that share
    an id are one query.

    Every shard is searched for blocks of 4,096 queries; each task goes on from the best scores it has seen.
    """
    with_words = F.size(F.filter("sizes", lambda n: n > 0))
    counts = index.agg(F.sum(with_words), F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    n_docs, n_words = (value or 0 for value in counts)
    words = store(_weighted_words(queries, index, n_docs, id_col, text_col), "search-words")
    n_entries, n_queries = words.agg(F.count("word"), F.countDistinct(F.struct("query"))).first()
    n_blocks = max(1, -(-n_queries // QUERY_BLOCK))
    blocks = (words.groupBy("query").agg(F.collect_list(F.struct("word", "weight")).alias("words"))
              .groupBy(F.pmod(F.xxhash64("query"), F.lit(n_blocks)).alias("block"))
              .agg(F.collect_list(F.struct("query", "words")).alias("queries")))
    # Few queries go to every task; many are dealt out beside the shards, in copies so that no task gets all shards.
    copies = 1 if n_entries <= BROADCAST_WORDS else SHARD_GROUPS
    blocks = blocks.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    pairs = (index.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1))))
             .withColumn("copy", F.pmod(F.xxhash64("ids"), F.lit(copies)).cast("int"))
             .join(F.broadcast(blocks) if copies == 1 else blocks, ["block", "copy"]))
    query_type, id_type = (words.schema["query"].dataType.simpleString(),
                           index.schema["ids"].dataType.elementType.simpleString())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[int, np.ndarray] = {}
        for batch in batches:
            for r in range(len(batch)):
                row = {name: batch.column(name)[r] for name in batch.schema.names}
                queries = row["queries"].values
                asked = queries.field("words").flatten()
                edges = np.append(0, np.cumsum(queries.field("words").value_lengths().to_numpy()))
                known = row["words"].values
                number = pc.index_in(asked.field("word"), value_set=known).fill_null(-1).to_numpy()
                used = np.unique(number[number >= 0])
                if not len(used):
                    continue
                lists, number = _chosen(row, used, n_docs, n_words), np.where(number < 0, -1, np.searchsorted(used, number))
                weights = asked.field("weight").to_numpy()
                best = least.setdefault(row["block"].as_py(), np.ones(len(queries), np.int64))
                hits = []
                for q in range(len(queries)):
                    own = slice(edges[q], edges[q + 1])
                    there = number[own] >= 0
                    if there.any():
                        found, scores = lists.search(number[own][there], weights[own][there], k, int(best[q]))
                        if len(found) == k:
                            best[q] = max(best[q], scores[-1])
                        hits.append((np.full(len(found), q), found, scores))
                query, found, scores = map(np.concatenate, zip(*hits))
                yield pa.RecordBatch.from_arrays([queries.field("query").take(pa.array(query)),
                                                  row["ids"].values.take(pa.array(found)), pa.array(scores)],
                                                 ["query", "id", "score"])

    found = pairs.mapInArrow(run, f"query {query_type}, id {id_type}, score long")
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select(
        "query", "rank", "id", "score")


def _chosen(row: dict, used: np.ndarray, n_docs: int, n_words: int) -> _Lists:
    """The lists of the words ``used`` in a shard."""
    ends = np.cumsum(row["held_by"].values.to_numpy(), dtype=np.int64)
    length = np.diff(ends, prepend=0)[used]
    bounds = np.append(0, np.cumsum(length))
    entries = np.repeat(ends[used] - length - bounds[:-1], length) + np.arange(bounds[-1])
    places, times = (row[c].values.to_numpy()[entries].astype(np.int64) for c in ("places", "times"))
    sizes = row["sizes"].values.to_numpy()
    penalty = 75 + 25 * sizes[places] * n_docs // n_words
    return _Lists(bounds, places, 1_000_000_000 * times // (1000 * times + 12 * penalty), len(sizes))
