"""Benchmark passages in documents, found through a positional inverted index of the corpus."""

from __future__ import annotations

import functools
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices, utf8_bytes

# Words are runs of digits, letters a-z (A-Z count as these) and anything beyond ASCII.
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_WORD = np.zeros(256, bool)
_WORD[ord("0"):ord("9") + 1] = _WORD[ord("a"):ord("z") + 1] = _WORD[ord("A"):ord("Z") + 1] = _WORD[128:] = True

# A word's 64-bit code is a polynomial over random values of its bytes, modulo 2**64.
_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

SEGMENT_BYTES = 16 << 20
# A search looks at so many phrases, and at so many places where one may stand, at a time.
PHRASES_AT_ONCE, PLACES_AT_ONCE = 1 << 17, 1 << 20
INDEX_SCHEMA = "segment string, ids array<{id}>, n_words binary, terms binary, counts binary, positions binary"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def word_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all words of the texts in order, and how many words each text has."""
    data, bounds = utf8_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    inside[:-1] = _WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1]
    first[edges] = inside[edges]  # a text's first word is its own, whatever stands before it
    starts = np.flatnonzero(first)
    following = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    ends = np.unique(np.concatenate([following, bounds[1:][inside[np.maximum(bounds[1:], 1) - 1] & (bounds[1:] > 0)]]))
    summed = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * _powers(_BASE, len(data)), out=summed[1:])
    codes = (summed[ends] - summed[starts]) * _powers(_INVERSE, len(data) + 1)[starts]
    return codes, np.diff(np.searchsorted(starts, bounds))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A positional inverted index of whole documents in self-contained segments, one per row.

    A segment covers about 16 MB of text.  It lists its documents with their word counts and, for every
    distinct word in order of its code, how often and at which word positions of the segment it occurs.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def segment(parts: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        words = np.concatenate([codes for _, codes, _ in parts])
        order = np.argsort(words, kind="stable").astype(np.uint32)
        terms, counts = np.unique(words[order], return_counts=True)
        return pa.RecordBatch.from_pydict({
            "segment": [uuid.uuid4().hex],
            "ids": pa.array([pa.concat_arrays([ids for ids, _, _ in parts])], pa.list_(parts[0][0].type)),
            "n_words": [np.concatenate([n for _, _, n in parts]).astype(np.uint32).tobytes()],
            "terms": [terms.tobytes()], "counts": [counts.astype(np.uint32).tobytes()], "positions": [order.tobytes()]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch, texts in text_slices(batches):
            parts.append((batch.column("id"), *word_codes(texts)))
            size += texts.nbytes
            if size >= SEGMENT_BYTES:
                yield segment(parts)
                parts, size = [], 0
        if parts:
            yield segment(parts)

    return rows.mapInArrow(run, INDEX_SCHEMA.format(id=rows.schema["id"].dataType.simpleString()))


class Phrases:
    """The windows of ``size`` consecutive words of all items; a shorter item is one window, an empty one none."""

    def __init__(self, words: np.ndarray, n_words: np.ndarray, size: int):
        starts = np.cumsum(n_words) - n_words
        per_item = np.where(n_words > 0, np.maximum(n_words - size + 1, 1), 0)
        self.item = np.repeat(np.arange(len(n_words)), per_item)
        self._first = np.arange(per_item.sum()) - np.repeat(np.cumsum(per_item) - per_item, per_item) + starts[self.item]
        self.length = np.minimum(n_words[self.item], size)
        self._words, self._offsets = words, np.arange(size)

    def words(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """The words of phrases ``start`` to ``stop``, one row each, and which places of a row are used."""
        used = self._offsets < self.length[start:stop, None]
        first = self._first[start:stop, None]
        return self._words[np.where(used, first + self._offsets, first)], used


class Segment:
    """One stored index row, ready to answer phrase searches."""

    def __init__(self, row: dict):
        self.n_words = np.frombuffer(row["n_words"], np.uint32).astype(np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.counts = np.frombuffer(row["counts"], np.uint32).astype(np.int64)
        self.begins = np.cumsum(self.counts) - self.counts
        self.positions = np.frombuffer(row["positions"], np.uint32).astype(np.int64)
        self.ends = np.cumsum(self.n_words)
        # All postings in order: the word's number in the high half, the position in the low half.
        self.keys = np.repeat(np.arange(len(self.terms)) << 32, self.counts) | self.positions

    def search(self, phrases: Phrases, slop: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Where phrases occur: (phrase, first word position, document, exact) of every match.

        Every word must stand in its place, give or take ``slop`` positions, measured from the phrase's
        rarest word.  The search starts from that word's postings, moved back to where the phrase begins,
        and keeps those that the next rarest word confirms, and so on.  A phrase with a word that the
        segment lacks ends at once.
        """
        nothing = np.zeros(0, np.int64)
        found = [(nothing, nothing, nothing, np.zeros(0, bool))]
        if len(self.terms):
            for start in range(0, len(phrases.item), PHRASES_AT_ONCE):
                found += self._search(start, *phrases.words(start, start + PHRASES_AT_ONCE), slop)
        return tuple(np.concatenate(part) for part in zip(*found))

    def _search(self, start: int, words: np.ndarray, used: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        term = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        here = np.flatnonzero(((self.terms[term] == words) | ~used).all(axis=1))
        term, used = term[here], used[here]
        order = np.argsort(np.where(used, self.counts[term], np.iinfo(np.int64).max), axis=1, kind="stable")
        rarest = term[np.arange(len(here)), order[:, 0]]
        ends = np.cumsum(self.counts[rarest])
        for first in range(0, int(ends[-1]) if len(ends) else 0, PLACES_AT_ONCE):
            # A place's phrase is the one whose share of all places it falls into.
            places = np.arange(first, min(first + PLACES_AT_ONCE, int(ends[-1])))
            found = np.searchsorted(ends, places, "right")
            seen = self.positions[self.begins[rarest[found]] + places - (ends - self.counts[rarest])[found]]
            found, at, document, exact = self._confirm(found, seen, term, used, order, slop)
            yield start + here[found], at, document, exact

    def _confirm(self, found: np.ndarray, seen: np.ndarray, term: np.ndarray, used: np.ndarray, order: np.ndarray,
                 slop: int) -> tuple[np.ndarray, ...]:
        """Those of the places ``seen`` of the phrases' rarest words around which all their other words stand."""
        document = np.searchsorted(self.ends, seen, "right")
        at = seen - order[found, 0]
        exact = np.ones(len(found), bool)
        for rank in range(order.shape[1]):
            offset = order[found, rank]
            word, place = term[found, offset] << 32, at + offset
            first, last = (self.ends - self.n_words)[document], self.ends[document] - 1
            near = self._occurs(word, np.maximum(place - slop, first), np.minimum(place + slop, last))
            if slop:
                exact &= self._occurs(word, np.maximum(place, first), np.minimum(place, last)) | ~used[found, offset]
            keep = near | ~used[found, offset]
            found, at, document, exact = found[keep], at[keep], document[keep], exact[keep]
        return found, at, document, exact

    def _occurs(self, word: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each word has a posting from ``low`` to ``high``."""
        following = self.keys[np.minimum(np.searchsorted(self.keys, word | np.maximum(low, 0)), len(self.keys) - 1)]
        return (low <= high) & (following >= (word | low)) & (following <= (word | high))



def find_passages(index: DataFrame, items: DataFrame, item_id_col: str = "item_id", text_col: str = "text",
                  window: int = 10, slop: int = 0, words_per_search: int = 4_000_000) -> DataFrame:
    """Where each document repeats a passage of an item: ``id``, ``n_words``, ``passages``.

    ``passages`` is an array of (``item_id``, ``first_word``, ``last_word``, ``exact``): the spans in which
    windows of ``window`` consecutive item words occur.  Overlapping and adjoining spans of one item are
    merged.  With ``slop``, words may stand up to that many positions out of place; such proximity matches
    have ``exact`` false.  Every indexed row gives one row, repeated ids included, with no passages if it
    repeats nothing.  Items without words match nothing; repeated items are reported under each id.

    ``index`` must be stored, since its segments are named when they are written.  The items are searched
    ``words_per_search`` words at a time (8 bytes each), which bounds what a task holds of them; a larger
    benchmark takes more than one search, whose results are joined per document.  Within a search, places that may
    begin a passage are looked at in blocks, so memory grows with the passages found, not with those that were tried.
    """
    texts = items.select(F.col(item_id_col).alias("item_id"), F.col(text_col).alias("text"))
    item_type = texts.schema["item_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_slices(batches):
            codes, n_words = word_codes(part)
            yield pa.RecordBatch.from_pydict({
                "item_id": batch.column("item_id"),
                "words": [codes[end - n:end].tobytes() for end, n in zip(np.cumsum(n_words), n_words)]})

    searches, part, size = [], [], 0
    for row in texts.mapInArrow(encode, f"item_id {item_type}, words binary").toLocalIterator():
        if size >= words_per_search:
            searches.append(_search(index, part, item_type, window, slop))
            part, size = [], 0
        part.append(row)
        size += len(row["words"]) // 8
    searches.append(_search(index, part, item_type, window, slop))
    if len(searches) == 1:
        return searches[0].drop("segment", "row")
    return (functools.reduce(DataFrame.union, searches).groupBy("segment", "row")
            .agg(F.first("id").alias("id"), F.first("n_words").alias("n_words"),
                 F.flatten(F.collect_list("passages")).alias("passages")).drop("segment", "row"))


def _search(index: DataFrame, items: list[Row], item_type: str, window: int, slop: int) -> DataFrame:
    n_words = np.array([len(item["words"]) // 8 for item in items], np.int64)
    shared = index.sparkSession.sparkContext.broadcast(
        (b"".join(item["words"] for item in items), n_words, [item["item_id"] for item in items]))
    id_type = index.schema["ids"].dataType.elementType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, sizes, names = shared.value
        phrases = Phrases(np.frombuffer(words, np.uint64), sizes, window)
        for batch in batches:
            for k in range(len(batch)):
                segment = Segment({name: batch.column(name)[k].as_py()
                                   for name in ("n_words", "terms", "counts", "positions")})
                ids = batch.column("ids")[k].values
                document, spans = _merged_spans(segment, phrases, slop, pa.array(names))
                cuts = np.searchsorted(document, np.arange(len(ids) + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(batch.column("segment")[k], len(ids)), pa.array(np.arange(len(ids))), ids,
                     pa.array(segment.n_words), pa.ListArray.from_arrays(pa.array(cuts), spans)],
                    ["segment", "row", "id", "n_words", "passages"])

    return index.mapInArrow(run, f"segment string, row long, id {id_type}, n_words long, passages array<struct<"
                                 f"item_id: {item_type}, first_word: long, last_word: long, exact: boolean>>")


def _merged_spans(segment: Segment, phrases: Phrases, slop: int, names: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The passages of all documents of a segment in the documents' order, and each one's document."""
    phrase, first, document, exact = segment.search(phrases, slop)
    item, last = phrases.item[phrase], first + phrases.length[phrase] - 1
    order = np.lexsort((first, exact, item, document))
    item, first, last, document, exact = (x[order] for x in (item, first, last, document, exact))
    # All windows of one item are equally long, so the last window of a run also ends last.
    same = (item[1:] == item[:-1]) & (document[1:] == document[:-1]) & (exact[1:] == exact[:-1])
    starts = np.flatnonzero(np.concatenate([[True], ~(same & (first[1:] <= last[:-1] + 1))])[:len(item)])
    stops = np.append(starts[1:], len(item))[:len(starts)] - 1
    document = document[starts]
    begin = (segment.ends - segment.n_words)[document]
    return document, pa.StructArray.from_arrays(
        [names.take(pa.array(item[starts])), pa.array(np.maximum(first[starts] - begin, 0)),
         pa.array(np.minimum(last[stops] - begin, segment.n_words[document] - 1)), pa.array(exact[starts])],
        ["item_id", "first_word", "last_word", "exact"])


def words_in_passages(passages: Column) -> Column:
    """How many words of a document stand in at least one of its passages."""
    spans = F.array_sort(F.transform(passages, lambda p: F.struct(p["first_word"], p["last_word"])))
    start = F.struct(F.lit(0).cast("long").alias("hit"), F.lit(-1).cast("long").alias("upto"))

    def add(seen: Column, span: Column) -> Column:
        fresh = F.greatest(F.lit(0).cast("long"), span["last_word"] - F.greatest(seen["upto"], span["first_word"] - 1))
        return F.struct((seen["hit"] + fresh).alias("hit"), F.greatest(seen["upto"], span["last_word"]).alias("upto"))

    return F.aggregate(spans, start, add, lambda seen: seen["hit"])
