"""Toxicity scores: a linear classifier over character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices
from windrift.llm.counts import added_up, in_parts
from windrift.llm.logistic import fit_logistic, sigmoid
from windrift.llm.ngrams import hashed_ngrams, padded_characters
from windrift.llm.storage import hashed_share, store


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """``weights[b]``: what the presence of n-gram bucket ``b`` adds to the log-odds."""

    weights: np.ndarray
    intercept: float
    sizes: tuple[int, ...]
    bits: int


def _present(texts: list[str], sizes: tuple[int, ...], bits: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (text, bucket) pairs among the buckets marked in ``wanted``."""
    characters, starts = padded_characters(texts, max(sizes))
    pairs = []
    for buckets in hashed_ngrams(characters, sizes, bits):
        at = np.flatnonzero(wanted[buckets])
        pairs.append((np.searchsorted(starts, at, "right") - 1) << (bits + 1) | buckets[at])
    pairs = np.unique(np.concatenate(pairs))
    return pairs >> (bits + 1), pairs & ((1 << (bits + 1)) - 1)


def fit_toxicity_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       label_col: str = "toxic", docs_per_class: int = 10_000, sizes: tuple[int, ...] = (4, 6),
                       bits: int = 20, features: int = 20_000, penalty: float = 1e-4) -> ToxicityModel:
    """Learn from the labelled documents which n-grams speak for toxicity.

    The sample is bounded: about ``docs_per_class`` documents of each class, chosen by the hash of their id
    and weighted back to the true class sizes.  An n-gram's value is its naive Bayes log-count ratio where
    it occurs, else 0; the ``features`` n-grams whose ratio is most certain enter the regression.
    A document labelled more than once counts as toxic if any of its labels says so; a missing label or
    text teaches nothing.  With fewer than two classes, or no text to a label, the model knows only the class sizes.
    """
    classes = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
               .groupBy(F.col(id_col).alias("id")).agg(F.max(F.col(label_col).cast("int")).alias("label")))
    counts = {r["label"]: r["count"] for r in classes.groupBy("label").count().collect()}
    blank = np.zeros((1 << bits) + 1, np.float32)
    if not counts.get(0) or not counts.get(1):
        return ToxicityModel(blank, 20.0 if counts.get(1) else -20.0, sizes, bits)
    share = {k: min(1.0, docs_per_class / n) for k, n in counts.items()}
    chosen = classes.where(hashed_share(F.col("id"), F.when(F.col("label") == 1, share[1]).otherwise(share[0])))
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most about 2 * docs_per_class rows of an id and a label, whatever the size of the corpus.
    sample = store(texts.join(F.broadcast(chosen), "id").repartition(8, "id"), "toxicity-sample")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everything = np.ones((1 << bits) + 1, bool)
        everything[-1] = False
        totals, n = np.zeros((2, (1 << bits) + 1), np.int32), np.zeros(2, np.int64)
        for batch, part in text_slices(batches):
            label = batch.column("label").to_numpy(zero_copy_only=False)
            rows, buckets = _present(part.to_pylist(), sizes, bits, everything)
            for k in (0, 1):
                totals[k] += np.bincount(buckets[label[rows] == k], minlength=totals.shape[1]).astype(np.int32)
                n[k] += (label == k).sum()
        for k in (0, 1):
            totals[k, -1] = n[k]
        yield pa.RecordBatch.from_pydict(in_parts(totals))

    summed = added_up(sample.mapInArrow(count, "part int, counts binary")).orderBy("part").collect()
    having = np.concatenate([np.frombuffer(r["counts"], np.int32).reshape(2, -1) for r in summed], axis=1).astype(float)
    n = having[:, -1].copy()
    having[:, -1] = 0
    rates = (having + 1) / (n[:, None] + 2)
    ratio = np.log(rates[1] / rates[0])
    certainty = np.abs(ratio) / np.sqrt(1 / (having[1] + 1) + 1 / (having[0] + 1))
    certainty[having.sum(axis=0) < 3] = 0
    kept = np.sort(np.argsort(-certainty, kind="stable")[:features])
    kept = kept[certainty[kept] > 0]
    wanted = np.zeros((1 << bits) + 1, bool)
    wanted[kept] = True

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_slices(batches):
            rows, buckets = _present(part.to_pylist(), sizes, bits, wanted)
            cuts = np.searchsorted(rows, np.arange(1, len(part)))
            features_of = np.split(np.searchsorted(kept, buckets).astype(np.int32), cuts)
            yield pa.RecordBatch.from_pydict({"label": batch.column("label"),
                                              "features": [f.tobytes() for f in features_of]})

    label, columns = [], []
    for row in sample.mapInArrow(extract, "label int, features binary").toLocalIterator():
        label.append(row["label"])
        columns.append(np.frombuffer(row["features"], np.int32))
    if not columns:
        return ToxicityModel(blank, float(np.log(counts[1] / counts[0])), sizes, bits)
    label = np.array(label)
    rows = np.repeat(np.arange(len(label), dtype=np.int32), [len(c) for c in columns])
    columns = np.concatenate(columns)
    weights, intercept = fit_logistic(rows, columns, None, ratio[kept], label,
                                      np.where(label == 1, 1 / share[1], 1 / share[0]), penalty)
    blank[kept] = weights * ratio[kept]
    return ToxicityModel(blank, intercept, sizes, bits)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The probability that each whole text is toxic: ``id_col``, ``score``.

    One row per input row, repeated ids included.  A missing text scores like an empty one: what the model
    says where no n-gram speaks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        speaks = known.weights != 0
        for batch, texts in text_slices(batches):
            at, buckets = _present(texts.to_pylist(), known.sizes, known.bits, speaks)
            odds = np.bincount(at, known.weights[buckets], len(texts)) + known.intercept
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sigmoid(odds))], ["id", "score"])

    return rows.mapInArrow(score, f"id {id_type}, score double").withColumnRenamed("id", id_col)
