"""Document quality: a classifier's evidence joined with what the document's site is like."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices, utf8_bytes
from windrift.llm.logistic import fit_logistic, sigmoid
from windrift.llm.storage import hashed_share, store

#: Classes of bytes whose shares describe a text's form; all others are one more class.
CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".", b",;:",
           b"!?", b"|", b"#$%&*", b"()[]{}<>", b"\"'-_/", bytes(range(128, 256))]
_CLASS = np.full(256, len(CLASSES), np.int64)
for _k, _members in enumerate(CLASSES):
    _CLASS[np.frombuffer(_members, np.uint8)] = _k
WIDTH = len(CLASSES) + 3


def text_form(texts: pa.Array) -> np.ndarray:
    """One row per text: square roots of the shares of each byte class, log length and bytes per word."""
    data, bounds = utf8_bytes(texts)
    size = np.diff(bounds)
    row = np.repeat(np.arange(len(size)), size)
    counts = np.bincount(row * (len(CLASSES) + 1) + _CLASS[data], minlength=len(size) * (len(CLASSES) + 1))
    counts = counts.reshape(len(size), -1)
    length = np.log1p(size)
    return np.column_stack([np.sqrt(counts / np.maximum(size, 1)[:, None]), length / 10,
                            np.log1p(size / (counts[:, 3] + counts[:, 4] + 1)) / 3])


@dataclasses.dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    intercept: float


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      label_col: str = "quality", max_docs: int = 20_000, penalty: float = 1e-5) -> QualityModel:
    """Learn from labelled documents how the form of a text speaks for quality 1.

    The sample is bounded: about ``max_docs`` documents, chosen by the hash of their id.  A document with
    several labels counts with the lowest.  Without both classes the model knows only the class sizes.
    """
    known = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.min(F.col(label_col).cast("int")).alias("label")))
    chosen = known.where(hashed_share(F.col("id"), min(1.0, max_docs / max(known.count(), 1))))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(text_form(texts)))],
                                             ["label", "form"])

    sample = rows.mapInArrow(run, "label int, form array<double>").toPandas()
    label = sample["label"].to_numpy(np.float64)
    if len(set(label)) < 2:
        return QualityModel(np.zeros(WIDTH), 0.0)
    form = np.stack(sample["form"])
    at = np.indices(form.shape).reshape(2, -1)
    return QualityModel(*fit_logistic(at[0], at[1], form.reshape(-1), np.ones(WIDTH), label, np.ones(len(label)),
                                      penalty, steps=2000))


def document_evidence(docs: DataFrame, model: QualityModel, id_col: str, text_col: str, host: Column,
                      path: Column) -> DataFrame:
    """``id``, ``host``, ``path`` and ``evidence``, the classifier's probability of quality 1, of every row."""
    rows = docs.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            evidence = sigmoid(text_form(texts) @ shared.value.weights + shared.value.intercept)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "host", "path")), pa.array(evidence)],
                                             ["id", "host", "path", "evidence"])

    return rows.mapInArrow(run, f"id {id_type}, host string, path string, evidence double")


def _log_odds(p: Column) -> Column:
    bounded = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(bounded / (1 - bounded))


def _prior_strength(groups: DataFrame, rate: Column, center: Column) -> float:
    """How many documents a group's prior is worth, by the method of moments.

    The spread of group rates beyond what chance gives tells how much groups really differ: the less they
    do, the more the prior counts.
    """
    n, expected = F.col("n"), center * (1 - center)
    row = groups.where("n > 1").agg(F.sum(n * expected), F.sum(n * (rate - center) ** 2 - expected), F.sum(n)).first()
    if not row[2] or not row[0]:
        return 100.0
    spread = max(row[1] / row[2], 1e-9)
    return float(min(max(row[0] / row[2] / spread - 1, 1.0), 1e6))


def score_quality(docs: DataFrame, model: QualityModel, host: Column, path: Column, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Each document's quality given its text and its site.

    Returns ``id_col``, ``evidence``, ``host_rate``, ``path_rate`` and ``score``.
    The mean evidence of a host, drawn towards that of the corpus, is ``host_rate``; that of a path, drawn
    towards its host, is ``path_rate``.  The fewer documents a site has, the closer it stays to the level
    above.  ``score`` is the document's own evidence with ``path_rate`` in place of the corpus mean as its prior.
    One row per input row, repeated ids included.  Missing hosts and paths are groups of their own; a missing
    text counts as empty.
    """
    found = store(document_evidence(docs, model, id_col, text_col, F.coalesce(host, F.lit("")),
                                    F.coalesce(path, F.lit(""))), "quality-evidence")
    paths = store(found.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("evidence").alias("total")),
                  "quality-paths")
    hosts = paths.groupBy("host").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    everything = hosts.agg(F.sum("total") / F.sum("n")).first()[0]
    center = F.lit(0.5 if everything is None else float(everything))
    strength = _prior_strength(hosts, F.col("total") / F.col("n"), center)
    hosts = hosts.select("host", ((F.col("total") + strength * center) / (F.col("n") + strength)).alias("host_rate"))
    paths = paths.join(hosts, "host")
    strength = _prior_strength(paths, F.col("total") / F.col("n"), F.col("host_rate"))
    path_rate = (F.col("total") + strength * F.col("host_rate")) / (F.col("n") + strength)
    rates = store(paths.select("host", "path", "host_rate", path_rate.alias("path_rate")), "quality-rates")
    odds = _log_odds(F.col("evidence")) + _log_odds(F.col("path_rate")) - _log_odds(center)
    return found.join(rates, ["host", "path"]).select(
        F.col("id").alias(id_col), "evidence", "host_rate", "path_rate", (1 / (1 + F.exp(-odds))).alias("score"))
