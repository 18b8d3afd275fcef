"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices
from windrift.llm.counts import added_up, in_parts
from windrift.llm.ngrams import hashed_ngrams, padded_characters
from windrift.llm.storage import hashed_share

UNDETERMINED = "und"


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """``log_probs[k, b]``: log-probability of n-gram bucket ``b`` in language ``k``, less its mean over
    the languages (which no decision depends on); the last bucket stands for no n-gram and weighs nothing."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    sizes: tuple[int, ...]
    bits: int


def fit_language_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                       training: Column | None = None, docs_per_language: int = 5_000,
                       sizes: tuple[int, ...] = (2, 3), bits: int = 16, smoothing: float = 0.5) -> LanguageModel:
    """Learn n-gram frequencies per language from labelled texts.

    The sample is bounded: about ``docs_per_language`` documents of each label, chosen by the hash of their id.
    Every label is learned and takes a quarter of a megabyte in the model.  Rows without text or label teach nothing.  Without any
    labelled text the model has no language and finds every text undetermined.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    if training is not None:
        labelled = labelled.where(training)
    counts = {r[0]: r[1] for r in labelled.groupBy(lang_col).count().collect()}
    if not counts:
        return LanguageModel([], np.zeros(0), np.zeros((0, (1 << bits) + 1), np.float32), sizes, bits)
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, docs_per_language / n))])
    sample = (labelled.where(hashed_share(F.col(id_col), F.coalesce(shares[F.col(lang_col)], F.lit(0.0))))
              .select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
              .repartition(8, "id"))

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch, texts in text_slices(batches):
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in dict.fromkeys(langs):
                characters, _ = padded_characters(texts.filter(pa.array(langs == lang)).to_pylist(), max(sizes))
                total = totals.setdefault(lang, np.zeros((1 << bits) + 1, np.int64))
                for buckets in hashed_ngrams(characters, sizes, bits):
                    total += np.bincount(buckets, minlength=len(total))
        for lang, total in totals.items():
            parts = in_parts(total)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(parts["part"]), **parts})

    languages = sorted(counts)
    counted = sample.mapInArrow(count, "lang string, part int, counts binary")
    summed = added_up(counted, "lang").orderBy("part").collect()
    frequencies = np.zeros((len(languages), (1 << bits) + 1))
    for k, lang in enumerate(languages):
        parts = [np.frombuffer(r["counts"], np.int32) for r in summed if r["lang"] == lang]
        frequencies[k] = np.concatenate(parts) if parts else 0
    smoothed = frequencies[:, :-1] + smoothing
    log_probs = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_probs -= log_probs.mean(axis=0)
    priors = np.array([counts[lang] for lang in languages], float)
    return LanguageModel(languages, np.log(priors / priors.sum()),
                         np.pad(log_probs, ((0, 0), (0, 1))).astype(np.float32), sizes, bits)


def identify_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The most probable language of every whole text: ``id_col``, ``lang_pred``, ``score``.

    One row per input row, repeated ids included.  ``score`` is the posterior probability of the language.
    A missing text, or one without any letter, is ``und`` with score 0.  Ties go to the language that
    sorts first.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    id_type = rows.schema["id"].dataType.simpleString()

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch, texts in text_slices(batches):
            best, score = np.full(len(texts), -1), np.zeros(len(texts))
            if known.languages:
                characters, starts = padded_characters(texts.to_pylist(), max(known.sizes))
                evidence = np.repeat(known.log_priors[:, None], len(texts), axis=1)
                for buckets in hashed_ngrams(characters, known.sizes, known.bits):
                    for language, log_probs in enumerate(known.log_probs):
                        evidence[language] += np.add.reduceat(log_probs[buckets], starts, dtype=np.float64)
                lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
                best = np.where(lettered, evidence.argmax(axis=0), -1)
                score = np.where(lettered, 1 / np.exp(evidence - evidence.max(axis=0)).sum(axis=0), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[best], pa.string()), pa.array(score)],
                                             ["id", "lang_pred", "score"])

    return (rows.mapInArrow(predict, f"id {id_type}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
