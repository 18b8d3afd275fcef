"""Tokens per section or field of a document, from one encoding of the whole document."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices
from windrift.llm.encoding import Encoded, encoder

#: Which character of a token decides to which section it belongs.
RULES = ("first", "last")


def attribute(encoded: Encoded, n_chars: np.ndarray, starts: list[np.ndarray], rule: str = "first") -> np.ndarray:
    """Tokens in each section, where ``starts`` holds the sections' first characters for each text.

    Sections cover a text without gaps, the first from character 0.  A token that crosses a boundary counts
    once, in the section that holds its first (or, by ``rule``, last) character.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")
    base = np.cumsum(n_chars + 1) - (n_chars + 1)
    place = encoded.first if rule == "first" else encoded.end - 1
    place = place + np.repeat(base, encoded.n_tokens)
    edges = np.concatenate([np.zeros(0, np.int64), *(s + b for s, b in zip(starts, base))])
    return np.bincount(np.searchsorted(edges, place, "right") - 1, minlength=len(edges))


def section_token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
                         boundary: str = r"\n+", rule: str = "first") -> DataFrame:
    """Tokens of every section: ``id_col``, ``section`` (from 0), ``first_char``, ``n_chars``, ``n_tokens``.

    A section ends behind each match of ``boundary`` (line breaks by default) and takes the match in.  Each
    document is encoded whole, so its sections' counts add up to its own.  A missing or empty text is one
    section without tokens.  One set of sections per input row, repeated ids included.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    pattern = re.compile(boundary)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_slices(batches):
            texts = part.to_pylist()
            n_chars = np.fromiter(map(len, texts), np.int64, len(texts))
            starts = [np.array([0, *(e for m in pattern.finditer(t) if 0 < (e := m.end()) < len(t))]) for t in texts]
            counts = attribute(encoder(tokenizer_path).encode(texts), n_chars, starts, rule)
            sections = np.fromiter(map(len, starts), np.int64, len(starts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.repeat(np.arange(len(texts)), sections))),
                 pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in sections])),
                 pa.array(np.concatenate(starts)),
                 pa.array(np.concatenate([np.diff(s, append=n) for s, n in zip(starts, n_chars)])), pa.array(counts)],
                ["id", "section", "first_char", "n_chars", "n_tokens"])

    id_type = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(run, f"id {id_type}, section int, first_char long, n_chars long, n_tokens long")
            .withColumnRenamed("id", id_col))


def field_token_counts(docs: DataFrame, tokenizer_path: str, fields: list[str], id_col: str = "doc_id",
                       separator: str = "\n", rule: str = "first") -> DataFrame:
    """Tokens that each text column takes in the document made of all ``fields``: ``id_col`` and ``n_<field>``.

    The fields are joined by ``separator``, which counts with the field before it, and encoded together.
    A missing field counts as empty.
    """
    marked = [F.coalesce(F.col(f), F.lit("")) for f in fields]
    rows = docs.select(F.col(id_col).alias("id"), F.concat_ws(separator, *marked).alias("text"),
                       *[F.char_length(m).alias(f"length_{k}") for k, m in enumerate(marked)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_slices(batches):
            texts = part.to_pylist()
            lengths = np.stack([batch.column(f"length_{k}").to_numpy() for k in range(len(fields))]).astype(np.int64)
            ends = np.cumsum(lengths + len(separator), axis=0)
            starts = list(np.concatenate([np.zeros((1, len(texts)), np.int64), ends[:-1]]).T)
            counts = attribute(encoder(tokenizer_path).encode(texts), np.array([len(t) for t in texts]), starts, rule)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, counts.reshape(-1, len(fields)).T)],
                                             ["id", *(f"n_{f}" for f in fields)])

    id_type = rows.schema["id"].dataType.simpleString()
    columns = ", ".join(f"`n_{f}` long" for f in fields)
    return rows.mapInArrow(run, f"id {id_type}, {columns}").withColumnRenamed("id", id_col)
