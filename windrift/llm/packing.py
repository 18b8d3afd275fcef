"""Packing documents into training sequences of equal length that cost about the same to train on.

Attention makes a token of a long piece dearer than one of a short piece: a piece of n tokens costs n plus a share of
n squared.  Pieces go out in descending length, each to the sequence that has cost least so far and has room for
it.  A piece that fits nowhere whole is cut.  The sequences' room adds up to the tokens there are, so none stays
unused: all have full length, but for a few that hold the rest in lengths that are powers of two.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices
from windrift.llm.encoding import encoder


def rooms(tokens: int, length: int) -> np.ndarray:
    """Lengths of the sequences for ``tokens``: full ones, and powers of two that add up to the rest."""
    rest = tokens % length
    return np.array([length] * (tokens // length) + [1 << b for b in range(rest.bit_length())[::-1] if rest >> b & 1],
                    np.int64)


def balanced(n_tokens: np.ndarray, length: int, pair_cost: float) -> np.ndarray:
    """Deal documents of ``n_tokens`` to sequences: rows of document, start, length, sequence and offset.

    Rows stand in order of sequence and offset.  A sequence's cost is the sum over its pieces of
    n + ``pair_cost`` * n * n.
    """
    document = np.repeat(np.arange(len(n_tokens)), -(-n_tokens // length))
    first = np.cumsum(-(-n_tokens // length)) - -(-n_tokens // length)
    start = (np.arange(len(document)) - first[document]) * length
    size = np.minimum(length, n_tokens[document] - start)
    room = rooms(int(n_tokens.sum()), length)
    # Pieces of full length each fill the next full sequence; only the others are dealt by cost.
    full = np.flatnonzero(size == length)
    whole = np.column_stack([document[full], start[full], size[full], np.arange(len(full)), np.zeros_like(full)])
    free, cost, dealt = room[len(full):].copy(), np.zeros(len(room) - len(full)), []
    order = np.argsort(-size, kind="stable")[len(full):]
    for k, at, left in zip(document[order].tolist(), start[order].tolist(), size[order].tolist()):
        while left:
            s = int(np.where(free >= left, cost, np.inf).argmin())
            if free[s] < left:
                s = int(free.argmax())
            n = min(left, int(free[s]))
            dealt.append((k, at, n, s + len(full), room[s + len(full)] - free[s]))
            free[s] -= n
            cost[s] += n + pair_cost * n * n
            at, left = at + n, left - n
    rows = np.concatenate([whole, np.array(dealt, np.int64).reshape(-1, 5)])
    return rows[np.lexsort([rows[:, 4], rows[:, 3]])]


def write_sequences(docs: DataFrame, folder: str, tokenizer_path: str, length: int = 1024, end_id: int | None = 0,
                    pair_cost: float = 1 / 1024, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write training sequences of up to ``length`` tokens to the new folder ``folder``.

    One row per sequence: ``sequence_id`` (unique, with gaps), ``tokens``, its ``cost`` and its ``pieces`` in order:
    ``id`` and ``doc_tokens`` of the document, ``start`` there and ``length``.  ``end_id`` ends each document.  Each
    token stands in exactly one sequence.  A missing text counts as empty; without ``end_id`` an empty text has no
    piece.  Rows that share an id are packed each for itself.  Documents are packed with those read beside them,
    about a megabyte of text at a time, so nothing is shuffled.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.spark_partition_id().alias("partition"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for batch, texts in text_slices(batches):
            encoded = encoder(tokenizer_path).encode(texts.to_pylist(), spans=False)
            ids, n_tokens = encoded.ids, encoded.n_tokens
            if end_id is not None:
                ids, n_tokens = np.insert(ids, np.cumsum(n_tokens), end_id), n_tokens + 1
            document, start, size, sequence, _ = balanced(n_tokens, length, pair_cost).T
            if not len(document):
                continue
            begin = (np.cumsum(n_tokens) - n_tokens)[document] + start
            place = np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())
            edges = np.append(np.flatnonzero(np.diff(sequence, prepend=-1)), len(sequence)).astype(np.int32)
            pieces = pa.StructArray.from_arrays(
                [batch.column("id").take(pa.array(document)), pa.array(n_tokens[document]), pa.array(start),
                 pa.array(size)], ["id", "doc_tokens", "start", "length"])
            token_edges = np.append(0, np.cumsum(size))[edges].astype(np.int32)
            first = (batch.column("partition")[0].as_py() << 40) + written
            written += len(edges) - 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(edges) - 1) + first),
                 pa.ListArray.from_arrays(token_edges, pa.array(ids[place].astype(np.int32))),
                 pa.array(np.add.reduceat(size + pair_cost * size * size, edges[:-1])),
                 pa.ListArray.from_arrays(edges, pieces)], ["sequence_id", "tokens", "cost", "pieces"])

    (rows.mapInArrow(run, "sequence_id long, tokens array<int>, cost double, "
                          f"pieces array<struct<id: {id_type}, doc_tokens: long, start: long, length: long>>")
     .write.mode("errorifexists").parquet(folder))


def read_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of the written sequences: ``id``, ``doc_tokens``, ``start``, ``length``, ``sequence_id``, ``offset``
    there, and ``tokens``, its ids as little-endian unsigned 32-bit integers."""
    sequences = spark.read.parquet(folder).drop("cost")
    id_type = sequences.schema["pieces"].dataType.elementType["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces, n = batch.column("pieces").flatten(), batch.column("pieces").value_lengths().to_numpy()
            size = pieces.field("length").to_numpy()
            bounds = np.append(0, np.cumsum(size))
            tokens = batch.column("tokens").flatten().to_numpy().astype("<u4")
            texts = pa.Array.from_buffers(pa.large_binary(), len(size), [None, pa.py_buffer(bounds * 4),
                                                                         pa.py_buffer(tokens)])
            begin = np.repeat(bounds[np.cumsum(n) - n], n)
            yield pa.RecordBatch.from_arrays(
                [*pieces.flatten(), batch.column("sequence_id").take(pa.array(np.repeat(np.arange(len(n)), n))),
                 pa.array(bounds[:-1] - begin), texts.cast(pa.binary())],
                ["id", "doc_tokens", "start", "length", "sequence_id", "offset", "tokens"])

    return sequences.mapInArrow(run, f"id {id_type}, doc_tokens long, start long, length long, sequence_id long, "
                                     "offset long, tokens binary")
