"""Binary token files: frequency-ranked ids in a byte-aligned variable-length code.

A file row is a block of consecutive documents.  Within a block the most frequent id has rank 0, the next
rank 1, and so on, so most tokens take one byte.  Ranks are stored with one to four bytes each, and their
lengths, two bits each, stand apart in control bytes (four tokens to a control byte), so that decoding needs
no branches: a table tells for each control byte which of sixteen output bytes are filled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices
from windrift.llm.encoding import encoder

#: For each control byte, which bytes of four little-endian 32-bit numbers are stored.
_FILLED = np.arange(4) <= (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)[:, :, None]
_FILLED = _FILLED.reshape(256, 16)

# Text that one block of a file holds, but for a longer document.
BLOCK_BYTES = 4 << 20


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(numbers) // 4) * 4, "<u4")
    padded[:len(numbers)] = numbers
    size = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (size.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), padded.view(np.uint8)[_FILLED[control].reshape(-1)].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` numbers that :func:`pack` stored."""
    control = np.frombuffer(control, np.uint8)
    numbers = np.zeros(len(control) * 4, "<u4")
    numbers.view(np.uint8)[_FILLED[control].reshape(-1)] = np.frombuffer(data, np.uint8)
    return numbers[:count]


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int | None = 2) -> None:
    """Encode every whole text and write the ids to the new folder ``folder`` in ascending ``id_col`` order.

    ``end_id`` is appended to each document.  A missing text counts as empty; repeated ids stand side by
    side, a missing id comes first.  ``tokenizer_path`` is a byte-level tokenizer file that every worker
    can read.  Blocks hold about 4 MB of text, each with its own table of ids by rank, so they are
    written in one pass and read independently.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = None
        for block, (batch, texts) in enumerate(text_slices(batches, max_bytes=BLOCK_BYTES)):
            partition = batch.column("partition")[:1] if partition is None else partition
            encoded = encoder(tokenizer_path).encode(texts.to_pylist(), spans=False)
            ids, n_tokens = encoded.ids, encoded.n_tokens
            if end_id is not None:
                ids, n_tokens = np.insert(ids, np.cumsum(n_tokens), end_id), n_tokens + 1
            counts = np.bincount(ids)
            by_rank = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
            rank = np.zeros(len(counts), np.uint32)
            rank[by_rank] = np.arange(len(by_rank))
            control, data = pack(rank[ids])
            yield pa.RecordBatch.from_pydict({
                "partition": partition, "block": pa.array([block], pa.int32()), "n_tokens": [len(ids)],
                "ids": pa.array([batch.column("id")], pa.list_(batch.schema.field("id").type)),
                "lengths": [n_tokens.tolist()], "by_rank": [by_rank.astype("<u4").tobytes()],
                "control": [control], "data": [data]})

    (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
     .withColumn("partition", F.spark_partition_id())
     .mapInArrow(run, f"partition int, block int, n_tokens long, ids array<{id_type}>, lengths array<long>, "
                      "by_rank binary, control binary, data binary")
     .write.mode("errorifexists").option("compression", "none").parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: ``id``, ``start`` (ids of all documents before it) and ``tokens``, its ids
    as little-endian unsigned 32-bit integers."""
    blocks = spark.read.parquet(folder)
    id_type = blocks.schema["ids"].dataType.elementType.simpleString()
    # One small row per block of 4 MB of text, to place the blocks one behind the other.
    before = Window.orderBy("partition", "block").rowsBetween(Window.unboundedPreceding, -1)
    places = blocks.select("partition", "block",
                           F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).cast("long").alias("start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                lengths = row["lengths"].values.to_numpy()
                ranks = unpack(row["control"].as_py(), row["data"].as_py(), row["n_tokens"].as_py())
                tokens = np.frombuffer(row["by_rank"].as_py(), "<u4")[ranks]
                bounds = np.append(0, np.cumsum(lengths))
                texts = pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                              [None, pa.py_buffer(bounds * 4), pa.py_buffer(tokens)])
                yield pa.RecordBatch.from_arrays(
                    [row["ids"].values, pa.array(row["start"].as_py() + bounds[:-1]), texts.cast(pa.binary())],
                    ["id", "start", "tokens"])

    return blocks.join(places, ["partition", "block"]).mapInArrow(run, f"id {id_type}, start long, tokens binary")

