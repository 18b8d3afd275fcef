"""A hash tree over a dataset, kept as a log of completed nodes, with a proof of inclusion for every document.

Each group of documents has a binary tree over its documents in ascending id order, and one more tree joins the
groups' roots.  Builders take aligned runs of 1,024 leaves.  A builder writes its nodes in the order in which
they are complete: a node follows its last child at once (postorder).  How many nodes lie before a node follows
from the sizes of the subtrees before it, so a sibling is found by its position, without pointers or search.
The runs' topmost nodes are the leaves of the next level's builders, until one node remains.

Digests are lowercase hexadecimal SHA-256.  A node is the digest of its children's digests, written one behind the
other; a last child without a sibling is hashed alone.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windrift.llm.storage import store

#: A builder's run holds 2 ** RUN_BITS leaves.
RUN_BITS = 10
_HEX = np.array([f"{byte:02x}".encode() for byte in range(256)])
_PROOF = "array<struct<left: boolean, digest: string>>"


def leaf_digest(*columns: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, a colon and its text; a missing one as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings of its ``proof`` lead to."""
    def parent(node: Column, sibling: Column) -> Column:
        digest = F.coalesce(sibling["digest"], F.lit(""))
        return F.sha2(F.when(sibling["left"], F.concat(digest, node)).otherwise(F.concat(node, digest)), 256)

    return F.aggregate(proof, leaf, parent)


def position(height: np.ndarray | int, index: np.ndarray, leaves: int) -> np.ndarray:
    """Where the ``index``-th node of a height stands among all nodes of a tree of ``leaves``, in order of completion.

    After k leaves, 2k less the number of ones in k's binary form are complete.  A node that ends before the last
    leaf follows its own last leaf by its height; the nodes above an incomplete end come last, from the bottom up.
    """
    end = (index + 1) << height
    complete = 2 * (end - 1) - np.bitwise_count(end - 1).astype(np.int64) + height
    first_open = (leaves & -leaves).bit_length()
    return np.where(end <= leaves, complete, 2 * leaves - leaves.bit_count() + height - first_open)


def _completed(digests: Sequence[str], height: int) -> list[str]:
    """All nodes of the tree over ``digests`` up to ``height``, in order of completion."""
    leaves, level, nodes = len(digests), list(digests), {}
    for h in range(height + 1):
        nodes.update(zip(position(h, np.arange(len(level)), leaves).tolist(), level))
        level = [sha256("".join(level[i:i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
    return [nodes[i] for i in range(len(nodes))]


def _siblings(nodes: bytes, leaves: int, height: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every leaf and height: the sibling's digest, whether there is none, and whether it stands to the left."""
    digests = _HEX[np.frombuffer(nodes, np.uint8).reshape(-1, 32)].view("S64")[:, 0]
    heights = np.arange(height)
    index = np.arange(leaves)[:, None] >> heights
    sibling = index ^ 1
    missing = sibling >= -(-leaves >> heights)
    return digests[position(heights, np.where(missing, 0, sibling), leaves)], missing, sibling < index


def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Stored ``rows`` with their ``number``, from 0, in ``order`` over the whole table."""
    row = F.monotonically_increasing_id()
    placed = store(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", row), "manifest-order")
    part = F.shiftright("row", 33).alias("part")
    # One small row per partition of the table.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part).count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("row") - F.shiftleft(F.col("part"), 33)
    return placed.withColumn("part", part).join(starts, "part").withColumn("number", number).drop("part", "start", "row")


def write_manifest(docs: DataFrame, folder: str, columns: Sequence[str], id_col: str = "doc_id",
                   group_col: str = "lang", beside: Column | None = None) -> None:
    """Write the log of the hash trees over ``docs`` to the new folder ``folder``.

    A leaf is the :func:`leaf_digest` of ``columns``.  Leaves ascend by ``id_col``, groups by ``group_col``, byte by
    byte; a missing value comes first and is a group of its own.  Rows that share an id are leaves of their own,
    ordered by digest.  ``beside`` is one more small value of each row to keep with its leaf, such as the digest
    of another version of the row.  An empty table gives an empty log.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"),
                       leaf_digest(*map(F.col, columns)).alias("digest"),
                       (F.lit(None).cast("string") if beside is None else beside).alias("beside"))
    rows = store(_numbered(store(rows, "manifest-leaves"), "group", "id", "digest"), "manifest-numbers")
    groups = rows.groupBy("group").agg(F.min("number").alias("first"), F.count("number").alias("size"))
    groups = store(_numbered(groups, "first").select("group", "first", "size", F.col("number").alias("tree")),
                   "manifest-groups")
    n_groups, largest = groups.agg(F.count("tree"), F.max("size")).first()
    leaves = (rows.join(groups.withColumnRenamed("group", "of"), F.col("group").eqNullSafe(F.col("of")))
              .select("tree", (F.col("number") - F.col("first")).alias("index"), "size", "digest", "id", "beside"))

    group_levels, all_levels = _levels(largest or 0), _levels(n_groups)
    for level in range(group_levels + all_levels):
        if level == group_levels:
            leaves = leaves.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"),
                                   F.lit(n_groups).alias("size"), "digest", "id", "beside")
        path = os.path.join(folder, f"level={level}")
        _build(leaves, joins_groups=level >= group_levels).write.mode("errorifexists").parquet(path)
        size = F.ceil(F.col("size") / (1 << RUN_BITS))
        leaves = docs.sparkSession.read.parquet(path).select(
            "tree", F.col("run").alias("index"), size.alias("size"), F.lower(F.hex("top")).alias("digest"),
            F.lit(None).cast(rows.schema["id"].dataType).alias("id"),
            F.lit(None).cast(rows.schema["beside"].dataType).alias("beside"))


def _levels(leaves: int) -> int:
    """How many levels of runs it takes until one node remains."""
    return max(1, -(-max(leaves - 1, 0).bit_length() // RUN_BITS))


def _build(leaves: DataFrame, joins_groups: bool) -> DataFrame:
    """One row per run of leaves: its nodes in order of completion, the topmost one, and what it keeps of each leaf."""
    id_type, kept_type = (leaves.schema[c].dataType.simpleString() for c in ("id", "beside"))

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("index").combine_chunks()
        size = table["size"][0].as_py()
        height = min(RUN_BITS, (size - 1).bit_length())
        nodes = bytes.fromhex("".join(_completed(table["digest"].to_pylist(), height)))

        def listed(name: str) -> pa.Array:
            values = table[name].combine_chunks()
            return pa.ListArray.from_arrays([0, len(values)], values)

        return pa.table({"tree": table["tree"][:1], "run": table["run"][:1], "size": [size],
                         "leaves": pa.array([len(table)], pa.int32()), "height": pa.array([height], pa.int32()),
                         "joins_groups": [joins_groups], "nodes": pa.array([nodes], pa.binary()),
                         "top": pa.array([nodes[-32:]], pa.binary()), "ids": listed("id"), "beside": listed("beside")})

    return (leaves.withColumn("run", F.shiftright("index", RUN_BITS)).groupBy("tree", "run")
            .applyInArrow(build, "tree long, run long, size long, leaves int, height int, joins_groups boolean, "
                                 f"nodes binary, top binary, ids array<{id_type}>, beside array<{kept_type}>"))


def read_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a manifest: ``id``, ``beside``, ``leaf``, ``subroot`` (its group's root), ``root`` and ``proof``.

    ``proof`` lists the siblings from the leaf up to the root: ``digest``, null where a node is hashed alone, and
    whether it stands to the ``left``.  Proofs are handed down from the root, level by level.
    """
    log = spark.read.parquet(folder)
    levels = dict(log.select("level", "joins_groups").distinct().collect())
    above = None
    for level in range(max(levels, default=0), -1, -1):
        runs = log.where(F.col("level") == level).drop("level")
        if above is None:
            root = F.lower(F.hex("top"))
            runs = runs.select("*", root.alias("root"), root.alias("subroot"), F.array().cast(_PROOF).alias("proof"))
        else:
            # A group's last run is a leaf of the tree that joins the groups; its place there is its tree's number.
            crossing = levels[level + 1] and not levels[level]
            place = [F.lit(0), F.col("tree")] if crossing else [F.col("tree"), F.col("run")]
            runs = (runs.withColumns({"up_tree": place[0], "up_index": place[1]})
                    .join(above, ["up_tree", "up_index"]).drop("up_tree", "up_index"))
        above = _handed_down(runs, joins_groups=levels.get(level, True))
        if level:
            above = store(above.select(F.col("tree").alias("up_tree"), F.col("index").alias("up_index"), "root",
                                       "subroot", "proof"), "manifest-proofs")
    return above.select("id", "beside", "leaf", "subroot", "root", "proof")


def _handed_down(runs: DataFrame, joins_groups: bool) -> DataFrame:
    """The leaves of ``runs``, each with its own siblings before those of its run."""
    id_type, kept_type = (runs.schema[c].dataType.elementType.simpleString() for c in ("ids", "beside"))

    def hand_down(batches):
        for batch in batches:
            for k in range(len(batch)):
                run = {name: batch.column(name)[k] for name in batch.schema.names}
                n, height, nodes = run["leaves"].as_py(), run["height"].as_py(), run["nodes"].as_py()
                digests, missing, left = _siblings(nodes, n, height)
                upper = run["proof"].as_py()
                digests = np.hstack([digests, np.tile(np.array([s["digest"] or "" for s in upper], "S64"), (n, 1))])
                missing = np.hstack([missing, np.tile(np.array([s["digest"] is None for s in upper], bool), (n, 1))])
                left = np.hstack([left, np.tile(np.array([s["left"] for s in upper], bool), (n, 1))])
                texts = pa.array(digests.ravel(), mask=missing.ravel()).cast(pa.string())
                proofs = pa.ListArray.from_arrays(
                    np.arange(n + 1, dtype=np.int32) * digests.shape[1],
                    pa.StructArray.from_arrays([pa.array(left.ravel()), texts], ["left", "digest"]))
                own = _HEX[np.frombuffer(nodes, np.uint8).reshape(-1, 32)[position(0, np.arange(n), n)]].view("S64")
                leaf = pa.array(own[:, 0]).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(run["tree"], n), pa.array(np.arange(n) + (run["run"].as_py() << RUN_BITS)),
                     run["ids"].values, run["beside"].values, leaf,
                     leaf if joins_groups else pa.repeat(run["subroot"], n), pa.repeat(run["root"], n), proofs],
                    ["tree", "index", "id", "beside", "leaf", "subroot", "root", "proof"])

    return runs.mapInArrow(hand_down, f"tree long, index long, id {id_type}, beside {kept_type}, leaf string, "
                                      f"subroot string, root string, proof {_PROOF}")
