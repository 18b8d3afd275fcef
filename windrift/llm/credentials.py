"""Credentials in texts, told from copied examples by how many owners and repositories share them."""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windrift.llm.arrow_text import text_slices
from windrift.llm.storage import store

#: Kind, pattern, group that holds the secret, and its least length.
PATTERNS = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
]
#: Long runs of letters of both cases and digits: secrets without a telling name, or just identifiers.
OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{24,}")

_FOUND = "array<struct<kind: string, first: long, end: long, secret: long>>"


def _opaque(secret: str) -> bool:
    return (any("0" <= c <= "9" for c in secret) and any("a" <= c <= "z" for c in secret)
            and any("A" <= c <= "Z" for c in secret))


def find_candidates(text: str) -> tuple[list[dict], list[dict]]:
    """Named credentials of a text, by start and kind, and opaque runs outside of them.

    ``first`` and ``end`` count characters; ``secret`` is a hash of the secret itself.
    """
    named = []
    for order, (kind, pattern, group, least) in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                named.append((m.start(), order, kind, m.end(), m[group]))
    named.sort()
    starts = [first for first, *_ in named]
    reach = [0, *accumulate((end for _, _, _, end, _ in named), max)]  # how far the first k credentials extend
    opaque = [m for m in OPAQUE.finditer(text) if _opaque(m[0]) and reach[bisect_left(starts, m.end())] <= m.start()]
    return ([_candidate(kind, first, end, secret) for first, _, kind, end, secret in named],
            [_candidate("opaque", m.start(), m.end(), m[0]) for m in opaque])


def _candidate(kind: str, first: int, end: int, secret: str) -> dict:
    digest = xxhash.xxh64_intdigest(secret.encode())
    return {"kind": kind, "first": first, "end": end, "secret": digest - (1 << 64) if digest >> 63 else digest}


def scan_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source",
                     repository_col: str | None = None, max_owners: int = 5) -> DataFrame:
    """Every document's credentials: ``id_col``, ``named``, ``opaque``, ``n_live``, ``n_copied``, ``n_spread``.

    ``named`` lists all that follow a known form (see :data:`PATTERNS`).  A secret that over ``max_owners`` owners
    hold, counted over the whole corpus, is a copied example, else it looks live.  All copies of one text count as
    one owner's, since copying a document does not make its secrets an example; in how many documents an owner
    repeats a secret does not matter.  ``n_copied`` and ``n_live`` count both sorts.  ``n_spread`` counts the live ones
    that stand in more than one repository, each of which has to be cleaned; a repository is told by its owner and
    ``repository_col``, without which every owner has one.  ``opaque`` lists runs of no known form that look live;
    copied ones are identifiers and left out.  One row per input row, repeated ids included; a missing text holds
    nothing, and missing owners are not counted.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                       F.xxhash64(text_col).alias("content"),
                       F.when(F.col(owner_col).isNotNull(), F.xxhash64(owner_col)).alias("owner"),
                       F.xxhash64(owner_col, *([repository_col] if repository_col else [])).alias("repository"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run_name, n = uuid.uuid4().hex, 0
        for batch, texts in text_slices(batches):
            found = [find_candidates(text) for text in texts.to_pylist()]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("first", pa.int64()), ("end", pa.int64()),
                                       ("secret", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([f"{run_name}-{n + k}" for k in range(len(batch))]), batch.column("id"),
                 batch.column("content"), batch.column("owner"), batch.column("repository"),
                 pa.array([named for named, _ in found], kind), pa.array([opaque for _, opaque in found], kind)],
                ["row", "id", "content", "owner", "repository", "named", "opaque"])
            n += len(batch)

    scanned = store(rows.mapInArrow(run, f"row string, id {id_type}, content long, owner long, repository long, "
                                         f"named {_FOUND}, opaque {_FOUND}"), "credentials")
    held = scanned.select("row", "content", "owner", "repository", F.explode(F.concat("named", "opaque")).alias("found"))
    held = held.withColumn("secret", F.col("found.secret"))
    # Each text counts for one holder; repositories are counted within their owners, then summed.
    holders = held.groupBy("secret", "content").agg(F.min(F.struct("owner", "repository")).alias("holder"))
    shared = (holders.where("holder.owner IS NOT NULL").select("secret", "holder.*").distinct()
              .groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
              .groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
              .where(F.col("repositories") > 1))
    live = F.coalesce(F.col("owners") <= max_owners, F.lit(True))
    is_opaque = F.col("found.kind") == "opaque"
    judged = (held.join(store(shared, "shared-secrets"), "secret", "left").groupBy("row").agg(
        F.array_sort(F.collect_list(F.when(live & is_opaque, F.struct("found.first", "found.end", "found.kind"))))
        .alias("live_opaque"), F.count_if(live & ~is_opaque).alias("live"),
        F.count_if(~live & ~is_opaque).alias("copies"),
        F.count_if(live & ~is_opaque & F.col("repositories").isNotNull()).alias("spread")))
    none = F.array().cast("array<struct<first: long, end: long, kind: string>>")
    return scanned.select("row", "id", "named").join(judged, "row", "left").select(
        F.col("id").alias(id_col), "named", F.coalesce("live_opaque", none).alias("opaque"),
        F.coalesce("live", F.lit(0)).alias("n_live"), F.coalesce("copies", F.lit(0)).alias("n_copied"),
        F.coalesce("spread", F.lit(0)).alias("n_spread"))
