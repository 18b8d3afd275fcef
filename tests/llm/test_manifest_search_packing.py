"""Hash trees, ranked search and packed sequences on small made-up corpora, against brute force."""

import math
import os
import random
import re
import time
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from windrift.llm.manifest import folded, leaf_digest, position, read_proofs, write_manifest
from windrift.llm.packing import balanced, read_pieces, write_sequences
from windrift.llm.ranked_search import build_word_lists, search

SCHEMA = "doc_id long, text string, lang string, digest string, tree int"


def digest(text):
    return sha256(text.encode()).hexdigest()


def tree_levels(level):
    """All levels of a hash tree, the leaves first."""
    levels = [level]
    while len(level) > 1:
        level = [digest("".join(level[i:i + 2])) for i in range(0, len(level), 2)]
        levels.append(level)
    return levels


def siblings(levels, i):
    found = []
    for level in levels[:-1]:
        found += [level[i ^ 1]] if i ^ 1 < len(level) else []
        i //= 2
    return found


@pytest.mark.parametrize("leaves", [1, 2, 3, 4, 7, 8, 11, 1000, 1024])
def test_positions_follow_the_order_of_completion(leaves):
    height = (leaves - 1).bit_length()
    order = []
    for leaf in range(leaves):
        order.append((0, leaf))
        h = 1
        while (leaf + 1) % (1 << h) == 0 and h <= height:
            order.append((h, leaf >> h))
            h += 1
    order += [(h, leaves >> h) for h in range(1, height + 1) if leaves % (1 << h)]
    assert [int(position(h, np.array([i]), leaves)[0]) for h, i in order] == list(range(len(order)))


def test_proofs_equal_a_tree_built_in_memory(spark, tmp_path):
    sizes = {None: 1, "de": 3, "en": 2500, "Ä": 6, "fr": 1024}
    rows = [(1000 * g + i, f"text {i} é" if i % 5 else None, lang, "x", i)
            for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "no id", "de", "x", 0), (1000, "repeated", "de", "x", 0), rows[1]]
    random.Random(1).shuffle(rows)

    def leaf(row):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1])))

    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: tree_levels([entry[2] for entry in sorted(groups[g])]) for g in names}
    top = tree_levels([trees[g][-1][0] for g in names])
    expected = Counter((entry[1] if entry[0] else None, entry[2], trees[g][-1][0], top[-1][0],
                        "".join(siblings(trees[g], i) + siblings(top, k)))
                       for k, g in enumerate(names) for i, entry in enumerate(sorted(groups[g])))

    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    columns = ["doc_id", "lang", "text"]
    other = F.when(F.col("tree") % 2 == 1, F.lit("0" * 64)).otherwise(leaf_digest(*map(F.col, columns)))
    write_manifest(docs, str(tmp_path / "log"), columns, beside=other)
    proofs = read_proofs(spark, str(tmp_path / "log"))
    found = proofs.select("id", "leaf", "subroot", "root", F.array_join("proof.digest", ""),
                          folded(F.col("leaf"), F.col("proof")), folded(F.col("beside"), F.col("proof")), "beside").collect()
    assert Counter(tuple(r[:5]) for r in found) == expected
    assert all(r[5] == r["root"] for r in found)
    assert all((r[6] == r["root"]) == (r["beside"] == r["leaf"]) for r in found)


def test_manifest_of_no_documents(spark, tmp_path):
    write_manifest(spark.createDataFrame([], SCHEMA), str(tmp_path / "log"), ["doc_id", "text"])
    assert read_proofs(spark, str(tmp_path / "log")).count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(docs, queries, k):
    bags = [(i, Counter(words_of(t))) for i, t in docs]
    n_docs = sum(bool(b) for _, b in bags)
    total = sum(sum(b.values()) for _, b in bags)
    held = Counter(w for _, b in bags for w in b)
    rows = []
    for query, text in queries:
        scored = []
        for i, bag in bags:
            m = 100 - 25 + 25 * sum(bag.values()) * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1)))
                        * (10 ** 9 * bag[w] // (1000 * bag[w] + 12 * m)) for w in words_of(text) if bag[w])
            if score > 0:
                scored.append((-score, i))
        rows += [(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(rows)


@pytest.mark.parametrize("shard_bytes", [1, 3000, 1 << 20])
def test_ranked_search_equals_scoring_every_document(spark, shard_bytes):
    draw = random.Random(5)
    vocabulary = [f"w{k}" for k in range(300)] + ["Über", "É", "3.5", "a_b", "Ort"]
    texts = [" ".join(vocabulary[min(int(draw.expovariate(0.02)), 304)] for _ in range(draw.choice([3, 30, 200])))
             for _ in range(400)]
    texts += [texts[0]] * 30 + [None, "", "...", "W1-w2,w3\tW1", "straße İ ß"]
    docs = [(3 * i % 1009, t) for i, t in enumerate(texts)]
    queries = [(1, texts[5]), (2, "w1 w1 W2"), (3, "w299"), (4, "unheard of"), (5, None), (6, ""), (7, texts[0]),
               (8, "über É 5 b ort straße")]
    queries += [(10 + i, " ".join(draw.choices(vocabulary, k=25))) for i in range(15)]
    table = spark.createDataFrame([(i, t, "x", "x", 0) for i, t in docs], SCHEMA).repartition(3)
    index = build_word_lists(table, shard_bytes=shard_bytes)
    found = search(index, spark.createDataFrame(queries, "item long, text string"), "item", k=20)
    assert sorted(map(tuple, found.collect())) == best_documents(docs, queries, 20)


def test_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, "word")], "item long, text string")
    nothing = build_word_lists(spark.createDataFrame([], SCHEMA))
    assert search(nothing, queries, "item").count() == 0
    index = build_word_lists(spark.createDataFrame([(1, "word", "x", "x", 0)], SCHEMA))
    assert search(index, queries.where("false"), "item").count() == 0


def test_packed_sequences_hold_every_token_once(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(2)
    texts = [" ".join(draw.choices(["the", "river", "über", "x1\n", "house"], k=draw.choice([1, 20, 300, 5000])))
             for _ in range(60)] + [None, "", "a", "a"]
    docs = spark.createDataFrame([(i, t, "x", "x", 0) for i, t in enumerate(texts)], SCHEMA).repartition(3)
    write_sequences(docs, str(tmp_path / "packed"), path, length=256)
    pieces = read_pieces(spark, str(tmp_path / "packed")).collect()
    tokenizer = Tokenizer.from_file(path)
    by_document, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_document[p["id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert len(by_document) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = sorted(by_document[i], key=lambda p: p["start"])
        assert b"".join(p["tokens"] for p in own) == ids.tobytes()
        assert [p["start"] for p in own] == np.cumsum([0] + [p["length"] for p in own[:-1]]).tolist()
        assert all(p["doc_tokens"] == len(ids) and len(p["tokens"]) == 4 * p["length"] for p in own)
        assert all(zlib.crc32(p["tokens"]) == zlib.crc32(ids[p["start"]:p["start"] + p["length"]].tobytes()) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == np.cumsum([0] + [p["length"] for p in own[:-1]]).tolist()
        total = sum(p["length"] for p in own)
        assert total == 256 or total < 256 and total & total - 1 == 0
    stored = spark.read.parquet(str(tmp_path / "packed"))
    cost = {s: sum(p["length"] + p["length"] ** 2 / 1024 for p in own) for s, own in by_sequence.items()}
    assert {r["sequence_id"]: r["cost"] for r in stored.collect()} == pytest.approx(cost)


def test_nothing_to_pack(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    write_sequences(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"), path)
    assert read_pieces(spark, str(tmp_path / "none")).count() == 0
    write_sequences(spark.createDataFrame([(1, None, "x", "x", 0)], SCHEMA), str(tmp_path / "empty"), path, end_id=None)
    assert read_pieces(spark, str(tmp_path / "empty")).count() == 0


def test_long_documents_are_packed_without_weighing_each_full_piece():
    begun = time.process_time()
    pieces = balanced(np.array([60_000 * 1024 + 5]), 1024, 1 / 1024)
    assert time.process_time() - begun < 2
    assert pieces[:, 2].tolist() == [1024] * 60_000 + [4, 1]
    assert pieces[:, 1].tolist() == [*range(0, 60_000 * 1024 + 1, 1024), 60_000 * 1024 + 4]
