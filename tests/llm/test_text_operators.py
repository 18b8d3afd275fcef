"""Text operators on small made-up corpora, against brute force, round trips and held-out texts."""

import os
import random
import re
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from windrift.llm import decontamination, simhash
from windrift.llm.components import connected_components
from windrift.llm.credentials import OPAQUE, find_candidates, scan_credentials
from windrift.llm.decontamination import build_index, find_passages, words_in_passages
from windrift.llm.encoding import WordwiseEncoder
from windrift.llm.language import fit_language_model, identify_language
from windrift.llm.mixing import mixed_texts, plan_mix, words_taken
from windrift.llm.quality import fit_quality_model, score_quality
from windrift.llm.storage import store
from windrift.llm.token_counts import field_token_counts, section_token_counts
from windrift.llm.token_files import pack, read_token_files, unpack, write_token_files
from windrift.llm.toxicity import fit_toxicity_model, score_toxicity
from windrift.llm.vector_search import quantized, top_k

SCHEMA = "doc_id long, text string, lang string, source string, score string, rank int"
ENGLISH, GERMAN = "the house and the river with every other day", "der Fluss und das Haus mit jedem anderen Tag"


def corpus(spark, texts, langs=None, sources=None):
    """Documents 0, 1, 2... with further columns whose names the operators use themselves."""
    rows = [(i, t, (langs or {}).get(i), (sources or {}).get(i), "x", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    words = random.Random(3)
    long = " ".join(words.choice(["über", "a", "bc", "x1\n", "ß-ß", "  "]) for _ in range(60_000))
    return [None, "", " \n", "a", "A b", "a b c", "a b c", long, long + " end", "<|endoftext|> é😀\0 z  y", "é x"]


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_fingerprints_and_groups_equal_brute_force(spark):
    base = "one two three four five six seven eight nine ten".split()
    texts = odd_texts() + [" ".join(base[:k] + ["changed"] + base[k:] * 40) for k in range(8)] + [" ".join(base * 40)]

    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))

    codes = [expected(t) for t in texts]
    group = list(range(len(codes)))
    for _ in codes:
        for i, a in enumerate(codes):
            group[i] = min(group[j] for j, b in enumerate(codes) if (a ^ b).bit_count() <= 2)
    found = {r["doc_id"]: r for r in simhash.near_duplicates(corpus(spark, texts)).collect()}
    assert [found[i]["fingerprint"] for i in range(len(texts))] == [f"{c:016x}" for c in codes]
    assert [found[i]["component_id"] for i in range(len(texts))] == group


def test_large_groups_are_divided_without_losing_a_link(spark):
    rng = random.Random(5)
    codes = {0, (1 << 64) - 1}
    for _ in range(30):
        centre = rng.getrandbits(64)
        codes |= {centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) for _ in range(20)}
    df = spark.createDataFrame([(simhash._signed(c),) for c in codes], "fingerprint long")
    whole, divided = (connected_components(simhash.near_links(df, rows)).collect() for rows in (10_000, 3))
    expected = {a for a in codes for b in codes if 0 < (a ^ b).bit_count() <= 2}
    assert {r["node"] for r in whole} | {r["root"] for r in whole} == {simhash._signed(c) for c in expected}
    assert sorted(whole) == sorted(divided)


def test_long_chains_become_one_component(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == {(k, 0) for k in range(1, 201)}


def test_passages_equal_brute_force(spark):
    rng = random.Random(7)
    texts = [" ".join(rng.choice("abcé") for _ in range(rng.randrange(60))) for _ in range(40)] + odd_texts()
    items = [" ".join(rng.choice("abcé") for _ in range(n)) for n in (0, 1, 3, 4, 5, 9, 9)] + [None, "!?"]
    index = store(build_index(corpus(spark, texts)), "test-index")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    for budget in (10, 1_000_000):  # several searches give the same as one
        found = find_passages(index, benchmark, window=4, words_per_search=budget)
        found = {r["id"]: r for r in found.withColumn("hit", words_in_passages(F.col("passages"))).collect()}
        for i, text in enumerate(texts):
            doc, hit, repeated = words(text), set(), set()
            for item, t in enumerate(items):
                w = words(t)
                for phrase in {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else ():
                    for at in range(len(doc) - len(phrase) + 1):
                        if tuple(doc[at:at + len(phrase)]) == phrase:
                            hit |= set(range(at, at + len(phrase)))
                            repeated.add(item)
            assert (found[i]["n_words"], found[i]["hit"]) == (len(doc), len(hit))
            assert {p["item_id"] for p in found[i]["passages"]} == repeated


def test_proximity_matches_tolerate_moved_words(spark):
    index = store(build_index(corpus(spark, ["x quick brown very fox y", "quick brown fox", "fox z z z quick"])), "test-index")
    items = spark.createDataFrame([(1, "quick brown fox")], "item_id long, text string")
    found = {r["id"]: [p["exact"] for p in r["passages"]] for r in find_passages(index, items, slop=1).collect()}
    assert found == {0: [False], 1: [True], 2: []}


def test_encoding_by_words_equals_the_tokenizer(tokenizer):
    encoder = WordwiseEncoder(tokenizer, max_words=50)
    rng = random.Random(11)
    texts = [t or "" for t in odd_texts()] + ["".join(rng.choice(" \n\t ab'é1!\0😀  ") for _ in range(12)) for _ in range(500)]
    for start in range(0, len(texts), 37):
        part = texts[start:start + 37]
        expected = [e.ids for e in encoder.tokenizer.encode_batch(part, add_special_tokens=False)]
        found = encoder.encode(part)
        assert found.n_tokens.tolist() == [len(ids) for ids in expected]
        assert found.ids.tolist() == [i for ids in expected for i in ids]


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    for numbers in ([], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 7]):
        control, data = pack(np.array(numbers, np.uint32))
        assert unpack(control, data, len(numbers)).tolist() == numbers
    texts = odd_texts()
    docs = corpus(spark, texts).repartition(3)
    write_token_files(docs.union(docs.where("doc_id = 5")), str(tmp_path / "tokens"), tokenizer)
    found = sorted(read_token_files(spark, str(tmp_path / "tokens")).collect(), key=lambda r: (r["id"], r["start"]))
    encoder, start = WordwiseEncoder(tokenizer).tokenizer, 0
    for row, i in zip(found, sorted([*range(len(texts)), 5]), strict=True):
        ids = [*encoder.encode(texts[i] or "", add_special_tokens=False).ids, 2]
        assert (row["id"], row["start"]) == (i, start)
        assert zlib.crc32(row["tokens"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_files(docs.limit(0), str(tmp_path / "empty"), tokenizer)
    assert read_token_files(spark, str(tmp_path / "empty")).count() == 0


def test_section_and_field_counts_add_up(spark, tokenizer):
    texts = odd_texts() + ["first line\nsecond\n\nthird"]
    encoder = WordwiseEncoder(tokenizer).tokenizer
    found = section_token_counts(corpus(spark, texts), tokenizer).groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n"), F.sum("n_chars").alias("chars"), F.count("*").alias("sections")).collect()
    assert {r["doc_id"]: (r["n"], r["chars"]) for r in found} == {
        i: (len(encoder.encode(t or "", add_special_tokens=False).ids), len(t or "")) for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["sections"] for r in found}[len(texts) - 1] == 3
    fields = field_token_counts(corpus(spark, ["two words", None]), tokenizer, ["text", "score"]).collect()
    assert {r["doc_id"]: (r["n_text"], r["n_score"]) for r in fields} == {0: (3, 1), 1: (1, 1)}


def test_mix_meets_its_targets(spark):
    rng = random.Random(13)
    texts = [" ".join("w" * rng.randrange(1, 4) for _ in range(rng.randrange(300))) for _ in range(60)] + [None, "", "a  b\n c"]
    docs = corpus(spark, texts, sources={i: [None, "a", "b", "c"][i % 4 if i > 20 else 1] for i in range(len(texts))})
    docs = docs.union(docs.where("doc_id IN (3, 62)"))  # rows that repeat
    documents, pieces = plan_mix(docs, block_words=16, shard_slots=32)
    rows = words_taken(documents, pieces).collect()
    size = {s: sum(r["size"] for r in rows if r["source"] == s) for s in (None, "a", "b", "c")}
    assert len(rows) == docs.count() and all(r["taken"] <= 2 * r["size"] for r in rows)
    for source in size:
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {size[source]}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.5
    assert abs(sum({r["source"]: r["target"] for r in rows}.values()) - 1.5 * sum(size.values())) < 1e-6
    assert pieces.groupBy("shard", "slot").agg(F.countDistinct("pass")).count() == pieces.select("shard", "slot").distinct().count()
    mixed = mixed_texts(docs, pieces)
    assert mixed.columns == docs.columns
    assert sum(len(r["text"].split()) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    again = plan_mix(docs, block_words=16, shard_slots=32)[1]
    assert sorted(pieces.collect()) == sorted(again.collect())
    assert plan_mix(docs.limit(0))[1].count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(17)
    vectors = rng.integers(-3, 4, (300, 5)).tolist()
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(300, None), (301, [1.0, None, 0.0, 0.0, 0.0]), (302, [float("nan")] * 5), (303, [float("inf")] * 5)]
    df = spark.createDataFrame(rows, "vec_id long, v array<double>").select("vec_id", quantized(F.col("v"), 1).alias("vector"))
    found = top_k(df.where("vec_id % 20 = 0"), df, k=7, block_rows=16, queries_per_search=6)
    expected = [(q, rank + 1, i, -s) for q in range(0, 300, 20) for rank, (s, i) in enumerate(sorted(
        (-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:7])]
    assert sorted(tuple(r) for r in found.collect()) == expected
    assert top_k(df.limit(0), df).count() == top_k(df, df.limit(0)).count() == 0


def test_languages_of_unseen_texts(spark):
    texts = [f"{ENGLISH} {i}" if i % 2 else f"{GERMAN} {i}" for i in range(40)] + ["with the day", "das Haus", None, "", "123 !"]
    docs = corpus(spark, texts, {i: "en" if i % 2 else "de" for i in range(40)})
    found = {r["doc_id"]: r for r in identify_language(docs, fit_language_model(docs)).collect()}
    assert [found[i]["lang_pred"] for i in range(40, 45)] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r["score"] <= 1 for r in found.values())
    nothing = identify_language(docs, fit_language_model(docs.limit(0)))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_toxicity_of_unseen_texts(spark):
    rng = random.Random(19)
    filler = ENGLISH.split() + GERMAN.split()
    texts = [" ".join(rng.sample(filler, 9) + (["you", "nitwit"] if i % 4 == 0 else ["you", "there"])) for i in range(300)]
    docs = corpus(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(0, None), (None, 1)], "doc_id long, toxic int")
    found = {r["doc_id"]: r["score"] for r in score_toxicity(docs, fit_toxicity_model(docs, labels)).collect()}
    assert all((found[i] >= 0.3) == (i % 4 == 0) for i in range(200, 300))
    assert found[300] == found[301] and 0 <= found[300] <= 1
    assert score_toxicity(docs, fit_toxicity_model(docs, labels.limit(0))).count() == len(texts) + 2


def test_quality_of_unseen_texts_and_sparse_sites(spark):
    texts = [f"{ENGLISH}. {i}" if i % 3 else f"%% {ENGLISH.upper()} !! ** {i} ##" for i in range(150)] + [None, ""]
    docs = corpus(spark, texts, sources={i: "small" if i in (1, 2) else "big" for i in range(152)})
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(90)], "doc_id long, quality int")
    rows = score_quality(docs, fit_quality_model(docs, labels), F.col("source"), F.col("lang")).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == 152 and all((found[i]["score"] >= 0.5) == (i % 3 > 0) for i in range(90, 150))
    assert found[0]["host_rate"] <= found[1]["host_rate"] < 1
    assert score_quality(docs.limit(0), fit_quality_model(docs, labels.limit(0)), F.col("source"), F.col("lang")).count() == 0


def test_credentials_live_and_copied(spark):
    # All secrets here are made up for the test.
    own, copied, opaque = "a1b2c3d4e5f60718", "0123456789abcdef", "Zx9" * 9
    texts = [f"é password = '{own}' {opaque}", *[f"token: {copied} {'Qw7' * 9} {i}" for i in range(6)], "secret=short AKIAABC", None, ""]
    docs = corpus(spark, texts, sources={i: f"s{i}" for i in range(10)})
    found = {r["doc_id"]: r for r in scan_credentials(docs).collect()}
    assert [(s["kind"], s["first"], s["end"]) for s in found[0]["named"]] == [("assign", 2, 30), ("hex", 14, 30)]
    assert [s["first"] for s in found[0]["opaque"]] == [32] and found[1]["opaque"] == []
    assert (found[0]["n_live"], found[0]["n_copied"], found[1]["n_live"], found[1]["n_copied"]) == (2, 0, 0, 2)
    assert [found[i]["named"] for i in (7, 8, 9)] == [[], [], []]


def test_copies_of_a_document_and_repeats_of_an_owner_stay_live(spark):
    # All secrets here are made up for the test.
    copies = [f"password = 'a1b2c3d4e5f6g7h8' {'Zx9' * 9}"] * 8
    repeats = [f"token: q1w2e3r4t5z6u7i8 {'Qw7' * 9} {i}" for i in range(8)]
    docs = corpus(spark, copies + repeats, sources={i: f"s{i}" if i < 8 else "one" for i in range(16)})
    found = scan_credentials(docs).collect()
    assert [(r["n_live"], r["n_copied"], len(r["opaque"])) for r in found] == [(1, 0, 1)] * 16


def test_secrets_in_several_repositories_of_few_owners_are_spread(spark):
    # All secrets here are made up for the test.
    texts = [f"password = 'a1b2c3d4e5f6g7h8' {i}" for i in range(3)] + ["token: q1w2e3r4t5z6u7i8"] * 2
    docs = corpus(spark, texts, langs={0: "en", 1: "de", 2: "de", 3: "en", 4: "de"}, sources={i: "one" for i in range(5)})
    assert {r["n_spread"] for r in scan_credentials(docs).collect()} == {0}
    found = sorted(scan_credentials(docs, repository_col="lang").collect())
    assert [(r["n_live"], r["n_spread"]) for r in found] == [(1, 1)] * 3 + [(1, 0)] * 2


def test_opaque_runs_stand_outside_named_credentials():
    # All secrets here are made up for the test.
    rng = random.Random(5)
    parts = ["token: q1w2e3r4t5z6u7i8" + "Zx9" * 6, "Qw7" * 9, "0123456789abcdef", "secret=" + "Ab1" * 9, "AKIA" + "Z9" * 12 + "x" * 9, "word"]
    for _ in range(50):
        text = " ".join(rng.choice(parts) for _ in range(30))
        named, opaque = find_candidates(text)
        runs = [m.span() for m in OPAQUE.finditer(text) if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0])]
        free = [(a, b) for a, b in runs if not any(n["first"] < b and a < n["end"] for n in named)]
        assert [(o["first"], o["end"]) for o in opaque] == free


def test_long_texts_full_of_credentials_take_linear_time():
    # All secrets here are made up for the test.
    text = "".join(f"token: q1w2e3r4t5z6{i:08d} {'Qw7' * 9} " for i in range(100_000))
    started = time.monotonic()
    named, opaque = find_candidates(text)
    assert len(named) == len(opaque) == 100_000 and time.monotonic() - started < 60


def test_passages_are_the_same_however_they_are_searched_in_blocks(monkeypatch):
    rng = random.Random(8)
    texts = pa.array([" ".join(rng.choice("abcd") for _ in range(rng.randrange(60))) for _ in range(40)], pa.large_string())
    words, n_words = decontamination.word_codes(texts)
    order = np.argsort(words, kind="stable").astype(np.uint32)
    terms, counts = np.unique(words[order], return_counts=True)
    segment = decontamination.Segment({"n_words": n_words.astype(np.uint32).tobytes(), "terms": terms.tobytes(),
                                       "counts": counts.astype(np.uint32).tobytes(), "positions": order.tobytes()})
    phrases = decontamination.Phrases(words, n_words, 5)

    def found(slop):
        return sorted(zip(*(part.tolist() for part in segment.search(phrases, slop))))

    whole = found(0), found(1)
    assert len(whole[0]) >= len(phrases.item)
    monkeypatch.setattr(decontamination, "PHRASES_AT_ONCE", 7)
    monkeypatch.setattr(decontamination, "PLACES_AT_ONCE", 13)
    assert (found(0), found(1)) == whole
