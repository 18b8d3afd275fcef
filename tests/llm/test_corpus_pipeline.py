"""Every stage of the corpus pipeline on small made-up corpora."""

import random
import re

import pytest

import corpus_pipeline
from windrift.llm.toxicity import fit_toxicity_model, score_toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ENGLISH, GERMAN = "the house and the river with every other day", "der Fluss und das Haus mit jedem anderen Tag"


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, None if t is None else len(t)) for i, t, lang, source in rows], SCHEMA)


def texts(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_only_undetermined_documents_leave_the_language_stage(spark):
    rows = [(1, ENGLISH, "en", "a"), (2, GERMAN, "de", "a"), (3, "12 34 !", "en", "a"), (4, None, None, "a"), (5, "day", None, "a"),
            (None, ENGLISH, None, None)]
    kept = corpus_pipeline.keep_identified(spark, documents(spark, rows), "")
    assert {r["doc_id"] for r in kept.collect()} == {1, 2, 5, None} and kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]


def test_all_documents_pass_where_no_language_is_known(spark):
    docs = documents(spark, [(1, ENGLISH, None, "a"), (2, "123", None, "a"), (None, None, None, None)])
    assert texts(corpus_pipeline.keep_identified(spark, docs, "")) == texts(docs)


def test_one_of_each_group_of_copies_stays(spark):
    other = GERMAN * 3
    rows = [(4, ENGLISH, "en", "a"), (2, ENGLISH, "en", "b"), (7, other, "de", "a"), (7, other, "de", "a"),
            (None, "no id at all", "en", "a"), (None, "no id at all", "en", "a"), (None, "another text without id", "en", "a")]
    kept = corpus_pipeline.keep_one_of_each(spark, documents(spark, rows), "")
    assert texts(kept) == sorted([(2, ENGLISH), (7, other), (None, "no id at all"), (None, "another text without id")], key=str)


def test_documents_with_benchmark_passages_leave(spark, tmp_path):
    item = "one two three four five six seven eight nine ten eleven"
    spark.createDataFrame([(1, item), (2, "short item")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = [(1, f"so {item.upper()} it goes", "en", "a"), (2, "a short item, whole", "en", "a"), (3, "one two three four", "en", "a"),
            (4, None, None, None)]
    kept = corpus_pipeline.drop_contaminated(spark, documents(spark, rows), str(tmp_path))
    assert [i for i, _ in texts(kept)] == [3, 4]


def test_mixed_texts_are_unbroken_runs_of_their_documents(spark):
    draw = random.Random(4)
    long = {i: " ".join(f"{i}w{k}{draw.choice(['', ',', chr(10)])}" for k in range(n)) for i, n in enumerate([20_000, 9_000, 40, 3])}
    rows = [(i, text, "en", "abba"[i]) for i, text in long.items()] + [(9, None, "en", None), (10, "", "en", "a")]
    mixed = corpus_pipeline.mix_sources(spark, documents(spark, rows), "").collect()
    words = {i: re.findall(r"\S+", text) for i, text in long.items()}
    taken = 0
    for row in mixed:
        run = re.findall(r"\S+", row["text"])
        first = words[row["doc_id"]].index(run[0])
        assert run == words[row["doc_id"]][first:first + len(run)] and row["n_chars"] == len(row["text"])
        taken += len(run)
    assert len(mixed) > len(long) and taken == pytest.approx(1.5 * sum(map(len, words.values())), abs=len(long))


def test_toxicity_of_no_documents(spark):
    labels = spark.createDataFrame([(1, 0), (2, 1), (3, 0)], "doc_id long, toxic int")
    nothing = documents(spark, [])
    assert score_toxicity(nothing, fit_toxicity_model(nothing, labels)).count() == 0
    unlabelled = documents(spark, [(8, ENGLISH, "en", "a")])
    assert score_toxicity(unlabelled, fit_toxicity_model(unlabelled, labels)).first()["score"] == pytest.approx(1 / 3)
