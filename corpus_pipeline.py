"""From raw documents to a tokenised training corpus.

Each stage takes ``(spark, docs, table_dir)``, works on every document that the stage before it kept, and
returns a DataFrame.  All but the last return the columns of ``docs``.  Rows that share a ``doc_id`` are one
document: they stay or go together, and only one of them passes the near-duplicate stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windrift.llm.decontamination import build_index, find_passages
from windrift.llm.jobs import byte_level_tokenizer
from windrift.llm.language import UNDETERMINED, fit_language_model, identify_language
from windrift.llm.mixing import mixed_texts, plan_mix
from windrift.llm.simhash import near_duplicates
from windrift.llm.storage import store, store_large_rows
from windrift.llm.token_files import read_token_files, write_token_files
from windrift.session import run_folder


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` but for those with one of ``ids``.  Documents without an id stay: nothing speaks against them."""
    return docs.join(ids.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_identified(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents whose language can't be determined, such as those without letters.

    Where no document has a language label there is nothing to learn from, and all pass.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs
    return _without(docs, identify_language(docs, model).where(F.col("lang_pred") == UNDETERMINED))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of rows that share an id."""
    groups = near_duplicates(docs, shingle_words=3)
    first = _without(docs, groups.where(F.col("doc_id") != F.col("component_id")))
    # Without an id, only equal texts are one document.
    text = F.when(F.col("doc_id").isNull(), F.xxhash64("text"))
    return first.withColumn("_text", text).dropDuplicates(["doc_id", "_text"]).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage: ten words in a row, or a whole shorter item."""
    benchmark = spark.read.parquet(os.path.join(table_dir, "benchmark.parquet"))
    found = find_passages(store_large_rows(build_index(docs), "word-index"), benchmark, window=10)
    return _without(docs, found.where(F.size("passages") > 0).select(F.col("id").alias("doc_id")))


def mix_sources(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Take one and a half times the words of the corpus, sources weighing 5, 2 and 1 in turn.

    A document that the mix takes twice gives two rows.  One that it takes in part gives a row for each run of words.
    """
    _, pieces = plan_mix(docs, weights=(5, 2, 1), share=1.5, max_passes=2)
    mixed = mixed_texts(docs, pieces)
    return mixed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else mixed


def write_tokens(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Write the documents as binary token files; return each one's place and size in them."""
    folder = run_folder(spark, "corpus-tokens")
    write_token_files(docs, folder, byte_level_tokenizer())
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, table_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the stored result of the one before."""
    docs = spark.read.parquet(os.path.join(table_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = store(stage(spark, docs, table_dir), name)
    return docs
