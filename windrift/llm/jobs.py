"""The operators of this package applied to the stored tables of a corpus.

Each job takes ``(spark, table_dir)`` and works on every row of ``documents`` (``doc_id, text, lang, source``),
with ``labels`` (``doc_id, quality, toxic``), ``benchmark`` (``item_id, text``) or ``embeddings``
(``vec_id, embedding``) where it needs them.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windrift.llm.credentials import scan_credentials
from windrift.llm.decontamination import build_index, find_passages, words_in_passages
from windrift.llm.language import fit_language_model, identify_language
from windrift.llm.manifest import folded, leaf_digest, read_proofs, write_manifest
from windrift.llm.mixing import plan_mix, words_taken
from windrift.llm.packing import read_pieces, write_sequences
from windrift.llm.quality import fit_quality_model, score_quality
from windrift.llm.ranked_search import build_word_lists, search
from windrift.llm.simhash import near_duplicates
from windrift.llm.storage import store_large_rows
from windrift.llm.token_counts import section_token_counts
from windrift.llm.token_files import read_token_files, write_token_files
from windrift.llm.toxicity import fit_toxicity_model, score_toxicity
from windrift.llm.vector_search import quantized, top_k
from windrift.session import run_folder


def byte_level_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(table_dir, f"{name}.parquet"))


def _fold(folds: int, id_col: str = "doc_id") -> Column:
    """A fixed fold of each document, from the checksum of its id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, table_dir: str) -> DataFrame:
    """The language of every document by a model learned from two thirds of the labelled ones.

    Documents of fold 1 of 3 are ``held_out``: the model never saw them.
    """
    docs = _table(spark, table_dir, "documents")
    model = fit_language_model(docs, training=_fold(3) != 1)
    return identify_language(docs, model).select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, table_dir: str, threshold: float = 0.3) -> DataFrame:
    """The toxicity of every document by a classifier learned from three quarters of the labelled ones.

    Documents of fold 2 of 4 are ``held_out``.  ``predicted`` is 1 from ``threshold`` on, chosen below one
    half because a missed toxic document costs more than a lost clean one.
    """
    docs = _table(spark, table_dir, "documents")
    model = fit_toxicity_model(docs, _table(spark, table_dir, "labels").where(_fold(4) != 2))
    predicted = (F.col("score") >= threshold).cast("int")
    return score_toxicity(docs, model).select("doc_id", (_fold(4) == 2).alias("held_out"), "score",
                                              predicted.alias("predicted"))


def near_duplicate_groups(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over 3-word shingles and its group of near duplicates."""
    return near_duplicates(_table(spark, table_dir, "documents"), shingle_words=3)


def benchmark_contamination(spark: SparkSession, table_dir: str) -> DataFrame:
    """How much of every document repeats passages of ten words of the benchmark, and which items it repeats."""
    index = store_large_rows(build_index(_table(spark, table_dir, "documents")), "word-index")
    found = find_passages(index, _table(spark, table_dir, "benchmark"), window=10)
    items = F.array_sort(F.array_distinct(F.transform("passages", lambda p: p["item_id"].cast("string"))))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", words_in_passages(F.col("passages")).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.size("passages") > 0).alias("contaminated"))


def line_token_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many tokens every line of every document takes when the document is encoded as a whole."""
    return section_token_counts(_table(spark, table_dir, "documents"), byte_level_tokenizer())


def document_token_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Write all documents as binary token files and report from the files where each document stands.

    ``ids_crc32`` lets a reader check a document's ids.
    """
    folder = run_folder(spark, "tokens")
    write_token_files(_table(spark, table_dir, "documents"), folder, byte_level_tokenizer())
    return read_token_files(spark, folder).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"),
        F.crc32("tokens").alias("ids_crc32"))


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, with weights 5, 2 and 1 in turn.

    The mix has one and a half times the words of the corpus and repeats no source more than twice.
    """
    documents, pieces = plan_mix(_table(spark, table_dir, "documents"), weights=(5, 2, 1), share=1.5, max_passes=2)
    return words_taken(documents, pieces).select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken")


def document_quality(spark: SparkSession, table_dir: str, threshold: float = 0.5) -> DataFrame:
    """The quality of every document from its form and its site: its source is the host, its language there the path."""
    docs = _table(spark, table_dir, "documents")
    model = fit_quality_model(docs, _table(spark, table_dir, "labels"))
    scored = score_quality(docs, model, host=F.col("source"), path=F.col("lang"))
    return scored.withColumn("keep", F.col("score") >= threshold)


def nearest_vectors(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector, exactly."""
    vectors = _table(spark, table_dir, "embeddings").select("vec_id", quantized(F.col("embedding")).alias("vector"))
    found = top_k(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_credentials(spark: SparkSession, table_dir: str) -> DataFrame:
    """Where every document holds credentials, and whether they look live or copied from an example.

    A document's source counts as its owner, and the source's documents in one language as a repository.
    """
    found = scan_credentials(_table(spark, table_dir, "documents"), repository_col="lang")

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("named", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    # Named spans are in order already; opaque ones overlap none of them.
    named = F.transform("named", lambda s: F.struct(s["first"].alias("first"), s["end"].alias("end"),
                                                    s["kind"].alias("kind")))
    spans = F.array_sort(F.concat(named, "opaque"), lambda a, b: F.when(a["first"] < b["first"], -1)
                         .when(a["first"] > b["first"], 1).otherwise(_kind_order(a) - _kind_order(b)))
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(text(F.col("named")), 256).alias("base_sha256"), text(spans).alias("spans"),
                        "n_live", "n_copied", "n_spread")


def _kind_order(span: Column) -> Column:
    return F.array_position(F.array(*map(F.lit, ("assign", "access", "hex", "opaque"))), span["kind"]).cast("int")


def dataset_manifest(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hash all documents into one root per language and one over all, and show that a changed row is noticed.

    ``verified`` tells whether each document, read again, still leads to the root.  For the demonstration, one document
    in seven is read again with ``n_chars`` raised by one.
    """
    docs = _table(spark, table_dir, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = [F.col(c) + 1 if c == "n_chars" else F.col(c) for c in columns]
    read_again = F.when(_fold(7) == 0, leaf_digest(*changed)).otherwise(leaf_digest(*map(F.col, columns)))
    folder = run_folder(spark, "manifest")
    write_manifest(docs, folder, columns, beside=read_again)
    siblings = F.array_join(F.transform("proof", lambda s: s["digest"]), "")
    return (read_proofs(spark, folder)
            .select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                    folded(F.col("beside"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def documents_for_items(spark: SparkSession, table_dir: str) -> DataFrame:
    """The 20 documents that match the words of each benchmark item best, from all documents."""
    index = store_large_rows(build_word_lists(_table(spark, table_dir, "documents")), "word-lists")
    found = search(index, _table(spark, table_dir, "benchmark"), "item_id", k=20)
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def training_sequences(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens and report where each piece of a document stands."""
    folder = run_folder(spark, "sequences")
    write_sequences(_table(spark, table_dir, "documents"), folder, byte_level_tokenizer(), length=1024, end_id=0)
    return read_pieces(spark, folder).select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
