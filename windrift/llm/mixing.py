"""Mixing sources to target weights in blocks of words, with DataFrame operations only.

The words of each source form one stream, cut into blocks of equal length.  The output is a sequence of slots,
one block each, cut into shards.  Every source owns as many slots as its target asks for; a pseudorandom
permutation deals all slots to the shards, so a shard's counts per source are a multinomial draw that
adds up to the targets over all shards.  A second permutation, one per source and pass, tells which block a
source's next slot takes: no block comes again before every other block of its source has come.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windrift.llm.storage import store

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source are spread over so many buckets, so that no task orders a whole source.
BUCKETS = 1024
#: Slots are listed by so many at a time, so that no task lists all slots of a source.
SLOTS_LISTED = 1 << 16


def permuted(index: Column, size: Column, key: Column, rounds: int = 16) -> Column:
    """``index`` under a pseudorandom permutation of the numbers below ``size``, chosen by ``key``.

    Each round pairs every number with another and swaps the pair or not, as the pair's hash says
    (the swap-or-not shuffle), so it is a permutation for any size.
    """
    def swap(x: Column, step: Column) -> Column:
        partner = F.pmod(F.xxhash64(key, step) - x, size)
        return F.when(F.xxhash64(key, step, F.greatest(x, partner)) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index.cast("long"), swap)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, max_passes: float) -> DataFrame:
    """Add each source's ``target`` in words to a table of ``source`` and ``source_size``.

    ``weights`` go to the sources in code point order, a missing name last, over and over.  The targets share
    ``share`` times all words by weight; none exceeds ``max_passes`` times its source, and what a source
    cannot take goes to the others by weight.
    """
    order, by_cap = Window.orderBy(F.asc_nulls_last("source")), Window.orderBy("cap_ratio", "number")
    weighted = (sources.withColumn("number", F.row_number().over(order) - 1)
                .withColumn("weight", F.array(*map(F.lit, map(float, weights)))[F.col("number") % len(weights)])
                .withColumn("cap_ratio", max_passes * F.col("source_size") / F.col("weight")))
    # Let the sources with the lowest ratios be full; the others share the rest.  The right number of full
    # sources is the one that gives the others most.
    everything = Window.partitionBy()
    before, onward = by_cap.rowsBetween(Window.unboundedPreceding, -1), by_cap.rowsBetween(0, Window.unboundedFollowing)
    level = ((share * F.sum("source_size").over(everything)
              - F.coalesce(max_passes * F.sum("source_size").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    return (weighted.withColumn("level", level).withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least(F.col("weight") * F.col("level"), max_passes * F.col("source_size")))
            .drop("weight", "cap_ratio", "level"))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_passes: float = 2.0,
             block_words: int = 1024, shard_slots: int = 4096, seed: int = 7) -> tuple[DataFrame, DataFrame]:
    """Which words of which documents the mix takes, and in which shard and slot they stand.

    Returns two stored tables.  Documents: ``id``, ``copy`` (numbers rows that repeat an id), ``source``,
    ``size`` in words, ``source_size``, ``target``.  Pieces, one per document and slot: ``id``, ``copy``,
    ``pass``, ``shard``, ``slot``, ``first_word`` and ``words``.  Each source's pieces add up to its target,
    rounded; no word is taken more often than ``max_passes``, rounded up.  A missing text has no words and
    a missing source is a source of its own.  The same rows give the same mix.
    """
    content = F.xxhash64(source_col, text_col)
    sizes = (docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), content.alias("content"),
                         F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
             .withColumn("copy", copy_number("id", F.col("content")))
             .withColumn("place", F.xxhash64("id", "copy", F.lit(seed)))
             .withColumn("bucket", F.pmod("place", F.lit(BUCKETS))))
    sizes = store(sizes, "mix-sizes")

    buckets = sizes.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.withColumn("bucket_start", F.coalesce(F.sum("bucket_size").over(earlier), F.lit(0)))
    sources = store(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   weights, share, max_passes), "mix-sources")
    buckets = (buckets.join(sources, buckets["source"].eqNullSafe(sources["source"]))
               .select(buckets["source"].alias("of"), F.col("bucket").alias("in"), "bucket_start", "number",
                       "source_size", "target"))
    within = Window.partitionBy("source", "bucket").orderBy("place", "id", "copy")
    placed = (sizes.withColumn("ahead", F.sum("size").over(within) - F.col("size"))
              .join(buckets, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("in")))
              .select("id", "copy", "source", "number", "size", "source_size", "target",
                      (F.col("bucket_start") + F.col("ahead")).alias("start")))
    placed = store(placed, "mix-documents")

    # The planner takes the listed slots for as small as the table of sources; they grow with the corpus.
    slots = _slots(sources, block_words, shard_slots, seed).hint("merge")
    last_block = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    begin = F.greatest("start", F.col("block") * block_words)
    pieces = (placed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), last_block)))
              .join(slots, ["number", "block"])
              .withColumn("words", F.least(F.col("start") + F.col("size"), F.col("block") * block_words
                                           + F.col("block_taken")) - begin)
              .where("words > 0")
              .select("id", "copy", "pass", "shard", "slot", (begin - F.col("start")).alias("first_word"), "words"))
    return placed.drop("number", "start"), store(pieces, "mix-pieces")


def copy_number(id_col: str, content: Column) -> Column:
    """Numbers the rows that share an id, always in the same order."""
    return F.row_number().over(Window.partitionBy(id_col).orderBy(content))


def _slots(sources: DataFrame, block_words: int, shard_slots: int, seed: int) -> DataFrame:
    """Every output slot: ``number`` of its source, ``block``, ``pass``, how many words of the block it takes,
    and its ``shard`` and ``slot`` there.  A source's short last block ends each of its passes."""
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    owned = (sources.where("source_size > 0")
             .select("number", "source_size", F.floor(size / block_words).alias("full"),
                     F.ceil(size / block_words).alias("blocks"), F.floor(wanted / size).alias("passes"),
                     (wanted % size).alias("rest"))
             .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / block_words)))
    earlier = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    owned = (owned.withColumn("slots_before", F.coalesce(F.sum("slots").over(earlier), F.lit(0)))
             .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())).where("slots > 0"))
    runs = (owned.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / SLOTS_LISTED))))
            .repartition("number", "run"))
    first = F.col("run") * SLOTS_LISTED
    turn = F.explode(F.sequence(first, F.least(first + SLOTS_LISTED, F.col("slots")) - 1))
    place = permuted(F.col("slots_before") + F.col("turn"), F.col("all_slots"), F.lit(seed))
    in_pass = F.col("turn") % F.col("blocks")
    shuffled = permuted(in_pass, F.col("full"), F.xxhash64(F.lit(seed), "number", "pass"))
    left = F.when(F.col("pass") < F.col("passes"), size).otherwise(F.col("rest")) - in_pass * block_words
    return (runs.withColumn("turn", turn).withColumn("pass", F.floor(F.col("turn") / F.col("blocks")))
            .select("number", F.when(in_pass < F.col("full"), shuffled).otherwise(F.col("full")).alias("block"), "pass",
                    F.least(F.lit(block_words), left).alias("block_taken"), place.alias("place"))
            .select("number", "block", "pass", "block_taken", F.floor(F.col("place") / shard_slots).alias("shard"),
                    (F.col("place") % shard_slots).alias("slot")))


def words_taken(documents: DataFrame, pieces: DataFrame) -> DataFrame:
    """Add to every document of a mix how many words it gives, repeats counted: ``taken``."""
    taken = pieces.groupBy("id", "copy").agg(F.sum("words").alias("taken"))
    both = documents["id"].eqNullSafe(taken["id"]) & (documents["copy"] == taken["copy"])
    return (documents.join(taken, both, "left")
            .select(*[documents[c] for c in documents.columns], F.coalesce("taken", F.lit(0)).alias("taken")))


def mixed_texts(docs: DataFrame, pieces: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The rows of ``docs`` as the mix takes them, with all other columns: one row per pass and unbroken run of words.

    A document taken whole keeps its text; otherwise a run's text is cut to its words, with the white space
    before each.  What stood apart in a document is never joined.
    """
    spans = F.array_sort(F.collect_list(F.struct("first_word", (F.col("first_word") + F.col("words")).alias("end_word"))))
    begin = F.filter("mix_spans", lambda s, i: (i == 0) | (F.get("mix_spans", i - 1)["end_word"] != s["first_word"]))
    end = F.filter("mix_spans", lambda s, i: (i == F.size("mix_spans") - 1)
                   | (F.get("mix_spans", i + 1)["first_word"] != s["end_word"]))
    runs = F.arrays_zip(begin["first_word"].alias("first"), end["end_word"].alias("end"))
    taken = pieces.groupBy(F.col("id").alias("mix_id"), F.col("copy").alias("mix_copy"), "pass").agg(
        spans.alias("mix_spans")).select("mix_id", "mix_copy", runs.alias("mix_runs"))
    words = F.regexp_extract_all(text_col, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    numbered = docs.withColumn("mix_number", copy_number(id_col, F.xxhash64(source_col, text_col)))
    same = F.col(id_col).eqNullSafe(F.col("mix_id")) & (F.col("mix_number") == F.col("mix_copy"))
    whole = ((F.size("mix_runs") == 1) & (F.col("mix_runs")[0]["first"] == 0)
             & (F.col("mix_runs")[0]["end"] == F.regexp_count(text_col, F.lit(WORD))))
    # The text is cut into words once, before its runs become rows.
    cut = F.transform("mix_runs", lambda r: F.array_join(F.slice(
        F.col("mix_all"), (r["first"] + 1).cast("int"), (r["end"] - r["first"]).cast("int")), ""))
    texts = F.when(F.col("mix_all").isNull(), F.array(F.col(text_col))).otherwise(cut)
    joined = numbered.join(taken, same).withColumn("mix_all", F.when(~whole, words)).withColumn("mix_texts", texts)
    return (joined.drop("mix_all", "mix_runs", text_col).withColumn(text_col, F.explode("mix_texts")).select(*docs.columns))
