"""Benchmark items inside training documents, by MinHash containment search.

Jaccard similarity can't find a short test item in a long document, so the sketches are
used one-sidedly: an item is represented by the minima of its word shingles under many
hash functions, and a document that contains a share of the item holds each minimum with
just that probability, however long the document is. Items are partitioned by size;
larger items keep more minima. Documents that hold enough of an item's minima are
candidates, and the full shingle sets decide.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.llm.tables import row_keys, small_side, written

# Largest number of shingles of each partition of items, and the minima kept there.
PARTITIONS = {32: 16, 256: 32, 2**62: 64}
# Highest chance that the candidate search misses a contained item.
MISS = 1e-9


def _hits_needed(minima: int, share: float) -> int:
    """The most hits that a document with ``share`` of an item reaches all but surely."""
    below, hits = 0.0, 0
    while hits < minima:
        below += math.comb(minima, hits) * share**hits * (1 - share) ** (minima - hits)
        if below > MISS:
            break
        hits += 1
    return max(1, hits)


def _shingled(df: DataFrame, words: int) -> DataFrame:
    """Add ``shingles``, the hashes of all runs of ``words`` words of ``text``.

    Words are runs of letters and digits in lower case. A shorter text is one shingle.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    hashes = F.transform(F.split(plain, r"[^\p{L}\p{N}]+"), lambda w: F.xxhash64(w))
    # a generated column is computed once, however often the next expression reads it
    hashed = df.select("*", F.inline(F.array(F.struct(F.when(plain != "", hashes).alias("__words")))))
    at = F.sequence(F.lit(1), F.greatest(F.size("__words") - words + 1, F.lit(1)))

    def shingle(i: Column) -> Column:
        return F.xxhash64(*[F.try_element_at("__words", i + k) for k in range(words)])

    return hashed.withColumn("shingles", F.when(F.col("__words").isNotNull(), F.transform(at, shingle))).drop("__words")


def contaminated(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs(doc_id, text)`` contains an item of ``benchmark(item_id, text)`` when it holds at
    least ``share`` of the item's distinct ``words``-word shingles. Returns ``doc_id``,
    ``item_id``, ``shared`` and ``containment``, one row for each pair. Items or documents
    without words match nothing; an item of fewer than ``words`` words matches only
    documents of the same words. Null ids are ids like any other, repeated rows count once,
    and other columns are ignored.
    """
    items = _shingled(benchmark.select("item_id", "text"), words).where("shingles is not null")
    items = items.select("item_id", F.hash("text").alias("item_key"), F.explode("shingles").alias("shingle")).distinct()
    items = written(items, "benchmark")
    signatures = written(_signatures(items, share), "signatures")
    own = docs.select("doc_id", "text", *row_keys("doc_id", "text"))
    probes = _shingled(own, words).select("key_a", "key_b", F.explode("shingles").alias("shingle"))
    hits = probes.join(small_side(signatures), "shingle").groupBy("key_a", "key_b", "item_id", "item_key", "needed")
    candidates = hits.agg(F.bit_count(F.bit_or(F.expr("shiftleft(1L, round)"))).alias("hits"))
    candidates = written(candidates.where("hits >= needed").drop("hits", "needed"), "candidates")
    suspects = own.join(small_side(candidates.select("key_a", "key_b").distinct()), ["key_a", "key_b"])
    held = _shingled(suspects.dropDuplicates(["key_a", "key_b"]), words)
    held = held.select("doc_id", "key_a", "key_b", F.explode("shingles").alias("shingle")).distinct()
    sizes = items.groupBy("item_id", "item_key").agg(F.count("*").alias("size"))
    named = candidates.withColumnRenamed("item_id", "found_id").withColumnRenamed("item_key", "found_key")
    same = F.col("found_id").eqNullSafe(F.col("item_id")) & (F.col("found_key") == F.col("item_key"))
    shared = held.join(small_side(items), "shingle").join(named, ["key_a", "key_b"]).where(same)
    shared = shared.groupBy("doc_id", "item_id", "item_key").agg(F.countDistinct("shingle").alias("shared"))
    sizes = sizes.select(F.col("item_id").alias("found_id"), F.col("item_key").alias("found_key"), "size")
    full = shared.join(small_side(sizes), same).withColumn("containment", F.col("shared") / F.col("size"))
    return (
        full.where(F.col("containment") >= share)
        .groupBy("doc_id", "item_id")
        .agg(F.max("shared").alias("shared"), F.max("containment").alias("containment"))
    )


def _signatures(items: DataFrame, share: float) -> DataFrame:
    """Minima of each item: ``(item_id, item_key, round, shingle, needed)``."""
    sizes = items.groupBy("item_id", "item_key").agg(F.count("*").alias("size"), F.collect_list("shingle").alias("all"))
    minima = needed = None
    for most, rounds in reversed(PARTITIONS.items()):
        inside = F.col("size") <= most
        minima = F.when(inside, rounds).otherwise(F.lit(rounds) if minima is None else minima)
        least = _hits_needed(rounds, share)
        needed = F.when(inside, least).otherwise(F.lit(least) if needed is None else needed)
    rounds = sizes.select("item_id", "item_key", "all", needed.alias("needed"), F.explode(F.sequence(F.lit(0), minima - 1)).alias("round"))
    ranked = F.transform("all", lambda s: F.struct(F.xxhash64(s, F.col("round")).alias("rank"), s.alias("shingle")))
    return rounds.select("item_id", "item_key", "round", "needed", F.array_min(ranked)["shingle"].alias("shingle"))


def without_contamination(docs: DataFrame, benchmark: DataFrame, words: int = 5, share: float = 0.8) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; all columns stay."""
    found = written(contaminated(docs, benchmark, words, share).select("doc_id").distinct(), "contaminated")
    marked = found.select(F.col("doc_id").alias("__bad"))
    return docs.join(marked, F.col("doc_id").eqNullSafe(F.col("__bad")), "left_anti")
