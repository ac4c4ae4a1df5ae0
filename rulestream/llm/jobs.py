"""The corpus operators applied to a folder of tables, one function for each job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.llm.contamination import contaminated
from rulestream.llm.languages import fit_languages, identify_languages
from rulestream.llm.line_templates import drop_recurring_lines
from rulestream.llm.main_text import extract_main_text
from rulestream.llm.near_duplicates import near_duplicates
from rulestream.llm.packing import packed_documents
from rulestream.llm.pseudonyms import pseudonymise
from rulestream.llm.target_sampling import draw_like_target
from rulestream.llm.vector_graphs import nearest_vectors


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def recurring_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the boilerplate lines that recur across the corpus."""
    return drop_recurring_lines(_table(spark, folder, "documents"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near copies: 85 percent of three-word shingles."""
    return near_duplicates(_table(spark, folder, "documents"), words=3, percent=85)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones.

    The remaining third, by a checksum of the id, is marked ``held_out``, so that its labels
    can measure the predictions.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    docs = _table(spark, folder, "documents").withColumn("held_out", F.coalesce(fold == 1, F.lit(False)))
    model = fit_languages(docs.where("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def packed_corpus(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token pieces of all documents, packed into sequences of 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(_table(spark, folder, "documents"), tokenizer)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(_table(spark, folder, "pages"))


def pseudonymised_documents(spark: SparkSession, folder: str, key_path: str) -> DataFrame:
    """Documents with personal data replaced by pseudonyms.

    ``key_path`` is a Parquet table with one row and the column ``key``. Let only this job read
    it, and keep the key the same for as long as pseudonyms have to stay linked.
    """
    return pseudonymise(_table(spark, folder, "documents"), spark.read.parquet(key_path))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, one row for each such pair."""
    return contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents weighed by their likeness to the benchmark texts, five percent of them drawn."""
    return draw_like_target(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
