"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes the documents that the one before it kept
and returns a DataFrame, which is written as Parquet before the next step reads it, so a lost
executor never costs more than one step. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.llm.contamination import without_contamination
from rulestream.llm.languages import fit_languages, identify_languages
from rulestream.llm.line_templates import drop_recurring_lines
from rulestream.llm.near_duplicates import near_duplicates
from rulestream.llm.packing import packed_documents
from rulestream.llm.tables import small_side, written


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label every document with its predicted language; texts without letters go."""
    found = identify_languages(docs, fit_languages(docs)).where("lang_pred != 'und'")
    return found.withColumn("lang", F.col("lang_pred")).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur across documents."""
    found = drop_recurring_lines(docs)
    size = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", size.cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    copies = written(near_duplicates(docs).where("not kept").select("doc_id").distinct(), "copies")
    return docs.join(small_side(copies), "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the remaining documents into tokens and pack them into sequences."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("lines", without_boilerplate),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
