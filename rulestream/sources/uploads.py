"""Agent upload files: one JSON array of records per file.

A file path can be uploaded again with corrected content; only its latest
upload counts, and a tie on the latest time makes the path ambiguous, so it is
rejected. Bodies are parsed once into a VARIANT and their elements exploded
into rows, each parsed with the same strict typing as topic messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulestream.functions.records import element_is_valid_record, is_single_value, parse_record_columns, wrap_single

BOM = "﻿"


# Bodies above this size can exceed what Spark parses into one VARIANT. One that does not
# parse is then not known to be bad, so the job stops instead of rejecting it.
PARSED_BYTES = 100 * 1024 * 1024


def clean_body(body: F.Column) -> F.Column:
    """Body without one leading byte-order mark."""
    return F.when(F.startswith(body, F.lit(BOM)), F.substring(body, 2, 1 << 30)).otherwise(body)


def with_body_array(uploads: DataFrame) -> DataFrame:
    """Add ``elements`` (array of VARIANT) when the body is exactly one JSON array, else null."""
    text = clean_body(F.col("body"))
    wrapped = wrap_single(text)
    is_array = is_single_value(text, wrapped) & F.regexp_like(text, F.lit(r"^\s*\["))
    too_large = wrapped.isNull() & (F.octet_length(text) > PARSED_BYTES)
    message = F.concat(F.lit("upload is too large to parse as one value, split it: "), F.col("file_path"))
    elements = F.when(is_array, F.try_variant_get(wrapped, "$[0]", "array<variant>"))
    return uploads.withColumn("elements", F.when(too_large, F.raise_error(message)).otherwise(elements))


def upload_status(uploads: DataFrame) -> DataFrame:
    """Every upload with ``status``: superseded, rejected (tie or not an array) or accepted."""
    by_path = Window.partitionBy("file_path")
    same_time = Window.partitionBy("file_path", "uploaded_at")
    u = with_body_array(uploads)
    status = (
        F.when(F.col("uploaded_at") < F.max("uploaded_at").over(by_path), F.lit("superseded"))
        .when(F.count(F.lit(1)).over(same_time) > 1, F.lit("rejected"))
        .when(F.col("elements").isNull(), F.lit("rejected"))
        .otherwise(F.lit("accepted"))
    )
    return u.withColumn("status", status)


def upload_records(uploads: DataFrame) -> DataFrame:
    """One row per element of every accepted upload: file_path, position, the record and its validity."""
    accepted = upload_status(uploads).filter(F.col("status") == "accepted")
    elements = accepted.select("file_path", "uploaded_at", F.posexplode("elements").alias("position", "element"))
    parsed = parse_record_columns(elements.withColumn("position", F.col("position").cast("int")), "file_path", element=F.col("element"))
    return parsed.drop("element")


def valid_element_count(elements: F.Column) -> F.Column:
    """Number of array elements that are records with all required fields correctly typed."""
    return F.size(F.filter(elements, element_is_valid_record))


def read_array_files(spark, path: str, pattern: str = "*.json") -> DataFrame:
    """Records from a folder of files that each hold one JSON array.

    Each file is read whole, parsed once, and its elements become rows with
    ``file_path`` and 0-based ``position``; files that are not exactly one JSON
    array yield no records. Work is spread across files.
    """
    files = (
        spark.read.option("wholetext", True)
        .option("pathGlobFilter", pattern)
        .text(path)
        .select(F.input_file_name().alias("file_path"), F.col("value").alias("body"))
    )
    u = with_body_array(files.withColumn("uploaded_at", F.current_timestamp()))
    elements = u.filter(F.col("elements").isNotNull()).select(
        "file_path", F.posexplode("elements").alias("position", "element")
    )
    parsed = parse_record_columns(elements.withColumn("position", F.col("position").cast("int")), "file_path", element=F.col("element"))
    return parsed.drop("element")
