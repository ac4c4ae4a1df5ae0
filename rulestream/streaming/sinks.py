"""Sinks for micro-batches that stay correct when a batch is retried.

Structured Streaming's ``foreachBatch`` is at-least-once: after a failure the
same ``batch_id`` is delivered again. Every writer here is keyed by the batch
id or by a document key, so a retry replaces what the failed attempt wrote
instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

FILE_FORMATS = ("parquet", "json", "orc", "csv")


def document_key(*cols: str) -> Column:
    """Stable document id from the source position of a message."""
    return F.concat_ws("/", *[F.col(c).cast("string") for c in cols])


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch so that a retry of the same batch replaces it.

    File formats go to ``<path>/batch_id=<n>`` with overwrite. Other formats
    (for example a document store connector) are written in append mode and
    must upsert on the ``_id`` column the caller provides.
    """
    writer = df.write.options(**(options or {}))
    if fmt in FILE_FORMATS:
        writer.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")
    else:
        writer.mode("append").format(fmt).save()


def read_batches(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame:
    """Everything written by ``write_batch`` under ``path``, with its ``batch_id``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def latest_per_key(changelog: DataFrame, key: list[str]) -> DataFrame:
    """Compact an update changelog to the newest row per key."""
    values = [c for c in changelog.columns if c not in key and c != "batch_id"]
    g = changelog.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("r"))
    return g.select(*key, *[F.col(f"r.{c}").alias(c) for c in values])


def newest_rows(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows that the newest batch wrote for each key, repeated ones included."""
    newest = F.max("batch_id").over(Window.partitionBy(*key))
    return rows.withColumn("__newest", newest).filter(F.col("batch_id") == F.col("__newest")).drop("__newest")


def state_before(spark: SparkSession, path: str, schema: str, batch_id: int) -> DataFrame:
    """The state that the previous batch left.

    Only the first batch starts from nothing; later ones fail if their state is gone,
    rather than begin again from zero.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/batch_id={batch_id - 1}")
