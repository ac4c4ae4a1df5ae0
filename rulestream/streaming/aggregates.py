"""Streaming aggregations kept up to date as late rows arrive.

The aggregation runs in Spark's state store in update mode, with no watermark
because every late row must still count; state is one row per group. Each
micro-batch's updated groups are appended to a changelog folder tagged with
the batch id, and the current table is the newest row per group. Retried
batches overwrite their own folder, so the changelog stays exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rulestream.streaming.sinks import latest_per_key, read_batches, write_batch


def start_changelog(aggregated: DataFrame, path: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Run a streaming aggregation and append each batch's updated groups under ``path``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    writer = aggregated.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_table(spark: SparkSession, path: str, key: list[str]) -> DataFrame:
    """The up-to-date result: newest changelog row per group."""
    return latest_per_key(read_batches(spark, path), key)
