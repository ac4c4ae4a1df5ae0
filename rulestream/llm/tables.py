"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.session import run_dir

# Most rows a side may have to be sent to every executor; larger sides are shuffled.
BROADCAST_ROWS = 500_000


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared work folder and read it back.

    Later steps then start from files that outlive any executor, and each row is
    computed once however many steps use it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if it is known to be small."""
    return F.broadcast(df) if df.count() <= rows else df


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of Arrow batches, so that a worker turns few texts at a time into Python strings.

    Memory that a batch took goes back to the system, as workers are kept for later stages.
    """
    for batch in batches:
        for first in range(0, len(batch), rows):
            yield batch.slice(first, rows)
        del batch
        pa.default_memory_pool().release_unused()


def row_keys(*columns: str) -> list[Column]:
    """Two hashes that together identify a row by ``columns``, whatever is null in it.

    Rows that are equal in these columns get equal keys, so a join on a grouped
    table of keys never multiplies repeated rows.
    """
    return [F.xxhash64(*columns).alias("key_a"), F.hash(*reversed(columns)).alias("key_b")]
