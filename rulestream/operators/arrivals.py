"""When a message reached the stream, looked up in the stream's batch log.

The log says which offsets each batch took. A batch that crashed was run again, so
ranges can overlap; a message arrived with the earliest batch that holds it.
"""

from __future__ import annotations

import heapq

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.operators.ordered import offset_bucket, prefix_aggregates, with_bucket

PIECE = "topic string, partition int, offset bigint, until bigint, started_at timestamp"


def _sweep(log: pd.DataFrame) -> pd.DataFrame:
    """Go over the sorted bounds of one partition's ranges with the open ranges in a heap."""
    ranges = sorted(zip(log["first_offset"], log["last_offset"], log["started_at"]))
    bounds = sorted({r[0] for r in ranges} | {r[1] + 1 for r in ranges})
    pieces, open_ranges, taken = [], [], 0
    for start, end in zip(bounds, bounds[1:]):
        while taken < len(ranges) and ranges[taken][0] <= start:
            first, last, started = ranges[taken]
            if first <= last:
                heapq.heappush(open_ranges, (started, last))
            taken += 1
        while open_ranges and open_ranges[0][1] < start:
            heapq.heappop(open_ranges)
        if open_ranges:
            pieces.append((log["topic"].iloc[0], log["partition"].iloc[0], start, end - 1, open_ranges[0][0]))
    return pd.DataFrame(pieces, columns=["topic", "partition", "offset", "until", "started_at"])


def disjoint_ranges(batch_log: DataFrame) -> DataFrame:
    """The log's offset ranges cut into pieces that don't overlap, each with its earliest ``started_at``.

    One task sweeps the log of one topic partition, which has a row for each batch.
    """
    return batch_log.groupBy("topic", "partition").applyInPandas(_sweep, PIECE)


def with_arrival(messages: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Add ``started_at``, the start of the first batch that took each message.

    ``messages`` needs topic, partition and offset. Messages that no batch took are left
    out. Pieces and messages are sorted together by offset, in blocks, so that each
    message finds the last piece that starts at or before it without a range join.
    """
    pieces = disjoint_ranges(batch_log).select(
        "topic", "partition", "offset", F.lit(0).alias("kind"), F.struct("offset", "until", "started_at").alias("piece")
    )
    both = messages.withColumn("kind", F.lit(1)).unionByName(pieces, allowMissingColumns=True)
    found = prefix_aggregates(
        with_bucket(both, "block", offset_bucket(), write=True),
        ["topic", "partition"],
        ["offset", "kind"],
        "block",
        {"held_by": ("max", F.col("piece"))},
    )
    held = (F.col("kind") == 1) & (F.col("offset") <= F.col("held_by.until"))
    return found.filter(held).select(*messages.columns, F.col("held_by.started_at").alias("started_at"))
