"""Dropping producer retries: repeats of an earlier message within a time window.

A message is a retry when the same topic partition holds a message at a lower
offset with byte-equal key and value and a timestamp at most ``W`` away in
either direction. Rows are split into time buckets six ``W`` wide. A row less
than ``W`` from the edge of its bucket is copied into the one beyond it, so every
bucket holds all messages that can decide about its own, and few rows have a copy.

A bucket is cut into slots of ``2 W``. Among the lower offsets of each slot, the
earliest and the latest timestamp are enough: as the slot is no longer than the
span of ``2 W`` around a message, it has one in that span only if its latest isn't
before the span and its earliest isn't after it. Running aggregates ordered by
offset inside (group, bucket) give both. A group of identical messages, however
hot, is split by time, and no pairs are formed. Groups are formed on 128-bit
fingerprints of key and value, and copies carry no payload, so the topic is read
once and the shuffle moves each message's bytes once, without the columns that
nobody reads afterwards.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The hash that tells most messages apart comes first, as it decides nearly every comparison of the sort.
GROUP = ["value_a", "value_b", "key_a", "key_b", "partition", "topic"]
# Slots of a bucket, counting half a slot beyond each of its edges.
SLOTS = 4
SEEN = (
    "topic string, partition int, key_a bigint, key_b bigint, value_a bigint, value_b bigint, "
    "offset bigint, sent_us bigint"
)


def _hashes(col: str) -> list[Column]:
    """Two independent 64-bit hashes; a null and an empty payload differ."""
    present = F.col(col).isNotNull()
    return [
        F.when(present, F.xxhash64(F.col(col))).otherwise(F.lit(-1)).alias(f"{col}_a"),
        F.when(present, F.xxhash64(F.lit("rulestream"), F.col(col), F.length(col))).otherwise(F.lit(-1)).alias(f"{col}_b"),
    ]


def fingerprints(topic: DataFrame, *payload: Column) -> DataFrame:
    """What decides whether a later message repeats one of these, besides any ``payload``."""
    return topic.select(
        "topic", "partition", *_hashes("key"), *_hashes("value"), "offset", F.unix_micros("timestamp").alias("sent_us"), *payload
    )


def in_buckets(rows: DataFrame, width: int) -> DataFrame:
    """Each row once for every ``bucket`` that needs it, with its ``slot`` there and whether it is ``home``.

    ``width`` is the window in microseconds. Rows without a time share a bucket of their own.
    """
    span, sent = 2 * width * (SLOTS - 1), F.col("sent_us")
    needed = F.array_distinct(F.array(F.floor((sent - width) / span), F.floor((sent + width) / span)))
    placed = rows.select("*", F.explode(needed).alias("bucket"))
    slot = F.floor((sent - F.col("bucket") * span + width) / (2 * width))
    return placed.select("*", F.coalesce(slot, F.lit(0)).alias("slot"), F.col("bucket").eqNullSafe(F.floor(sent / span)).alias("home"))


def retry_flags(topic: DataFrame, window_minutes: int = 10, seen: DataFrame | None = None) -> DataFrame:
    """All topic rows with an ``is_retry`` column.

    ``seen`` holds the fingerprints of messages that came before these.
    """
    width = window_minutes * 60_000_000
    payload = [c for c in topic.columns if c not in ("topic", "partition", "offset")]
    rows = fingerprints(topic, F.lit(True).alias("arrived"), *[F.col(c) for c in payload])
    if seen is not None:
        rows = rows.unionByName(seen, allowMissingColumns=True)
    placed = in_buckets(rows, width)
    placed = placed.withColumns({c: F.when(F.col("home"), F.col(c)) for c in ["arrived", *payload]})
    earlier = Window.partitionBy(*GROUP, "bucket").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    sent = F.coalesce("sent_us", F.lit(0))
    repeated = []
    for slot in range(SLOTS):
        there = F.when(F.col("slot") == slot, sent)
        repeated.append((F.max(there).over(earlier) >= sent - width) & (F.min(there).over(earlier) <= sent + width))
    is_retry = F.coalesce(reduce(or_, repeated), F.lit(False))
    return placed.withColumn("is_retry", is_retry).filter("arrived").select(*topic.columns, "is_retry")


def drop_retries(topic: DataFrame, window_minutes: int = 10, seen: DataFrame | None = None) -> DataFrame:
    """Topic rows that are not retries, with the topic's columns unchanged."""
    return retry_flags(topic, window_minutes, seen).filter(~F.col("is_retry")).drop("is_retry")
