"""Retry detection and heavy hitters against brute-force definitions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rulestream.operators.dedupe import drop_retries, fingerprints, in_buckets
from rulestream.operators.sketches import heavy_hitters
from rulestream.schema import TOPIC_SCHEMA
from rulestream.streaming.pricing import still_repeatable
from tests.test_plans import plan

START = dt.datetime(2026, 3, 1)


def made_up_topic(spark, n=700, seed=3):
    # Made-up messages: few distinct payloads so retries are common, with
    # timestamps that jump back and forth and some null keys and values.
    rnd = random.Random(seed)
    rows, offsets = [], {0: 0, 1: 0}
    clock = {0: START, 1: START}
    for _ in range(n):
        p = rnd.randint(0, 1)
        clock[p] += dt.timedelta(seconds=rnd.randint(0, 400))
        ts = clock[p] - dt.timedelta(minutes=rnd.choice([0, 0, 0, 9, 11, 30]))
        key = rnd.choice([b"1", b"2", None, b"400000000017"])
        value = rnd.choice([b"{}", b"a", None, b"{\"x\":1}"])
        offsets[p] += rnd.choice([1, 1, 1, 2])
        rows.append((key, value, "t", p, offsets[p], ts, 0))
    return rows, spark.createDataFrame(rows, TOPIC_SCHEMA)


def test_drop_retries_matches_brute_force(spark):
    rows, df = made_up_topic(spark)
    window = dt.timedelta(minutes=10)
    keep = set()
    for r in rows:
        retry = any(
            e[3] == r[3] and e[4] < r[4] and e[0] == r[0] and e[1] == r[1] and abs(e[5] - r[5]) <= window for e in rows
        )
        if not retry:
            keep.add((r[3], r[4]))
    got = {(r["partition"], r["offset"]) for r in drop_retries(df, 10).collect()}
    assert got == keep and len(keep) < len(rows)


def test_retries_without_time_and_rows_that_come_twice(spark):
    # made-up messages with the same key and value
    times = [(1, None), (2, START), (3, None), (4, START + dt.timedelta(hours=1)), (4, START + dt.timedelta(hours=1)), (5, START + dt.timedelta(minutes=70))]
    df = spark.createDataFrame([(b"k", b"v", "t", 0, offset, at, 0) for offset, at in times], TOPIC_SCHEMA)
    assert sorted(r["offset"] for r in drop_retries(df, 10).collect()) == [1, 2, 4]
    assert drop_retries(df.limit(0), 10).count() == 0


def test_finding_retries_moves_few_copies_and_no_unread_column(spark):
    rows = [(b"k", b"v", "t", 0, i, START + dt.timedelta(minutes=i), 0) for i in range(1200)]
    df = spark.createDataFrame(rows, TOPIC_SCHEMA)
    assert in_buckets(fingerprints(df), 600_000_000).count() < 1.5 * len(rows)
    shuffled = plan(drop_retries(df, 10).select("offset", "value")).split("Exchange")[1].splitlines()[1]
    assert "value#" in shuffled and "timestampType#" not in shuffled and "key#" not in shuffled


def test_retry_state_keeps_recent_messages_where_they_are(spark):
    # made-up messages, one of them twice and one without a time, which no later message can repeat
    times = [(1, START), (2, START + dt.timedelta(days=9)), (3, START + dt.timedelta(days=7)), (3, START + dt.timedelta(days=7)), (4, None)]
    messages = fingerprints(spark.createDataFrame([(b"k", None, "t", 0, offset, at, 0) for offset, at in times], TOPIC_SCHEMA))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if there were too many messages for that
    try:
        recent = still_repeatable(messages, 3 * 24 * 60)
        text = plan(recent)
        assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
        assert sorted(r["offset"] for r in recent.collect()) == [2, 3, 3]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(5)
    keys = [b"hot"] * 3000 + [b"warm"] * 150 + [b"cool"] * 40 + [None] * 200
    keys += [str(rnd.randint(0, 5000)).encode() for _ in range(6000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(bytearray(k) if k is not None else None,) for k in keys], "key binary").repartition(7)
    n = len(keys)
    truth = {}
    for k in keys:
        if k is not None:
            truth[k] = truth.get(k, 0) + 1
    got = {bytes(r["key"]): r["messages"] for r in heavy_hitters(df, "key", share=0.01, error=0.0005).collect()}
    for k, c in truth.items():
        if c >= 0.01 * n:
            assert k in got
    for k, est in got.items():
        assert truth[k] >= 0.005 * n
        assert truth[k] - 0.001 * n <= est <= truth[k]
    assert b"hot" in got and b"warm" in got
