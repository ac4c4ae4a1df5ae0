"""Arrival lookups and corrected histories, compared with plain loops."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rulestream.operators.arrivals import with_arrival
from rulestream.plans.deliveries import late_corrections
from rulestream.sources.tables import parse_messages, read_topic_stream
from rulestream.streaming.history import KeyedHistoryStream
from tests.test_streaming import land

START = dt.datetime(2026, 3, 1)


def test_earliest_of_overlapping_ranges(spark):
    r = random.Random(2)
    log = []
    for _ in range(60):
        first = r.randrange(300_000)
        log.append(("t", r.randrange(2), first, first + r.choice([-1, 0, 50, 100_000]), START + dt.timedelta(minutes=r.randrange(500))))
    points = [("t", r.randrange(3), o) for o in r.sample(range(420_000), 800)]
    found = with_arrival(
        spark.createDataFrame(points, "topic string, partition int, offset long"),
        spark.createDataFrame(log, "topic string, partition int, first_offset long, last_offset long, started_at timestamp"),
    )
    want = {}
    for topic, partition, offset in points:
        held = [s for t, p, a, b, s in log if (t, p) == (topic, partition) and a <= offset <= b]
        if held:
            want[partition, offset] = min(held)
    assert {(x.partition, x.offset): x.started_at for x in found.collect()} == want


def test_corrections_equal_a_plain_loop(spark):
    r = random.Random(4)
    messages = []
    for offset in range(600):
        policy = r.choice([1, 1, 1, 2, 3])
        sent = START + dt.timedelta(minutes=r.randrange(3000))
        arrived = START + dt.timedelta(minutes=r.randrange(13) * 100)
        messages.append(("t", 0, offset, sent, policy, r.random() < 0.3, r.choice([None, 1.0, 2.5]), arrived))
    schema = "topic string, partition int, offset long, timestamp timestamp, insuranceId long, hasIncident boolean, premium double, started_at timestamp"
    found = {x.offset: tuple(x)[4:] for x in late_corrections(spark.createDataFrame(messages, schema)).collect()}
    want = {}
    for m in messages:
        earlier = [e for e in messages if e[4] == m[4] and (e[3], e[2]) < (m[3], m[2])]
        if any(e[7] > m[7] for e in earlier):
            premiums = [e[6] for e in earlier if e[6] is not None]
            want[m[2]] = (
                sum(e[7] <= m[7] for e in earlier), len(earlier), sum(e[5] for e in earlier), max(premiums, default=None), max(e[7] for e in earlier),
            )
    assert found == want and len(want) > 100


def test_the_stream_lists_the_same_corrections(spark, tmp_path):
    """Made-up messages in three deliveries; the stream is stopped and started again before the last."""
    r = random.Random(6)
    base, job = str(tmp_path), KeyedHistoryStream(str(tmp_path / "history"))
    rows = []
    for offset in range(90):
        record = f'{{"name":"A","age":30,"hasIncident":{"true" if offset % 3 else "false"},"address":"x","insuranceId":{offset % 4},"premium":1.0}}'
        rows.append((None, record.encode(), "t", 0, offset, START + dt.timedelta(hours=r.randrange(60)), 0, offset // 30))
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, batch int"
    topic = spark.createDataFrame(rows, schema)
    for batch in range(3):
        topic.filter(F.col("batch") == batch).drop("batch").coalesce(1).write.parquet(f"{base}/chunk{batch}")
        land(f"{base}/chunk{batch}", base, batch)
        job.start(spark, read_topic_stream(spark, base, max_files_per_trigger=1)).awaitTermination()
    arrived = parse_messages(topic).join(topic.select("offset", F.timestamp_seconds("batch").alias("started_at")), "offset")
    want = late_corrections(arrived).withColumn("corrected_in", F.unix_seconds("corrected_at")).drop("corrected_at")
    got = job.corrections(spark).select(*want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
