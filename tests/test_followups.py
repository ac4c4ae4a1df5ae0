"""Alerts that come and go while made-up messages arrive late and in any order."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rulestream.sources.tables import read_topic_stream
from rulestream.streaming.followups import WATCHED, UnansweredIncidentStream
from rulestream.streaming.sinks import read_batches
from tests.test_streaming import land

START = dt.datetime(2026, 3, 1)
TOPIC = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int, batch int"


def record(policy, incident):
    return f'{{"name":"A","age":30,"hasIncident":{str(incident).lower()},"address":"x","insuranceId":{policy},"premium":1.0}}'.encode()


def expected(rows):
    """The alerts over all messages so far, by a plain loop."""
    newest, out = max(at for *_, at in rows), {}
    for offset, policy, incident, at in rows:
        later = [x[3] for x in rows if x[1] == policy and (x[3], x[0]) > (at, offset)]
        answered = min(later, default=None)
        due = at + dt.timedelta(days=7)
        if incident and due <= newest and (answered is None or answered >= due):
            out[offset] = answered
    return out


def test_alerts_follow_late_messages_and_state_shrinks(spark, tmp_path):
    r = random.Random(3)
    base, job = str(tmp_path), UnansweredIncidentStream(str(tmp_path / "alerts"))
    rows, withdrawn, before = [], 0, {}
    for batch in range(5):
        new = []
        for _ in range(40):
            late = dt.timedelta(hours=r.choice([0, 0, 1, 70]))
            at = START + dt.timedelta(days=3 + batch * 8, hours=r.randrange(24)) - late
            new.append((len(rows) + len(new), r.randrange(60), r.random() < 0.5, at))
        rows += new
        topic = spark.createDataFrame([(None, record(p, i), "t", 0, o, at, 0, batch) for o, p, i, at in new], TOPIC)
        topic.drop("batch").coalesce(1).write.parquet(f"{base}/chunk{batch}")
        land(f"{base}/chunk{batch}", base, batch)
        job.start(spark, read_topic_stream(spark, base, max_files_per_trigger=1)).awaitTermination()
        now = {x.offset: x.answered_at for x in job.current(spark).collect()}
        assert now == expected(rows)
        withdrawn += len(before.keys() - now.keys())
        before = now
    states = read_batches(spark, f"{job.root}/watched", schema=f"{WATCHED}, batch_id long").groupBy("batch_id").agg(F.count("*").alias("n"))
    assert len(now) > 10 and max(x.n for x in states.collect()) < len(rows) / 2


def test_a_batch_is_read_once_with_odd_rows_in_it(spark, tmp_path):
    # made-up messages: the first comes twice, the last two are invalid, and one of them moves the clock
    day = dt.timedelta(days=1)
    rows = [(0, record(1, True), START), (0, record(1, True), START), (1, record(2, True), START), (2, record(2, False), START + 2 * day)]
    rows += [(3, None, START + 8 * day), (4, b"", None)]
    topic = spark.createDataFrame([(None, value, "t", 0, offset, at, 0, 0) for offset, value, at in rows], TOPIC).drop("batch")
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    job = UnansweredIncidentStream(str(tmp_path / "alerts"))
    job.process(spark.createDataFrame(topic.rdd.map(counted), topic.schema), 0)
    assert [(x.offset, x.insuranceId, x.answered_at) for x in job.current(spark).collect()] == [(0, 1, None)]
    assert read.value == len(rows)
