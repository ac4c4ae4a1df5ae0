"""Streaming jobs equal their batch definitions, survive restarts and reload rules."""

import json
import os
import random
import shutil

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from rulestream.plans import pricing
from rulestream.streaming import pricing as pricing_stream
from rulestream.plans.common import PRICING
from rulestream.sources.tables import read_table, read_topic_stream
from rulestream.streaming.aggregates import current_table, start_changelog
from rulestream.streaming.pricing import PricingStream, StreamLayout
from rulestream.streaming.sinks import read_batches

RULE_TABLES = ("rulebook", "rule_releases", "rate_bands")


def stage(spark, src, dst, parts=3):
    """Copy the rule tables and split the topic into ``parts`` files landing one by one."""
    os.makedirs(dst, exist_ok=True)
    for t in RULE_TABLES:
        shutil.copy(os.path.join(src, f"{t}.parquet"), os.path.join(dst, f"{t}.parquet"))
    topic = spark.read.parquet(os.path.join(src, "policy_topic.parquet"))
    # Contiguous offset ranges, so every partition's messages arrive in offset order.
    top = topic.agg(F.max("offset")).first()[0] + 1
    chunks = topic.withColumn("__c", F.floor(F.col("offset") * parts / F.lit(top)))
    for i in range(parts):
        chunks.filter(F.col("__c") == i).drop("__c").coalesce(1).write.parquet(os.path.join(dst, f"chunk{i}"))
    return [os.path.join(dst, f"chunk{i}") for i in range(parts)]


def land(chunk, dst, i):
    part = [f for f in os.listdir(chunk) if f.endswith(".parquet")][0]
    arriving = os.path.join(dst, f"arriving_{i}")
    shutil.copy(os.path.join(chunk, part), arriving)
    os.replace(arriving, os.path.join(dst, f"policy_topic_{i}.parquet"))


def run(spark, stream, base):
    q = stream.start(spark, read_topic_stream(spark, base, max_files_per_trigger=1))
    q.awaitTermination()
    assert q.exception() is None


def keyset(df):
    return sorted((r["topic"], r["partition"], r["offset"], r["premium"]) for r in df.collect())


@pytest.fixture()
def staged(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    base = str(tmp_path / "in")
    chunks = stage(spark, src, base)
    return src, base, chunks, str(tmp_path / "out")


def test_stream_equals_batch_across_batches_and_restart(spark, staged):
    src, base, chunks, out = staged
    layout = StreamLayout(out)
    land(chunks[0], base, 0)
    land(chunks[1], base, 1)
    run(spark, PricingStream(rules_dir=base, layout=layout), base)
    land(chunks[2], base, 2)
    run(spark, PricingStream(rules_dir=base, layout=layout), base)
    got = read_batches(spark, layout.results)
    assert got.select("batch_id").distinct().count() == 3
    want = pricing.main_results(spark, src)
    assert keyset(got) == keyset(want)
    assert got.count() == got.select("_id").distinct().count()
    quarantined = read_batches(spark, layout.quarantine).count()
    assert quarantined == spark.read.parquet(os.path.join(src, "policy_topic.parquet")).count() - pricing.priced(spark, src).count()


def test_routes_are_disjoint_and_complete(spark, staged):
    src, base, chunks, out = staged
    for i, c in enumerate(chunks):
        land(c, base, i)
    layout = StreamLayout(out)
    run(spark, PricingStream(rules_dir=base, layout=layout, routes=True), base)
    got = read_batches(spark, layout.results)
    total = spark.read.parquet(os.path.join(src, "policy_topic.parquet")).count()
    assert got.count() == total == got.select("topic", "partition", "offset").distinct().count()
    routed = {r["route"]: r["count"] for r in got.groupBy("route").count().collect()}
    want = {r["route"]: r["count"] for r in pricing.routed(spark, src).groupBy("route").count().collect()}
    assert routed == want


def test_new_release_is_used_from_the_next_batch(spark, staged):
    src, base, chunks, out = staged
    layout = StreamLayout(out)
    land(chunks[0], base, 0)
    stream = PricingStream(rules_dir=base, layout=layout, release="batch")
    run(spark, stream, base)
    # Publish version 2 as a new release (a rollback) while the job is between batches.
    releases = read_table(spark, base, "rule_releases")
    newer = releases.agg(F.max("seq").alias("s")).first()["s"] + 1
    row = releases.filter(F.col("seq") == 7).limit(1).withColumn("seq", F.lit(newer).cast("bigint"))
    updated = releases.unionByName(row).toPandas()
    os.remove(os.path.join(base, "rule_releases.parquet"))
    spark.createDataFrame(updated, releases.schema).coalesce(1).write.parquet(os.path.join(base, "rule_releases_new"))
    part = [f for f in os.listdir(os.path.join(base, "rule_releases_new")) if f.endswith(".parquet")][0]
    shutil.copy(os.path.join(base, "rule_releases_new", part), os.path.join(base, "rule_releases.parquet"))
    land(chunks[1], base, 1)
    run(spark, stream, base)
    used = {r["batch_id"]: r["rule_version"] for r in read_batches(spark, layout.results).select("batch_id", "rule_version").distinct().collect()}
    assert used == {0: 4, 1: 2}


def test_changelog_aggregation_equals_batch(spark, staged):
    src, base, chunks, out = staged
    for i, c in enumerate(chunks):
        land(c, base, i)
    from rulestream.sources.tables import parse_messages

    v = parse_messages(read_topic_stream(spark, base, max_files_per_trigger=1)).filter("valid")
    agg = v.groupBy("insuranceId").agg(F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_seen"))
    q = start_changelog(agg, f"{out}/log", f"{out}/_cp")
    q.awaitTermination()
    got = sorted(tuple(r) for r in current_table(spark, f"{out}/log", ["insuranceId"]).collect())
    batch = pricing.valid(spark, src).groupBy("insuranceId").agg(F.count(F.lit(1)).alias("messages"), F.max("timestamp").alias("last_seen"))
    assert got == sorted(tuple(r) for r in batch.collect())
    assert read_batches(spark, f"{out}/log").select("batch_id").distinct().count() == 3


def test_dedupe_state_gives_the_batch_answer(spark, staged):
    src, base, chunks, out = staged
    for i, c in enumerate(chunks):
        land(c, base, i)
    layout = StreamLayout(out)
    run(spark, PricingStream(rules_dir=base, layout=layout, dedupe_minutes=10), base)
    from rulestream.operators.dedupe import drop_retries
    from rulestream.operators.rules import apply_rules
    from rulestream.plans.common import effective
    from rulestream.sources.tables import parse_messages, read_topic

    kept = parse_messages(drop_retries(read_topic(spark, src), 10)).filter("valid")
    want = apply_rules(kept, effective(spark, src, PRICING)).filter("premium > 0")
    assert keyset(read_batches(spark, layout.results)) == keyset(want)


def stage_by_time(spark, src, tmp_path):
    """Land the topic in three files cut by event time, so each policy's messages arrive in time order."""
    base = str(tmp_path / "in")
    os.makedirs(base)
    topic = spark.read.parquet(os.path.join(src, "policy_topic.parquet"))
    cuts = ["2026-03-08", "2026-03-20"]
    bounds = [("1900-01-01", cuts[0]), (cuts[0], cuts[1]), (cuts[1], "2100-01-01")]
    for i, (lo, hi) in enumerate(bounds):
        part = topic.filter((F.col("timestamp") >= F.to_timestamp(F.lit(lo))) & (F.col("timestamp") < F.to_timestamp(F.lit(hi))))
        part.coalesce(1).write.parquet(str(tmp_path / f"chunk{i}"))
        land(str(tmp_path / f"chunk{i}"), base, i)
    return base


def test_keyed_history_state_carries_across_batches(spark, data_root, tmp_path):
    from rulestream.plans import history
    from rulestream.streaming.history import KeyedHistoryStream

    src = os.path.join(data_root, "sf0.001")
    base = stage_by_time(spark, src, tmp_path)
    job = KeyedHistoryStream(str(tmp_path / "out"))
    q = job.start(spark, read_topic_stream(spark, base, max_files_per_trigger=1))
    q.awaitTermination()
    assert read_batches(spark, job.results).select("batch_id").distinct().count() == 3
    got = job.current(spark)
    cols = ["topic", "partition", "offset", "prior_messages", "prior_incidents", "prior_max_premium"]
    want = history.keyed_fact_history(spark, src)
    assert sorted(map(repr, got.select(*cols).collect())) == sorted(map(repr, want.select(*cols).collect()))


def test_scd2_merge_closes_open_versions_across_batches(spark, data_root, tmp_path):
    from rulestream.plans import register
    from rulestream.streaming.history import Scd2HistoryStream

    src = os.path.join(data_root, "sf0.001")
    base = stage_by_time(spark, src, tmp_path)
    job = Scd2HistoryStream(str(tmp_path / "out"))
    q = job.start(spark, read_topic_stream(spark, base, max_files_per_trigger=1))
    q.awaitTermination()
    assert q.exception() is None
    got = job.current(spark)
    cols = ["insuranceId", "version_no", "name", "address", "age", "valid_from", "valid_to"]
    want = register.policy_scd2_history(spark, src)
    assert sorted(map(repr, got.select(*cols).collect())) == sorted(map(repr, want.select(*cols).collect()))
    assert read_batches(spark, job.changelog).select("batch_id").distinct().count() == 3


def test_history_streams_correct_earlier_rows_when_messages_arrive_late(spark, staged):
    """Files in offset order hold messages older than some of the files before."""
    from rulestream.plans import history, register
    from rulestream.streaming.history import KeyedHistoryStream, Scd2HistoryStream

    src, base, chunks, out = staged
    for i, chunk in enumerate(chunks):
        land(chunk, base, i)
    for job, want in [
        (KeyedHistoryStream(f"{out}/facts"), history.keyed_fact_history(spark, src)),
        (Scd2HistoryStream(f"{out}/versions"), register.policy_scd2_history(spark, src)),
    ]:
        run(spark, job, base)
        got = job.current(spark).select(want.columns)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))


def test_late_message_splits_a_version(spark, tmp_path):
    from rulestream.streaming.history import KeyedHistoryStream, Scd2HistoryStream

    def batch(*messages):
        rows = [
            ("t", 0, offset, f"2026-03-{day:02d} 00:00:00", json.dumps(
                {"name": "A", "age": age, "hasIncident": False, "address": "B", "insuranceId": 7, "premium": float(age)}
            ))
            for offset, day, age in messages
        ]
        df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, at string, text string")
        return df.select(
            "topic", "partition", "offset", F.to_timestamp("at").alias("timestamp"),
            F.lit(b"7").alias("key"), F.encode("text", "utf-8").alias("value"),
        )

    versions, facts = Scd2HistoryStream(str(tmp_path / "versions")), KeyedHistoryStream(str(tmp_path / "facts"))
    for i, messages in enumerate([[(0, 1, 30), (1, 10, 30)], [(2, 5, 40)], [(3, 20, 30)]]):
        versions.process(batch(*messages), i)
        facts.process(batch(*messages), i)
    rows = versions.current(spark).orderBy("version_no").collect()
    assert [(r["version_no"], r["age"], r["valid_from"].day) for r in rows] == [(1, 30, 1), (2, 40, 5), (3, 30, 10)]
    assert rows[-1]["valid_to"] is None
    seen = {r["offset"]: (r["prior_messages"], r["prior_max_premium"]) for r in facts.current(spark).collect()}
    assert seen == {0: (0, None), 2: (1, 30.0), 1: (2, 40.0), 3: (3, 40.0)}


def test_lost_state_stops_the_stream(spark, tmp_path):
    from rulestream.streaming.sinks import state_before

    with pytest.raises(AnalysisException):
        state_before(spark, str(tmp_path / "gone"), "id bigint", 1)


def _publish(spark, base, ruleset, version):
    """Append a release row to the staged release log (rewrites the test's own copy)."""
    releases = read_table(spark, base, "rule_releases")
    newer = releases.agg(F.max("seq").alias("s")).first()["s"] + 1
    row = releases.limit(1).select(
        F.lit(ruleset).alias("ruleset"), F.lit(newer).cast("bigint").alias("seq"), F.lit(version).cast("int").alias("version"),
        "published_at", "published_by",
    )
    updated = releases.unionByName(row).toPandas()
    staged = os.path.join(base, f"rule_releases_{newer}")
    spark.createDataFrame(updated, releases.schema).coalesce(1).write.parquet(staged)
    part = [f for f in os.listdir(staged) if f.endswith(".parquet")][0]
    os.remove(os.path.join(base, "rule_releases.parquet"))
    shutil.copy(os.path.join(staged, part), os.path.join(base, "rule_releases.parquet"))


def test_broken_release_keeps_the_last_good_one(spark, staged):
    src, base, chunks, out = staged
    layout = StreamLayout(out)
    stream = PricingStream(rules_dir=base, layout=layout, release="batch")
    land(chunks[0], base, 0)
    run(spark, stream, base)
    _publish(spark, base, "pricing", 3)  # version 3 repeats a rule id and names an unknown column
    land(chunks[1], base, 1)
    run(spark, stream, base)
    used = {r["batch_id"]: (r["release_seq"], r["rule_version"]) for r in read_batches(spark, layout.results).select("batch_id", "release_seq", "rule_version").distinct().collect()}
    assert used == {0: (10, 4), 1: (10, 4)}


def test_running_stream_switches_to_a_new_release(spark, staged):
    src, base, chunks, out = staged
    layout = StreamLayout(out)
    stream = PricingStream(rules_dir=base, layout=layout, release="batch")
    land(chunks[0], base, 0)
    query = stream.start(spark, read_topic_stream(spark, base, max_files_per_trigger=1), available_now=False)
    try:
        query.processAllAvailable()
        _publish(spark, base, "pricing", 2)
        land(chunks[1], base, 1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    used = read_batches(spark, layout.results).select("batch_id", "release_seq", "rule_version").distinct().collect()
    assert {tuple(r) for r in used} == {(0, 10, 4), (1, 13, 2)}


def test_crash_between_write_and_commit_neither_loses_nor_repeats(spark, staged):
    src, base, chunks, out = staged
    layout = StreamLayout(out)
    for i, c in enumerate(chunks):
        land(c, base, i)
    run(spark, PricingStream(rules_dir=base, layout=layout), base)
    # Forget that the last batch was committed, as if the job died after writing it.
    commits = os.path.join(layout.checkpoint, "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run(spark, PricingStream(rules_dir=base, layout=layout), base)
    got = read_batches(spark, layout.results)
    assert got.count() == got.select("_id").distinct().count()
    assert keyset(got) == keyset(pricing.main_results(spark, src))


def test_unreadable_rules_keep_the_last_good_release(spark, staged):
    src, base, chunks, out = staged
    layout = StreamLayout(out)
    stream = PricingStream(rules_dir=base, layout=layout, release="batch")
    land(chunks[0], base, 0)
    run(spark, stream, base)
    # Made-up damage: the release log is overwritten with bytes that are not Parquet.
    os.remove(os.path.join(base, "rule_releases.parquet"))
    with open(os.path.join(base, "rule_releases.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")
    land(chunks[1], base, 1)
    run(spark, stream, base)
    got = read_batches(spark, layout.results)
    used = {r["batch_id"]: r["rule_version"] for r in got.select("batch_id", "rule_version").distinct().collect()}
    assert used == {0: 4, 1: 4}


def test_a_batch_keeps_no_text_of_valid_messages(spark, data_root, tmp_path, monkeypatch):
    # made-up messages with a long field that no job reads
    note = random.Random(1)
    record = {"name": "p", "age": 30, "hasIncident": False, "address": "X, OH", "insuranceId": 1, "premium": 5.0}
    texts = [json.dumps(record | {"note": note.randbytes(5000).hex()}) for _ in range(200)]
    base = os.path.join(data_root, "sf0.001")
    topic = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "offset long, value string")
    like = read_table(spark, base, "policy_topic").limit(1).drop("offset", "value")
    batch = like.crossJoin(topic.withColumn("value", F.col("value").cast("binary")))
    kept, write = [], pricing_stream.write_batch

    def noted(*args):
        write(*args)
        kept.append(sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo()))

    monkeypatch.setattr(pricing_stream, "write_batch", noted)
    before = sum(i.memSize() + i.diskSize() for i in spark.sparkContext._jsc.sc().getRDDStorageInfo())
    stream = PricingStream(rules_dir=base, layout=StreamLayout(str(tmp_path / "stream")), release="as_published")
    stream.process(batch, 0)
    assert len(kept) == 2 and max(kept) - before < sum(map(len, texts)) / 10
