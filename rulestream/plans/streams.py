"""Streaming jobs run to completion over the topic folder, returning what they wrote.

Each call starts a fresh stream with its own checkpoint under the work root,
processes everything available (``trigger(availableNow=True)``), waits, and
reads the sink back as a batch DataFrame. Pointing the same classes at a Kafka
source with a processing-time trigger runs them continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.functions.time import hour_window, utc_day
from rulestream.plans.common import POSITION
from rulestream.session import run_dir
from rulestream.sources.tables import parse_messages, read_table, read_topic_stream
from rulestream.sources.uploads import upload_records
from rulestream.streaming.aggregates import current_table, start_changelog
from rulestream.operators.rules import apply_rules
from rulestream.plans.common import effective
from rulestream.schema import RECORD_COLUMNS, TOPIC_SCHEMA
from rulestream.sources.collections import CollectionStore, as_document, read_collections
from rulestream.streaming.followups import UnansweredIncidentStream
from rulestream.streaming.history import KeyedHistoryStream, Scd2HistoryStream
from rulestream.streaming.pricing import PricingStream, RetryFilterStream, StreamLayout
from rulestream.streaming.sinks import read_batches

RESULT_COLUMNS = [
    *POSITION,
    "name",
    "age",
    "hasIncident",
    "address",
    "insuranceId",
    "premium",
    "fired_rules",
    "rule_version",
]


def run_pricing_stream(spark: SparkSession, base_dir: str, job: str, **config) -> tuple[StreamLayout, DataFrame]:
    layout = StreamLayout(run_dir(spark, job))
    stream = PricingStream(rules_dir=base_dir, layout=layout, **config)
    query = stream.start(spark, read_topic_stream(spark, base_dir))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return layout, read_batches(spark, layout.results)


def stream_rules_to_collection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job: stream the topic, price valid messages, keep positive premiums."""
    _layout, out = run_pricing_stream(spark, base_dir, "stream_pricing", release="start")
    return out.select(*RESULT_COLUMNS)


def hot_rule_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pricing stream resolving the release in force at every batch.

    Returns the result rows with the release seq and version each batch used.
    """
    _layout, out = run_pricing_stream(spark, base_dir, "hot_reload_pricing", release="batch")
    return out.select(*RESULT_COLUMNS, "release_seq", "batch_id")


def stream_rules_as_published(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each message priced by the release in force at its own timestamp."""
    _layout, out = run_pricing_stream(spark, base_dir, "as_published_pricing", release="as_published")
    return out.select(*POSITION, "insuranceId", "age", "hasIncident", "premium", "fired_rules", "release_seq", "rule_version")


def stream_route_to_collections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message routed once to invalid, unpriced, with_rules or without_rules folders."""
    _layout, out = run_pricing_stream(spark, base_dir, "routed_pricing", routes=True)
    return out.select(*POSITION, "route", "premium")


WITH_RULES, WITHOUT_RULES, QUARANTINED = "AppliedWithRulesTest", "AppliedWithOutRulesTest", "Quarantined"


def document_collections(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """Stream every message into a store of JSON documents with one collection for each outcome.

    Records left with a positive premium and those without go to collections of their own,
    invalid messages and records without any premium to a third. Returns the documents of
    the first two as read back from the store.
    """
    path = path or run_dir(spark, "collections")
    spark.dataSource.register(CollectionStore)
    priced = apply_rules(_stream_messages(spark, base_dir), effective(spark, base_dir), guard=F.col("valid"))
    outcome = F.when(~F.col("valid") | F.col("premium").isNull(), QUARANTINED).when(F.col("premium") > 0, WITH_RULES).otherwise(WITHOUT_RULES)
    record = as_document(*POSITION, *RECORD_COLUMNS)
    rejected = as_document(*POSITION, "reason", "field", "raw")
    documents = priced.select(outcome.alias("collection"), F.when(outcome == QUARANTINED, rejected).otherwise(record).alias("document"))
    writer = documents.writeStream.format("collections").option("path", path).option("checkpointLocation", f"{path}/_checkpoint")
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    fields = "topic string, partition int, offset bigint, name string, age bigint, hasIncident boolean, address string, insuranceId bigint, premium double"
    return read_collections(spark, path, fields, [WITH_RULES, WITHOUT_RULES]).select("collection", *POSITION, *RECORD_COLUMNS)


def priced_unique_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job after dropping producer retries within ten minutes."""
    _layout, out = run_pricing_stream(spark, base_dir, "unique_pricing", release="start", dedupe_minutes=10)
    return out.select(*POSITION, "insuranceId", "premium", "fired_rules", "rule_version")


def _changelog(spark: SparkSession, job: str, aggregated: DataFrame, key: list[str]) -> DataFrame:
    root = run_dir(spark, job)
    query = start_changelog(aggregated, f"{root}/changelog", f"{root}/_checkpoint")
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return current_table(spark, f"{root}/changelog", key)


def _stream_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_messages(read_topic_stream(spark, base_dir))


def incident_counts_per_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per policy: valid messages, incidents, first and last message time, updated each batch."""
    v = _stream_messages(spark, base_dir).filter("valid")
    agg = v.groupBy("insuranceId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("hasIncident"), 1)).alias("incidents"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return _changelog(spark, "incident_counts", agg, ["insuranceId"])


def hourly_invalid_share_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly invalid share kept current as late messages arrive."""
    p = _stream_messages(spark, base_dir)
    agg = p.groupBy(hour_window(F.col("timestamp")).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(~F.col("valid"), 1)).alias("invalid")
    ).select(F.col("w.start").alias("window_start"), "messages", "invalid")
    cur = _changelog(spark, "hourly_invalid", agg, ["window_start"])
    share = F.col("invalid") / F.col("messages")
    return cur.select("window_start", "messages", "invalid", share.alias("share"), (share > 0.05).alias("alert"))


def incident_burst_alerts_stream(spark: SparkSession, base_dir: str, threshold: int = 3) -> DataFrame:
    """Policies with three or more incidents in one UTC day, updated as messages arrive."""
    v = _stream_messages(spark, base_dir).filter(F.col("valid") & F.col("hasIncident"))
    agg = v.groupBy("insuranceId", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("incidents"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )
    cur = _changelog(spark, "incident_bursts", agg, ["insuranceId", "day"])
    return cur.filter(F.col("incidents") >= threshold)


def latest_policy_state_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compacted current state per policy, upserted each batch; late messages never win."""
    v = _stream_messages(spark, base_dir).filter("valid")
    order = F.struct("timestamp", "partition", "offset")
    row = F.struct("name", "age", "hasIncident", "address", "premium", "timestamp", "partition", "offset")
    agg = v.groupBy("insuranceId").agg(F.max_by(row, order).alias("r"))
    cur = _changelog(spark, "latest_state", agg, ["insuranceId"])
    return cur.select("insuranceId", *[F.col(f"r.{c}").alias(c) for c in ["name", "age", "hasIncident", "address", "premium", "timestamp", "partition", "offset"]])


def reference_memory_count(spark: SparkSession, base_dir: str, table: str | None = None, sink: str = "table") -> DataFrame:
    """Feed every record of the latest accepted uploads through a stream into a named table, then count.

    The records are staged as files and streamed with ``availableNow``. With
    ``sink='table'`` they go through ``toTable`` into an external table, which
    SQL can query by name from any session of the cluster; ``sink='memory'``
    uses Spark's in-memory sink instead, which keeps every row on the driver
    and so suits small inputs only.
    """
    root = run_dir(spark, "upload_stream")
    records = upload_records(read_table(spark, base_dir, "policy_uploads")).select(
        "file_path", "position", "name", "age", "hasIncident", "address", "insuranceId", "premium", "valid"
    )
    records.write.mode("errorifexists").parquet(f"{root}/staged")
    table = table or f"upload_records_{root.rsplit('/', 1)[-1]}"
    source = spark.readStream.schema(records.schema).parquet(f"{root}/staged")
    writer = source.writeStream.option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True)
    if sink == "memory":
        query = writer.format("memory").queryName(table).start()
    else:
        query = writer.option("path", f"{root}/table").toTable(table)
    query.awaitTermination()
    return spark.sql(
        f"SELECT count(*) AS records, count_if(valid) AS valid_records FROM {table}"
    )


def dedupe_redelivered_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic without producer retries, filtered as a stream with time-bounded state."""
    layout = StreamLayout(run_dir(spark, "retry_filter"))
    query = RetryFilterStream(layout).start(spark, read_topic_stream(spark, base_dir))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_batches(spark, layout.results).select(*TOPIC_SCHEMA.fieldNames())


def hourly_premium_windows_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly result counts and premium totals of the main job, updated as late rows arrive."""
    ruleset = effective(spark, base_dir)
    priced = apply_rules(_stream_messages(spark, base_dir).filter("valid"), ruleset).filter(F.col("premium") > 0)
    agg = priced.groupBy(hour_window(F.col("timestamp")).alias("w")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.when(~F.isnan("premium"), F.col("premium"))).alias("premium_sum"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "premium_sum")
    return _changelog(spark, "hourly_premium", agg, ["window_start"]).select(
        "window_start", "window_end", "records", "premium_sum"
    )


def keyed_fact_history_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prior-message facts per valid message, kept by a stream that corrects them when messages arrive late."""
    job = KeyedHistoryStream(run_dir(spark, "keyed_history"))
    query = job.start(spark, read_topic_stream(spark, base_dir))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.current(spark)


def unanswered_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents after which the policy sent nothing for seven days, for someone to follow up."""
    job = UnansweredIncidentStream(run_dir(spark, "unanswered_incidents"))
    query = job.start(spark, read_topic_stream(spark, base_dir))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.current(spark)


def policy_scd2_history_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Type-2 policy history merged batch by batch into a versions table."""
    job = Scd2HistoryStream(run_dir(spark, "policy_history"))
    query = job.start(spark, read_topic_stream(spark, base_dir))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.current(spark).select("insuranceId", "version_no", "name", "address", "age", "valid_from", "valid_to")
