"""The pricing stream: topic messages in, validated and priced records out.

One ``foreachBatch`` function handles every variant of the job:

* ``release='start'``: the effective release is resolved once, before the
  first batch (the classic job).
* ``release='batch'``: each batch resolves the release in force, so a newly
  published release is used from the next batch on, without a restart.
* ``release='as_published'``: each message is priced by the release that was
  in force at its own timestamp, looked up from the release timeline once per
  batch.

Each batch records which release it used before writing anything, so a retried
batch reuses the same rules. Invalid messages go to a quarantine folder,
results go to the document collection keyed by topic/partition/offset, and all
writes are per-batch overwrites, so a restart neither loses nor repeats rows.
With ``dedupe_minutes`` the stream first drops producer retries, keeping only
the recent messages a retry could still match as state between batches.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulestream.operators import rulesets as rs
from rulestream.operators.dedupe import SEEN, drop_retries, fingerprints
from rulestream.operators.rules import apply_rules
from rulestream.plans.common import priced_as_published
from rulestream.plans.pricing import ROUTES, route_column
from rulestream.schema import TOPIC_KEY, TOPIC_SCHEMA
from rulestream.sources.tables import parse_messages, read_table
from rulestream.streaming.sinks import FILE_FORMATS, document_key, state_before, write_batch

PRICING = "pricing"
LOG = logging.getLogger(__name__)


def still_repeatable(messages: DataFrame, minutes: int) -> DataFrame:
    """The fingerprints of at most ``minutes`` before the newest timestamp in their own partition.

    The newest timestamps are one row for each partition, so they go to the messages.
    """
    newest = messages.groupBy("topic", "partition").agg(F.max("sent_us").alias("newest"))
    timed = messages.join(F.broadcast(newest), ["topic", "partition"])
    return timed.filter(F.col("sent_us") >= F.col("newest") - F.lit(minutes * 60_000_000)).drop("newest")


def drop_retries_with_state(
    spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str, window_minutes: int, max_lateness_minutes: int
) -> DataFrame:
    """Rows of one micro-batch that are not retries of anything seen so far.

    The state is the set of recent messages a later retry could still match, as
    fingerprints without their payload: those within ``max_lateness_minutes +
    window_minutes`` of the newest timestamp seen in their own partition, as a retry
    stays in its partition and partitions can lag behind each other. Batch n reads the
    state written by batch n-1 and writes its own, so a retried batch recomputes the
    same answer and the state stays bounded in time.
    """
    seen = state_before(spark, state_dir, SEEN, batch_id)
    recent = still_repeatable(fingerprints(batch).unionByName(seen), max_lateness_minutes + window_minutes)
    write_batch(recent, state_dir, batch_id)
    return drop_retries(batch.select(*TOPIC_SCHEMA.fieldNames()), window_minutes, seen)


@dataclass
class RetryFilterStream:
    """A stream that passes the topic through with producer retries removed."""

    layout: "StreamLayout"
    window_minutes: int = 10
    max_lateness_minutes: int = 3 * 24 * 60

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kept = drop_retries_with_state(
            spark, batch, batch_id, self.layout.dedupe_state, self.window_minutes, self.max_lateness_minutes
        )
        write_batch(kept, self.layout.results, batch_id)

    def start(self, spark: SparkSession, source: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.layout.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


@dataclass
class StreamLayout:
    """Folders of one pricing stream under a shared root."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def releases_used(self) -> str:
        return f"{self.root}/releases_used"

    @property
    def dedupe_state(self) -> str:
        return f"{self.root}/dedupe_state"


@dataclass
class PricingStream:
    """Configuration of a pricing stream; ``start`` launches it."""

    rules_dir: str
    layout: StreamLayout
    release: str = "start"
    ruleset: str = PRICING
    routes: bool = False
    dedupe_minutes: int | None = None
    max_lateness_minutes: int = 3 * 24 * 60
    sink_format: str = "parquet"
    sink_options: dict = field(default_factory=dict)
    _fixed: rs.RuleSet | None = None
    _last: rs.RuleSet | None = None
    _compiled: dict = field(default_factory=dict)

    # -- release resolution -------------------------------------------------

    def _ruleset_for(self, spark: SparkSession, batch_id: int) -> rs.RuleSet:
        if self.release == "start":
            return self._fixed
        path = f"{self.layout.releases_used}/batch_id={batch_id}"
        try:
            used = spark.read.json(path).first()
        except AnalysisException:
            used = None
        if used is None:
            try:
                eff = rs.effective_ruleset(spark, self.rules_dir, self.ruleset)
            except Exception as exc:
                # The rule tables could not be read or resolved: keep pricing with
                # the last good release and try again at the next batch.
                if self._last is None:
                    raise
                LOG.warning("batch %s keeps release %s: rule reload failed: %s", batch_id, self._last.seq, exc)
                eff = self._last
            spark.createDataFrame([(eff.seq, eff.version)], "seq bigint, version int").write.mode("overwrite").json(path)
            used = {"seq": eff.seq, "version": eff.version}
        key = (used["seq"], used["version"])
        if key not in self._compiled:
            rulebook = read_table(spark, self.rules_dir, "rulebook")
            self._compiled[key] = rs.load_ruleset(rulebook, self.ruleset, used["version"], used["seq"])
        self._last = self._compiled[key]
        return self._last

    def _price_as_published(self, spark: SparkSession, valid: DataFrame) -> DataFrame:
        return priced_as_published(spark, self.rules_dir, valid, self.ruleset)

    # -- retries ------------------------------------------------------------

    def _drop_retries(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> DataFrame:
        return drop_retries_with_state(
            spark, batch, batch_id, self.layout.dedupe_state, self.dedupe_minutes, self.max_lateness_minutes
        )

    # -- routes -------------------------------------------------------------

    def _write_routes(self, out: DataFrame, batch_id: int) -> None:
        """Files get a folder for each route, a document store a collection of that name."""
        if self.sink_format in FILE_FORMATS:
            writer = out.write.mode("overwrite").options(**self.sink_options).format(self.sink_format)
            writer.partitionBy("route").save(f"{self.layout.results}/batch_id={batch_id}")
            return
        for route in ROUTES:
            options = self.sink_options | {"collection": route}
            write_batch(out.filter(F.col("route") == route), self.layout.results, batch_id, self.sink_format, options)

    # -- the batch function ---------------------------------------------------

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.dedupe_minutes:
            batch = self._drop_retries(spark, batch, batch_id)
        # only the quarantine needs the text, so valid messages are kept without it
        text = F.when(~F.col("valid"), F.col("raw"))
        parsed = parse_messages(batch).drop("key").withColumn("raw", text).persist()
        try:
            if self.routes:
                ruleset = self._ruleset_for(spark, batch_id)
                out = apply_rules(parsed, ruleset, guard=F.col("valid"))
                out = out.select(
                    *TOPIC_KEY,
                    document_key(*TOPIC_KEY).alias("_id"),
                    route_column().alias("route"),
                    F.when(F.col("valid"), F.col("premium")).alias("premium"),
                    F.when(F.col("valid"), F.col("rule_version")).alias("rule_version"),
                )
                self._write_routes(out, batch_id)
                return
            invalid = parsed.filter(~F.col("valid")).select(*TOPIC_KEY, "reason", "field", "raw")
            write_batch(invalid, self.layout.quarantine, batch_id)
            valid = parsed.filter("valid")
            if self.release == "as_published":
                priced = self._price_as_published(spark, valid)
            else:
                ruleset = self._ruleset_for(spark, batch_id)
                priced = apply_rules(valid, ruleset)
                if ruleset.seq is not None:
                    priced = priced.withColumn("release_seq", F.lit(ruleset.seq).cast("bigint"))
            results = priced.filter(F.col("premium") > 0).withColumn("_id", document_key(*TOPIC_KEY))
            write_batch(results.drop("raw", "reason", "field", "valid"), self.layout.results, batch_id, self.sink_format, self.sink_options)
        finally:
            parsed.unpersist()

    def start(self, spark: SparkSession, source: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        """Start the stream on ``source`` (a streaming DataFrame with the topic's columns)."""
        if self.release == "start":
            self._fixed = rs.effective_ruleset(spark, self.rules_dir, self.ruleset)
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.layout.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
