"""Per-policy history kept by a stream, exact for late messages too.

A message that arrives after later-timestamped ones of its policy changes what
was already reported for those. Each micro-batch therefore finds, per policy it
touches, its earliest message, takes the stored messages from there on, works
them out again together with the new ones, and writes the corrected rows under
its own batch id. The newest rows of each key are the history. A policy whose
messages arrive in order has no such stored messages and pays nothing; its past
enters through a state table of one row per policy. A retried batch or a restart
reads the same earlier batches and so writes the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulestream.plans.common import POSITION
from rulestream.plans.history import ORDER, fact_history
from rulestream.plans.register import scd2_history
from rulestream.sources.tables import parse_messages
from rulestream.streaming.sinks import latest_per_key, newest_rows, read_batches, state_before, write_batch

FACTS = ["prior_messages", "prior_incidents", "prior_max_premium"]
OUTPUT = [*POSITION, "insuranceId", *FACTS]
MESSAGE = "topic string, partition int, offset bigint, timestamp timestamp, insuranceId bigint, hasIncident boolean, premium double"
HISTORY = f"{MESSAGE}, prior_messages bigint, prior_incidents bigint, prior_max_premium double, batch_id bigint"
TOTALS = "insuranceId bigint, messages bigint, incidents bigint, max_premium double"


def overtaken(spark: SparkSession, path: str, schema: str, arrived: DataFrame, batch_id: int) -> DataFrame:
    """Rows of earlier batches that follow a newly arrived message of the same policy.

    Only files that reach past the batch's earliest timestamp are read.
    """
    if batch_id == 0:
        return spark.createDataFrame([], schema)
    earliest = arrived.agg(F.min(F.unix_micros("timestamp"))).first()[0]
    first = arrived.groupBy(F.col("insuranceId").alias("policy")).agg(F.min(F.struct(*ORDER)).alias("first"))
    stored = read_batches(spark, path, schema=schema).filter(
        (F.col("batch_id") < batch_id) & (F.col("timestamp") >= F.timestamp_micros(F.lit(earliest).cast("bigint")))
    )
    follows = (F.col("insuranceId") == F.col("policy")) & (F.struct(*ORDER) >= F.col("first"))
    return stored.join(first, follows).drop("policy", "first")


@dataclass
class KeyedHistoryStream:
    """Each valid message with counts over its policy's earlier messages."""

    root: str

    @property
    def results(self) -> str:
        return f"{self.root}/results"

    @property
    def state(self) -> str:
        return f"{self.root}/state"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def current(self, spark: SparkSession) -> DataFrame:
        """The history as it stands after the last batch."""
        return newest_rows(read_batches(spark, self.results, schema=HISTORY), POSITION).select(*OUTPUT)

    def corrections(self, spark: SparkSession) -> DataFrame:
        """Rows that a late message changed: the facts as first reported, the final ones, and the last batch that changed them."""
        facts = F.struct(*FACTS)
        reported = read_batches(spark, self.results, schema=HISTORY).groupBy(*POSITION, "insuranceId").agg(
            F.min_by("prior_messages", "batch_id").alias("first_prior_messages"),
            F.max_by(facts, "batch_id").alias("final"),
            F.min("batch_id").alias("first_batch"),
            F.max("batch_id").alias("corrected_in"),
        )
        changed = reported.filter("corrected_in > first_batch")
        return changed.select(*POSITION, "insuranceId", "first_prior_messages", "final.*", "corrected_in")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = parse_messages(batch).filter("valid").select(
            *POSITION, "timestamp", "insuranceId", "hasIncident", "premium"
        ).persist()
        later = newest_rows(overtaken(spark, self.results, HISTORY, valid, batch_id), POSITION).persist()
        try:
            self._fold(spark, valid, later, batch_id)
        finally:
            later.unpersist()
            valid.unpersist()

    def _fold(self, spark: SparkSession, valid: DataFrame, later: DataFrame, batch_id: int) -> None:
        totals = state_before(spark, self.state, TOTALS, batch_id)
        # What preceded the first overtaken message also precedes the message that came late.
        cut = later.groupBy("insuranceId").agg(F.min_by(F.struct(*FACTS), "prior_messages").alias("cut"))
        before = totals.join(cut, "insuranceId", "left").select(
            "insuranceId",
            *[
                F.when(F.col("cut").isNotNull(), F.col(f"cut.{fact}")).otherwise(F.col(total)).alias(total)
                for fact, total in zip(FACTS, ["messages", "incidents", "max_premium"])
            ],
        )
        within = fact_history(valid.unionByName(later.select(valid.columns)))
        rows = within.join(before, "insuranceId", "left").select(
            *valid.columns,
            (F.col("prior_messages") + F.coalesce("messages", F.lit(0))).alias("prior_messages"),
            (F.col("prior_incidents") + F.coalesce("incidents", F.lit(0))).alias("prior_incidents"),
            F.greatest("prior_max_premium", "max_premium").alias("prior_max_premium"),
        )
        write_batch(rows, self.results, batch_id)
        new = valid.groupBy("insuranceId").agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("hasIncident"), 1)).alias("incidents"),
            F.max("premium").alias("max_premium"),
        )
        state = totals.unionByName(new).groupBy("insuranceId").agg(
            F.sum("messages").alias("messages"), F.sum("incidents").alias("incidents"), F.max("max_premium").alias("max_premium")
        )
        write_batch(state, self.state, batch_id)

    def start(self, spark: SparkSession, source: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()


PROFILE = "insuranceId bigint, timestamp timestamp, partition int, offset bigint, name string, address string, age bigint"
VERSION = (
    "insuranceId bigint, version_no int, name string, address string, age bigint, valid_from timestamp, "
    "valid_to timestamp, from_partition int, from_offset bigint"
)
SCD2_KEY = ["insuranceId", "version_no"]


@dataclass
class Scd2HistoryStream:
    """Type-2 history of name, address and age, merged batch by batch.

    The state holds each policy's open version. A batch puts the version in
    force before its first message in front of that policy's messages, finds
    where the values change, continues the numbering and appends every version
    it touched to a changelog keyed by (insuranceId, version_no). A late message
    can split versions but never lowers their number, so each old version is
    either kept or replaced.
    """

    root: str

    @property
    def changelog(self) -> str:
        return f"{self.root}/versions"

    @property
    def messages(self) -> str:
        return f"{self.root}/messages"

    @property
    def state(self) -> str:
        return f"{self.root}/open_versions"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def current(self, spark: SparkSession) -> DataFrame:
        """The history as it stands after the last batch."""
        return latest_per_key(read_batches(spark, self.changelog, schema=f"{VERSION}, batch_id bigint"), SCD2_KEY)

    def _in_force(self, spark: SparkSession, arrived: DataFrame, later: DataFrame, open_now: DataFrame, batch_id: int) -> DataFrame:
        """The version of each policy in ``arrived`` that its first new message follows."""
        late = later.select("insuranceId").distinct()
        in_order = open_now.join(arrived, "insuranceId", "left_semi").join(late, "insuranceId", "left_anti")
        if batch_id == 0:
            return in_order
        first = arrived.groupBy("insuranceId").agg(F.min(F.struct(*ORDER)).alias("first"))
        log = read_batches(spark, self.changelog, schema=f"{VERSION}, batch_id bigint").filter(F.col("batch_id") < batch_id)
        known = latest_per_key(log.join(late, "insuranceId", "left_semi"), SCD2_KEY)
        start = F.struct(F.col("valid_from").alias("timestamp"), F.col("from_partition").alias("partition"), F.col("from_offset").alias("offset"))
        earlier = known.join(first, "insuranceId").filter(start < F.col("first"))
        last = earlier.groupBy("insuranceId").agg(F.max_by(F.struct(*open_now.columns), "version_no").alias("v"))
        return in_order.unionByName(last.select("v.*"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        profile = parse_messages(batch).filter("valid").select("insuranceId", *ORDER, "name", "address", "age")
        write_batch(profile, self.messages, batch_id)
        arrived = spark.read.schema(PROFILE).parquet(f"{self.messages}/batch_id={batch_id}")
        later = overtaken(spark, self.messages, f"{PROFILE}, batch_id bigint", arrived, batch_id).persist()
        try:
            self._merge(spark, arrived, later, batch_id)
        finally:
            later.unpersist()

    def _merge(self, spark: SparkSession, arrived: DataFrame, later: DataFrame, batch_id: int) -> None:
        open_now = state_before(spark, self.state, VERSION, batch_id)
        seeds = self._in_force(spark, arrived, later, open_now, batch_id).persist()
        as_messages = seeds.select(
            "insuranceId",
            F.col("valid_from").alias("timestamp"),
            F.col("from_partition").alias("partition"),
            F.col("from_offset").alias("offset"),
            "name",
            "address",
            "age",
        )
        versions = scd2_history(arrived.unionByName(later.select(arrived.columns)).unionByName(as_messages))
        base = seeds.select("insuranceId", F.col("version_no").alias("__base"))
        renumbered = versions.join(base, "insuranceId", "left").withColumn(
            "version_no", (F.col("version_no") + F.coalesce(F.col("__base") - 1, F.lit(0))).cast("int")
        ).drop("__base")
        write_batch(renumbered, self.changelog, batch_id)
        seeds.unpersist()
        # The next state comes from the rows just written, so the batch is not recomputed.
        latest = spark.read.schema(VERSION).parquet(f"{self.changelog}/batch_id={batch_id}").filter(F.col("valid_to").isNull())
        kept = open_now.join(latest, "insuranceId", "left_anti")
        write_batch(kept.unionByName(latest), self.state, batch_id)

    def start(self, spark: SparkSession, source: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()
