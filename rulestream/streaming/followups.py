"""Alerts for policies that report an incident and then fall silent."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulestream.functions.time import DAY_MICROS
from rulestream.operators.ordered import hour_bucket, neighbours, with_bucket
from rulestream.plans.common import POSITION
from rulestream.plans.history import ORDER
from rulestream.sources.tables import parse_messages
from rulestream.streaming.sinks import latest_per_key, read_batches, state_before, write_batch

WATCHED = (
    "topic string, partition int, offset bigint, timestamp timestamp, insuranceId bigint, hasIncident boolean, "
    "alert boolean, answered_at timestamp"
)
CLOCK = "newest bigint"


@dataclass
class UnansweredIncidentStream:
    """Raise an alert when nothing follows a policy's incident for ``days`` days of event time.

    Time moves with the newest message of any policy, so an alert doesn't wait for its own
    policy. A late message can answer an incident after all, which withdraws its alert, or
    be an incident itself.

    The state holds the messages that a later one could still matter to: those of the last
    ``days`` and ``lateness_days``, and of each policy the one before them if it is an
    incident, as its answer is still open. Everything older leaves the state with its last
    alert in place.
    """

    root: str
    days: int = 7
    lateness_days: int = 3

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        clock = Observation()
        timed = batch.observe(clock, F.max(F.unix_micros("timestamp")).alias("newest"))
        arrived = parse_messages(timed).filter("valid").select(
            *POSITION, "timestamp", "insuranceId", "hasIncident", F.lit(False).alias("alert"), F.lit(None).cast("timestamp").alias("answered_at")
        )
        watched = arrived.unionByName(state_before(spark, f"{self.root}/watched", WATCHED, batch_id))
        ordered = with_bucket(watched, "hour", hour_bucket(), write=True)
        # writing the messages has read the whole batch, so its newest time is known
        before = state_before(spark, f"{self.root}/clock", CLOCK, batch_id).agg(F.max("newest")).first()[0]
        newest = max((t for t in (clock.get["newest"], before) if t is not None), default=None)
        write_batch(spark.createDataFrame([(newest,)], CLOCK), f"{self.root}/clock", batch_id)
        rows = neighbours(ordered, ["insuranceId"], ORDER, "hour", ["timestamp"], previous=False, following=True)
        sent, following = F.unix_micros("timestamp"), F.unix_micros("next_timestamp")
        due = sent + self.days * DAY_MICROS
        silent = F.col("hasIncident") & (due <= F.lit(newest)) & (following.isNull() | (following >= due))
        rows = rows.withColumnsRenamed({"alert": "old_alert", "answered_at": "old_answer"}).select(
            "*", silent.alias("alert"), F.when(silent, F.col("next_timestamp")).alias("answered_at")
        )
        changed = (F.col("alert") != F.col("old_alert")) | ~F.col("answered_at").eqNullSafe(F.col("old_answer"))
        horizon = F.lit(newest - (self.days + self.lateness_days) * DAY_MICROS)
        open_answer = F.col("hasIncident") & (following.isNull() | (following >= horizon))
        kept = (sent >= horizon) | open_answer
        columns = spark.createDataFrame([], WATCHED).columns
        # one pass finds both the alerts to write and the messages to keep watching
        noted = rows.select(*columns, changed.alias("changed"), kept.alias("kept")).filter("changed OR kept").persist()
        try:
            alerts = noted.filter("changed").select(*POSITION, "insuranceId", "timestamp", "alert", "answered_at")
            write_batch(alerts, f"{self.root}/alerts", batch_id)
            write_batch(noted.filter("kept").select(*columns), f"{self.root}/watched", batch_id)
        finally:
            noted.unpersist()

    def start(self, spark: SparkSession, source: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def current(self, spark: SparkSession) -> DataFrame:
        """The alerts that stand after the last batch."""
        schema = "topic string, partition int, offset bigint, insuranceId bigint, timestamp timestamp, alert boolean, answered_at timestamp, batch_id bigint"
        last = latest_per_key(read_batches(spark, f"{self.root}/alerts", schema=schema), POSITION).filter("alert")
        alert_at = F.timestamp_micros(F.unix_micros("timestamp") + self.days * DAY_MICROS)
        return last.select(*POSITION, "insuranceId", F.col("timestamp").alias("incident_at"), alert_at.alias("alert_at"), "answered_at")
