"""A stream that records which pricing releases it used, since when, and for how many messages."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rulestream.operators import rulesets as rs
from rulestream.operators.arrivals import with_arrival
from rulestream.plans.common import PRICING, priced_as_published
from rulestream.schema import RECORD_COLUMNS, TOPIC_KEY
from rulestream.sources.tables import parse_messages, read_table
from rulestream.streaming.sinks import read_batches, write_batch

USAGE = "release_seq bigint, first_used_at timestamp, messages bigint, results bigint, batch_id bigint"


@dataclass
class ReleaseUsageStream:
    """Price the topic with the release in force at the start of each batch of the batch log.

    The rule tables and the batch log are read again for every micro-batch, so a release
    published while the stream runs is used from the next batch on, and a broken one leaves
    the last good one in force. A message that was delivered again counts with its first
    batch, whatever micro-batch brings it here.
    """

    tables: str
    root: str
    ruleset: str = PRICING

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        messages = parse_messages(batch).filter("valid").select(*TOPIC_KEY, *RECORD_COLUMNS)
        arrived = with_arrival(messages, read_table(spark, self.tables, "topic_batches"))
        priced = priced_as_published(spark, self.tables, arrived, self.ruleset, at="started_at")
        usage = priced.groupBy("release_seq").agg(
            F.min("started_at").alias("first_used_at"),
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("premium") > 0, 1)).alias("results"),
        )
        write_batch(usage, f"{self.root}/usage", batch_id)

    def start(self, spark: SparkSession, source: DataFrame, *, available_now: bool = True) -> StreamingQuery:
        writer = source.writeStream.foreachBatch(self.process).option("checkpointLocation", f"{self.root}/_checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def report(self, spark: SparkSession) -> DataFrame:
        """Every release of the rule set, used or not, with its delay from publication to first use."""
        used = read_batches(spark, f"{self.root}/usage", schema=USAGE).groupBy(F.col("release_seq").alias("seq")).agg(
            F.min("first_used_at").alias("first_used_at"), F.sum("messages").alias("messages"), F.sum("results").alias("results")
        )
        releases = rs.distinct_releases(read_table(spark, self.tables, "rule_releases")).filter(F.col("ruleset") == self.ruleset)
        lag = (F.unix_micros("first_used_at") - F.unix_micros("published_at")) / F.lit(1e6)
        return releases.join(used, "seq", "left").select(
            "seq",
            "version",
            "published_at",
            "first_used_at",
            lag.alias("lag_seconds"),
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("messages", "results")],
        )
