"""What the order of delivery did to the stream's results, worked out from its batch log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulestream.operators.arrivals import with_arrival
from rulestream.operators.ordered import hour_bucket, prefix_aggregates, with_bucket
from rulestream.plans.common import (
    PARSED_MESSAGES_CTE,
    POSITION,
    priced_as_published,
    valid,
    with_ctes,
)
from rulestream.plans.history import ORDER
from rulestream.plans.pricing import AS_PUBLISHED_CTE
from rulestream.schema import RECORD_COLUMNS
from rulestream.session import run_dir
from rulestream.sources.tables import read_table, read_topic_stream
from rulestream.streaming.release_usage import ReleaseUsageStream


def late_corrections(arrived: DataFrame) -> DataFrame:
    """Messages whose reported history changed because an older message arrived later.

    ``arrived`` holds valid messages with ``started_at``, the start of their batch. Two
    orders count at once: event time says which messages are earlier, arrival says which
    of those were known when a message's history was first reported.

    Running totals in event order give the final facts and the latest arrival among the
    earlier messages, which tells the corrected rows. What they first lacked are the late
    messages before them that arrived after them. These are counted by merging: the ranks
    of the arrivals form a binary tree, every late message is noted at its nodes on each
    level, and a corrected row asks the nodes that hold exactly the later ranks. Each
    question is a running count in event order, split by hour like the totals, so a hot
    policy is spread over many tasks. Only late messages and corrected rows take part.
    """
    back = [(-F.unix_micros("timestamp")).alias("back_t"), (-F.col("partition")).alias("back_p"), (-F.col("offset")).alias("back_o")]
    rows = with_bucket(arrived.select("*", *back), "hour", hour_bucket(), write=True).withColumn("back_hour", -F.col("hour"))
    starts = arrived.select("started_at").distinct().withColumn("rank", F.row_number().over(Window.orderBy("started_at")) - 1)
    levels = max(1, (starts.count() - 1).bit_length())
    facts = {
        "prior_messages": ("count", F.lit(1)),
        "prior_incidents": ("count", F.when(F.col("hasIncident"), 1)),
        "prior_max_premium": ("max", F.col("premium")),
        "corrected_at": ("max", F.col("started_at")),
    }
    corrected = prefix_aggregates(rows, ["insuranceId"], ORDER, "hour", facts).filter(F.col("corrected_at") > F.col("started_at"))
    late = prefix_aggregates(
        rows, ["insuranceId"], ["back_t", "back_p", "back_o"], "back_hour", {"next_start": ("min", F.col("started_at"))}
    ).filter(F.col("started_at") > F.col("next_start"))

    def at_nodes(df: DataFrame, bit: int, weight: int) -> DataFrame:
        """Rows repeated at the tree nodes to their right (questions) or above them (late messages)."""
        step = F.expr(f"filter(sequence(0, {levels - 1}), l -> getbit(rank, l) = {bit})")
        node = F.expr(f"struct(level, shiftright(rank, level) + {1 - bit} as node)")
        spread = df.join(starts, "started_at").withColumn("level", F.explode(step))
        return spread.select("insuranceId", "hour", *POSITION, "timestamp", node.alias("at"), F.lit(weight).alias("weight"))

    both = at_nodes(late, 1, 1).unionByName(at_nodes(corrected, 0, 0))
    counted = prefix_aggregates(
        with_bucket(both, "hour", F.col("hour"), write=True), ["insuranceId", "at"], ORDER, "hour", {"missed": ("sum", F.col("weight"))}
    )
    missed = counted.filter("weight = 0").groupBy(*POSITION).agg(F.sum("missed").alias("missed"))
    return corrected.join(missed, POSITION).select(
        *POSITION,
        "insuranceId",
        (F.col("prior_messages") - F.col("missed")).alias("first_prior_messages"),
        "prior_messages",
        "prior_incidents",
        "prior_max_premium",
        "corrected_at",
    )


def history_late_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """History rows that the stream had to correct after a late message, with the first and the final facts."""
    messages = valid(spark, base_dir).select(*POSITION, "timestamp", "insuranceId", "hasIncident", "premium")
    return late_corrections(with_arrival(messages, read_table(spark, base_dir, "topic_batches")))


def release_lag_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long each pricing release took to reach the stream, and what it priced there.

    One stream goes through the whole topic and uses for each batch of the log the release
    that was in force when that batch started.
    """
    job = ReleaseUsageStream(base_dir, run_dir(spark, "release_usage"))
    query = job.start(spark, read_topic_stream(spark, base_dir))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return job.report(spark)


def premium_true_up(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages charged by another release than the one in force when they were made, with the difference."""
    messages = valid(spark, base_dir).select(*POSITION, "timestamp", *RECORD_COLUMNS)
    arrived = with_arrival(messages, read_table(spark, base_dir, "topic_batches"))
    record = [F.col(f"record.{c}").alias(c) for c in RECORD_COLUMNS]
    charged = priced_as_published(spark, base_dir, arrived.withColumn("record", F.struct(*RECORD_COLUMNS)), at="started_at")
    again = charged.select(
        *POSITION, "timestamp", *record, F.col("premium").alias("charged"), F.col("release_seq").alias("charged_seq")
    )
    due = priced_as_published(spark, base_dir, again)
    return due.filter(~F.col("charged").eqNullSafe(F.col("premium"))).select(
        *POSITION,
        "insuranceId",
        "charged_seq",
        F.col("release_seq").alias("due_seq"),
        "charged",
        F.col("premium").alias("due"),
        (F.col("premium") - F.col("charged")).alias("difference"),
    )


# Reference SQL for the jobs above (DuckDB, tables as views).

_ARRIVED_CTE = """
arrived AS (
  SELECT m.*, (SELECT min(b.started_at) FROM topic_batches b
               WHERE b.topic = m.topic AND b."partition" = m."partition" AND m."offset" BETWEEN b.first_offset AND b.last_offset) AS started_at
  FROM valid_msg m
)"""

HISTORY_LATE_POLICY_SQL = with_ctes(PARSED_MESSAGES_CTE, _ARRIVED_CTE) + """
SELECT a.topic, a."partition", a."offset", a.insuranceId,
       count(*) FILTER (WHERE e.started_at <= a.started_at) AS first_prior_messages,
       count(*) AS prior_messages, count(*) FILTER (WHERE e.hasIncident) AS prior_incidents,
       max(e.premium) AS prior_max_premium, max(e.started_at) AS corrected_at
FROM arrived a JOIN arrived e ON e.insuranceId = a.insuranceId
  AND (e."timestamp", e."partition", e."offset") < (a."timestamp", a."partition", a."offset")
WHERE a.started_at IS NOT NULL AND e.started_at IS NOT NULL
GROUP BY a.topic, a."partition", a."offset", a.insuranceId, a.started_at
HAVING max(e.started_at) > a.started_at
"""

# Messages priced by the release in force when their batch started, and when they were made.
_DUE = with_ctes(PARSED_MESSAGES_CTE, AS_PUBLISHED_CTE)
_CHARGED = with_ctes(
    PARSED_MESSAGES_CTE, _ARRIVED_CTE, AS_PUBLISHED_CTE.replace("valid_msg v", "arrived v").replace('v."timestamp"', "v.started_at")
)

RELEASE_LAG_REPORT_SQL = f"""
SELECT r.seq, r.version, r.published_at, u.first_used_at,
       epoch_us(u.first_used_at - r.published_at) / 1e6 AS lag_seconds,
       coalesce(u.messages, 0) AS messages, coalesce(u.results, 0) AS results
FROM (SELECT DISTINCT seq, version, published_at FROM rule_releases WHERE ruleset = 'pricing') r
LEFT JOIN ({_CHARGED}
  SELECT release_seq, min(started_at) AS first_used_at, count(*) AS messages, count(*) FILTER (WHERE final > 0) AS results
  FROM q GROUP BY 1
) u ON u.release_seq = r.seq
"""

PREMIUM_TRUE_UP_SQL = f"""
SELECT topic, "partition", "offset", c.insuranceId, c.release_seq AS charged_seq, d.release_seq AS due_seq,
       c.final AS charged, d.final AS due, d.final - c.final AS difference
FROM ({_CHARGED} SELECT * FROM q) c JOIN ({_DUE} SELECT * FROM q) d USING (topic, "partition", "offset")
WHERE c.final IS DISTINCT FROM d.final
"""
