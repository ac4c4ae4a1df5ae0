"""Per-policy history over event time: prior facts, rolling counts, sessions and bursts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.functions.records import region_code
from rulestream.functions.time import DAY_MICROS, MINUTE_MICROS, utc_day
from rulestream.operators.ordered import HOUR_MICROS, hour_bucket, neighbours, prefix_aggregates, with_bucket
from rulestream.plans.common import PARSED_MESSAGES_CTE, POSITION, valid, with_ctes

ORDER = ["timestamp", "partition", "offset"]


def fact_history(messages: DataFrame) -> DataFrame:
    """Each message with counts and the greatest premium of its policy's earlier messages."""
    return prefix_aggregates(
        with_bucket(messages, "hour", hour_bucket(), write=True),
        ["insuranceId"],
        ORDER,
        "hour",
        {
            "prior_messages": ("count", F.lit(1)),
            "prior_incidents": ("count", F.when(F.col("hasIncident"), 1)),
            "prior_max_premium": ("max", F.col("premium")),
        },
    )


def keyed_fact_history(spark: SparkSession, base_dir: str) -> DataFrame:
    h = fact_history(valid(spark, base_dir).select(*POSITION, "timestamp", "insuranceId", "hasIncident", "premium"))
    return h.select(*POSITION, "insuranceId", "prior_messages", "prior_incidents", "prior_max_premium")


def repeat_incident_flag(spark: SparkSession, base_dir: str, threshold: int = 3) -> DataFrame:
    """Valid messages whose policy already reported at least three incidents in earlier messages."""
    h = keyed_fact_history(spark, base_dir)
    return h.filter(F.col("prior_incidents") >= threshold).select(*POSITION, "insuranceId", "prior_incidents")


def rolling_incidents(messages: DataFrame, days: int = 30) -> DataFrame:
    """Per message, the policy's incident messages in [t - days, t).

    Each message asks two prefix counts, "incidents before t" and "incidents
    before t - days", whose difference is the answer. The questions and the
    incidents are sorted together per policy (questions first at equal times),
    so this is one two-level running sum with no range join.
    """
    span = days * DAY_MICROS
    m = messages.select(*POSITION, "insuranceId", "hasIncident", F.unix_micros("timestamp").alias("t"))
    incidents = m.filter(F.col("hasIncident")).select(
        "insuranceId", "t", F.lit(1).alias("kind"), F.lit(1).alias("w"),
        *[F.lit(None).cast(m.schema[c].dataType).alias(c) for c in POSITION], F.lit(0).alias("sign"),
    )
    asks = m.select(
        "insuranceId", F.explode(F.array(
            F.struct(F.col("t").alias("t"), F.lit(1).alias("sign")),
            F.struct((F.col("t") - F.lit(span)).alias("t"), F.lit(-1).alias("sign")),
        )).alias("a"), *POSITION,
    ).select("insuranceId", F.col("a.t").alias("t"), F.lit(0).alias("kind"), F.lit(0).alias("w"), *POSITION, F.col("a.sign").alias("sign"))
    events = incidents.unionByName(asks)
    counted = prefix_aggregates(
        with_bucket(events, "hour", F.floor(F.col("t") / F.lit(HOUR_MICROS)), write=True),
        ["insuranceId"],
        ["t", "kind"],
        "hour",
        {"before": ("sum", F.col("w"))},
    )
    return (
        counted.filter(F.col("kind") == 0)
        .groupBy(*POSITION, "insuranceId")
        .agg(F.sum(F.col("sign") * F.col("before")).cast("bigint").alias("incidents_30d"))
    )


def rolling_incident_30d(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each valid message, the policy's incident messages in the thirty days of event time before it."""
    return rolling_incidents(valid(spark, base_dir))


def incident_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("insuranceId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("hasIncident"), 1)).alias("incidents"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


def incident_counts_per_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    return incident_counts(valid(spark, base_dir))


def incident_bursts(messages: DataFrame, threshold: int = 3) -> DataFrame:
    g = messages.filter(F.col("hasIncident")).groupBy("insuranceId", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("incidents"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )
    return g.filter(F.col("incidents") >= threshold)


def incident_burst_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return incident_bursts(valid(spark, base_dir))


def sessions(messages: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each policy's messages split by at least ``gap_minutes`` of silence."""
    gap = gap_minutes * MINUTE_MICROS
    m = with_bucket(messages.select("insuranceId", "timestamp", "partition", "offset", "hasIncident"), "hour", hour_bucket(), write=True)
    n = neighbours(m, ["insuranceId"], ORDER, "hour", ["timestamp"])
    starts = n.withColumn(
        "__start",
        ~F.col("has_prev") | (F.unix_micros("timestamp") - F.unix_micros("prev_timestamp") >= gap),
    )
    numbered = prefix_aggregates(
        starts, ["insuranceId"], ORDER, "hour", {"before": ("count", F.when(F.col("__start"), 1))}
    ).withColumn("session_no", F.col("before") + F.when(F.col("__start"), 1).otherwise(0))
    return numbered.groupBy("insuranceId", "session_no").agg(
        F.min("timestamp").alias("session_start"),
        F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("hasIncident"), 1)).alias("incidents"),
    ).drop("session_no")


def quote_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each policy's valid messages grouped into sessions split by at least thirty minutes of silence."""
    return sessions(valid(spark, base_dir))


def daily_incident_rate_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily incident rate of valid messages per region code."""
    v = valid(spark, base_dir)
    g = v.groupBy(utc_day(F.col("timestamp")).alias("day"), region_code(F.col("address")).alias("region")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("hasIncident"), 1)).alias("incidents")
    )
    return g.withColumn("rate", F.col("incidents") / F.col("messages"))


# Reference SQL for the reports above (DuckDB, tables as views).
_VALID = with_ctes(PARSED_MESSAGES_CTE)

KEYED_FACT_HISTORY_SQL = _VALID + """
SELECT topic, "partition", "offset", insuranceId,
       count(*) OVER w AS prior_messages,
       count(*) FILTER (WHERE hasIncident) OVER w AS prior_incidents,
       max(premium) OVER w AS prior_max_premium
FROM valid_msg
WINDOW w AS (PARTITION BY insuranceId ORDER BY "timestamp", "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""

REPEAT_INCIDENT_FLAG_SQL = _VALID + """
SELECT * FROM (
  SELECT topic, "partition", "offset", insuranceId,
         count(*) FILTER (WHERE hasIncident) OVER (PARTITION BY insuranceId ORDER BY "timestamp", "partition", "offset"
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_incidents
  FROM valid_msg
) WHERE prior_incidents >= 3
"""

ROLLING_INCIDENT_30D_SQL = _VALID + """
SELECT m.topic, m."partition", m."offset", m.insuranceId,
       (SELECT count(*) FROM valid_msg i
        WHERE i.insuranceId = m.insuranceId AND i.hasIncident
          AND i."timestamp" >= m."timestamp" - INTERVAL 30 DAY AND i."timestamp" < m."timestamp") AS incidents_30d
FROM valid_msg m
"""

INCIDENT_COUNTS_PER_POLICY_SQL = _VALID + """
SELECT insuranceId, count(*) AS messages, count(*) FILTER (WHERE hasIncident) AS incidents,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM valid_msg GROUP BY 1
"""

INCIDENT_BURST_ALERTS_SQL = _VALID + """
SELECT insuranceId, CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS day, count(*) AS incidents,
       min("timestamp") AS first_at, max("timestamp") AS last_at
FROM valid_msg WHERE hasIncident GROUP BY 1, 2 HAVING count(*) >= 3
"""

QUOTE_SESSIONS_SQL = _VALID + """
, g AS (
  SELECT insuranceId, "timestamp", hasIncident,
         CASE WHEN lag("timestamp") OVER w IS NULL
                OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) >= 1800000000 THEN 1 ELSE 0 END AS start
  FROM valid_msg WINDOW w AS (PARTITION BY insuranceId ORDER BY "timestamp", "partition", "offset")
), s AS (
  SELECT *, sum(start) OVER (PARTITION BY insuranceId ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT insuranceId, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS messages,
       count(*) FILTER (WHERE hasIncident) AS incidents
FROM s GROUP BY insuranceId, sid
"""

DAILY_INCIDENT_RATE_BY_REGION_SQL = _VALID + """
SELECT CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS day,
       CASE WHEN length(trim(address, ' ' || chr(9) || chr(10) || chr(13))) >= 2
            THEN upper(right(trim(address, ' ' || chr(9) || chr(10) || chr(13)), 2)) END AS region,
       count(*) AS messages, count(*) FILTER (WHERE hasIncident) AS incidents,
       (count(*) FILTER (WHERE hasIncident))::DOUBLE / count(*) AS rate
FROM valid_msg GROUP BY 1, 2
"""

UNANSWERED_INCIDENTS_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, followed AS (
  SELECT *, lead("timestamp") OVER (PARTITION BY insuranceId ORDER BY "timestamp", "partition", "offset") AS next_at FROM valid_msg
)
SELECT topic, "partition", "offset", insuranceId, "timestamp" AS incident_at, "timestamp" + INTERVAL 168 HOUR AS alert_at, next_at AS answered_at
FROM followed
WHERE hasIncident AND (next_at IS NULL OR next_at >= "timestamp" + INTERVAL 168 HOUR)
  AND "timestamp" + INTERVAL 168 HOUR <= (SELECT max("timestamp") FROM policy_topic)
"""
