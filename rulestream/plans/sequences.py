"""Patterns in the order of a policy's messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.operators.ordered import hour_bucket, prefix_aggregates, with_bucket
from rulestream.plans.common import PARSED_MESSAGES_CTE, POSITION, valid, with_ctes
from rulestream.plans.history import ORDER


def denied_incidents(messages: DataFrame) -> DataFrame:
    """Sequences of an incident, one or more denials and another incident, sharing no message.

    Going through a policy's messages, an automaton waits for an incident, then for denials,
    then for the incident that completes the sequence, and starts again after it. Two
    incidents in a row leave it in the same state wherever it was before: the second may
    open a sequence. From such a point on, incidents that follow denials complete and open
    sequences in turn. So the state at any message follows from counts since the last such
    point, and these come from running counts and maxima that are worked out hour by hour
    and combined. No policy's messages have to meet in one task.
    """
    m = messages.select(*POSITION, "timestamp", "insuranceId", "hasIncident")

    def before(df: DataFrame, **aggs: tuple) -> DataFrame:
        return prefix_aggregates(df, ["insuranceId"], ORDER, "hour", aggs)

    counted = before(
        with_bucket(m, "hour", hour_bucket(), write=True),
        incidents=("count", F.when(F.col("hasIncident"), 1)),
        all_denials=("count", F.when(~F.col("hasIncident"), 1)),
        started_at=("max", F.when(F.col("hasIncident"), F.col("timestamp"))),
    )
    reports = before(counted.filter("hasIncident"), known_denials=("max", F.col("all_denials")))
    reports = reports.withColumn("denials", F.col("all_denials") - F.col("known_denials"))
    opens = F.col("denials").isNull() | (F.col("denials") == 0)
    reports = before(reports.withColumn("opening", F.when(opens, F.col("incidents"))), last_opening=("max", F.col("opening")))
    turn = F.col("incidents") - F.greatest("opening", "last_opening")
    complete = before(reports.filter(turn % 2 == 1), sequences=("count", F.lit(1)))
    return complete.select(
        *POSITION,
        "insuranceId",
        (F.col("sequences") + 1).alias("sequence"),
        "started_at",
        F.col("timestamp").alias("ended_at"),
        "denials",
    )


def incident_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies that report an incident, deny it and report one again, a sign of tampered applications."""
    return denied_incidents(valid(spark, base_dir))


# Reference SQL (DuckDB, tables as views): each policy's messages as a text of 1 and 0, where a
# regular expression finds the sequences; the text before each gives its place.
INCIDENT_SEQUENCES_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY insuranceId ORDER BY "timestamp", "partition", "offset") AS n FROM valid_msg
), texts AS (
  SELECT insuranceId, string_agg(CASE WHEN hasIncident THEN '1' ELSE '0' END, '' ORDER BY n) AS bits FROM numbered GROUP BY 1
), marked AS (
  SELECT insuranceId, string_split(regexp_replace(bits, '1(0+)1', 'a\\1b', 'g'), '') AS marks FROM texts
), ends AS (
  SELECT insuranceId, unnest(marks) AS mark, generate_subscripts(marks, 1) AS n FROM marked
), pairs AS (
  SELECT insuranceId, mark, n, lag(n) OVER (PARTITION BY insuranceId ORDER BY n) AS first_n FROM ends WHERE mark IN ('a', 'b')
)
SELECT e.topic, e."partition", e."offset", p.insuranceId,
       row_number() OVER (PARTITION BY p.insuranceId ORDER BY p.n) AS sequence,
       s."timestamp" AS started_at, e."timestamp" AS ended_at, p.n - p.first_n - 1 AS denials
FROM pairs p JOIN numbered e ON e.insuranceId = p.insuranceId AND e.n = p.n
JOIN numbered s ON s.insuranceId = p.insuranceId AND s.n = p.first_n
WHERE p.mark = 'b'
"""
