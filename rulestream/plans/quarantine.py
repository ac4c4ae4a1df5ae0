"""A second chance for quarantined messages, once their producers have sent them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.functions.records import decode_payload, parse_record_columns
from rulestream.operators.rules import apply_rules
from rulestream.plans.common import PARSED_MESSAGES_CTE, POSITION, PRICED_V4_CTE, effective, parsed, with_ctes
from rulestream.schema import RECORD_COLUMNS
from rulestream.session import job_dir
from rulestream.sources.published import insert_new
from rulestream.sources.tables import read_table
from rulestream.streaming.sinks import document_key


def retried(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every quarantined message with the record that its newest resent value gives."""
    bad = parsed(spark, base_dir).filter(~F.col("valid")).select(*POSITION, F.col("reason").alias("old_reason"))
    newest = F.max_by(F.struct("value"), F.struct("resent_at", "value")).alias("fix")
    fixes = read_table(spark, base_dir, "message_resends").groupBy(*POSITION).agg(newest)
    both = bad.join(fixes, POSITION, "left").withColumn("text", decode_payload(F.col("fix.value")))
    return apply_rules(parse_record_columns(both, "text"), effective(spark, base_dir), guard=F.col("valid"))


def quarantine_reprocess(spark: SparkSession, base_dir: str, results_dir: str | None = None) -> DataFrame:
    """What became of each quarantined message after its producer sent it again.

    Recovered records with a positive premium are added to the result table at
    ``results_dir`` under the key of the original message. A rerun adds only what is not
    there yet, such as messages resent since.
    """
    messages = retried(spark, base_dir)
    recovered = messages.filter(F.col("valid") & (F.col("premium") > 0)).select(
        document_key(*POSITION).alias("_id"), *POSITION, *RECORD_COLUMNS, "fired_rules", "rule_version"
    )
    insert_new(recovered, results_dir or job_dir(spark, "recovered_results", base_dir), "_id")
    outcome = F.when(F.col("fix").isNull(), "no_fix").when(F.col("valid"), "recovered").otherwise("still_invalid")
    return messages.select(
        *POSITION,
        F.col("old_reason").alias("reason"),
        outcome.alias("outcome"),
        F.when(outcome == "still_invalid", F.col("reason")).alias("new_reason"),
        F.when(F.col("valid"), F.col("premium")).alias("premium"),
    )


def quarantine_outcomes(report: DataFrame) -> DataFrame:
    """The number of messages for each reason and outcome of ``quarantine_reprocess``."""
    return report.groupBy("reason", "outcome").agg(F.count(F.lit(1)).alias("messages"))


# Reference SQL (DuckDB, tables as views): the resent values take the place of the topic.
_FIXES = with_ctes(PARSED_MESSAGES_CTE.replace("FROM policy_topic", """FROM (
    SELECT topic, "partition", "offset", resent_at AS "timestamp", NULL AS key, value FROM message_resends
    QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY resent_at DESC, value DESC NULLS LAST) = 1
  )"""), PRICED_V4_CTE)

QUARANTINE_REPROCESS_SQL = f"""
SELECT topic, "partition", "offset", bad.reason,
       CASE WHEN fix.valid IS NULL THEN 'no_fix' WHEN fix.valid THEN 'recovered' ELSE 'still_invalid' END AS outcome,
       fix.reason AS new_reason, fix.premium
FROM ({with_ctes(PARSED_MESSAGES_CTE)} SELECT * FROM parsed WHERE NOT valid) bad
LEFT JOIN ({_FIXES}
  SELECT p.topic, p."partition", p."offset", p.valid, p.reason, r.premium
  FROM parsed p LEFT JOIN priced r ON r.topic = p.topic AND r."partition" = p."partition" AND r."offset" = p."offset"
) fix USING (topic, "partition", "offset")
"""
