"""Inputs shared by the jobs: parsed messages and the rule sets in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.operators import rulesets as rs
from rulestream.operators.routing import keep
from rulestream.operators.rules import apply_rules
from rulestream.sources.tables import parsed_topic, read_table

PRICING = "pricing"
CLEANUP = "cleanup"
SURCHARGE = "surcharge"

POSITION = ["topic", "partition", "offset"]


def parsed(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_topic(spark, base_dir)


def valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed(spark, base_dir).filter("valid")


def effective(spark: SparkSession, base_dir: str, name: str = PRICING) -> rs.RuleSet:
    return rs.effective_ruleset(spark, base_dir, name)


def version(spark: SparkSession, base_dir: str, name: str, number: int) -> rs.RuleSet:
    return rs.load_ruleset(read_table(spark, base_dir, "rulebook"), name, number)


def priced(spark: SparkSession, base_dir: str, ruleset: rs.RuleSet | None = None) -> DataFrame:
    """Every valid message priced by ``ruleset`` (the effective pricing release by default)."""
    ruleset = ruleset or effective(spark, base_dir)
    return apply_rules(valid(spark, base_dir), ruleset)


def priced_as_published(
    spark: SparkSession, rules_dir: str, messages: DataFrame, name: str = PRICING, at: str = "timestamp"
) -> DataFrame:
    """Price each message with the release of ``name`` in force at its own timestamp.

    ``at`` names another column to take the time from, such as the start of its batch.

    The release timeline (one row per interval, bounded by the release log) is
    broadcast and matched on the message time; every version that was ever in
    force is compiled once and applied only to its own rows, all in one pass.
    Messages from before the first valid release are left out. Adds
    ``release_seq``, ``rule_version`` and ``fired_rules``.
    """
    validated = rs.validated_releases(spark, rules_dir)
    timeline = rs.release_timeline(validated, read_table(spark, rules_dir, "rule_releases")).filter(F.col("ruleset") == name)
    spans = timeline.select("version").distinct().collect()  # bounded by the release log
    m = messages.alias("m").join(
        F.broadcast(timeline.select("seq", "version", "valid_from", "valid_to").alias("t")),
        (F.col(f"m.{at}") >= F.col("t.valid_from"))
        & (F.col("t.valid_to").isNull() | (F.col(f"m.{at}") < F.col("t.valid_to"))),
    ).select("m.*", F.col("t.seq").alias("release_seq"), F.col("t.version").alias("rule_version"))
    return priced_by_version(spark, rules_dir, m, name, sorted(r["version"] for r in spans))


def priced_by_version(spark: SparkSession, rules_dir: str, records: DataFrame, name: str, versions: list[int]) -> DataFrame:
    """Apply to each record the version of ``name`` that its ``rule_version`` says, all in one pass."""
    rulebook, parts = read_table(spark, rules_dir, "rulebook"), []
    for v in versions:
        ruleset = rs.load_ruleset(rulebook, name, v)
        records = apply_rules(records, ruleset, fired_col=f"__fired_v{v}", version_col=None, guard=F.col("rule_version") == v)
        parts.append(F.col(f"__fired_v{v}"))
    fired = F.concat(*parts) if parts else F.array().cast("array<string>")
    return records.withColumn("fired_rules", fired).drop(*[c for c in records.columns if c.startswith("__fired_v")])


def positive(df: DataFrame) -> DataFrame:
    """Rows left with a positive premium; NaN counts as positive."""
    return keep(df)


def results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main job's result rows: valid messages priced above zero."""
    return positive(priced(spark, base_dir))


def not_nan(col: str = "premium"):
    return F.when(~F.isnan(F.col(col)), F.col(col))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) that states independently what the jobs compute.
# Tables are views named after the input tables. Times are read in UTC.
# ---------------------------------------------------------------------------

# Parsed and validated topic messages, written with DuckDB's JSON functions.
PARSED_MESSAGES_CTE = """
msg AS (
  SELECT topic, "partition", "offset", "timestamp", key,
         CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw
  FROM policy_topic
), shaped AS (
  SELECT *,
         (raw IS NULL OR trim(raw, ' ' || chr(9) || chr(10) || chr(13)) = '') AS blank,
         coalesce(json_type(CASE WHEN json_valid(raw) THEN raw END) = 'OBJECT', false) AS obj
  FROM msg
), objs AS (
  SELECT *, CASE WHEN obj THEN raw END AS oraw FROM shaped
), kinds AS (
  SELECT *,
         json_type(oraw, '$.name') AS k_name,
         json_type(oraw, '$.age') AS k_age,
         json_type(oraw, '$.hasIncident') AS k_inc,
         json_type(oraw, '$.address') AS k_addr,
         json_type(oraw, '$.insuranceId') AS k_id,
         json_type(oraw, '$.premium') AS k_prem
  FROM objs
), fields AS (
  SELECT *,
         CASE WHEN k_name = 'VARCHAR' THEN json_extract_string(oraw, '$.name') END AS name,
         CASE WHEN k_age IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(oraw, '$.age') AS BIGINT) END AS age,
         CASE WHEN k_inc = 'BOOLEAN' THEN CAST(json_extract_string(oraw, '$.hasIncident') AS BOOLEAN) END AS hasIncident,
         CASE WHEN k_addr = 'VARCHAR' THEN json_extract_string(oraw, '$.address') END AS address,
         CASE WHEN k_id IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(oraw, '$.insuranceId') AS BIGINT) END AS insuranceId,
         CASE WHEN k_prem IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') THEN CAST(json_extract_string(oraw, '$.premium') AS DOUBLE)
              WHEN k_prem = 'VARCHAR' AND json_extract_string(oraw, '$.premium') = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS premium
  FROM kinds
), checked AS (
  SELECT *,
         CASE WHEN blank THEN 'empty'
              WHEN NOT obj THEN 'not_object'
              WHEN k_id IS NULL OR k_id = 'NULL' THEN 'missing'
              WHEN insuranceId IS NULL THEN 'wrong_type'
              WHEN k_age IS NULL OR k_age = 'NULL' THEN 'missing'
              WHEN age IS NULL THEN 'wrong_type'
              WHEN k_inc IS NULL OR k_inc = 'NULL' THEN 'missing'
              WHEN hasIncident IS NULL THEN 'wrong_type'
              WHEN k_prem IS NULL OR k_prem = 'NULL' THEN 'missing'
              WHEN premium IS NULL THEN 'wrong_type' END AS reason,
         CASE WHEN blank OR NOT obj THEN NULL
              WHEN insuranceId IS NULL THEN 'insuranceId'
              WHEN age IS NULL THEN 'age'
              WHEN hasIncident IS NULL THEN 'hasIncident'
              WHEN premium IS NULL THEN 'premium' END AS field
  FROM fields
), parsed AS (
  SELECT topic, "partition", "offset", "timestamp", key, raw, name, age, hasIncident, address, insuranceId, premium,
         reason, field, reason IS NULL AS valid
  FROM checked
), valid_msg AS (
  SELECT * FROM parsed WHERE valid
)"""

# Pricing version 4, the release in force in the shipped rule tables, fired in
# one pass: base_adult, base_young (priority 30), incident_load (20), ceiling (10).
PRICED_V4_CTE = """
cond AS (
  SELECT *, coalesce(age BETWEEN 26 AND 64, false) AS m1, coalesce(age BETWEEN 18 AND 25, false) AS m2,
         coalesce(hasIncident, false) AS m3, coalesce(premium > 1100, false) AS m4
  FROM valid_msg
), priced AS (
  SELECT * EXCLUDE (premium, p1, p2, p3, m1, m2, m3, m4),
         CASE WHEN m4 THEN 1100.0 ELSE p3 END AS premium,
         list_filter([CASE WHEN m1 THEN 'base_adult' END, CASE WHEN m2 THEN 'base_young' END,
                      CASE WHEN m3 THEN 'incident_load' END, CASE WHEN m4 THEN 'ceiling' END], lambda x: x IS NOT NULL) AS fired_rules,
         4 AS rule_version
  FROM (
    SELECT *, CASE WHEN m3 THEN p2 * 1.5 ELSE p2 END AS p3
    FROM (SELECT *, CASE WHEN m2 THEN 840.0 ELSE p1 END AS p2
          FROM (SELECT *, CASE WHEN m1 THEN 510.0 ELSE premium END AS p1 FROM cond))
  )
), results AS (
  SELECT * FROM priced WHERE premium > 0
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"
