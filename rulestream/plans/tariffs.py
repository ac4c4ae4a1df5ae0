"""Pricing by a large decision table made from the policy register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.functions.records import region_code
from rulestream.functions.time import DAY_MICROS
from rulestream.operators.decision_tables import CELL, covered_rules, first_rules, numbered_rules, rule_cells
from rulestream.plans.common import PARSED_MESSAGES_CTE, POSITION, valid, with_ctes
from rulestream.sources.tables import read_table

AGE_MARGIN = 2
DAYS_VALID = 365
RULE = ["insuranceId", "updated_at", "age", "hasIncident", "region", "premium"]
POLICIES_PER_BUCKET = 100_000


def register_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """One rule for each priced register row: people of about this age, with the same incident
    answer and region, pay this premium for a year. Missing values match everyone."""
    book = read_table(spark, base_dir, "policy_book").filter((F.col("premium") > 0) & ~F.isnan("premium"))
    rules = book.withColumn("region", region_code(F.col("address"))).select(*RULE).distinct()
    since = F.unix_micros("updated_at")
    rules = rules.withColumn("since", since).withColumn("until", since + DAYS_VALID * DAY_MICROS)
    return numbered_rules(rules, RULE, F.floor(F.col("insuranceId") / POLICIES_PER_BUCKET))


def decision_table_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price each valid message by the first rule of the register's decision table that matches it."""
    rules = register_rules(spark, base_dir)
    cells, values = rule_cells(rules, AGE_MARGIN)
    table = first_rules(cells).join(rules.select("rule_no", F.col("premium").alias("rule_premium")), "rule_no")
    m = valid(spark, base_dir).select(*POSITION, "timestamp", "age", "hasIncident", region_code(F.col("address")).alias("region"), "premium")
    m = m.select("*", *values.record_cell(F.col("age"), F.col("hasIncident"), F.col("region")), F.unix_micros("timestamp").alias("at"))
    same_cell = [F.col(f"m.{c}") == F.col(f"t.{c}") for c in CELL]
    in_time = (F.col("m.at") >= F.col("t.since")) & (F.col("m.at") < F.col("t.until"))
    found = m.alias("m").join(table.alias("t"), [*same_cell, in_time], "left")
    premium = F.when(F.col("rule_no").isNotNull(), F.col("rule_premium")).otherwise(F.col("premium"))
    return found.select(*[f"m.{c}" for c in POSITION], "rule_no", premium.alias("premium"))


def shadowed_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules of the register's decision table that can never apply, as earlier ones together cover them."""
    rules = register_rules(spark, base_dir)
    covered = covered_rules(rule_cells(rules, AGE_MARGIN)[0])
    return covered.join(rules, "rule_no").select("rule_no", "insuranceId", "updated_at", "premium", "covered_by")


# Reference SQL (DuckDB, tables as views): every message is compared with every rule.
DECISION_TABLE_MATCH_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, coded AS (
  SELECT *, trim(address, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM policy_book WHERE premium > 0 AND NOT isnan(premium)
), distinct_rules AS (
  SELECT DISTINCT insuranceId, updated_at, age, hasIncident, CASE WHEN length(t) >= 2 THEN upper(right(t, 2)) END AS region, premium FROM coded
), rules AS (
  SELECT *, row_number() OVER (ORDER BY insuranceId NULLS FIRST, updated_at NULLS FIRST, age NULLS FIRST, hasIncident NULLS FIRST,
                               region NULLS FIRST, premium NULLS FIRST) AS rule_no
  FROM distinct_rules
), located AS (
  SELECT *, trim(address, ' ' || chr(9) || chr(10) || chr(13)) AS t FROM valid_msg
), matches AS (
  SELECT m.topic, m."partition", m."offset", min(r.rule_no) AS rule_no
  FROM located m JOIN rules r ON (r.age IS NULL OR abs(m.age - r.age) <= 2) AND (r.hasIncident IS NULL OR r.hasIncident = m.hasIncident)
    AND (r.region IS NULL OR (length(m.t) >= 2 AND r.region = upper(right(m.t, 2))))
    AND m."timestamp" >= r.updated_at AND m."timestamp" < r.updated_at + INTERVAL 365 DAY
  GROUP BY ALL
)
SELECT m.topic, m."partition", m."offset", f.rule_no, CASE WHEN f.rule_no IS NULL THEN m.premium ELSE r.premium END AS premium
FROM valid_msg m LEFT JOIN matches f ON f.topic = m.topic AND f."partition" = m."partition" AND f."offset" = m."offset"
LEFT JOIN rules r ON r.rule_no = f.rule_no
"""
