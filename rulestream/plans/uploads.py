"""Jobs over agent upload files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.operators.ordered import hour_bucket, prefix_aggregates, with_bucket
from rulestream.operators.rules import apply_rules
from rulestream.plans.common import PARSED_MESSAGES_CTE, PRICING, effective, positive, valid
from rulestream.session import run_dir
from rulestream.sources.tables import read_table
from rulestream.sources.uploads import upload_records, upload_status, valid_element_count


def upload_file_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every uploaded file with its status and record counts."""
    u = upload_status(read_table(spark, base_dir, "policy_uploads"))
    return u.select(
        "file_path",
        "uploaded_at",
        "status",
        F.size("elements").cast("bigint").alias("records"),
        F.when(F.col("elements").isNotNull(), valid_element_count(F.col("elements"))).cast("bigint").alias("valid_records"),
    ).withColumn("records", F.when(F.col("valid_records").isNotNull(), F.col("records")))


def upload_rules_to_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate and price the records of the latest accepted uploads and write the priced records.

    Writes three folders: ``rejected_files`` (paths whose latest upload is not
    one JSON array or is tied), ``quarantine`` (invalid records with path and
    position) and ``results``.
    """
    out_dir = out_dir or run_dir(spark, "upload_pricing")
    uploads = read_table(spark, base_dir, "policy_uploads")
    status = upload_status(uploads)
    status.filter(F.col("status") == "rejected").select("file_path", "uploaded_at").write.mode("errorifexists").parquet(
        f"{out_dir}/rejected_files"
    )
    records = upload_records(uploads)
    records.filter(~F.col("valid")).select("file_path", "position", "reason", "field").write.mode("errorifexists").parquet(
        f"{out_dir}/quarantine"
    )
    ruleset = effective(spark, base_dir, PRICING)
    priced = positive(apply_rules(records.filter("valid"), ruleset)).select(
        "file_path", "position", "name", "age", "hasIncident", "address", "insuranceId", "premium", "fired_rules", "rule_version"
    )
    priced.write.mode("errorifexists").parquet(f"{out_dir}/results")
    return spark.read.parquet(f"{out_dir}/results")


def channel_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uploaded records whose policy told the topic the opposite about incidents within a day.

    Each record asks for the messages counted up to the end of its two days and up to
    their start. Both answers are running counts over the policy's messages, so no record meets
    single messages, however many a policy sends.
    """
    records = upload_records(read_table(spark, base_dir, "policy_uploads")).where("valid")
    records = records.select("file_path", "position", "uploaded_at", "insuranceId", "hasIncident")
    # at equal times the start comes before messages and the end after them
    bounds = records.select("*", F.explode(F.array(F.lit(-1), F.lit(1))).alias("side"))
    bounds = bounds.withColumn("at", F.expr("uploaded_at + side * interval 24 hours"))
    messages = valid(spark, base_dir).select("insuranceId", "hasIncident", F.lit(0).alias("side"), F.col("timestamp").alias("at"))
    rows = with_bucket(messages.unionByName(bounds, allowMissingColumns=True), "hour", hour_bucket("at"), write=True)
    message = F.col("side") == 0
    sums = {"sent": ("sum", message.cast("long")), "reported": ("sum", (message & F.col("hasIncident")).cast("long"))}
    counted = prefix_aggregates(rows, ["insuranceId"], ["at", "side"], "hour", sums).where("side != 0")
    near = counted.groupBy(*records.columns).agg(
        F.sum(F.col("side") * F.col("sent")).alias("messages"), F.sum(F.col("side") * F.col("reported")).alias("incidents")
    )
    conflicting = F.when(F.col("hasIncident"), F.col("messages") - F.col("incidents")).otherwise(F.col("incidents"))
    return near.withColumn("conflicting", conflicting).where("conflicting > 0").drop("incidents")


# Reference SQL (DuckDB): bodies that are exactly one JSON array after dropping
# one byte-order mark and surrounding white space, and their valid elements.
_UPLOAD_ELEMENTS_CTE = """
ranked AS (
  SELECT *, row_number() OVER () AS rid, max(uploaded_at) OVER (PARTITION BY file_path) AS newest,
         count(*) OVER (PARTITION BY file_path, uploaded_at) AS same_time
  FROM policy_uploads
), bodies AS (
  SELECT *, trim(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END,
                 ' ' || chr(9) || chr(10) || chr(13)) AS txt
  FROM ranked
), arrays AS (
  -- DuckDB accepts trailing commas, which strict JSON does not.
  SELECT *, CASE WHEN starts_with(txt, '[') AND json_valid(txt) AND NOT regexp_matches(txt, ',\\s*[\\]}]')
                      AND json_type(CASE WHEN json_valid(txt) THEN txt END) = 'ARRAY'
                 THEN txt END AS arr
  FROM bodies
), elements AS (
  SELECT rid, file_path, uploaded_at, newest, same_time, unnest(CAST(json_extract(arr, '$[*]') AS VARCHAR[])) AS e
  FROM arrays WHERE arr IS NOT NULL
), checked AS (
  SELECT *, json_type(e) = 'OBJECT'
         AND json_type(e, '$.age') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.age') AS BIGINT) IS NOT NULL
         AND json_type(e, '$.insuranceId') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(e, '$.insuranceId') AS BIGINT) IS NOT NULL
         AND json_type(e, '$.hasIncident') = 'BOOLEAN'
         AND (json_type(e, '$.premium') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
              OR (json_type(e, '$.premium') = 'VARCHAR' AND json_extract_string(e, '$.premium') = 'NaN')) AS ok
  FROM elements
)"""

REFERENCE_MEMORY_COUNT_SQL = "WITH " + _UPLOAD_ELEMENTS_CTE + """
SELECT count(*) AS records, count(*) FILTER (WHERE coalesce(ok, false)) AS valid_records
FROM checked WHERE uploaded_at = newest AND same_time = 1
"""

UPLOAD_FILE_AUDIT_SQL = "WITH " + _UPLOAD_ELEMENTS_CTE + """
, per_file AS (
  SELECT rid, count(*) AS n, count(*) FILTER (WHERE coalesce(ok, false)) AS v FROM checked GROUP BY 1
), uploads AS (SELECT rid, file_path, uploaded_at, newest, same_time, arr FROM arrays)
SELECT u.file_path, u.uploaded_at,
       CASE WHEN u.uploaded_at < u.newest THEN 'superseded' WHEN u.same_time > 1 THEN 'rejected'
            WHEN u.arr IS NOT NULL THEN 'accepted' ELSE 'rejected' END AS status,
       CASE WHEN u.arr IS NOT NULL THEN coalesce(p.n, 0) END AS records,
       CASE WHEN u.arr IS NOT NULL THEN coalesce(p.v, 0) END AS valid_records
FROM uploads u LEFT JOIN per_file p ON p.rid = u.rid
"""


# The same with each element's position in its array.
_POSITIONED_CTE = _UPLOAD_ELEMENTS_CTE.replace(
    "unnest(CAST(json_extract(arr, '$[*]') AS VARCHAR[])) AS e",
    "unnest(CAST(json_extract(arr, '$[*]') AS VARCHAR[])) AS e, "
    "CAST(generate_subscripts(CAST(json_extract(arr, '$[*]') AS VARCHAR[]), 1) - 1 AS INTEGER) AS position",
)

# Valid records of the latest accepted uploads priced by pricing version 4,
# the release in force in the shipped rule tables.
UPLOAD_RULES_TO_TABLE_SQL = "WITH " + _POSITIONED_CTE + """
, recs AS (
  SELECT file_path, position,
         CASE WHEN json_type(e, '$.name') = 'VARCHAR' THEN json_extract_string(e, '$.name') END AS name,
         TRY_CAST(json_extract_string(e, '$.age') AS BIGINT) AS age,
         CAST(json_extract_string(e, '$.hasIncident') AS BOOLEAN) AS hasIncident,
         CASE WHEN json_type(e, '$.address') = 'VARCHAR' THEN json_extract_string(e, '$.address') END AS address,
         TRY_CAST(json_extract_string(e, '$.insuranceId') AS BIGINT) AS insuranceId,
         CASE WHEN json_type(e, '$.premium') = 'VARCHAR' THEN CAST('NaN' AS DOUBLE)
              ELSE CAST(json_extract_string(e, '$.premium') AS DOUBLE) END AS premium
  FROM checked WHERE coalesce(ok, false) AND uploaded_at = newest AND same_time = 1
), cond AS (
  SELECT *, coalesce(age BETWEEN 26 AND 64, false) AS m1, coalesce(age BETWEEN 18 AND 25, false) AS m2,
         coalesce(hasIncident, false) AS m3, coalesce(premium > 1100, false) AS m4
  FROM recs
), priced AS (
  SELECT file_path, position, name, age, hasIncident, address, insuranceId,
         CASE WHEN m4 THEN 1100.0 ELSE
           CASE WHEN m3 THEN (CASE WHEN m2 THEN 840.0 WHEN m1 THEN 510.0 ELSE premium END) * 1.5
                ELSE (CASE WHEN m2 THEN 840.0 WHEN m1 THEN 510.0 ELSE premium END) END END AS premium,
         list_filter([CASE WHEN m1 THEN 'base_adult' END, CASE WHEN m2 THEN 'base_young' END,
                      CASE WHEN m3 THEN 'incident_load' END, CASE WHEN m4 THEN 'ceiling' END], lambda x: x IS NOT NULL) AS fired_rules,
         4 AS rule_version
  FROM cond
)
SELECT * FROM priced WHERE premium > 0
"""

# Every record is compared with every message of its policy. The names of the steps that
# check uploads and messages overlap, so each side is a query of its own.
CHANNEL_CONFLICTS_SQL = "WITH uploaded AS (WITH " + _POSITIONED_CTE + """
  SELECT file_path, position, uploaded_at, CAST(json_extract_string(e, '$.insuranceId') AS BIGINT) AS insuranceId,
         CAST(json_extract_string(e, '$.hasIncident') AS BOOLEAN) AS hasIncident
  FROM checked WHERE coalesce(ok, false) AND uploaded_at = newest AND same_time = 1
), sent AS (WITH """ + PARSED_MESSAGES_CTE + """
  SELECT insuranceId, hasIncident, "timestamp" FROM valid_msg
)
SELECT u.file_path, u.position, u.uploaded_at, u.insuranceId, u.hasIncident, count(*) AS messages,
       count(*) FILTER (WHERE m.hasIncident != u.hasIncident) AS conflicting
FROM uploaded u JOIN sent m ON m.insuranceId = u.insuranceId
 AND m."timestamp" BETWEEN u.uploaded_at - INTERVAL 24 HOUR AND u.uploaded_at + INTERVAL 24 HOUR
GROUP BY ALL HAVING conflicting > 0
"""
