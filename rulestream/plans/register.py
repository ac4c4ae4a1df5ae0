"""Jobs that relate the policy register to the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.operators.ordered import hour_bucket, neighbours, prefix_aggregates, with_bucket
from rulestream.operators.rules import apply_rules
from rulestream.plans.common import (
    CLEANUP,
    PARSED_MESSAGES_CTE,
    POSITION,
    PRICED_V4_CTE,
    PRICING,
    effective,
    positive,
    valid,
    with_ctes,
)
from rulestream.schema import REQUIRED_FIELDS
from rulestream.session import job_dir, run_dir
from rulestream.sources.published import publish
from rulestream.sources.tables import read_table

BOOK_FIELDS = ["name", "age", "hasIncident", "address", "premium"]
STATE_ORDER = ["timestamp", "partition", "offset"]


def book_snapshot(book: DataFrame) -> DataFrame:
    """One current row per policy: greatest updated_at, ties by premium, age, name, address (nulls lowest).

    A partial aggregation per policy, so a policy with many versions is combined
    map-side before the shuffle.
    """
    row = F.struct(*BOOK_FIELDS, "updated_at")
    order = F.struct("updated_at", "premium", "age", "name", "address")
    g = book.groupBy("insuranceId").agg(
        F.max_by(row, order).alias("r"),
        F.count_distinct(F.struct("insuranceId", *BOOK_FIELDS, "updated_at")).alias("versions"),
    )
    return g.select("insuranceId", *[F.col(f"r.{c}").alias(c) for c in BOOK_FIELDS], F.col("r.updated_at").alias("updated_at"), "versions")


def policy_book_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """The register reduced to one current row per policy, with the number of distinct versions it had."""
    return book_snapshot(read_table(spark, base_dir, "policy_book"))


def latest_state(messages: DataFrame) -> DataFrame:
    """Latest valid record per policy by (timestamp, partition, offset)."""
    row = F.struct("name", "age", "hasIncident", "address", "premium", *STATE_ORDER)
    g = messages.groupBy("insuranceId").agg(F.max_by(row, F.struct(*STATE_ORDER)).alias("r"))
    return g.select(
        "insuranceId",
        *[F.col(f"r.{c}").alias(c) for c in ["name", "age", "hasIncident", "address", "premium", *STATE_ORDER]],
    )


def latest_policy_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_state(valid(spark, base_dir))


def book_stream_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the register's current row and the topic's latest state disagree."""
    book = policy_book_snapshot(spark, base_dir).select("insuranceId", *[F.col(c).alias(f"b_{c}") for c in ("name", "address", "age")]).withColumn("__b", F.lit(True))
    state = latest_policy_state(spark, base_dir).select("insuranceId", *[F.col(c).alias(f"s_{c}") for c in ("name", "address", "age")]).withColumn("__s", F.lit(True))
    j = book.join(state, "insuranceId", "full")
    diffs = F.array_compact(
        F.array(*[F.when(~F.col(f"b_{c}").eqNullSafe(F.col(f"s_{c}")), F.lit(c)) for c in ("address", "age", "name")])
    )
    status = (
        F.when(F.col("__s").isNull(), "book_only")
        .when(F.col("__b").isNull(), "stream_only")
        .when(F.size(diffs) > 0, "mismatch")
        .otherwise("match")
    )
    return j.select(
        "insuranceId",
        status.alias("status"),
        F.when(status == "mismatch", diffs).otherwise(F.array().cast("array<string>")).alias("mismatched"),
    )


def dormant_policies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register policies with no valid message in the topic."""
    book = read_table(spark, base_dir, "policy_book").groupBy("insuranceId").agg(F.max("updated_at").alias("last_updated"))
    seen = valid(spark, base_dir).select("insuranceId").distinct()
    return book.join(seen, "insuranceId", "left_anti")


def unknown_policy_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages whose policy is not in the register."""
    ids = read_table(spark, base_dir, "policy_book").select("insuranceId").distinct()
    return valid(spark, base_dir).join(ids, "insuranceId", "left_anti").select(*POSITION, "insuranceId", "timestamp")


def age_mismatch_vs_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages whose age differs from the register's by more than one year."""
    book = policy_book_snapshot(spark, base_dir).select("insuranceId", F.col("age").alias("book_age")).filter(
        F.col("book_age").isNotNull()
    )
    v = valid(spark, base_dir).join(book, "insuranceId")
    return v.filter(F.abs(F.col("age") - F.col("book_age")) > 1).select(*POSITION, "insuranceId", "age", "book_age")


def merged_register(spark: SparkSession, base_dir: str) -> DataFrame:
    book = policy_book_snapshot(spark, base_dir)
    state = latest_policy_state(spark, base_dir)
    s = state.select("insuranceId", *[F.col(c).alias(f"s_{c}") for c in BOOK_FIELDS], F.col("timestamp").alias("s_at"), F.lit(True).alias("__s"))
    b = book.select("insuranceId", *[F.col(c).alias(f"b_{c}") for c in BOOK_FIELDS], F.col("updated_at").alias("b_at"))
    j = b.join(s, "insuranceId", "full")
    from_stream = F.col("__s").isNotNull()
    return j.select(
        "insuranceId",
        *[F.when(from_stream, F.col(f"s_{c}")).otherwise(F.col(f"b_{c}")).alias(c) for c in BOOK_FIELDS],
        F.when(from_stream, F.col("s_at")).otherwise(F.col("b_at")).alias("updated_at"),
        F.when(from_stream, F.lit("stream")).otherwise(F.lit("book")).alias("source"),
    ).select("insuranceId", "name", "age", "hasIncident", "address", "premium", "updated_at", "source")


def merge_policy_book(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the latest topic record of each policy into the register and publish it as a new version.

    Readers see the old or the new register, never a mix. The same inputs always give the
    same rows.
    """
    return publish(merged_register(spark, base_dir), out_dir or job_dir(spark, "register", base_dir))


def _book_valid(book: DataFrame) -> F.Column:
    return F.expr(" AND ".join(f"{c} IS NOT NULL" for c in REQUIRED_FIELDS))


def batch_rules_to_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Price the whole register with the effective release and publish the priced rows.

    Rows missing a required field go to a quarantine table beside the results. A run
    replaces what an earlier run over the same tables left in both.
    """
    out_dir = out_dir or job_dir(spark, "batch_pricing", base_dir)
    book = read_table(spark, base_dir, "policy_book")
    ok = _book_valid(book)
    publish(book.filter(~ok), f"{out_dir}/quarantine")
    ruleset = effective(spark, base_dir, PRICING)
    priced = positive(apply_rules(book.filter(ok), ruleset)).select(
        "insuranceId", "name", "age", "hasIncident", "address", "premium", "updated_at", "fired_rules", "rule_version"
    )
    return publish(priced, f"{out_dir}/results")


def normalize_register(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the effective cleanup rules to every valid register row and write the result."""
    out_dir = out_dir or run_dir(spark, "normalized_register")
    book = read_table(spark, base_dir, "policy_book")
    ok = _book_valid(book)
    book.filter(~ok).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    ruleset = effective(spark, base_dir, CLEANUP)
    clean = apply_rules(book.filter(ok), ruleset, version_col=None).select(
        "insuranceId", "name", "age", "hasIncident", "address", "premium", "updated_at", "fired_rules"
    )
    clean.write.mode("errorifexists").parquet(f"{out_dir}/register")
    return spark.read.parquet(f"{out_dir}/register")


def scd2_history(messages: DataFrame) -> DataFrame:
    """Type-2 versions of each policy's name, address and age, ordered by message time.

    ``valid_from``, ``from_partition`` and ``from_offset`` place a version's first message.
    """
    m = with_bucket(messages.select("insuranceId", *STATE_ORDER, "name", "address", "age"), "hour", hour_bucket(), write=True)
    n = neighbours(m, ["insuranceId"], STATE_ORDER, "hour", ["name", "address", "age"])
    same = F.col("prev_name").eqNullSafe(F.col("name")) & F.col("prev_address").eqNullSafe(F.col("address")) & F.col("prev_age").eqNullSafe(F.col("age"))
    starts = n.withColumn("__start", ~F.col("has_prev") | ~same).filter("__start")
    counted = prefix_aggregates(
        starts, ["insuranceId"], STATE_ORDER, "hour", {"before": ("count", F.lit(1))}
    ).withColumn("version_no", (F.col("before") + 1).cast("int"))
    closed = neighbours(counted, ["insuranceId"], STATE_ORDER, "hour", ["timestamp"], previous=False, following=True)
    return closed.select(
        "insuranceId",
        "version_no",
        "name",
        "address",
        "age",
        F.col("timestamp").alias("valid_from"),
        F.col("next_timestamp").alias("valid_to"),
        F.col("partition").alias("from_partition"),
        F.col("offset").alias("from_offset"),
    )


def policy_scd2_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return scd2_history(valid(spark, base_dir)).drop("from_partition", "from_offset")


def enrich_with_register(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each priced valid message beside the register's current premium for its policy.

    The register side has one row per policy; a hot policy on the message side
    is split by adaptive execution's skew handling for the outer join.
    """
    from rulestream.plans.common import priced

    book = policy_book_snapshot(spark, base_dir).select(
        "insuranceId", F.col("premium").alias("book_premium"), F.col("updated_at").alias("book_updated_at")
    )
    p = priced(spark, base_dir).select(*POSITION, "insuranceId", "premium")
    return p.join(book, "insuranceId", "left").select(
        *POSITION, "insuranceId", "premium", "book_premium", "book_updated_at",
        (F.col("premium") - F.col("book_premium")).alias("delta"),
    )


# Reference SQL for the jobs above (DuckDB, tables as views).
_BOOK_SNAPSHOT_CTE = """
snap AS (
  SELECT insuranceId, name, age, hasIncident, address, premium, updated_at,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM policy_book d WHERE d.insuranceId = b.insuranceId)) AS versions
  FROM (
    SELECT *, row_number() OVER (PARTITION BY insuranceId ORDER BY updated_at DESC, premium DESC NULLS LAST,
                                 age DESC NULLS LAST, name DESC NULLS LAST, address DESC NULLS LAST) AS rk
    FROM policy_book
  ) b WHERE rk = 1
)"""

_LATEST_STATE_CTE = """
latest AS (
  SELECT insuranceId, name, age, hasIncident, address, premium, "timestamp", "partition", "offset" FROM (
    SELECT *, row_number() OVER (PARTITION BY insuranceId ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rk
    FROM valid_msg
  ) WHERE rk = 1
)"""

POLICY_BOOK_SNAPSHOT_SQL = with_ctes(_BOOK_SNAPSHOT_CTE) + "SELECT * FROM snap"

LATEST_POLICY_STATE_SQL = with_ctes(PARSED_MESSAGES_CTE, _LATEST_STATE_CTE) + "SELECT * FROM latest"

BOOK_STREAM_RECONCILE_SQL = with_ctes(PARSED_MESSAGES_CTE, _BOOK_SNAPSHOT_CTE, _LATEST_STATE_CTE) + """
SELECT coalesce(b.insuranceId, s.insuranceId) AS insuranceId,
       CASE WHEN s.insuranceId IS NULL THEN 'book_only' WHEN b.insuranceId IS NULL THEN 'stream_only'
            WHEN b.address IS DISTINCT FROM s.address OR b.age IS DISTINCT FROM s.age OR b.name IS DISTINCT FROM s.name
            THEN 'mismatch' ELSE 'match' END AS status,
       CASE WHEN s.insuranceId IS NULL OR b.insuranceId IS NULL THEN []::VARCHAR[]
            ELSE list_filter([CASE WHEN b.address IS DISTINCT FROM s.address THEN 'address' END,
                              CASE WHEN b.age IS DISTINCT FROM s.age THEN 'age' END,
                              CASE WHEN b.name IS DISTINCT FROM s.name THEN 'name' END], lambda x: x IS NOT NULL) END AS mismatched
FROM snap b FULL OUTER JOIN latest s ON b.insuranceId = s.insuranceId
"""

DORMANT_POLICIES_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
SELECT insuranceId, max(updated_at) AS last_updated FROM policy_book
WHERE insuranceId NOT IN (SELECT insuranceId FROM valid_msg) GROUP BY 1
"""

UNKNOWN_POLICY_MESSAGES_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
SELECT topic, "partition", "offset", insuranceId, "timestamp" FROM valid_msg
WHERE insuranceId NOT IN (SELECT insuranceId FROM policy_book)
"""

AGE_MISMATCH_SQL = with_ctes(PARSED_MESSAGES_CTE, _BOOK_SNAPSHOT_CTE) + """
SELECT m.topic, m."partition", m."offset", m.insuranceId, m.age, s.age AS book_age
FROM valid_msg m JOIN snap s ON s.insuranceId = m.insuranceId
WHERE s.age IS NOT NULL AND abs(m.age - s.age) > 1
"""

ENRICH_WITH_REGISTER_SQL = with_ctes(PARSED_MESSAGES_CTE, PRICED_V4_CTE, _BOOK_SNAPSHOT_CTE) + """
SELECT p.topic, p."partition", p."offset", p.insuranceId, p.premium, s.premium AS book_premium,
       s.updated_at AS book_updated_at, p.premium - s.premium AS delta
FROM priced p LEFT JOIN snap s ON s.insuranceId = p.insuranceId
"""

MERGE_POLICY_BOOK_SQL = with_ctes(PARSED_MESSAGES_CTE, _BOOK_SNAPSHOT_CTE, _LATEST_STATE_CTE) + """
SELECT coalesce(s.insuranceId, b.insuranceId) AS insuranceId,
       CASE WHEN s.insuranceId IS NOT NULL THEN s.name ELSE b.name END AS name,
       CASE WHEN s.insuranceId IS NOT NULL THEN s.age ELSE b.age END AS age,
       CASE WHEN s.insuranceId IS NOT NULL THEN s.hasIncident ELSE b.hasIncident END AS hasIncident,
       CASE WHEN s.insuranceId IS NOT NULL THEN s.address ELSE b.address END AS address,
       CASE WHEN s.insuranceId IS NOT NULL THEN s.premium ELSE b.premium END AS premium,
       CASE WHEN s.insuranceId IS NOT NULL THEN s."timestamp" ELSE b.updated_at END AS updated_at,
       CASE WHEN s.insuranceId IS NOT NULL THEN 'stream' ELSE 'book' END AS source
FROM snap b FULL OUTER JOIN latest s ON b.insuranceId = s.insuranceId
"""

POLICY_SCD2_HISTORY_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, c AS (
  SELECT insuranceId, "timestamp", name, address, age,
         CASE WHEN row_number() OVER w = 1
                OR lag(name) OVER w IS DISTINCT FROM name OR lag(address) OVER w IS DISTINCT FROM address
                OR lag(age) OVER w IS DISTINCT FROM age THEN 1 ELSE 0 END AS start,
         "partition", "offset"
  FROM valid_msg WINDOW w AS (PARTITION BY insuranceId ORDER BY "timestamp", "partition", "offset")
), v AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY insuranceId ORDER BY "timestamp", "partition", "offset") AS INTEGER) AS version_no
  FROM c WHERE start = 1
)
SELECT insuranceId, version_no, name, address, age, "timestamp" AS valid_from,
       lead("timestamp") OVER (PARTITION BY insuranceId ORDER BY version_no) AS valid_to
FROM v
"""

BATCH_RULES_TO_TABLE_SQL = """
WITH book AS (
  SELECT * FROM policy_book
  WHERE insuranceId IS NOT NULL AND age IS NOT NULL AND hasIncident IS NOT NULL AND premium IS NOT NULL
), s AS (
  SELECT *, coalesce(age BETWEEN 26 AND 64, false) AS m1, coalesce(age BETWEEN 18 AND 25, false) AS m2,
         coalesce(hasIncident, false) AS m3, coalesce(premium > 1100, false) AS m4
  FROM book
), p AS (
  SELECT *, CASE WHEN m2 THEN 840.0 ELSE CASE WHEN m1 THEN 510.0 ELSE premium END END AS p2 FROM s
), q AS (
  SELECT insuranceId, name, age, hasIncident, address,
         CASE WHEN m4 THEN 1100.0 ELSE CASE WHEN m3 THEN p2 * 1.5 ELSE p2 END END AS premium, updated_at,
         list_filter([CASE WHEN m1 THEN 'base_adult' END, CASE WHEN m2 THEN 'base_young' END,
                      CASE WHEN m3 THEN 'incident_load' END, CASE WHEN m4 THEN 'ceiling' END], lambda x: x IS NOT NULL) AS fired_rules,
         4 AS rule_version
  FROM p
)
SELECT * FROM q WHERE premium > 0
"""


# Cleanup version 1, the release in force: collapse white space in names, then
# in upper-cased addresses, and blank out impossible ages.
NORMALIZE_REGISTER_SQL = """
WITH book AS (
  SELECT *, name IS NOT NULL AS t1, address IS NOT NULL AS t2, coalesce(age < 0 OR age > 120, false) AS t3
  FROM policy_book
  WHERE insuranceId IS NOT NULL AND age IS NOT NULL AND hasIncident IS NOT NULL AND premium IS NOT NULL
)
SELECT insuranceId,
       CASE WHEN t1 THEN trim(regexp_replace(name, '\\s+', ' ', 'g')) ELSE name END AS name,
       CASE WHEN t3 THEN NULL ELSE age END AS age,
       hasIncident,
       CASE WHEN t2 THEN upper(trim(regexp_replace(address, '\\s+', ' ', 'g'))) ELSE address END AS address,
       CASE WHEN t3 THEN 0.0 ELSE premium END AS premium,
       updated_at,
       list_filter([CASE WHEN t1 THEN 'trim_name' END, CASE WHEN t2 THEN 'upper_address' END,
                    CASE WHEN t3 THEN 'age_sanity' END], lambda x: x IS NOT NULL) AS fired_rules
FROM book
"""
