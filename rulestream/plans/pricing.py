"""Reports over priced messages: the main job's results and what-if comparisons."""

from __future__ import annotations

import decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulestream.functions.records import region_code
from rulestream.functions.time import hour_window, utc_day
from rulestream.operators import rulesets as rs
from rulestream.operators.ordered import hour_bucket, neighbours, prefix_aggregates, with_bucket
from rulestream.operators.rules import apply_rules, apply_rules_chained, apply_versions, explain_rules, fired_pairs
from rulestream.plans.common import (
    CLEANUP,
    POSITION,
    PRICING,
    SURCHARGE,
    effective,
    not_nan,
    parsed,
    positive,
    priced,
    results,
    valid,
    version,
)
from rulestream.schema import BAND_RULESET, RECORD_COLUMNS
from rulestream.session import job_dir
from rulestream.sources.published import publish
from rulestream.sources.tables import read_table
from rulestream.plans.common import PARSED_MESSAGES_CTE, PRICED_V4_CTE, with_ctes

RESULT_COLUMNS = [
    *POSITION,
    "name",
    "age",
    "hasIncident",
    "address",
    "insuranceId",
    "premium",
    "fired_rules",
    "rule_version",
]

QUANTILES = (0.5, 0.9, 0.99)


def main_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages priced by the effective release and left with a positive premium."""
    return results(spark, base_dir).select(*RESULT_COLUMNS)


def count_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows reaching the result collection, and messages sent to quarantine, in one pass."""
    ruleset = effective(spark, base_dir)
    p = apply_rules(parsed(spark, base_dir), ruleset)
    return p.agg(
        F.count(F.when(F.col("valid") & (F.col("premium") > 0), 1)).alias("results"),
        F.count(F.when(~F.col("valid"), 1)).alias("quarantined"),
    )


ROUTES = ("invalid", "unpriced", "with_rules", "without_rules")


def route_column() -> F.Column:
    """Outcome class of a message after pricing."""
    return (
        F.when(~F.col("valid"), F.lit("invalid"))
        .when(F.col("premium").isNull(), F.lit("unpriced"))
        .when(F.col("premium") > 0, F.lit("with_rules"))
        .otherwise(F.lit("without_rules"))
    )


def routed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every message with its route and resulting premium (null when invalid)."""
    ruleset = effective(spark, base_dir)
    p = apply_rules(parsed(spark, base_dir), ruleset, guard=F.col("valid"))
    return p.select(*POSITION, "timestamp", route_column().alias("route"), F.when(F.col("valid"), F.col("premium")).alias("premium"))


def daily_results_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per UTC day and outcome route: invalid, unpriced, with_rules or without_rules."""
    r = routed(spark, base_dir)
    return r.groupBy(utc_day(F.col("timestamp")).alias("day"), "route").agg(F.count(F.lit(1)).alias("messages"))


def premium_totals_by_region(spark: SparkSession, base_dir: str) -> DataFrame:
    """Result count, premium total and average per region code taken from the address (NaN premiums left out of the sums)."""
    r = results(spark, base_dir)
    return r.groupBy(region_code(F.col("address")).alias("region")).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(not_nan()).alias("premium_sum"),
        F.avg(not_nan()).alias("premium_avg"),
    )


def hourly_premium_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    r = results(spark, base_dir)
    g = r.groupBy(hour_window(F.col("timestamp")).alias("w")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(not_nan()).alias("premium_sum")
    )
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "records", "premium_sum")


def top_policies_by_premium(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The k policies with the highest total priced premium (per-partition top-k, then a merge)."""
    r = results(spark, base_dir)
    totals = r.groupBy("insuranceId").agg(F.sum(not_nan()).alias("total"), F.count(F.lit(1)).alias("records"))
    top = totals.orderBy(F.col("total").desc_nulls_last(), F.col("insuranceId").asc()).limit(k)
    w = Window.orderBy(F.col("total").desc_nulls_last(), F.col("insuranceId").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "insuranceId", "total", "records")


def _rank_target(q: float) -> F.Column:
    """ceil(q * n) computed in exact decimal arithmetic."""
    dq = decimal.Decimal(str(q))
    return F.ceil(F.lit(dq).cast("decimal(12,6)") * F.col("n").cast("decimal(20,0)")).cast("bigint")


def value_bucket(v: F.Column, per_octave: int = 64) -> F.Column:
    """A bucket index that never decreases as ``v`` grows: ``per_octave`` buckets per
    power of two on each side of zero, so any double range gives at most a few
    hundred thousand buckets and each bucket spans about 1% of its values."""
    span = 1100 * per_octave  # covers the binary exponents of doubles, -1074 to 1024
    size = F.abs(v)
    finite = (size > 0) & (size < F.lit(float("inf")))
    octave = F.when(finite, F.floor(F.log2(size) * F.lit(per_octave))).otherwise(F.lit(0))
    mag = F.when(finite, octave + F.lit(span)).otherwise(F.lit(2 * span))
    centre = 2 * span + 1
    return (
        F.when(F.isnan(v), F.lit(2 * centre + 1))
        .when(v > 0, F.lit(centre + 1) + mag)
        .when(v < 0, F.lit(centre - 1) - mag)
        .otherwise(F.lit(centre))
        .cast("bigint")
    )


def exact_quantiles(values: DataFrame, column: str, qs=QUANTILES) -> DataFrame:
    """Smallest v with at least q*n values <= v, for each q.

    Distinct values are counted with a partial aggregation, then cumulative
    counts come from the two-level prefix sum over log-scale value buckets, so
    no step needs all values in one task and the per-bucket summary stays
    bounded whatever the value range.
    """
    counts = values.groupBy(F.col(column).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    cum = prefix_aggregates(
        with_bucket(counts, "vb", value_bucket(F.col("v"))), [], ["v"], "vb", {"before": ("sum", F.col("c"))}
    ).withColumn("upto", F.col("before") + F.col("c"))
    n = counts.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"))
    targets = n.select(
        "n", F.explode(F.array(*[F.struct(F.lit(q).alias("q"), _rank_target(q).alias("r")) for q in qs])).alias("t")
    ).select("n", "t.q", "t.r")
    # A range join against the three target ranks; the broadcast side has one row per q.
    hits = cum.join(F.broadcast(targets), F.col("upto") >= F.col("r"))
    found = hits.groupBy("q").agg(F.min("v").alias("value"))
    return targets.join(found, "q", "left").select("q", "value", "n")


def premium_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact 50th, 90th and 99th percentiles of the priced premium (the smallest value with at least q*n values at or below it)."""
    r = results(spark, base_dir).filter(~F.isnan("premium")).select("premium")
    return exact_quantiles(r, "premium")


def approx_premium_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Percentiles from Spark's mergeable quantile sketch; rank error at most n/accuracy."""
    r = results(spark, base_dir).filter(~F.isnan("premium"))
    g = r.agg(
        F.percentile_approx("premium", list(QUANTILES), accuracy).alias("vals"), F.count(F.lit(1)).alias("n")
    )
    return g.select(
        F.posexplode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("vals").alias("value"))),
        "n",
    ).select(F.col("col.q").alias("q"), F.col("col.value").alias("value"), "n")


# ---------------------------------------------------------------------------
# Comparing rule-set versions
# ---------------------------------------------------------------------------


def _compare(spark: SparkSession, base_dir: str, name: str, old: int, new: int) -> DataFrame:
    rulesets = {"old": version(spark, base_dir, name, old), "new": version(spark, base_dir, name, new)}
    return apply_versions(valid(spark, base_dir), rulesets, ["premium"])


def release_impact_summary(spark: SparkSession, base_dir: str, name: str = PRICING, old: int = 2, new: int = 4) -> DataFrame:
    """How a candidate version changes priced counts and premium totals against another."""
    c = _compare(spark, base_dir, name, old, new)
    return c.agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~F.col("premium_old").eqNullSafe(F.col("premium_new")), 1)).alias("changed"),
        F.count(F.when(F.col("premium_old") > 0, 1)).alias("priced_old"),
        F.count(F.when(F.col("premium_new") > 0, 1)).alias("priced_new"),
        F.sum(not_nan("premium_old")).alias("sum_old"),
        F.sum(not_nan("premium_new")).alias("sum_new"),
    )


def rule_version_impact(spark: SparkSession, base_dir: str, name: str = PRICING, old: int = 2, new: int = 4) -> DataFrame:
    """Messages whose premium or fired rules differ between two versions."""
    c = _compare(spark, base_dir, name, old, new)
    differs = ~F.col("premium_old").eqNullSafe(F.col("premium_new")) | ~F.col("fired_old").eqNullSafe(F.col("fired_new"))
    return c.filter(differs).select(
        *POSITION, "insuranceId", "premium_old", "premium_new", "fired_old", "fired_new"
    )


def rule_fire_counts(spark: SparkSession, base_dir: str, name: str = PRICING) -> DataFrame:
    """Per released valid version, how many valid messages each rule fires on."""
    state = rs.release_state(spark, base_dir)
    versions = sorted({version_ for ruleset, _seq, version_, ok, _r in state.checks if ruleset == name and ok})
    rulesets = {f"v{v}": version(spark, base_dir, name, v) for v in versions}
    c = apply_versions(valid(spark, base_dir), rulesets, ["premium"])
    aggs = [F.count(F.lit(1)).alias("messages")]
    entries = []
    for i, (suffix, ruleset) in enumerate(rulesets.items()):
        for j, rule in enumerate(ruleset.rules):
            col = f"c_{i}_{j}"
            aggs.append(F.count(F.when(F.array_contains(F.col(f"fired_{suffix}"), rule.rule_id), 1)).alias(col))
            entries.append((ruleset.version, rule.rule_id, col))
    counts = c.agg(*aggs)
    if not entries:
        return counts.select(
            F.lit(None).cast("int").alias("version"), F.lit(None).cast("string").alias("rule_id"),
            F.lit(None).cast("bigint").alias("fired"), "messages",
        ).limit(0)
    rows = F.array(
        *[F.struct(F.lit(v).cast("int").alias("version"), F.lit(r).alias("rule_id"), F.col(col).alias("fired")) for v, r, col in entries]
    )
    return counts.select(F.inline(rows), "messages")


def unmatched_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages on which no rule of the effective release fires."""
    p = priced(spark, base_dir)
    return p.filter(F.size("fired_rules") == 0).select(*POSITION, "insuranceId", "age", "hasIncident", "premium")


def rule_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of rules that both fired on a message and write the same column."""
    ruleset = effective(spark, base_dir)
    p = apply_rules(valid(spark, base_dir), ruleset)
    return fired_pairs(p, ruleset).groupBy("rule_a", "rule_b", "column").agg(F.count(F.lit(1)).alias("messages"))


def apply_rules_chained_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chained firing of the effective pricing release on every valid message."""
    ruleset = effective(spark, base_dir)
    return apply_rules_chained(valid(spark, base_dir), ruleset).select(
        *POSITION, "age", "hasIncident", "premium", "fired_rules"
    )


def decision_audit_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rule that fired on a valid message, with the premium before and after it."""
    ruleset = effective(spark, base_dir)
    return explain_rules(valid(spark, base_dir).select(*POSITION, *RECORD_COLUMNS), ruleset).select(
        *POSITION, "step", "rule_id", "premium_before", "premium_after", "changed", F.lit(ruleset.version).cast("int").alias("rule_version")
    )


def ruleset_chain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleanup, then pricing, then surcharge, each on the previous stage's record."""
    state = rs.release_state(spark, base_dir)
    stages = [state.ruleset(n) for n in (CLEANUP, PRICING, SURCHARGE)]
    df = valid(spark, base_dir)
    for i, ruleset in enumerate(stages):
        df = apply_rules(df, ruleset, fired_col=f"__fired{i}", version_col=None)
    return df.select(
        *POSITION,
        "name",
        "address",
        "age",
        "premium",
        F.concat(*[F.col(f"__fired{i}") for i in range(len(stages))]).alias("fired_rules"),
        F.array(*[F.lit(r.version).cast("int") for r in stages]).alias("versions"),
    )


def release_premium_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each pricing release did to the traffic it was in force for.

    Every valid message is priced by the release in force at its timestamp;
    per release: messages, how many ended with a positive premium, the total
    and average of those premiums (NaN left out), and the first and last
    message time it priced.
    """
    from rulestream.plans.common import priced_as_published

    p = priced_as_published(spark, base_dir, valid(spark, base_dir))
    won = (F.col("premium") > 0) & ~F.isnan("premium")
    return p.groupBy("release_seq", "rule_version").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("premium") > 0, 1)).alias("priced"),
        F.sum(F.when(won, F.col("premium"))).alias("premium_sum"),
        F.avg(F.when(won, F.col("premium"))).alias("premium_avg"),
        F.min("timestamp").alias("first_message"),
        F.max("timestamp").alias("last_message"),
    )


def premium_change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid messages whose priced premium differs from the policy's previous message."""
    p = with_bucket(priced(spark, base_dir).select(*POSITION, "timestamp", "insuranceId", "premium"), "hour", hour_bucket(), write=True)
    n = neighbours(p, ["insuranceId"], ["timestamp", "partition", "offset"], "hour", ["premium"])
    return n.filter(F.col("has_prev") & ~F.col("prev_premium").eqNullSafe(F.col("premium"))).select(
        *POSITION, "insuranceId", F.col("prev_premium").alias("previous_premium"), "premium"
    )


# ---------------------------------------------------------------------------
# Decision tables
# ---------------------------------------------------------------------------


def effective_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the age-band table in force."""
    eff = rs.release_state(spark, base_dir).effective(BAND_RULESET)
    bands = read_table(spark, base_dir, "rate_bands").filter(F.col("ruleset") == BAND_RULESET)
    # With no valid release no band is in force, and every record keeps its premium.
    return bands.filter(F.col("version") == eff[1]) if eff is not None else bands.limit(0)


def _band_match(band: str = "b") -> F.Column:
    return (
        (F.col(f"{band}.age_lo") <= F.col("m.age"))
        & (F.col(f"{band}.age_hi").isNull() | (F.col("m.age") <= F.col(f"{band}.age_hi")))
    )


def broadcast_rule_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price each valid message from the effective age-band table; unmatched keep their premium."""
    bands = effective_bands(spark, base_dir).select("band_id", "age_lo", "age_hi", "incident", "base")
    m = valid(spark, base_dir).alias("m")
    cond = _band_match() & (F.col("b.incident").isNull() | (F.col("b.incident") == F.col("m.hasIncident")))
    j = m.join(bands.alias("b"), cond, "left")
    return j.select(
        "m.topic",
        "m.partition",
        "m.offset",
        "m.age",
        "m.hasIncident",
        F.col("b.band_id").alias("band_id"),
        F.when(F.col("b.band_id").isNotNull(), F.col("b.base")).otherwise(F.col("m.premium")).alias("premium"),
    )


def incident_rate_by_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incident rate of valid messages per age band of the effective table."""
    bands = effective_bands(spark, base_dir).select("age_lo", "age_hi").distinct()
    m = valid(spark, base_dir).select("age", "hasIncident").alias("m")
    j = m.join(bands.alias("b"), _band_match(), "left")
    g = j.groupBy(F.col("b.age_lo").alias("age_lo"), F.col("b.age_hi").alias("age_hi")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(F.col("m.hasIncident"), 1)).alias("incidents")
    )
    return g.withColumn("rate", F.col("incidents") / F.col("messages"))


def backfill_with_release(
    spark: SparkSession, base_dir: str, name: str = PRICING, number: int = 2, out_root: str | None = None
) -> DataFrame:
    """Reprocess the whole topic with one named version and replace that version's output.

    Refuses an invalid version. Each version of a rule set has a table of its own, which a
    rerun replaces; other versions' backfills are untouched.
    """
    rs.require_valid(spark, base_dir, name, number)
    out_root = out_root or job_dir(spark, "backfill", base_dir)
    ruleset = version(spark, base_dir, name, number)
    rows = positive(apply_rules(valid(spark, base_dir), ruleset)).select(
        *POSITION, "insuranceId", "premium", "fired_rules", "rule_version"
    )
    return publish(rows, f"{out_root}/ruleset={name}/version={number}")


# Reference SQL for the reports above (DuckDB, tables as views).

_PRICED = with_ctes(PARSED_MESSAGES_CTE, PRICED_V4_CTE)

MAIN_RESULTS_SQL = _PRICED + """
SELECT topic, "partition", "offset", name, age, hasIncident, address, insuranceId, premium, fired_rules, rule_version
FROM results
"""

COUNT_RESULTS_SQL = _PRICED + """
SELECT (SELECT count(*) FROM results) AS results, (SELECT count(*) FROM parsed WHERE NOT valid) AS quarantined
"""

PREMIUM_TOTALS_BY_REGION_SQL = _PRICED + """
SELECT CASE WHEN length(trim(address, ' ' || chr(9) || chr(10) || chr(13))) >= 2
            THEN upper(right(trim(address, ' ' || chr(9) || chr(10) || chr(13)), 2)) END AS region,
       count(*) AS records,
       sum(premium) FILTER (WHERE NOT isnan(premium)) AS premium_sum,
       avg(premium) FILTER (WHERE NOT isnan(premium)) AS premium_avg
FROM results GROUP BY 1
"""

HOURLY_PREMIUM_WINDOWS_SQL = _PRICED + """
SELECT time_bucket(INTERVAL 1 HOUR, "timestamp" AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (time_bucket(INTERVAL 1 HOUR, "timestamp" AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS records, sum(premium) FILTER (WHERE NOT isnan(premium)) AS premium_sum
FROM results GROUP BY 1, 2
"""

DAILY_RESULTS_BY_ROUTE_SQL = _PRICED + """
SELECT CAST(("timestamp" AT TIME ZONE 'UTC') AS DATE) AS day, route, count(*) AS messages FROM (
  SELECT "timestamp", 'invalid' AS route FROM parsed WHERE NOT valid
  UNION ALL
  SELECT "timestamp", CASE WHEN premium IS NULL THEN 'unpriced' WHEN premium > 0 THEN 'with_rules' ELSE 'without_rules' END
  FROM priced
) GROUP BY ALL
"""

TOP_POLICIES_SQL = _PRICED + """
SELECT CAST(row_number() OVER (ORDER BY total DESC NULLS LAST, insuranceId) AS INTEGER) AS rank, insuranceId, total, records
FROM (SELECT insuranceId, sum(premium) FILTER (WHERE NOT isnan(premium)) AS total, count(*) AS records FROM results GROUP BY 1)
ORDER BY total DESC NULLS LAST, insuranceId LIMIT 100
"""

PREMIUM_QUANTILES_SQL = _PRICED + """
, v AS (SELECT premium FROM results WHERE NOT isnan(premium)),
n AS (SELECT count(*) AS n FROM v),
r AS (SELECT premium, row_number() OVER (ORDER BY premium) AS pos FROM v),
q AS (SELECT CAST(unnest([0.5, 0.9, 0.99]) AS DOUBLE) AS q)
SELECT q.q, (SELECT premium FROM r WHERE pos = CAST(ceil(CAST(q.q AS DECIMAL(12,6)) * n.n) AS BIGINT)) AS value, n.n
FROM q, n
"""

RULE_CONFLICTS_SQL = _PRICED + """
SELECT 'incident_load' AS rule_a, 'ceiling' AS rule_b, 'premium' AS "column", count(*) AS messages FROM priced
WHERE list_contains(fired_rules, 'incident_load') AND list_contains(fired_rules, 'ceiling') HAVING count(*) > 0
UNION ALL
SELECT 'base_adult', 'incident_load', 'premium', count(*) FROM priced
WHERE list_contains(fired_rules, 'base_adult') AND list_contains(fired_rules, 'incident_load') HAVING count(*) > 0
UNION ALL
SELECT 'base_young', 'incident_load', 'premium', count(*) FROM priced
WHERE list_contains(fired_rules, 'base_young') AND list_contains(fired_rules, 'incident_load') HAVING count(*) > 0
UNION ALL
SELECT 'base_adult', 'ceiling', 'premium', count(*) FROM priced
WHERE list_contains(fired_rules, 'base_adult') AND list_contains(fired_rules, 'ceiling') HAVING count(*) > 0
UNION ALL
SELECT 'base_young', 'ceiling', 'premium', count(*) FROM priced
WHERE list_contains(fired_rules, 'base_young') AND list_contains(fired_rules, 'ceiling') HAVING count(*) > 0
UNION ALL
SELECT 'base_adult', 'base_young', 'premium', count(*) FROM priced
WHERE list_contains(fired_rules, 'base_adult') AND list_contains(fired_rules, 'base_young') HAVING count(*) > 0
"""

UNMATCHED_RECORDS_SQL = _PRICED + """
SELECT topic, "partition", "offset", insuranceId, age, hasIncident, premium FROM priced WHERE len(fired_rules) = 0
"""

# Chained firing of version 4: base rules first, then the incident load, and
# the ceiling re-checked on the loaded premium.
APPLY_RULES_CHAINED_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, s1 AS (
  SELECT *, CASE WHEN age BETWEEN 26 AND 64 THEN 510.0 WHEN age BETWEEN 18 AND 25 THEN 840.0 ELSE premium END AS p1,
         CASE WHEN age BETWEEN 26 AND 64 THEN ['base_adult'] WHEN age BETWEEN 18 AND 25 THEN ['base_young'] ELSE [] END AS f1
  FROM valid_msg
), s2 AS (
  SELECT *, CASE WHEN hasIncident THEN p1 * 1.5 ELSE p1 END AS p2,
         CASE WHEN hasIncident THEN list_append(f1, 'incident_load') ELSE f1 END AS f2
  FROM s1
)
SELECT topic, "partition", "offset", age, hasIncident,
       CASE WHEN p2 > 1100 THEN 1100.0 ELSE p2 END AS premium,
       CASE WHEN p2 > 1100 THEN list_append(f2, 'ceiling') ELSE f2 END AS fired_rules
FROM s2
"""

BROADCAST_RULE_MATCH_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, bands AS (SELECT * FROM rate_bands WHERE ruleset = 'base_rate' AND version = 1)
SELECT m.topic, m."partition", m."offset", m.age, m.hasIncident, b.band_id, coalesce(b.base, m.premium) AS premium
FROM valid_msg m LEFT JOIN bands b
  ON b.age_lo <= m.age AND (b.age_hi IS NULL OR m.age <= b.age_hi) AND (b.incident IS NULL OR b.incident = m.hasIncident)
"""

INCIDENT_RATE_BY_BAND_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, bands AS (SELECT DISTINCT age_lo, age_hi FROM rate_bands WHERE ruleset = 'base_rate' AND version = 1)
SELECT b.age_lo, b.age_hi, count(*) AS messages, count(*) FILTER (WHERE m.hasIncident) AS incidents,
       (count(*) FILTER (WHERE m.hasIncident))::DOUBLE / count(*) AS rate
FROM valid_msg m LEFT JOIN bands b ON b.age_lo <= m.age AND (b.age_hi IS NULL OR m.age <= b.age_hi)
GROUP BY 1, 2
"""

# Versions 2 and 4 applied independently to every valid message.
_V2_V4 = with_ctes(PARSED_MESSAGES_CTE) + """
, v2a AS (
  SELECT *, coalesce(age BETWEEN 26 AND 64, false) AS a1, coalesce(age BETWEEN 18 AND 25, false) AS a2,
         coalesce(premium > 0 AND NOT hasIncident, false) AS a3, coalesce(hasIncident, false) AS a4,
         coalesce(premium > 1000, false) AS a5,
         coalesce(age BETWEEN 26 AND 64, false) AS b1, coalesce(age BETWEEN 18 AND 25, false) AS b2,
         coalesce(hasIncident, false) AS b3, coalesce(premium > 1100, false) AS b4
  FROM valid_msg
), steps AS (
  SELECT *,
    CASE WHEN a5 THEN 1000.0 ELSE CASE WHEN a4 THEN o3 * 1.5 ELSE o3 END END AS premium_old,
    list_filter([CASE WHEN a1 THEN 'base_adult' END, CASE WHEN a2 THEN 'base_young' END, CASE WHEN a3 THEN 'loyalty' END,
                 CASE WHEN a4 THEN 'incident_load' END, CASE WHEN a5 THEN 'ceiling' END], lambda x: x IS NOT NULL) AS fired_old,
    CASE WHEN b4 THEN 1100.0 ELSE CASE WHEN b3 THEN n2 * 1.5 ELSE n2 END END AS premium_new,
    list_filter([CASE WHEN b1 THEN 'base_adult' END, CASE WHEN b2 THEN 'base_young' END,
                 CASE WHEN b3 THEN 'incident_load' END, CASE WHEN b4 THEN 'ceiling' END], lambda x: x IS NOT NULL) AS fired_new
  FROM (
    SELECT *, CASE WHEN a3 THEN o2 - 40 ELSE o2 END AS o3, CASE WHEN b2 THEN 840.0 ELSE CASE WHEN b1 THEN 510.0 ELSE premium END END AS n2
    FROM (SELECT *, CASE WHEN a2 THEN 820.0 ELSE CASE WHEN a1 THEN 510.0 ELSE premium END END AS o2 FROM v2a)
  )
)
"""

RELEASE_IMPACT_SUMMARY_SQL = _V2_V4 + """
SELECT count(*) AS messages,
       count(*) FILTER (WHERE premium_old IS DISTINCT FROM premium_new) AS changed,
       count(*) FILTER (WHERE premium_old > 0) AS priced_old,
       count(*) FILTER (WHERE premium_new > 0) AS priced_new,
       sum(premium_old) FILTER (WHERE NOT isnan(premium_old)) AS sum_old,
       sum(premium_new) FILTER (WHERE NOT isnan(premium_new)) AS sum_new
FROM steps
"""

RULE_VERSION_IMPACT_SQL = _V2_V4 + """
SELECT topic, "partition", "offset", insuranceId, premium_old, premium_new, fired_old, fired_new FROM steps
WHERE premium_old IS DISTINCT FROM premium_new OR fired_old IS DISTINCT FROM fired_new
"""

BACKFILL_V2_SQL = _V2_V4 + """
SELECT topic, "partition", "offset", insuranceId, premium_old AS premium, fired_old AS fired_rules, 2 AS rule_version
FROM steps WHERE premium_old > 0
"""

PREMIUM_CHANGE_EVENTS_SQL = _PRICED + """
, l AS (
  SELECT *, lag(premium) OVER w AS prev, row_number() OVER w AS rn FROM priced
  WINDOW w AS (PARTITION BY insuranceId ORDER BY "timestamp", "partition", "offset")
)
SELECT topic, "partition", "offset", insuranceId, prev AS previous_premium, premium FROM l
WHERE rn > 1 AND prev IS DISTINCT FROM premium
"""


# Pricing as published: version 1 until seq 4 took effect, version 2 (seq 4,
# then seq 7 after the broken seq 6) until seq 10, version 4 from then on.
DOCUMENT_COLLECTIONS_SQL = _PRICED + """
SELECT CASE WHEN premium > 0 THEN 'AppliedWithRulesTest' ELSE 'AppliedWithOutRulesTest' END AS collection,
       topic, "partition", "offset", name, age, hasIncident, address, insuranceId, premium
FROM priced WHERE premium IS NOT NULL
"""

DECISION_AUDIT_LOG_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, fold AS (
  SELECT *, premium AS p0, CASE WHEN age BETWEEN 26 AND 64 THEN 510.0 ELSE premium END AS p1 FROM valid_msg
), fold2 AS (
  SELECT *, CASE WHEN age BETWEEN 18 AND 25 THEN 840.0 ELSE p1 END AS p2 FROM fold
), fold3 AS (
  SELECT *, CASE WHEN hasIncident THEN p2 * 1.5 ELSE p2 END AS p3 FROM fold2
), firings AS (
  SELECT topic, "partition", "offset", 1 AS k, 'base_adult' AS rule_id, p0 AS premium_before, p1 AS premium_after FROM fold3 WHERE age BETWEEN 26 AND 64
  UNION ALL
  SELECT topic, "partition", "offset", 2, 'base_young', p1, p2 FROM fold3 WHERE age BETWEEN 18 AND 25
  UNION ALL
  SELECT topic, "partition", "offset", 3, 'incident_load', p2, p3 FROM fold3 WHERE hasIncident
  UNION ALL
  SELECT topic, "partition", "offset", 4, 'ceiling', p3, 1100.0 FROM fold3 WHERE premium > 1100
)
SELECT topic, "partition", "offset",
       CAST(row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY k) AS INTEGER) AS step,
       rule_id, premium_before, premium_after,
       CASE WHEN premium_before IS DISTINCT FROM premium_after THEN ['premium'] ELSE [] END AS changed, 4 AS rule_version
FROM firings
"""

AS_PUBLISHED_CTE = """
spans AS (
  SELECT * FROM (VALUES
    (1::BIGINT, 1, TIMESTAMPTZ '2026-02-20 00:00:00+00', TIMESTAMPTZ '2026-03-10 09:30:00+00'),
    (4::BIGINT, 2, TIMESTAMPTZ '2026-03-10 09:30:00+00', TIMESTAMPTZ '2026-03-18 14:25:00+00'),
    (7::BIGINT, 2, TIMESTAMPTZ '2026-03-18 14:25:00+00', TIMESTAMPTZ '2026-03-25 17:45:00+00'),
    (10::BIGINT, 4, TIMESTAMPTZ '2026-03-25 17:45:00+00', NULL)
  ) AS t(release_seq, rule_version, valid_from, valid_to)
), m AS (
  SELECT v.*, s.release_seq, s.rule_version FROM valid_msg v
  JOIN spans s ON v."timestamp" >= s.valid_from AND (s.valid_to IS NULL OR v."timestamp" < s.valid_to)
), c AS (
  SELECT *,
    -- version 1: base_adult, base_senior, base_young, incident_load, ceiling at 1000
    coalesce(age BETWEEN 26 AND 59, false) AS v1a, coalesce(age BETWEEN 60 AND 84, false) AS v1s,
    coalesce(age BETWEEN 18 AND 25, false) AS v1y,
    -- version 2: base_adult, base_young, loyalty, incident_load, ceiling at 1000
    coalesce(age BETWEEN 26 AND 64, false) AS v2a, coalesce(age BETWEEN 18 AND 25, false) AS v2y,
    coalesce(premium > 0 AND NOT hasIncident, false) AS v2l,
    -- version 4: base_adult, base_young, incident_load, ceiling at 1100
    coalesce(hasIncident, false) AS inc, coalesce(premium > 1000, false) AS c1000, coalesce(premium > 1100, false) AS c1100
  FROM m
), p AS (
  SELECT *,
    CASE rule_version
      WHEN 1 THEN CASE WHEN v1y THEN 820.0 WHEN v1s THEN 690.0 WHEN v1a THEN 480.0 ELSE premium END
      WHEN 2 THEN (CASE WHEN v2y THEN 820.0 WHEN v2a THEN 510.0 ELSE premium END) - CASE WHEN v2l THEN 40 ELSE 0 END
      ELSE CASE WHEN v2y THEN 840.0 WHEN v2a THEN 510.0 ELSE premium END END AS base
  FROM c
), q AS (
  SELECT *,
    CASE WHEN (rule_version < 4 AND c1000) THEN 1000.0 WHEN (rule_version = 4 AND c1100) THEN 1100.0
         WHEN inc THEN base * 1.5 ELSE base END AS final,
    list_filter(CASE rule_version
      WHEN 1 THEN [CASE WHEN v1a THEN 'base_adult' END, CASE WHEN v1s THEN 'base_senior' END, CASE WHEN v1y THEN 'base_young' END,
                   CASE WHEN inc THEN 'incident_load' END, CASE WHEN c1000 THEN 'ceiling' END]
      WHEN 2 THEN [CASE WHEN v2a THEN 'base_adult' END, CASE WHEN v2y THEN 'base_young' END, CASE WHEN v2l THEN 'loyalty' END,
                   CASE WHEN inc THEN 'incident_load' END, CASE WHEN c1000 THEN 'ceiling' END]
      ELSE [CASE WHEN v2a THEN 'base_adult' END, CASE WHEN v2y THEN 'base_young' END,
            CASE WHEN inc THEN 'incident_load' END, CASE WHEN c1100 THEN 'ceiling' END] END, lambda x: x IS NOT NULL) AS fired_rules
  FROM p
)"""

STREAM_RULES_AS_PUBLISHED_SQL = with_ctes(PARSED_MESSAGES_CTE, AS_PUBLISHED_CTE) + """
SELECT topic, "partition", "offset", insuranceId, age, hasIncident, final AS premium, fired_rules, release_seq, rule_version
FROM q WHERE final > 0
"""

RELEASE_PREMIUM_SUMMARY_SQL = with_ctes(PARSED_MESSAGES_CTE, AS_PUBLISHED_CTE) + """
SELECT release_seq, rule_version, count(*) AS messages, count(*) FILTER (WHERE final > 0) AS priced,
       sum(final) FILTER (WHERE final > 0 AND NOT isnan(final)) AS premium_sum,
       avg(final) FILTER (WHERE final > 0 AND NOT isnan(final)) AS premium_avg,
       min("timestamp") AS first_message, max("timestamp") AS last_message
FROM q GROUP BY 1, 2
"""

# Cleanup v1, then pricing v4, then surcharge v1, each on the previous stage's record.
RULESET_CHAIN_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, c0 AS (
  SELECT *, name IS NOT NULL AS t1, address IS NOT NULL AS t2, coalesce(age < 0 OR age > 120, false) AS t3 FROM valid_msg
), c1 AS (
  SELECT topic, "partition", "offset", hasIncident,
         CASE WHEN t1 THEN trim(regexp_replace(name, '\\s+', ' ', 'g')) ELSE name END AS name,
         CASE WHEN t2 THEN upper(trim(regexp_replace(address, '\\s+', ' ', 'g'))) ELSE address END AS address,
         CASE WHEN t3 THEN NULL ELSE age END AS age,
         CASE WHEN t3 THEN 0.0 ELSE premium END AS premium,
         list_filter([CASE WHEN t1 THEN 'trim_name' END, CASE WHEN t2 THEN 'upper_address' END,
                      CASE WHEN t3 THEN 'age_sanity' END], lambda x: x IS NOT NULL) AS f1
  FROM c0
), c2 AS (
  SELECT *, coalesce(age BETWEEN 26 AND 64, false) AS m1, coalesce(age BETWEEN 18 AND 25, false) AS m2,
         coalesce(hasIncident, false) AS m3, coalesce(premium > 1100, false) AS m4 FROM c1
), c3 AS (
  SELECT topic, "partition", "offset", name, address, age,
         CASE WHEN m4 THEN 1100.0 ELSE
           CASE WHEN m3 THEN (CASE WHEN m2 THEN 840.0 WHEN m1 THEN 510.0 ELSE premium END) * 1.5
                ELSE (CASE WHEN m2 THEN 840.0 WHEN m1 THEN 510.0 ELSE premium END) END END AS premium,
         list_concat(f1, list_filter([CASE WHEN m1 THEN 'base_adult' END, CASE WHEN m2 THEN 'base_young' END,
                      CASE WHEN m3 THEN 'incident_load' END, CASE WHEN m4 THEN 'ceiling' END], lambda x: x IS NOT NULL)) AS f2
  FROM c2
), c4 AS (
  SELECT *, coalesce(address LIKE '%, KL', false) AS k, coalesce(address LIKE '%, OH', false) AS o FROM c3
)
SELECT topic, "partition", "offset", name, address, age,
       premium + CASE WHEN k THEN 60 ELSE 0 END + CASE WHEN o THEN 35 ELSE 0 END AS premium,
       list_concat(f2, list_filter([CASE WHEN k THEN 'region_kl' END, CASE WHEN o THEN 'region_oh' END], lambda x: x IS NOT NULL)) AS fired_rules,
       [1, 4, 1] AS versions
FROM c4
"""


# Released valid pricing versions 1, 2 and 4; a rule fires when its condition
# holds on the input record.
RULE_FIRE_COUNTS_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
, n AS (SELECT count(*) AS messages FROM valid_msg),
f AS (
  SELECT * FROM (VALUES
    (1, 'base_adult'), (1, 'base_senior'), (1, 'base_young'), (1, 'incident_load'), (1, 'ceiling'),
    (2, 'base_adult'), (2, 'base_young'), (2, 'loyalty'), (2, 'incident_load'), (2, 'ceiling'),
    (4, 'base_adult'), (4, 'base_young'), (4, 'incident_load'), (4, 'ceiling')
  ) AS t(version, rule_id)
)
SELECT f.version, f.rule_id,
  (SELECT count(*) FROM valid_msg m WHERE CASE
     WHEN f.version = 1 AND f.rule_id = 'base_adult' THEN m.age BETWEEN 26 AND 59
     WHEN f.version = 1 AND f.rule_id = 'base_senior' THEN m.age BETWEEN 60 AND 84
     WHEN f.version = 1 AND f.rule_id = 'base_young' THEN m.age BETWEEN 18 AND 25
     WHEN f.version = 2 AND f.rule_id = 'base_young' THEN m.age BETWEEN 18 AND 25
     WHEN f.version = 4 AND f.rule_id = 'base_young' THEN m.age BETWEEN 18 AND 25
     WHEN f.rule_id = 'base_adult' THEN m.age BETWEEN 26 AND 64
     WHEN f.rule_id = 'loyalty' THEN m.premium > 0 AND NOT m.hasIncident
     WHEN f.rule_id = 'incident_load' THEN m.hasIncident
     WHEN f.version = 4 THEN m.premium > 1100
     ELSE m.premium > 1000 END) AS fired,
  n.messages
FROM f, n
"""


# Every message with its outcome class.
STREAM_ROUTES_SQL = _PRICED + """
SELECT topic, "partition", "offset", 'invalid' AS route, CAST(NULL AS DOUBLE) AS premium FROM parsed WHERE NOT valid
UNION ALL
SELECT topic, "partition", "offset",
       CASE WHEN premium IS NULL THEN 'unpriced' WHEN premium > 0 THEN 'with_rules' ELSE 'without_rules' END, premium
FROM priced
"""

# The main job over the topic without producer retries.
PRICED_UNIQUE_MESSAGES_SQL = with_ctes(
    """
kept AS (
  SELECT t.* FROM policy_topic t
  WHERE NOT EXISTS (
    SELECT 1 FROM policy_topic e
    WHERE e.topic = t.topic AND e."partition" = t."partition" AND e."offset" < t."offset"
      AND e.key IS NOT DISTINCT FROM t.key AND e.value IS NOT DISTINCT FROM t.value
      AND abs(epoch_us(e."timestamp") - epoch_us(t."timestamp")) <= 600000000
  )
)""",
    PARSED_MESSAGES_CTE.replace("FROM policy_topic", "FROM kept"),
    PRICED_V4_CTE,
) + """
SELECT topic, "partition", "offset", insuranceId, premium, fired_rules, rule_version FROM results
"""
