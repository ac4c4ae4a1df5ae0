"""Rule sets as data: validation, effective releases, timelines and diffs.

A release is a row of the append-only ``rule_releases`` log; the highest ``seq``
whose version passes validation is in force, so a rollback is just another row
and a broken release leaves the last good one in place. Rule expressions are
Spark SQL, checked by Spark's own parser and analyzer against the record
schema; no parser of our own is involved.

Rule tables are small by nature (they are written by people), so the rules of
the versions being checked or applied are brought to the driver to compile into
expressions. Everything that touches records stays distributed.
"""

from __future__ import annotations

import contextlib
import logging
import re
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rulestream.schema import BAND_RULESET, RECORD_COLUMNS, RECORD_SCHEMA, RECORD_TYPES
from rulestream.sources.tables import read_table

# Rejection codes a release can carry.
NO_RULES = "no_rules"
DUPLICATE_RULE_ID = "duplicate_rule_id"
UNKNOWN_COLUMN = "unknown_column"
CONDITION_NOT_BOOLEAN = "condition_not_boolean"
NONDETERMINISTIC = "nondeterministic"
BAD_EXPRESSION = "bad_expression"
BAND_OVERLAP = "band_overlap"

# What reads the clock or the session: fixed within a query, but not between runs.
_SURROUNDINGS = re.compile(
    r"\b(?:current_(?:date|time|timestamp|timezone|user|database|schema|catalog)|localtimestamp|curdate|session_user"
    r"|(?:now|user|unix_timestamp)\s*\(\s*\))",
    re.I,
)
_LITERAL = re.compile(r"""(\b(?:date|timestamp(?:_ltz|_ntz)?)\s*)?('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*")""", re.I)
_MOVING_DATES = ("now", "today", "tomorrow", "yesterday")


@dataclass(frozen=True)
class Rule:
    rule_id: str
    priority: int
    condition: str | None
    actions: tuple[tuple[str, str | None], ...]

    @property
    def action_map(self) -> dict[str, str | None]:
        return dict(self.actions)


@dataclass(frozen=True)
class RuleSet:
    """One version of a rule set, with its rules in firing order."""

    name: str
    version: int
    rules: tuple[Rule, ...]
    seq: int | None = None
    written: tuple[str, ...] = field(default=())


def firing_order(rules: list[Rule]) -> list[Rule]:
    """Priority descending, then rule_id ascending by code point."""
    return sorted(rules, key=lambda r: (-r.priority, r.rule_id))


# ---------------------------------------------------------------------------
# Expression checks
# ---------------------------------------------------------------------------

_CHECK_CACHE: dict[tuple[str, str, str | None], frozenset[str]] = {}


@contextlib.contextmanager
def expected_failures():
    """Keep PySpark from logging, as errors, the analysis failures a check provokes on purpose."""
    loggers = [logging.getLogger(n) for n in ("SQLQueryContextLogger", "DataFrameQueryContextLogger")]
    levels = [lg.level for lg in loggers]
    for lg in loggers:
        lg.setLevel(logging.CRITICAL + 1)
    try:
        yield
    finally:
        for lg, level in zip(loggers, levels):
            lg.setLevel(level)


def _record_frame(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], RECORD_SCHEMA)


def _analysis_codes(exc: Exception) -> set[str]:
    cond = ""
    getter = getattr(exc, "getCondition", None) or getattr(exc, "getErrorClass", None)
    if getter is not None:
        cond = getter() or ""
    if cond.startswith("UNRESOLVED_COLUMN") or cond.startswith("UNRESOLVED_FIELD"):
        return {UNKNOWN_COLUMN}
    return {BAD_EXPRESSION}


def _reads_surroundings(text: str) -> bool:
    """Whether an expression reads the clock, by function or as in ``date'today'``, or the session."""
    moving = any(kind and value[1:-1].strip().lower() in _MOVING_DATES for kind, value in _LITERAL.findall(text))
    return moving or bool(_SURROUNDINGS.search(_LITERAL.sub("''", text)))


def _probe(records: DataFrame, exprs: list) -> None:
    """Fail analysis unless every expression gives one fixed value for each record.

    A join condition takes no nondeterministic expression, aggregate, window or
    generator, and the body of a higher-order function takes no subquery.
    """
    other = records.sparkSession.range(0).withColumnRenamed("id", "__probe_id")
    condition = F.col("__probe_id").isNull()
    for e in exprs:
        condition = condition | e.isNotNull()
    records.limit(0).join(other, condition).schema
    records.select(F.transform(F.array(F.lit(1)), lambda _: F.array(*[e.isNotNull() for e in exprs]))).schema


def check_expression(spark: SparkSession, text: str | None, role: str, target: str | None = None) -> frozenset[str]:
    """Rejection codes for one rule expression (see ``_check_expression``)."""
    with expected_failures():
        return _check_expression(spark, text, role, target)


def _check_expression(spark: SparkSession, text: str | None, role: str, target: str | None = None) -> frozenset[str]:
    """Rejection codes for one rule expression.

    ``role`` is ``'condition'`` or ``'action'``; an action also names the column
    it writes. A null condition is allowed and never matches.
    """
    key = (role, text, target)
    if key in _CHECK_CACHE:
        return _CHECK_CACHE[key]
    codes: set[str] = set()
    if role == "action" and target not in RECORD_COLUMNS:
        codes.add(UNKNOWN_COLUMN)
    if text is None:
        if role == "action":
            codes.add(BAD_EXPRESSION)
        _CHECK_CACHE[key] = frozenset(codes)
        return _CHECK_CACHE[key]
    if _reads_surroundings(text):
        codes.add(NONDETERMINISTIC)
    records = _record_frame(spark)
    while True:
        try:
            expr = F.expr(text)
            schema = records.select(expr.alias("x")).schema
            break
        except ParseException:
            codes.add(BAD_EXPRESSION)
            _CHECK_CACHE[key] = frozenset(codes)
            return _CHECK_CACHE[key]
        except AnalysisException as exc:
            found = _analysis_codes(exc)
            codes |= found
            missing = (exc.getMessageParameters() or {}).get("objectName", "").strip("`")
            if found != {UNKNOWN_COLUMN} or not missing or "`" in missing or missing in records.columns:
                _CHECK_CACHE[key] = frozenset(codes)
                return _CHECK_CACHE[key]
            # with the missing column as null, the other checks can still run
            records = records.withColumn(missing, F.lit(None))
    dtype = schema.fields[0].dataType
    if role == "condition" and not isinstance(dtype, (T.BooleanType, T.NullType)):
        codes.add(CONDITION_NOT_BOOLEAN)
    if role == "action" and target in RECORD_TYPES:
        try:
            records.select(expr.cast(RECORD_TYPES[target])).schema
        except AnalysisException:
            codes.add(BAD_EXPRESSION)
    try:
        _probe(records, [expr])
    except AnalysisException as exc:
        cond = (getattr(exc, "getCondition", lambda: "")() or "")
        nondeterministic = "NON_DETERMINISTIC" in cond or "nondeterministic" in str(exc).lower()
        codes.add(NONDETERMINISTIC if nondeterministic else BAD_EXPRESSION)
    _CHECK_CACHE[key] = frozenset(codes)
    return _CHECK_CACHE[key]


def _version_is_clean(spark: SparkSession, rows: list) -> bool:
    """All expressions of one version pass (see ``_check_version``)."""
    with expected_failures():
        return _check_version(spark, rows)


def _check_version(spark: SparkSession, rows: list) -> bool:
    """Check all expressions of one version with a single analysis and one probe.

    Most released versions are valid, so this is the usual path; any failure
    sends the caller to the per-expression checks that name the reason.
    """
    entries = []
    for r in rows:
        if r["condition"] is not None:
            entries.append(("condition", r["condition"], None))
        for target, text in (r["actions"] or {}).items():
            entries.append(("action", text, target))
    if all((role, text, target) in _CHECK_CACHE for role, text, target in entries):
        return not any(_CHECK_CACHE[(role, text, target)] for role, text, target in entries)
    if any(role == "action" and (target not in RECORD_TYPES or text is None) for role, text, target in entries):
        return False
    if any(text is not None and _reads_surroundings(text) for _role, text, _target in entries):
        return False
    records = _record_frame(spark)
    try:
        cols = []
        for i, (role, text, target) in enumerate(entries):
            e = F.expr(text)
            cols.append((e.cast(RECORD_TYPES[target]) if role == "action" else e).alias(f"e{i}"))
        if not cols:
            return True
        schema = records.select(*cols).schema
        for (role, _text, _target), fld in zip(entries, schema.fields):
            if role == "condition" and not isinstance(fld.dataType, (T.BooleanType, T.NullType)):
                return False
        _probe(records, cols)
    except (ParseException, AnalysisException):
        return False
    for key in entries:
        _CHECK_CACHE[key] = frozenset()
    return True


def rule_codes(spark: SparkSession, condition: str | None, actions: dict[str, str | None]) -> set[str]:
    codes = set(check_expression(spark, condition, "condition"))
    for target, text in (actions or {}).items():
        codes |= check_expression(spark, text, "action", target)
    return codes


# ---------------------------------------------------------------------------
# Release validation
# ---------------------------------------------------------------------------


def distinct_releases(releases: DataFrame) -> DataFrame:
    """One row per seq; repeated log rows are copies."""
    return releases.dropDuplicates(["seq"])


VALIDATION_SCHEMA = "ruleset string, seq bigint, version int, valid boolean, reasons array<string>"


def _bands_overlap(bands: list) -> bool:
    """True when two bands share an age for some incident value (sorted sweep, no pairs)."""
    for value in (False, True):
        covering = sorted(
            (b["age_lo"], b["age_hi"] if b["age_hi"] is not None else 2**62)
            for b in bands
            if b["incident"] is None or b["incident"] == value
        )
        reach = None
        for lo, hi in covering:
            if reach is not None and lo <= reach:
                return True
            reach = hi if reach is None else max(reach, hi)
    return False


@dataclass(frozen=True)
class ReleaseState:
    """Every published release with its validation result, and the released rules."""

    checks: tuple[tuple[str, int, int, bool, tuple[str, ...]], ...]
    rules: dict

    def effective(self, name: str) -> tuple[int, int] | None:
        """(seq, version) of the release in force for ``name``, or None."""
        good = [(seq, version) for ruleset, seq, version, valid, _ in self.checks if ruleset == name and valid]
        return max(good) if good else None

    def ruleset(self, name: str) -> RuleSet:
        eff = self.effective(name)
        if eff is None:
            raise ValueError(f"rule set {name!r} has no valid release")
        seq, version = eff
        return _ruleset_from_rows(name, version, self.rules.get((name, version), []), seq)


def check_releases(spark: SparkSession, releases: DataFrame, rulebook: DataFrame, bands: DataFrame) -> ReleaseState:
    """Validate every published release.

    The release log and the rules and bands of released versions are brought to
    the driver, because the rules must be compiled there anyway and every
    expression is checked by Spark's parser and analyzer. Drafts stay where they
    are, however many the rulebook holds.
    """
    released = releases.select("ruleset", "version").distinct()
    rules_in_use = rulebook.filter(F.col("ruleset") != BAND_RULESET).join(released, ["ruleset", "version"], "left_semi")
    bands_in_use = bands.filter(F.col("ruleset") == BAND_RULESET).join(released, ["ruleset", "version"], "left_semi")
    # The three reads are independent small jobs; running them side by side
    # keeps release resolution short for every job that needs it.
    with ThreadPoolExecutor(max_workers=3) as pool:
        reads = [
            distinct_releases(releases).select("ruleset", "seq", "version"),
            rules_in_use.select("ruleset", "version", "rule_id", "priority", "condition", "actions"),
            bands_in_use.select("ruleset", "version", "band_id", "age_lo", "age_hi", "incident"),
        ]
        rel, rule_rows, band_rows = pool.map(lambda df: df.collect(), reads)
    versions = {(r["ruleset"], r["version"]) for r in rel}
    rules: dict = {}
    for r in rule_rows:
        rules.setdefault((r["ruleset"], r["version"]), []).append(r)
    band_sets: dict = {}
    for b in band_rows:
        band_sets.setdefault((b["ruleset"], b["version"]), []).append(b)

    reasons: dict = {}
    for key in versions:
        codes: set[str] = set()
        rows = band_sets.get(key, []) if key[0] == BAND_RULESET else rules.get(key, [])
        if not rows:
            codes.add(NO_RULES)
        ids = [r["band_id"] if key[0] == BAND_RULESET else r["rule_id"] for r in rows]
        if len(ids) != len(set(ids)):
            codes.add(DUPLICATE_RULE_ID)
        if key[0] == BAND_RULESET:
            if _bands_overlap(rows):
                codes.add(BAND_OVERLAP)
        elif rows and not _version_is_clean(spark, rows):
            for r in rows:
                codes |= rule_codes(spark, r["condition"], dict(r["actions"] or {}))
        reasons[key] = tuple(sorted(codes))
    checks = tuple(
        (r["ruleset"], int(r["seq"]), int(r["version"]), not reasons[(r["ruleset"], r["version"])], reasons[(r["ruleset"], r["version"])])
        for r in sorted(rel, key=lambda r: r["seq"])
    )
    return ReleaseState(checks, rules)


def release_state(spark: SparkSession, base_dir: str) -> ReleaseState:
    return check_releases(
        spark,
        read_table(spark, base_dir, "rule_releases"),
        read_table(spark, base_dir, "rulebook"),
        read_table(spark, base_dir, "rate_bands"),
    )


def validate_releases(spark: SparkSession, releases: DataFrame, rulebook: DataFrame, bands: DataFrame) -> DataFrame:
    """Whether each published release names a usable rule-set version.

    One row per distinct seq: ``ruleset, seq, version, valid, reasons``, where
    reasons is the sorted set of rejection codes. Names match exactly.
    """
    state = check_releases(spark, releases, rulebook, bands)
    return spark.createDataFrame([(a, b, c, d, list(e)) for a, b, c, d, e in state.checks], VALIDATION_SCHEMA)


def validated_releases(spark: SparkSession, base_dir: str) -> DataFrame:
    state = release_state(spark, base_dir)
    return spark.createDataFrame([(a, b, c, d, list(e)) for a, b, c, d, e in state.checks], VALIDATION_SCHEMA)


def effective_releases(validated: DataFrame) -> DataFrame:
    """The release in force per rule set: the highest valid seq."""
    w = Window.partitionBy("ruleset").orderBy(F.col("seq").desc())
    return (
        validated.filter("valid")
        .withColumn("rn", F.row_number().over(w))
        .filter("rn = 1")
        .select("ruleset", "seq", "version")
    )


def release_timeline(validated: DataFrame, releases: DataFrame) -> DataFrame:
    """Intervals during which each effective release was in force.

    At any instant the effective release is the highest valid seq published by
    then. A running maximum of seq over publication time gives it at each
    publication instant; consecutive instants with the same seq merge.
    """
    rel = distinct_releases(releases).select("seq", "published_at")
    good = validated.filter("valid").join(rel, "seq").select("ruleset", "seq", "version", "published_at")
    by_time = Window.partitionBy("ruleset").orderBy("published_at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    instants = (
        good.withColumn("eff_seq", F.max("seq").over(by_time))
        .groupBy("ruleset", "published_at")
        .agg(F.max("eff_seq").alias("eff_seq"))
    )
    order = Window.partitionBy("ruleset").orderBy("published_at")
    changes = instants.withColumn("prev", F.lag("eff_seq").over(order)).filter(
        F.col("prev").isNull() | (F.col("prev") != F.col("eff_seq"))
    )
    versions = good.select(F.col("seq").alias("eff_seq"), "version")
    return (
        changes.withColumn("valid_to", F.lead("published_at").over(order))
        .join(versions, "eff_seq")
        .select(
            "ruleset",
            F.col("eff_seq").alias("seq"),
            "version",
            F.col("published_at").alias("valid_from"),
            "valid_to",
        )
    )


def release_audit(validated: DataFrame, releases: DataFrame) -> DataFrame:
    """Per rule set and publisher: releases, rejected ones, rollbacks, last publish time.

    A rollback returns to a version released earlier in the same rule set and
    differs from the version released immediately before it.
    """
    rel = distinct_releases(releases).select("seq", "published_at", "published_by")
    r = validated.join(rel, "seq")
    by_seq = Window.partitionBy("ruleset").orderBy("seq")
    first_of_version = Window.partitionBy("ruleset", "version").orderBy("seq")
    r = r.withColumn("prev_version", F.lag("version").over(by_seq)).withColumn(
        "nth", F.row_number().over(first_of_version)
    )
    rollback = (F.col("nth") > 1) & (F.col("prev_version") != F.col("version"))
    return r.groupBy("ruleset", "published_by").agg(
        F.count("*").alias("releases"),
        F.count(F.when(~F.col("valid"), 1)).alias("rejected"),
        F.count(F.when(rollback, 1)).alias("rollbacks"),
        F.max("published_at").alias("last_published"),
    )


# ---------------------------------------------------------------------------
# Loading a rule set for application
# ---------------------------------------------------------------------------


def _ruleset_from_rows(name: str, version: int, rows: list, seq: int | None = None) -> RuleSet:
    # Exact copies of a rule row are one rule; a release with two different
    # rules under one id is rejected by validation instead.
    rules = firing_order(
        list(
            {
                Rule(r["rule_id"], int(r["priority"]), r["condition"], tuple(sorted((r["actions"] or {}).items())))
                for r in rows
            }
        )
    )
    written = tuple(sorted({c for rule in rules for c, _ in rule.actions}))
    return RuleSet(name, int(version), tuple(rules), seq, written)


def load_ruleset(rulebook: DataFrame, name: str, version: int, seq: int | None = None) -> RuleSet:
    """The rules of one rule-set version, in firing order."""
    rows = rulebook.filter((F.col("ruleset") == name) & (F.col("version") == version)).select(
        "rule_id", "priority", "condition", "actions"
    )
    rows = rows.collect()
    return _ruleset_from_rows(name, version, rows, seq)


def require_valid(spark: SparkSession, base_dir: str, name: str, version: int) -> None:
    """Refuse a rule-set version that would be rejected if it were released."""
    releases = spark.createDataFrame([(name, -1, int(version))], "ruleset string, seq bigint, version int")
    state = check_releases(spark, releases, read_table(spark, base_dir, "rulebook"), read_table(spark, base_dir, "rate_bands"))
    _, _, _, ok, reasons = state.checks[0]
    if not ok:
        raise ValueError(f"rule set {name} version {version} is invalid: {list(reasons)}")


def effective_ruleset(spark: SparkSession, base_dir: str, name: str) -> RuleSet:
    """The release of ``name`` in force now, loaded for application."""
    return release_state(spark, base_dir).ruleset(name)


def current_rules(validated: DataFrame, rulebook: DataFrame) -> DataFrame:
    """Each rule set's effective release with its rules in firing order."""
    eff = effective_releases(validated).filter(F.col("ruleset") != BAND_RULESET)
    order = Window.partitionBy("ruleset").orderBy(F.col("priority").desc(), F.col("rule_id"))
    return (
        eff.withColumnRenamed("seq", "release_seq")
        .join(rulebook, ["ruleset", "version"])
        .withColumn("fire_order", F.row_number().over(order))
        .select("ruleset", "release_seq", "version", "rule_id", "fire_order", "priority", "condition", "actions")
    )


def ruleset_diff(rulebook: DataFrame, name: str, old_version: int, new_version: int) -> DataFrame:
    """Rule-by-rule changes between two versions of a rule set."""

    def side(version: int, tag: str) -> DataFrame:
        rules = rulebook.filter((F.col("ruleset") == name) & (F.col("version") == version))
        return rules.groupBy("rule_id").agg(
            F.count("*").alias(f"n_{tag}"),
            F.first("priority").alias(f"priority_{tag}"),
            F.first("condition").alias(f"condition_{tag}"),
            F.first(F.array_sort(F.map_entries("actions"))).alias(f"actions_{tag}"),
        )

    both = side(old_version, "old").join(side(new_version, "new"), "rule_id", "full")
    differs = {
        f: ~F.col(f"{f}_old").eqNullSafe(F.col(f"{f}_new")) for f in ("actions", "condition", "priority")
    }
    changed_fields = F.array_compact(F.array(*[F.when(differs[f], F.lit(f)) for f in sorted(differs)]))
    change = (
        F.when((F.col("n_old") > 1) | (F.col("n_new") > 1), "ambiguous")
        .when(F.col("n_old").isNull(), "added")
        .when(F.col("n_new").isNull(), "removed")
        .when(F.size(changed_fields) > 0, "changed")
        .otherwise("same")
    )
    return both.select(
        "rule_id",
        change.alias("change"),
        F.when(change == "changed", changed_fields).otherwise(F.array().cast("array<string>")).alias(
            "changed_fields"
        ),
    )
