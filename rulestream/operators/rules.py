"""Applying a rule set to records as ordinary column expressions.

Single-pass firing evaluates every condition on the input record, then fires
the matching rules in order; each action sees earlier writes and the last write
wins. Chained firing re-evaluates conditions after every firing, so one rule's
write can enable another. Both compile to projections only: no Python, no
shuffle, one row out per row in, and the plan grows linearly (single pass) or
quadratically (chained) in the number of rules, never with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.functions.records import seal
from rulestream.operators.rulesets import RuleSet
from rulestream.schema import RECORD_TYPES


def _condition(rule) -> Column:
    if rule.condition is None:
        return F.lit(False)
    return F.coalesce(F.expr(rule.condition).cast("boolean"), F.lit(False))


def _typed(expr_text: str | None, column: str, types: dict) -> Column:
    value = F.lit(None) if expr_text is None else F.expr(expr_text)
    return value.cast(types[column])


def fired_list(marks: list[tuple[Column, str]]) -> Column:
    """Ids of the marked rules, in order, as a codegen-friendly concat of arrays."""
    empty = F.array().cast("array<string>")
    if not marks:
        return empty
    return F.concat(*[F.when(m, F.array(F.lit(rule_id))).otherwise(empty) for m, rule_id in marks])


def plan_barrier(df: DataFrame, columns: list[str]) -> DataFrame:
    """Stop later filters from being substituted back through the rule projections.

    A filter on a rule-written column would otherwise be rewritten through each
    projection, doubling in size per rule. Only the written columns pass through
    the barrier, so filters on the others still push down to the scan.
    """
    return seal(df, columns)


def apply_rules(
    df: DataFrame,
    ruleset: RuleSet,
    *,
    fired_col: str = "fired_rules",
    version_col: str | None = "rule_version",
    barrier: bool = True,
    guard: Column | None = None,
) -> DataFrame:
    """Single-pass firing of ``ruleset`` on every row of ``df``.

    Conditions are evaluated on the input row and a null result does not match.
    Matching rules fire in order (priority descending, then rule_id); each rule's
    assignments are simultaneous, see earlier writes and are cast to the
    column's type. Adds ``fired_col`` (rule ids in firing order) and, when
    given, ``version_col``. With ``guard``, rules fire only on rows where the
    guard is true, so several versions can be applied in one pass to rows that
    each name their version. Works on batch and streaming DataFrames.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    types.update({k: v for k, v in RECORD_TYPES.items() if k not in types})
    base = df.columns
    rules = list(ruleset.rules)
    marks = [f"__m{i}" for i in range(len(rules))]
    conds = [_condition(r) for r in rules]
    if guard is not None:
        conds = [F.coalesce(guard, F.lit(False)) & c for c in conds]
    out = df.select(*base, *[c.alias(m) for c, m in zip(conds, marks)])
    for rule, mark in zip(rules, marks):
        actions = rule.action_map
        out = out.select(
            *[
                F.when(F.col(mark), _typed(actions[c], c, types)).otherwise(F.col(c)).alias(c)
                if c in actions
                else F.col(c)
                for c in base
            ],
            *marks,
        )
    fired = fired_list([(F.col(m), r.rule_id) for r, m in zip(rules, marks)])
    extra = [fired.alias(fired_col)]
    if version_col:
        extra.append(F.lit(ruleset.version).cast("int").alias(version_col))
    out = out.select(*base, *extra)
    written = [c for c in base if any(c in r.action_map for r in rules)] + [e for e in (fired_col, version_col) if e]
    return plan_barrier(out, written) if barrier else out


def explain_rules(df: DataFrame, ruleset: RuleSet, column: str = "premium") -> DataFrame:
    """Single-pass firing as in ``apply_rules``, with one row for each rule that fired.

    One fold over the rules carries the record along and notes every firing: ``step``
    (from 1, in firing order), ``rule_id``, ``<column>_before`` and ``<column>_after``, and
    ``changed``, the sorted names of the columns whose values the rule's writes changed
    (null equals null and NaN equals NaN). The columns of ``df`` hold the final record.
    Rows on which no rule fired are left out.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    base, rules = df.columns, list(ruleset.rules)
    marks = [f"__m{i}" for i in range(len(rules))]
    out, steps = df.select(*base, *[_condition(r).alias(m) for r, m in zip(rules, marks)]), []
    for i, (rule, mark) in enumerate(zip(rules, marks)):
        actions = rule.action_map
        written = [F.when(F.col(mark), _typed(text, c, types)).otherwise(F.col(c)).alias(f"__new_{c}") for c, text in actions.items()]
        changes = [(~F.col(c).eqNullSafe(F.col(f"__new_{c}")), c) for c in sorted(actions)]
        firing = F.struct(
            sum((F.col(m).cast("int") for m in marks[:i]), F.lit(1)).alias("step"),
            F.lit(rule.rule_id).alias("rule_id"),
            F.col(column).alias(f"{column}_before"),
            F.col(f"__new_{column}" if column in actions else column).alias(f"{column}_after"),
            fired_list(changes).alias("changed"),
        )
        record = [F.col(f"__new_{c}").alias(c) if c in actions else F.col(c) for c in base]
        out = out.select("*", *written).select(*record, *marks, *steps, F.when(F.col(mark), firing).alias(f"__step{i}"))
        steps.append(f"__step{i}")
    if not rules:
        value = types[column].simpleString()
        nothing = f"array<struct<step: int, rule_id: string, {column}_before: {value}, {column}_after: {value}, changed: array<string>>>"
        firings = F.array().cast(nothing)
    else:
        firings = F.array(*steps)
    # rules that didn't fire leave nulls; dropping them as rows is cheaper than filtering each array
    noted = out.select(*base, F.explode(firings).alias("__firing")).filter(F.col("__firing").isNotNull())
    return noted.select(*base, "__firing.*")


def apply_rules_chained(
    df: DataFrame,
    ruleset: RuleSet,
    *,
    fired_col: str = "fired_rules",
    version_col: str | None = "rule_version",
) -> DataFrame:
    """Chained firing: repeatedly fire the first unfired rule whose condition holds now.

    Each rule fires at most once per row, so N rules finish within N steps.
    Every step is one projection that picks the next rule by a CASE over the
    current values and applies its assignments simultaneously.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    base = df.columns
    rules = list(ruleset.rules)
    n = len(rules)
    flags = [f"__f{i}" for i in range(n)]
    out = df.select(*base, *[F.lit(False).alias(f) for f in flags], F.array().cast("array<string>").alias("__fired"))
    ids = F.array(*[F.lit(r.rule_id) for r in rules]) if rules else None
    for _step in range(n):
        pick = None
        for i, rule in enumerate(rules):
            eligible = ~F.col(flags[i]) & _condition(rule)
            pick = F.when(eligible, F.lit(i)) if pick is None else pick.when(eligible, F.lit(i))
        out = out.withColumn("__pick", pick)
        new_cols = []
        for c in base:
            writers = [(i, r.action_map[c]) for i, r in enumerate(rules) if c in r.action_map]
            if not writers:
                new_cols.append(F.col(c))
                continue
            value = None
            for i, text in writers:
                cond = F.col("__pick") == F.lit(i)
                value = F.when(cond, _typed(text, c, types)) if value is None else value.when(cond, _typed(text, c, types))
            new_cols.append(value.otherwise(F.col(c)).alias(c))
        out = out.select(
            *new_cols,
            *[(F.col(f) | F.coalesce(F.col("__pick") == F.lit(i), F.lit(False))).alias(f) for i, f in enumerate(flags)],
            F.when(
                F.col("__pick").isNotNull(),
                F.concat(F.col("__fired"), F.array(F.element_at(ids, F.col("__pick") + 1))),
            )
            .otherwise(F.col("__fired"))
            .alias("__fired"),
        )
    extra = [F.col("__fired").alias(fired_col)]
    if version_col:
        extra.append(F.lit(ruleset.version).cast("int").alias(version_col))
    written = [c for c in base if any(c in r.action_map for r in rules)] + [e for e in (fired_col, version_col) if e]
    return plan_barrier(out.select(*base, *extra), written)


def fired_pairs(df: DataFrame, ruleset: RuleSet, fired_col: str = "fired_rules") -> DataFrame:
    """Per row, the (rule_a, rule_b, column) triples of rules that both fired
    and both write the column, rule_a firing first.

    The candidate triples come from the rule set itself (bounded by the square
    of the rule count, independent of the data) and are tested against each
    row's fired list with array functions, so no per-row pairs are exploded
    beyond the ones that really occurred.
    """
    rules = list(ruleset.rules)
    triples = []
    for i, a in enumerate(rules):
        for b in rules[i + 1 :]:
            for col in sorted(set(a.action_map) & set(b.action_map)):
                triples.append((a.rule_id, b.rule_id, col))
    if not triples:
        return df.select(
            F.lit(None).cast("string").alias("rule_a"),
            F.lit(None).cast("string").alias("rule_b"),
            F.lit(None).cast("string").alias("column"),
        ).limit(0)
    cand = F.array(
        *[F.struct(F.lit(a).alias("rule_a"), F.lit(b).alias("rule_b"), F.lit(c).alias("column")) for a, b, c in triples]
    )
    fired = F.col(fired_col)
    hits = F.filter(cand, lambda t: F.array_contains(fired, t["rule_a"]) & F.array_contains(fired, t["rule_b"]))
    return df.select(F.inline(hits))


def apply_versions(df: DataFrame, rulesets: dict[str, RuleSet], columns: list[str]) -> DataFrame:
    """Apply several rule sets independently to the same input records, in one pass.

    For each ``suffix -> ruleset`` the written ``columns`` come out as
    ``<column>_<suffix>`` with ``fired_<suffix>``; every rule set starts from the
    original record. The input columns are returned unchanged.
    """
    written = {c for r in rulesets.values() for c in r.written if c in df.columns}
    saved = {c: f"__orig_{c}" for c in sorted(written | set(columns))}
    out = df
    for c, keep in saved.items():
        out = out.withColumn(keep, F.col(c))
    for suffix, ruleset in rulesets.items():
        out = apply_rules(out, ruleset, fired_col=f"fired_{suffix}", version_col=None)
        for c, keep in saved.items():
            out = out.withColumnRenamed(c, f"{c}_{suffix}") if c in columns else out
            out = out.withColumn(c, F.col(keep))
    return out.drop(*saved.values())
