"""Rule firing agrees with a plain-Python model on generated records."""

import math
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rulestream.operators.rules import apply_rules, apply_rules_chained
from rulestream.operators.rulesets import Rule, RuleSet, firing_order
from rulestream.plans import pricing
from rulestream.plans.common import effective, parsed
from rulestream.schema import RECORD_SCHEMA


def _gt(a, b):
    """Spark SQL ``a > b`` for doubles: null if either is null, NaN above every number."""
    if a is None or b is None:
        return None
    if math.isnan(a):
        return not math.isnan(b)
    if math.isnan(b):
        return False
    return a > b


def _between(a, lo, hi):
    return None if a is None else lo <= a <= hi


def _and(a, b):
    if a is False or b is False:
        return False
    if a is None or b is None:
        return None
    return True


# Each rule as Spark SQL text and as the same logic in Python.
RULES = [
    (Rule("cap", 40, "premium > 1200", (("premium", "1200"),)), lambda r: _gt(r["premium"], 1200.0), lambda r: {"premium": 1200.0}),
    (Rule("adult", 30, "age BETWEEN 25 AND 64", (("premium", "500"),)), lambda r: _between(r["age"], 25, 64), lambda r: {"premium": 500.0}),
    (Rule("young", 30, "age BETWEEN 18 AND 24", (("premium", "900"),)), lambda r: _between(r["age"], 18, 24), lambda r: {"premium": 900.0}),
    (
        Rule("loyal", 25, "premium > 0 AND NOT hasIncident", (("premium", "premium - 40"),)),
        lambda r: _and(_gt(r["premium"], 0.0), None if r["hasIncident"] is None else not r["hasIncident"]),
        lambda r: {"premium": None if r["premium"] is None else r["premium"] - 40},
    ),
    (
        Rule("incident", 20, "hasIncident", (("premium", "premium * 1.5"), ("age", "age + 1"))),
        lambda r: r["hasIncident"],
        lambda r: {"premium": None if r["premium"] is None else r["premium"] * 1.5, "age": None if r["age"] is None else r["age"] + 1},
    ),
]
RULESET = RuleSet("p", 1, tuple(firing_order([r for r, _, _ in RULES])))
ORDER = [next(x for x in RULES if x[0].rule_id == rule.rule_id) for rule in RULESET.rules]


def single_pass(record):
    matches = [bool(cond(record)) for _, cond, _ in ORDER]
    cur, fired = dict(record), []
    for (rule, _, act), hit in zip(ORDER, matches):
        if hit:
            cur.update(act(cur))
            fired.append(rule.rule_id)
    return cur, fired


def chained(record):
    cur, fired = dict(record), []
    while True:
        nxt = next(((rule, act) for rule, cond, act in ORDER if rule.rule_id not in fired and cond(cur)), None)
        if nxt is None:
            return cur, fired
        cur.update(nxt[1](cur))
        fired.append(nxt[0].rule_id)


def _same(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12) if isinstance(a, float) else a == b


records = st.lists(
    st.fixed_dictionaries(
        {
            "age": st.one_of(st.none(), st.integers(-5, 120)),
            "hasIncident": st.one_of(st.none(), st.booleans()),
            "premium": st.one_of(st.none(), st.just(float("nan")), st.floats(-2000, 3000, allow_nan=False)),
        }
    ),
    min_size=1,
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=records)
def test_engine_matches_model(spark, rows):
    data = [("n", r["age"], r["hasIncident"], "a", i, r["premium"]) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, RECORD_SCHEMA)
    for engine, model in ((apply_rules, single_pass), (apply_rules_chained, chained)):
        got = {r["insuranceId"]: r for r in engine(df, RULESET).collect()}
        for i, r in enumerate(rows):
            want, fired = model(r)
            assert got[i]["fired_rules"] == fired
            assert _same(got[i]["premium"], want["premium"]) and _same(got[i]["age"], want["age"])


def test_results_do_not_depend_on_partitioning(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    want = sorted(map(repr, pricing.main_results(spark, base).collect()))
    for n in (1, 7):
        p = parsed(spark, base).repartition(n).filter("valid")
        got = apply_rules(p, effective(spark, base)).filter(F.col("premium") > 0).select(*pricing.RESULT_COLUMNS)
        assert sorted(map(repr, got.collect())) == want
