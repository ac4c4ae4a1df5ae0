"""Rule application: firing order, write visibility, casting, and plan shape."""

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from rulestream.operators.rules import apply_rules, apply_rules_chained, apply_versions, fired_pairs
from rulestream.operators.rulesets import Rule, RuleSet, firing_order
from rulestream.schema import RECORD_SCHEMA


def ruleset(*rules, version=1):
    return RuleSet("pricing", version, tuple(firing_order(list(rules))))


CAP = Rule("cap", 40, "premium > 1200", (("premium", "1200"),))
ADULT = Rule("adult", 30, "age BETWEEN 25 AND 64", (("premium", "500"),))
YOUNG = Rule("young", 30, "age BETWEEN 18 AND 24", (("premium", "900"),))
INCIDENT = Rule("incident", 20, "hasIncident", (("premium", "premium * 1.5"),))
PRICING = ruleset(CAP, ADULT, YOUNG, INCIDENT)


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_single_pass_and_chained_differ_on_a_ceiling(spark):
    df = records(spark, [("a", 20, True, "X", 1, 0.0)])
    single = apply_rules(df, PRICING).first()
    chained = apply_rules_chained(df, PRICING).first()
    assert single["premium"] == 1350.0 and single["fired_rules"] == ["young", "incident"]
    assert chained["premium"] == 1200.0 and chained["fired_rules"] == ["young", "incident", "cap"]


def test_conditions_see_the_input_and_actions_see_earlier_writes(spark):
    df = records(spark, [("a", 30, True, "X", 1, 2000.0), ("b", 16, True, "X", 2, 0.0)])
    out = {r["insuranceId"]: r for r in apply_rules(df, PRICING).collect()}
    # cap fires on the input premium, adult overwrites, incident loads adult's value
    assert out[1]["premium"] == 750.0 and out[1]["fired_rules"] == ["cap", "adult", "incident"]
    # a rule fired but the premium stays at zero
    assert out[2]["premium"] == 0.0 and out[2]["fired_rules"] == ["incident"]


def test_empty_ruleset_changes_nothing_and_keeps_rows(spark):
    rows = [("a", 30, True, "X", 1, 5.0), ("b", None, None, None, 2, None)]
    df = records(spark, rows)
    out = apply_rules(df, ruleset()).select(*RECORD_SCHEMA.fieldNames()).collect()
    assert sorted(map(tuple, out), key=repr) == sorted(rows, key=repr)


def test_null_condition_never_fires_and_nan_is_greatest(spark):
    blank = Rule("blank", 50, None, (("premium", "premium + 5"),))
    df = records(spark, [("a", 70, False, "X", 1, float("nan"))])
    row = apply_rules(df, ruleset(blank, CAP)).first()
    assert row["fired_rules"] == ["cap"] and row["premium"] == 1200.0


def test_assignments_within_a_rule_are_simultaneous_and_cast(spark):
    swap = Rule("swap", 10, "true", (("age", "premium"), ("premium", "age")))
    wipe = Rule("wipe", 5, "age > 100", (("age", "NULL"), ("premium", "0")))
    df = records(spark, [("a", 30, False, "X", 1, 7.5), ("b", 10, False, "X", 2, 150.0)])
    out = {r["insuranceId"]: r for r in apply_rules(df, ruleset(swap, wipe)).collect()}
    assert out[1]["age"] == 7 and out[1]["premium"] == 30.0
    # wipe is tested on the input (age 10), so it does not fire even though swap makes age 150
    assert out[2]["age"] == 150 and out[2]["premium"] == 10.0


def test_guard_limits_rules_to_marked_rows(spark):
    df = records(spark, [("a", 30, False, "X", 1, 0.0), ("b", 30, False, "X", 2, 0.0)])
    out = {r["insuranceId"]: r["premium"] for r in apply_rules(df, PRICING, guard=F.col("insuranceId") == 1).collect()}
    assert out == {1: 500.0, 2: 0.0}


def test_versions_start_from_the_same_record(spark):
    df = records(spark, [("a", 30, True, "X", 1, 0.0)])
    row = apply_versions(df, {"a": PRICING, "b": ruleset(INCIDENT)}, ["premium"]).first()
    assert row["premium_a"] == 750.0 and row["premium_b"] == 0.0 and row["premium"] == 0.0


def test_fired_pairs_follow_firing_order(spark):
    df = records(spark, [("a", 30, True, "X", 1, 2000.0)])
    pairs = sorted(tuple(r) for r in fired_pairs(apply_rules(df, PRICING), PRICING).collect())
    assert pairs == [("adult", "incident", "premium"), ("cap", "adult", "premium"), ("cap", "incident", "premium")]


def _plan(df, mode="simple"):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_plan_has_no_python_and_no_exchange(spark):
    df = records(spark, [("a", 30, True, "X", 1, 0.0)])
    plan = _plan(apply_rules(df, PRICING).filter("premium > 0"))
    assert "Exchange" not in plan and "Python" not in plan
    plan = _plan(apply_rules_chained(df, PRICING).filter("premium > 0"))
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("n", [12])
def test_plan_grows_linearly_with_rule_count(spark, n):
    def chain(k):
        return ruleset(*[Rule(f"r{i:02d}", 100 - i, f"age > {i}", (("premium", f"premium + {i}"),)) for i in range(k)])

    df = records(spark, [("a", 30, True, "X", 1, 1.0)])
    small = len(_plan(apply_rules(df, chain(n)).filter("premium > 0"), "extended"))
    large = len(_plan(apply_rules(df, chain(2 * n)).filter("premium > 0"), "extended"))
    assert large < 3 * small
    row = apply_rules(df, chain(n)).first()
    assert math.isclose(row["premium"], 1.0 + sum(range(n)))
