"""Round trip of learned rules, anomaly flags on planted quotes, and rule cycles."""

import os

from pyspark.sql import functions as F

from rulestream.operators.dependencies import rule_dependencies
from rulestream.operators.rules import apply_rules
from rulestream.operators.rulesets import Rule, RuleSet, firing_order
from rulestream.plans import learning
from rulestream.plans.common import effective, priced, valid
from rulestream.schema import RECORD_SCHEMA


def test_learned_rules_reproduce_what_they_claim(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    proposals = learning.learn_rules_from_decisions(spark, base).collect()
    learned = RuleSet(
        "learned", 1,
        tuple(firing_order([Rule(p["rule_id"], 1, p["condition"], tuple(p["actions"].items())) for p in proposals])),
    )
    truth = priced(spark, base, effective(spark, base)).select("topic", "partition", "offset", F.col("premium").alias("truth"))
    replay = apply_rules(valid(spark, base).filter(F.col("age").isNotNull()), learned).join(truth, ["topic", "partition", "offset"])
    reproduced = replay.filter(F.col("premium").eqNullSafe(F.col("truth"))).count()
    assert reproduced == sum(p["matches"] for p in proposals)


def test_planted_quote_is_flagged(spark):
    # Made-up applications: ordinary quotes around 500 and one absurd one.
    rows = [("p", 30 + i % 5, False, "X, OH", i, 480.0 + (i % 7) * 10) for i in range(60)]
    rows += [("p", 32, False, "X, OH", 999, 250000.0), ("p", 33, False, "X, OH", 998, float("nan"))]
    df = spark.createDataFrame(rows, RECORD_SCHEMA).withColumn("topic", F.lit("t")).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.col("insuranceId")
    )
    flagged = {r["insuranceId"] for r in learning.robust_scores(df).filter("anomalous").collect()}
    assert flagged == {998, 999}


def test_scoring_moves_no_messages_to_their_peers(spark):
    """Most messages belong to a few peer groups, each of which one task would have to sort."""
    df = spark.createDataFrame([("p", 30, False, "X, OH", 1, 480.0)], RECORD_SCHEMA)
    df = df.select("*", F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.lit(0).alias("offset"))
    plan = learning.robust_scores(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("rightHint=(strategy=broadcast)") == 2


def test_incident_model_of_counts_equals_that_of_single_messages(spark):
    # made-up applications: older people in OH report more incidents
    rows = [("p", 20 + i % 40, i * 7 % 60 < i % 40, f"X, {('OH', 'NY', 'TX')[i % 3]}", i, float(i % 2)) for i in range(600)]
    train = learning.incident_features(spark.createDataFrame(rows, RECORD_SCHEMA)).withColumn("label", F.col("hasIncident").cast("double"))
    single = learning._pipeline(0.001).fit(train.withColumn("messages", F.lit(1.0)))
    found = [[r.probability[1] for r in m.transform(train).orderBy("insuranceId").collect()] for m in (single, learning.fit_incidents(train))]
    assert max(abs(a - b) for a, b in zip(*found)) < 1e-5


def test_rule_cycles(spark):
    book = spark.createDataFrame(
        [
            ("p", 1, "a", 1, "age > 30", {"premium": "premium + 1"}),
            ("p", 1, "b", 1, "premium > 10", {"age": "age + 1"}),
            ("p", 1, "c", 1, "hasIncident", {"premium": "0"}),
            ("p", 2, "self", 1, "premium > 0", {"premium": "premium * 2"}),
        ],
        "ruleset string, version int, rule_id string, priority int, condition string, actions map<string,string>",
    )
    got = {(r["version"], r["rule_a"], r["rule_b"], r["column"], r["on_cycle"]) for r in rule_dependencies(spark, book).collect()}
    assert got == {
        (1, "a", "b", "premium", True),
        (1, "b", "a", "age", True),
        (1, "c", "b", "premium", False),
        (2, "self", "self", "premium", True),
    }
