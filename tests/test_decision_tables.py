"""Covered rules and first matches, compared with all possible records of a small domain."""

import random

from pyspark.sql import functions as F

from rulestream.operators.decision_tables import OTHER_AGE, OTHER_REGION, covered_rules, first_rules, rule_cells

SCHEMA = "rule_no long, age long, hasIncident boolean, region string, since long, until long"


def first_match(rules, age, incident, region, at):
    for rule_no, a, i, r, since, until in rules:
        if (a is None or abs(age - a) <= 1) and i in (None, incident) and r in (None, region) and since <= at < until:
            return rule_no


def test_equals_all_possible_records(spark):
    r = random.Random(8)
    rules = []
    for n in range(1, 90):
        since = r.randrange(12)
        rules.append((n, r.choice([None, 3, 4, 5, 6]), r.choice([None, True, False]), r.choice([None, "AA", "BB"]), since, since + r.randrange(1, 9)))
    cells, values = rule_cells(spark.createDataFrame(rules, SCHEMA).repartition(4), 1)
    found = {(c.age_cell, c.incident_cell, c.region_cell, at): c.rule_no for c in first_rules(cells).collect() for at in range(c.since, c.until)}
    want, needed = {}, {n: 0 for n, *_ in rules}
    for age in (*range(1, 9), OTHER_AGE):
        for incident in (True, False):
            for region in ("AA", "BB", OTHER_REGION):
                for at in range(25):
                    first = first_match(rules, age, incident, region, at)
                    if first and (age in values.ages or age == OTHER_AGE):
                        want[age, incident, region, at] = first
                    for rule in rules[first - 1 :] if first else []:
                        if first_match([rule], age, incident, region, at):
                            needed[rule[0]] = max(needed[rule[0]], first)
    assert found == want
    covered = {c.rule_no: c.covered_by for c in covered_rules(cells).collect()}
    assert covered == {n: top for n, top in needed.items() if top < n} != {}


def test_record_cells(spark):
    _, values = rule_cells(spark.createDataFrame([(1, 30, None, "AA", 0, 9), (2, None, True, None, 0, 9)], SCHEMA), 2)
    rows = spark.createDataFrame([(32, True, "AA"), (33, False, "ZZ"), (28, True, None)], "a long, i boolean, r string")
    cells = rows.select(*values.record_cell(F.col("a"), F.col("i"), F.col("r"))).collect()
    assert [tuple(c) for c in cells] == [(32, True, "AA"), (OTHER_AGE, False, OTHER_REGION), (28, True, OTHER_REGION)]
