"""Release validation, the release in force, timelines, audits and diffs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rulestream.operators import rulesets as rs

RULEBOOK = "ruleset string, version int, rule_id string, priority int, condition string, actions map<string,string>"
RELEASES = "ruleset string, seq bigint, version int, published_at timestamp, published_by string"
BANDS = "ruleset string, version int, band_id string, age_lo bigint, age_hi bigint, incident boolean, base double"


def t(day, hour=0):
    return dt.datetime(2026, 3, day, hour)


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up rule tables covering every rejection code.
    book = spark.createDataFrame(
        [
            ("p", 1, "a", 10, "age > 20", {"premium": "100"}),
            ("p", 2, "a", 10, "age > 20", {"premium": "100"}),
            ("p", 2, "a", 5, "age > 30", {"premium": "200"}),
            ("p", 3, "a", 10, "agee > 20", {"premium": "100"}),
            ("p", 4, "a", 10, "age + 1", {"premium": "100"}),
            ("p", 5, "a", 10, "rand() < 0.5", {"premium": "100"}),
            ("p", 6, "a", 10, "age >", {"premium": "100"}),
            ("p", 7, "a", 10, None, {"region": "'x'"}),
            ("p", 8, "a", 10, None, {"premium": "premium + 1"}),
        ],
        RULEBOOK,
    )
    bands = spark.createDataFrame(
        [
            ("base_rate", 1, "x", 18, 40, None, 1.0),
            ("base_rate", 1, "y", 41, None, True, 2.0),
            ("base_rate", 2, "x", 18, 40, None, 1.0),
            ("base_rate", 2, "y", 40, 50, False, 2.0),
        ],
        BANDS,
    )
    rel = spark.createDataFrame(
        [("p", s, v, t(s), "u") for s, v in [(1, 1), (2, 2), (3, 3), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 9)]]
        + [("p", 9, 9, t(9), "u"), ("P ", 10, 1, t(10), "u"), ("base_rate", 11, 1, t(1), "u"), ("base_rate", 12, 2, t(2), "u")],
        RELEASES,
    )
    return rel, book, bands


def test_every_rejection_code(spark, tables):
    rel, book, bands = tables
    got = {r["seq"]: (r["valid"], list(r["reasons"])) for r in rs.validate_releases(spark, rel, book, bands).collect()}
    assert got == {
        1: (True, []),
        2: (False, ["duplicate_rule_id"]),
        3: (False, ["unknown_column"]),
        4: (False, ["condition_not_boolean"]),
        5: (False, ["nondeterministic"]),
        6: (False, ["bad_expression"]),
        7: (False, ["unknown_column"]),
        8: (True, []),
        9: (False, ["no_rules"]),
        10: (False, ["no_rules"]),
        11: (True, []),
        12: (False, ["band_overlap"]),
    }


def test_broken_releases_leave_the_last_good_one(spark, tables):
    rel, book, bands = tables
    state = rs.check_releases(spark, rel, book, bands)
    assert state.effective("p") == (8, 8)
    assert state.effective("base_rate") == (11, 1)
    assert state.effective("P ") is None


def test_timeline_merges_and_skips_broken(spark, tables):
    rel, book, bands = tables
    validated = rs.validate_releases(spark, rel, book, bands)
    rows = sorted(
        (r["seq"], r["valid_from"], r["valid_to"])
        for r in rs.release_timeline(validated, rel).filter(F.col("ruleset") == "p").collect()
    )
    assert rows == [(1, t(1), t(8)), (8, t(8), None)]


def test_rollback_counting(spark):
    rel = spark.createDataFrame(
        [("p", 1, 1, t(1), "a"), ("p", 2, 2, t(2), "a"), ("p", 3, 1, t(3), "b"), ("p", 4, 1, t(4), "b")], RELEASES
    )
    book = spark.createDataFrame([("p", v, "r", 1, "true", {"premium": "1"}) for v in (1, 2)], RULEBOOK)
    bands = spark.createDataFrame([], BANDS)
    audit = {r["published_by"]: r for r in rs.release_audit(rs.validate_releases(spark, rel, book, bands), rel).collect()}
    assert audit["b"]["rollbacks"] == 1 and audit["b"]["releases"] == 2 and audit["a"]["rollbacks"] == 0


def test_ruleset_diff(spark):
    book = spark.createDataFrame(
        [
            ("p", 1, "same", 1, "true", {"premium": "1"}),
            ("p", 2, "same", 1, "true", {"premium": "1"}),
            ("p", 1, "gone", 1, None, {"premium": "1"}),
            ("p", 2, "new", 1, None, {"premium": "1"}),
            ("p", 1, "edit", 1, None, {"premium": "1"}),
            ("p", 2, "edit", 2, None, {"premium": "2"}),
            ("p", 2, "twice", 1, "true", {"premium": "1"}),
            ("p", 2, "twice", 1, "true", {"premium": "1"}),
        ],
        RULEBOOK,
    )
    got = {r["rule_id"]: (r["change"], list(r["changed_fields"])) for r in rs.ruleset_diff(book, "p", 1, 2).collect()}
    assert got == {
        "same": ("same", []),
        "gone": ("removed", []),
        "new": ("added", []),
        "edit": ("changed", ["actions", "priority"]),
        "twice": ("ambiguous", []),
    }
