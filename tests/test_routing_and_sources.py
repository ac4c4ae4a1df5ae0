"""Routing operators, record conformance and the JSON-array file reader."""

import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rulestream.functions.records import conform, decode_payload, parse_record_columns
from rulestream.operators.routing import classify, complement, count_results, keep
from rulestream.schema import RECORD_SCHEMA
from rulestream.sources.uploads import read_array_files


def test_routes_are_disjoint_and_cover_null_premiums(spark):
    df = spark.createDataFrame(
        [("a", 1, False, "X", 1, 5.0), ("b", 1, False, "X", 2, 0.0), ("c", 1, False, "X", 3, None), ("d", 1, False, "X", 4, float("nan"))],
        RECORD_SCHEMA,
    )
    assert sorted(r["insuranceId"] for r in keep(df).collect()) == [1, 4]
    assert [r["insuranceId"] for r in complement(df).collect()] == [2]
    routed = {r["insuranceId"]: r["route"] for r in classify(df, [("with_rules", "premium > 0"), ("without_rules", "premium <= 0")], "unpriced").collect()}
    assert routed == {1: "with_rules", 2: "without_rules", 3: "unpriced", 4: "with_rules"}
    assert count_results(keep(df)).first()["results"] == 2


def test_conform_fails_or_quarantines(spark):
    # Made-up messages: one valid, one with a text age.
    rows = [(bytearray(b'{"age":1,"hasIncident":true,"insuranceId":1,"premium":1}'),), (bytearray(b'{"age":"1","hasIncident":true,"insuranceId":2,"premium":1}'),)]
    df = spark.createDataFrame(rows, "value binary").select(decode_payload(F.col("value")).alias("raw"))
    parsed = parse_record_columns(df, "raw")
    assert [r["insuranceId"] for r in conform(parsed, "quarantine").collect()] == [1]
    with pytest.raises(PySparkException, match="wrong_type age"):
        conform(parsed).collect()


def test_array_files(spark, tmp_path):
    # Made-up agent files: a valid array, a bare object and an array with a bad record.
    (tmp_path / "a.json").write_text(json.dumps([{"age": 30, "hasIncident": False, "insuranceId": 1, "premium": 0}]))
    (tmp_path / "b.json").write_text(json.dumps({"age": 30}))
    (tmp_path / "c.json").write_text("﻿" + json.dumps([{"age": "x"}, {"age": 2, "hasIncident": True, "insuranceId": 3, "premium": "NaN"}]))
    got = sorted((r["file_path"].rsplit("/", 1)[-1], r["position"], r["valid"]) for r in read_array_files(spark, str(tmp_path)).collect())
    assert got == [("a.json", 0, True), ("c.json", 0, False), ("c.json", 1, True)]
