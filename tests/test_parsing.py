"""Strict typing of JSON messages. Every payload here is made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from rulestream.functions.records import decode_payload, parse_record_columns, region_code

BASE = '{"name":"A","age":30,"hasIncident":false,"address":"X","insuranceId":1,"premium":0.0}'

CASES = [
    ("unchanged", BASE, None, None),
    ("extra key", BASE[:-1] + ',"channel":"partner","device":{"os":"x"}}', None, None),
    ("name missing", '{"age":30,"hasIncident":false,"address":"X","insuranceId":1,"premium":0.0}', None, None),
    ("name not text", BASE.replace('"A"', "5"), None, None),
    ("premium integer", BASE.replace("0.0", "5"), None, None),
    ("premium NaN", BASE.replace("0.0", '"NaN"'), None, None),
    ("premium missing", '{"name":"A","age":30,"hasIncident":false,"address":"X","insuranceId":1}', "missing", "premium"),
    ("premium text", BASE.replace("0.0", '"5"'), "wrong_type", "premium"),
    ("age null", BASE.replace('"age":30', '"age":null'), "missing", "age"),
    ("age wrong case", BASE.replace('"age"', '"Age"'), "missing", "age"),
    ("age text", BASE.replace('"age":30', '"age":"30"'), "wrong_type", "age"),
    ("age fraction", BASE.replace('"age":30', '"age":30.5'), "wrong_type", "age"),
    ("incident text", BASE.replace("false", '"true"'), "wrong_type", "hasIncident"),
    ("id text and age null", BASE.replace('"insuranceId":1', '"insuranceId":"1"').replace('"age":30', '"age":null'), "wrong_type", "insuranceId"),
    ("not json", "not json: retry later", "not_object", None),
    ("truncated", BASE[:40], "not_object", None),
    ("wrapped in array", "[" + BASE + "]", "not_object", None),
    ("trailing text", BASE + " x", "not_object", None),
    ("two objects", BASE + "," + BASE, "not_object", None),
    ("plain number", "5", "not_object", None),
    ("empty object", "{}", "missing", "insuranceId"),
    ("empty text", "", "empty", None),
    ("white space", " \t\n", "empty", None),
    ("null value", None, "empty", None),
    ("padded", "  " + BASE + "\n", None, None),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(name, None if text is None else bytearray(text.encode())) for name, text, _, _ in CASES]
    df = spark.createDataFrame(rows, "case string, value binary").withColumn("raw", decode_payload(F.col("value")))
    return {r["case"]: r for r in parse_record_columns(df, "raw").collect()}


@pytest.mark.parametrize("case,text,reason,field", CASES, ids=[c[0] for c in CASES])
def test_reason_and_field(parsed, case, text, reason, field):
    row = parsed[case]
    assert row["reason"] == reason
    assert row["field"] == field
    assert row["valid"] == (reason is None)


def test_values_follow_json_types(parsed):
    assert parsed["unchanged"]["age"] == 30 and parsed["unchanged"]["premium"] == 0.0
    assert parsed["name not text"]["name"] is None
    assert parsed["premium integer"]["premium"] == 5.0
    assert math.isnan(parsed["premium NaN"]["premium"])
    assert parsed["age text"]["age"] is None and parsed["age text"]["insuranceId"] == 1
    assert parsed["wrapped in array"]["insuranceId"] is None
    assert parsed["padded"]["name"] == "A"


def test_invalid_utf8_becomes_replacement_character(spark):
    # Made-up bytes: a valid object whose name holds an invalid UTF-8 byte.
    raw = b'{"name":"A\xff","age":1,"hasIncident":true,"address":"X","insuranceId":2,"premium":1}'
    df = spark.createDataFrame([(bytearray(raw),)], "value binary").select(decode_payload(F.col("value")).alias("raw"))
    row = parse_record_columns(df, "raw").first()
    assert row["valid"] and row["name"] == "A�"


def test_region_code(spark):
    rows = [("1 Road, Town, oh\t",), ("x",), (None,), ("Flat 2\n9 Way,Town,KL",)]
    got = [r[0] for r in spark.createDataFrame(rows, "a string").select(region_code(F.col("a"))).collect()]
    assert got == ["OH", None, None, "KL"]


def test_fields_that_are_not_read_are_not_typed(spark):
    parsed = parse_record_columns(spark.createDataFrame([(BASE,)], "raw string"), "raw").filter("valid")
    one, all_fields = (df._jdf.queryExecution().optimizedPlan().toString() for df in (parsed.select("age"), parsed))
    assert one.count("try_variant_get(") < all_fields.count("try_variant_get(")
