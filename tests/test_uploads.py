"""Upload files against a plain-Python reading of the same rules."""

import json
import os

import pytest

from rulestream.plans import streams, uploads
from rulestream.sources.tables import read_table

REQUIRED = {"insuranceId": "int", "age": "int", "hasIncident": "bool", "premium": "num"}


def _typed(value, kind):
    if kind == "int":
        return type(value) is int and -(2**63) <= value < 2**63
    if kind == "bool":
        return type(value) is bool
    return (type(value) in (int, float)) or value == "NaN"


def _array(body):
    text = body[1:] if body.startswith("﻿") else body
    text = text.strip(" \t\r\n")
    if not text.startswith("["):
        return None
    try:
        parsed = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return parsed if isinstance(parsed, list) else None


def _valid(element):
    return isinstance(element, dict) and all(k in element and element[k] is not None and _typed(element[k], t) for k, t in REQUIRED.items())


def expected_audit(rows):
    out = []
    for r in rows:
        same = [o for o in rows if o["file_path"] == r["file_path"]]
        if any(o["uploaded_at"] > r["uploaded_at"] for o in same):
            status = "superseded"
        elif sum(1 for o in same if o["uploaded_at"] == r["uploaded_at"]) > 1:
            status = "rejected"
        else:
            status = "accepted" if _array(r["body"]) is not None else "rejected"
        arr = _array(r["body"])
        records = None if arr is None else len(arr)
        valid = None if arr is None else sum(1 for e in arr if _valid(e))
        out.append((r["file_path"], r["uploaded_at"], status, records, valid))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_upload_audit_and_memory_count(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    rows = [r.asDict() for r in read_table(spark, base, "policy_uploads").collect()]
    want = expected_audit(rows)
    got = sorted((tuple(r) for r in uploads.upload_file_audit(spark, base).collect()), key=repr)
    assert got == want
    accepted = [w for w in want if w[2] == "accepted"]
    count = streams.reference_memory_count(spark, base).first()
    assert (count["records"], count["valid_records"]) == (sum(w[3] for w in accepted), sum(w[4] for w in accepted))
    priced = uploads.upload_rules_to_table(spark, base)
    assert priced.count() <= count["valid_records"]
    assert priced.filter("premium <= 0").count() == 0


def test_memory_sink_gives_the_same_count(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    table = streams.reference_memory_count(spark, base).first()
    memory = streams.reference_memory_count(spark, base, sink="memory").first()
    assert tuple(table) == tuple(memory)
