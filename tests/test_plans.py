"""Physical-plan properties the design relies on."""

import contextlib
import io
import os
import re

from pyspark.sql import functions as F

from rulestream.plans import pricing
from rulestream.plans.common import effective, parsed
from rulestream.operators.rules import apply_rules


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_position_filters_reach_the_scan(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    text = plan(parsed(spark, base).filter((F.col("partition") == 3) & F.col("valid")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(partition), EqualTo(partition,3)]" in scan


def test_parse_runs_once_per_row(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    text = plan(parsed(spark, base).filter("valid AND premium > 0"))
    # The JSON is parsed in exactly one projection, never again inside a filter.
    assert len(re.findall(r"parseJson", text)) == 1


def test_pricing_path_has_no_python_and_no_exchange(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    text = plan(pricing.main_results(spark, base))
    assert "Python" not in text and "ArrowEval" not in text
    # Rules and filters are narrow.
    assert not re.findall(r"Exchange ", text)
    priced = apply_rules(parsed(spark, base), effective(spark, base))
    priced.collect()
    details = plan_formatted(priced)
    final = re.split(r"^\(\d+\) ResultQueryStage", details, flags=re.M)[0]
    # In the final plan every projection, filter and generator of parsing and
    # pricing runs inside one whole-stage codegen span.
    nodes = re.findall(r"^\(\d+\) (Project|Filter|Generate)(.*)$", final, re.M)
    assert nodes and all("codegen id" in rest for _, rest in nodes)
    assert len({rest for _, rest in nodes}) == 1


def plan_formatted(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()
