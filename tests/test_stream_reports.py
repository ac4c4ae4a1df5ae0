"""Reports kept by streams end with the same rows as their reference SQL."""

import os

import pytest

from rulestream.plans import pricing, register, streams
from tests.compare import assert_same, duck


@pytest.fixture(scope="module")
def dataset(data_root):
    base = os.path.join(data_root, "sf0.001")
    return base, duck(base)


def test_hot_reload_run_prices_like_the_main_job(spark, dataset):
    base, con = dataset
    got = streams.hot_rule_reload(spark, base)
    assert {(r["release_seq"], r["rule_version"]) for r in got.select("release_seq", "rule_version").distinct().collect()} == {(10, 4)}
    assert_same(got.drop("release_seq", "batch_id"), con, pricing.MAIN_RESULTS_SQL)
