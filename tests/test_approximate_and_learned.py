"""Quality bounds of the approximate and learned jobs."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from rulestream.plans import learning, pricing
from rulestream.plans.common import results, valid


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_quantiles_within_rank_error(spark, base):
    values = sorted(r["premium"] for r in results(spark, base).filter(~F.isnan("premium")).select("premium").collect())
    n = len(values)
    for row in pricing.approx_premium_quantiles(spark, base).collect():
        assert row["n"] == n and row["value"] in values
        # With ties a value occupies a range of ranks; one of them must lie
        # within q*n plus or minus 0.01*n.
        below = sum(1 for v in values if v < row["value"])
        at_most = sum(1 for v in values if v <= row["value"])
        assert below + 1 <= row["q"] * n + 0.01 * n and at_most >= row["q"] * n - 0.01 * n


def test_propensity_model_beats_chance_and_is_calibrated(spark, base):
    scores = learning.incident_propensity_model(spark, base)
    test_rows = valid(spark, base).filter(F.col("timestamp") >= F.to_timestamp(F.lit(learning.TRAINING_CUTOFF)))
    joined = scores.join(test_rows.select("topic", "partition", "offset", F.col("hasIncident").cast("double").alias("label")), ["topic", "partition", "offset"])
    assert joined.count() == test_rows.count() == scores.count()
    assert joined.filter((F.col("p_incident") < 0) | (F.col("p_incident") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_incident", labelCol="label").evaluate(joined)
    assert auc > 0.5
    stats = joined.agg(F.avg("p_incident").alias("p"), F.avg("label").alias("y")).first()
    assert abs(stats["p"] - stats["y"]) <= 0.03


def test_backfill_refuses_an_invalid_version(spark, base):
    with pytest.raises(ValueError, match="invalid"):
        pricing.backfill_with_release(spark, base, number=3)


def test_learned_rules_cover_every_priced_message(spark, base):
    rules = learning.learn_rules_from_decisions(spark, base)
    total = rules.agg(F.sum("messages")).first()[0]
    assert total == valid(spark, base).filter(F.col("age").isNotNull()).count()
    assert rules.filter(F.col("matches") > F.col("messages")).count() == 0


def test_exact_quantiles_over_extreme_values(spark):
    import math
    import random

    from rulestream.plans.pricing import exact_quantiles, value_bucket

    rnd = random.Random(11)
    values = [0.0, -0.0, 5e-324, -1e-300, 1.0, 1.01, -2.5, 1e300, -1e300, float("inf"), float("-inf"), 510.0, 510.0, 510.25]
    values += [rnd.uniform(-1e6, 1e6) for _ in range(200)] + [510.0] * 50
    df = spark.createDataFrame([(v,) for v in values], "v double")
    ordered = sorted(df.select("v", value_bucket(F.col("v")).alias("b")).collect(), key=lambda r: r["v"])
    assert all(a["b"] <= b["b"] for a, b in zip(ordered, ordered[1:]))
    got = {r["q"]: r["value"] for r in exact_quantiles(df, "v").collect()}
    data = sorted(values)
    for q in (0.5, 0.9, 0.99):
        assert got[q] == data[math.ceil(q * len(data)) - 1]


def test_saved_model_reproduces_scores(spark, base, tmp_path):
    from pyspark.ml import PipelineModel
    from pyspark.ml.functions import vector_to_array

    model_dir = str(tmp_path / "model")
    scores = learning.incident_propensity_model(spark, base, model_dir=model_dir)
    assert spark.read.json(f"{model_dir}/meta").first()["training_cutoff"] == learning.TRAINING_CUTOFF
    test_rows = learning.incident_features(valid(spark, base)).filter(
        F.col("timestamp") >= F.to_timestamp(F.lit(learning.TRAINING_CUTOFF))
    )
    again = PipelineModel.load(f"{model_dir}/model").transform(test_rows).select(
        "topic", "partition", "offset", vector_to_array("probability")[1].alias("p_again")
    )
    joined = scores.join(again, ["topic", "partition", "offset"])
    assert joined.count() == scores.count()
    assert joined.filter(F.abs(F.col("p_incident") - F.col("p_again")) > 1e-12).count() == 0
