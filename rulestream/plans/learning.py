"""Learning from the message history: incident propensity, rule proposals, anomalous quotes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulestream.functions.records import region_code
from rulestream.plans.common import POSITION, effective, priced, valid
from rulestream.session import run_dir

TRAINING_CUTOFF = "2026-03-22 00:00:00"


def incident_features(messages: DataFrame) -> DataFrame:
    """Categorical features from a message's own fields, never from hasIncident."""
    age_band = F.when(F.col("age") < 0, F.lit("negative")).when(F.col("age") > 110, F.lit("over_110")).otherwise(
        F.floor(F.col("age") / 5).cast("string")
    )
    return messages.withColumn("f_age", age_band).withColumn(
        "f_region", F.coalesce(region_code(F.col("address")), F.lit("none"))
    ).withColumn("f_quote", F.when(F.col("premium") > 0, "quoted").when(F.col("premium") < 0, "negative").otherwise("zero"))


FEATURES = ["f_age", "f_region", "f_quote"]


def _pipeline(reg_param: float) -> Pipeline:
    cats = FEATURES
    return Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
            OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats], handleInvalid="keep"),
            VectorAssembler(inputCols=[f"{c}_v" for c in cats], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="messages", regParam=reg_param, maxIter=50),
        ]
    )


def fit_incidents(train: DataFrame, reg_param: float = 0.001) -> PipelineModel:
    """Fit P(incident) on one weighted row for each combination of features and label.

    The model is that of the single messages: there are few combinations however many messages
    there are. Spark's variance of weighted rows has another divisor than that of single ones, and
    the penalty grows with it, so ``reg_param`` is scaled back.
    """
    counts = train.groupBy(*FEATURES, "label").agg(F.count(F.lit(1)).cast("double").alias("messages")).persist()
    try:
        n, squares = counts.agg(F.sum("messages"), F.sum(F.col("messages") ** 2)).first()
        scale = (n - squares / n) / (n - 1) if n and n > 1 else 1.0
        return _pipeline(reg_param * scale).fit(counts)
    finally:
        counts.unpersist()


def incident_propensity_model(
    spark: SparkSession, base_dir: str, cutoff: str = TRAINING_CUTOFF, model_dir: str | None = None
) -> DataFrame:
    """Train on valid messages before ``cutoff`` (UTC), score the rest with P(incident).

    The fitted pipeline is saved with its training cut-off so scores can be
    reproduced and audited.
    """
    model_dir = model_dir or run_dir(spark, "incident_model")
    feats = incident_features(valid(spark, base_dir)).withColumn("label", F.col("hasIncident").cast("double"))
    cut = F.to_timestamp(F.lit(f"{cutoff}+00:00"))
    train = feats.filter(F.col("timestamp") < cut)
    test = feats.filter(F.col("timestamp") >= cut)
    model = fit_incidents(train)
    model.write().save(f"{model_dir}/model")
    spark.createDataFrame([(cutoff,)], "training_cutoff string").write.mode("errorifexists").json(f"{model_dir}/meta")
    scored = model.transform(test)
    return scored.select(*POSITION, vector_to_array("probability")[1].alias("p_incident"))


def learn_rules_from_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Propose a small readable rule set reproducing the premiums the effective release gives.

    For every (hasIncident, age) the most common resulting premium is found;
    consecutive ages with the same outcome merge into one ``age BETWEEN`` rule.
    Each proposal reports how many messages it covers and how many of them it
    reproduces exactly, so reviewers can see where the release needs more than
    age and incident status.
    """
    ruleset = effective(spark, base_dir)
    p = priced(spark, base_dir, ruleset).filter(F.col("age").isNotNull())
    # The outcome is kept as a Spark SQL literal, so a proposal is a runnable rule.
    outcome = (
        F.when(F.col("premium").isNull(), F.lit("NULL"))
        .when(F.isnan("premium"), F.lit("CAST('NaN' AS DOUBLE)"))
        .otherwise(F.col("premium").cast("string"))
    )
    counts = p.groupBy("hasIncident", "age", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("hasIncident", "age").agg(
        F.max_by("outcome", F.struct("n", F.col("outcome"))).alias("outcome"),
        F.max("n").alias("matches"),
        F.sum("n").alias("messages"),
    )
    w = Window.partitionBy("hasIncident").orderBy("age")
    runs = best.withColumn(
        "__new",
        (F.lag("outcome").over(w).isNull())
        | (F.lag("outcome").over(w) != F.col("outcome"))
        | (F.lag("age").over(w) != F.col("age") - 1),
    ).withColumn("__run", F.sum(F.col("__new").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    rules = runs.groupBy("hasIncident", "__run", "outcome").agg(
        F.min("age").alias("age_lo"), F.max("age").alias("age_hi"), F.sum("messages").alias("messages"), F.sum("matches").alias("matches")
    )
    condition = F.format_string(
        "age BETWEEN %d AND %d AND %s", F.col("age_lo"), F.col("age_hi"), F.when(F.col("hasIncident"), "hasIncident").otherwise("NOT hasIncident")
    )
    return rules.select(
        F.concat_ws("_", F.lit("learned"), F.when(F.col("hasIncident"), "i").otherwise("n"), F.col("age_lo"), F.col("age_hi")).alias("rule_id"),
        condition.alias("condition"),
        F.create_map(F.lit("premium"), F.col("outcome")).alias("actions"),
        "messages",
        "matches",
        (F.col("matches") / F.col("messages")).alias("accuracy"),
    )


def premium_anomaly_scores(spark: SparkSession, base_dir: str, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each valid message's incoming premium within its peer group.

    Only quotes are compared: most messages carry no premium yet, and their zero is
    not unusual. Peers share an age decade and incident status. The score is
    |premium - median| / spread, with spread 1.4826 * MAD but at least a tenth of the
    median, so that a group of equal quotes does not flag its neighbours. Median and MAD
    come from Spark's mergeable quantile sketch; NaN premiums are always flagged.
    """
    return robust_scores(valid(spark, base_dir), threshold)


def robust_scores(messages: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-scores of ``premium`` within (age decade, hasIncident) peer groups."""
    v = messages.withColumn("peer_age", F.floor(F.col("age") / 10) * 10)
    group = ["peer_age", "hasIncident"]
    finite = v.filter(~F.isnan("premium") & (F.col("premium") != 0))
    med = finite.groupBy(*group).agg(F.percentile_approx("premium", 0.5, 10_000).alias("median"))
    # there are few peer groups, some of them with most messages, so the messages stay where they are
    dev = finite.join(F.broadcast(med), group).groupBy(*group).agg(
        F.percentile_approx(F.abs(F.col("premium") - F.col("median")), 0.5, 10_000).alias("mad"),
        F.first("median").alias("median"),
    )
    scored = v.join(F.broadcast(dev), group, "left")
    spread = F.greatest(F.col("mad") * 1.4826, F.abs("median") / 10, F.lit(1e-9))
    score = F.when(F.isnan("premium"), F.lit(float("inf"))).when(F.col("premium") == 0, 0.0).otherwise(F.abs(F.col("premium") - F.col("median")) / spread)
    return scored.select(
        *POSITION,
        "insuranceId",
        "age",
        "hasIncident",
        "premium",
        F.col("median").alias("peer_median"),
        score.alias("score"),
        (score > threshold).alias("anomalous"),
    )
