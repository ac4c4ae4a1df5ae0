"""Which rules can enable which: a dependency graph built from rule expressions."""

from __future__ import annotations

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.operators.rulesets import expected_failures
from rulestream.schema import RECORD_COLUMNS, RECORD_SCHEMA
from rulestream.session import work_root

_READS: dict[str, frozenset[str]] = {}


def columns_read(spark: SparkSession, text: str | None) -> frozenset[str]:
    """Record columns an expression reads, by asking Spark's analyzer.

    An expression reads column c exactly when it no longer resolves once c is
    removed from the record.
    """
    if text is None:
        return frozenset()
    if text in _READS:
        return _READS[text]
    with expected_failures():
        return _columns_read(spark, text)


def _columns_read(spark: SparkSession, text: str) -> frozenset[str]:
    records = spark.createDataFrame([], RECORD_SCHEMA)
    try:
        expr = F.expr(text)
        records.select(expr).schema
    except (ParseException, AnalysisException):
        _READS[text] = frozenset()
        return _READS[text]
    reads = set()
    for c in RECORD_COLUMNS:
        try:
            records.drop(c).select(F.expr(text)).schema
        except AnalysisException:
            reads.add(c)
    _READS[text] = frozenset(reads)
    return _READS[text]


def rule_dependencies(spark: SparkSession, rulebook: DataFrame) -> DataFrame:
    """Edges writer -> reader per (ruleset, version) and whether each lies on a cycle.

    Reachability is a transitive closure computed with joins until no new pair
    appears; rule sets are small, so this converges in a few rounds.
    """
    rows = rulebook.select("ruleset", "version", "rule_id", "condition", "actions").collect()
    reads = spark.createDataFrame(
        [(r["ruleset"], r["version"], r["rule_id"], sorted(columns_read(spark, r["condition"]))) for r in rows],
        "ruleset string, version int, rule_id string, reads array<string>",
    )
    writes = rulebook.select("ruleset", "version", "rule_id", F.explode(F.map_keys("actions")).alias("column"))
    r = reads.select("ruleset", "version", F.col("rule_id").alias("rule_b"), F.explode("reads").alias("column"))
    edges = (
        writes.withColumnRenamed("rule_id", "rule_a")
        .join(r, ["ruleset", "version", "column"])
        .select("ruleset", "version", "rule_a", "rule_b", "column")
        .distinct()
    )
    reach = edges.select("ruleset", "version", F.col("rule_a").alias("src"), F.col("rule_b").alias("dst")).distinct()
    step = reach.select("ruleset", "version", F.col("src").alias("dst"), F.col("dst").alias("far"))
    work_root(spark)
    size = reach.count()
    for _ in range(len(rows)):
        grown = (
            reach.join(step, ["ruleset", "version", "dst"])
            .select("ruleset", "version", "src", F.col("far").alias("dst"))
            .union(reach)
            .distinct()
            .checkpoint()
        )
        new_size = grown.count()
        reach = grown
        if new_size == size:
            break
        size = new_size
    back = reach.select("ruleset", "version", F.col("dst").alias("rule_a"), F.col("src").alias("rule_b"), F.lit(True).alias("on_cycle"))
    return edges.join(back, ["ruleset", "version", "rule_a", "rule_b"], "left").select(
        "ruleset", "version", "rule_a", "rule_b", "column", F.coalesce("on_cycle", F.lit(False)).alias("on_cycle")
    )
