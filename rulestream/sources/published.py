"""Tables that are replaced in one step, as a whole or part by part.

Every run writes its rows to a new version folder and then appends one line for each part
to a small log. That append is the switch: readers take each part from the version that
the log names last, so they see the old rows until it is done, and a run that fails
before it changes nothing. Versions that nothing refers to any more stay on disk until
they are cleaned up by the storage's own rules.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOG = "part string, version string, seq bigint"
WHOLE = "all"


def _current(spark: SparkSession, root: str) -> dict[str, tuple[int, str]]:
    """The last ``(seq, version)`` of each part; one entry for each part of the table."""
    try:
        log = spark.read.schema(LOG).json(f"{root}/log")
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return {}
    newest = log.groupBy("part").agg(F.max(F.struct("seq", "version")).alias("last"))
    return {r["part"]: tuple(r["last"]) for r in newest.collect()}


def _read(spark: SparkSession, root: str, schema: T.StructType, versions: dict[str, str]) -> DataFrame:
    if not versions:
        return spark.createDataFrame([], schema)
    stored = T.StructType([*schema.fields, T.StructField("version", T.StringType()), T.StructField("part", T.StringType())])
    wanted = F.broadcast(spark.createDataFrame(list(versions.items()), "part string, version string"))
    return spark.read.schema(stored).parquet(f"{root}/data").join(wanted, ["version", "part"]).select(*schema.fieldNames())


def publish(rows: DataFrame, root: str, parts: list[str] | None = None, part_column: str | None = None) -> DataFrame:
    """Make ``rows`` the current content of the table at ``root`` and return the whole table.

    With ``parts``, only these are replaced, also those without a row; ``part_column`` names
    the text column that tells a row's part, where there are several. All of them switch in
    the same step.
    """
    spark, version = rows.sparkSession, uuid.uuid4().hex
    part = F.col(part_column) if part_column else F.lit(parts[0] if parts else WHOLE)
    rows.withColumn("part", part).write.partitionBy("part").parquet(f"{root}/data/version={version}")
    before = _current(spark, root)
    seq = 1 + max((s for s, _ in before.values()), default=0)
    lines = [(p, version, seq) for p in (parts or [WHOLE])]
    spark.createDataFrame(lines, LOG).coalesce(1).write.mode("append").json(f"{root}/log")
    versions = {p: v for p, (_, v) in before.items()} | {p: v for p, v, _ in lines}
    return _read(spark, root, rows.schema, versions)


def insert_new(rows: DataFrame, root: str, key: str) -> DataFrame:
    """Add the rows whose ``key`` the table at ``root`` doesn't hold yet, and return the whole table.

    Running the same insert again adds nothing. Inserts must not run side by side.
    """
    known = read_published(rows.sparkSession, root, rows.schema).select(key)
    return publish(rows.dropDuplicates([key]).join(known, key, "left_anti").select(*rows.columns), root, [uuid.uuid4().hex])


def read_published(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The current rows of a published table."""
    return _read(spark, root, schema, {p: v for p, (_, v) in _current(spark, root).items()})
