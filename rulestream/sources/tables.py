"""Readers for the input tables and the message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulestream.functions.records import decode_payload, parse_record_columns
from rulestream.schema import TOPIC_KEY, TOPIC_SCHEMA


# Session setting: the number of tasks that share the parsing of the topic.
TOPIC_PARTITIONS = "spark.rulestream.topicPartitions"


def _dealt(spark: SparkSession, topic: DataFrame) -> DataFrame:
    """Deal the messages out to as many tasks as ``TOPIC_PARTITIONS`` says, if it is set.

    Worth it for a few large files, each of which one task would read and parse alone.
    """
    partitions = spark.conf.get(TOPIC_PARTITIONS, None)
    return topic.repartition(int(partitions)) if partitions else topic


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The topic dump as a bounded DataFrame with the Kafka source's columns."""
    return _dealt(spark, read_table(spark, base_dir, "policy_topic").select(*TOPIC_SCHEMA.fieldNames()))


def read_topic_stream(
    spark: SparkSession,
    base_dir: str | None = None,
    *,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a streaming DataFrame.

    With ``fmt='kafka'`` the options go straight to Spark's Kafka source
    (``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets``, security
    settings) and ``base_dir`` is ignored. Otherwise the topic is a folder of
    files holding the same columns, read with a fixed schema.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.load()
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # Matches a single dump file, a folder of part files, and dumps that land later.
    return _dealt(spark, reader.schema(TOPIC_SCHEMA).load(f"{base_dir.rstrip('/')}/policy_topic*.parquet"))


def parse_messages(topic: DataFrame) -> DataFrame:
    """Decode and parse each topic row into the typed record with its validity.

    Keeps the source position (topic, partition, offset, timestamp), the decoded
    text as ``raw``, the six record fields, ``valid``, and for invalid messages the
    quarantine ``reason`` and first failing ``field``. Works on batch and
    streaming DataFrames alike; it is a narrow projection with no shuffle.
    """
    decoded = topic.select(
        *TOPIC_KEY, "timestamp", "key", decode_payload(F.col("value")).alias("raw")
    )
    return parse_record_columns(decoded, "raw")


def parsed_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_messages(read_topic(spark, base_dir))


def valid_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return parsed_topic(spark, base_dir).filter("valid")
