"""Input that must not pass as something else, and topics stored as folders."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from rulestream.functions.records import conform, parse_record_columns
from rulestream.operators import rulesets as rs
from rulestream.plans import streams
from rulestream.schema import TOPIC_SCHEMA
from rulestream.sources.tables import read_table, read_topic
from rulestream.sources.uploads import with_body_array
from rulestream.streaming.pricing import drop_retries_with_state

# made up for the test
GOOD = '{"name": "A", "age": 30, "hasIncident": false, "address": "x, NY", "insuranceId": 1, "premium": 0}'


@pytest.mark.parametrize("tail", ["]", "] junk", "],[1", ", 1", ' , "x"]'])
def test_more_than_one_value_is_no_object(spark, tail):
    rows = spark.createDataFrame([(GOOD,), (GOOD + tail,)], "raw string")
    assert [r.reason for r in parse_record_columns(rows, "raw").collect()] == [None, "not_object"]


def test_array_with_a_tail_is_no_upload(spark):
    rows = spark.createDataFrame([("p", "[1, 2]"), ("q", "[1, 2]]"), ("r", "[1],[2]")], "file_path string, body string")
    found = with_body_array(rows).select(F.size("elements").alias("n")).collect()
    assert [r.n for r in found] == [2, None, None]


def test_conform_fails_whatever_is_selected(spark):
    rows = parse_record_columns(spark.createDataFrame([("{}",)], "raw string"), "raw")
    with pytest.raises(PySparkException, match="invalid record"):
        conform(rows).select("raw").collect()


@pytest.mark.parametrize(
    "condition, codes",
    [
        ("max(premium) > 5", {"bad_expression"}),
        ("row_number() over (order by age) > 1", {"bad_expression"}),
        ("(select true)", {"bad_expression"}),
        ("explode(array(true))", {"bad_expression"}),
        ("current_timestamp() > timestamp'2020-01-01'", {"nondeterministic"}),
        ("name = 'now()'", set()),
        ("rand() > foo", {"unknown_column", "nondeterministic"}),
        ("foo > 1 and max(age) > 1", {"unknown_column", "bad_expression"}),
        ("timestamp'now' > timestamp'2020-01-01'", {"nondeterministic"}),
        ("date 'Today ' > date'2020-01-01'", {"nondeterministic"}),
        ("current_user() = 'x'", {"nondeterministic"}),
        ("name = \"date'today'\" or name = 'now()'", set()),
    ],
)
def test_rules_must_work_row_by_row(spark, condition, codes):
    assert rs.check_expression(spark, condition, "condition") == codes
    row = {"condition": condition, "actions": {}}
    assert rs._version_is_clean(spark, [row]) == (not codes)


def test_drafts_do_not_count(spark, data_root):
    base = f"{data_root}/sf0.001"
    releases, rules, bands = (read_table(spark, base, t) for t in ("rule_releases", "rulebook", "rate_bands"))
    draft = rules.limit(1).withColumn("version", F.lit(99)).crossJoin(spark.range(10_400)).drop("id")
    assert rs.check_releases(spark, releases, rules.union(draft), bands).checks == rs.check_releases(spark, releases, rules, bands).checks


def test_stream_reads_a_folder_of_part_files(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    read_topic(spark, base).repartition(3).write.parquet(f"{tmp_path}/policy_topic.parquet")
    for t in ("rule_releases", "rulebook", "rate_bands"):
        read_table(spark, base, t).write.parquet(f"{tmp_path}/{t}.parquet")
    assert streams.stream_rules_to_collection(spark, str(tmp_path)).count() == streams.stream_rules_to_collection(spark, base).count() > 0


def test_lagging_partition_keeps_its_retries(spark, tmp_path):
    def batch(*rows):
        typed = [(b"1", b"{}", "t", p, o, None, 0) for p, o, _ in rows]
        df = spark.createDataFrame(typed, TOPIC_SCHEMA)
        times = F.create_map(*[F.lit(x) for p, o, t in rows for x in (f"{p}/{o}", t)])
        return df.withColumn("timestamp", F.to_timestamp(times[F.concat_ws("/", "partition", "offset")]))

    args = str(tmp_path), 10, 3 * 24 * 60
    first = batch((0, 1, "2026-03-01 00:00:00"), (1, 1, "2026-03-26 00:00:00"))
    assert drop_retries_with_state(spark, first, 0, *args).count() == 2
    assert drop_retries_with_state(spark, batch((0, 2, "2026-03-01 00:01:00")), 1, *args).count() == 0
