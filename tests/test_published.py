"""Tables that are replaced in one step, and the jobs that write them."""

import os

import pytest
from pyspark.sql import functions as F

from rulestream.plans import quarantine, repricing
from rulestream.sources.collections import CollectionWriter, _Written, read_collections
from rulestream.sources.published import insert_new, publish, read_published

SCHEMA = "day string, n long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_run_replaces_only_its_own_parts(spark, tmp_path):
    root = str(tmp_path / "table")
    first = publish(spark.createDataFrame([("1", 1), ("2", 2), ("3", 3)], SCHEMA), root, ["1", "2", "3"], "day")
    again = publish(spark.createDataFrame([("2", 20)], SCHEMA), root, ["2", "3"], "day")
    assert rows(again) == [("1", 1), ("2", 20)]
    assert rows(first) == [("1", 1), ("2", 2), ("3", 3)]  # a reader keeps the rows it started with
    assert rows(read_published(spark, root, again.schema)) == rows(again)


def test_a_failed_run_changes_nothing(spark, tmp_path):
    root = str(tmp_path / "table")
    good = spark.createDataFrame([("1", 1)], SCHEMA)
    publish(good, root)
    with pytest.raises(Exception, match="stop here"):
        publish(good.withColumn("n", F.raise_error(F.lit("stop here")).cast("long")), root)
    assert rows(read_published(spark, root, good.schema)) == [("1", 1)]
    assert rows(publish(good.limit(0), root)) == []


def test_inserts_add_each_key_once(spark, tmp_path):
    root = str(tmp_path / "table")
    insert_new(spark.createDataFrame([("a", 1), ("b", 2)], SCHEMA), root, "day")
    both = insert_new(spark.createDataFrame([("b", 3), ("c", 4), ("c", 4)], SCHEMA), root, "day")
    assert rows(both) == [("a", 1), ("b", 2), ("c", 4)]


def test_recovered_messages_are_stored_once(spark, data_root, tmp_path):
    base, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "results")
    report = quarantine.quarantine_reprocess(spark, base, root)
    quarantine.quarantine_reprocess(spark, base, root)
    stored = read_published(spark, root, spark.createDataFrame([], "_id string, premium double").schema)
    won = report.filter("outcome = 'recovered' AND premium > 0")
    assert won.count() == stored.count() == stored.select("_id").distinct().count() > 0
    counts = quarantine.quarantine_outcomes(report)
    assert counts.agg(F.sum("messages")).first()[0] == report.count()


def test_one_day_can_be_priced_again(spark, data_root, tmp_path):
    base, root = os.path.join(data_root, "sf0.001"), str(tmp_path / "changes")
    whole = rows(repricing.daily_repricing_run(spark, base, last="2026-03-12", out_dir=root))
    assert rows(repricing.daily_repricing_run(spark, base, day="2026-03-11", out_dir=root)) == whole


def test_collections_show_a_batch_once_and_as_a_whole(spark, tmp_path):
    """The texts are made up: quotes, line breaks and other scripts have to come back unchanged."""
    path, writer = str(tmp_path / "store"), CollectionWriter(str(tmp_path / "store"))
    texts = ['say "hi"', "line\nbreak\r", "", "  日本 é\t", "  \\"]
    documents = [{"collection": f"c{i % 2}", "document": d} for i, d in enumerate(
        r["d"] for r in spark.createDataFrame([(t, float("nan")) for t in texts], "t string, x double").select(F.to_json(F.struct("t", "x")).alias("d")).collect()
    )]
    schema = "t string, x double"
    attempt = writer.write(iter(documents))
    assert read_collections(spark, path, schema).count() == 0  # written, but not committed
    writer.commit([attempt, None], 0)
    writer.commit([writer.write(iter(documents))], 0)  # the batch is run again
    writer.abort([writer.write(iter(documents)), _Written([])], 1)
    back = read_collections(spark, path, schema).collect()
    assert sorted(r.t for r in back) == sorted(texts) and all(r.x != r.x for r in back)
    assert read_collections(spark, path, schema, ["c1"]).count() == 2
