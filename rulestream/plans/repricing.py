"""The scheduled batch job that prices every policy's current record day by day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulestream.functions.time import DAY_MICROS
from rulestream.operators import rulesets as rs
from rulestream.plans.common import PARSED_MESSAGES_CTE, PRICING, priced_by_version, valid, with_ctes
from rulestream.plans.pricing import AS_PUBLISHED_CTE
from rulestream.plans.register import BOOK_FIELDS, STATE_ORDER
from rulestream.session import job_dir
from rulestream.sources.published import publish
from rulestream.sources.tables import read_table


def change_points(messages: DataFrame, book: DataFrame, first: dt.date, runs: int) -> DataFrame:
    """The runs at which a policy's current record is another than before, and that record.

    Run 0 is at midnight UTC of ``first``, the next one a day later. A run sees what happened
    before it: the policy's latest valid message, or its newest register row where it has no
    message yet. Both tables are reduced to one row for each policy and day first, so a
    policy never has more rows here than there are runs.
    """
    start = int(dt.datetime.combine(first, dt.time(), dt.timezone.utc).timestamp()) * 1_000_000

    def daily(df: DataFrame, time: str, order: list[str], source: int) -> DataFrame:
        run = F.greatest(F.floor((F.unix_micros(time) - F.lit(start)) / F.lit(DAY_MICROS)) + 1, F.lit(0)).cast("int")
        last = F.max_by(F.struct(*BOOK_FIELDS), F.struct(*order)).alias("record")
        rows = df.withColumn("run", run).filter(F.col("run") < runs)
        return rows.groupBy("insuranceId", "run").agg(last).withColumn("source", F.lit(source))

    points = daily(messages, "timestamp", STATE_ORDER, 1).unionByName(
        daily(book, "updated_at", ["updated_at", "premium", "age", "name", "address"], 0)
    )
    policy = Window.partitionBy("insuranceId")
    heard = F.min(F.when(F.col("source") == 1, F.col("run"))).over(policy)
    points = points.withColumn("heard", heard).filter("source = 1 OR heard IS NULL OR run < heard")
    following = F.lead("run", 1, runs).over(policy.orderBy("run"))
    return points.select("insuranceId", "run", following.alias("next_run"), "record.*")


def _versions(spark: SparkSession, base_dir: str, first: dt.date, runs: int) -> list[int | None]:
    """The pricing version in force at each run."""
    timeline = rs.release_timeline(rs.validated_releases(spark, base_dir), read_table(spark, base_dir, "rule_releases"))
    spans = timeline.filter(F.col("ruleset") == PRICING).select("version", *[F.unix_micros(c).alias(c) for c in ("valid_from", "valid_to")])
    spans = spans.collect()  # bounded by the release log
    midnight = int(dt.datetime.combine(first, dt.time(), dt.timezone.utc).timestamp()) * 1_000_000
    out = []
    for at in range(midnight, midnight + runs * DAY_MICROS, DAY_MICROS):
        held = [s["version"] for s in spans if s["valid_from"] <= at and (s["valid_to"] is None or at < s["valid_to"])]
        out.append(held[0] if held else None)
    return out


def premium_changes(spark: SparkSession, base_dir: str, first: dt.date, runs: int) -> DataFrame:
    """Per run, the policies whose premium differs from that of the run before.

    A premium can only change where the record or the version in force does, so records are
    priced at those runs alone, not once a day.
    """
    versions = _versions(spark, base_dir, first, runs)
    switches = [r for r in range(1, runs) if versions[r] != versions[r - 1]]
    points = change_points(valid(spark, base_dir), read_table(spark, base_dir, "policy_book"), first, runs)
    later = F.filter(F.array(*map(F.lit, switches)).cast("array<int>"), lambda r: (r > F.col("run")) & (r < F.col("next_run")))
    records = points.withColumn("run", F.explode(F.concat(F.array("run"), later)))
    in_force = F.element_at(F.array(*map(F.lit, versions)).cast("array<int>"), F.col("run") + 1)
    complete = F.col("age").isNotNull() & F.col("hasIncident").isNotNull() & F.col("premium").isNotNull()
    records = records.withColumn("rule_version", in_force).withColumn("complete", complete & F.col("rule_version").isNotNull())
    priced = priced_by_version(spark, base_dir, records, PRICING, sorted({v for v in versions if v is not None}))
    premium = F.when(F.col("complete"), F.col("premium"))
    by_run = Window.partitionBy("insuranceId").orderBy("run")
    compared = priced.withColumn("premium", premium).withColumn("previous_premium", F.lag("premium").over(by_run))
    run_at = F.timestamp_seconds(F.lit(int(dt.datetime.combine(first, dt.time(), dt.timezone.utc).timestamp())) + F.col("run") * 86_400)
    return compared.filter(~F.col("previous_premium").eqNullSafe(F.col("premium"))).select(
        run_at.alias("run_at"), "insuranceId", "previous_premium", "premium", "rule_version", "run"
    )


def daily_repricing_run(
    spark: SparkSession,
    base_dir: str,
    first: str = "2026-03-02",
    last: str = "2026-04-01",
    day: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Price every policy at each midnight from ``first`` to ``last`` and keep the premiums that changed.

    The changes go to a table that all runs over the same input share; a run replaces the
    changes of its own days. With ``day`` only that day is run, compared with the day before.
    Returns the whole table.
    """
    begin, end = dt.date.fromisoformat(first), dt.date.fromisoformat(day or last)
    wanted = [end] if day else [begin + dt.timedelta(d) for d in range((end - begin).days + 1)]
    start = max(begin, wanted[0] - dt.timedelta(1))
    changes = premium_changes(spark, base_dir, start, (end - start).days + 1)
    days = F.date_format(F.date_add(F.lit(start), F.col("run")), "yyyy-MM-dd")
    changes = changes.withColumn("run_day", days).drop("run")
    parts = [d.isoformat() for d in wanted]
    root = out_dir or job_dir(spark, "daily_repricing", base_dir)
    return publish(changes.filter(F.col("run_day").isin(parts)), root, parts, "run_day").drop("run_day")


# Reference SQL (DuckDB, tables as views): every run looks at all rows before it.
DAILY_REPRICING_RUN_SQL = with_ctes(PARSED_MESSAGES_CTE) + """
runs AS (
  SELECT unnest(generate_series(TIMESTAMPTZ '2026-03-02 00:00:00+00', TIMESTAMPTZ '2026-04-01 00:00:00+00', INTERVAL 1 DAY)) AS run_at
), latest AS (
  SELECT run_at, insuranceId, age, hasIncident, premium FROM runs JOIN valid_msg m ON m."timestamp" < run_at
  QUALIFY row_number() OVER (PARTITION BY run_at, insuranceId ORDER BY m."timestamp" DESC, "partition" DESC, "offset" DESC) = 1
), book AS (
  SELECT run_at, insuranceId, age, hasIncident, premium FROM runs JOIN policy_book b ON b.updated_at < run_at
  QUALIFY row_number() OVER (PARTITION BY run_at, insuranceId ORDER BY updated_at DESC, premium DESC NULLS LAST,
                             age DESC NULLS LAST, name DESC NULLS LAST, address DESC NULLS LAST) = 1
), as_of AS (
  SELECT run_at, run_at AS "timestamp", insuranceId, age, hasIncident, premium FROM latest
  UNION ALL
  SELECT run_at, run_at, insuranceId, age, hasIncident, premium FROM book ANTI JOIN latest USING (run_at, insuranceId)
), """.replace("\nruns AS", ", runs AS", 1) + AS_PUBLISHED_CTE.replace("valid_msg v", "as_of v") + """
, premiums AS (
  SELECT run_at, insuranceId, rule_version,
         CASE WHEN age IS NOT NULL AND hasIncident IS NOT NULL AND premium IS NOT NULL THEN final END AS premium
  FROM q
), compared AS (
  SELECT *, lag(premium) OVER (PARTITION BY insuranceId ORDER BY run_at) AS previous_premium FROM premiums
)
SELECT run_at, insuranceId, previous_premium, premium, rule_version FROM compared WHERE premium IS DISTINCT FROM previous_premium
"""
