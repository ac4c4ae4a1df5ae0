"""Order-dependent computations per key that stay parallel under skew.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task; with
one policy or one topic partition holding a third of the data that task is the
whole job. These helpers split each key's ordered rows into buckets of a
monotone bucket column (an hour of event time, a block of offsets). Running
values are computed per (key, bucket) window, and what earlier buckets
contribute comes from a small window over one summary row per bucket. Results
equal the single-window definition exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulestream.session import run_dir

HOUR_MICROS = 3_600_000_000
OFFSET_BLOCK = 1 << 16


def hour_bucket(ts: str = "timestamp") -> Column:
    """Hour index of a timestamp, independent of the session time zone."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(HOUR_MICROS))


def offset_bucket(offset: str = "offset") -> Column:
    return F.floor(F.col(offset) / F.lit(OFFSET_BLOCK))


def with_bucket(df: DataFrame, name: str, bucket: Column, *, write: bool = False) -> DataFrame:
    """Add the bucket column once; every later step partitions on the same column.

    With ``write`` the rows are first written as a table in the work folder. That pays
    where they are costly to make again, such as parsed messages, because the steps
    below read their input several times.
    """
    out = df.withColumn(name, bucket)
    if not write:
        return out
    path = run_dir(df.sparkSession, "ordered")
    out.write.parquet(path)
    return df.sparkSession.read.schema(out.schema).parquet(path)


def _by_key(key: list[str]):
    return Window.partitionBy(*key) if key else Window


def _merge(kind: str, a: Column, b: Column) -> Column:
    if kind in ("count", "sum"):
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))
    if kind == "max":
        return F.greatest(a, b)
    if kind == "min":
        return F.least(a, b)
    raise ValueError(kind)


def _agg(kind: str, col: Column) -> Column:
    return {"count": F.count, "sum": F.sum, "max": F.max, "min": F.min}[kind](col)


def prefix_aggregates(
    df: DataFrame,
    key: list[str],
    order: list[str],
    bucket: str,
    aggs: dict[str, tuple[str, Column]],
) -> DataFrame:
    """Add aggregates over each row's strictly earlier rows of the same key.

    ``aggs`` maps an output name to ``(kind, column)`` with kind one of count,
    sum, max, min. ``bucket`` names a column that must not decrease along
    ``order`` (see ``with_bucket``). Counts and sums of no rows are 0; max and
    min of no rows are null.
    """
    b = bucket
    data = df
    inside = Window.partitionBy(*key, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    for name, (kind, col) in aggs.items():
        data = data.withColumn(f"__in_{name}", _agg(kind, col).over(inside))
    summary = data.groupBy(*key, b).agg(
        *[_agg(kind, col).alias(f"__tot_{name}") for name, (kind, col) in aggs.items()]
    )
    across = _by_key(key).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select(
        *key,
        b,
        *[
            (F.sum if kind in ("count", "sum") else F.max if kind == "max" else F.min)(f"__tot_{name}")
            .over(across)
            .alias(f"__pre_{name}")
            for name, (kind, _c) in aggs.items()
        ],
    )
    out = data.join(before, [*key, b], "left")
    for name, (kind, _c) in aggs.items():
        out = out.withColumn(name, _merge(kind, F.col(f"__in_{name}"), F.col(f"__pre_{name}")))
    return out.drop(*[c for c in out.columns if c.startswith("__in_") or c.startswith("__pre_")])


def neighbours(
    df: DataFrame,
    key: list[str],
    order: list[str],
    bucket: str,
    values: list[str],
    *,
    previous: bool = True,
    following: bool = False,
) -> DataFrame:
    """Add ``prev_<v>`` and/or ``next_<v>``: the value on the adjacent row of the same key.

    Within a bucket this is ``lag``/``lead``; the first (last) row of a bucket
    takes the last (first) row of the nearest earlier (later) non-empty bucket.
    Also adds ``has_prev`` / ``has_next``. ``bucket`` names a column as for
    ``prefix_aggregates``.
    """
    b = bucket
    data = df
    w = Window.partitionBy(*key, b).orderBy(*order)
    data = data.withColumn("__rn", F.row_number().over(w)).withColumn(
        "__cnt", F.count(F.lit(1)).over(Window.partitionBy(*key, b))
    )
    for v in values:
        if previous:
            data = data.withColumn(f"__lag_{v}", F.lag(v).over(w))
        if following:
            data = data.withColumn(f"__lead_{v}", F.lead(v).over(w))
    ordering = F.struct(*order)
    summary = data.groupBy(*key, b).agg(
        *[F.max_by(v, ordering).alias(f"__last_{v}") for v in values],
        *[F.min_by(v, ordering).alias(f"__first_{v}") for v in values],
    )
    sw = _by_key(key).orderBy(b)
    cols = [*key, b, F.lag(b).over(sw).alias("__pb"), F.lead(b).over(sw).alias("__nb")]
    for v in values:
        cols.append(F.lag(f"__last_{v}").over(sw).alias(f"__plast_{v}"))
        cols.append(F.lead(f"__first_{v}").over(sw).alias(f"__nfirst_{v}"))
    adj = summary.select(*cols)
    out = data.join(adj, [*key, b], "left")
    if previous:
        out = out.withColumn("has_prev", (F.col("__rn") > 1) | F.col("__pb").isNotNull())
        for v in values:
            out = out.withColumn(
                f"prev_{v}", F.when(F.col("__rn") > 1, F.col(f"__lag_{v}")).otherwise(F.col(f"__plast_{v}"))
            )
    if following:
        out = out.withColumn("has_next", (F.col("__rn") < F.col("__cnt")) | F.col("__nb").isNotNull())
        for v in values:
            out = out.withColumn(
                f"next_{v}",
                F.when(F.col("__rn") < F.col("__cnt"), F.col(f"__lead_{v}")).otherwise(F.col(f"__nfirst_{v}")),
            )
    return out.drop(*[c for c in out.columns if c.startswith("__")])
