"""The skew-proof running aggregates equal plain window functions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rulestream.operators.ordered import neighbours, prefix_aggregates, with_bucket


def frame(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(600):
        key = 0 if i % 3 == 0 else rnd.randint(1, 20)  # one hot key holds a third of the rows
        rows.append((key, rnd.randint(0, 400), i, rnd.choice([None, 1.0, 2.5, float("nan"), -3.0])))
    return spark.createDataFrame(rows, "k int, t int, o int, v double")


def _position(row):
    return row[0], row[1], row[2]


def test_prefix_aggregates_equal_windows(spark):
    df = frame(spark)
    got = prefix_aggregates(
        with_bucket(df, "b", F.floor(F.col("t") / 7)), ["k"], ["t", "o"], "b",
        {"n": ("count", F.lit(1)), "s": ("sum", F.col("v")), "m": ("max", F.col("v")), "lo": ("min", F.col("v"))},
    )
    w = Window.partitionBy("k").orderBy("t", "o").rowsBetween(Window.unboundedPreceding, -1)
    want = df.select(
        "k", "t", "o", "v",
        F.count(F.lit(1)).over(w).alias("n"), F.coalesce(F.sum("v").over(w), F.lit(0.0)).alias("s"),
        F.max("v").over(w).alias("m"), F.min("v").over(w).alias("lo"),
    )
    cols = ["k", "t", "o", "n", "s", "m", "lo"]
    a = sorted((tuple(r[c] for c in cols) for r in got.collect()), key=_position)
    b = sorted((tuple(r[c] for c in cols) for r in want.collect()), key=_position)
    assert [repr(x) for x in a] == [repr(x) for x in b]


def test_neighbours_equal_lag_and_lead(spark):
    df = frame(spark)
    got = neighbours(with_bucket(df, "b", F.floor(F.col("t") / 7)), ["k"], ["t", "o"], "b", ["o"], previous=True, following=True)
    w = Window.partitionBy("k").orderBy("t", "o")
    want = df.select("k", "o", F.lag("o").over(w).alias("prev_o"), F.lead("o").over(w).alias("next_o"))
    a = sorted((r["k"], r["o"], r["prev_o"], r["next_o"], r["has_prev"], r["has_next"]) for r in got.collect())
    b = sorted((r["k"], r["o"], r["prev_o"], r["next_o"], r["prev_o"] is not None, r["next_o"] is not None) for r in want.collect())
    assert a == b
