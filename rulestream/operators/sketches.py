"""Bounded-memory frequency summaries for heavy-hitter reports.

Each Spark partition folds its rows into a Misra-Gries summary of at most
``k`` counters (Misra and Gries, 1982), merging one Arrow batch at a time; the
merge of two summaries subtracts the (k+1)-th largest counter, which keeps the
error bound (Agarwal et al., "Mergeable summaries", PODS 2012). Summing the
per-partition counters with an ordinary aggregation underestimates every key by
at most n/(k+1) in total, so a threshold on the sum finds every heavy key.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(counters: dict, batch_counts: pd.Series, k: int) -> dict:
    for key, c in batch_counts.items():
        counters[key] = counters.get(key, 0) + int(c)
    if len(counters) > k:
        cut = sorted(counters.values(), reverse=True)[k]
        counters = {key: c - cut for key, c in counters.items() if c > cut}
    return counters


def frequency_summaries(df: DataFrame, column: str, k: int) -> DataFrame:
    """Per partition, up to ``k`` (value, lower-bound count) rows plus one row with the partition's row count."""
    value_type = df.schema[column].dataType
    schema = T.StructType(
        [
            T.StructField("value", value_type),
            T.StructField("n", T.LongType()),
            T.StructField("is_total", T.BooleanType()),
        ]
    )

    def summarize(batches):
        counters: dict = {}
        total = 0
        for pdf in batches:
            s = pdf[column]
            total += len(s)
            present = s[s.notna()]
            if len(present):
                counts = present.map(bytes if isinstance(value_type, T.BinaryType) else (lambda x: x)).value_counts()
                counters = _fold(counters, counts, k)
        rows = pd.DataFrame(
            {
                "value": list(counters.keys()) + [None],
                "n": list(counters.values()) + [total],
                "is_total": [False] * len(counters) + [True],
            }
        )
        yield rows

    return df.select(column).mapInPandas(summarize, schema)


def heavy_hitters(df: DataFrame, column: str, *, share: float, error: float) -> DataFrame:
    """Values holding at least ``share`` of all rows, with counts that are never
    above the truth and at most ``error`` * n below it. Null values count in n
    but are never reported. Output columns: ``column`` and ``messages``.
    """
    k = math.ceil(1.0 / error)
    summaries = frequency_summaries(df, column, k)
    totals = summaries.filter("is_total").agg(F.sum("n").alias("total"))
    counts = summaries.filter(~F.col("is_total")).groupBy("value").agg(F.sum("n").alias("messages"))
    threshold = (F.lit(share) - F.lit(1.0) / F.lit(k + 1)) * F.col("total")
    # The threshold comes from the one-row total, joined as a range condition.
    return counts.join(F.broadcast(totals), F.col("messages") >= threshold).select(
        F.col("value").alias(column), "messages"
    )
