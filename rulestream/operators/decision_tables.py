"""Large decision tables: which rule comes first for any record.

A rule gives, for each field, one value, a range or nothing, which matches everything.
The fields' values that the rules tell apart divide all records into cells, with one more
value for everything that no rule names. In a cell the rules differ only by their time
span, and a sweep over the sorted bounds finds the first rule of every stretch of time.

The stretches answer two questions. A record is looked up by its cell and time, so
thousands of rules cost one join on equal keys. And a rule that comes first nowhere can
never apply, however many rules share in covering it.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.operators.ordered import prefix_aggregates

CELL = ["age_cell", "incident_cell", "region_cell"]
OTHER_AGE, OTHER_REGION = -(2**62), ""


def numbered_rules(rules: DataFrame, order: list[str], bucket: Column) -> DataFrame:
    """Number the distinct rules from 1 in the order of ``order``, nulls first.

    ``bucket`` must not decrease along that order; each bucket is numbered by itself.
    """
    counted = prefix_aggregates(rules.withColumn("bucket", bucket), [], order, "bucket", {"before": ("count", F.lit(1))})
    return counted.withColumn("rule_no", F.col("before") + 1).drop("before", "bucket")


@dataclass(frozen=True)
class CellValues:
    """The values that the rules tell apart; there are as many as ages and two-letter codes."""

    ages: tuple[int, ...]
    regions: tuple[str, ...]

    def record_cell(self, age: Column, incident: Column, region: Column) -> list[Column]:
        """The one cell of a record."""
        return [
            F.when(age.isin(*self.ages), age).otherwise(F.lit(OTHER_AGE)).alias("age_cell"),
            incident.alias("incident_cell"),
            F.when(region.isin(*self.regions), region).otherwise(F.lit(OTHER_REGION)).alias("region_cell"),
        ]


def rule_cells(rules: DataFrame, age_margin: int) -> tuple[DataFrame, CellValues]:
    """Every cell that a rule matches, and the values that make up the cells.

    A rule that leaves a field open is repeated for each of the field's values.
    """
    near = F.sequence(F.col("age") - age_margin, F.col("age") + age_margin)
    ages = rules.filter("age IS NOT NULL").select(F.explode(near).alias("x")).agg(F.collect_set("x")).first()[0]
    regions = rules.agg(F.collect_set("region")).first()[0]
    every_age = F.array(*map(F.lit, [*ages, OTHER_AGE])).cast("array<bigint>")
    every_region = F.array(*map(F.lit, [*regions, OTHER_REGION]))
    cells = (
        rules.withColumn("age_cell", F.explode(F.when(F.col("age").isNotNull(), near).otherwise(every_age)))
        .withColumn("incident_cell", F.explode(F.when(F.col("hasIncident").isNotNull(), F.array("hasIncident")).otherwise(F.array(F.lit(True), F.lit(False)))))
        .withColumn("region_cell", F.explode(F.when(F.col("region").isNotNull(), F.array("region")).otherwise(every_region)))
    )
    return cells.select(*CELL, "since", "until", "rule_no"), CellValues(tuple(ages), tuple(regions))


def _sweep(rules: pd.DataFrame) -> list[list[int]]:
    """``[since, until, rule_no]``: the first rule of every stretch of time of one cell."""
    spans = sorted(zip(rules["since"].tolist(), rules["until"].tolist(), rules["rule_no"].tolist()))
    bounds = sorted({t for since, until, _ in spans for t in (since, until)})
    out, open_rules, taken = [], [], 0
    for start, end in zip(bounds, bounds[1:]):
        while taken < len(spans) and spans[taken][0] <= start:
            heapq.heappush(open_rules, (spans[taken][2], spans[taken][1]))
            taken += 1
        while open_rules and open_rules[0][1] <= start:
            heapq.heappop(open_rules)
        if open_rules and out and out[-1][1] == start and out[-1][2] == open_rules[0][0]:
            out[-1][1] = end
        elif open_rules:
            out.append([start, end, open_rules[0][0]])
    return out


def _first_rules(rules: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame(_sweep(rules), columns=["since", "until", "rule_no"]).assign(**{c: rules[c].iloc[0] for c in CELL})


def first_rules(cells: DataFrame) -> DataFrame:
    """For each cell, stretches of time (``since`` to before ``until``, in microseconds) with their first rule."""
    schema = "since bigint, until bigint, rule_no bigint, age_cell bigint, incident_cell boolean, region_cell string"
    return cells.groupBy(*CELL).applyInPandas(_first_rules, schema)


def _last_needed(rules: pd.DataFrame) -> pd.DataFrame:
    """For each rule of one cell, the highest of the first rules during its time span."""
    since, _, first = np.array(_sweep(rules)).T
    highest = [first]  # [k][i]: the highest of the 2**k stretches from i on
    while 2 * (1 << len(highest) - 1) <= len(first):
        half = 1 << len(highest) - 1
        highest.append(np.maximum(highest[-1][:-half], highest[-1][half:]))
    begin = np.searchsorted(since, rules["since"], "right") - 1
    end = np.searchsorted(since, rules["until"], "left")
    level = np.log2(end - begin).astype(int)
    needed = [max(highest[k][b], highest[k][e - (1 << k)]) for k, b, e in zip(level, begin, end)]
    return pd.DataFrame({"rule_no": rules["rule_no"], "covered_by": needed})


def covered_rules(cells: DataFrame) -> DataFrame:
    """Rules that come first nowhere, with the last of the rules needed to cover them.

    Where a rule applies, the first rule is itself or an earlier one. It is covered when it is
    an earlier one throughout, and the highest of these completes the cover.
    """
    needed = cells.groupBy(*CELL).applyInPandas(_last_needed, "rule_no bigint, covered_by bigint")
    return needed.groupBy("rule_no").agg(F.max("covered_by").alias("covered_by")).filter("covered_by < rule_no")
