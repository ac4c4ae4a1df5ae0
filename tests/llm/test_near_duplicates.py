"""Near-duplicate components equal those of a brute-force comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from rulestream.llm.components import components
from rulestream.llm.near_duplicates import near_duplicates


def brute_force(rows, words, percent):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        n = min(words, len(w))
        sets[i] = {tuple(w[k : k + n]) for k in range(len(w) - n + 1)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited_copies(seed, groups=6, size=30):
    r = random.Random(seed)
    rows = [(0, None), (1, ""), (2, " \t\n"), (3, "Two words"), (4, "two  WORDS"), (5, "two"), (6, "x" * 5000)]
    for _ in range(groups):
        base = [f"w{r.randrange(400)}" for _ in range(r.choice([12, 80, 250]))]
        for _ in range(size):
            copy = [f"new{r.randrange(10**6)}" if r.random() < r.choice([0, 0.01, 0.05]) else w for w in base]
            rows.append((len(rows), " ".join(copy)))
    return rows


@pytest.mark.parametrize("task_shingles", [1_000_000, 700])
def test_components_equal_brute_force(spark, task_shingles):
    """With small tasks, groups are cut into parts that visit each other."""
    rows = edited_copies(3)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("text", "text").repartition(5)
    found = near_duplicates(docs, 3, 85, task_shingles).collect()
    want = brute_force(rows, 3, 85)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_repeated_and_null_ids(spark):
    a, b = " ".join(f"a{i}" for i in range(40)), " ".join(f"b{i}" for i in range(40))
    rows = [(7, a, "x"), (7, b, "y"), (7, b, "y"), (8, a, None), (9, b, None), (None, a, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    found = sorted(near_duplicates(docs).collect(), key=str)
    assert len(found) == len(rows)
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(7, 7, True), (8, 7, False), (9, 7, False), (None, None, True)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (7, 7), (None, 3)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(51)}, 100: 100, 101: 100}
