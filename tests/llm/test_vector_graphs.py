"""Neighbours found through graphs, compared with an exact search."""

import numpy as np
import pytest

from rulestream.llm.vector_graphs import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, score string"


def exact(rows, queries, k):
    """The true answers in double precision, ties to the smaller id."""
    ok = {i: np.array(v, np.float64) for i, v in rows if v is not None and None not in v and np.isfinite(v).all() and any(v)}
    ids = np.array(sorted(ok))
    m = np.stack([ok[i] for i in ids])
    out = {}
    for q in queries:
        if q in ok:
            cos = m @ ok[q] / np.sqrt((m * m).sum(1) * (ok[q] @ ok[q]))
            order = [j for j in np.lexsort((ids, -cos.round(12))) if ids[j] != q][:k]
            out[q] = [(int(ids[j]), float(cos[j])) for j in order]
    return out


def search(spark, rows, queries, **options):
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA).repartition(3)
    found = nearest_vectors(table, table.where(table.vec_id.isin(queries)), **options).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_and_scores(spark):
    """Directions without any structure are the hardest case for a graph."""
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(1).normal(size=(6000, 32)).astype(np.float32))]
    queries = list(range(0, 6000, 50))
    found, want = search(spark, rows, queries, shard_rows=2500), exact(rows, queries, 5)
    hits = sum(len(set(dict(found[q])) & set(dict(want[q]))) for q in queries)
    assert hits >= 0.95 * 5 * len(queries)
    for q in queries:
        true = dict(exact(rows, [q], 6000)[q])
        assert all(score == pytest.approx(true[i], abs=1e-12) for i, score in found[q])


def test_copies_ties_and_unusable_vectors(spark):
    a, b = [1.0, 2.0, 0.0], [0.0, 1.0, 1.0]
    rows = [(i, a) for i in range(100, 160)] + [(1, b), (2, b), (3, [-1.0, 0.0, 0.0]), (9, [2.0, 4.0, 0.0])]
    rows += [(4, None), (5, [0.0, 0.0, 0.0]), (6, [1.0, None, 0.0]), (7, [float("nan"), 1.0, 1.0]), (8, [float("inf"), 0.0, 0.0])]
    queries = [1, 3, 4, 5, 6, 7, 100, 130]
    found, want = search(spark, rows, queries), exact(rows, queries, 5)
    assert {q: [i for i, _ in f] for q, f in found.items()} == {q: [i for i, _ in f] for q, f in want.items()}
    assert [i for i, _ in found[130]] == [9, 100, 101, 102, 103]


def test_few_rows_other_lengths_and_repeated_ids(spark):
    rows = [(1, [1.0, 0.0]), (2, [1.0, 1.0]), (2, [1.0, 1.0]), (3, [1.0, 0.0, 0.0]), (None, [1.0, 0.0])]
    found = search(spark, rows, [1, 3])
    assert [i for i, _ in found[1]] == [2] and 3 not in found


def test_empty_table(spark):
    assert search(spark, [], [1]) == {}


def test_large_doubles(spark):
    rows = spark.createDataFrame([(1, [1e300, 0.0]), (2, [1e300, 1e300])], "vec_id long, embedding array<double>")
    assert [r.score for r in nearest_vectors(rows, rows).collect()] == [pytest.approx(0.5**0.5, abs=1e-15)] * 2
