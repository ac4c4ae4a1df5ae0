"""Weights and draws, compared with checksums of runs that are put together as text."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from rulestream.llm.target_sampling import draw_like_target, joined_crc

SCHEMA = "doc_id long, text string, score string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets(text):
    w = words(text)
    return [zlib.crc32(" ".join(w[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def brute_force(docs, target):
    s, t = (Counter(b for text in texts for b in buckets(text)) for texts in ([x for _, x in docs], target))
    total_s, total_t = sum(s.values()) + 10_000, sum(t.values()) + 10_000
    out = {}
    for i, text in docs:
        found = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * total_s / ((s[b] + 1) * total_t))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    fit = sorted((-out[i][2], i) for i, text in docs if len(words(text)) >= 20)
    for rank, (_, i) in enumerate(fit[: 5 * len(fit) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def run(spark, docs, target):
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], SCHEMA).repartition(4)
    found = draw_like_target(table, spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert len(found) == len(docs)
    return {r.doc_id: (r.n_features, r.weight, r.score, r["rank"]) for r in found}


def test_equals_brute_force(spark):
    r = random.Random(5)
    vocabulary = ["Straße", "naïve", "x", "42", "Don't", "日本語", "b-c", "ÀÉ", "tail,"] + [f"w{i}" for i in range(200)]
    docs = [(i, r.choice([" ", "  ", "\n", "\x00"]).join(r.choices(vocabulary, k=r.choice([0, 1, 2, 3, 19, 20, 90])))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, "?! "), (1003, "long" * 5000 + " word"), (1004, "one two three " * 3000)]
    docs += [(2000 + i, docs[7][1]) for i in range(30)]
    target = [" ".join(r.choices(vocabulary[:60], k=25)) for _ in range(20)] + [None]
    assert run(spark, docs, target) == brute_force(docs, target)


def test_empty_tables_and_null_ids(spark):
    assert run(spark, [], []) == {}
    text = " ".join(f"w{i}" for i in range(30))
    n_features, _, score, rank = run(spark, [(None, text), (1, text)], [])[None]
    assert (n_features, score, rank) == (87, None, None)


def test_joined_checksums():
    a, b = b"some text", b"x" * 70_001
    joined = joined_crc(*(np.array([v], t) for v, t in ((zlib.crc32(a), np.uint32), (zlib.crc32(b), np.uint32), (len(b), np.int64))))
    assert joined[0] == zlib.crc32(a + b)
