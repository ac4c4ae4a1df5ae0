"""Near-duplicate documents by MinHash banding and exact verification.

Every text becomes a set of word shingles and every set a sketch of 256 minima.
The sketch follows "Fast Similarity Sketching" (Dahlgaard, Knudsen, Thorup,
2017): round after round throws each shingle into one hashed bin, later rounds
only fill bins that are still empty, and a last series of rounds gives each bin
to all shingles, so that every coordinate fills even for tiny sets.

Documents that agree on one band of the sketch fall into one candidate group.
Inside a group the full sets decide. No list of pairs is ever written: a group
returns one row for each document, with the smallest document it is linked to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulestream.llm.components import components
from rulestream.llm.tables import small_batches, small_side, written

BANDS, ROWS = 32, 8
COORDINATES = BANDS * ROWS
# Shingles that one comparison task holds at most, unless one document has more.
TASK_SHINGLES = 500_000

_ODD = np.random.default_rng(7).integers(1 << 62, size=(2, 64), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. A text
    of fewer words is one shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    width = min(words, len(h))
    if not width:
        return h
    sums = np.full(len(h) - width + 1, width, np.uint64)
    for k in range(width):
        sums = _mixed(sums + h[k : len(h) - width + 1 + k])
    return np.unique(sums)


def sketch(shingles: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """``size`` minima of a non-empty set; two sets agree on a coordinate with the
    probability of their similarity."""
    minima = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    at_once = max(1, int(size * (np.log(size) + 1) / len(shingles)))
    for first in range(0, size, at_once):
        rounds = np.arange(first, min(first + at_once, size), dtype=np.uint64)[:, None]
        h = _mixed(shingles[None, :] + _mixed(rounds + np.uint64(1)))
        value = (rounds << np.uint64(40)) | (h & np.uint64((1 << 40) - 1))
        np.minimum.at(minima, ((h >> np.uint64(40)) % np.uint64(size)).ravel(), value.ravel())
        if minima.max() < np.iinfo(np.uint64).max:
            return minima
    for k in np.flatnonzero(minima == np.iinfo(np.uint64).max):
        minima[k] = _mixed(shingles + _mixed(np.uint64(size + k + 1)[None])).min() >> np.uint64(1) | np.uint64(1 << 63)
    return minima


def band_keys(minima: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of a sketch."""
    rows = minima.reshape(BANDS, ROWS) * _ODD[0, :ROWS]
    return _mixed(_mixed(rows).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketched(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_batches(batches):
            sets = [shingle_set(t, words) for t in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                    pa.array([band_keys(sketch(s)) if len(s) else None for s in sets], pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_key", "bands"],
            )

    return run


class _Group:
    """The sets of one group, with an index from shingle to the documents that hold it."""

    def __init__(self, ids: np.ndarray, sets: list[np.ndarray], percent: int):
        self.ids, self.sets, self.percent = ids, sets, percent
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        order = np.argsort(shingles, kind="stable")
        self.owner = np.repeat(np.arange(len(sets)), self.sizes)[order]
        self.shingle, self.start = np.unique(shingles[order], return_index=True)
        self.start = np.append(self.start, len(order))

    def similar(self, s: np.ndarray) -> np.ndarray:
        """Positions of all documents of the group that are similar to the set ``s``."""
        at = np.minimum(np.searchsorted(self.shingle, s), len(self.shingle) - 1)
        at = at[self.shingle[at] == s]
        lengths = self.start[at + 1] - self.start[at]
        offsets = np.repeat(self.start[at] - np.append(0, np.cumsum(lengths)[:-1]), lengths)
        shared = np.bincount(self.owner[offsets + np.arange(lengths.sum())], minlength=len(self.sets))
        return np.flatnonzero(100 * shared >= self.percent * (self.sizes + len(s) - shared))


def link_group(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Components of one group of documents by comparing full sets.

    The document with the most neighbours among a few tries is the hub. Its
    neighbours belong together already; every other document is compared with the
    whole group, so each link has an end that was compared or joins two neighbours
    of the hub. Returns the smallest id of each document's component, and which
    documents were compared with all others.
    """
    n = len(ids)
    group, parent, compared = _Group(ids, sets, percent), np.arange(n), np.zeros(n, bool)

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def join(i: int) -> np.ndarray:
        compared[i] = True
        near = group.similar(sets[i])
        roots = {root(j) for j in near} | {root(i)}
        low = min(roots, key=lambda j: ids[j])
        for j in roots:
            parent[j] = low
        return near

    tries = np.unique(np.linspace(0, n - 1, min(n, 2 + n // 50)).astype(int))
    star = max((join(i) for i in tries), key=len)
    rest = np.ones(n, bool)
    rest[star] = False
    for i in np.flatnonzero(rest & ~compared):
        join(i)
    return np.array([ids[root(i)] for i in range(n)]), compared


def _within(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates(["part", "node", "text"])
        out = []
        for _, g in rows.groupby("part", sort=False):
            ids = g["node"].to_numpy()
            low, compared = link_group(ids, [shingle_set(t, words) for t in g["text"]], percent)
            out.append(pd.DataFrame({"node": ids, "low": low, "visits": compared}))
        return pd.concat(out)

    return run


def _across(words: int, percent: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        home = rows[rows["home"]]
        ids, low = home["node"].to_numpy(), home["low"].to_numpy()
        group = _Group(ids, [shingle_set(t, words) for t in home["text"]], percent)
        links = set()
        for own, text in rows.loc[~rows["home"], ["low", "text"]].itertuples(index=False):
            links |= {(own, x) for x in np.unique(low[group.similar(shingle_set(text, words))]) if x != own}
        return pd.DataFrame(sorted(links), columns=["a", "b"], dtype="int64")

    return run


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Components of documents whose shingle sets are similar.

    Two documents are linked when their sets of distinct ``words``-word shingles
    share at least ``percent`` percent of their union. ``docs`` needs the columns
    ``doc_id`` (integer) and ``text``. Returns one row for each row of ``docs``:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that can be
    reached over links) and ``kept`` (whether that is the document itself).

    Null and empty texts have no shingles and are linked with nothing. Rows with a
    null ``doc_id`` are linked with nothing, have no component and are kept. Rows
    that repeat a ``doc_id`` count as one document, which has the links of all of
    them. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = written(
        texts.mapInArrow(_sketched(words), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "sketches"
    )
    usable = sketches.where("n_shingles > 0 and doc_id is not null")
    # equal sets are one node, named after its smallest document
    nodes = usable.groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands"), F.count("*").alias("copies")
    )
    # only sets with copies need a name looked up, and many copies of one set need not meet for it
    copied = written(nodes.where("copies > 1").select("set_key", "node"), "copied")
    names = usable.select("doc_id", "set_key").join(small_side(copied), "set_key", "left")
    names = names.select("doc_id", F.coalesce("node", "doc_id").alias("node"))
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    groups = written(
        components(banded.join(shared, "band").select(F.col("node").alias("a"), F.col("first").alias("b"))), "groups"
    )
    linked = _verified(texts, sketches, groups, words, percent, task_shingles)
    # a repeated doc_id can stand for several sets: its smallest links join them
    names = names.join(linked, "node", "left").select("doc_id", F.coalesce("low", "node").alias("low"))
    names = written(names.distinct(), "names")
    if names.count() > names.select("doc_id").distinct().count():
        joined = components(names.select(F.col("doc_id").alias("a"), F.col("low").alias("b")))
        names = names.select("doc_id").distinct().join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        names = names.select("doc_id", F.coalesce("component", "doc_id").alias("low"))
    out = sketches.select("doc_id", "n_shingles").join(names, "doc_id", "left")
    component = F.coalesce("low", "doc_id")
    return out.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _verified(texts, sketches, groups, words, percent, task_shingles) -> DataFrame:
    """Links inside the candidate groups: ``(node, low)`` for each of their nodes.

    Small groups share a task. A group with more than ``task_shingles`` shingles is
    cut into parts: first each part is linked by itself, then documents that stand
    alone, and one hub for each part, visit all other parts. Where a part's main
    star has not joined the rest after that, all of its documents visit.
    """
    size = sketches.groupBy(F.col("doc_id").alias("node")).agg(F.max("n_shingles").alias("n"))
    sized = groups.join(size, "node")
    totals = sized.groupBy("component").agg(F.sum("n").alias("total"))
    totals = totals.withColumn("parts", F.ceil(F.col("total") / F.lit(task_shingles)))
    slots = F.lit(max(1, -(-(totals.agg(F.sum("total")).first()[0] or 0) // task_shingles)))
    part = F.when(F.col("parts") > 1, F.pmod(F.xxhash64("node"), "parts")).otherwise(F.lit(0))
    placed = sized.join(totals, "component").select(
        "node", "component", "parts", F.xxhash64("component", part).alias("part")
    )
    slot = F.when(F.col("parts") > 1, F.col("part")).otherwise(F.pmod("part", slots))
    members = texts.withColumnRenamed("doc_id", "node").join(placed, "node").withColumn("slot", slot)
    first = members.select("slot", "part", "node", "text").groupBy("slot")
    first = written(first.applyInPandas(_within(words, percent), "node long, low long, visits boolean"), "linked")
    large = written(members.where("parts > 1").join(first, "node"), "parts")
    if large.isEmpty():
        return first.select("node", "low")
    visitors, links = large.where("visits"), None
    for last in (False, True):
        places = large.select("component", "part").distinct().withColumnRenamed("part", "to")
        going = visitors.join(places, "component").where(F.col("to") != F.col("part"))
        both = large.select("part", "node", "low", "text", F.lit(True).alias("home")).union(
            going.select("to", "node", "low", "text", F.lit(False))
        )
        found = written(both.groupBy("part").applyInPandas(_across(words, percent), "a long, b long"), "links")
        links = found if links is None else links.union(found)
        joined = components(links).withColumnRenamed("node", "low").withColumnRenamed("component", "joined")
        labels = large.join(joined, "low", "left").withColumn("joined", F.coalesce("joined", "low"))
        if last:
            break
        # documents outside their group's main component that have not visited yet
        counts = labels.groupBy("component", "joined").count()
        main = counts.groupBy("component").agg(F.max_by("joined", F.struct("count", "joined")).alias("main"))
        visitors = written(
            labels.join(main, "component").where("not visits and joined != main").select(*large.columns), "visitors"
        )
        if visitors.isEmpty():
            break
    return first.join(joined, "low", "left").select("node", F.coalesce("joined", "low").alias("low"))
