"""Approximate nearest neighbours by navigable small-world graphs.

The vectors are dealt into shards of bounded size and each shard gets a hierarchical
navigable small-world graph (Malkov and Yashunin, 2016), stored as flat arrays in one
row. To search, one task holds one graph while the queries stream past it, and the
best finds of all shards are merged.

A shard keeps its vectors in random order, so that layer ``l`` of its graph is simply
the first ``n / 16**l`` of them. Vectors join a layer in batches: a batch searches the
graph built so far, adds its own members, and links each vector to near ones that lie
in different directions. As many links again lead back from those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rulestream.llm.tables import written

LINKS = 20  # from each vector, and as many back to it
LAYER_RATIO = 16
BATCH = 512
NOBODY = 2**63 - 1  # fills up the ids of a vector with few copies


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _best(sims: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` greatest values of each row, greatest first."""
    if sims.shape[1] > count:
        top = np.argpartition(-sims, count - 1, axis=1)[:, :count]
        return np.take_along_axis(top, np.argsort(-np.take_along_axis(sims, top, 1), axis=1, kind="stable"), 1)
    return np.argsort(-sims, axis=1, kind="stable")


def beam_search(unit: np.ndarray, links: np.ndarray, size: int, queries: np.ndarray, start: np.ndarray, width: int):
    """The ``width`` nearest of the first ``size`` vectors that each query reaches from ``start``.

    Every query keeps its best finds and goes on from those it has not visited yet,
    until it has visited them all. Returns positions (-1 where there are fewer) and
    similarities, nearest first.
    """
    b = len(queries)
    ids, sims, fresh = np.full((b, width), -1), np.full((b, width), -np.inf, np.float32), np.zeros((b, width), bool)
    seen = np.zeros((b, size + 1), bool)
    seen[:, size] = True  # where the padding of the links points
    ids[:, 0], fresh[:, 0] = start, True
    sims[:, 0] = np.einsum("ij,ij->i", unit[start], queries)
    seen[np.arange(b), start] = True
    live = np.arange(b)
    while len(live):
        step = np.argpartition(np.where(fresh[live], -sims[live], np.inf), min(4, width) - 1, axis=1)[:, : min(4, width)]
        usable = fresh[live[:, None], step]
        fresh[live[:, None], step] = False
        found = np.where(usable[:, :, None], links[ids[live[:, None], step]], -1).reshape(len(live), -1)
        found.sort(axis=1)
        new = ~seen[live[:, None], found]
        new[:, 1:] &= found[:, 1:] != found[:, :-1]
        row, at = np.nonzero(new)
        seen[live[row], found[row, at]] = True
        near = np.full(found.shape, -np.inf, np.float32)
        near[row, at] = np.einsum("ij,ij->i", unit[found[row, at]], queries[live[row]])
        all_sims = np.concatenate([sims[live], near], axis=1)
        keep = np.argpartition(-all_sims, width - 1, axis=1)[:, :width]
        sims[live] = np.take_along_axis(all_sims, keep, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], found], axis=1), keep, 1)
        fresh[live] = np.take_along_axis(np.concatenate([fresh[live], new], axis=1), keep, 1)
        live = live[fresh[live].any(axis=1)]
    order = np.argsort(-sims, axis=1, kind="stable")
    sims = np.take_along_axis(sims, order, 1)
    return np.where(np.isfinite(sims), np.take_along_axis(ids, order, 1), -1), sims


def _spread(unit: np.ndarray, ids: np.ndarray, sims: np.ndarray, count: int) -> np.ndarray:
    """Positions of the links to keep: first those nearer to the vector than to a link kept
    before, then the nearest of the others."""
    vectors = unit[ids]
    between = vectors @ vectors.transpose(0, 2, 1)
    kept, closest = np.zeros(ids.shape, bool), np.full(ids.shape, -np.inf, np.float32)
    for j in range(ids.shape[1]):
        take = (ids[:, j] >= 0) & (closest[:, j] < sims[:, j])
        kept[:, j] = take
        closest = np.where(take[:, None], np.maximum(closest, between[:, j]), closest)
    return np.argsort(~kept, axis=1, kind="stable")[:, :count]


def build_layers(unit: np.ndarray, width: int) -> list[np.ndarray]:
    """The links of all layers, the top one first."""
    sizes = [len(unit)]
    while sizes[-1] > BATCH:
        sizes.append(-(-sizes[-1] // LAYER_RATIO))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        links = np.full((size, 2 * LINKS), -1, np.int32)
        back = np.full((size, LINKS), -np.inf, np.float32)
        done = 0
        while done < size:
            batch = np.arange(done, min(size, done + min(BATCH, max(done, BATCH // 2))))
            own = unit[batch] @ unit[batch].T
            np.fill_diagonal(own, -np.inf)
            peers = _best(own, min(width, len(batch)))
            ids, sims = batch[peers], np.take_along_axis(own, peers, 1)
            if done:
                start = _descend(unit, layers, unit[batch])
                found, near = beam_search(unit, links, size, unit[batch], np.where(start < done, start, 0), width)
                ids, sims = np.concatenate([ids, found], axis=1), np.concatenate([sims, near], axis=1)
            top = _best(sims, width)
            ids, sims = np.take_along_axis(ids, top, 1), np.take_along_axis(sims, top, 1)
            ids = np.where(np.isfinite(sims), ids, -1)
            chosen = _spread(unit, ids, sims, LINKS)
            ids, sims = np.take_along_axis(ids, chosen, 1), np.take_along_axis(sims, chosen, 1)
            links[batch, : ids.shape[1]] = ids
            _link_back(links, back, batch, ids, sims)
            done = batch[-1] + 1
        layers.append(links)
    return layers


def _link_back(links: np.ndarray, back: np.ndarray, batch: np.ndarray, ids: np.ndarray, sims: np.ndarray) -> None:
    """Each linked vector keeps the nearest of the links that lead back to it."""
    real = ids >= 0
    target, source, near = ids[real], np.broadcast_to(batch[:, None], ids.shape)[real], sims[real]
    order = np.lexsort((-near, target))
    target, source, near = target[order], source[order], near[order]
    nodes, first, group = np.unique(target, return_index=True, return_inverse=True)
    rank = np.arange(len(target)) - first[group]
    use = rank < LINKS
    new_ids, new_sims = np.full((len(nodes), LINKS), -1), np.full((len(nodes), LINKS), -np.inf, np.float32)
    new_ids[group[use], rank[use]], new_sims[group[use], rank[use]] = source[use], near[use]
    all_ids = np.concatenate([links[nodes, LINKS:], new_ids], axis=1)
    all_sims = np.concatenate([back[nodes], new_sims], axis=1)
    keep = _best(all_sims, LINKS)
    links[nodes, LINKS:], back[nodes] = np.take_along_axis(all_ids, keep, 1), np.take_along_axis(all_sims, keep, 1)


def _descend(unit: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """Where each query enters the layer below ``layers``."""
    start = np.zeros(len(queries), int)
    for links in layers:
        start = beam_search(unit, links, len(links), queries, start, 8)[0][:, 0]
    return start


def _array(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """A column of equally long arrays as a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _build(width: int):
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.take(np.random.default_rng(0).permutation(len(rows)))
        part, dimensions = (k.as_py() for k in key)
        vectors = _array(rows["vector"], dimensions)
        graph = {
            "members": _array(rows["members"], len(rows["members"][0])).tobytes(),
            "vectors": vectors.tobytes(),
            "layers": [x.tobytes() for x in build_layers(_unit(vectors), width)],
        }
        return pa.table([[part], [dimensions], [graph]], schema=_graph_schema(("part", pa.int32()), ("dimensions", pa.int32())))

    return run


def _graph_schema(*first: tuple[str, pa.DataType]) -> pa.Schema:
    graph = pa.struct({"members": pa.binary(), "vectors": pa.binary(), "layers": pa.list_(pa.binary())})
    return pa.schema([*first, ("graph", graph)])


class _Shard:
    """One graph, read back from its row."""

    def __init__(self, graph: dict, dimensions: int, kind: np.dtype, k: int, width: int):
        self.vectors = np.frombuffer(graph["vectors"], kind).reshape(-1, dimensions)
        self.members = np.frombuffer(graph["members"], np.int64).reshape(len(self.vectors), -1)
        self.layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in graph["layers"]]
        self.unit, self.k, self.width = _unit(self.vectors), k, width

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        """The ``k`` nearest members of each query, itself left out."""
        unit, n = _unit(queries), len(self.unit)
        if n <= self.width:  # a beam as wide as the shard holds all of it
            found = np.broadcast_to(np.arange(n), (len(queries), n))
        else:
            start = _descend(self.unit, self.layers[:-1], unit)
            found = beam_search(self.unit, self.layers[-1], n, unit, start, self.width)[0][:, : 4 * self.k]
        score = np.where(found >= 0, _cosine(queries[:, None], self.vectors[found]), -np.inf)
        members = self.members[found]
        usable = (members != NOBODY) & (members != query_ids[:, None, None]) & (found >= 0)[:, :, None]
        row, at, copy = np.nonzero(usable)
        ids, score = members[row, at, copy], score[row, at]
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < self.k
        return pa.RecordBatch.from_arrays(
            [pa.array(query_ids[row[first]]), pa.array(ids[first]), pa.array(score[first])], ["query_id", "vec_id", "score"]
        )


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine in double precision. Scaling by powers of two changes no digit and avoids overflow."""
    a, b = (np.ldexp(x.astype(np.float64), -np.frexp(np.abs(x).max(-1, keepdims=True))[1]) for x in (a, b))
    return (a * b).sum(-1) / np.sqrt((a * a).sum(-1) * (b * b).sum(-1))


def _search(kind: np.dtype, k: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = shard = None
        for batch in batches:
            keys = np.stack([batch["part"].to_numpy(), batch["dimensions"].to_numpy()], axis=1)
            graphs = np.flatnonzero(batch["graph"].is_valid().to_numpy(zero_copy_only=False))
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            cuts = np.unique(np.concatenate([[0], cuts, graphs, graphs + 1, np.arange(0, len(keys), 256), [len(keys)]]))
            for start, end in zip(cuts, cuts[1:]):
                if batch["graph"][start].is_valid:
                    at, shard = keys[start], _Shard(batch["graph"][start].as_py(), int(keys[start, 1]), kind, k, width)
                elif shard is not None and (at == keys[start]).all():
                    rows = batch.slice(start, end - start)
                    yield shard.search(rows["query_id"].to_numpy(), _array(rows["vector"], int(at[1])))

    return run


def usable_vector(column: str) -> Column:
    """Whether a vector has a direction: not null, not all zero, every component finite."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(column, lambda x: x != 0), F.lit(False))


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, shard_rows: int = 20_000, width: int = 200
) -> DataFrame:
    """The ``k`` nearest vectors of each query by cosine, found through graphs.

    Both tables need ``vec_id`` (integer) and ``embedding`` (array of float or double).
    A query's own ``vec_id`` is no answer to it. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the cosine in double precision; of equally near ones the
    smaller ``vec_id`` comes first. The search is approximate: a wider beam (``width``)
    finds more and takes longer. Every vector is indexed.

    Equal vectors are one node with their ``k + 1`` smallest ids, as no others can be
    among the answers. A shard holds about ``shard_rows`` of the distinct vectors, and
    every query visits every shard, so raise it as far as a task's memory allows (about
    1 kB for each vector of 64 dimensions).

    Rows without an id, and vectors that are null, zero, or hold null or non-finite
    components take no part. Vectors of different lengths are not compared. Rows that
    repeat a ``vec_id`` count as one vector that is as near as its nearest row. Other
    columns are ignored, and an empty table gives no rows.
    """
    double = "double" in vectors.schema["embedding"].dataType.simpleString()
    kind, sql_type = (np.dtype(np.float64), "array<double>") if double else (np.dtype(np.float32), "array<float>")
    cut = [F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(sql_type).alias("vector")]
    known, asked = (t.select(*cut).where(F.col("vec_id").isNotNull() & usable_vector("vector")) for t in (vectors, queries))
    lowest = Window.partitionBy("vector").orderBy("vec_id")
    few = known.distinct().withColumn("copy", F.row_number().over(lowest)).where(F.col("copy") <= k + 1)
    ids = F.concat(F.sort_array(F.collect_list("vec_id")), F.array_repeat(F.lit(NOBODY), k + 1))
    nodes = written(few.groupBy("vector").agg(F.slice(ids, 1, k + 1).alias("members")), "vectors")
    parts = max(1, -(-nodes.count() // shard_rows))
    shard = [F.pmod(F.xxhash64("vector"), F.lit(parts)).cast("int").alias("part"), F.size("vector").alias("dimensions")]
    graph = "graph struct<members: binary, vectors: binary, layers: array<binary>>"
    graphs = nodes.select(*shard, "vector", "members").groupBy("part", "dimensions")
    graphs = written(graphs.applyInArrow(_build(width // 2), f"part int, dimensions int, {graph}"), "graphs")
    visits = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), shard[1], F.col("vec_id").alias("query_id"), "vector"
    )
    both = graphs.unionByName(visits, allowMissingColumns=True).repartition("part", "dimensions")
    both = both.sortWithinPartitions("part", "dimensions", F.col("graph").isNull())
    found = both.mapInArrow(_search(kind, k, width), "query_id long, vec_id long, score double").repartition("query_id")
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
