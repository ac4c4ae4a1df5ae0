"""Documents drawn by how much they resemble a target corpus.

Data selection by importance resampling (Xie and others, 2023): runs of one to three
words are hashed into buckets, each bucket is weighed by how much more common it is in
the target than in the corpus, and documents are drawn by the sum of their weights
plus Gumbel noise, which draws without replacement in proportion to the weights.

Bucket numbers are checksums of the runs. The distinct words of a batch of texts form an
Aho-Corasick automaton whose entries carry each word's checksum and length. Scanning a
text gives these payloads in order, and the checksum of a run is composed from those of
its words, so no run is ever put together as text.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rulestream.llm.tables import written

BUCKETS = 10_000
LONGEST_RUN = 3
CHUNK_BYTES = 2_000_000
_ODD_BYTES = "surrogateescape"

# Word characters stay, A-Z become a-z, and every other ASCII character becomes a space.
_LETTERS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def _zero_bytes() -> np.ndarray:
    """``[k, i, v]``: what ``2**k`` zero bytes make of a checksum whose byte ``i`` is ``v``."""
    one = [[zlib.crc32(b"\0", v << 8 * i) ^ zlib.crc32(b"\0") for v in range(256)] for i in range(4)]
    tables = [np.array(one, np.uint32)]
    while len(tables) < 31:
        tables.append(_apply(tables[-1], tables[-1]))
    return np.stack(tables)


def _apply(table: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return table[0][crc & 255] ^ table[1][crc >> 8 & 255] ^ table[2][crc >> 16 & 255] ^ table[3][crc >> 24]


_ZEROS = _zero_bytes()


def joined_crc(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of texts put together from two parts, given both checksums and the second length."""
    out = first.copy()
    for k in range(int(length.max(initial=0)).bit_length()):
        at = np.flatnonzero(length >> k & 1)
        out[at] = _apply(_ZEROS[k], out[at])
    return out ^ second


def word_payloads(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The payload of every word of ``texts`` in order, and the number of words of each text."""
    padded = [b" %b " % t.translate(_LETTERS) for t in texts]
    automaton = ahocorasick.Automaton()
    for word in set(b" ".join(padded).split()):
        # the blanks on both sides belong to the entry, so that it only matches whole words
        automaton.add_word(f" {word.decode(errors=_ODD_BYTES)} ", zlib.crc32(word) << 31 | len(word))
    if not len(automaton):
        return np.empty(0, np.int64), np.zeros(len(texts), np.int64)
    automaton.make_automaton()
    found = [np.fromiter(map(itemgetter(1), automaton.iter(t.decode(errors=_ODD_BYTES))), np.int64) for t in padded]
    return np.concatenate(found), np.array([len(x) for x in found])


def run_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every run of words, and the position of its text."""
    payload, words = word_payloads(texts)
    owner = np.repeat(np.arange(len(texts)), words)
    crc, length = (payload >> 31).astype(np.uint32), payload & (1 << 31) - 1
    space = np.full(len(crc), zlib.crc32(b" "), np.uint32)
    with_space = joined_crc(space, crc, length)
    runs, owners, run = [crc], [owner], crc
    for n in range(1, LONGEST_RUN):
        run = joined_crc(run[:-1], with_space[n:], length[n:] + 1)
        runs.append(run[owner[n:] == owner[:-n]])
        owners.append(owner[n:][owner[n:] == owner[:-n]])
    return np.concatenate(runs) % BUCKETS, np.concatenate(owners)


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Whole texts in groups of about ``CHUNK_BYTES``, with the position of the first."""
    group, size, first = [], 0, 0
    for i, text in enumerate(texts.cast(pa.binary())):
        text = text.as_py() or b""
        if group and size + len(text) > CHUNK_BYTES:
            yield first, group
            group, size, first = [], 0, i
        group.append(text)
        size += len(text)
    if group:
        yield first, group


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in _chunks(batch["text"]):
            buckets, owner = run_buckets(texts)
            buckets = buckets[np.argsort(owner, kind="stable")].astype("<u2")
            ends = np.cumsum(np.bincount(owner, minlength=len(texts)))
            runs = pa.array([x.tobytes() for x in np.split(buckets, ends[:-1])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(first, len(texts)), runs], ["doc_id", "runs"])


def hashed_runs(docs: DataFrame) -> DataFrame:
    """The buckets of each text's runs of words, two bytes each, written once for all later steps."""
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return written(rows.mapInArrow(_hash, "doc_id long, runs binary"), "runs")


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for runs in batch["runs"]:
            total += np.bincount(np.frombuffer(runs.as_buffer(), "<u2"), minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])


def bucket_counts(hashed: DataFrame) -> np.ndarray:
    """How many runs of words of the whole table fall into each bucket."""
    total = np.zeros(BUCKETS, np.int64)
    counted = hashed.select("runs").mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    for row in counted.collect():  # at most BUCKETS rows
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    all_s, all_t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = [(t + 1.0) * all_s / ((s + 1.0) * all_t) for s, t in zip(corpus.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _weigh(gains: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(runs.as_buffer(), "<u2") for runs in batch["runs"]]
            features, weight = (pa.array([f(x) for x in found], pa.int64()) for f in (len, lambda x: int(gains[x].sum())))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], features, weight], ["doc_id", "n_features", "weight"])

    return run


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42) -> DataFrame:
    """Weigh all documents by their likeness to ``target`` and draw ``percent`` percent of them.

    ``docs`` needs ``doc_id`` and ``text``, ``target`` only ``text``. Words are runs of
    ASCII letters and digits and of characters beyond ASCII, with A-Z lower-cased. Returns
    one row for each row of ``docs``: ``doc_id``, ``n_features`` (its runs of one to three
    words), ``weight``, ``score`` (weight plus noise that depends on ``seed`` and
    ``doc_id`` alone) and ``rank``, which counts the drawn ones from 1 by falling score,
    ties by ``doc_id``, and is null for the others. Only documents of at least
    ``min_words`` words are drawn; the share is rounded down.

    Null and empty texts have no features and weight 0. Rows without a ``doc_id`` have no
    noise, so no score and no rank. Repeated rows are weighed and drawn one by one. Texts
    of any length are read whole. Other columns are ignored. An empty target makes all
    that is common in the corpus weigh less.
    """
    hashed = hashed_runs(docs)
    wanted = hashed_runs(target.select(F.lit(0).alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(hashed), bucket_counts(wanted))
    rows = hashed.mapInArrow(_weigh(gains), "doc_id long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(1 << 32))
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log(uniform)))
    least = sum(max(0, min_words - n) for n in range(LONGEST_RUN))
    fit = (F.col("n_features") >= least) & F.col("doc_id").isNotNull()
    scored = written(rows.withColumn("score", F.col("weight") + noise).withColumn("fit", fit), "scored")
    ranked = _ranked(scored.where("fit").drop("fit"), percent)
    return ranked.unionByName(scored.where("not fit").drop("fit").withColumn("rank", F.lit(None).cast("long")))


def _ranked(rows: DataFrame, percent: int) -> DataFrame:
    """Rank the first ``percent`` percent. Ranges of scores are ordered one by one; what is
    counted in the ranges before gives the first rank of each."""
    order = [F.desc("score"), F.asc("doc_id")]
    parts = written(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "ranges")
    sizes = sorted((r["part"], r["count"]) for r in parts.groupBy("part").count().collect())  # one for each partition
    drawn = sum(n for _, n in sizes) * percent // 100
    before, offsets = 0, []
    for part, n in sizes:
        if before < drawn:
            offsets.append((part, before))
        before += n
    offsets = rows.sparkSession.createDataFrame(offsets, "part int, before long")
    placed = parts.join(F.broadcast(offsets), "part").withColumn(
        "rank", F.row_number().over(Window.partitionBy("part").orderBy(*order)) + F.col("before")
    )
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    rest = parts.join(F.broadcast(offsets), "part", "left_anti").select(*rows.columns, F.lit(None).cast("long").alias("rank"))
    return placed.select(*rows.columns, rank).union(rest)
