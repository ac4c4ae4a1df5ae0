"""Documents cut into token pieces and packed into training sequences.

Packing follows the sum-of-squares rule for bin packing (Csirik, Johnson, Kenyon,
Orlin, Shor, Weber, 2006): with ``N(g)`` open sequences that have ``g`` tokens left, a
piece goes where the sum of all ``N(g)`` squared becomes smallest. That keeps
sequences of many different gaps open, so that nearly every later piece finds one
that it fills exactly.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rulestream.llm.tables import small_batches, written

# Pieces that one packing task takes; more tasks leave a few more open sequences.
TASK_PIECES = 50_000
# Words whose ids a Python worker remembers, about 40 MB.
KNOWN_WORDS = 200_000
# How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space with white space before it and none but white space after it joins its
# neighbours into one token, so such a text can't be cut at its spaces.
_SPACE_RUN = re.compile(r"\s (?!\S)")


def _byte_level(about: dict) -> tiktoken.Encoding | None:
    """The faster encoder for a byte-level vocabulary whose merges are ranked by id."""
    split, model = about["pre_tokenizer"] or {}, about["model"]
    if split.get("type") != "ByteLevel" or split["add_prefix_space"] or about["normalizer"] or model["type"] != "BPE":
        return None
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        return None
    # bytes that aren't printable stand for themselves as characters from 256 on
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted({*range(256)} - {*plain}))}
    special = {t["content"] for t in about["added_tokens"]}
    ranks = {bytes(byte[c] for c in t): k for t, k in model["vocab"].items() if t not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Token ids of texts, as little-endian unsigned 32-bit integers.

    Byte-level vocabularies never merge across a space, so their ids are looked up
    word by word; other tokenizers encode each whole text, and so are texts that contain
    the string of an added token, which is that token.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        about = json.loads(self.tokenizer.to_str())
        self.added = [t["content"] for t in about["added_tokens"]]
        self.byte_level = _byte_level(about)
        self.known: dict[str, bytes] = {}
        if self.byte_level:
            tokens = self.byte_level.token_byte_values()
            self.width = np.zeros(self.byte_level.n_vocab, np.int64)
            self.width[[self.byte_level.encode_single_token(t) for t in tokens]] = list(map(len, tokens))

    def encode(self, text: str) -> bytes:
        if not self.byte_level or any(t in text for t in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if "\0" in text or _SPACE_RUN.search(text):
            return np.array(self.byte_level.encode_ordinary(text), "<u4").tobytes()
        words = text.replace(" ", "\0 ").split("\0")
        found = list(map(self.known.get, words))
        if None in found:
            new = self._learn([w for w, ids in zip(words, found) if ids is None])
            found = [new[w] if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Encode new words. Those that start at a space are encoded together and cut apart."""
        joined = [w for w in words if w[:1] == " " and not w[-1].isspace()]
        ids = np.array(self.byte_level.encode_ordinary("".join(joined)), "<u4")
        ends = np.cumsum(self.width[ids])
        cuts = (4 * (np.searchsorted(ends, np.cumsum([len(w.encode()) for w in joined])) + 1)).tolist()
        data = ids.tobytes()
        new = {w: data[a:b] for w, a, b in zip(joined, [0, *cuts], cuts)}
        for w in words:
            if w not in new:
                new[w] = np.array(self.byte_level.encode_ordinary(w), "<u4").tobytes()
        if len(self.known) + len(new) > KNOWN_WORDS:
            self.known.clear()
        self.known.update(new)
        return new


@cache
def encoder(path: str) -> Encoder:
    """One encoder for each file in a Python worker, with the words it has seen."""
    return Encoder(path)


def _pieces(tokenizer: str, length: int, end_id: int, with_ids: bool):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for part in small_batches(batches):
            rows = []
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = encode(text or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % length or length, total + 1, length)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    own = ids[4 * a : 4 * b]
                    rows.append((doc_id, k, a, b - a, zlib.crc32(own), np.frombuffer(own, "<u4") if with_ids else None))
            columns = list(zip(*rows))
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays(arrays[: 5 + with_ids], names[: 5 + with_ids])

    return run


def token_pieces(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Cut each document of ``docs(doc_id, text)`` into pieces of at most ``length`` tokens.

    ``tokenizer`` is the path of a ``tokenizers`` file that every executor can open. A
    document's ids are those of its whole text and then ``end_id``; null and empty
    texts are the end id alone. Only longer documents are cut, into full pieces and a
    first one that takes the remainder. Returns ``doc_id``, ``piece``, ``start`` (the
    document's ids before it), ``length``, ``ids_crc32`` and, on request, ``ids``. Repeated
    rows and rows with a null ``doc_id`` are documents like any other.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(_pieces(tokenizer, length, end_id, with_ids), schema)


class SumOfSquares:
    """Open sequences of one packing task, counted by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.count = np.zeros(capacity + 1, np.int64)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def place(self, size: int) -> tuple[int, int]:
        """Sequence and offset for a piece of ``size`` tokens."""
        count, capacity = self.count, self.capacity
        # twice the change of the sum for each gap that can take the piece, less a constant
        change = count[: capacity - size + 1] - count[size:]
        change = np.where(count[size:] > 0, change, np.iinfo(np.int64).max)
        gap = size + int(change.argmin())
        if count[gap] and change[gap - size] <= count[capacity - size]:
            sequence = self.open[gap].pop()
            count[gap] -= 1
        else:
            gap, sequence = capacity, self.sequences
            self.sequences += 1
        if left := gap - size:
            self.open[left].append(sequence)
            count[left] += 1
        return sequence, capacity - gap


def _packed(capacity: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = SumOfSquares(capacity)
        for f in frames:
            places = [packer.place(n) for n in f["length"]]
            f["sequence_id"] = f.pop("task") + np.array([p[0] for p in places], np.int64)
            f["offset"] = np.array([p[1] for p in places], np.int64)
            yield f

    return run


def pack(pieces: DataFrame, capacity: int = 2048, task_pieces: int = TASK_PIECES) -> DataFrame:
    """Place each row of ``pieces`` in a sequence of at most ``capacity`` tokens.

    ``pieces`` needs a ``length`` between 1 and ``capacity``; its other columns stay. Adds
    ``sequence_id`` (unique, not dense) and ``offset``, gapless from 0 in each sequence.
    Tasks pack about ``task_pieces`` rows each, longest first; a repeated task gives the
    same result, as the order of its rows is fixed by all of their columns.
    """
    tasks = max(1, round(pieces.count() / task_pieces))
    order = [F.desc("length"), *[c for c in pieces.columns if c != "length"]]
    keys = [c for c in pieces.columns if c != "length"] or ["length"]
    dealt = pieces.repartition(tasks, *keys).withColumn("task", F.shiftleft(F.spark_partition_id().cast("long"), 40))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return dealt.sortWithinPartitions(*order).mapInPandas(
        _packed(capacity), f"{schema}, sequence_id long, offset long"
    )


def packed_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Token pieces of all documents with the sequence and offset that each is packed at."""
    return pack(written(token_pieces(docs, tokenizer, length, end_id), "pieces"), length)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
