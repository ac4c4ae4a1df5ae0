"""Cheapest repair of broken conversations.

A sound conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Damaged ones hold blank, repeated or cut-off turns and roles in
the wrong order. The cheapest way to mend one is a shortest path through four states,
found row by row by the Viterbi algorithm.

The best path into each state survives. Survivors share most of their past, so they are
kept as a tree of back pointers that counts what refers to each edit. Edits that only
lost paths used are freed, and once all survivors descend from one edit, everything up
to it is final and leaves the tree. A task thus holds the unresolved end of one
conversation, however long that is. Equally cheap paths are told apart by all of their
unresolved edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
CUT_OFF = 3  # for a truncated turn that stays
# One inserted and one deleted turn let a path from any state go on like one from any other,
# so a path that costs more than that above the cheapest can't win any more.
CATCH_UP = COSTS[INSERT] + COSTS[DELETE]

START, SYSTEM, USER, ASSISTANT = range(4)  # the last turn so far
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
INITIALS = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}
LEGAL = {"su", "ua", "au"}

EDITS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("step", pa.int64()),
        ("edit", pa.string()),
        ("turn", pa.int64()),
        ("fault", pa.string()),
        ("given_role", pa.string()),
        ("role", pa.string()),
        ("text", pa.string()),
        ("cost", pa.int64()),
    ]
)
EDITS_SQL = "conv_id long, step long, edit string, turn long, fault string, given_role string, role string, text string, cost long"
REPORT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "repaired_sha256 string"
)


class _Edit:
    """One edit of a path: what it did to which row, and how many edits and survivors follow it."""

    __slots__ = ("before", "uses", "kind", "state", "row", "cost")

    def __init__(self, before, kind, state, row, cost):
        self.before, self.kind, self.state, self.row, self.cost, self.uses = before, kind, state, row, cost, 0
        if before:
            before.uses += 1


def _free(edit: _Edit) -> None:
    while edit.uses == 0 and edit.before:
        before, edit.before = edit.before, None
        before.uses -= 1
        edit = before


class Repair:
    """The search over one conversation. ``add`` takes its rows in order and ``finish`` ends it;
    both return the edits that have become final.

    ``ends`` holds the survivor of each state: its cost, its place in the alphabetical order of
    all survivors' edits, and its last edit. Paths of different survivors differ before they
    end, so their order also decides between any continuations, and no path is read again.
    """

    def __init__(self):
        self.root = _Edit(None, "", START, None, 0)
        self.root.uses = 1
        self.ends = {START: (0, 0, self.root)}
        self.rows = self.look = 0

    def _arrivals(self) -> Iterator[tuple]:
        """Each survivor as it is, and after one or two inserted turns."""
        for state, (cost, place, _) in self.ends.items():
            for inserted in range(3):
                yield state if not inserted else NEXT[state] if inserted == 1 else NEXT[NEXT[state]], (
                    cost + inserted * COSTS[INSERT],
                    place,
                    INSERT * inserted,
                    state,
                )

    def _append(self, origin: int, edits: str, row: dict | None, state: int, more: int) -> _Edit:
        end, at = self.ends[origin][2], origin
        for kind in edits:
            at = state if kind != INSERT else NEXT[at]
            end = _Edit(end, kind, at, None if kind == INSERT else row, COSTS[kind] + (more if kind in (KEEP, REROLE) else 0))
        return end

    def add(self, row: dict) -> list[_Edit]:
        initial, more = row["role"][:1], CUT_OFF if row["fault"] == "truncated" else 0
        best: dict = {}

        def offer(state: int, kind: str, path: tuple, extra: int) -> None:
            cost, place, edits, origin = path
            new = (cost + COSTS[kind] + extra, place, edits + kind, origin)
            if state not in best or new < best[state]:
                best[state] = new

        for state, path in self._arrivals():
            offer(state, DELETE, path, 0)
            if row["fault"] in ("blank", "duplicate"):
                continue
            offer(NEXT[state], REROLE, path, more)
            to = SYSTEM if state == START and initial == INITIALS[SYSTEM] else NEXT[state]
            if initial == INITIALS[to]:
                offer(to, KEEP, path, more)
        limit = min(best.values())[0] + CATCH_UP
        order = sorted((path[1:3], state) for state, path in best.items() if path[0] <= limit)
        ends = {
            state: (best[state][0], place, self._append(best[state][3], best[state][2], row, state, more))
            for place, (_, state) in enumerate(order)
        }
        for _, _, end in ends.values():
            end.uses += 1
        for _, _, end in self.ends.values():
            end.uses -= 1
            _free(end)
        self.ends = ends
        self.rows += 1
        return self._settled()

    def _settled(self) -> list[_Edit]:
        """Take out the edits that all survivors share. Where there are none yet, it looks again
        after as many rows as it had to walk back, so the walks stay in proportion to the rows."""
        if self.root.uses > 1 or self.rows < self.look:
            return []
        path = self._path(next(iter(self.ends.values()))[2])
        final = []
        while path and self.root.uses == 1:
            self.root = path.pop()
            self.root.before = None
            final.append(self.root)
        self.look = self.rows + len(path)
        return final

    def _path(self, end: _Edit) -> list[_Edit]:
        """The edits that are not final yet, last one first."""
        path = []
        while end is not self.root:
            path.append(end)
            end = end.before
        return path

    def finish(self) -> list[_Edit]:
        state, (_, _, edits, origin) = min(
            ((state, path) for state, path in self._arrivals() if state in (START, ASSISTANT)), key=lambda e: e[1]
        )
        return self._path(self._append(origin, edits, None, state, 0))[::-1]


def _columns(conv_id, first: int, edits: list[_Edit]) -> list[tuple]:
    out = []
    for step, e in enumerate(edits, first):
        row = e.row or {"turn": None, "fault": None, "role": None, "text": ""}
        role = None if e.kind == DELETE else row["role"] if e.kind == KEEP else NAMES[e.state]
        text = None if e.kind == DELETE else row["text"]
        out.append((conv_id, step, e.kind, row["turn"], row["fault"], row["role"], role, text, e.cost))
    return out


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    search, at, step = None, None, 0
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, len(batch), 1000)):
            out = []
            for row in part.to_pylist():
                if search is None or row["conv_id"] != at:
                    if search:
                        out += _columns(at, step, search.finish())
                    search, at, step = Repair(), row["conv_id"], 1
                final = _columns(at, step, search.add(row))
                step += len(final)
                out += final
            yield _batch(out)
    if search:
        yield _batch(_columns(at, step, search.finish()))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in EDITS]
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, EDITS)], schema=EDITS)


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation sound, one row for each edit.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``. Rows are read by ``turn``,
    nulls first, equal ones by role and text. A row has at most one ``fault``: ``blank`` (no
    character but ASCII white space), else ``duplicate`` (role and text occurred before in
    the conversation), else ``truncated`` (the last such character is none of ``.!?``).

    ``K`` keeps a row (cost 0), ``R`` makes it a user or assistant turn (3), ``D`` deletes it
    (4), which blank and duplicate rows need, and ``I`` inserts an empty user or assistant
    turn (3). A truncated row that stays adds 3. Among equally cheap repairs the one whose
    edits read first in the alphabet is taken. Returns ``conv_id``, ``step`` (from 1),
    ``edit``, the row's ``turn``, ``fault`` and ``given_role`` (null for inserted turns), the
    repaired ``role`` and ``text`` (null for deleted rows) and ``cost``.

    A null role or text counts as empty, so such a text is blank. Rows with a null
    ``conv_id`` are one conversation. Other columns are ignored, and an empty table gives no
    rows. Conversations of any length are streamed in order through one task.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        text.alias("text"),
    ).repartition("conv_id")
    # dealt by conversation, so the window below needs no further shuffle
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(seen, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    ordered = rows.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(_repaired, EDITS_SQL)


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    one = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if one is None or row["conv_id"] != one.conv_id:
                done += [one.line()] if one else []
                one = _Summary(row["conv_id"])
            one.add(row)
        yield from _lines(done)
    yield from _lines([one.line()] if one else [])


def _lines(rows: list[dict]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_pylist(rows, _REPORT_ARROW)


_REPORT_ARROW = pa.schema(
    [(name, pa.int64() if kind == "long" else pa.string()) for name, kind in (c.split() for c in REPORT.split(", "))]
)


class _Summary:
    def __init__(self, conv_id):
        self.conv_id, self.faults = conv_id, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.initial = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest, self.joint = [], hashlib.sha256(), b""

    def add(self, row: dict) -> None:
        self.audit.append(row["edit"])
        self.cost += row["cost"]
        if row["edit"] != INSERT:
            if row["fault"]:
                self.faults[row["fault"]] += 1
            initial = row["given_role"][:1]
            self.illegal += self.initial is not None and self.initial + initial not in LEGAL
            self.initial = initial
            if row["turn"] is not None and row["turn"] != self.last:
                self.first = row["turn"] if self.first is None else self.first
                self.last, self.turns = row["turn"], self.turns + 1
        if row["edit"] != DELETE:
            self.digest.update(self.joint + f"{row['role']}:{row['text']}".encode())
            self.joint = b"\n"

    def line(self) -> dict:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {
            "conv_id": self.conv_id,
            "gaps": gaps,
            **self.faults,
            "illegal": self.illegal,
            "cost": self.cost,
            "audit": "".join(self.audit),
            "repaired_sha256": self.digest.hexdigest(),
        }


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation and what its repair took, in one row.

    ``gaps`` counts the turn numbers that are missing between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` the faults, and ``illegal`` the neighbouring rows
    whose roles don't follow each other in a sound conversation. ``cost`` and ``audit`` are the
    sum and the letters of the edits, and ``repaired_sha256`` is the digest of the repaired
    turns as ``role:text`` lines. See ``repair_turns`` for its input. The report is made in
    the same pass as the edits, while they are still in order.
    """
    return repair_turns(turns).mapInArrow(_report, REPORT)
