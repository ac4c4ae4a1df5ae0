"""Repairs of conversations, compared with all possible edits. All turns are made up for the tests."""

import hashlib
import random
import re
from itertools import product

from rulestream.llm.turn_repair import Repair, repair_report, repair_turns

SCHEMA = "conv_id long, turn long, role string, text string, cost string"


def faults(rows):
    seen, out = set(), []
    for role, text in rows:
        last = re.sub(r"[\x20\x09-\x0D]+$", "", text)[-1:]
        out.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else None)
        seen.add((role, text))
    return out


def all_repairs(rows):
    """The cheapest of all edits with up to two inserted turns in each place."""
    marks, best = faults(rows), None
    for kinds in product("KRD", repeat=len(rows)):
        if any(k != "D" and m in ("blank", "duplicate") for k, m in zip(kinds, marks)):
            continue
        for extra in product(range(3), repeat=len(rows) + 1):
            audit = "".join("I" * e + k for e, k in zip(extra, [*kinds, ""]))
            cost = sum({"K": 0, "R": 3, "D": 4, "I": 3}[c] for c in audit)
            cost += sum(3 for k, m in zip(kinds, marks) if k != "D" and m == "truncated")
            if best is None or (cost, audit) < best[:2]:
                given, out = iter(rows), []
                for c in audit:
                    role, text = next(given) if c != "I" else ("", "")
                    if c != "D":
                        after = "assistant" if out and out[-1][0][:1] == "u" else "user"
                        out.append((role if c == "K" else after, text))
                if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
                    best = cost, audit, "\n".join(f"{a}:{b}" for a, b in out)
    return best


def test_equals_all_possible_edits(spark):
    r = random.Random(11)
    given = {}
    for i in range(150):
        texts = ["Hello.", "What?", "cut off", "", " \t", "Sure! \n"]
        given[i] = [(r.choice(["user", "user", "assistant", "assistant", "system", "tool", ""]), r.choice(texts)) for _ in range(r.randrange(1, 5))]
    rows = [(i, 2 * k, role, text, "x") for i, turns in given.items() for k, (role, text) in enumerate(turns)]
    found = {row.conv_id: row for row in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found.keys() == given.keys()
    for i, turns in given.items():
        cost, audit, text = all_repairs(turns)
        row, marks = found[i], faults(turns)
        pairs = [a[0][:1] + b[0][:1] for a, b in zip(turns, turns[1:])]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(marks.count, ("blank", "duplicate", "truncated")))
        assert row.illegal == sum(p not in ("su", "ua", "au") for p in pairs) and row.gaps == len(turns) - 1


def test_edits_nulls_and_repeated_rows(spark):
    rows = [(1, None, "system", "Be kind."), (1, 0, "user", "Hi!"), (1, 0, "user", "Hi!"), (1, 1, None, None), (1, 2, "user", "Bye.")]
    edits = sorted(repair_turns(spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)).collect(), key=lambda e: e.step)
    assert [(e.edit, e.fault, e.role, e.text) for e in edits] == [
        ("K", None, "system", "Be kind."),
        ("K", None, "user", "Hi!"),
        ("D", "duplicate", None, None),
        ("D", "blank", None, None),
        ("R", None, "assistant", "Bye."),
    ]


def test_empty_table(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_conversations_stay_small():
    """Final edits leave the tree while the rows still come in. Where only the end of the
    conversation decides, as with users alone, they wait for it."""
    for roles, most in ((["user", "assistant"], 10), (["assistant", "assistant", "user"], 10), (["user"], 50_001)):
        search, final, waiting = Repair(), 0, 0
        for k in range(50_000):
            final += len(search.add({"role": roles[k % len(roles)], "text": "x.", "fault": None}))
            waiting = max(waiting, k - final)
        assert waiting < most
        assert final + len(search.finish()) >= 50_000
