"""Conversations as training texts of bounded length.

A long conversation becomes several windows that begin and end between turns. Each ends with
the last turn whose prefix sum of tokens still fits. Each later window starts with the system
turn, the turn that its first answer replies to and the turns just before it, as context; only
assistant turns that are new in a window carry loss, so every one of them is a target exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.llm.tables import written
from rulestream.operators.ordered import prefix_aggregates

# A turn is START role MIDDLE text END.
START, MIDDLE, END = "<|", "|>\n", "<|end|>\n"
# Beginnings of control strings, of this template and of others in wide use.
_CONTROL = r"(?=\||/?s>|/?INST\]|/?SYS>)"
# Tokens that the marks of a turn take, and the turns in one step of the prefix sums.
MARKS, TURNS = 4, 4096
# Windows are chosen one after the other within stretches of this many budgets, so that
# a very long conversation is dealt to many tasks.
STRETCH = 64
# Each character of scripts without spaces is a token, and so are up to 12 letters of others.
_JOINED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
TOKEN = rf"[\p{{L}}\p{{N}}&&[^{_JOINED}]]{{1,12}}|\S"


def escaped(text: Column) -> Column:
    """Text without control strings: a backslash splits them, and backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), r"([<\[])" + _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.replace(F.regexp_replace(text, r"([<\[])\\" + _CONTROL, "$1"), F.lit("\\\\"), F.lit("\\"))


def escaped_role(role: Column) -> Column:
    """A role is escaped like a text, and what ends roles is split as well."""
    return F.regexp_replace(escaped(role), r"\|(?=>)", r"|\\")


def unescaped_role(role: Column) -> Column:
    return unescaped(F.regexp_replace(role, r"\|\\(?=>)", "|"))


def chat_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """Format ``turns(conv_id, turn, role, text)`` into windows of at most ``budget`` tokens.

    Tokens are counted as up to 12 letters of a word, marks of punctuation, and characters of
    scripts without spaces. A conversation that fits the budget
    is one window. A later window repeats the first turn if
    its role is system, and all turns just before it that together take at most ``history``
    tokens. If it starts with an assistant turn, it also repeats the last turn of another role,
    whatever its length. A turn that is too long to share a window has one of its own. Only
    windows with such a turn, new or repeated, can exceed the budget. Returns ``conv_id``, ``window`` (increasing,
    with gaps), ``text``, ``repeated`` (how many leading turns are context) and ``loss``
    (``start`` and ``length`` of each target in ``text``, in characters from 0).

    Null roles and texts are empty. Turns are ordered by ``turn``, null first, then by role
    and text; repeated rows are turns of their own. Rows without ``conv_id`` are one
    conversation. Other columns are ignored. An empty table has no windows.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("null")).alias("key"),
        "conv_id",
        F.coalesce(F.col("turn").cast("long"), F.lit(-(2**62))).alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
    rows = rows.withColumn("tokens", F.regexp_count("text", F.lit(TOKEN)) + MARKS)
    rows = rows.withColumn("step", F.floor(F.col("turn") / TURNS))
    rows = prefix_aggregates(rows, ["key"], ["turn", "role", "text"], "step", {"place": ("sum", F.col("tokens"))})
    other = F.col("role") != "assistant"
    asked = {"asked": ("max", F.when(other, F.col("place"))), "asked_end": ("max", F.when(other, F.col("place") + F.col("tokens")))}
    rows = prefix_aggregates(rows, ["key"], ["place"], "step", asked)
    system = F.when((F.col("place") == 0) & (F.col("role") == "system"), F.struct("role", "text", "tokens"))
    rows = rows.join(rows.groupBy("key").agg(F.max(system).alias("system")), "key")
    # what a window may hold of new turns if it begins with this one
    replied = (F.col("role") == "assistant") & (F.col("asked") < F.col("place") - history)
    context = history + F.coalesce("system.tokens", F.lit(0)) + F.when(replied, F.col("asked_end") - F.col("asked")).otherwise(0)
    room = F.when(F.col("place") == 0, budget).otherwise(F.greatest(budget - context, F.lit(budget // 4)))
    rows = rows.withColumn("room", room.cast("long")).withColumn("stretch", F.floor(F.col("place") / (STRETCH * budget)))
    rows = written(rows.withColumn("cell", F.floor(F.col("place") / budget)).drop("turn", "step", "asked_end"), "turns")
    starts = written(_starts(rows), "window_starts")
    new = rows.join(starts, ["key", "stretch"])
    new = new.withColumn("window", F.array_max(F.filter("starts.place", lambda x: x <= F.col("place")))).drop("starts")
    return _formatted(new.withColumn("new", F.lit(True)).unionByName(_context(rows, starts, budget, history)))


def _starts(rows: DataFrame) -> DataFrame:
    """Where the windows of each stretch begin, and the turn that the first answer replies to."""
    asked = F.when(F.col("role") == "assistant", F.col("asked")).alias("asked")
    turn = F.struct("place", (F.col("place") + F.col("tokens")).alias("end"), "room", asked)
    turns = rows.groupBy("key", "stretch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    starts = """aggregate(turns, struct(cast(array() as array<struct<place: bigint, asked: bigint>>) as starts, -1L as full),
        (s, t) -> if(t.end <= s.full, s,
            struct(array_append(s.starts, struct(t.place as place, t.asked as asked)) as starts, t.place + t.room as full)),
        s -> s.starts)"""
    return turns.select("key", "stretch", F.expr(starts).alias("starts"))


def _context(rows: DataFrame, starts: DataFrame, budget: int, history: int) -> DataFrame:
    """The turns that each window repeats, found in the cells that they can lie in."""
    starts = starts.select("key", F.explode("starts").alias("start")).where("start.place > 0")
    near = f"sequence(floor(greatest(start.place - {history}, 0) / {budget}), floor(start.place / {budget}))"
    cells = F.expr(f"array_distinct(array_compact(array_append({near}, floor(start.asked / {budget}))))")
    starts = starts.select("key", F.col("start.place").alias("window"), "start", F.explode(cells).alias("cell"))
    recent = (F.col("place") < F.col("start.place")) & (F.col("place") >= F.col("start.place") - history)
    past = rows.join(starts, ["key", "cell"]).where(recent | (F.col("place") == F.col("start.asked")))
    return past.withColumn("new", F.lit(False)).drop("start")


def _formatted(rows: DataFrame) -> DataFrame:
    turn = F.struct("place", "role", "text", "new")
    out = rows.groupBy("key", "window").agg(
        F.first("conv_id").alias("conv_id"), F.first("system").alias("system"), F.array_sort(F.collect_list(turn)).alias("turns")
    )
    # the system turn is not repeated where it is one of the turns already
    system = "if(turns[0].place > 0 and system is not null, array(struct(0L as place, system.role, system.text, false as new)), array())"
    out = out.select("conv_id", "window", F.inline(F.array(F.struct(F.expr(f"concat({system}, turns)").alias("turns")))))
    out = out.select("*", F.size(F.filter("turns", lambda x: ~x["new"])).alias("repeated"))
    parts = F.transform(
        "turns",
        lambda x: F.struct(
            F.concat(F.lit(START), escaped_role(x["role"]), F.lit(MIDDLE)).alias("head"),
            escaped(x["text"]).alias("body"),
            (x["new"] & (x["role"] == "assistant")).alias("target"),
        ),
    )
    out = out.select("conv_id", "window", "repeated", F.inline(F.array(F.struct(parts.alias("parts")))))
    text = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    size = f"length(p.head) + length(p.body) + {len(END)}"
    spans = f"""transform(filter(transform(parts, (p, i) -> named_struct('p', p, 'i', i)), q -> q.p.target), q -> named_struct(
        'start', aggregate(slice(parts, 1, q.i), 0, (n, p) -> n + {size}) + length(q.p.head), 'length', length(q.p.body)))"""
    return out.select("conv_id", "window", text.alias("text"), "repeated", F.expr(spans).alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: ``turns`` (role and text of what is new) and ``targets``
    (the texts under the loss mask) of each window."""
    pieces = F.split("text", r"<\|end\|>\n")
    new = F.slice(pieces, F.col("repeated") + 1, F.size(pieces) - 1 - F.col("repeated"))

    def turn(p: Column) -> Column:
        at = F.locate(MIDDLE, p)
        role, text = F.substr(p, F.lit(len(START) + 1), at - len(START) - 1), F.substr(p, at + len(MIDDLE))
        return F.struct(unescaped_role(role).alias("role"), unescaped(text).alias("text"))

    targets = F.transform("loss", lambda s: unescaped(F.substr(F.col("text"), s["start"] + 1, s["length"])))
    return windows.select("*", F.transform(new, turn).alias("turns"), targets.alias("targets"))
