"""Boilerplate lines found by a fixed-depth tree of line templates.

The tree follows log parsing (Drain: He, Zhu, Zheng, Lyu, 2017). Its first level is the
number of tokens of a line, the next ones are its leading tokens, and a token with a digit
is a variable field on every level. Inside a leaf, positions whose token keeps changing
become variable too. Lines whose template recurs across documents are dropped, unless these
documents are copies of each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.llm.tables import BROADCAST_ROWS, row_keys, small_side, written

# Leading tokens on the path to a leaf.
DEPTH = 3
# Share of a line's later tokens that must be constant for lines to share a template.
CONSTANT = 0.75
# Documents are copies of each other if they share more than this part of their other text, and a
# line stays where at least this part of the others that share it are copies.
COPY_SHARE = 0.5
# Minima of each document's lines that estimate this part.
MINIMA = 32
# Lines of more words are text of some document: they recur from two documents on, and the
# first document keeps them.
LONG_WORDS = 50


def _words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1


def _masked(lines: Column) -> Column:
    """Lines with single spaces, and ``*`` for each token with a digit, except in long lines."""

    def plain(x: Column) -> Column:
        ragged = x.contains("  ") | x.contains("\t") | x.contains("\r") | x.contains("\u00a0")
        return F.trim(F.when(ragged, F.regexp_replace(x, r"[\s\u00a0]+", " ")).otherwise(x))

    def variable(x: Column) -> Column:
        return F.when(x.rlike("[0-9]") & (_words(x) <= LONG_WORDS), F.regexp_replace(x, r"[^\s\d]*+\d\S*", "*")).otherwise(x)

    # one transform after the other, so that each line is rewritten once
    return F.transform(F.transform(lines, plain), variable)


def _lines() -> Column:
    return F.split("text", "\n")


def recurring_lines(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Lines of each document whose template occurs in at least ``min_docs`` documents, or two if it is long.

    Returns ``key_a``, ``key_b`` (the row's keys) and ``line`` (a hash of the masked line).
    A line is left out where most documents that share it are copies of this one, and so
    are the lines of documents that have no others. A long line is left out for the document
    with the smallest ``doc_id`` and its copies instead.
    """
    sets = docs.select("doc_id", *row_keys("doc_id", "text"), F.monotonically_increasing_id().alias("row"), _hashed_lines().alias("lines"))
    sets = _first_of_equal(written(sets, "lines"))
    lines = sets.select("doc_id", "key_a", "key_b", F.inline("lines"))
    counts = written(_line_counts(lines), "line_counts")
    # lines of one document alone go no further, save for those that share a template
    several = counts.where("docs > 1").select("line")
    shared = written(lines.join(several.hint("merge"), "line").drop("leaf"), "shared_lines")
    often = (F.col("docs") >= min_docs) | F.col("long") & (F.col("docs") > 1)
    exact = counts.where(often).select("line", F.col("line").alias("template"), F.col("docs").alias("n"))
    # leaves that several lines meet in can hold a template with variable fields; long lines
    # are text that may differ in one number only, so they recur by their exact wording alone
    short = counts.where("not long").drop("long")
    busy = short.groupBy("leaf").agg(F.count("*").alias("n"), F.sum("docs").alias("all_docs"))
    short = written(short.join(busy.where((F.col("n") > 1) & (F.col("all_docs") >= min_docs)).select("leaf"), "leaf"), "short_lines")
    both = exact.union(_general(docs, short, min_docs)).groupBy("line")
    widest = F.max_by("template", F.struct("n", "template")).alias("template")
    recurring = written(both.agg(widest, F.max("n").alias("n")), "recurring")
    alone = short.where("docs = 1").select("line", "home.*", F.lit(False).alias("long")).join(recurring.select("line"), "line")
    shared = shared.unionByName(written(alone, "lone_lines"))
    found = written(shared.join(recurring, "line").withColumn("id", F.monotonically_increasing_id()), "found_lines")
    return _without_copies(found, _copied(sets, shared))


def _first_of_equal(sets: DataFrame) -> DataFrame:
    """One row of each document, so that its lines, distinct within a row, are so within the document."""
    keys = ["key_a", "key_b"]
    repeated = sets.groupBy(*keys).agg(F.count("*").alias("n"), F.min("row").alias("first")).where("n > 1")
    repeated = small_side(written(repeated.drop("n"), "repeated_documents"))
    return sets.join(repeated, keys, "left").where("first is null or row = first").drop("row", "first")


def _line_counts(lines: DataFrame) -> DataFrame:
    """The documents of each line, and one of them; every line is shuffled once."""
    home = F.min(F.struct("key_a", "key_b", "doc_id", "size")).alias("home")
    return lines.groupBy("leaf", "line").agg(F.count("*").alias("docs"), F.max("long").alias("long"), home)


def _hashed_lines() -> Column:
    """The distinct lines of a text: hash, leaf of the tree, length, and whether it is long."""

    def hashed(x: Column) -> Column:
        tokens, start = _words(x), F.substring_index(x, " ", DEPTH)
        long = tokens > LONG_WORDS
        leaf = F.xxhash64(tokens, F.when(long, F.regexp_replace(start, r"\S*\d\S*", "*")).otherwise(start))
        return F.struct(F.xxhash64(x).alias("line"), leaf.alias("leaf"), F.length(x).alias("size"), long.alias("long"))

    return F.transform(F.filter(F.array_distinct(_masked(_lines())), lambda x: x != ""), hashed)


def _copied(sets: DataFrame, shared: DataFrame) -> DataFrame:
    """Documents that share most of their text with any others: its size, and for each of
    ``MINIMA`` orders of all lines their first two. Long lines come first more often, so that two
    documents agree with the probability of the part of their text that they share."""
    keys = ["key_a", "key_b"]
    parts = shared.groupBy(*keys).agg(F.sum("size").alias("part"))
    total = F.expr("aggregate(lines, 0L, (n, x) -> n + x.size)")
    pages = sets.drop("doc_id").join(parts.hint("merge"), keys).withColumn("total", total)
    pages = pages.where(F.col("part") > COPY_SHARE * F.col("total"))
    rank = "ln((pmod(xxhash64(x.line, k), 4294967296L) + 1) / 4294967297D) / -x.size"
    order = f"sort_array(transform(lines, x -> struct({rank} as rank, x.line as line)))"
    minima = F.expr(f"transform(sequence(1, {MINIMA}), k -> slice({order}, 1, 2).line)")
    return written(pages.select(*keys, "total", minima.alias("minima")), "line_minima")


def _without_copies(found: DataFrame, copied: DataFrame) -> DataFrame:
    """Leave out lines where most documents with their template are copies of each other, and
    long lines in the first document with them and its copies."""
    keys = ["key_a", "key_b"]
    sizes = found.where("not long").groupBy("template").agg(F.count("*").alias("all"))
    order = F.struct(F.col("doc_id").isNull(), "doc_id", *keys)
    homes = found.where("long").groupBy("template").agg(F.min_by(F.struct(*keys), order).alias("home"))
    found = found.join(homes.hint("merge"), "template", "left")
    found = found.withColumn("home", F.coalesce(F.col("home") == F.struct(*keys), F.lit(False)))
    others = F.expr("transform(minima, two -> if(two[0] = line, get(two, 1), two[0]))")
    company = found.join(copied, keys).select("id", "template", "n", "long", "home", others.alias("others"))
    company = written(company, "line_company")
    alike = written(_like_home(company.where("long")).union(_like_others(company.where("not long"))), "lines_in_copies")
    copies = alike.where(F.col("alike") / MINIMA >= COPY_SHARE)
    dropped = written(found.where("not home").join(copies, "id", "left_anti").drop("id", "home"), "not_copied")
    # other forms of a line that recurs in copies are edits of that document, such as a corrected paragraph
    others = dropped.groupBy("template").agg(F.count("*").alias("others")).join(sizes, "template")
    edited = written(others.where(F.col("others") <= (1 - COPY_SHARE) * F.col("all")).select(F.col("template").alias("copy")), "edited_lines")
    dropped = dropped.join(small_side(edited), (F.col("template") == F.col("copy")) & (F.col("line") != F.col("template")), "left_anti")
    whole = dropped.groupBy(*keys).agg(F.sum("size").alias("size"), F.max("long").alias("long"))
    whole = whole.join(copied, keys).where("size = total and not long")
    return dropped.join(whole, keys, "left_anti").select(*keys, "line")


def _like_home(company: DataFrame) -> DataFrame:
    """For each long line, how many minima its document shares with the first document that has the line."""
    home = company.where("home").select("template", F.col("others").alias("first"))
    same = F.filter(F.zip_with("others", "first", lambda x, y: x.eqNullSafe(y)), lambda x: x)
    return company.where("not home").join(home.hint("merge"), "template").select("id", F.size(same).cast("double").alias("alike"))


def _like_others(company: DataFrame) -> DataFrame:
    """For each short line, how many minima its document shares with another that has the template, on average."""
    each = company.select("id", "template", "n", F.posexplode("others").alias("k", "other"))
    each = each.select("id", "n", F.xxhash64("template", "k", "other").alias("agree"))
    tally = written(each.groupBy("agree").agg(F.count("*").alias("alike")).where("alike > 1"), "line_tally")
    return each.join(tally.hint("merge"), "agree").groupBy("id").agg(F.sum((F.col("alike") - 1) / (F.col("n") - 1)).alias("alike"))


def _general(docs: DataFrame, short: DataFrame, min_docs: int) -> DataFrame:
    """Lines that share a template with enough others of their leaf: rare ones whose constant
    tokens agree, and all that are like the most frequent line they share a part with."""
    homes = written(short.select("home.key_a", "home.key_b").distinct(), "line_homes")
    short = short.drop("home")
    keyed = docs.select("text", *row_keys("doc_id", "text")).join(small_side(homes), ["key_a", "key_b"])
    texts = keyed.select(F.explode(_masked(_lines())).alias("masked"))
    texts = texts.withColumn("line", F.xxhash64("masked")).join(small_side(short), "line").dropDuplicates(["line"])
    hashed = F.transform(F.split("masked", " "), lambda x: F.xxhash64(x))
    lines = written(texts.select("leaf", "line", "docs", hashed.alias("tokens")), "line_tokens")
    return _constant(lines.where(F.col("docs") < min_docs), min_docs).union(_alike(lines, min_docs))


def _constant(lines: DataFrame, min_docs: int) -> DataFrame:
    """Lines with the same constant tokens, which are those that enough lines of the leaf have in that place."""
    tokens = lines.select("leaf", "line", "docs", F.posexplode("tokens").alias("at", "token"))
    constant = tokens.groupBy("leaf", "at", "token").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs)
    marked = tokens.join(constant, ["leaf", "at", "token"], "left").withColumn("fixed", F.col("n").isNotNull())
    later = F.col("at") >= DEPTH
    templates = marked.groupBy("leaf", "line").agg(
        F.first("docs").alias("docs"),
        F.sum(F.when(F.col("fixed"), F.xxhash64("at", "token") % F.lit(1 << 40)).otherwise(0)).alias("template"),
        F.sum(F.when(later, 1).otherwise(0)).alias("later"),
        F.sum(F.when(later & F.col("fixed"), 1).otherwise(0)).alias("kept"),
    )
    templates = templates.where((F.col("later") > 0) & (F.col("kept") >= CONSTANT * F.col("later")))
    often = templates.groupBy("leaf", "template").agg(F.sum("docs").alias("n")).where(F.col("n") >= min_docs)
    return templates.join(often, ["leaf", "template"]).select("line", F.xxhash64("leaf", "template").alias("template"), "n")


def _alike(lines: DataFrame, min_docs: int) -> DataFrame:
    """Lines that differ from a leading line of their leaf in few enough tokens.

    The tokens are dealt into one part more than may differ, so two lines of a template
    have a part in common. The line of most documents leads all that share a part with it.
    """
    lines = lines.withColumn("spare", F.floor((1 - CONSTANT) * (F.size("tokens") - DEPTH)).cast("int")).where("spare > 0")
    parts = F.expr("transform(sequence(0, spare), k -> xxhash64(k, filter(tokens, (x, i) -> i % (spare + 1) = k)))")
    parts = written(lines.select("leaf", "line", "docs", "tokens", "spare", F.explode(parts).alias("part")), "line_parts")
    first = parts.groupBy("leaf", "part").agg(F.count("*").alias("n"), F.max(F.struct("docs", "line", "tokens")).alias("first"))
    first = written(first.where("n > 1").select("leaf", "part", "first.line", "first.tokens").withColumnsRenamed({"line": "template", "tokens": "model"}), "leading_lines")
    differ = F.size(F.filter(F.zip_with("tokens", "model", lambda x, y: x != y), lambda x: x))
    members = parts.join(small_side(first), ["leaf", "part"]).where(differ <= F.col("spare")).select("line", "docs", "template").distinct()
    members = written(members, "line_members")
    often = members.groupBy("template").agg(F.sum("docs").alias("n"), F.count("*").alias("lines"))
    return members.join(often.where((F.col("n") >= min_docs) & (F.col("lines") > 1)), "template").select("line", "template", "n")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 3) -> DataFrame:
    """Remove recurring lines from the ``text`` of each document.

    Adds ``lines_dropped``; all other columns stay, except one of that name. Lines that recur
    only in copies of one document stay, for a later step that compares documents, and so
    do documents without any other line. Of long lines, which recur from two documents on,
    the document with the smallest ``doc_id`` keeps its own, so that their text isn't lost. Null and empty texts stay as they are. Repeated
    rows count as one document and all get the same result.
    """
    found = written(recurring_lines(docs, min_docs), "dropped")
    drops = found.groupBy("key_a", "key_b").agg(F.collect_list("line").alias("__drop"))
    drops = F.broadcast(drops) if found.count() <= BROADCAST_ROWS else drops
    names = docs.drop("lines_dropped").columns
    a, b = row_keys("doc_id", "text")
    drops = drops.withColumnsRenamed({"key_a": "__a", "key_b": "__b"})
    keyed = docs.select(*names, a.alias("__a"), b.alias("__b")).join(drops, ["__a", "__b"], "left")
    kept = F.transform(_masked(_lines()), lambda x: ~F.array_contains("__drop", F.xxhash64(x)))
    left = F.filter(F.zip_with(_lines(), kept, lambda x, k: F.when(k, x)), lambda x: x.isNotNull())
    out = keyed.select("*", F.inline(F.array(F.struct(F.when(F.col("__drop").isNotNull(), left).alias("__left")))))
    text = F.when(F.col("__left").isNull(), F.col("text")).otherwise(F.array_join("__left", "\n"))
    dropped = F.when(F.col("__left").isNull(), 0).otherwise(F.size(_lines()) - F.size("__left"))
    return out.select(*[text.alias(n) if n == "text" else F.col(n) for n in names], dropped.alias("lines_dropped"))
