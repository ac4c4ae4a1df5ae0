"""Document fingerprints that notice the order of a text: Order MinHash.

After "Locality-sensitive hashing for the edit distance" (Marçais, DeBlasio, Pandey,
Kingsford, 2019). The k-mers of a text are pairs of neighbouring words, each numbered by
its occurrence; texts with few spaces have runs of four characters instead. A hash deals them
into bins; every bin selects its two smallest, puts them in the order in which the text has
them, and hashes that tuple. A bin with fewer than two selects from the whole text, by a hash of
its own. Two texts agree in a bin only if they share both k-mers and their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bins are the top bits of a hash; positions take its low bits while it is sorted, so the
# order of words is exact up to 16 million words.
BIN_BITS, PLACE_BITS = 6, 24
# Mean characters between two spaces from which on a text counts as written without them.
FEW_SPACES = 20
_PLACE = (1 << PLACE_BITS) - 1


def _computed(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column that is computed once, however often later expressions read it."""
    return df.select("*", F.inline(F.array(F.struct(F.expr(sql).alias(name))))).select("*")


def add_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the fingerprint of the whole text in column ``text``.

    It is an array of one number for each bin. Equal texts have equal
    fingerprints, and a null text has that of an empty one.
    """
    kept = df.columns
    plain = f"replace(coalesce({text}, ''), '\\n', ' ')"
    joined = "zip_with({}, slice(c, {}, size(c)), (a, b) -> xxhash64(a, b))"
    threes = f"transform(array(transform(split({plain}, ''), x -> xxhash64(x))), c -> {joined.format(joined.format('c', 2), 3)})[0]"
    few = f"length({plain}) > {FEW_SPACES} * (length({plain}) - length(replace({plain}, ' ', '')) + 1)"
    df = _computed(df, "__h", f"if({few}, {threes}, transform(split({plain}, ' '), w -> xxhash64(w)))")
    pairs = "zip_with(__h, slice(__h, 2, size(__h)), (a, b) -> xxhash64(a, b))"
    df = _computed(df, "__k", f"array_sort(transform({pairs}, (x, i) -> (x & ~{_PLACE}L) | (i & {_PLACE})))")
    df = df.select(*kept, "__k")
    # equal k-mers are neighbours now: how many stand before x, by halving steps
    same = f"(x & ~{_PLACE}L) = (get(__k, i - {{}}) & ~{_PLACE}L)"
    steps = "transform(sequence(cast(log2(size(__k)) as int), 0, -1), e -> shiftleft(1, e))"
    before = f"aggregate({steps}, 0, (n, s) -> if(i >= n + s and {same.format('n - s')}, n + s, n))"
    number = f"if(i > 0 and {same.format('1')}, {before}, 0)"
    ranked = f"transform(__k, (x, i) -> (xxhash64(x & ~{_PLACE}L, {number}) & ~{_PLACE}L) | (x & {_PLACE}))"
    df = _computed(df, "__r", f"array_sort({ranked})").select(*kept, "__r")
    bin_of = f"shiftrightunsigned({{}}, {64 - BIN_BITS})"
    first = f"i = 0 or {bin_of.format('x')} != {bin_of.format('get(__r, i - 1)')}"
    second = f"{bin_of.format('x')} = {bin_of.format('get(__r, i + 1)')}"
    chosen = f"""filter(transform(__r, (x, i) -> if(({first}) and {second},
        struct({bin_of.format('x')} as bin, x as a, get(__r, i + 1) as b), null)), p -> p is not null)"""
    df = _computed(df, "__p", chosen)
    again = f"(xxhash64(x & ~{_PLACE}L, k) & ~{_PLACE}L) | (x & {_PLACE})"
    rest = f"array_except(sequence(0L, {(1 << BIN_BITS) - 1}L), transform(__p, p -> p.bin))"
    whole = f"""transform(transform({rest}, k -> struct(k, slice(sort_array(transform(__r, x -> {again})), 1, 2) as two)),
        q -> struct(q.k as bin, q.two[0] as a, get(q.two, 1) as b))"""
    a, b = f"p.a & ~{_PLACE}L", f"p.b & ~{_PLACE}L"
    ordered = f"if(p.b is null or (p.a & {_PLACE}) < (p.b & {_PLACE}), xxhash64({a}, {b}), xxhash64({b}, {a}))"
    bins = f"sort_array(transform(concat(__p, {whole}), p -> shiftleft(p.bin, 32) | ({ordered} & 4294967295)))"
    return df.withColumn(name, F.expr(bins)).select(*[c for c in kept if c != name], name)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as a string of ten hex digits for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x)), 10, "0")), "")


def likeness(a: str, b: str) -> Column:
    """How alike two texts are, from 0 to 1, by their fingerprints.

    The share of bins that agree is the chance that two k-mers are shared; its root is
    that of one.
    """
    bins = F.array_union(F.transform(a, lambda x: F.shiftright(x, 32)), F.transform(b, lambda x: F.shiftright(x, 32)))
    return F.sqrt(F.size(F.array_intersect(a, b)) / F.size(bins))
