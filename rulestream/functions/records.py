"""Column functions that turn raw JSON text into typed insurance records.

Typing is strict and follows the JSON token, not Spark's lenient coercion:
``"age": "30"`` and ``"age": 30.5`` are not integers, ``"name": 5`` is not text,
and keys match case-sensitively. The text is parsed once into a VARIANT, so
every check below is a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rulestream.schema import RECORD_COLUMNS, REQUIRED_FIELDS

# JSON scalar kinds as schema_of_variant names them.
_INTEGER_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_KINDS = _INTEGER_KINDS + ("DOUBLE", "FLOAT")

# Quarantine reason codes, in the order they are tested.
REASON_EMPTY = "empty"
REASON_NOT_OBJECT = "not_object"
REASON_MISSING = "missing"
REASON_WRONG_TYPE = "wrong_type"

_FIELD_KIND = {
    "name": "string",
    "address": "string",
    "age": "integer",
    "insuranceId": "integer",
    "hasIncident": "boolean",
    "premium": "number",
}


def decode_payload(value: Column) -> Column:
    """Binary message value as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_blank(text: Column) -> Column:
    """True when the text is null, empty or only white space."""
    return text.isNull() | F.regexp_like(text, F.lit(r"^\s*$"))


def wrap_single(text: Column) -> Column:
    """Parse ``[text, hash]`` as JSON, where the hash is that of the text.

    The parser stops after one value, so a text that closes the array itself could
    hide what follows. Such a text loses the hash; see ``is_single_value``.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def is_single_value(text: Column, wrapped: Column) -> Column:
    """True when the text is exactly one JSON value: its hash comes second in the array.

    Of a text with more values, the next one is second, and of a text that closes the array, none.
    """
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(text), F.lit(False))


def is_single_object(text: Column, wrapped: Column) -> Column:
    """True when the text is exactly one JSON object."""
    return is_single_value(text, wrapped) & F.regexp_like(text, F.lit(r"^\s*\{"))


def _kind(var: Column) -> Column:
    return F.schema_of_variant(var)


def field_present(kind: Column) -> Column:
    """The field exists and is not JSON null."""
    return kind.isNotNull() & (kind != F.lit("VOID"))


def _typed_ok(field: str, var: Column, kind: Column) -> Column:
    want = _FIELD_KIND[field]
    if want == "string":
        return kind == F.lit("STRING")
    if want == "integer":
        return kind.isin(*_INTEGER_KINDS)
    if want == "boolean":
        return kind == F.lit("BOOLEAN")
    # number, or the text 'NaN'
    return (
        kind.isin(*_NUMBER_KINDS)
        | kind.startswith("DECIMAL")
        | ((kind == F.lit("STRING")) & (F.try_variant_get(var, "$", "string") == F.lit("NaN")))
    )


def _typed_value(field: str, var: Column, kind: Column) -> Column:
    want = _FIELD_KIND[field]
    ok = _typed_ok(field, var, kind)
    if want == "string":
        val = F.try_variant_get(var, "$", "string")
    elif want == "integer":
        val = F.try_variant_get(var, "$", "bigint")
    elif want == "boolean":
        val = F.try_variant_get(var, "$", "boolean")
    else:
        val = F.when(kind == F.lit("STRING"), F.lit(float("nan"))).otherwise(
            F.try_variant_get(var, "$", "double")
        )
    return F.when(ok, val)


def parse_record_columns(df: DataFrame, text_col: str, element: Column | None = None) -> DataFrame:
    """Add the six record fields and validation columns parsed from ``text_col``.

    Added columns: the record fields, ``valid`` (boolean), ``reason`` and ``field``
    (null for valid records). When ``element`` is given it is a VARIANT holding
    the record already (for elements of an uploaded array) and ``text_col`` is
    only used for the blank check.
    """
    text = F.col(text_col)
    if element is None:
        wrapped = wrap_single(text)
        df = df.withColumn("__w", wrapped)
        obj = is_single_object(text, F.col("__w"))
        record = "$[0]"
        src = F.col("__w")
        df = df.withColumn("__obj", obj)
        blank = is_blank(text)
    else:
        df = df.withColumn("__w", element)
        record = "$"
        src = F.col("__w")
        df = df.withColumn("__obj", F.startswith(F.schema_of_variant(src), F.lit("OBJECT")))
        blank = F.col("__w").isNull()

    # one walk over the object takes out all fields, whatever their types
    fields = F.try_variant_get(src, record, f"struct<{', '.join(f'{f}: variant' for f in RECORD_COLUMNS)}>")
    df = df.withColumn("__fields", F.when(F.col("__obj"), fields))
    kinds = {}
    for field in RECORD_COLUMNS:
        df = df.withColumn(f"__v_{field}", F.col(f"__fields.{field}"))
    for field in RECORD_COLUMNS:
        kinds[field] = _kind(F.col(f"__v_{field}"))
        df = df.withColumn(f"__k_{field}", kinds[field])

    status = {}
    for field in REQUIRED_FIELDS:
        k = F.col(f"__k_{field}")
        status[field] = F.when(~field_present(k), F.lit(REASON_MISSING)).when(
            ~_typed_ok(field, F.col(f"__v_{field}"), k), F.lit(REASON_WRONG_TYPE)
        )
    first_reason = F.coalesce(*[status[f] for f in REQUIRED_FIELDS])
    first_field = F.coalesce(*[F.when(status[f].isNotNull(), F.lit(f)) for f in REQUIRED_FIELDS])
    reason = (
        F.when(blank, F.lit(REASON_EMPTY))
        .when(~F.col("__obj"), F.lit(REASON_NOT_OBJECT))
        .otherwise(first_reason)
    )
    field_col = F.when(~blank & F.col("__obj"), first_field)

    keep = [c for c in df.columns if not c.startswith("__")]
    tokens = [f"__{part}_{f}" for f in RECORD_COLUMNS for part in ("v", "k")]
    checked = df.select(*keep, *tokens, reason.alias("reason"), field_col.alias("field")).withColumn(
        "valid", F.col("reason").isNull()
    )
    checked = seal(checked, [*tokens, "reason", "field", "valid"])
    # Typed above the seal, a field costs nothing in jobs that don't read it.
    values = [_typed_value(f, F.col(f"__v_{f}"), F.col(f"__k_{f}")).alias(f) for f in RECORD_COLUMNS]
    return checked.select(*keep, *values, "reason", "field", "valid")


def seal(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pass ``columns`` through a one-row generator so they are computed once.

    Catalyst pushes a filter through projections by substituting the projected
    expressions into it; for a filter on a parsed or rule-written column that
    re-evaluates the whole parse or rule chain inside the filter, and the
    expression grows with every projection. Filters on the generator's output
    stay above it, while the other columns pass through untouched, so filters on
    them still reach the scan.
    """
    sealed = set(columns)
    rest = [c for c in df.columns if c not in sealed]
    inner = [c for c in df.columns if c in sealed]
    out = df.select(*rest, F.inline(F.array(F.struct(*inner))))
    return out.select(*df.columns)


def element_is_valid_record(element: Column) -> Column:
    """True when a VARIANT element is an object whose required fields are present and typed."""
    checks = [F.startswith(F.schema_of_variant(element), F.lit("OBJECT"))]
    for field in REQUIRED_FIELDS:
        var = F.try_variant_get(element, "$." + field, "variant")
        kind = F.schema_of_variant(var)
        checks.append(F.coalesce(field_present(kind) & _typed_ok(field, var, kind), F.lit(False)))
    out = checks[0]
    for c in checks[1:]:
        out = out & c
    return F.coalesce(out, F.lit(False))


def conform(df: DataFrame, on_invalid: str = "fail") -> DataFrame:
    """Insist that parsed records are valid before rules run.

    ``'fail'`` stops the query at the first invalid record, naming the reason
    and field; ``'quarantine'`` keeps only the valid rows (send the others to a
    quarantine with ``df.filter(~F.col('valid'))``).
    """
    if on_invalid == "quarantine":
        return df.filter(F.col("valid"))
    if on_invalid != "fail":
        raise ValueError("on_invalid must be 'fail' or 'quarantine'")
    message = F.concat(F.lit("invalid record: "), F.col("reason"), F.lit(" "), F.coalesce(F.col("field"), F.lit("")))
    return df.filter(F.when(F.col("valid"), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def region_code(address: Column) -> Column:
    """Last two characters of the trimmed, upper-cased address; null when shorter."""
    trimmed = F.upper(F.regexp_replace(address, r"^\s+|\s+$", ""))
    return F.when(F.length(trimmed) >= 2, F.substring(trimmed, -2, 2))
