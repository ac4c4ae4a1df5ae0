"""Pseudonyms for personal data that keep the format of what they replace.

Card and account numbers, dates, phone numbers, network addresses, mail addresses and
credentials are permuted by a keyed Feistel network inside their own format: digits become
digits, letters become letters, a valid card number or date stays valid. The same value gets
the same pseudonym in every document, however it is spelled, and two values never share one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Halves of a value with more characters than this enter each number as their hash.
LONG_HALF = 128
# 400 years of days, the product of the two halves a date is split into.
FIRST_DAY, DAY_HALVES = "DATE'1800-01-01'", (189, 773)

CREDENTIAL = r"""\b(?i:password|passwd|pwd|secret|token|api[_-]?key)\s{0,3}[=:]\s{0,3}["']?[^\s"',;]{6,}+"""
MAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
PHONE = r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
LOCAL_PHONE = r"(?<![\w-])(?:\(\d{3}\) ?|\d{3}[.-])\d{2,3}[.-]\d{4}(?![\w-])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d./-])(?:\d{4}-\d{2}-\d{2}|\d{1,2}[./]\d{1,2}[./]\d{4})(?![/-]?\d)"
CARD = r"(?<![\d.,-])\d(?:[ -]?\d){12,18}(?![ -]?\d)"
# Account numbers (IBAN), together or in groups of four; later groups of their own hold a digit.
ACCOUNT = r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2}(?:(?: (?=[A-Z]{0,3}\d))?[A-Z0-9]{1,4}){1,6}\b"
_HEX = "[0-9A-Fa-f]{1,4}"
ADDRESS_6 = rf"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}(?::{_HEX}){{0,6}})?::(?:{_HEX}(?::{_HEX}){{0,6}})?)(?![\w:])"
_MONTH = "(?:Jan(?:uary)?|Feb(?:ruary)?|Mar(?:ch)?|Apr(?:il)?|May|June?|July?|Aug(?:ust)?|Sep(?:tember)?|Oct(?:ober)?|Nov(?:ember)?|Dec(?:ember)?)"
NAMED_DATE = rf"\b(?:\d{{1,2}} {_MONTH}|{_MONTH} \d{{1,2}},) \d{{4}}\b"
ANY = "|".join([CREDENTIAL, MAIL, ADDRESS_6, ACCOUNT, PHONE, LOCAL_PHONE, ADDRESS, DATE, NAMED_DATE, CARD])
# Country codes of phone numbers have one or two digits if they begin like these, else three.
COUNTRY = "^(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# The working key is a column, so that it stands in no query plan.
KEY = "__key"
# How dates are written, by the first pattern that fits. With slashes the month comes
# first only where the day can't.
DATE_FORMS = {
    "^[0-9]+ [A-Z][a-z]{2} ": "d MMM yyyy",
    "^[0-9]+ ": "d MMMM yyyy",
    "^[A-Z][a-z]{2} ": "MMM d, yyyy",
    "^[A-Z]": "MMMM d, yyyy",
    "^[0-9]{4}-": "yyyy-MM-dd",
    "^[0-9]{2}[.][0-9]{2}[.]": "dd.MM.yyyy",
    "^[0-9]+[.]": "d.M.yyyy",
    "^[0-9]{2}/(1[3-9]|[23][0-9])/": "MM/dd/yyyy",
    "^[0-9]/(1[3-9]|[23][0-9])/": "M/d/yyyy",
    "^[0-9]{2}/[0-9]{2}/": "dd/MM/yyyy",
    "^": "d/M/yyyy",
}


def _number(*parts: str) -> str:
    """A keyed pseudorandom number that depends on all parts."""
    return f"cast(conv(substr(sha2(concat_ws('|', {KEY}, {', '.join(parts)}), 256), 1, 12), 16, 10) as bigint)"


def _permuted_text(value: str, hexadecimal: bool = False) -> str:
    """Letters and digits of ``value`` permuted; all other characters stay in place.

    ``hexadecimal`` values consist of the digits 0 to f, which are one alphabet.
    """

    def shifted(half: str, other: str) -> str:
        def turn(first: int, size: int) -> str:
            return f"char({first} + (ascii(c) - {first} + {_number('r', 'i', 'o')}) % {size})"

        # a long half is hashed once, so that the work doesn't grow with the square of a value's length
        other = f"if(length({other}) > {LONG_HALF}, sha2({other}, 256), {other})"
        if hexadecimal:
            place = f"(instr('0123456789abcdef', c) - 1 + {_number('r', 'i', 'o')}) % 16 + 1"
            new = f"if(c = '', c, substr('0123456789abcdef', cast({place} as int), 1))"
            return f"transform(array({other}), o -> array_join(transform(split({half}, ''), (c, i) -> {new}), ''))[0]"
        return f"""transform(array({other}), o -> array_join(transform(split({half}, ''), (c, i) -> case
            when c between '0' and '9' then {turn(48, 10)} when c between 'a' and 'z' then {turn(97, 26)}
            when c between 'A' and 'Z' then {turn(65, 26)} else c end), ''))[0]"""

    return f"""aggregate(sequence(1, {ROUNDS}),
        struct(left({value}, length({value}) div 2) as a, substr({value}, length({value}) div 2 + 1) as b),
        (s, r) -> struct(if(r % 2 = 0, {shifted('s.a', 's.b')}, s.a) as a, if(r % 2 = 1, {shifted('s.b', 's.a')}, s.b) as b),
        s -> concat(s.a, s.b))"""


def _permuted_pair(a: str, b: str, sizes: tuple[int, int], finish: str) -> str:
    """Numbers ``a`` and ``b`` below ``sizes`` permuted together; ``finish`` reads them as s.a and s.b."""
    return f"""aggregate(sequence(1, {ROUNDS}), struct(cast({a} as bigint) as a, cast({b} as bigint) as b),
        (s, r) -> struct(if(r % 2 = 0, (s.a + {_number('r', 's.b')}) % {sizes[0]}, s.a) as a,
                         if(r % 2 = 1, (s.b + {_number('r', 's.a')}) % {sizes[1]}, s.b) as b), s -> {finish})"""


def _luhn(digits: str) -> str:
    """Luhn sum of a string of digits whose last one is the check digit."""
    digit = f"cast(substr({digits}, i, 1) as int)"
    doubled = f"(length({digits}) - i) % 2"
    return f"aggregate(sequence(1, length({digits})), 0, (t, i) -> t + {digit} * (1 + {doubled}) - if({doubled} = 1 and {digit} > 4, 9, 0))"


def _spelled(characters: str, mark: str) -> str:
    """``v`` with the given characters in place of its own; what ``mark`` matches stays."""
    place = f"length(regexp_replace(left(v, i + 1), '{mark}', ''))"
    spelled = f"array_join(transform(split(v, ''), (c, i) -> if(c = '' or c rlike '{mark}', c, substr(d, {place}, 1))), '')"
    return f"transform(array({characters}), d -> {spelled})[0]"


def _card() -> str:
    plain = "regexp_replace(v, '[ -]', '')"
    moved = _permuted_text(f"left({plain}, length({plain}) - 1)")
    valid = f"concat(m, (10 - {_luhn("concat(m, '0')")} % 10) % 10)"
    return f"if({_luhn(plain)} % 10 = 0, {_spelled(f'transform(array({moved}), m -> {valid})[0]', '[ -]')}, v)"


def _account() -> str:
    """Country and length stay, and the check digits are right again."""

    def rest(number: str) -> str:
        step = "if(c <= '9', n * 10 + cast(c as int), n * 100 + ascii(c) - 55) % 97"
        return f"aggregate(split({number}, ''), 0, (n, c) -> cast(if(c = '', n, {step}) as int))"

    plain = "replace(v, ' ', '')"
    valid = f"concat(left(v, 2), lpad(98 - {rest("concat(m, left(v, 2), '00')")}, 2, '0'), m)"
    moved = f"transform(array({_permuted_text(f'substr({plain}, 5)')}), m -> {valid})[0]"
    return f"if({rest(f'concat(substr({plain}, 5), left(v, 4))')} = 1, {_spelled(moved, ' ')}, v)"


def _phone() -> str:
    """The country code stays. A number has the same digits with and without it."""
    digits = "regexp_replace(v, '[^0-9]', '')"
    code = f"if(v like '+%', regexp_extract({digits}, '{COUNTRY}', 0), '')"
    return _spelled(f"concat({code}, {_permuted_text(f'substr({digits}, length({code}) + 1)')})", "[^0-9]")


def _long_address() -> str:
    """All spellings of an address of eight groups get the same full one."""
    sides = [f"filter(split(coalesce(get(split(lower(v), '::'), {k}), ''), ':'), x -> x != '')" for k in (0, 1)]
    size = f"(size({sides[0]}) + size({sides[1]}))"
    groups = f"concat({sides[0]}, array_repeat('0', 8 - {size}), {sides[1]})"
    moved = _permuted_text(f"array_join(transform({groups}, x -> lpad(x, 4, '0')), '')", hexadecimal=True)
    return f"if({size} <= 8, substr(regexp_replace({moved}, '(....)', ':$1'), 2), v)"


def _date() -> str:
    a, b = DAY_HALVES
    cases = []
    for shape, form in DATE_FORMS.items():
        day = f"datediff(to_date(try_to_timestamp(v, '{form}')), {FIRST_DAY})"
        back = f"date_format(date_add({FIRST_DAY}, cast(s.a * {b} + s.b as int)), '{form}')"
        moved = _permuted_pair(f"{day} div {b}", f"{day} % {b}", DAY_HALVES, back)
        cases.append(f"when v rlike '{shape}' then if({day} between 0 and {a * b - 1}, {moved}, v)")
    return f"case {' '.join(cases)} end"


def _network_address() -> str:
    part = [f"cast(split(v, '[.]')[{k}] as int)" for k in range(4)]
    back = "concat_ws('.', s.a div 256, s.a % 256, s.b div 256, s.b % 256)"
    moved = _permuted_pair(f"{part[0]} * 256 + {part[1]}", f"{part[2]} * 256 + {part[3]}", (65536, 65536), back)
    return f"if(greatest({', '.join(part)}) < 256, {moved}, v)"


def _after(kept: str) -> str:
    """Permute what follows the part of ``v`` that the pattern ``kept`` matches."""
    head = f"regexp_extract(v, '{kept}', 0)"
    return f"concat({head}, {_permuted_text(f'substr(v, length({head}) + 1)')})"


def pseudonym() -> str:
    """SQL that turns a found value ``v`` into its pseudonym; values that aren't valid stay."""
    local, domain = "substring_index(lower(v), '@', 1)", "regexp_extract(lower(v), '@(.*)[.]', 1)"
    return f"""case
        when v rlike '^[0-9A-Fa-f:]*:[0-9A-Fa-f:]*:[0-9A-Fa-f:]*$' then {_long_address()}
        when v rlike '^[A-Za-z_-]+[^A-Za-z0-9]*[=:]' then {_after("^[A-Za-z_-]+[^A-Za-z0-9]+")}
        when v like '%@%' then concat({_permuted_text(local)}, '@', {_permuted_text(domain)}, '.',
            substring_index(lower(v), '.', -1))
        when v rlike '^[A-Z]{{2}}[0-9]{{2}}' then {_account()}
        when v rlike '^[0-9]+([.][0-9]+){{3}}$' then {_network_address()}
        when v rlike '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]+[./][0-9]+[./][0-9]{{4}})$' and length(v) < 11
            or v rlike '[A-Z]' then {_date()}
        when v like '+%' or length(regexp_replace(v, '[^0-9]', '')) < 13 then {_phone()}
        else {_card()} end"""


def pseudonymise(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by pseudonyms under a secret.

    The secret is the column ``key`` of the only row of ``keys``, a table that few may read;
    the job stops if it is missing, empty or not the only one. All other characters of the whole text
    stay as they are. ``n_replaced`` counts the values that changed. Null texts stay null with a
    count of 0; other columns stay, except one named ``n_replaced``. Repeated rows stay, and
    an empty table stays empty. No row depends on another, so nothing is shuffled.
    """
    text = F.col("text")
    hit = F.coalesce(text.rlike("[0-9@=:]") & text.rlike(ANY), F.lit(False))
    lists = F.when(
        hit, F.struct(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)).alias("old"), F.split(text, ANY).alias("rest"))
    )
    # generated columns are computed once, however often later expressions read them
    secret = F.sha2(F.nullif(F.max("key"), F.lit("")), 256)
    secret = F.when(F.count("*") == 1, secret)
    key = keys.agg(F.coalesce(secret, F.raise_error(F.lit("pseudonyms need a table of one key"))).alias("key")).scalar()
    found = docs.drop("n_replaced").select("*", F.inline(F.array(F.struct(lists.alias("__found"), key.alias(KEY)))))
    renamed = F.expr(f"transform(__found.old, v -> {pseudonym()})")
    named = found.select("*", F.inline(F.array(F.struct(renamed.alias("__new")))))
    joined = F.array_join(F.zip_with("__found.rest", "__new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.size(F.filter(F.zip_with("__found.old", "__new", lambda a, b: a != b), lambda x: x))
    out = named.withColumn("text", F.when(F.col("__found").isNull(), text).otherwise(joined))
    return out.withColumn("n_replaced", F.when(F.col("__found").isNull(), 0).otherwise(changed)).drop("__found", "__new", KEY)
