"""Expressions used across the quiz jobs.

All of them are built from Spark SQL built-ins, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Staging key prefixes of the quiz service.
ANSWER_PREFIX = "answer:"
QUESTION_PREFIX = "question:"

# The five fields of a staged answer hash and the eight texts of a staged question hash.
ANSWER_FIELDS = ["question_id", "alternativa_escolhida", "datahora", "usuario", "nro_tentativa"]
QUESTION_TEXT_FIELDS = [
    "question_text",
    "alternativa_a",
    "alternativa_b",
    "alternativa_c",
    "alternativa_d",
    "alternativa_correta",
    "dificuldade",
    "assunto",
]

# day/month/year hour:minute, as the loader accepts it: one- or two-digit day (or a blank and
# a digit), month, hour and minute, a four-digit year and any run of whitespace in between.
ANSWER_TIME_PATTERN = r"^(\d{1,2}| \d)/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{1,2})\z"

# An integer field of a staged hash: optional blanks, optional sign, ASCII digits.
STAGED_INT_PATTERN = r"^\s*([+-]?[0-9]+)\s*\z"

# An integer sent as a JSON string: optional sign and ASCII digits, nothing else.
JSON_INT_STRING_PATTERN = r"^[+-]?[0-9]+\z"

_WIDE = "decimal(38,0)"


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for non-negative decimal(38,0) ``a`` and positive ``b``."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def exact_hundredths(num: Column, den: Column) -> Column:
    """``num / den`` in hundredths, rounded half away from zero, as an exact BIGINT.

    Computed on integers as ``sign(n) * floor((200|n| + d) / 2d)``, so a ratio such as 23/160
    gives 1438 where floating point would give 1437, and very large denominators cannot suffer
    from double rounding. Null when ``den`` is null or zero; ``den`` must not be negative.
    """
    n = num.cast(_WIDE)
    d = den.cast(_WIDE)
    hundredths = _floor_div(F.abs(n) * F.lit(200) + d, d * F.lit(2))
    return F.when(d != 0, F.when(n < 0, -hundredths).otherwise(hundredths))


def exact_round2(num: Column, den: Column) -> Column:
    """``num / den`` rounded half away from zero to two decimals, as a double."""
    return exact_hundredths(num, den).cast("double") / F.lit(100.0)


def exact_percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half away from zero to two decimals."""
    return exact_round2(part.cast(_WIDE) * F.lit(100), whole)


def parse_answer_time(text: Column) -> Column:
    """Parse ``dd/MM/yyyy HH:mm`` text strictly into TIMESTAMP_NTZ; null when it does not parse.

    Unpadded fields and runs of whitespace between date and time are accepted; seconds,
    two-digit years, ISO forms and impossible dates give null.
    """
    groups = [F.regexp_extract(text, ANSWER_TIME_PATTERN, i) for i in range(1, 6)]
    day, month, year, hour, minute = [F.trim(g).try_cast("int") for g in groups]
    matched = text.rlike(ANSWER_TIME_PATTERN)
    return F.when(
        matched & (year > 0),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, F.lit(0)),
    )


def parse_int32(text: Column) -> Column:
    """Strict 32-bit integer parse of staged text: blanks, optional sign, ASCII digits."""
    digits = F.regexp_extract(text, STAGED_INT_PATTERN, 1)
    return F.when(text.rlike(STAGED_INT_PATTERN), digits.try_cast("int"))


def parse_json_int64(value: Column) -> Column:
    """64-bit integer from a VARIANT JSON value, or null when it is not an integer.

    Accepted: JSON integers, JSON numbers whose fraction is zero, and JSON strings made of an
    optional sign and ASCII digits. Anything else (booleans, objects, fractions, blanks,
    values beyond 64 bits) gives null.
    """
    kind = F.schema_of_variant(value)
    as_text = F.try_variant_get(value, "$", "string")
    from_string = F.when(
        (kind == "STRING") & as_text.rlike(JSON_INT_STRING_PATTERN), as_text.try_cast("long")
    )
    # As text, so that no small fraction is rounded away.
    integral_decimal = F.when(
        kind.startswith("DECIMAL") & as_text.rlike(r"^-?[0-9]+(\.0*)?$"),
        F.regexp_extract(as_text, "^-?[0-9]+", 0).try_cast("long"),
    )
    as_double = F.try_variant_get(value, "$", "double")
    integral_double = F.when(
        kind.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)),
        as_double.try_cast("long"),
    )
    integral = F.when(
        kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(value, "$", "long")
    )
    return F.coalesce(integral, integral_decimal, integral_double, from_string)


def json_scalar_text(value: Column) -> Column:
    """Text of a scalar VARIANT JSON value (string, number or boolean); null otherwise."""
    kind = F.schema_of_variant(value)
    scalar = ~(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (kind == "VOID"))
    return F.when(scalar, F.try_variant_get(value, "$", "string"))


def question_key(question_id: Column) -> Column:
    """Staging key of a question: ``question:{id}``."""
    return F.concat(F.lit(QUESTION_PREFIX), question_id.cast("string"))


def answer_key(usuario: Column, question_id: Column, nro_tentativa: Column) -> Column:
    """Staging key of an answer: ``answer:{usuario}:{question_id}:{nro_tentativa}``.

    ``concat`` (not ``concat_ws``) so that a missing part gives a null key instead of a
    shorter one. User names may contain ``:``; the last two segments are integers, so the
    key still parses from the right.
    """
    return F.concat(
        F.lit(ANSWER_PREFIX),
        usuario,
        F.lit(":"),
        question_id.cast("string"),
        F.lit(":"),
        nro_tentativa.cast("string"),
    )


def key_prefix(key: Column) -> Column:
    """Text of a key before its first ``:`` (the whole key when it has none), case kept."""
    return F.substring_index(key, ":", 1)


def is_correct(chosen: Column, correct: Column) -> Column:
    """Exact, case-sensitive match of a chosen option with the correct one; never null."""
    return F.coalesce(chosen == correct, F.lit(False))


def field(fields: Column, name: str) -> Column:
    """Value of one hash field of a staged record, null when the field is absent."""
    return F.try_element_at(fields, F.lit(name))
