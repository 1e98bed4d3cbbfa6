"""Coercion of JSON values, taken as their text, to staging column types.

Each coercion returns the typed value and a flag saying whether the raw value
was acceptable.  A missing key and a JSON null give NULL and are acceptable,
as is an empty string for a non-text column; a value that exists but cannot
become the column's type is not.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.numeric import half_away_decimal, parse_decimal_text, parse_integral_text
from encore.functions.temporal import epoch_millis_to_timestamp
from encore.functions.text import utf8_prefix

# Epoch milliseconds accepted for timestamps: years 0001 to 9999.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


@dataclass(frozen=True)
class Coerced:
    value: Column
    ok: Column


def raw_text(v: Column, path: str) -> Column:
    """The value at ``path`` of a parsed record as text.

    Strings come as they are.  Numbers do too, except for those that
    :func:`rewritten` finds.
    """
    return F.try_variant_get(v, path, "string")


def rewritten(v: Column, path: str, raw: Column, text: Column) -> Column:
    """Whether the value at ``path`` of the record parsed from ``text`` is a number that ``raw`` may spell differently.

    Parsed records keep a number's value but not its zeros and exponent:
    ``200.0`` becomes ``200`` and ``1e3`` becomes ``1000.0``.
    """
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    other = kind.rlike("^(DECIMAL|DOUBLE|FLOAT)") | ((raw == "0") & (kind == "BIGINT") & text.contains("-0"))
    return F.coalesce(F.when(raw.rlike("^-?([0-9]|Infinity)"), other), F.lit(False))


def with_only_object(df: DataFrame, text: str, name: str) -> DataFrame:
    """``df`` with ``name``: the JSON object a text consists of, or NULL if it holds anything else.

    The parser reads the first value of a text and ignores what follows.  The
    text is therefore set between brackets with its own hash behind it: only
    if the parser also meets the hash did it read all of the text.  Each step is
    a column of its own, so that a text is parsed once.
    """
    end = F.xxhash64(text)
    both = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), end.cast("string"), F.lit("]")))
    df = df.withColumn(name, F.when(F.col(text).rlike(r"^\s*\{"), both))
    df = df.withColumn(name, F.try_variant_get(name, "$", "array<variant>"))
    whole = (F.size(name) == 2) & (F.try_variant_get(F.try_element_at(name, F.lit(2)), "$", "bigint") == end)
    return df.withColumn(name, F.when(whole, F.try_element_at(name, F.lit(1))))


def not_scalar(v: Column, path: str, raw: Column) -> Column:
    """Whether the value at ``path``, of which ``raw`` is the text, is a truth value, an object or an array."""
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.coalesce(F.when(raw.isin("true", "false") | raw.rlike(r"^[\[{]"), kind.rlike("^(BOOLEAN|OBJECT|ARRAY)")), F.lit(False))


def key_path(name: str) -> str:
    """JSON path of a top-level key."""
    return "$['" + name.replace("'", "\\'") + "']"


def _blank(raw: Column) -> Column:
    return raw == F.lit("")


def text_value(raw: Column, max_bytes: int | None) -> Coerced:
    return Coerced(utf8_prefix(raw, max_bytes), F.lit(True))


def integer_value(raw: Column, target: str = "int") -> Coerced:
    parsed = parse_integral_text(raw, target)
    return Coerced(F.when(~_blank(raw), parsed), raw.isNull() | _blank(raw) | parsed.isNotNull())


def epoch_value(raw: Column) -> Coerced:
    ms = parse_integral_text(raw, "bigint")
    ms = F.when(ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), ms)
    return Coerced(F.when(~_blank(raw), epoch_millis_to_timestamp(ms)),
                   raw.isNull() | _blank(raw) | ms.isNotNull())


def decimal_value(raw: Column, scale: int) -> Coerced:
    value = half_away_decimal(parse_decimal_text(raw), 18, scale)
    return Coerced(F.when(~_blank(raw), value), raw.isNull() | _blank(raw) | value.isNotNull())


def reason_for(columns_ok: list[tuple[str, Column]]) -> Column:
    """Text naming the first column whose value could not be converted, else NULL."""
    return F.coalesce(*[F.when(~ok, F.lit(f"cannot convert value of {name}"))
                        for name, ok in columns_ok], F.lit(None).cast("string"))
