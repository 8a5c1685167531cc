"""Column expressions that turn a landed JSON message into typed tick fields.

Decoding rules:

* Only a value that parses as one JSON object yields a tick.  NULL, empty,
  truncated, single-quoted, non-JSON, array and scalar values yield none, and
  never fail the job.
* Fields match by exact, case-sensitive name; other fields are ignored; a
  missing field is NULL; a field given twice yields one of its values.
* ``id`` and ``exchange``: a JSON string is kept exactly, a JSON number becomes
  its decimal text.
* ``price``: a number, bare ``NaN``, or a numeric string, as DOUBLE.
* ``volume`` and ``timestamp``: an integer written without decimal point or
  exponent, bare or quoted, as BIGINT; anything else is NULL.
* ``event_time``: ``timestamp`` read as epoch seconds, NULL outside years 1-9999
  (a millisecond epoch would otherwise land tens of millennia ahead and push
  any watermark past all real data).

Everything stays inside Spark's JSON reader and built-in casts, so decoding is
one narrow, code-generated projection with no Python in the hot path.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every declared field is read as text first; typing happens afterwards with
# explicit rules.  A typed read would turn "1.5" into NULL and junk into a
# row of NULLs.
RAW_SCHEMA = ("id string, price string, volume string, timestamp string, "
              "exchange string, _corrupt_record string")

# Single quotes are not JSON.  Bare NaN and Infinity are accepted as numbers.
PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "true",
}

# Smallest and largest epoch second that is a valid instant (years 1-9999).
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799

# How Spark's JSON reader renders bare non-numeric numbers in a text field:
# quoted, which keeps them apart from the strings "NaN" etc.
_BARE_NON_NUMERIC = {
    '"NaN"': float("nan"),
    '"Infinity"': float("inf"),
    '"+Infinity"': float("inf"),
    '"-Infinity"': float("-inf"),
}

# Reasons a record yields no tick.
REASON_NULL = "null"
REASON_EMPTY = "empty"
REASON_NOT_OBJECT = "not_object"
REASON_NOT_JSON = "not_json"


def parse_message(value: Column, more: Sequence[str] = ()) -> Column:
    """Struct of the five declared fields and ``more`` as text, plus ``_corrupt_record``."""
    return F.from_json(value, ", ".join([*[f"`{name}` string" for name in more], RAW_SCHEMA]), PARSE_OPTIONS)


def is_object(parsed: Column, value: Column | None = None) -> Column:
    """True when the parsed message is a JSON object (decodable).

    Spark's reader stops after the first complete value, so text after it would
    pass unnoticed; with ``value`` given, the object must also be all there is.
    """
    ok = parsed.isNotNull() & parsed["_corrupt_record"].isNull()
    return ok if value is None else ok & is_single(value)


def is_single(value: Column) -> Column:
    """True when a text that begins with a JSON object holds nothing else.

    A text with one closing brace, at its end, is a single flat object.  Any
    other is read again as the first of two elements of an array: only then is
    the array complete and of that length.
    """
    again = F.from_json(F.concat(F.lit("["), value, F.lit(', "end"]')), "array<string>", PARSE_OPTIONS)
    whole = (F.size(again) == 2) & (F.get(again, F.lit(1)) == "end")
    return F.when(value.rlike(r"^[^}]*\}\s*$"), True).when(
        value.rlike(r"\}\s*$"), F.coalesce(whole, F.lit(False))).otherwise(False)


def to_price(text: Column) -> Column:
    """Price text to DOUBLE: numbers, bare NaN/Infinity and numeric strings."""
    number = r"^\s*([-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?|[-+]?(NaN|Infinity))\s*$"
    expr = F.when(text.rlike(number), text.try_cast("double"))
    for token, number in _BARE_NON_NUMERIC.items():
        expr = F.when(text == F.lit(token), F.lit(number)).otherwise(expr)
    return expr


def to_integer(text: Column) -> Column:
    """Integer text (no decimal point, no exponent, optional sign) to BIGINT."""
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("bigint"))


# Fields that newer producers add to a message, in order, with the type each is read as.
NEWER_FIELDS = {"change": "double", "change_percent": "double", "day_volume": "bigint", "quote_type": "string",
                "market_hours": "bigint"}


def newer_fields(parsed: Column) -> list[Column]:
    """The fields of ``NEWER_FIELDS``, typed by the rules for price, volume and id."""
    rules = {"double": to_price, "bigint": to_integer, "string": lambda text: text}
    return [rules[kind](parsed[name]).alias(name) for name, kind in NEWER_FIELDS.items()]


def epoch_to_instant(seconds: Column) -> Column:
    """Epoch seconds to TIMESTAMP, NULL when NULL or outside years 1-9999."""
    in_range = seconds.between(F.lit(MIN_EPOCH_SECOND), F.lit(MAX_EPOCH_SECOND))
    return F.when(in_range, F.timestamp_seconds(seconds))


def typed_fields(parsed: Column) -> list[Column]:
    """The five tick fields typed by the rules above, aliased by name."""
    return [
        parsed["id"].alias("id"),
        to_price(parsed["price"]).alias("price"),
        to_integer(parsed["volume"]).alias("volume"),
        to_integer(parsed["timestamp"]).alias("timestamp"),
        parsed["exchange"].alias("exchange"),
    ]


def _valid_non_object(value: Column) -> Column:
    """True when ``value`` is valid JSON (bare NaN/Infinity allowed) but not an object."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    bare_number = trimmed.rlike(r"^[-+]?(NaN|Infinity)$")
    # Non-numeric numbers nested in arrays: neutralise them before the strict parse.
    neutral = F.regexp_replace(value, r"(?<![\w\"])[-+]?(NaN|Infinity)(?![\w\"])", "0")
    strict = F.coalesce(F.try_parse_json(value), F.try_parse_json(neutral))
    return bare_number | (strict.isNotNull() & ~F.startswith(trimmed, F.lit("{")))


def reject_reason(value: Column, parsed: Column) -> Column:
    """Why a record yields no tick, or NULL when it decodes."""
    return (F.when(value.isNull(), F.lit(REASON_NULL))
            .when(value.rlike(r"^\s*$"), F.lit(REASON_EMPTY))
            .when(is_object(parsed, value), F.lit(None).cast("string"))
            .when(_valid_non_object(value), F.lit(REASON_NOT_OBJECT))
            .otherwise(F.lit(REASON_NOT_JSON)))
