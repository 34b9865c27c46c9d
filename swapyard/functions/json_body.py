"""Reading write-command bodies: raw JSON text as the client sent it.

A body counts only when the whole text is one JSON object under RFC 8259. Spark's own JSON
parsers are lenient (they stop after the first value and accept comments), and its VARIANT type
refuses large and deeply nested bodies. So each body is read once by Python's strict ``json``
module, a batch at a time over Arrow. That gives the fields that the checks ask for, each with its
JSON type, so ``0`` and ``"0"`` stay apart. Conversions to column types then run in the JVM.
"""

from __future__ import annotations

import decimal
import functools
import json
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The body check runs in Python workers; shipping this module's functions by value lets
# executors run it without the package installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a field holds: nothing that counts, a string, a number, or any other value.
FALSY, STRING, NUMBER, OTHER = "-", "s", "n", "o"

_DECODER_ERRORS = (ValueError, RecursionError)
_NUMBER_TEXT = re.compile(r"[ \t\n\r\f\v]*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[ \t\n\r\f\v]*")
_CENT = decimal.Decimal("0.01")
_PRICE_DIGITS = 16


class _Digits(str):
    """A JSON number as it was written."""


def _reject_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _dump(value) -> str:
    """JSON text of a parsed value, numbers written exactly as they were read."""
    if isinstance(value, dict):
        return "{" + ",".join([json.dumps(k) + ":" + _dump(v) for k, v in value.items()]) + "}"
    if isinstance(value, list):
        return "[" + ",".join([_dump(v) for v in value]) + "]"
    return str(value) if isinstance(value, _Digits) else json.dumps(value)


def _plain(digits: str) -> str:
    """A number without exponent or closing zeros, unless that would take very many digits."""
    if digits.lstrip("-").isdigit():
        return digits
    try:
        number = decimal.Decimal(digits)
    except decimal.InvalidOperation:
        return digits
    if abs(number.adjusted()) > 40:
        return digits
    text = format(number, "f")
    return text.rstrip("0").rstrip(".") if "." in text else text


def cents(text: str) -> str | None:
    """A number's text rounded to cents, halves away from zero; null if it is no price.

    Prices have at most 16 digits before the point.
    """
    found = _NUMBER_TEXT.fullmatch(text)
    if not found:
        return None
    try:
        price = decimal.Decimal(found[1])
    except decimal.InvalidOperation:  # an exponent of very many digits
        return "0.00" if "e-" in text.lower() else None
    if not price or price.adjusted() < -3:
        return "0.00"
    if price.adjusted() >= _PRICE_DIGITS:
        return None
    rounded = price.quantize(_CENT, decimal.ROUND_HALF_UP)
    return str(rounded) if rounded.adjusted() < _PRICE_DIGITS else None


def _typed(value) -> tuple[str, str | None]:
    """A field's type and text. Falsy are null, "", zero and false, as for a JavaScript reader.

    Of the falsy ones, only zero has a text.
    """
    if isinstance(value, _Digits):
        return (NUMBER if float(value) else FALSY), _plain(value)
    if isinstance(value, str):
        return (STRING, value) if value else (FALSY, None)
    return (FALSY, None) if value is None or value is False else (OTHER, _dump(value))


def read_body(text: str | None) -> dict | None:
    """The fields of a body that is exactly one JSON object, else null; a repeated key's last value counts."""
    try:
        value = json.loads(text or "", parse_constant=_reject_constant, parse_int=_Digits, parse_float=_Digits)
    except _DECODER_ERRORS:
        return None
    return value if isinstance(value, dict) else None


def _storable(text: str | None) -> str | None:
    """The text with each half of a broken surrogate pair, which UTF-8 cannot hold, replaced."""
    return text and text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def inspect_body(text: str | None, fields: Sequence[str] = ()) -> tuple:
    """``keys``, ``kinds`` and ``texts`` of a body; all null when it is not one JSON object.

    ``keys`` are its top-level keys in order. ``kinds`` has a letter for each of ``fields``, and
    ``texts`` its text. The text of ``price`` is rounded to cents, and null if it is no number.
    """
    body = read_body(text)
    if body is None:
        return None, None, None
    typed = [_typed(body.get(f)) for f in fields]
    texts = [cents(t) if f == "price" and k in (STRING, NUMBER) else t for f, (k, t) in zip(fields, typed)]
    keys = list(body)
    if "\\u" in text:
        keys, texts = [_storable(k) for k in keys], [_storable(t) for t in texts]
    return sorted(keys), "".join([k for k, _ in typed]), texts


_INSPECTED = T.StructType([
    T.StructField("keys", T.ArrayType(T.StringType())),
    T.StructField("kinds", T.StringType()),
    T.StructField("texts", T.ArrayType(T.StringType())),
])


@functools.cache
def _inspector(fields: tuple[str, ...]):
    @F.pandas_udf(_INSPECTED)
    def inspect(bodies: pd.Series) -> pd.DataFrame:
        # A field's value may be nested deeper than Python's usual limit.
        sys.setrecursionlimit(max(sys.getrecursionlimit(), 100_000))
        return pd.DataFrame([inspect_body(b, fields) for b in bodies], columns=["keys", "kinds", "texts"], dtype=object)

    return inspect


def inspect_bodies(body: Column, fields: Sequence[str] = ()) -> Column:
    """Struct ``(keys, kinds, texts)`` per body, see :func:`inspect_body`."""
    return _inspector(tuple(fields))(body)


@dataclass(frozen=True)
class JsonValue:
    """One field of a body: its type and its text, as columns."""

    kind: Column
    text: Column


_INTEGER_TEXT = r"^\s*([+-]?[0-9]+)\s*$"
_PLAIN_NUMBER = r"^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$"


def integer_text(s: Column) -> Column:
    """Text holding an integer, surrounding white space allowed, as bigint; else null."""
    digits = F.regexp_extract(s, _INTEGER_TEXT, 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def _numeric(j: JsonValue) -> Column:
    return F.when(j.kind.isin(STRING, NUMBER), j.text)


def to_id(j: JsonValue) -> Column:
    """An id field as bigint: an integral JSON number or a string holding an integer; else null."""
    return integer_text(_numeric(j))


def to_double(j: JsonValue) -> Column:
    """A numeric field as double: a JSON number or a string holding a finite number; else null."""
    digits = F.regexp_extract(_numeric(j), _PLAIN_NUMBER, 1)
    value = F.when(digits != "", digits.try_cast("double"))
    return F.when(F.abs(value) != float("inf"), value)


def to_price(j: JsonValue) -> Column:
    """A price, already rounded to cents when the body was read, as decimal(18,2)."""
    return _numeric(j).try_cast("decimal(18,2)")


_STAMP = (
    r"^((?!0000)[0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-5][0-9])"
    r"(Z|([+-])([0-9]{2}):([0-9]{2}))?\z"
)


def to_utc_timestamp_ntz(j: JsonValue) -> Column:
    """A JSON string ``YYYY-MM-DD[T| ]HH:MM:SS[Z|±HH:MM]`` as a UTC timestamp_ntz; else null.

    No offset means UTC. Impossible dates or times and offsets beyond 23:59 give null. The
    parts are assembled directly, so the session time zone plays no part.
    """
    s = F.when(j.kind == STRING, j.text)

    def part(i: int) -> Column:
        return F.regexp_extract(s, _STAMP, i).cast("int")

    local = F.call_function(
        "try_make_timestamp_ntz", part(1), part(2), part(3), part(4), part(5), part(6)
    )
    has_offset = F.regexp_extract(s, _STAMP, 8) != ""
    hours = F.when(has_offset, part(9)).otherwise(F.lit(0))
    minutes = F.when(has_offset, part(10)).otherwise(F.lit(0))
    sign = F.when(F.regexp_extract(s, _STAMP, 8) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset = F.make_dt_interval(F.lit(0), F.lit(0), sign * (hours * 60 + minutes), F.lit(0))
    utc = local - offset
    return F.when(s.rlike(_STAMP) & (hours < 24) & (minutes < 60), utc)
