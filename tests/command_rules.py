"""A plain-Python statement of the write-command rules, one command at a time.

Used only by the tests, as an independent check of the Spark expressions: it reads each
body with Python's strict JSON parser and applies the falsiness and conversion rules
directly.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re

AD = ["name", "type", "short_description", "description", "image_url", "seller_id", "location_distance", "status", "collection_id"]
REQUIRED_FIELDS = {
    "ads.create": AD,
    "ads.update": AD,
    "offer.goods": ["source_ads_id", "target_ads_id", "owner_id", "status"],
    "offer.cash": ["price", "target_ads_id", "owner_id", "status"],
    "offer.status": ["offer_id", "status"],
    "ads.interaction": ["user_id", "ads_id", "action_type"],
    "ads.heart": ["user_id", "ads_id"],
    "offer.import": ["target_ads_id", "owner_id", "created_date", "status"],
}
TEXT_FIELDS = ["name", "type", "short_description", "description", "image_url", "status", "action_type"]
ID_FIELDS = ["seller_id", "collection_id", "source_ads_id", "target_ads_id", "owner_id", "offer_id", "user_id", "ads_id"]

LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
_WS = "[ \t\n\r\f\v]*"
_INT = re.compile(f"{_WS}([+-]?[0-9]+){_WS}")
_NUM = re.compile(f"{_WS}([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?){_WS}")
_STAMP = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(Z|([+-])([0-9]{2}):([0-9]{2}))?"
)
ABSENT = object()


def _reject(name):
    raise ValueError(name)


def parse(body):
    try:
        value = json.loads(body, parse_float=decimal.Decimal, parse_constant=_reject)
    except (ValueError, TypeError, RecursionError):
        return None
    return value if isinstance(value, dict) else None


def falsy(v) -> bool:
    if v is ABSENT or v is None or v == "":
        return True
    if isinstance(v, bool):
        return not v
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return v == 0
    return False


def to_id(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if LONG_MIN <= v <= LONG_MAX else None
    if isinstance(v, decimal.Decimal):
        if v != v.to_integral_value():
            return None
        i = int(v)
        return i if LONG_MIN <= i <= LONG_MAX else None
    if isinstance(v, str):
        m = _INT.fullmatch(v)
        if not m:
            return None
        i = int(m.group(1))
        return i if LONG_MIN <= i <= LONG_MAX else None
    return None


def _number_text(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, (int, decimal.Decimal)):
        return str(v)
    if isinstance(v, str):
        m = _NUM.fullmatch(v)
        return m.group(1) if m else None
    return None


def to_double(v):
    t = _number_text(v)
    if t is None:
        return None
    f = float(t)
    return f if f not in (float("inf"), float("-inf")) else None


def to_price(v):
    t = _number_text(v)
    if t is None:
        return None
    d = decimal.Decimal(t).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return d if abs(d) < 10**16 else None


def to_stamp(v):
    if not isinstance(v, str):
        return None
    m = _STAMP.fullmatch(v)
    if not m:
        return None
    try:
        local = dt.datetime(*(int(m.group(i)) for i in range(1, 7)))
    except ValueError:
        return None
    if m.group(8):
        h, mi = int(m.group(9)), int(m.group(10))
        if h > 23 or mi > 59:
            return None
        sign = -1 if m.group(8) == "-" else 1
        local -= sign * dt.timedelta(hours=h, minutes=mi)
    return local


def convert(field, v):
    if field in ID_FIELDS:
        return to_id(v)
    if field == "location_distance":
        return to_double(v)
    if field == "price":
        return to_price(v)
    if field == "created_date":
        return to_stamp(v)
    raise KeyError(field)


def check(kind, path_id, body):
    """(reason, fields, converted) for one command, by the documented rules."""
    obj = parse(body)
    if obj is None:
        return "malformed_json", [], {}
    required = REQUIRED_FIELDS[kind]
    missing = sorted(f for f in required if falsy(obj.get(f, ABSENT)))
    if missing:
        return "missing_field", missing, {}
    converted = {f: convert(f, obj[f]) for f in required if f not in TEXT_FIELDS}
    bad = [f for f, c in converted.items() if c is None]
    if kind == "ads.update":
        converted["path_ad_id"] = to_id(path_id) if path_id is not None else None
        if converted["path_ad_id"] is None:
            bad.append("path_id")
    bad = sorted(bad)
    return ("invalid_value" if bad else None), bad, converted
