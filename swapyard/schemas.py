"""Declared schemas of the marketplace tables and of the nested result types.

Every table is read with these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
D = T.DoubleType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COLLECTIONS = _struct(("id", L), ("name", S), ("icon_url", S), ("created_date", TS))
USERS = _struct(("id", L), ("name", S), ("type", S), ("created_date", TS))
ADS = _struct(
    ("id", L), ("collection_id", L), ("name", S), ("type", S), ("short_description", S),
    ("description", S), ("image_url", S), ("seller_id", L), ("location_distance", D),
    ("status", S), ("created_date", TS),
)
OFFERS = _struct(
    ("id", L), ("type", S), ("source_ads_id", L), ("target_ads_id", L), ("owner_id", L),
    ("price", PRICE), ("status", S), ("created_date", TS),
)
USER_ACTIVITIES = _struct(
    ("id", L), ("ads_id", L), ("user_id", L), ("action_type", S), ("created_date", TS),
)
WRITE_COMMANDS = _struct(
    ("seq", L), ("kind", S), ("path_id", S), ("body", S), ("received_at", TS),
)
VIEW_REQUESTS = _struct(
    ("request_id", L), ("route", S), ("collection_id", L), ("ads_id", L), ("seller_id", L),
    ("current_index", L), ("viewer_id", L), ("requested_at", TS),
)

TABLES: dict[str, T.StructType] = {
    "collections": COLLECTIONS,
    "users": USERS,
    "ads": ADS,
    "offers": OFFERS,
    "user_activities": USER_ACTIVITIES,
    "write_commands": WRITE_COMMANDS,
    "view_requests": VIEW_REQUESTS,
}

MARKET_TABLES = ("collections", "users", "ads", "offers", "user_activities")

# One element of a card's nested offer list.
OFFER_ITEM = _struct(
    ("id", L), ("ads_id", L), ("ads_name", S), ("image_url", T.ArrayType(S)), ("type", S),
    ("price", PRICE), ("owner_name", S), ("created_date", TS), ("status", S),
)
OFFER_ITEM_WITH_OWNER = _struct(
    ("id", L), ("ads_id", L), ("ads_name", S), ("image_url", T.ArrayType(S)), ("type", S),
    ("price", PRICE), ("owner_id", L), ("owner_name", S), ("created_date", TS), ("status", S),
)
