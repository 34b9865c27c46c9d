"""Checking write commands: required fields, then conversion to column types.

Checks run in a fixed order and the first failure decides the reason:

1. ``malformed_json``: the body is not one JSON object;
2. ``missing_field``: a required field of the command's kind is absent, JSON null, ``""``,
   a numeric zero or ``false`` (JavaScript falsiness: ``"0"``, ``" "`` and negatives pass);
3. ``invalid_value``: a field does not convert to its column's type.

All checks are column expressions over the parsed body, evaluated in one projection.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from swapyard.functions import json_body as jb

AD_FIELDS = [
    "name", "type", "short_description", "description", "image_url", "seller_id",
    "location_distance", "status", "collection_id",
]

# Required body fields per command kind, as the write routes check them.
REQUIRED_FIELDS: dict[str, list[str]] = {
    "ads.create": AD_FIELDS,
    "ads.update": AD_FIELDS,
    "offer.goods": ["source_ads_id", "target_ads_id", "owner_id", "status"],
    "offer.cash": ["price", "target_ads_id", "owner_id", "status"],
    "offer.status": ["offer_id", "status"],
    "ads.interaction": ["user_id", "ads_id", "action_type"],
    "ads.heart": ["user_id", "ads_id"],
    "offer.import": ["target_ads_id", "owner_id", "created_date", "status"],
}

ID_FIELDS = [
    "seller_id", "collection_id", "source_ads_id", "target_ads_id", "owner_id", "offer_id",
    "user_id", "ads_id",
]
TEXT_FIELDS = ["name", "type", "short_description", "description", "image_url", "status", "action_type"]
ALL_FIELDS = sorted({f for fields in REQUIRED_FIELDS.values() for f in fields})

CONVERTED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("path_ad_id", T.LongType()),
    *[(f, T.LongType()) for f in ID_FIELDS],
    ("location_distance", T.DoubleType()),
    ("price", T.DecimalType(18, 2)),
    ("created_date", T.TimestampNTZType()),
]

def _no_fields() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def _requires(field: str) -> Column:
    kinds = [k for k, fields in REQUIRED_FIELDS.items() if field in fields]
    return F.col("kind").isin(kinds)


def _convert(field: str, x: jb.JsonValue) -> Column:
    if field in ID_FIELDS:
        return jb.to_id(x)
    if field == "location_distance":
        return jb.to_double(x)
    if field == "price":
        return jb.to_price(x)
    if field == "created_date":
        return jb.to_utc_timestamp_ntz(x)
    return x.text


_EXPRESSIONS: dict = {}


def _check_expressions() -> dict:
    """The check's column expressions, built once per SparkContext and then reused.

    Building them takes thousands of calls into the JVM; the expressions themselves are
    plain unresolved trees, so every job in the same context can share them.
    """
    sc = SparkContext._active_spark_context
    cached = _EXPRESSIONS.get("checks")
    if cached is not None and cached[0] is sc:
        return cached[1]
    x = {f: jb.JsonValue(F.substring("kinds", i + 1, 1), F.col("texts")[i]) for i, f in enumerate(ALL_FIELDS)}
    exprs: dict = {
        "missing": F.when(F.col("parsed"), F.array_compact(
            F.array(*[F.when(_requires(f) & (x[f].kind == jb.FALSY), F.lit(f)) for f in ALL_FIELDS])
        )),
    }
    checked = F.col("parsed") & (F.size("missing") == 0)
    converted = {f: F.when(checked & _requires(f), _convert(f, x[f])) for f in ALL_FIELDS}
    is_update = F.col("kind") == "ads.update"
    converted["path_ad_id"] = F.when(checked & is_update, jb.integer_text(F.col("path_id")))
    exprs["converted"] = [converted[f].alias(f) for f in sorted(converted)]
    needs_conversion = [f for f in ALL_FIELDS if f not in TEXT_FIELDS]
    bad_items = sorted(
        [(f, F.when(_requires(f) & F.col(f).isNull(), F.lit(f))) for f in needs_conversion]
        + [("path_id", F.when(is_update & F.col("path_ad_id").isNull(), F.lit("path_id")))]
    )
    exprs["bad"] = F.when(checked, F.array_compact(F.array(*[e for _, e in bad_items])))
    exprs["reason"] = (
        F.when(~F.col("parsed"), F.lit("malformed_json"))
        .when(F.size("missing") > 0, F.lit("missing_field"))
        .when(F.size("bad") > 0, F.lit("invalid_value"))
    )
    exprs["fields"] = (
        F.when(~F.col("parsed"), _no_fields())
        .when(F.size("missing") > 0, F.col("missing"))
        .when(F.size("bad") > 0, F.col("bad"))
    )
    _EXPRESSIONS["checks"] = (sc, exprs)
    return exprs


def assess(parsed: DataFrame) -> DataFrame:
    """Validate and convert every parsed command in one pass.

    Input: ``seq``, ``kind``, ``path_id``, ``parsed``, ``kinds`` and ``texts`` (see
    :func:`swapyard.sources.commands.parse_bodies`). Output: the command's columns, the
    ``missing`` and ``bad`` field lists, the first failing ``reason`` (null when valid) with
    its ``fields``, and every field converted to its column type. A converted field is null
    when absent, not required by the kind, or not convertible.
    """
    e = _check_expressions()
    staged = parsed.withColumn("missing", e["missing"])
    staged = staged.select("*", *e["converted"]).withColumn("bad", e["bad"])
    return staged.withColumn("reason", e["reason"]).withColumn("fields", e["fields"]).drop("kinds", "texts")


def required_field_report(assessed: DataFrame) -> DataFrame:
    """Per command with a JSON-object body: ``valid`` and the ascending ``missing`` list."""
    return assessed.where(F.col("parsed")).select(
        "seq", "kind", (F.size("missing") == 0).alias("valid"), "missing"
    )


def conversion_report(assessed: DataFrame) -> DataFrame:
    """Per command passing the required-field check: converted values, ``ok`` and ``bad``."""
    rows = assessed.where(F.col("parsed") & (F.size("missing") == 0))
    return rows.select(
        "seq", "kind", (F.size("bad") == 0).alias("ok"), "bad",
        *[c for c, _ in CONVERTED_COLUMNS],
    )


def rejections(assessed: DataFrame) -> DataFrame:
    """Every refused command: kind, first failing reason and the fields at fault."""
    return assessed.where(F.col("reason").isNotNull()).select("seq", "kind", "reason", "fields")
