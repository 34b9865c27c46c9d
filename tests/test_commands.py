"""Command checks: parsing, required fields and conversion against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb
import pytest
from swapyard.functions.json_body import JsonValue, inspect_body, to_utc_timestamp_ntz
from swapyard.operators import validation
from swapyard.plans import writes as jobs
from tests import command_rules as rules


def _log(folder):
    rows = duckdb.sql(
        f"SELECT DISTINCT seq, kind, path_id, body FROM read_parquet('{folder}/write_commands.parquet')"
    ).fetchall()
    return {seq: (kind, path_id, body) for seq, kind, path_id, body in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rejections_and_conversions_follow_the_rules(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    log = _log(base)
    expected = {seq: rules.check(*cmd) for seq, cmd in log.items()}
    assessed = jobs.checked_commands(spark, base).collect()
    assert sorted(r.seq for r in assessed) == sorted(log)
    for r in assessed:
        reason, fields, converted = expected[r.seq]
        assert (r.reason, list(r.fields or [])) == (reason, fields), (r.seq, log[r.seq])
        if reason is None:
            for name, value in converted.items():
                got = r[name]
                if isinstance(value, float):
                    assert got == pytest.approx(value), (r.seq, name)
                else:
                    assert got == value, (r.seq, name, log[r.seq])


def test_required_report_covers_object_bodies_only(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    log = _log(base)
    report = jobs.validate_required_fields(spark, base).collect()
    objects = {s for s, (_, _, body) in log.items() if rules.parse(body) is not None}
    assert {r.seq for r in report} == objects
    for r in report:
        assert r.valid == (len(r.missing) == 0)


def test_parse_log_counts_copies(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    copies = dict(duckdb.sql(
        f"SELECT seq, count(*) FROM read_parquet('{base}/write_commands.parquet') GROUP BY seq"
    ).fetchall())
    rows = jobs.parse_command_log(spark, base).collect()
    assert {r.seq: r.copies for r in rows} == copies
    for r in rows:
        obj = rules.parse(r.body)
        assert r.parsed == (obj is not None)
        assert r.keys == (sorted(obj) if obj is not None else None)


# Bodies below are made up for the test.
@pytest.mark.parametrize(
    "body, keys",
    [
        ('{"a": 1}', ["a"]),
        ('  {"b": "\\u00e9", "a": [1]}  ', ["a", "b"]),
        ("{}", []),
        ('{"a": 1, "a": 2}', ["a"]),
        ("{'a': 1}", None),
        ('{"a": 1,}', None),
        ('{"a": 1} x', None),
        ('{"a": 1}/*c*/', None),
        ('{"a": NaN}', None),
        ('{"a": 01}', None),
        ("", None),
        ("   ", None),
        ("null", None),
        ("[]", None),
        ('"text"', None),
        ('{"a": "x\ty"}', None),
        ('{"a": 1', None),
    ],
)
def test_strict_object_check(body, keys):
    assert inspect_body(body)[0] == keys


def test_repeated_keys_keep_the_last_value(spark):
    # Made-up command with a repeated key: the last value wins, as a JavaScript reader sees it.
    df = spark.createDataFrame(
        [(1, "offer.status", None, '{"offer_id": 0, "status": "New", "offer_id": " 12"}')],
        "seq bigint, kind string, path_id string, body string",
    )
    from swapyard.sources.commands import parse_bodies

    row = validation.assess(parse_bodies(df)).first()
    assert row.reason is None and row.offer_id == 12


def _assess_bodies(spark, kind, bodies):
    from swapyard.sources.commands import parse_bodies

    df = spark.createDataFrame(
        [(i, kind, None, b) for i, b in enumerate(bodies)],
        "seq bigint, kind string, path_id string, body string",
    )
    rows = {r.seq: r for r in validation.assess(parse_bodies(df)).collect()}
    return [rows[i] for i in range(len(bodies))]


# Values below are made up for the test: each is the price of an offer.cash command.
PRICE_CASES = [
    ("0", None, "missing_field"),
    ('"0"', decimal.Decimal("0.00"), None),
    ("-1", decimal.Decimal("-1.00"), None),
    ('"abc"', None, "invalid_value"),
    ('"12.345"', decimal.Decimal("12.35"), None),
    ("12.344999", decimal.Decimal("12.34"), None),
    ("-12.345", decimal.Decimal("-12.35"), None),
    ('" 7.5 "', decimal.Decimal("7.50"), None),
    ("1e3", decimal.Decimal("1000.00"), None),
    ("1e20", None, "invalid_value"),
    ('"1.0049999999999999999999e0"', decimal.Decimal("1.00"), None),
    ('"-0.00000012345e9"', decimal.Decimal("-123.45"), None),
    ('"0001.5E+1"', decimal.Decimal("15.00"), None),
    ('"1e-400"', decimal.Decimal("0.00"), None),
    ('"1e999999999999"', None, "invalid_value"),
    ('"9999999999999999.994"', decimal.Decimal("9999999999999999.99"), None),
    ('"9999999999999999.995"', None, "invalid_value"),
    ("false", None, "missing_field"),
    ("true", None, "invalid_value"),
]


def test_price_rules(spark):
    bodies = ['{"price": %s, "target_ads_id": "17", "owner_id": 3, "status": "New"}' % raw
              for raw, _, _ in PRICE_CASES]
    for row, (raw, price, reason) in zip(_assess_bodies(spark, "offer.cash", bodies), PRICE_CASES):
        assert row.reason == reason, raw
        if reason is None:
            assert row.price == price and row.target_ads_id == 17, raw


# Import dates below are made up for the test.
DATE_CASES = [
    ("2024-08-12T16:07:54Z", dt.datetime(2024, 8, 12, 16, 7, 54)),
    ("2024-08-12 16:07:54", dt.datetime(2024, 8, 12, 16, 7, 54)),
    ("2023-04-16T06:45:07+07:00", dt.datetime(2023, 4, 15, 23, 45, 7)),
    ("2023-04-16T06:45:07-02:30", dt.datetime(2023, 4, 16, 9, 15, 7)),
    ("2023-02-30T00:00:00Z", None),
    ("2023-01-01T24:00:00", None),
    ("2023-01-01", None),
    ("soon", None),
]


def test_import_dates(spark):
    bodies = ['{"target_ads_id": 5, "owner_id": 3, "created_date": "%s", "status": "New"}' % text
              for text, _ in DATE_CASES]
    for row, (text, expected) in zip(_assess_bodies(spark, "offer.import", bodies), DATE_CASES):
        assert row.created_date == expected, text
        assert row.reason == (None if expected else "invalid_value"), text


def test_update_path_ids(spark):
    # Made-up update commands whose path ids are typed in many ways.
    fields = ('"name": "n", "type": "Sell", "short_description": "s", "description": "d", '
              '"image_url": "a.jpg", "seller_id": 1, "location_distance": 1.5, "status": "Active", '
              '"collection_id": "2"')
    paths = {1: "12", 2: " 12", 3: "abc", 4: "", 5: "1.5", 6: None}
    df = spark.createDataFrame(
        [(s, "ads.update", p, "{" + fields + "}") for s, p in paths.items()],
        "seq bigint, kind string, path_id string, body string",
    )
    from swapyard.sources.commands import parse_bodies

    rows = {r.seq: r for r in validation.assess(parse_bodies(df)).collect()}
    assert rows[1].path_ad_id == 12 and rows[2].path_ad_id == 12 and rows[1].reason is None
    for s in (3, 4, 5, 6):
        assert rows[s].reason == "invalid_value" and list(rows[s].fields) == ["path_id"]


def test_odd_but_valid_bodies_are_kept(spark):
    # Made-up bodies: half a surrogate pair, numbers of very many digits, deep nesting and great length.
    bodies = [
        '{"\\ud800":1,"ads_id":3,"user_id":2}', '{"ads_id":3,"user_id":2,"x":' + "7" * 5000 + "}",
        '{"ads_id":3,"user_id":2,"x":' + "[" * 1100 + "]" * 1100 + "}", '{"ads_id":3,"user_id":2,"x":"' + "y" * (21 << 20) + '"}',
    ]
    for body in bodies:
        row = _assess_bodies(spark, "ads.heart", [body])[0]
        assert (row.reason, row.ads_id, row.user_id) == (None, 3, 2)
