"""The whole write log applied by Spark equals the commands applied one by one in Python."""

from __future__ import annotations

import json

import duckdb
import pytest

from swapyard.operators.writes import TABLE_OF_KIND
from swapyard.plans import writes as jobs
from tests import command_rules as rules

UPDATE_KEY = {"ads.update": "path_ad_id", "offer.status": "offer_id"}


def _ids(base, table):
    return {r[0] for r in duckdb.sql(f"SELECT id FROM '{base}/{table}.parquet'").fetchall()}


def _max_id(base, table):
    return duckdb.sql(f"SELECT coalesce(max(id), 0) FROM '{base}/{table}.parquet'").fetchall()[0][0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outcomes_follow_sequential_application(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    log = duckdb.sql(
        f"SELECT DISTINCT seq, kind, path_id, body FROM '{base}/write_commands.parquet' ORDER BY seq"
    ).fetchall()
    ids = {t: _ids(base, t) for t in ("ads", "offers")}
    bases = {t: _max_id(base, t) for t in ("ads", "offers", "user_activities")}
    expected = {}
    for seq, kind, path_id, body in log:
        reason, _, converted = rules.check(kind, path_id, body)
        table = TABLE_OF_KIND[kind]
        if reason is not None:
            expected[seq] = (kind, "rejected", reason, table, None)
        elif kind in UPDATE_KEY:
            key = converted["path_ad_id"] if kind == "ads.update" else converted["offer_id"]
            outcome = "updated" if key in ids[table] else "no_match"
            expected[seq] = (kind, outcome, None, table, key)
        else:
            expected[seq] = (kind, "inserted", None, table, bases[table] + seq)
    got = {r.seq: (r.kind, r.outcome, r.reason, r.table_name, r.row_id)
           for r in jobs.apply_command_log(spark, base, now="2025-01-01 00:00:00").collect()}
    assert got == expected


def test_update_ads_equals_one_by_one(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    ads = {r.id: r.asDict() for r in spark.read.parquet(f"{base}/ads.parquet").collect()}
    log = duckdb.sql(
        f"SELECT DISTINCT seq, kind, path_id, body FROM '{base}/write_commands.parquet' "
        "WHERE kind = 'ads.update' ORDER BY seq"
    ).fetchall()
    import json

    fields = ["name", "type", "short_description", "description", "image_url", "seller_id",
              "location_distance", "status", "collection_id"]
    for seq, kind, path_id, body in log:
        reason, _, converted = rules.check(kind, path_id, body)
        if reason is not None or converted["path_ad_id"] not in ads:
            continue
        obj = json.loads(body)
        row = ads[converted["path_ad_id"]]
        for f in fields:
            row[f] = converted[f] if f in converted else obj[f]
    got = {r.id: r.asDict() for r in jobs.update_ads(spark, base).collect()}
    assert got.keys() == ads.keys()
    for i, row in ads.items():
        for f in fields:
            if isinstance(row[f], float):
                assert got[i][f] == pytest.approx(row[f]), (i, f)
            else:
                assert got[i][f] == row[f], (i, f)


INSERT_JOBS = {
    "ads.create": ("create_ads", "ads"),
    "offer.goods": ("create_goods_offers", "offers"),
    "offer.cash": ("create_cash_offers", "offers"),
    "offer.import": ("import_offers", "offers"),
    "ads.interaction": ("record_interactions", "user_activities"),
    "ads.heart": ("record_likes", "user_activities"),
}


def _expected_row(kind, obj, converted):
    """Stored values of an inserted row, by the documented rules."""
    def text(f):
        v = obj[f]
        return v if isinstance(v, str) else json.dumps(v)

    if kind == "ads.create":
        return {f: (converted[f] if f in converted else text(f)) for f in
                ["name", "type", "short_description", "description", "image_url", "seller_id",
                 "location_distance", "status", "collection_id"]}
    if kind in ("offer.goods", "offer.cash", "offer.import"):
        row = {"target_ads_id": converted["target_ads_id"], "owner_id": converted["owner_id"],
               "status": text("status")}
        row["type"] = {"offer.goods": "Goods", "offer.cash": "Cash"}.get(kind)
        row["source_ads_id"] = converted.get("source_ads_id") if kind == "offer.goods" else None
        row["price"] = converted.get("price") if kind == "offer.cash" else None
        if kind == "offer.import":
            row["created_date"] = converted["created_date"]
        return row
    return {"ads_id": converted["ads_id"], "user_id": converted["user_id"],
            "action_type": text("action_type") if kind == "ads.interaction" else "Like"}





@pytest.mark.parametrize("kind", sorted(INSERT_JOBS))
def test_inserted_values_follow_the_rules(spark, data_dir, kind):
    base = f"{data_dir}/sf0.01"
    job, table = INSERT_JOBS[kind]
    log = duckdb.sql(
        f"SELECT DISTINCT seq, path_id, body FROM '{base}/write_commands.parquet' WHERE kind = '{kind}'"
    ).fetchall()
    got = {r.seq: r.asDict() for r in getattr(jobs, job)(spark, base, now="2025-01-01 00:00:00").collect()}
    assert set(got) == {seq for seq, _, _ in log}
    stamp = __import__("datetime").datetime(2025, 1, 1)
    top = _max_id(base, table)
    for seq, path_id, body in log:
        reason, _, converted = rules.check(kind, path_id, body)
        row = got[seq]
        assert row["reason"] == reason
        if reason is not None:
            assert row["outcome"] == "rejected" and row["id"] is None
            continue
        assert row["outcome"] == "inserted" and row["id"] == top + seq
        for f, v in _expected_row(kind, rules.parse(body), converted).items():
            assert row[f] == (pytest.approx(v) if isinstance(v, float) else v), (seq, f)
        if kind != "offer.import":
            assert row["created_date"] == stamp
