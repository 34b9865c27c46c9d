"""A hand-made marketplace small enough to state every expected answer by hand.

All names and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from swapyard import schemas
from swapyard.sources.tables import Market


def day(text: str | None):
    return None if text is None else dt.datetime.fromisoformat(text)


def market(spark: SparkSession) -> Market:
    collections = [
        (1, "Books", "i/1.png", day("2024-01-01")),
        (2, "Bikes", "i/2.png", day("2024-01-02")),
        (3, "Empty", "i/3.png", None),
    ]
    users = [(1, "An", "Seller", day("2023-01-01")), (2, "Binh", "Buyer", day("2023-01-01")),
             (3, "Chi", "Buyer", day("2023-01-01"))]

    def ad(i, coll, name, images, seller, status, created):
        return (i, coll, name, "Sell", "short", "desc", images, seller, 1.0, status, day(created))

    ads = [
        ad(10, 1, "Atlas", "a.jpg,b.jpg", 1, "Active", "2024-02-01"),
        ad(11, 1, "Novel", "", 1, "Active", "2024-02-02"),
        ad(12, 1, "Comic", None, 2, "Active", "2024-02-02"),
        ad(13, 1, "Diary", "x.jpg,, y.jpg", 1, "Draft", "2024-02-04"),
        ad(14, 2, "Racer", "r.jpg", 99, "Active", "2024-02-05"),
        ad(15, 77, "Lamp", "l.jpg", 1, "Active", "2024-02-06"),
    ]
    import decimal

    offers = [
        (100, "Goods", 12, 10, 2, None, "New", day("2024-03-01")),
        (101, "Cash", None, 10, 3, decimal.Decimal("50.00"), "Rejected", day("2024-03-01")),
        (102, "Cash", None, 13, 99, decimal.Decimal("5.50"), "New", day("2024-03-01")),
    ]
    activities = [(1000, 10, 2, "Like", day("2024-04-01")), (1001, 10, 2, "Like", day("2024-04-01")),
                  (1002, 13, 2, "Skip", day("2024-04-01"))]
    return Market(
        collections=spark.createDataFrame(collections, schemas.COLLECTIONS),
        users=spark.createDataFrame(users, schemas.USERS),
        ads=spark.createDataFrame(ads, schemas.ADS),
        offers=spark.createDataFrame(offers, schemas.OFFERS),
        user_activities=spark.createDataFrame(activities, schemas.USER_ACTIVITIES),
    )


def requests(spark: SparkSession, rows):
    """Requests from (request_id, route, collection_id, ads_id, seller_id, current_index)."""
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], 2, day("2025-07-01")) for r in rows]
    return spark.createDataFrame(full, schemas.VIEW_REQUESTS)


def commands(spark: SparkSession, rows):
    """Commands from (seq, kind, path_id, body)."""
    full = [(s, k, p, b, day("2025-07-01")) for s, k, p, b in rows]
    return spark.createDataFrame(full, schemas.WRITE_COMMANDS)
