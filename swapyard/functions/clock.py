"""The batch time stamped on inserted rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def resolve_now(now: dt.datetime | str | None = None) -> dt.datetime:
    """``now`` as a naive UTC datetime at second precision; the current time when None.

    A write job reads the clock once, so every row it inserts and reports carries the same
    time however often Spark evaluates the plan.
    """
    if now is None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    elif isinstance(now, str):
        now = dt.datetime.fromisoformat(now)
    if now.tzinfo is not None:
        now = now.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return now.replace(microsecond=0)


def timestamp_literal(now: dt.datetime) -> Column:
    """A timestamp_ntz literal, built from text so no session time zone is involved."""
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
