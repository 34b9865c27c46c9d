"""The write log as a stream: continuous inserts, updates and the whole log.

New ids are ``base + seq`` with ``base`` the table's largest id when the stream first starts. It is
kept with the stream's output, so a later start goes on with the same numbers even if the table has
grown. Updates are kept as a change table; the current table is the snapshot with, per row, the
valid change of largest ``seq`` applied, whichever micro-batch brought it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from swapyard.operators import validation, writes
from swapyard.schemas import TABLES
from swapyard.sources.commands import parse_bodies
from swapyard.sources.storage import write_once
from swapyard.streaming.io import run_available, write_batch

UPDATE_KEYS = {"ads.update": "path_ad_id", "offer.status": "offer_id"}
UPDATE_FIELDS = {"ads.update": validation.AD_FIELDS, "offer.status": ["status"]}


def write_time() -> Column:
    """The wall-clock time of the micro-batch as a UTC timestamp_ntz."""
    return F.date_trunc("second", F.convert_timezone(None, F.lit("UTC"), F.localtimestamp()))


def largest_id(table: DataFrame, output: str, name: str) -> Column:
    """The table's largest id, 0 when empty, as it was when the stream first started."""
    kept = write_once(table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("id")), f"{output}/largest-ids/{name}")
    return F.lit(table.sparkSession.read.parquet(kept).first().id).cast("bigint")


def distinct_stream(commands: DataFrame, kinds: Sequence[str] | None) -> DataFrame:
    rows = commands if kinds is None else commands.where(F.col("kind").isin(list(kinds)))
    return rows.dropDuplicates(["seq"])


def _stage(batch: DataFrame, output: str, batch_id: int) -> DataFrame:
    path = write_batch(validation.assess(parse_bodies(batch)), output, "commands", batch_id)
    return batch.sparkSession.read.parquet(path)


def ingest(commands: DataFrame, kinds: list[str], table: DataFrame, output: str,
           checkpoint: str) -> StreamingQuery:
    """Continuously check insert commands of ``kinds`` and append the valid ones.

    Writes per micro-batch: ``outcomes`` (one row per command), the table's new rows under
    ``<output>/<table>`` and refused commands under ``rejected``.
    """
    table_name = writes.TABLE_OF_KIND[kinds[0]]
    base = largest_id(table, output, table_name)
    columns = [f.name for f in TABLES[table_name].fields]

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = _stage(batch, output, batch_id)
        outcomes = writes.insert_outcomes(staged, kinds, None, write_time(), base=base)
        path = write_batch(outcomes, output, "outcomes", batch_id)
        written = batch.sparkSession.read.parquet(path)
        write_batch(written.where(F.col("outcome") == "inserted").select(*columns),
                    output, table_name, batch_id)
        write_batch(validation.rejections(staged), output, "rejected", batch_id)

    return run_available(distinct_stream(commands, kinds), handle, checkpoint)


def stream_updates(commands: DataFrame, kind: str, output: str, checkpoint: str) -> StreamingQuery:
    """Continuously check update commands of ``kind`` into a change table.

    Valid commands go to ``<output>/changes`` (seq, kind, reason, key and new fields);
    refused ones to ``rejected``. :func:`current_table` applies the changes.
    """
    key = UPDATE_KEYS[kind]

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = _stage(batch, output, batch_id)
        changes = staged.where(F.col("reason").isNull()).select(
            "seq", "kind", "reason", key, *UPDATE_FIELDS[kind]
        )
        write_batch(changes, output, "changes", batch_id)
        write_batch(validation.rejections(staged), output, "rejected", batch_id)

    return run_available(distinct_stream(commands, [kind]), handle, checkpoint)


def current_table(snapshot: DataFrame, changes: DataFrame, kind: str) -> DataFrame:
    """The snapshot with each row's valid change of largest seq applied."""
    if kind == "ads.update":
        return writes.update_ads(snapshot, changes)
    return writes.update_offer_status(snapshot, changes)


def stream_log(commands: DataFrame, ads: DataFrame, offers: DataFrame, activities: DataFrame,
               output: str, checkpoint: str) -> StreamingQuery:
    """Continuously apply the whole write log, one outcome per command.

    Per micro-batch: ``outcomes``; new rows under ``ads``, ``offers`` and
    ``user_activities``; valid updates that name an existing row under ``ads-changes`` and
    ``offers-changes``; and refused commands under ``rejected``. Updates match the starting snapshot only.
    """
    tables = {"ads": ads, "offers": offers, "user_activities": activities}
    bases = {name: largest_id(t, output, name) for name, t in tables.items()}
    kinds_of = {
        name: [k for k in writes.INSERT_KINDS if writes.TABLE_OF_KIND[k] == name] for name in tables
    }

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged = _stage(batch, output, batch_id)
        now = write_time()
        inserted = {
            name: writes.insert_outcomes(staged, kinds_of[name], None, now, base=bases[name])
            for name in tables
        }
        parts = [
            inserted[name].select(
                "seq", "kind", "outcome", "reason", F.lit(name).alias("table_name"),
                F.col("id").alias("row_id"),
            )
            for name in tables
        ]
        parts.append(writes.update_outcomes(staged, "ads.update", "path_ad_id", ads))
        parts.append(writes.update_outcomes(staged, "offer.status", "offer_id", offers))
        outcomes = parts[0]
        for p in parts[1:]:
            outcomes = outcomes.unionByName(p)
        out_path = write_batch(outcomes, output, "outcomes", batch_id)
        updated = spark.read.parquet(out_path).where(F.col("outcome") == "updated").select("seq")
        for name in tables:
            columns = [f.name for f in TABLES[name].fields]
            write_batch(inserted[name].where(F.col("outcome") == "inserted").select(*columns),
                        output, name, batch_id)
        changes = staged.join(updated, "seq", "left_semi")
        for kind, key in UPDATE_KEYS.items():
            write_batch(changes.where(F.col("kind") == kind).select("seq", "kind", "reason", key, *UPDATE_FIELDS[kind]),
                        output, f"{writes.TABLE_OF_KIND[kind]}-changes", batch_id)
        write_batch(validation.rejections(staged), output, "rejected", batch_id)

    return run_available(distinct_stream(commands, None), handle, checkpoint)
