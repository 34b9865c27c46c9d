"""Helpers for operators whose work inside a task runs on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text handled together inside a task.
SLICE_BYTES = 4 << 20


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of each text; null counts as empty."""
    return pc.fill_null(column, "").cast(pa.large_binary()).to_pylist()


def texts(column: pa.Array) -> list[str]:
    """Each text as a string; null counts as empty."""
    return pc.fill_null(column, "").to_pylist()


def slices(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about ``size`` bytes of text, or one row.

    Memory then follows the longest single text rather than the number of rows in a batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start = held = 0
        for i, more in enumerate(sizes):
            if i > start and held + more > size:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += more
        if start < batch.num_rows:
            yield batch.slice(start)


def arrow_schema(ddl: str) -> pa.Schema:
    """Arrow schema of a Spark schema string."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Rows as one record batch; an empty list gives an empty batch."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)
