"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa


def in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    """Gather row tuples into record batches of at most ``size`` rows."""
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, type=f.type) for c, f in zip(zip(*held), schema)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == size:
            yield batch()
            held = []
    if held:
        yield batch()


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches as tuples of Python values."""
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns))
