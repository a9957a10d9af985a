"""Rows of one key together, from the sorted batches that a task receives."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

GROUP_ROWS = 1 << 20


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = GROUP_ROWS) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that split no group; the first column is the key, and batches are sorted by it."""
    held, size, wanted = [], 0, rows
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= wanted:
            table = pa.Table.from_batches(held)
            last = pc.sum(pc.equal(table.column(0), table.column(0)[-1])).as_py()
            if last < size:
                yield table.slice(0, size - last)
            held, size = table.slice(size - last).to_batches(), last
            wanted = max(rows, 2 * size)
    if size:
        yield pa.Table.from_batches(held)
