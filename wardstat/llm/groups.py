"""Streams of whole groups inside a partition that is sorted by the group's key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int = 20_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with the groups' edges, from batches sorted by the integer column ``key``.

    A table closes at the first group end after ``most`` rows, so memory is bounded by the largest group.
    """
    held: list[pa.RecordBatch] = []
    rows = 0

    def closed(last: bool) -> tuple[pa.Table | None, np.ndarray, list[pa.RecordBatch]]:
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
        if not last:
            edges = edges[:-1]
        rest = table.slice(int(edges[-1])).combine_chunks().to_batches()
        return (table.slice(0, int(edges[-1])), edges, rest) if edges[-1] else (None, edges, rest)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= most:
            table, edges, held = closed(last=False)
            rows = 0
            if table is not None:
                yield table, edges
    if held:
        table, edges, _ = closed(last=True)
        if table is not None:
            yield table, edges
