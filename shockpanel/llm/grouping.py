"""Groups of adjacent rows in Arrow batches that Spark has partitioned and sorted by their key."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups with the rows at which a group begins (and the number of rows).

    The first ``keys`` columns form the key. A group that may go on in the next batch waits for it,
    so no more than a batch and one group are held.
    """
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(keys)]
        begins = np.zeros(batch.num_rows, dtype=bool)
        for column in columns:
            begins[1:] |= column[1:] != column[:-1]
        begins[0] = last is None or tuple(c[0] for c in columns) != last
        last = tuple(c[-1] for c in columns)
        cuts = np.flatnonzero(begins)
        if not len(cuts):
            held.append(batch)
            continue
        waiting = sum(b.num_rows for b in held)
        if waiting + cuts[-1] > 0:
            bounds = cuts + waiting if cuts[0] == 0 and not waiting else np.concatenate([[0], cuts + waiting])
            yield pa.Table.from_batches([*held, batch.slice(0, int(cuts[-1]))]), bounds
        held = [batch.slice(int(cuts[-1]))]
    if held:
        yield pa.Table.from_batches(held), np.array([0, sum(b.num_rows for b in held)])
