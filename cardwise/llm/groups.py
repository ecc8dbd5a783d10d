"""Whole groups out of a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, most: int = 20_000) -> Iterator[pa.Table]:
    """Cut a stream sorted by key into tables of whole groups, of about ``most`` rows or one group."""
    waiting, n = [], 0
    for batch in batches:
        waiting.append(batch)
        n += len(batch)
        if n < most:
            continue
        table = pa.Table.from_batches(waiting).combine_chunks()
        keys = table.column(key).to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
        waiting, n = table.slice(cut).to_batches(), len(table) - cut
    if n:
        yield pa.Table.from_batches(waiting).combine_chunks()


def runs(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """(values of the keys, rows) for every run of neighbouring rows that agree on them; batches also end a run."""
    for batch in batches:
        values = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(max(len(batch) - 1, 0), bool)
        for v in values:
            changes |= v[1:] != v[:-1]
        cuts = np.flatnonzero(changes) + 1
        for lo, hi in zip([0, *cuts], [*cuts, len(batch)]):
            if hi > lo:
                yield tuple(v[lo] for v in values), batch.slice(lo, hi - lo)
