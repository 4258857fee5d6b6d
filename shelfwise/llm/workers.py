"""Helpers for functions that run in Python workers: bounded memory for results and for batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa

#: Results remembered by a function, and texts held as Python values at once.
CACHE_ENTRIES, TEXTS = 300_000, 200


class Remembered(dict):
    """Results of a function by argument, forgotten all at once when there are too many."""

    def __init__(self, function: Callable, longest: int | None = None, entries: int = CACHE_ENTRIES):
        super().__init__()
        self.function, self.longest, self.entries = function, longest, entries

    def __missing__(self, key):
        value = self.function(key)
        if self.longest is None or len(key) <= self.longest:
            if len(self) >= self.entries:
                self.clear()
            self[key] = value
        return value


def in_parts(column: pa.Array, function: Callable, kind: pa.DataType) -> pa.Array:
    """A function of each value of a column, over some ``TEXTS`` Python values at a time."""
    parts = [pa.array(map(function, column.slice(at, TEXTS).to_pylist()), kind) for at in range(0, len(column), TEXTS)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


def few_rows(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.slice(at, rows)
