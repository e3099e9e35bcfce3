"""Chunks: bounded runs of texts that a task handles at once, and their questions to the whole corpus.

Operators that weigh every occurrence by a corpus-wide count would otherwise
shuffle one row per occurrence.  Instead each chunk asks once for every distinct
key it holds.  A key then occurs at most once per chunk, so even one that is in
every text is a vanishing share of the rows, and an answer is never larger than
its chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spikewatch.llm.hashing import flat

CHUNK_BYTES = 1 << 20


def runs(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` of runs of whole texts of about ``size`` bytes each, A-Z lower-cased."""
    data, at = flat(column)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(at, at[i] + size, "right")) - 1)
        part = data[at[i]:at[j]]
        yield i, j, part + ((part >= 65) & (part <= 90)).astype(np.uint8) * np.uint8(32), at[i:j + 1] - at[i]
        i = j


def chunk_numbers() -> Iterator[int]:
    """Numbers that no other task of the job gives: the partition in the upper bits."""
    number = TaskContext.get().partitionId() << 33
    while True:
        yield number
        number += 1


def rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A batch of a schema in which the columns not given are null.  Small rows keep columnar readers small, too."""
    n = len(next(iter(columns.values())))
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) if isinstance(columns.get(f.name), (np.ndarray, list))
                                       else columns[f.name].cast(f.type) if f.name in columns else pa.nulls(n, f.type)
                                       for f in schema], schema=schema)


def with_answers(own: DataFrame, known: DataFrame, run: Callable[[pa.Table, pa.Table], pa.Table], schema) -> DataFrame:
    """``run`` for each chunk of ``own`` with the answers to it, both tables with a column ``chunk``."""
    return own.groupBy("chunk").cogroup(known.withColumnRenamed("chunk", "of").groupBy("of")).applyInArrow(run, schema)


def answered(table: pa.Table, key: str, *values: str) -> tuple[np.ndarray, ...]:
    """The rows of one chunk's answer that have this key, as arrays in its order."""
    table = table.filter(pc.is_valid(table.column(key)))
    order = np.argsort(table.column(key).to_numpy(), kind="stable")
    return tuple(table.column(c).to_numpy()[order] for c in (key, *values))


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and their counts, from several of the same."""
    keys, place = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([n for _, n in parts]), len(keys)).astype(np.int64)


def distinct(keys: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys (below 2**63) in order, and how many of each are marked."""
    both = np.sort(keys.astype(np.uint64) << np.uint64(1) | marks.astype(np.uint64))
    key = both >> np.uint64(1)
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    marked = np.add.reduceat((both & np.uint64(1)).astype(np.int64), first) if len(key) else np.zeros(0, np.int64)
    return key[first].astype(np.int64), marked
