"""Vectorised word hashing over Arrow string columns, shared by the text operators.

A batch of texts is one flat byte buffer with offsets.  The functions here find
the words of all texts of a block at once and give each word a 64-bit hash, so
no Python code runs per word.  Blocks are cut by bytes, so memory stays bounded
whatever the lengths of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit (splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> np.ndarray:
    """``_PRIME ** k`` for ``k < n``, modulo 2**64."""
    out = np.full(n, _PRIME, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def byte_table(separators: bytes) -> np.ndarray:
    """A random 64-bit value for each byte: equal for A-Z and a-z, 0 for separators."""
    table = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
    table[65:91] = table[97:123]
    table[np.frombuffer(separators, np.uint8)] = 0
    return table


#: Words end at ASCII white space only.
SPACE_WORDS = byte_table(b"\x20\x09\x0a\x0b\x0c\x0d")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
LETTER_WORDS = byte_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first, last, bytes, offsets)`` of runs of texts of about ``BLOCK_BYTES`` each."""
    data, at = flat(column)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + BLOCK_BYTES, "right")) - 1)
        yield i, j, data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def words(data: np.ndarray, at: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the index of each text's first word (with the total at the end)."""
    value = table[data]
    inside = np.flatnonzero(value)
    if not len(inside):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    opens = np.zeros(len(data) + 1, bool)
    opens[at] = True
    first = opens[inside]
    first[0] = True
    first[1:] |= np.diff(inside) > 1
    starts = np.flatnonzero(first)
    lengths = np.diff(starts, append=len(inside))
    place = np.arange(len(inside)) - np.repeat(starts, lengths)
    hashes = mix(np.add.reduceat(value[inside] * powers(int(lengths.max()))[place], starts))
    return hashes, np.searchsorted(inside[starts], at)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``size`` words in a row.

    A text of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    weight = powers(size + 1)[1:]
    n = len(hashes) - size + 1
    rolled = np.zeros(max(n, 0), np.uint64)
    for k in range(size if n > 0 else 0):
        rolled += hashes[k:k + n] * weight[k]
    rolled = mix(rolled)
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            found = np.sort(rolled[a:b - size + 1])
            out.append(found[np.append(True, found[1:] != found[:-1])])
        elif b > a:
            out.append(mix(np.array([(hashes[a:b] * weight[:b - a]).sum() + np.uint64(b - a)], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
