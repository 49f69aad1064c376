"""Words of whole Arrow text columns as 64-bit hashes, computed with NumPy inside Spark tasks.

Both word definitions cut at ASCII characters only, so they can be applied to the UTF-8 bytes:
every byte of a non-ASCII character is 0x80 or above. A word's hash depends on its bytes alone,
so hashes made by different tasks can be joined and counted. Two different words share a hash
with a chance of about 2**-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; bounds the temporary arrays of a task.
SLICE_BYTES = 2 << 20
#: Bytes hashed at once: small enough for the processor's cache.
_SEGMENT = 1 << 16

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_CODES = np.random.Generator(np.random.PCG64(20_240_607)).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_CODES[65:91] = _CODES[97:123]  # A-Z count as a-z


def _word_bytes(separators: Iterable[int]) -> np.ndarray:
    table = np.ones(256, bool)
    table[list(separators)] = False
    return table


#: Words are runs of anything but ASCII white space.
SPACED = _word_bytes([0x20, *range(0x09, 0x0E)])
#: Words are runs of ASCII letters, digits and non-ASCII characters.
ALNUM = _word_bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
ALNUM[65:91] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a bijection on 64-bit values)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, np.uint64(0xD6E8FEB86659FD93))
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_SEGMENT + 1)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte span: spans are sorted and don't overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + _SEGMENT, side="right"))
        if j == i:  # one word longer than a segment
            word = bytes(data[base : ends[i]]).translate(_LOWER)
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        part = data[base : ends[j - 1]]
        sums = np.empty(len(part) + 1, np.uint64)
        sums[0] = 0
        np.cumsum(_CODES[part] * _POWERS[: len(part)], out=sums[1:])
        first, last = starts[i:j] - base, ends[i:j] - base
        # the same word gets the same value wherever it stands
        out[i:j] = mix((sums[last] - sums[first]) * _POWERS[_SEGMENT - first])
        i = j
    return out


_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column end to end, and where each begins (one more entry than texts). Null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    begins = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    values = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return values[begins[0] : begins[-1]], begins - begins[0]


def word_spans(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The column's bytes, each word's start and end in them, and the index of each text's first word."""
    data, begins = text_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = word_bytes[data]
    edge = inside[1:] != inside[:-1]
    # words don't run on from one text into the next
    joined = begins[1:-1][inside[1:][begins[1:-1]] & inside[:-1][begins[1:-1]]] if len(begins) > 2 else begins[:0]
    joined = np.unique(joined)
    at = np.flatnonzero(edge)
    starts, ends = at[::2], at[1::2]
    if len(joined):
        starts, ends = np.sort(np.concatenate([starts, joined])), np.sort(np.concatenate([ends, joined]))
    return data, starts, ends, np.searchsorted(starts, begins)


def word_hashes(column: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a column, lower-cased, and the index of each text's first word."""
    data, starts, ends, first = word_spans(column, word_bytes)
    return span_hashes(data, starts, ends), first


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words, by the position of its first word."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, np.uint64(size))
    for k in range(size):
        out = out * _PRIME + words[k : k + n]
    return mix(out)


def owners(first: np.ndarray) -> np.ndarray:
    """For each word the index of its text."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def text_slices(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about SLICE_BYTES of text; a longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, begins = text_bytes(batch.column(text))
        i = 0
        while i < batch.num_rows:
            j = max(i + 1, int(np.searchsorted(begins, begins[i] + SLICE_BYTES, side="right")) - 1)
            yield batch.slice(i, j - i)
            i = j
