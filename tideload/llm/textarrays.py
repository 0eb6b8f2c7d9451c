"""Texts of an Arrow batch as flat NumPy arrays: bytes, words and hashes.

A string column holds all its texts in one buffer.  The functions here work on
that buffer, so a step over millions of words is a few array operations and no
Python loop over texts.  Positions are byte positions in the buffer, word
numbers count over the whole buffer, and texts are marked by their bounds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard

# An odd multiplier, its inverse modulo 2**64, and one random 64-bit value per
# byte.  A string's hash is the sum of value[byte] * MULTIPLIER**position.
MULTIPLIER = 0x9E3779B97F4A7C15
INVERSE = pow(MULTIPLIER, -1, 2**64)
BYTE_VALUES = np.random.default_rng(20240131).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: ASCII white space: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Letters, digits and every byte of a non-ASCII character.
ALPHANUMERIC = np.array([48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123 or b >= 128 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b < 91 else b for b in range(256)], dtype=np.uint8)

CHUNK_BYTES = 2 << 20


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the ``len(texts) + 1`` bounds between them; a null text is empty."""
    texts = pa.array(texts.fill_null(""), type=pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batch with about ``limit`` bytes of text each (a longer text is a slice of its own)."""
    if not batch.num_rows:
        return
    bounds = flat(batch.column(text))[1]
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(n, MULTIPLIER, np.uint64), np.full(n, INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


@lru_cache(maxsize=1)
def _slice_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(CHUNK_BYTES + 1)


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """MULTIPLIER and INVERSE to the powers 0 .. n-1 at least.

    A process keeps one table, which serves every slice of :func:`chunks`.  A
    longer text gets a table of its own that goes with it.
    """
    return _slice_powers() if n <= CHUNK_BYTES + 1 else _powers(n)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values, so that ranges and remainders of hashes are even."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def running_hash(values: np.ndarray) -> np.ndarray:
    """``len(values) + 1`` running sums, from which :func:`span_hash` has the hash of any span at once."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values) + 1)[0][: len(values)], out=out[1:])
    return out


def span_hash(running: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans ``starts .. ends``; equal spans have equal hashes wherever they stand."""
    return mix((running[ends] - running[starts]) * powers(len(running))[1][starts])


def words(data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it (with the total at the end).

    ``in_word`` says for each byte value whether it belongs to a word.  Words never cross texts.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    inner = bounds[(bounds > 0) & (bounds < len(data))]
    starts[inner] |= inside[inner + 1]
    ends[inner - 1] |= inside[inner]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return span_hash(running_hash(BYTE_VALUES[data]), starts, ends)


def owner(counts_before: np.ndarray) -> np.ndarray:
    """For each item the number of the text it belongs to."""
    return np.repeat(np.arange(len(counts_before) - 1), np.diff(counts_before))


def window_hashes(hashes: np.ndarray, before: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First item and hash of every run of ``size`` items within one text."""
    starts = np.arange(max(0, len(hashes) - size + 1))
    starts = starts[before[1:][owner(before)[: len(starts)]] - starts >= size] if len(starts) else starts
    return starts, span_hash(running_hash(hashes), starts, starts + size)


def lists(values: np.ndarray, before: np.ndarray, kind: pa.DataType | None = None) -> pa.ListArray:
    """A list column from flat values and the number of values before each row."""
    return pa.ListArray.from_arrays(pa.array(before, pa.int32()), pa.array(values, kind))


def packed(*columns: np.ndarray) -> bytes:
    """Columns of whole numbers as one compressed value.

    Neighbours' differences are kept, their first bytes together, then their
    second bytes and so on, so that ascending and small numbers take little room.
    """
    parts = [np.array([len(c) for c in columns], np.int64).tobytes()]
    for c in columns:
        step = np.diff(c, prepend=c.dtype.type(0))
        parts.append(step.view(np.uint8).reshape(len(c), c.itemsize).T.tobytes())
    return zstandard.ZstdCompressor(level=1).compress(b"".join(parts))


def unpacked(value: bytes, *types: type) -> list[np.ndarray]:
    """The columns given to :func:`packed`, which had these types."""
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(value), np.uint8)
    at, out = 8 * len(types), []
    for n, kind in zip(data[:at].view(np.int64).tolist(), types):
        width = np.dtype(kind).itemsize
        step = np.frombuffer(data[at : at + n * width].reshape(width, n).T.tobytes(), kind)
        out.append(np.cumsum(step, dtype=kind))
        at += n * width
    return out


def runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


def positions(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions ``start[i] .. start[i] + length[i]`` of all i, one after another."""
    return np.repeat(start - (np.cumsum(length) - length), length) + np.arange(length.sum())


def smallest_owner(keys: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each item the smallest owner among the items with an equal key (64-bit hashes)."""
    if not len(keys):
        return owners
    shift = np.uint64(len(keys).bit_length())
    packed = np.sort(keys >> shift << shift | np.arange(len(keys), dtype=np.uint64))  # sorts faster than an argsort
    order = (packed & ((np.uint64(1) << shift) - np.uint64(1))).view(np.int64)
    in_order = keys[order]
    # Keys that differ only in the low bits may be mixed up within a group; these few are sorted fully.
    if ((in_order[1:] != in_order[:-1]) & (packed[1:] >> shift == packed[:-1] >> shift)).any():
        order = np.argsort(keys, kind="stable")
        in_order = keys[order]
    first = np.flatnonzero(np.concatenate(([True], in_order[1:] != in_order[:-1])))
    least = np.minimum.reduceat(owners[order], first)
    out = np.empty_like(owners)
    out[order] = np.repeat(least, np.diff(np.concatenate((first, [len(keys)]))))
    return out


def anchors(hashes: np.ndarray, span: int) -> np.ndarray:
    """For every stretch of ``span`` hashes the position of its smallest, the first of equals.

    Equal stretches choose the same place wherever they stand (winnowing).
    """
    bits = np.uint64(len(hashes).bit_length())
    least = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < span:  # doubling: a minimum over 2 w is one over two stretches of w
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return (least & ((np.uint64(1) << bits) - np.uint64(1))).view(np.int64)
