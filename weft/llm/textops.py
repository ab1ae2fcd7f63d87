"""Word and shingle arithmetic on Arrow text columns, vectorised with numpy.

A word is a run of bytes other than space and ``\\t \\n \\v \\f \\r``.  All of
those separators are single ASCII bytes, so words can be cut on the UTF-8
bytes of many documents at once.  Hashes are 64 bits wide and depend only on
the words, never on the batch, so they agree between tasks and runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
SLICE_BYTES = 2 << 20

_ODD = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (an invertible map)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))
LOWER_CODE = BYTE_CODE.copy()
LOWER_CODE[65:91] = BYTE_CODE[97:123]

_powers: dict[str, np.ndarray] = {}


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd multiplier and of its inverse mod 2^64.

    They are kept for the next text, in tables that grow with the longest one
    so far, as every Python worker holds its own.
    """
    if len(_powers.get("up", ())) < n:
        size = max(n + n // 4, 1 << 16)
        for name, base in (("up", _ODD), ("down", pow(_ODD, -1, 1 << 64))):
            out = np.full(size, base, np.uint64)
            out[0] = 1
            _powers[name] = np.multiply.accumulate(out)
    return _powers["up"][:n], _powers["down"][:n]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each part holds about ``limit`` bytes of text (one
    longer document stays whole), which bounds the numpy arrays made from it."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column laid end to end, and each row's
    bounds in them; a null is an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def prefix_hash(data: np.ndarray, code: np.ndarray = BYTE_CODE) -> np.ndarray:
    """Running polynomial hash; :func:`span_hash` takes any span's hash from it."""
    up, _ = powers(len(data) + 1)
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(code[data] * up[:-1], out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each ``[start, end)``; equal bytes hash equally."""
    _, down = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start])


def words(data: np.ndarray, bounds: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and each document's bounds in them.

    ``between`` marks the byte values that separate words.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(bounds), np.int64)
    inside = ~between[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return start, end, np.searchsorted(start, bounds)


def shingles(word_hash: np.ndarray, word_bounds: np.ndarray,
             size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, in text order, and each
    document's bounds in them.

    A document with fewer words has one shingle, its whole word sequence; one
    without words has none.
    """
    n = np.diff(word_bounds)
    counts = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    out_bounds = np.concatenate([[0], np.cumsum(counts)])
    doc = np.repeat(np.arange(len(n)), counts)
    at = np.arange(out_bounds[-1]) - out_bounds[doc] + word_bounds[doc]
    length = np.minimum(n, size)[doc]
    padded = np.concatenate([word_hash, np.zeros(size, np.uint64)])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        salt = np.uint64((_ODD * (2 * k + 3)) & _MASK)
        part = padded[at + k] * salt
        if len(n) and n.min() < size:
            part[length <= k] = k + 1
        out += part
        out ^= out >> np.uint64(29)
    return mix(out), out_bounds


def shingle_sets(column: pa.Array, lower: bool = False,
                 size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each document's distinct shingle hashes, sorted."""
    data, bounds = text_bytes(column)
    start, end, word_bounds = words(data, bounds)
    code = LOWER_CODE if lower else BYTE_CODE
    hashes, at = shingles(span_hash(prefix_hash(data, code), start, end), word_bounds, size)
    for a, b in zip(at[:-1], at[1:], strict=True):
        yield np.unique(hashes[a:b])


def window_minima(values: np.ndarray, bounds: np.ndarray, width: int, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowest value of every window of ``width`` values, by runs of windows.

    Windows start at every position from which ``span`` positions lie inside
    one document of ``bounds``.  Returns the place of the lowest value (the
    first, between equals) and the first and last start it stands for.  Values
    are compared by their upper 28 bits.
    """
    none = np.zeros(0, np.int64)
    if len(values) < width:
        return none, none, none
    place = np.uint64((1 << 36) - 1)
    lowest = (values & ~place) | np.arange(len(values), dtype=np.uint64)
    done = 1
    while done < width:
        step = min(done, width - done)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        done += step
    inside = np.zeros(bounds[-1] + 1, np.int32)
    long = np.diff(bounds) >= span
    np.add.at(inside, bounds[:-1][long], 1)
    np.add.at(inside, bounds[1:][long] - span + 1, -1)
    start = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(start):
        return none, none, none
    at = (lowest[start] & place).astype(np.int64)
    new = np.flatnonzero(np.diff(at, prepend=-1))
    return at[new], start[new], start[np.append(new[1:], len(start)) - 1]
