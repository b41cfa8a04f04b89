"""Vectorised hashing of the words of whole Arrow text columns.

Texts are read as UTF-8 bytes straight from the column's buffers. Every word
gets a 64-bit hash from one prefix sum over the bytes, so no Python object is
made per word. Work goes through runs of documents of half a megabyte; memory
follows the longest single text, not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed at once; a longer single text is hashed on its own.
RUN_BYTES = 1 << 19

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


#: One random-looking value per byte; capital ASCII letters share their small letter's.
_BYTES = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_FOLDED = _BYTES.copy()
_FOLDED[65:91] = _BYTES[97:123]

#: Bytes that separate words: blank, tab, line breaks, vertical tab, form feed.
WHITE = np.zeros(256, bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True

#: Bytes that separate words when punctuation counts as a gap too: all ASCII but letters and digits.
PUNCTUATION = np.zeros(256, bool)
PUNCTUATION[:128] = True
PUNCTUATION[48:58] = PUNCTUATION[65:91] = PUNCTUATION[97:123] = False


class Powers:
    """Powers of an odd number and of its inverse modulo 2**64."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n + 1:
            m = max(n + 1, RUN_BYTES + 1)
            base = int(_ODD)
            self.up, self.down = (
                np.cumprod(np.where(np.arange(m) > 0, np.uint64(b), np.uint64(1)), dtype=np.uint64)
                for b in (base, pow(base, -1, 1 << 64))
            )
        return self.up, self.down


_POWERS = Powers()


def byte_sums(data: np.ndarray, values: np.ndarray = _BYTES) -> tuple[np.ndarray, np.ndarray]:
    """(sums, down) such that ``(sums[j] - sums[i]) * down[i]`` depends only on
    the bytes from i to j, wherever they stand."""
    up, down = _POWERS.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return sums, down


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that what is made of them stays small too.
    Memory that a batch leaves free goes back to the machine, as workers live on between tasks."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        pa.default_memory_pool().release_unused()


def text_runs(column: pa.Array, run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of a text column; null is empty."""
    column = column.cast(pa.large_string())
    column = pc.fill_null(column, "") if column.null_count else column
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + run_bytes, "right")) - 1)
        end = min(end, n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """(starts, ends) of the words of a run of texts, as byte positions."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~gaps[data]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]  # a text's end also ends a word
    first[cut] = inside[1:-1][cut]
    last[cut - 1] = inside[1:-1][cut - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def hash_words(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, word offsets) of the words of a run of texts, ASCII case folded.

    ``offsets`` bound the texts within ``data``; text i has the words
    ``word_offsets[i]`` to ``word_offsets[i + 1]``."""
    starts, ends = find_words(data, offsets, gaps)
    sums, down = byte_sums(data, _FOLDED)
    return mix((sums[ends] - sums[starts]) * down[starts]), np.searchsorted(starts, offsets)


def shingles(words: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, owners) of all runs of ``n`` words within each text; a text of
    fewer words gives its whole sequence as one, a text without words none."""
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    count = max(0, len(words) - n + 1)
    runs = np.zeros(count, np.uint64)
    for i in range(n):
        runs = runs * _ODD + words[i : i + count]
    whole = owner[:count] == owner[n - 1 :] if count else np.zeros(0, bool)
    runs, owners = mix(runs[whole]), owner[:count][whole]
    short = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(short):
        extra = np.zeros(len(short), np.uint64)
        for i in range(n - 1):
            has = sizes[short] > i
            extra[has] = extra[has] * _ODD + words[bounds[short][has] + i]
        # The length goes in too, so that a short text never equals a full run.
        runs = np.concatenate([runs, mix(extra + sizes[short].astype(np.uint64) * np.uint64(0xA24BAED4963EE407))])
        owners = np.concatenate([owners, short])
    return runs, owners


def distinct_sets(hashes: np.ndarray, owners: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): each text's distinct hashes in ascending order."""
    order = np.argsort(hashes, kind="stable")
    order = order[np.argsort(owners[order], kind="stable")]
    h, o = hashes[order], owners[order]
    keep = np.ones(len(h), bool)
    keep[1:] = (h[1:] != h[:-1]) | (o[1:] != o[:-1])
    h, o = h[keep], o[keep]
    return h, np.searchsorted(o, np.arange(texts + 1))
