"""Fuzzy fingerprints of texts: chunks cut by content, compared by edit distance.

A chunk ends where a rolling hash over seven bytes is largest between half and
one and a half times the chunk size, so an edit only moves the cuts near it, and
repetitive texts are cut as evenly as others. Each chunk becomes one letter of
the signature. The chunk size follows the text's length in powers of two; a
fingerprint holds the signature for that size and for the double, so texts of up
to twice the length can be compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.deploy import ship_package
from crashlens.llm.words import byte_sums, mix, small_batches, text_runs

#: Bytes that decide on a cut.
WINDOW = 7
#: A text is at most so many chunk sizes long; its signature has about as many letters.
CHUNKS = 48
#: Signatures are only alike if they share a run of so many letters.
COMMON = 4

_ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def fingerprints(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    """``size:signature:signature at double size`` of each text of a run."""
    sizes = np.diff(offsets)
    sums, down = byte_sums(data)
    end = np.arange(WINDOW, len(data) + 1)
    rolling = np.zeros(len(data), np.uint64)  # by the window's last byte
    if len(end):
        rolling[WINDOW - 1 :] = mix((sums[end] - sums[end - WINDOW]) * down[end - WINDOW])
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    rolling[np.arange(len(data)) - offsets[:-1][owner] < WINDOW - 1] = 0  # windows of one text only
    level = np.maximum(1, np.ceil(np.log2(np.maximum(sizes, 1) / CHUNKS))).astype(np.int64)
    signatures = [_signatures(_chunk_ends(rolling, offsets, more), offsets, sums, down) for more in (level, level + 1)]
    return [f"{1 << bits}:{short}:{long}" for bits, short, long in zip(level.tolist(), *signatures, strict=True)]


def _chunk_ends(rolling: np.ndarray, offsets: np.ndarray, level: np.ndarray) -> np.ndarray:
    """Where the chunks of all texts end; empty texts have none."""
    ends = [np.zeros(0, np.int64)]
    filled = np.diff(offsets) > 0
    for bits in np.unique(level[filled]).tolist():
        own = filled & (level == bits)
        at, stop = offsets[:-1][own], offsets[1:][own]
        least, most = (1 << bits) // 2, 3 * (1 << bits) // 2
        while len(at):
            far = stop - at > most
            ends.append(stop[~far])
            at, stop = at[far], stop[far]
            at = at + least + rolling[at[:, None] + np.arange(least - 1, most)].argmax(1)
            ends.append(at)
    return np.sort(np.concatenate(ends))


def _signatures(ends: np.ndarray, offsets: np.ndarray, sums: np.ndarray, down: np.ndarray) -> list[str]:
    """One letter per chunk, for each text."""
    starts = np.concatenate([[0], ends[:-1]])[: len(ends)]
    letters = _ALPHABET[(mix((sums[ends] - sums[starts]) * down[starts]) >> np.uint64(58)).astype(int)].tobytes().decode()
    bounds = np.searchsorted(ends, offsets, "right").tolist()
    return [letters[a:b] for a, b in zip(bounds, bounds[1:])]


def common_length(a: str, b: str) -> int:
    """Length of the longest common subsequence, with one bit per letter of ``a``."""
    places: dict[str, int] = {}
    for i, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << i
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & places.get(x, 0)
        row = (row + hit | row - hit) & full
    return len(a) - row.bit_count()


def signature_likeness(a: str, b: str) -> float:
    """1 - insertions and deletions / letters, or 0 without a common run."""
    if a == b:
        return 1.0
    run = min(COMMON, len(a), len(b))
    runs = {a[i : i + run] for i in range(len(a) - run + 1)}
    if not run or not any(b[i : i + run] in runs for i in range(len(b) - run + 1)):
        return 0.0
    return 2 * common_length(a, b) / (len(a) + len(b))


def likeness(a: str | None, b: str | None) -> float | None:
    """How alike two fingerprints are, from 0 to 1; null if either is null."""
    if a is None or b is None:
        return None
    if a == b:
        return 1.0
    (size_a, *sig_a), (size_b, *sig_b) = a.split(":"), b.split(":")
    pairs = {1: zip(sig_a, sig_b), 2: [(sig_a[0], sig_b[1])], 0.5: [(sig_a[1], sig_b[0])]}.get(int(size_a) / int(size_b), ())
    return max((signature_likeness(x, y) for x, y in pairs if x and y), default=0.0)


def add_fingerprints(rows: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``rows`` with each text column of ``texts`` replaced by its fingerprint,
    under the name it maps to. Null counts as the empty text, whose fingerprint
    has no letters. Texts never leave their partition."""
    ship_package(rows.sparkSession)
    kept = [c for c in rows.columns if c not in texts]
    schema = rows.select(*kept, *(F.col(c).cast("string").alias(n) for c, n in texts.items())).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [
                [x for _, data, offsets in text_runs(batch[c]) for x in fingerprints(data, offsets)] for c in texts
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in kept), *(pa.array(x, pa.string()) for x in found)], [*kept, *texts.values()]
            )

    return rows.select(*kept, *texts).mapInArrow(run, schema)


@F.arrow_udf(T.DoubleType())
def compare_fingerprints(a: pa.Array, b: pa.Array) -> pa.Array:
    """Likeness of two fingerprint columns, from 0 to 1."""
    return pa.array([likeness(x, y) for x, y in zip(a.to_pylist(), b.to_pylist(), strict=True)], pa.float64())
