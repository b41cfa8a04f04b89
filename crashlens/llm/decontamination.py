"""Finds benchmark items inside documents.

A window of an item's length slides over every text. Windows are fingerprinted
with SimHash over their five-word shingles; blocks of the fingerprints' bits
index the items, so that every item within the radius is found. The weighted
shingles of window and item are then compared exactly. Windows without any
shingle of the item have similarity 0 and are not fingerprinted.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from crashlens.deploy import ship_package
from crashlens.llm.words import PUNCTUATION, hash_words, shingles, small_batches, text_runs
from crashlens.sources.tables import read_table

#: Words of a shingle.
WORDS = 5
#: Fingerprints of windows at similarity 0.8 differ in 13 of 64 bits on average (standard deviation 3).
RADIUS = 24
#: Blocks of eight bits; within the radius, some block differs in at most RADIUS // 8 bits.
BLOCKS = 8
#: Characters of benchmark items that one pass over the documents looks for.
PASS_CHARS = 4_000_000
#: Windows that are fingerprinted at once, or as many as the item has words if that is more.
STEP = 16_384

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1)


def simhashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """[windows, 8] fingerprint bytes of the windows of ``size`` shingles at ``starts``.

    A shingle counts as often as it occurs."""
    signs = np.unpackbits(hashes[:, None].view(np.uint8), axis=1).astype(np.int32) * 2 - 1
    sums = np.vstack([np.zeros((1, 64), np.int32), np.cumsum(signs, axis=0, dtype=np.int32)])
    return np.packbits(sums[starts + size] - sums[starts] > 0, axis=1)


def squares(hashes: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` shingles, the sum of their squared numbers."""
    counts = Counter(hashes[:size].tolist())
    total = sum(n * n for n in counts.values())
    sums = [total]
    for old, new in zip(hashes.tolist(), hashes[size:].tolist()):
        total -= 2 * counts[old] - 1
        counts[old] -= 1
        total += 2 * counts[new] + 1
        counts[new] += 1
        sums.append(total)
    return np.array(sums, np.float64)


def window_ranges(places: np.ndarray, size: int, last: int) -> Iterator[tuple[int, int]]:
    """(first, last) start of the windows of ``size`` that hold one of the sorted
    ``places``, in ranges of at most ``max(size, STEP)`` windows."""
    low, high = np.clip(places - size + 1, 0, last), np.minimum(places, last)
    cuts = np.flatnonzero(low[1:] > high[:-1] + 1) + 1
    for a, b in zip(low[np.r_[0, cuts]].tolist(), high[np.r_[cuts - 1, -1]].tolist(), strict=True):
        for start in range(a, b + 1, max(size, STEP)):
            yield start, min(b, start + max(size, STEP) - 1)


class ItemIndex:
    """Shingles, fingerprints and bit blocks of some benchmark items."""

    def __init__(self, ids: list, texts: list[str]) -> None:
        found = {}
        for row, data, offsets in text_runs(pa.array(texts, pa.string())):
            words, bounds = hash_words(data, offsets, PUNCTUATION)
            for i in range(len(offsets) - 1):
                if bounds[i + 1] - bounds[i] >= WORDS:
                    own = words[bounds[i] : bounds[i + 1]]
                    found[row + i] = shingles(own, np.array([0, len(own)]), WORDS)[0]
        self.ids = [ids[i] for i in found]
        self.weights = [np.unique(s, return_counts=True) for s in found.values()]
        self.sizes = np.array([len(s) for s in found.values()], np.int64)
        prints = [simhashes(s, np.array([0]), len(s))[0] for s in found.values()]
        self.prints = np.array(prints, np.uint8).reshape(-1, BLOCKS)
        close = _BITS[np.arange(256)[:, None] ^ np.arange(256)] <= RADIUS // BLOCKS
        #: [block, value, item]: whether the item's block is close to the value.
        self.near = np.stack([close[:, self.prints[:, b]] for b in range(BLOCKS)])
        item = np.repeat(np.arange(len(self.sizes)), self.sizes)
        every = np.concatenate([*found.values(), np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.shingles, self.items = every[order], item[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.shingles >> np.uint64(44)] = True

    def leaks(self, hashes: np.ndarray, similarity: float) -> dict[int, tuple[float, int]]:
        """item -> (similarity, first word) of its best window in a text's shingles."""
        best: dict[int, tuple[float, int]] = {}
        hits = np.flatnonzero(self.seen[hashes >> np.uint64(44)])
        low = np.searchsorted(self.shingles, hashes[hits], "left")
        high = np.searchsorted(self.shingles, hashes[hits], "right")
        around: dict[int, set[int]] = {}  # window size -> where shingles of an item of that size stand
        for at, a, b in zip(hits.tolist(), low.tolist(), high.tolist(), strict=True):
            for item in self.items[a:b].tolist():
                around.setdefault(int(self.sizes[item]), set()).add(at)
        for size, places in around.items():
            # A text shorter than the item is a window of its own.
            size_here, last = min(size, len(hashes)), max(0, len(hashes) - size)
            items = np.flatnonzero(self.sizes == size)
            for first, end in window_ranges(np.array(sorted(places)), size, last):
                own = hashes[first : end + size_here]
                prints = simhashes(own, np.arange(end - first + 1), size_here)
                close = np.zeros((len(prints), len(items)), bool)
                for b in range(BLOCKS):
                    close |= self.near[b][:, items][prints[:, b]]
                window, item = np.nonzero(close)
                near = _BITS[prints[window] ^ self.prints[items[item]]].sum(1) <= RADIUS
                window, item = window[near], items[item[near]]
                lengths = squares(own, size_here) if len(window) else None
                for i in np.unique(item).tolist():
                    starts = window[item == i]
                    # Shared weight: each shingle of the window adds its number in the item.
                    known, numbers = self.weights[i]
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    shared = np.r_[0, np.cumsum(np.where(known[at] == own, numbers[at], 0))]
                    scores = (shared[starts + size_here] - shared[starts]) / np.sqrt(lengths[starts] * (numbers**2).sum())
                    k = int(np.argmax(scores))
                    found = float(scores[k]), -(first + int(starts[k]))
                    if found[0] >= similarity and (i not in best or found > (best[i][0], -best[i][1])):
                        best[i] = found[0], -found[1]
        return best


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", similarity: float = 0.8,
) -> DataFrame:
    """One row per document and benchmark item found in it: (``id_col``,
    ``item_col``, similarity, first_word) of the most similar window.

    Words are runs of ASCII letters, digits and all non-ASCII signs, in lower
    case. Items of fewer than five words, null ones included, say too little to
    be found. Null and empty documents hold nothing. Repeated rows of an id give
    one row per item. Other columns are ignored. The documents are read once per
    ``PASS_CHARS`` characters of items."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).dropna()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // PASS_CHARS) or 1
    id_type, item_type = rows.schema["id"].dataType, items.schema["item"].dataType
    schema = T.StructType([
        T.StructField("id", id_type), T.StructField("item", item_type),
        T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType()),
    ])

    def scan(index: ItemIndex):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                out = []
                for row, data, offsets in text_runs(batch["text"]):
                    words, bounds = hash_words(data, offsets, PUNCTUATION)
                    hashes, owner = shingles(words, bounds, WORDS)
                    full = np.diff(bounds)[owner] >= WORDS
                    hashes, owner = hashes[full], owner[full]
                    ends = np.searchsorted(owner, np.arange(len(offsets)))
                    for i in np.unique(owner[index.seen[hashes >> np.uint64(44)]]).tolist():
                        for item, (score, start) in index.leaks(hashes[ends[i] : ends[i + 1]], similarity).items():
                            out.append((row + i, index.ids[item], score, start))
                rows_, items_, scores, starts = zip(*out, strict=True) if out else ((),) * 4
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows_, pa.int64())), pa.array(items_, to_arrow_type(item_type)),
                     pa.array(scores, pa.float64()), pa.array(starts, pa.int64())],
                    schema.names,
                )

        return run

    found = []
    for k in range(passes):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == k).collect()
        found.append(rows.mapInArrow(scan(ItemIndex([r["item"] for r in own], [r["text"] for r in own])), schema))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"))).alias("best")
    return reduce(DataFrame.unionByName, found).groupBy("id", "item").agg(best).select(
        F.col("id").alias(id_col), F.col("item").alias(item_col), "best.similarity", (-F.col("best.back")).alias("first_word")
    )


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that documents hold, exactly or nearly."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
