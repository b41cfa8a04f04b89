"""Token counts of documents under a unigram vocabulary.

A word's tokens are the split with the highest total score. The distinct words
of a run of texts form a trie, and the best split of each prefix is found once
for all words that start with it: a word's number of tokens is stored at its
last node. Counts of frequent words are kept for the next runs.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.deploy import ship_package
from crashlens.llm.words import byte_sums, find_words, mix, small_batches, text_runs
from crashlens.sources.tables import read_table

#: Stands for the gap before a word.
GAP = "▁".encode()
VOCABULARY = "piece_bpe_32k.model"
#: Score of a byte that no piece covers; each such byte is a token.
BYTE_SCORE = -30.0
#: Words of more bytes are split on their own, so that one long string of signs can't deepen the trie.
TRIE_BYTES = 128
#: Slots for the counts of words seen before (12 bytes each).
KEPT_WORDS = 1 << 20


@dataclass
class Vocabulary:
    """Scores of pieces, by piece and by hash."""

    scores: dict[bytes, float]

    def __post_init__(self) -> None:
        pieces = list(self.scores)
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        sums, down = byte_sums(data)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], np.array(list(self.scores.values()))[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[hashes >> np.uint64(42)] = True
        self.lengths = sorted({len(p) for p in pieces if len(p) <= TRIE_BYTES})

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Scores of hashed pieces; minus infinity if there is no such piece."""
        out = np.full(len(hashes), -np.inf)
        maybe = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        hit = self.hashes[at] == hashes[maybe]
        out[maybe[hit]] = self.values[at[hit]]
        return out


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model. The scores of merge-based models are only
    an order, so a piece's probability follows Zipf's law: 1 / its rank."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [
        (-model.get_score(i), i, model.id_to_piece(i).encode()) for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    return Vocabulary({piece: -math.log(rank) for rank, (_, _, piece) in enumerate(sorted(pieces), 2)})


def count_word(word: bytes, vocabulary: Vocabulary) -> int:
    """Tokens of one word (its gap included) by plain dynamic programming."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        score, tokens = best[end - 1]
        found = (score + BYTE_SCORE, -tokens - 1)
        for length in vocabulary.lengths:
            if length > end:
                break
            own = vocabulary.scores.get(word[end - length : end])
            if own is not None:
                score, tokens = best[end - length]
                found = max(found, (score + own, -tokens - 1))
        best.append((found[0], -found[1]))
    return best[-1][1]


def count_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Tokens of each word data[start:end], level by level through their trie."""
    sizes = ends - starts
    sums, down = byte_sums(data)
    words = np.argsort(-sizes, kind="stable")  # the words of at least k bytes come first
    at, size = starts[words], sizes[words]
    out = np.zeros(len(words), np.int64)
    # Per depth: each word's node, and each node's best score and number of tokens.
    node, score, tokens = [np.zeros(len(words), np.int64)], [np.zeros(1)], [np.zeros(1, np.int64)]
    for depth in range(1, int(size.max(initial=0)) + 1):
        alive = int(np.searchsorted(-size, -depth, "right"))
        begin = at[:alive]
        _, first, own = np.unique((sums[begin + depth] - sums[begin]) * down[begin], return_index=True, return_inverse=True)
        begin = begin[first]
        parent = node[-1][first]
        best, count = score[-1][parent] + BYTE_SCORE, tokens[-1][parent] + 1
        for length in vocabulary.lengths:
            if length > depth:
                break
            start = begin + depth - length
            piece = vocabulary.lookup(mix((sums[begin + depth] - sums[start]) * down[start]))
            hit = np.flatnonzero(piece > -np.inf)
            parent = node[-length][first[hit]]
            total, number = score[-length][parent] + piece[hit], tokens[-length][parent] + 1
            better = (total > best[hit]) | ((total == best[hit]) & (number < count[hit]))
            best[hit[better]], count[hit[better]] = total[better], number[better]
        node, score, tokens = ([*x, y][-max(vocabulary.lengths) :] for x, y in ((node, own), (score, best), (tokens, count)))
        done = np.flatnonzero(size[:alive] == depth)
        out[words[done]] = count[own[done]]
    return out


class Counter:
    """Counts tokens of runs of texts and remembers words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.keys = np.zeros(KEPT_WORDS, np.uint64)
        self.counts = np.zeros(KEPT_WORDS, np.int32)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text of a run."""
        starts, ends = find_words(data, offsets)
        sums, down = byte_sums(data)
        hashes = mix((sums[ends] - sums[starts]) * down[starts])
        slot = (hashes >> np.uint64(44)).astype(np.int64)
        found = self.counts[slot].astype(np.int64)
        new = np.flatnonzero(self.keys[slot] != hashes)
        if len(new):
            _, first, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            own = new[first]
            counts = self._count_new(data, starts[own], ends[own])
            found[new] = counts[inverse]
            self.keys[slot[own]], self.counts[slot[own]] = hashes[own], counts
        total = np.concatenate([[0], np.cumsum(found)])
        bounds = np.searchsorted(starts, offsets)
        return total[bounds[1:]] - total[bounds[:-1]]

    def _count_new(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = ends - starts
        out = np.zeros(len(sizes), np.int64)
        for i in np.flatnonzero(sizes > TRIE_BYTES).tolist():
            out[i] = count_word(GAP + data[starts[i] : ends[i]].tobytes(), self.vocabulary)
        short = np.flatnonzero(sizes <= TRIE_BYTES)
        size = sizes[short] + len(GAP)
        bounds = np.concatenate([[0], np.cumsum(size)])
        place = np.arange(bounds[-1]) - np.repeat(bounds[:-1], size)
        source = np.repeat(starts[short], size) + place - len(GAP)
        words = np.where(place < len(GAP), np.frombuffer(GAP, np.uint8)[np.minimum(place, len(GAP) - 1)], data[np.maximum(source, 0)])
        out[short] = count_words(words, bounds[:-1], bounds[1:], self.vocabulary)
        return out


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (``id_col``, n_tokens) for its whole text.

    Words are split at ASCII white space and keep their case. Null, empty and
    blank texts have no tokens. Repeated rows each get a row. Other columns are
    ignored. ``vocabulary`` is a SentencePiece model that every executor can read."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(load_vocabulary(vocabulary))
        for batch in small_batches(batches):
            for row, data, offsets in text_runs(batch["_text"]):
                n = counter.count(data, offsets)
                yield pa.RecordBatch.from_arrays([batch[id_col][row : row + len(n)], pa.array(n)], [id_col, "n_tokens"])

    return rows.mapInArrow(run, rows.drop("_text").schema.add("n_tokens", "long"))


def document_tokens_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document. The folder of tokenizer files comes from the
    environment variable TOKENIZER_DIR."""
    return count_tokens(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
