"""Aligns the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into pieces. Where both cut, a group of
tokens ends; within a group, two tokens are linked if their bytes overlap. The
shorter list of cuts is looked up in the longer one by galloping: a bracket
around the expected place is doubled until it holds the cut, then halved.

An alignment is stored as both lists of ids and one letter per link, which says
how it follows the link before: ``a`` goes on to the next token of the first
tokenizer, ``b`` to the next of the second, and ``|`` to the next of both, which
is where a new group begins.

How often two ids are linked is counted over the whole corpus. Counts are gathered
from and go back to blocks of documents, not single ones: a block needs every id
pair once, however often it holds it.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.deploy import ship_package
from crashlens.llm.packing import VOCABULARY, tokenizer
from crashlens.llm.words import small_batches
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_table

PIECES = "piece_bpe_32k.model"
#: Most documents of a block.
BLOCK_ROWS = 256

_FIRST, _SECOND, _BOTH = b"ab|"


@lru_cache(maxsize=2)
def token_lengths(path: str) -> np.ndarray:
    """Number of bytes of each id of a byte-pair tokenizer."""
    first = tokenizer(path)
    return np.array([len(first.decode_single_token_bytes(i)) for i in range(first.n_vocab)])


@lru_cache(maxsize=2)
def piece_model(path: str) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes], np.ndarray]:
    """A piece tokenizer, the bytes of each of its ids, and their numbers."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    data = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
    return model, data, np.array([len(d) for d in data])


def gallop(cuts: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """For each of ``cuts`` the first place in ``longer`` that is not below it.

    Both ascend and end with the same value."""
    last = len(longer) - 1
    low = high = np.arange(len(cuts)) * last // max(1, len(cuts) - 1)
    width = 1
    while True:  # until longer[low - 1] < cut <= longer[high]
        early = (low > 0) & (longer[np.maximum(low - 1, 0)] >= cuts)
        late = longer[high] < cuts
        if not (early.any() or late.any()):
            break
        low = np.where(early, np.maximum(low - width, 0), low)
        high = np.where(late, np.minimum(high + width, last), high)
        width *= 2
    while (low < high).any():
        middle = (low + high) // 2
        below = longer[middle] < cuts
        low, high = np.where(below, np.minimum(middle + 1, high), low), np.where(below, high, middle)
    return low


def link_steps(first: np.ndarray, second: np.ndarray) -> bytes:
    """The links between two lists of token ends over the same bytes, as steps."""
    if len(first) > len(second):
        return link_steps(second, first).translate(bytes.maketrans(b"ab", b"ba"))
    place = gallop(first, second)
    common = second[place] == first
    # A token's links begin where the one before ended, or one later after a common cut.
    begin = np.concatenate([[0], (place + common)[:-1]])
    links = place - begin + 1
    steps = np.full(links.sum(), _SECOND, np.uint8)
    start = np.cumsum(links) - links
    steps[start] = _FIRST
    steps[start[1:][common[:-1]]] = _BOTH
    steps[0] = _BOTH
    return steps.tobytes()


def linked(steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, second) token numbers of the links. Texts may follow each other, as each begins a group."""
    return np.cumsum(steps != _SECOND) - 1, np.cumsum(steps != _FIRST) - 1


def aligned_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, pieces: str) -> Iterator[pa.RecordBatch]:
    """(id, a_ids, b_ids, steps) for batches of (id, text); see ``align_tokens``."""
    first, lengths = tokenizer(vocabulary), token_lengths(vocabulary)
    model, piece_bytes, piece_lengths = piece_model(pieces)
    none = np.zeros(0, np.int64)
    for batch in small_batches(batches, BLOCK_ROWS):
        out = []
        for text in batch["text"].to_pylist():
            a = b = none
            if text:
                data, found = f" {text}".encode(), model.encode(text)
                if b"".join([piece_bytes[i] for i in found]) == data:  # byte pairs never change a text
                    a = first.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64)
                    b = np.array(found, np.int64)
            out.append((a, b, link_steps(np.cumsum(lengths[a]), np.cumsum(piece_lengths[b])) if len(a) else b""))
        a_ids, b_ids, steps = zip(*out, strict=True)
        columns = [number_lists(a_ids), number_lists(b_ids), pa.array(steps, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "a_ids", "b_ids", "steps"])


def align_tokens(docs: DataFrame, vocabulary: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: (``id_col``, a_ids, b_ids, steps).

    ``a_ids`` are the byte-pair ids (``vocabulary``: a file of ranks) of a space and
    the text, ``b_ids`` the ids of the piece model ``pieces``, which adds that space
    itself; every executor must be able to read both files. ``steps`` has one letter
    per link, see above. Strings of special tokens are ordinary text. Null and empty
    texts have no tokens, nor have texts that a tokenizer changes. Repeated rows are
    aligned each on its own, other columns are ignored, an empty table gives no rows. A
    task needs memory for the tokens of ``BLOCK_ROWS`` documents."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, a_ids array<int>, b_ids array<int>, steps string"
    return rows.mapInArrow(lambda b: aligned_batches(b, vocabulary, pieces), schema).withColumnRenamed("id", id_col)


def number_lists(rows: Sequence[np.ndarray], dtype: type = np.int32) -> pa.Array:
    """A column of lists of numbers."""
    ends = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(rows).astype(dtype)))


def group_texts(a_ids: np.ndarray, b_ids: np.ndarray, steps: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """Each row's groups as ``a1,a2|b1;a3|b2,b3``: ids of the first tokenizer, then of the second."""
    group = np.cumsum(steps == _BOTH) - 1
    sides = [(a_ids, group[steps != _SECOND]), (b_ids, group[steps != _FIRST])]
    sizes = [np.bincount(g, minlength=1) for _, g in sides]
    # A token comes after all earlier ones of its own side and those of the other side's groups before.
    earlier = [np.cumsum(sizes[1]) - sizes[1], np.cumsum(sizes[0])]
    width = len(str(max(a_ids.max(initial=0), b_ids.max(initial=0))))
    letters = np.zeros((len(a_ids) + len(b_ids), width + 1), np.uint8)
    for (ids, g), before, mark in zip(sides, earlier, b"|;", strict=True):
        place = np.arange(len(ids)) + before[g]
        for k in range(width):
            digit = ids // 10 ** (width - 1 - k)
            letters[place, k] = np.where((digit > 0) | (k == width - 1), digit % 10 + 48, 0)
        letters[place, width] = np.where(np.append(g[1:] != g[:-1], True)[: len(g)], mark, ord(","))
    written = letters != 0
    tokens = np.concatenate([[0], np.cumsum(steps != _SECOND) + np.cumsum(steps != _FIRST)])[ends]
    bounds = np.concatenate([[0], np.cumsum(written.sum(1))])[np.concatenate([[0], tokens])]
    data = letters[written].tobytes()
    return [data[i : max(i, j - 1)] for i, j in zip(bounds, bounds[1:])]


def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per aligned document, in blocks: its numbers of tokens, groups and links, a
    hash of its groups, and which of the block's id pairs it links how many ``times``.

    The first row of a block has the ids of all its ``pairs`` (second id * 2 ** 32 +
    first id, ascending) and how many ``links`` hold them."""
    for batch in batches:
        steps = batch["steps"].to_pylist()
        a_ids, b_ids = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("a_ids", "b_ids"))
        n_links = np.array([len(s) for s in steps])
        ends, path = np.cumsum(n_links), np.frombuffer("".join(steps).encode(), np.uint8)
        a, b = linked(path)
        pairs, which, links = np.unique((b_ids[b] << 32) | a_ids[a], return_inverse=True, return_counts=True)
        own, times = np.unique(np.repeat(np.arange(len(steps)), n_links) * len(pairs) + which, return_counts=True)
        cuts = np.searchsorted(own, np.arange(1, len(steps)) * len(pairs)) if len(pairs) else np.zeros(len(steps) - 1, int)
        sha = [hashlib.sha256(t).hexdigest() if t else "" for t in group_texts(a_ids, b_ids, path, ends)]
        rest = [np.zeros(0, np.int64)] * (len(steps) - 1)
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"], "block": [uuid.uuid4().hex] * len(steps),
            "n_a": pc.list_value_length(batch["a_ids"]).cast(pa.int64()), "n_b": pc.list_value_length(batch["b_ids"]).cast(pa.int64()),
            "n_groups": [s.count("|") for s in steps], "n_links": n_links, "groups_sha256": sha,
            "place": number_lists(np.split(own % max(len(pairs), 1), cuts)), "times": number_lists(np.split(times, cuts)),
            "pairs": number_lists([pairs, *rest], np.int64), "links": number_lists([links, *rest], np.int64),
        })


def link_counts(blocks: DataFrame) -> DataFrame:
    """(block, code, count, best): for every block the id pairs linked in it, how many
    links hold them in the whole corpus, and whether that is the most for the second id."""
    pairs = F.inline(F.arrays_zip("pairs", "links")).alias("code", "links")
    own = blocks.where(F.size("pairs") > 0).select(F.concat("block").alias("block"), pairs)  # a column of its own, to group by
    counts = own.groupBy("code").agg(F.sum("links").alias("count"))
    second = Window.partitionBy(F.shiftright("code", 32))
    best = F.col("count") == F.max("count").over(second)
    return own.select("block", "code").join(counts.withColumn("best", best), "code")


def alignment_digest(docs: DataFrame, vocabulary: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Numbers of tokens, groups and links of every document as ``align_tokens`` aligns
    it, a hash of its groups (empty without tokens), and how common its links are: the
    sum of their ids' corpus-wide counts, and how many have the highest count of their
    second id."""
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    facts = ["n_a", "n_b", "n_groups", "n_links"]
    blocks = materialize(
        rows.mapInArrow(
            lambda b: summaries(aligned_batches(b, vocabulary, pieces)),
            f"id {kind}, block string, {' long, '.join(facts)} long, groups_sha256 string, "
            "place array<int>, times array<int>, pairs array<long>, links array<long>",
        ),
        "alignment",
    )

    def score(docs: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["code"].to_numpy())
        place, times = (np.asarray(pc.list_flatten(docs[c])) for c in ("place", "times"))
        ends = np.cumsum(pc.list_value_length(docs["place"]).to_numpy())
        for name in ("best", "count"):
            sums = np.concatenate([[0], np.cumsum(counts[name].to_numpy()[order][place] * times.astype(np.int64))])
            docs = docs.append_column(name, pa.array(np.diff(sums[ends], prepend=0)))
        return docs.select(["id", *facts, "best", "count", "groups_sha256"]).rename_columns(names)

    names = ["id", *facts, "n_best", "count_sum", "groups_sha256"]
    texts = blocks.where("n_links > 0").select("id", "block", *facts, "groups_sha256", "place", "times")
    scored = texts.groupBy("block").cogroup(link_counts(blocks).groupBy("block")).applyInArrow(
        score, f"id {kind}, {' long, '.join(names[1:-1])} long, groups_sha256 string"
    )
    without = blocks.where("n_links = 0").select("id", *facts, F.lit(0).alias("n_best"), F.lit(0).alias("count_sum"), "groups_sha256")
    return scored.union(without).withColumnRenamed("id", id_col)


def token_alignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-pair tokens of all documents match those of the piece model. The
    folder of tokenizer files comes from the environment variable TOKENIZER_DIR."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents")
    return alignment_digest(docs, os.path.join(folder, VOCABULARY), os.path.join(folder, PIECES))
