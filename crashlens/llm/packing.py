"""Packs tokenised documents into sequences of a fixed length, by best fit.

Documents are tokenised where they lie and range-sorted by length. Packing then
goes in bulk rounds over runs of equal lengths, longest first: a run's documents
are matched with the smallest gaps that hold them, the k-th document with the
k-th gap, the gaps shrink, and the rest goes on to the next larger gaps or opens
new sequences. A run stands for any number of documents, and lengths and gaps
have at most as many values as a sequence has places. So the rounds need only
the number of documents of each length, and every document then finds its own
place from its rank among those of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.deploy import ship_package
from crashlens.llm.words import small_batches
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_table

#: Splits a text before byte pairs merge: contractions, letters, digits, other signs, white space.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
VOCABULARY = "byte_bpe_50k.tiktoken"
#: Where a text holds this string, it is one token.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=2)
def tokenizer(path: str) -> tiktoken.Encoding:
    """Byte-pair tokenizer from a file of ranks, with the id after them for the end of a text."""
    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def cut(tokens: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all but the first are full."""
    first = tokens % size or size
    return [(0, first), *((s, size) for s in range(first, tokens, size))]


def plan_places(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, last rank, first sequence, offset) that place
    ``counts[length]`` pieces of each length: the piece with rank r goes to
    sequence ``first sequence + r - first rank``."""
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap -> runs of (first sequence, number)
    sizes: list[int] = []  # gaps in ascending order
    runs, opened = [], 0

    def leave(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, end = 0, counts[length]
        while rank < end:
            at = bisect_left(sizes, length)
            if at == len(sizes):
                number = -(-(end - rank) // (size // length))
                leave(size, opened, number)
                opened += number
                continue
            gap = sizes[at]
            first, number = gaps[gap].pop()
            if not gaps[gap]:
                del gaps[gap], sizes[at]
            taken = min(number, end - rank)
            runs.append((length, rank, rank + taken - 1, first, size - gap))
            leave(gap - length, first, taken)
            leave(gap, first + taken, number - taken)
            rank += taken
    return runs


def pack_documents(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", size: int = 1024, end_id: int = 2,
    keep_ids: bool = False,
) -> DataFrame:
    """One row per piece: (``id_col``, piece, start, length, ids_crc32, sequence_id, offset).

    A document is its token ids and ``end_id``. Only documents of more than
    ``size`` ids are cut; all pieces but the first are full. Sequences have no
    gaps between pieces, only at their end. ``vocabulary`` is the file of byte-pair
    ranks; every executor must be able to read it. ``keep_ids`` adds the ids of
    the piece as little-endian 32-bit numbers. Null and empty texts are documents
    of one id. Repeated rows are packed each on its own. Other columns are ignored."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = [rows.schema["id"], *(T.StructField(c, T.LongType()) for c in ("piece", "start", "length", "ids_crc32"))]
    fields += [T.StructField("ids", T.BinaryType())] * keep_ids

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer(vocabulary).encode
        for batch in small_batches(batches):
            index, out = [], []
            for i, text in enumerate(batch["text"]):
                ids = np.array([*encode(text.as_py() or "", allowed_special="all"), end_id], "<u4").tobytes()
                for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                    own = ids[4 * start : 4 * (start + length)]
                    index.append(i)
                    out.append((piece, start, length, zlib.crc32(own), *[own] * keep_ids))
            columns = list(zip(*out, strict=True)) or [()] * (len(fields) - 1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(index, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:4]),
                 *(pa.array(c, pa.binary()) for c in columns[4:])],
                [f.name for f in fields],
            )

    pieces = materialize(rows.mapInArrow(tokenise, T.StructType(fields)), "packing")
    ranked = materialize(
        pieces.repartitionByRange(F.desc("length"), "id", "piece").sortWithinPartitions(F.desc("length"), "id", "piece")
        .withColumn("part", F.spark_partition_id())
        .withColumn("position", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)),
        "packing",
    )
    # At most one row per length and one more per partition.
    spans = ranked.groupBy("length", "part").agg(F.min("position").alias("first"), F.count("*").alias("number"))
    counts: dict[int, int] = {}
    before = []
    for r in sorted(spans.collect(), key=lambda r: (r["length"], r["part"])):
        before.append((r["length"], r["part"], counts.get(r["length"], 0) - r["first"]))
        counts[r["length"]] = counts.get(r["length"], 0) + r["number"]
    ranks = spark.createDataFrame(before, "length long, part int, shift long")
    places = spark.createDataFrame(
        plan_places(counts, size), "length long, first_rank long, last_rank long, first_sequence long, offset long"
    )
    rank = F.col("position") + F.col("shift")
    placed = ranked.join(F.broadcast(ranks), ["length", "part"]).withColumn("rank", rank).join(
        F.broadcast(places.withColumnRenamed("length", "of")),
        (F.col("length") == F.col("of")) & F.col("rank").between(F.col("first_rank"), F.col("last_rank")),
    )
    return placed.select(
        F.col("id").alias(id_col), F.col("piece").cast("int").alias("piece"), "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
        *["ids"] * keep_ids,
    )


def packed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens. The folder of tokenizer files
    comes from the environment variable TOKENIZER_DIR."""
    return pack_documents(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
