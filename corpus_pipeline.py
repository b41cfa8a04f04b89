"""Prepares a corpus for training: each stage works on what the one before kept.

1. Documents without any language go.
2. One document of each group of near copies stays.
3. Documents that hold a benchmark item go.
4. Secrets in the texts are masked.
5. The documents are tokenised and packed into sequences.

``STAGES`` lists the stages in order. Each is a function of the session, the
documents and the data folder; all but the last return the columns they got.
Each row is judged by itself, also where ids are missing or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import decontamination, jaccard, language, packing, secrets
from crashlens.llm.tables import join_few, rows_with_keys
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_table


#: Number that tells rows apart within a stage.
ROW = "_row"


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number of their own, written once so that it stays the same."""
    return materialize(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without a language: null and blank texts, and texts without letters.

    Without labelled documents no language can be learnt; then the letters alone decide."""
    model = language.fit_languages(docs)
    if not model.families:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = numbered(docs)
    unknown = language.predict_languages(rows, model, [ROW]).where(F.col("lang_pred") == language.UNKNOWN)
    return rows_with_keys(rows, unknown.select(ROW), keep=False).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near copies; a
    missing id counts as the largest."""
    rows = numbered(docs)
    groups = materialize(jaccard.similar_components(rows, ROW).select(ROW, "component_id").join(rows.select(ROW, "doc_id"), ROW), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    kept = groups.groupBy("component_id").agg(F.min(order).alias("first")).select(f"first.{ROW}")
    return rows_with_keys(rows, groups.select(ROW).join(kept, ROW, "left_anti"), keep=False).select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold an item of the benchmark table."""
    rows = numbered(docs)
    leaks = decontamination.find_leaks(rows, read_table(spark, sf_dir, "benchmark"), ROW)
    return rows_with_keys(rows, leaks.select(ROW), keep=False).select(*docs.columns)


def masked_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by their kind; the number of characters follows.
    Texts that an earlier run has scanned are not scanned again."""
    found = secrets.scan_documents(docs, ledger=secrets.shared_ledger(spark)).where(F.size("spans") > 0)
    spans = found.groupBy(F.col("blob").alias("_blob")).agg(F.first("spans").alias("_secret_spans"))
    joined = join_few(docs.withColumn("_blob", secrets.blob_id(F.col("text"))), spans, "_blob")
    text = F.when(F.col("_secret_spans").isNull(), F.col("text")).otherwise(
        secrets.mask_secrets(F.col("text"), F.col("_secret_spans"))
    )
    masked = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = F.col("_secret_spans").isNotNull()
        masked = masked.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return masked.select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("known languages", known_languages),
    ("distinct documents", distinct_documents),
    ("clean of benchmarks", clean_of_benchmarks),
    ("masked secrets", masked_secrets),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each result is written before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), "corpus")
    return docs
