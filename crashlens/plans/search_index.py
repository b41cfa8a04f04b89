"""Ranked search in officers' narratives, from a stored index.

The index is a folder with three tables. ``postings`` has one row per term and
crash, in folders by a hash of the term, so that a search reads only the folders
of its words. ``crashes`` lists the crashes that were read. ``parts`` has one row
for each time the index was brought up to date. It is written last: what lies in
the other tables without a row here is an update that never ended, and is ignored.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.labels import terms
from crashlens.sources.storage import path_exists, run_dir
from crashlens.sources.tables import read_table

#: Folders that the terms are spread over.
BUCKETS = 64
#: How soon more occurrences of a word stop to matter, and how much long narratives lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75

_PARTS = "part string, crashes long, terms long"


def _parts(spark: SparkSession, index: str) -> DataFrame:
    """One row per update that ended."""
    path = f"{index}/parts"
    return spark.read.schema(_PARTS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], _PARTS)


def update_index(crashes: DataFrame, index: str) -> None:
    """Add the crashes that the index lacks; the first call makes it. Narratives that
    were read before are not read again, nor are changes to them seen."""
    spark = crashes.sparkSession
    parts = [r["part"] for r in _parts(spark, index).select("part").collect()]
    texts = crashes.where(F.col("NARRATIVE").isNotNull())
    if parts:
        known = spark.read.parquet(f"{index}/crashes").where(F.col("part").isin(parts))
        texts = texts.join(texts.select("CRASH_ID").join(known, "CRASH_ID", "left_anti"), "CRASH_ID", "left_semi")
    part = uuid.uuid4().hex
    found = texts.select("CRASH_ID", terms("NARRATIVE").alias("terms")).where(F.size("terms") > 0)
    words = found.select("CRASH_ID", F.size("terms").alias("length"), F.explode("terms").alias("term"))
    postings = words.groupBy("term", "CRASH_ID", "length").agg(F.count("*").alias("uses"))
    bucket = F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).cast("int")
    # Rebalancing gives each folder few files and splits the folders of common words.
    (
        postings.withColumns({"part": F.lit(part), "bucket": bucket}).hint("rebalance", "bucket").sortWithinPartitions("bucket", "term")
        .write.partitionBy("part", "bucket").mode("append").parquet(f"{index}/postings")
    )
    found.select("CRASH_ID", F.size("terms").alias("length"), F.lit(part).alias("part")).write.partitionBy("part").mode("append").parquet(f"{index}/crashes")
    added = spark.read.schema("CRASH_ID long, length int, part string").parquet(f"{index}/crashes").where(F.col("part") == part)
    summary = added.agg(F.count("*").alias("crashes"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms"))
    summary.select(F.lit(part).alias("part"), "crashes", "terms").write.mode("append").parquet(f"{index}/parts")


def search_index(spark: SparkSession, index: str, words: str = "driver fled alcohol", k: int = 100) -> DataFrame:
    """The ``k`` most relevant crashes for ``words``: position, CRASH_ID and score.

    A word counts more if few crashes have it, if the narrative uses it often and if the
    narrative is short. Only the words' own postings are read."""
    parts = _parts(spark, index).collect()
    crashes, length = sum(p["crashes"] for p in parts), sum(p["terms"] for p in parts)
    query = spark.createDataFrame([(words,)], "words string")
    wanted = query.select(F.array_distinct(terms("words")).alias("w")).first()["w"]
    if not crashes or not wanted:
        return spark.createDataFrame([], "position int, CRASH_ID long, score double")
    buckets = spark.createDataFrame([(w,) for w in wanted], "term string").select(F.pmod(F.xxhash64("term"), F.lit(BUCKETS)).cast("int"))
    postings = spark.read.parquet(f"{index}/postings").where(
        F.col("part").isin([p["part"] for p in parts]) & F.col("bucket").isin([r[0] for r in buckets.collect()]) & F.col("term").isin(wanted)
    )
    rare = postings.groupBy("term").agg(F.count("*").alias("n"))  # one row per word
    weight = F.ln(1 + (crashes - F.col("n") + 0.5) / (F.col("n") + 0.5))
    norm = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / (length / crashes))
    score = weight * (SATURATION + 1) * F.col("uses") / (F.col("uses") + norm)
    scored = postings.join(F.broadcast(rare), "term").groupBy("CRASH_ID").agg(F.round(F.sum(score), 6).alias("score"))
    best = scored.orderBy(F.desc("score"), "CRASH_ID").limit(k)
    return best.select(F.row_number().over(Window.orderBy(F.desc("score"), "CRASH_ID")).alias("position"), "CRASH_ID", "score")


def ranked_narrative_search(crashes: DataFrame, updates: Iterable[DataFrame] = (), index: str | None = None) -> DataFrame:
    """Index ``crashes``, then every table of ``updates``, and search for the default words."""
    spark = crashes.sparkSession
    index = index or run_dir(spark, "narrative_index")
    for table in (crashes, *updates):
        update_index(table, index)
    return search_index(spark, index)


def ranked_narrative_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_narrative_search(read_table(spark, data_dir, "crashes"))
