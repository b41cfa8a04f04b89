"""Mixes sources of documents to target weights, to the exact word.

Every document gets a random but repeatable key. A source's documents are read
in the order of their keys until its budget of words is spent: whole passes
first, then a last pass that is cut where the budget ends. The place of the cut
follows from running sums of words, which are built in two steps: over slices of
the key range, then over the documents of one slice. So a source of any size is
spread over as many tasks as it has slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_table

#: Every source's keys are cut into 2 ** SLICE_BITS ranges of equal width.
SLICE_BITS = 12


def count_words(text: Column) -> Column:
    """Number of runs of other characters than ASCII white space; 0 for null."""
    first_letters = F.regexp_replace(text, r"\s+|(?<=\S)\S+", "")
    return F.coalesce(F.length(first_letters), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """The source as a text that is never null, so that null is a source like any other."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def weights_in_turn(docs: DataFrame, weights: Sequence[float], source_col: str = "source") -> DataFrame:
    """(``source_col``, weight): the sources by code point, null last, take the weights in turn.

    The numbering looks at one row per source."""
    place = F.row_number().over(Window.orderBy(F.col(source_col).asc_nulls_last())) - 1
    values = F.array(*[F.lit(float(w)) for w in weights])
    return docs.select(source_col).distinct().withColumn("weight", values[place % len(weights)])


def word_targets(sources: DataFrame, words: int | None, repeats: int) -> DataFrame:
    """Adds ``target`` to (source_size, weight): shares of ``words`` (default: all
    there are) by weight. A source gives at most ``repeats`` times its size; what is
    above goes to the others by weight, until none is above."""
    most = F.col("source_size") * repeats
    level, full = 0.0, -1  # words for each unit of weight; sources that give all they can
    while True:
        limited = most <= F.col("weight") * level
        s = sources.agg(
            F.coalesce(F.sum("source_size"), F.lit(0)).alias("all"),
            F.count_if(limited).alias("full"),
            F.coalesce(F.sum(F.when(limited, most)), F.lit(0)).alias("given"),
            F.coalesce(F.sum(F.when(~limited, F.col("weight"))), F.lit(0.0)).alias("weights"),
        ).first()
        if s["full"] == full or not s["weights"]:
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * level))
        full = s["full"]
        level = max(level, ((s["all"] if words is None else words) - s["given"]) / s["weights"])


def mix_sources(
    docs: DataFrame, weights: DataFrame, words: int | None = None, repeats: int = 3, seed: int = 0,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", keep_text: bool = False,
) -> DataFrame:
    """One row per document: (``id_col``, ``source_col``, size, source_size, target, taken).

    ``weights`` has ``source_col`` and weight, one row per source; sources that it
    lacks weigh nothing. ``taken`` is the number of the document's words in the mix,
    repeats counted. A source's documents together give its target, rounded to a whole
    word; at most one of them is cut. The choice depends on ``seed``, ids and texts
    alone. Null and empty texts have no words and null is a source of its own; repeated
    rows count each on its own; an empty table gives an empty mix. Other columns are
    ignored. ``keep_text`` adds the texts, which are then shuffled too."""
    text = F.col(text_col).cast("string")
    key = F.xxhash64(F.lit(seed), F.col(id_col), text)
    sized = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), source_key(F.col(source_col)).alias("origin"),
            count_words(text).alias("size"), key.alias("key"), F.shiftright(key, 64 - SLICE_BITS).alias("slice"),
            *[text.alias("text")] * keep_text,
        ),
        "mixing",
    )
    slices = sized.groupBy("origin", "slice").agg(F.sum("size").alias("slice_size"))
    given = weights.groupBy(source_key(F.col(source_col)).alias("origin")).agg(F.max("weight").alias("weight"))
    sources = slices.groupBy("origin").agg(F.sum("slice_size").alias("source_size")).join(given, "origin", "left")
    targets = word_targets(materialize(sources.fillna(0.0, ["weight"]), "mixing"), words, repeats)

    before_slice = F.sum("slice_size").over(Window.partitionBy("origin").orderBy("slice")) - F.col("slice_size")
    cuts = slices.select("origin", "slice", before_slice.alias("before_slice")).join(targets, "origin")
    in_slice = Window.partitionBy("origin", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("before_slice") + F.sum("size").over(in_slice) - F.col("size")
    budget = F.round("target").cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - passes * F.col("source_size") - before
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return sized.join(cuts, ["origin", "slice"]).select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
        taken.cast("long").alias("taken"), *[F.col("text").alias(text_col)] * keep_text,
    )


def training_rows(mix: DataFrame, text_col: str = "text") -> DataFrame:
    """The texts of a mix made with ``keep_text``, one row for each time that one is
    read: all columns, and ``reading`` from 1. The text of the last reading ends where
    the document's words are used up."""
    readings = F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))
    left = F.col("taken") - (F.col("reading") - 1) * F.col("size")
    words = F.split(text_col, r"(?<=\S)(?=\s)")  # each with the white space before it
    cut = F.array_join(F.slice(words, F.lit(1), left.cast("int")), "")
    return (
        mix.where(F.col("taken") > 0)
        .withColumn("reading", F.explode(readings))
        .withColumn(text_col, F.when(left >= F.col("size"), F.col(text_col)).otherwise(cut))
    )


def mixed_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many words as the documents have, from sources that weigh 5, 2 and 1 in turn,
    each read three times at most."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs, weights_in_turn(docs, (5, 2, 1)))
    return mix.select("doc_id", "size", "source_size", "target", "taken")
