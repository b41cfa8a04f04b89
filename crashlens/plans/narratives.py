"""Word statistics and search over officers' crash narratives.

Terms are maximal runs of Unicode letters or digits, upper-cased; whole
narratives are tokenised with a built-in regex split, so the work stays in
the JVM and scales with the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import terms
from crashlens.operators.ranking import top_k
from crashlens.sources.tables import read_table


def narrative_term_counts(crashes: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent terms with occurrences and the number of
    crashes rows using each. Both are sums per term that combine before the
    one shuffle, so no text moves."""
    found = crashes.where(F.col("NARRATIVE").isNotNull()).select(terms("NARRATIVE").alias("t"))
    mark = lambda use, row: lambda t: F.struct(t.alias("term"), F.lit(use).alias("use"), F.lit(row).alias("row"))
    marks = F.concat(F.transform("t", mark(1, 0)), F.transform(F.array_distinct("t"), mark(0, 1)))
    counts = found.select(F.explode(marks).alias("m")).groupBy("m.term").agg(
        F.sum("m.use").alias("occurrences"), F.sum("m.row").alias("crashes")
    )
    return top_k(counts, "occurrences", ["term"], k)


def crash_narrative_search(crashes: DataFrame, word: str = "FLED") -> DataFrame:
    """Crashes whose narrative has a term equal to ``word``, case ignored."""
    target = word.upper()
    hit = F.exists(terms("NARRATIVE"), lambda t: t == F.lit(target))
    return crashes.where(F.col("NARRATIVE").isNotNull() & hit).select("CRASH_ID", "CRASH_TS", "CNTY_ID")


def narrative_term_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return narrative_term_counts(read_table(spark, data_dir, "crashes"))


def crash_narrative_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash_narrative_search(read_table(spark, data_dir, "crashes"))
