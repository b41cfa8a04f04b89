"""Result sinks: one folder per result, replaced on every write.

A result is written as a single data file with a header row so that it can be
handed to people and tools that expect one file. Ranked results are sorted
inside that one partition, so the file keeps rank order. The upstream plan
stays parallel: only the final write runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Writer options that keep text exactly as it is (the CSV writer trims blanks
# at both ends of a value by default).
_TEXT_EXACT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_result(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    order_by: Sequence[Column] | None = None,
    single_file: bool = True,
    observation: Observation | None = None,
) -> None:
    """Write ``df`` to folder ``path``, replacing whatever the folder held.

    ``single_file`` writes one data file (and a header-only file for an empty
    result, so the columns survive). ``order_by`` sorts rows inside that file.
    With ``single_file=False`` the result is written by all tasks in parallel,
    which is what very large row lists should use. ``observation`` receives the
    number of written ``rows``.
    """
    out = df
    if single_file:
        out = out.repartition(1)
    if observation:
        # Counted in the writing tasks, so repeated earlier tasks don't count twice.
        out = out.observe(observation, F.count(F.lit(1)).alias("rows"))
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    writer = out.write.format(fmt).mode("overwrite")
    if fmt == "csv":
        writer = writer.options(**_TEXT_EXACT)
    writer.save(path)


def read_result(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "csv"
) -> DataFrame:
    """Read a result folder back with the result's own column types. CSV texts
    come back as they were, with line breaks, and empty apart from null."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**(_TEXT_EXACT | {"multiLine": "true", "nullValue": "\u0000"}))
    return reader.load(path)


def write_and_read_back(
    df: DataFrame,
    path: str,
    fmt: str = "csv",
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Replace folder ``path`` with ``df`` as one file, then read it back."""
    write_result(df, path, fmt, order_by=order_by)
    back = read_result(df.sparkSession, path, df.schema, fmt)
    if order_by:
        # A single file is read by one task in file order; sorting again makes
        # the rank order explicit to any consumer of the returned DataFrame.
        back = back.orderBy(*order_by)
    return back
