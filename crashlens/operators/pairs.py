"""Counting and emitting join pairs without materialising them per key.

Crash tables link only through ``CRASH_ID``; a crash with ``u`` matching unit
rows and ``p`` matching person rows yields ``u * p`` joined pairs. One
placeholder crash can hold a large share of all person rows, so joining raw
rows puts a huge product into one task. Instead each side is first reduced to
a count per crash (and per the group columns it owns), the reduced sides are
joined, and the products of the counts are summed. This equals ``count(*)``
over the raw join exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows emitted per task slice by expand_counts.
DEFAULT_CHUNK = 50_000


def side_counts(df: DataFrame, on: Sequence[str], group_cols: Sequence[str], name: str) -> DataFrame:
    """Rows per join key and group columns, null keys dropped."""
    cond = F.lit(True)
    for k in on:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*on, *group_cols).agg(F.count(F.lit(1)).alias(name))


def join_counts(sides: Sequence[tuple[DataFrame, Sequence[str]]], on: Sequence[str]) -> tuple[DataFrame, Column]:
    """Join the per-key counts of every side; return the joined frame and the
    column holding the number of raw pairs (the product of the counts)."""
    joined = None
    product = F.lit(1).cast("long")
    for i, (df, cols) in enumerate(sides):
        c = side_counts(df, on, cols, f"__n{i}")
        joined = c if joined is None else joined.join(c, list(on))
        product = product * F.col(f"__n{i}")
    return joined, product


def pair_counts(
    sides: Sequence[tuple[DataFrame, Sequence[str]]],
    on: Sequence[str],
    by: Sequence[str],
    name: str = "pairs",
) -> DataFrame:
    """Number of rows of the inner equi-join of all ``sides`` on ``on``, per
    ``by``. Each side is ``(df, group columns it contributes to by)``."""
    joined, product = join_counts(sides, on)
    return joined.groupBy(*by).agg(F.sum(product).alias(name))


def expand_counts(df: DataFrame, count_col: str, chunk: int | None = None) -> DataFrame:
    """Emit each row ``count_col`` times (the column is dropped).

    Large counts are first cut into slices of at most ``chunk`` copies and the
    slices are spread over the cluster before they are expanded, so one row
    with a huge count never expands inside a single task.
    """
    chunk = chunk or DEFAULT_CHUNK
    keep = [c for c in df.columns if c != count_col]
    n = F.col(count_col)
    slices = df.where(n > 0).select(
        *keep,
        n.alias("__n"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))).alias("__s"),
    )
    sized = slices.select(
        *keep, F.least(F.lit(chunk).cast("long"), F.col("__n") - F.col("__s") * chunk).alias("__len"),
        "__s",
    )
    spread = sized.repartition(*keep, "__s")
    return spread.select(*keep, F.explode(F.sequence(F.lit(1).cast("long"), F.col("__len"))).alias("__i")).drop("__i")
