"""Ranking operators with explicit, total tie-breaking.

Every ranking sorts by its measure descending and then by its key ascending
with nulls last, so results never depend on partitioning or scan order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(measure: str | None, keys: Sequence[str]) -> list[Column]:
    """Measure descending (nulls last), then keys ascending (nulls last).
    With no measure, keys ascending only."""
    head = [F.col(measure).desc_nulls_last()] if measure else []
    return [*head, *[F.col(k).asc_nulls_last() for k in keys]]


def top_k(df: DataFrame, measure: str, keys: Sequence[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest measure (a TakeOrderedAndProject: each
    task keeps its own top ``k``, so nothing unbounded is gathered)."""
    return df.orderBy(*rank_order(measure, keys)).limit(k)


def rank_slice(df: DataFrame, measure: str, keys: Sequence[str], first: int, last: int) -> DataFrame:
    """Rows ranked ``first`` to ``last`` (1-based, inclusive)."""
    return df.orderBy(*rank_order(measure, keys)).offset(first - 1).limit(last - first + 1)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column], n: int = 1
) -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (planned as a
    WindowGroupLimit, which prunes rows before the window sort)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") <= n).drop("__rn")


def most_frequent(df: DataFrame, col: str, k: int) -> DataFrame:
    """The ``k`` most frequent values of ``col`` (ties by value ascending,
    nulls last), as a one-column DataFrame of at most ``k`` rows."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("__n"))
    return top_k(counts, "__n", [col], k).select(col)


def exclude_sentinels(df: DataFrame, col: str, values: Sequence[str]) -> DataFrame:
    """Drop rows whose ``col`` is one of the placeholder ``values``, and
    nulls with them (a null is never known to be outside the list)."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def keep_values(df: DataFrame, values: DataFrame, col: str) -> DataFrame:
    """Rows of ``df`` whose ``col`` is among ``values`` (null never matches).

    ``values`` must be bounded (e.g. the output of :func:`most_frequent`); it
    is broadcast, so the big side is never shuffled for this filter.
    """
    return df.join(F.broadcast(values), col, "left_semi")
