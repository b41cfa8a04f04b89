"""Exact order statistics per group without gathering a group in one task.

``percentile_disc`` keeps every distinct value of a group in one aggregation
buffer, which fails when one group holds a large share of the rows. Here the
k-th smallest value is found by histogram refinement: each pass counts rows
per (group, bin) with a partial (map-side) aggregate, locates the bin holding
rank k, and narrows the search to that bin with a finer bin width. With
integer values and a last width of 1, the last pass pins the exact value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bin widths for microsecond durations: hour, second, millisecond, microsecond.
MICROSECOND_WIDTHS = (3_600_000_000, 1_000_000, 1_000, 1)


def kth_smallest(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank: Callable[[Column], Column],
    widths: Sequence[int] = MICROSECOND_WIDTHS,
    few_groups: bool = False,
) -> DataFrame:
    """Per group, the value at 1-based position ``rank(n)`` of the ascending
    non-null values of integer column ``value_col``, where ``n`` is the
    group's number of such values (e.g. ``lambda n: F.ceil(n / 2)`` gives the
    lower median). Returns ``group_cols`` + ``value_col``; a null group value
    is a group of its own. ``few_groups`` says that there are never more groups
    than any executor can hold, such as counties: then no row is shuffled.
    """
    g = list(group_cols)
    keys = [f"__g{i}" for i in range(len(g))]
    vals = df.where(F.col(value_col).isNotNull()).select(*g, F.col(value_col).cast("long").alias("__v"))
    state = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("__n"), F.min("__v").alias("__lo"))
    state = state.select(*g, "__lo", rank(F.col("__n")).cast("long").alias("__k"))
    prev = None
    for w in widths:
        s = state.select(*[F.col(c).alias(k) for c, k in zip(g, keys)], "__lo", "__k")
        on = F.lit(True)
        for c, k in zip(g, keys):
            on = on & F.col(c).eqNullSafe(F.col(k))
        cand = vals.join(F.broadcast(s) if few_groups else s, on).where(F.col("__v") >= F.col("__lo"))
        if prev is not None:
            cand = cand.where(F.col("__v") < F.col("__lo") + F.lit(prev))
        bins = cand.groupBy(*g, "__lo", "__k", F.floor((F.col("__v") - F.col("__lo")) / w).alias("__b")).agg(
            F.count(F.lit(1)).alias("__c")
        )
        upto = Window.partitionBy(*g).orderBy("__b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = bins.withColumn("__cum", F.sum("__c").over(upto))
        hit = cum.where((F.col("__cum") >= F.col("__k")) & (F.col("__cum") - F.col("__c") < F.col("__k")))
        state = hit.select(
            *g,
            (F.col("__lo") + F.col("__b") * w).alias("__lo"),
            (F.col("__k") - (F.col("__cum") - F.col("__c"))).alias("__k"),
        )
        prev = w
    return state.select(*g, F.col("__lo").alias(value_col))
