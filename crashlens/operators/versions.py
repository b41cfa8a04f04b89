"""Current version of re-sent records.

The feeds re-send corrected rows with a later ``LOAD_TS``. The current record
of a key is its row with the greatest ``LOAD_TS``; ties are broken by the
remaining columns in order (greatest first, nulls last), so the answer does
not depend on partitioning or scan order.

It is planned as ``row_number() = 1`` over a window per key. Spark turns that
filter into a window group limit that also runs on the map side before the
shuffle, so a key with very many versions is cut to one row per input
partition before it moves, rather than landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.schema import VERSION_COL


def latest_versions(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str = VERSION_COL,
    drop_null_keys: bool = True,
) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``, columns
    unchanged and in their original order. Exact repeats collapse to one."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != order_col]
    src = df
    if drop_null_keys:
        cond = F.lit(True)
        for k in keys:
            cond = cond & F.col(k).isNotNull()
        src = src.where(cond)
    order = [F.col(order_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in others]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return src.withColumn("__rn", F.row_number().over(w)).where(F.col("__rn") == 1).select(*df.columns)


def current_units(units: DataFrame) -> DataFrame:
    """Current unit records: per non-null (CRASH_ID, UNIT_NBR), the latest row."""
    return latest_versions(units, ("CRASH_ID", "UNIT_NBR"))


def current_persons(person: DataFrame) -> DataFrame:
    """Current person records: per (CRASH_ID, UNIT_NBR, PRSN_NBR), the latest row."""
    return latest_versions(person, ("CRASH_ID", "UNIT_NBR", "PRSN_NBR"))


def current_columns(df: DataFrame, keys: Sequence[str], cols: Sequence[str],
                    order_col: str = VERSION_COL) -> DataFrame:
    """Like :func:`latest_versions` but only carries ``cols`` through the
    shuffle, for queries that need a few columns of the current record."""
    wanted = list(dict.fromkeys([*keys, order_col, *cols]))
    return latest_versions(df.select(*wanted), keys, order_col).drop(
        *([order_col] if order_col not in cols else [])
    )
