"""Joins of long rows, such as documents, with lists of keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.storage import materialize

#: Most rows of a list that are sent to every executor (some 16 to 100 bytes each).
FEW = 1_000_000


def few_or_all(small: DataFrame) -> DataFrame:
    """``small`` written once, and marked for broadcast if it has at most ``FEW``
    rows, so that the long rows stay where they are. A longer list makes an
    ordinary shuffled join."""
    small = materialize(small, "keys")
    return F.broadcast(small) if small.count() <= FEW else small


def rows_with_keys(rows: DataFrame, keys: DataFrame, keep: bool = True) -> DataFrame:
    """The rows whose key columns (all columns of ``keys``) occur in ``keys``,
    or with ``keep=False`` the others. A null key occurs nowhere."""
    return rows.join(few_or_all(keys.distinct()), keys.columns, "left_semi" if keep else "left_anti")


def join_few(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """All ``rows``, with the columns of ``found`` (one row per key) where there are any."""
    return rows.join(few_or_all(found), key, "left")
