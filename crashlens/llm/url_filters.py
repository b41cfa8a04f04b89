"""Filters captures of web pages by block lists that change over time.

Dated list changes become intervals in which an entry was active. Each capture
is joined with the entries that cover its address, as of the time it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def active_intervals(changes: DataFrame) -> DataFrame:
    """(entry, category, since, until) from list changes (entry, category,
    added, changed_at).

    An addition holds until the entry's next change in that category; the last
    one has no end. Of changes at the same instant a removal counts last.
    Changes without entry or time are ignored; entries are compared in lower case."""
    clean = changes.select(F.lower(F.trim("entry")).alias("entry"), "category", "added", "changed_at").where(
        F.col("entry").isNotNull() & F.col("changed_at").isNotNull()
    )
    order = Window.partitionBy("entry", "category").orderBy("changed_at", F.desc("added"))
    until = F.lead("changed_at").over(order)
    return clean.select("entry", "category", "added", F.col("changed_at").alias("since"), until.alias("until")).where(
        F.col("added") & (F.col("until").isNull() | (F.col("until") > F.col("since")))
    ).drop("added")


def covering_entries(url: Column) -> Column:
    """Every entry that would cover an address: its host and the domains above
    it, and the host with each leading part of the path."""
    address = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+?)\.?(?::\d*)?(?:[/?#]|$)", 1)
    host = F.lower(address)
    path = F.regexp_extract(url, r"//[^/?#]*/([^?#]*)", 1)
    labels, steps = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.transform(
        F.sequence(F.lit(0), F.size(steps)),
        lambda i: F.concat(host, F.lit("/"), F.lower(F.array_join(F.slice(steps, 1, i), "/"))),
    )
    return F.when(host != "", F.array_distinct(F.concat(domains, folders)))


def filter_captures(
    captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at"
) -> DataFrame:
    """One row per capture: (``id_col``, blocked, entries), with the active
    ``category:entry`` pairs that cover it, in order.

    Every capture is judged at its own time, also where pages were fetched several
    times. Null and malformed addresses, and captures without a time, are not blocked.
    Repeated rows each get a row; an empty table gives none. Other columns are ignored."""
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"))
    keys = rows.select("url", "at", F.explode(covering_entries(F.col("url"))).alias("entry")).distinct()
    found = (
        keys.join(active_intervals(changes), "entry")
        .where((F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))))
        .groupBy("url", "at").agg(F.array_sort(F.collect_set(F.concat_ws(":", "category", "entry"))).alias("entries"))
    )
    return rows.join(found, ["url", "at"], "left").select(
        F.col("id").alias(id_col), F.col("entries").isNotNull().alias("blocked"),
        F.coalesce("entries", F.array().cast("array<string>")).alias("entries"),
    )
