"""Connected components of an edge list, by random contraction.

Each round gives every vertex a random rank, joins it to the lowest-ranked
vertex among itself and its neighbours, and rewrites the links between the
joined vertices. The number of vertices that still have links shrinks by a
constant factor per round whatever the shape (chains and stars alike), so the
loop ends by itself after a logarithmic number of rounds. Each round is a
table in the shared folder, so lineage stays short and a lost executor only
costs the current round.

A vertex with very many links is never gathered: its lowest neighbour comes
from a partially aggregated minimum, and the joins are between many rows and
one row per vertex, which adaptive execution splits when a key is heavy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.sources.storage import materialize


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(vertex, component) for every vertex of ``edges``; the component id
    is the smallest vertex id of the component. A link of a vertex to itself
    keeps the vertex as a component of its own; links with a null end are
    ignored."""
    pairs = materialize(
        edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).dropna().distinct(), "components"
    )
    labels = pairs.select(F.explode(F.array("a", "b")).alias("v")).distinct().select("v", F.col("v").alias("c"))
    links = pairs.where("a <> b")
    turn = 0
    while not links.isEmpty():
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), c.alias("id"))
        lowest = materialize(
            ends.groupBy("a").agg(F.min(rank(F.col("b"))).alias("m"))
            .select(F.col("a").alias("old"), F.least(rank(F.col("a")), F.col("m"))["id"].alias("new")),
            "components",
        )
        labels = materialize(
            labels.join(lowest, labels.c == lowest.old, "left").select("v", F.coalesce("new", "c").alias("c")),
            "components",
        )
        left = links.join(lowest, links.a == lowest.old).select(F.col("new").alias("a"), "b")
        links = materialize(
            left.join(lowest, left.b == lowest.old).select("a", F.col("new").alias("b"))
            .where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
            "components",
        )
        turn += 1
    smallest = labels.groupBy("c").agg(F.min("v").alias("component"))
    return labels.join(smallest, "c").select(F.col("v").alias("vertex"), "component")
