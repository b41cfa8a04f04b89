"""Groups of documents whose word shingles overlap, through count-vector trees.

Two documents link when the Jaccard similarity of their sets of word shingles
reaches a threshold; a component is everything that links reach. The join

1. hashes each text's distinct shingles and gives equal sets one representative,
   so exact copies never meet each other;
2. draws signatures of a few shingles each (min-wise, the same draw for every
   document). Documents that share a signature form a neighbourhood. A pair at
   the threshold shares none with a chance of at most ``MISS``, more similar
   pairs with less;
3. in each neighbourhood hashes the shingles into ``GROUPS`` groups, indexes the
   group counts as points of an R-tree and walks it: the summed minima of a
   document's counts and a node's upper corner bound their overlap from above,
   so nodes below the required overlap are cut whole;
4. compares the sets of surviving pairs exactly, and only where earlier links
   don't connect the two already, so a family of near copies gives about one
   link per document, not all pairs;
5. joins the links into components.

A neighbourhood of any size is split into blocks of bounded bytes. Where it has
several, all its documents first meet a few hubs among them, which connects most
of a family of near copies. The blocks then meet only for documents that are not
yet connected: with each other and with the largest connected part.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from crashlens.deploy import ship_package
from crashlens.llm.tables import rows_with_keys
from crashlens.llm.words import distinct_sets, hash_words, mix, shingles, small_batches, text_runs
from crashlens.operators.graph import connected_components
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_table

#: Dimensions of the count vectors.
GROUPS = 64
#: Highest chance to overlook a pair whose similarity is just the threshold.
MISS = 1e-6
#: Bounds of one block of a neighbourhood: documents, and shingles of all of them.
BLOCK_ROWS, BLOCK_SHINGLES = 2000, 2_000_000
#: Documents of a large neighbourhood that all its others are compared with first.
HUBS = 8
#: Points of a leaf and children of a node.
FANOUT = 16


def signature_shape(percent: int) -> tuple[int, int]:
    """(signatures per document, shingles per signature) for a threshold."""
    t = min(percent, 99) / 100
    each = max(1, int(math.log(0.3) / math.log(t)))
    return math.ceil(math.log(MISS) / math.log(1 - t**each)), each


def signatures(sets: np.ndarray, bounds: np.ndarray, number: int, each: int) -> np.ndarray:
    """[texts, number] signatures; every text has at least one shingle.

    The hash range is cut into ``number * each`` slots; a slot holds the text's
    smallest hash there. An empty slot copies the first filled one on a walk
    that is the same for all texts, so equal sets of shingles fill it equally."""
    texts, slots = len(bounds) - 1, number * each
    slot = ((sets >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
    cell = np.repeat(np.arange(texts), np.diff(bounds)) * slots + slot
    first = np.flatnonzero(np.diff(cell, prepend=-1))
    found = np.zeros(texts * slots, np.uint64)
    filled = np.zeros(texts * slots, bool)
    found[cell[first]], filled[cell[first]] = sets[first], True
    empty = np.flatnonzero(~filled)
    out, step = found.copy(), 0
    while len(empty):
        step += 1
        at = empty % slots
        walk = (mix(np.arange(slots, dtype=np.uint64) + np.uint64(step * slots)) % np.uint64(slots)).astype(np.int64)
        source = empty - at + walk[at]
        hit = filled[source]
        out[empty[hit]] = found[source[hit]]
        empty = empty[~hit]
    out = out.reshape(texts, each, number)
    key = np.broadcast_to(np.arange(number, dtype=np.uint64), (texts, number)).copy()
    for i in range(each):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + out[:, i])
    return key


def _sketch(words: int, percent: int):
    number, each = signature_shape(percent)
    least = math.ceil(percent / max(1, 100 - percent))  # smaller sets only link with equal ones

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, data, offsets in text_runs(batch["text"]):
                n = len(offsets) - 1
                sets, bounds = distinct_sets(*shingles(*hash_words(data, offsets), words), n)
                sizes = np.diff(bounds)
                sums = np.zeros((2, len(sets) + 1), np.uint64)
                np.cumsum(sets, out=sums[0, 1:])
                np.cumsum(mix(sets ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
                a, b = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
                able = sizes >= least
                kept = np.repeat(able, sizes)
                keys = signatures(sets[kept], np.concatenate([[0], np.cumsum(sizes[able])]), number, each)
                ends = np.concatenate([[0], np.cumsum(np.where(able, number, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][row : row + n], pa.array(sizes), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel().view(np.int64)))],
                    ["id", "n_shingles", "set_a", "set_b", "keys"],
                )

    return run


def _sets(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for row, data, offsets in text_runs(batch["text"]):
                n = len(offsets) - 1
                sets, bounds = distinct_sets(*shingles(*hash_words(data, offsets), words), n)
                packed = pa.Array.from_buffers(
                    pa.large_binary(), n, [None, pa.py_buffer(bounds.astype(np.int64) * 8), pa.py_buffer(sets)]
                )
                yield pa.RecordBatch.from_arrays([batch["id"][row : row + n], packed.cast(pa.binary())], ["id", "set"])

    return run


class CountTree:
    """R-tree over count vectors, packed by sorting on the widest dimension."""

    def __init__(self, points: np.ndarray) -> None:
        self.order = np.arange(len(points))
        self._sort(points, 0, len(points))
        upper = points[self.order]
        #: Upper corners from the points to the root; node i has the children from i * FANOUT.
        self.levels = [upper]
        while len(upper) > FANOUT:
            upper = np.maximum.reduceat(upper, np.arange(0, len(upper), FANOUT))
            self.levels.append(upper)

    def _sort(self, points: np.ndarray, start: int, end: int) -> None:
        todo = [(start, end)]
        while todo:
            start, end = todo.pop()
            if end - start <= FANOUT:
                continue
            own = self.order[start:end]
            values = points[own]
            widest = int(np.argmax(values.max(0) - values.min(0)))
            self.order[start:end] = own[np.argsort(values[:, widest], kind="stable")]
            middle = start + (end - start + 2 * FANOUT - 1) // (2 * FANOUT) * FANOUT
            todo += [(start, middle), (middle, end)]

    def within(self, point: np.ndarray, overlap: float) -> np.ndarray:
        """Points whose summed coordinate minima with ``point`` reach ``overlap``."""
        alive = np.arange(len(self.levels[-1]))
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            alive = alive[np.minimum(level[alive], point).sum(1) >= overlap]
            if depth:
                alive = (alive[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                alive = alive[alive < len(self.levels[depth - 1])]
        return self.order[alive]


def link_forest(sets: list[np.ndarray], side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect everything connected among ``sets`` (sorted hashes).

    With two sides present, only pairs across the sides are compared. Sets of
    side 2 are known to be connected to each other."""
    sizes = np.array([len(s) for s in sets])
    if len(sets) == 2:
        return [(0, 1)] if linked(sets[0], sets[1], percent) else []
    owner = np.repeat(np.arange(len(sets)), sizes)
    group = (np.concatenate(sets) & np.uint64(GROUPS - 1)).astype(np.int64)
    points = np.bincount(owner * GROUPS + group, minlength=len(sets) * GROUPS).reshape(-1, GROUPS).astype(np.int32)
    across = side.min() != side.max()
    inner = np.flatnonzero(side == side.max())
    tree = CountTree(points[inner])
    root = list(range(len(sets)))
    connected = np.flatnonzero(side == 2).tolist()
    for i in connected:
        root[i] = connected[0]

    def top(x: int) -> int:
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    links = []
    for i in np.flatnonzero(side == side.min()):
        # similarity >= t needs an overlap of at least t * the larger set
        near = inner[tree.within(points[i], percent * sizes[i] / 100)]
        near = near if across else near[near > i]
        minima = np.minimum(points[near], points[i]).sum(1)
        near = near[(100 + percent) * minima >= percent * (sizes[near] + sizes[i])]
        for j in near.tolist():
            a, b = top(int(i)), top(j)
            if a != b and linked(sets[i], sets[j], percent):
                root[a] = b
                links.append((int(i), j))
    return links


def linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether 100 * intersection >= percent * union, for sorted distinct hashes."""
    if len(a) < len(b):
        a, b = b, a
    if 100 * len(b) < percent * len(a):
        return False
    both = int(np.count_nonzero(a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def _links(percent: int, id_type: pa.DataType):
    def solve(group: list[tuple]) -> list[tuple]:
        ids = [g[0] for g in group]
        sets = [np.frombuffer(g[2], np.uint64) for g in group]
        return [(ids[i], ids[j]) for i, j in link_forest(sets, np.array([g[1] for g in group]), percent)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, group, links = None, [], []
        for batch in small_batches(batches):
            keys = zip(*(batch[c].to_pylist() for c in ("key", "low", "high")), strict=True)
            rows = zip(*(batch[c].to_pylist() for c in ("id", "side", "set")), strict=True)
            for key, row in zip(keys, rows, strict=True):
                if key != at:
                    links += solve(group) if len(group) > 1 else []
                    at, group = key, []
                group.append(row)
            if len(links) > 10_000:
                yield _pairs(links, id_type)
                links = []
        links += solve(group) if len(group) > 1 else []
        yield _pairs(links, id_type)

    return run


def _pairs(links: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([x[k] for x in links], id_type) for k in (0, 1)], ["src", "dst"]
    )


def _blocks(rows: Column, shingles: Column) -> Column:
    return F.greatest(F.ceil(rows / BLOCK_ROWS), F.ceil(shingles / BLOCK_SHINGLES)).cast("int")


def _compared(tasks: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (src, dst) found in tasks (key, low, high), whose documents (id, side) are in ``rows``."""
    id_type = rows.schema["id"].dataType
    sets = rows_with_keys(rows, tasks.select("id")).mapInArrow(
        _sets(words), T.StructType([T.StructField("id", id_type), T.StructField("set", T.BinaryType())])
    )
    return (
        tasks.join(sets, "id").repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
        .mapInArrow(_links(percent, to_arrow_type(id_type)),
                    T.StructType([T.StructField(c, id_type) for c in ("src", "dst")]))
    )


def _hub_links(members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links between the documents of large neighbourhoods and the hubs of each.

    The hubs are those with the lowest hashes, so that neighbourhoods of one family share many."""
    lowest = F.row_number().over(Window.partitionBy("key").orderBy(F.xxhash64("id"), "id"))
    hubs = members.withColumn("nth", lowest).where(F.col("nth") <= HUBS)
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    task = lambda df, low, side: df.select("key", low.alias("low"), F.lit(-1).alias("high"), F.lit(side).alias("side"), "id")
    tasks = task(members, block, 1).unionByName(task(hubs, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)), 0))
    return materialize(compare(materialize(tasks, "similar-components")), "similar-components")


def _open_tasks(members: DataFrame, links: DataFrame) -> DataFrame:
    """Tasks for all pairs of a neighbourhood that ``links`` don't connect yet.

    Blocks of documents outside the largest connected part meet each other and
    the blocks of that part, which don't meet among themselves."""
    large = members.where("blocks > 1").join(connected_components(links), F.col("id") == F.col("vertex"), "left").select(
        "key", "id", "n_shingles", F.coalesce("component", "id").alias("component")
    )
    parts = large.groupBy("key", "component").agg(F.count("*").alias("n")).groupBy("key").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts")
    )
    large = materialize(
        large.join(parts.where("parts > 1"), "key")
        .select("key", "id", "n_shingles", (F.col("component") == F.col("largest")).alias("joined")),
        "similar-components",
    )
    size = lambda side: _blocks(F.count_if(side), F.sum(F.when(side, F.col("n_shingles")).otherwise(0)))
    sizes = large.groupBy("key").agg(size(~F.col("joined")).alias("outer"), size(F.col("joined")).alias("inner"))
    small = members.where("blocks = 1").select(
        "key", "id", F.lit(False).alias("joined"), F.lit(1).alias("outer"), F.lit(0).alias("inner")
    )
    joined, outer, inner = F.col("joined"), F.col("outer"), F.col("inner")
    own = F.pmod(F.xxhash64("id"), F.when(joined, inner).otherwise(outer)) + F.when(joined, outer).otherwise(0)
    others = F.when(joined, outer).otherwise(outer + inner)
    tasks = (
        large.join(sizes, "key").select(small.columns).unionByName(small)
        .withColumn("own", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), others - 1)))
        .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                F.when(joined, 2).otherwise((F.col("own") > F.col("other")).cast("int")).alias("side"), "id")
    )
    return materialize(tasks, "similar-components")


def similar_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """One row per document: (``id_col``, n_shingles, component_id).

    Words are runs of anything but ASCII white space, A-Z in lower case. A text
    of fewer than ``words`` words has its whole sequence as its only shingle.
    Two documents link when 100 * intersection >= ``percent`` * union.
    component_id is the smallest id reachable by links, the document's own
    included. Null, empty and blank texts have no shingles and link with
    nothing. Repeated rows each get a row; rows with the same id count as
    linked. A null id gets the component of an equal text, or null. Other
    columns are ignored."""
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType
    sketch = materialize(
        rows.mapInArrow(
            _sketch(words, percent),
            T.StructType([T.StructField("id", id_type)]
                         + [T.StructField(c, T.LongType()) for c in ("n_shingles", "set_a", "set_b")]
                         + [T.StructField("keys", T.ArrayType(T.LongType()))]),
        ),
        "similar-components",
    )
    same = ["n_shingles", "set_a", "set_b"]
    classes = materialize(
        sketch.where("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first")), "similar-components"
    )
    firsts = sketch.join(classes.select(F.col("first").alias("id")), "id", "left_semi")
    signed = firsts.select("id", "n_shingles", F.explode("keys").alias("key"))
    # Signatures that bring the same documents together count once.
    shared = (
        signed.groupBy("key")
        .agg(F.count("*").alias("rows"), F.sum(F.xxhash64("id").cast("decimal(20,0)")).alias("members"),
             F.sum("n_shingles").alias("shingles"))
        .where("rows > 1")
        .groupBy("rows", "members", "shingles").agg(F.min("key").alias("key"))
    )
    members = materialize(
        signed.join(shared.select("key", _blocks(F.col("rows"), F.col("shingles")).alias("blocks")), "key"), "similar-components"
    )
    compare = lambda tasks: _compared(tasks, rows, words, percent)
    links = _hub_links(members.where("blocks > 1"), compare)
    links = links.unionByName(compare(_open_tasks(members, links)))
    components = connected_components(links)
    groups = classes.join(components, classes["first"] == components["vertex"], "left").select(
        *same, F.coalesce("component", "first").alias("component")
    )
    found = sketch.join(groups, same, "left")
    return found.select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )



def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose three-word shingles overlap by nine tenths, with their component."""
    return similar_components(read_table(spark, data_dir, "documents"), words=3, percent=90)
