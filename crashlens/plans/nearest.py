"""The nearest crashes that had happened before each crash.

Crashes are points on the unit sphere in three dimensions, so neither the date
line nor the poles need care, and straight distances order them like distances
on the ground. A tree of cubes, each split until it holds few crashes, gives
every crash three steps:

1. the nearest earlier crashes of its own leaf bound the search radius;
2. the first crashes of its own leaf have too few earlier ones there. The
   earliest crashes of ever larger cubes around them give their radius;
3. only leaves within the radius that hold an earlier crash are searched.

Few crashes of each cube need a wider search than the cube itself, so the work
follows the number of crashes, in crowded and in empty areas. Crashes of one
leaf with a like radius look for leaves in reach together, so that few rows
move; each of them then visits only those within its own radius.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.plans.spatial import located
from crashlens.sources.storage import kept
from crashlens.sources.tables import read_table

EARTH_KM = 6371.0
#: Splits per axis of the finest cubes (some 12 m wide), and splits from one level to the next.
BITS, STEP = 20, 1
#: Most crashes of a leaf; only the finest cubes may hold more, and are then stored in several blocks.
LEAF = 64
#: Earliest crashes kept of each cube, as a multiple of those asked for: the more, the closer the first bound.
FIRST = 3
#: Parts in which the crashes of one place are thinned out first.
PARTS = 64


def _spread(value: Column) -> Column:
    """The bits of a coordinate's cell number, two free bits after each."""
    cell = F.greatest(F.lit(0), F.least(F.lit(2**BITS - 1), F.floor((value + 1) * 2 ** (BITS - 1))))
    bits = [F.shiftleft(F.shiftright(cell, i).bitwiseAND(F.lit(1)), 3 * i) for i in range(BITS)]
    return sum(bits[1:], bits[0])


def _points(crashes: DataFrame) -> DataFrame:
    """Crashes with a time and a place: id, t, x, y, z and the code of their finest cube."""
    usable = located(crashes).where(
        F.col("CRASH_TS").isNotNull() & F.col("LATITUDE").between(-90, 90) & F.col("LONGITUDE").between(-180, 180)
    )
    # One longitude for the date line and for each pole, so that equal places tie exactly.
    one = F.when(F.abs("LATITUDE") == 90, 0.0).when(F.col("LONGITUDE") == 180, -180.0).otherwise(F.col("LONGITUDE"))
    lat, lon = F.radians("LATITUDE"), F.radians(one)
    places = usable.select(
        F.col("CRASH_ID").alias("id"), F.unix_micros("CRASH_TS").alias("t"),
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    code = _spread(F.col("x")) + 2 * _spread(F.col("y")) + 4 * _spread(F.col("z"))
    return places.withColumn("code", code)


def _candidates(points: DataFrame, k: int) -> DataFrame:
    """Drops crashes that can't be among anyone's ``k`` nearest, because ``k``
    others of the same place are as early and come first by id.

    Each of ``k`` passes takes the crashes with a smaller id than all before
    them; whoever is left then has one such crash in every pass."""
    points = points.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(PARTS)))
    for part in (["part"], []):
        before = Window.partitionBy("x", "y", "z", *part).orderBy("t", "id").rowsBetween(Window.unboundedPreceding, -1)
        points = points.withColumn("taken", F.lit(False))
        for _ in range(k):
            smallest = F.min(F.when(~F.col("taken"), F.col("id"))).over(before)
            points = points.withColumn("smallest", smallest).withColumn(
                "taken", F.col("taken") | F.col("smallest").isNull() | (F.col("id") < F.col("smallest"))
            )
        points = points.where("taken").drop("taken", "smallest", *part)
    return points


def _crowded(candidates: DataFrame) -> DataFrame:
    """(above, cube, split): the cubes that are split, by level and key, with one bit for each part that is split again.

    Each holds more than ``LEAF`` crashes, but for the outermost, so they are few."""
    cells = candidates.groupBy("code").agg(F.count("*").alias("n"))
    around = cells.select("code", "n", F.explode(F.expr(f"sequence(0, {BITS - STEP}, {STEP})")).alias("above"))
    cubes = around.groupBy("above", F.expr(f"shiftright(code, 3 * ({BITS} - above))").alias("cube")).agg(F.sum("n").alias("n"))
    itself = "struct(above, cube, 0L AS split)"
    outer = f"struct(above - {STEP} AS above, shiftright(cube, {3 * STEP}) AS cube, {_bit('cube')} AS split)"
    split = cubes.where((F.col("n") > LEAF) | (F.col("above") == 0)).select(F.explode(F.expr(f"array({itself}, {outer})")).alias("c"))
    return split.select("c.*").where("above >= 0").groupBy("above", "cube").agg(F.bit_or("split").alias("split"))


def _bit(cube: str) -> str:
    """The bit of a cube among the parts of the next larger one."""
    return f"shiftleft(1L, CAST({cube} & {8**STEP - 1} AS INT))"


def _in_leaves(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """``rows`` with level and key of their leaf: the part, not split itself, of a cube that is."""
    around = rows.withColumn("above", F.explode(F.expr(f"sequence(0, {BITS - STEP}, {STEP})"))).withColumns({
        "cube": F.expr(f"shiftright(code, 3 * ({BITS} - above))"),
        "key": F.expr(f"shiftright(code, 3 * ({BITS - STEP} - above))"),
    })
    return around.join(F.broadcast(crowded), ["above", "cube"]).where(f"split & {_bit('key')} = 0").withColumn(
        "level", F.col("above") + STEP
    ).drop("above", "cube", "split", "code")


def _d2(p: str) -> str:
    return f"({p}.x - x) * ({p}.x - x) + ({p}.y - y) * ({p}.y - y) + ({p}.z - z) * ({p}.z - z)"


def _nearest_in_block(k: int, within: str) -> Column:
    """The ``k`` nearest earlier crashes of a block as (d2, id), nearest first."""
    near = f"transform(filter(crashes, p -> p.t < t), p -> struct({_d2('p')} AS d2, p.id AS id))"
    return F.expr(f"slice(array_sort(filter({near}, c -> c.d2 <= {within})), 1, {k})")


def _first_in_cubes(leaves: DataFrame, k: int) -> DataFrame:
    """(level, key, around): for each leaf the earliest crashes, ``FIRST * k`` at most, of every cube around it that has ``k``."""
    def outwards(rows: DataFrame) -> DataFrame:
        """Every row once for each cube around its leaf."""
        wider = rows.withColumn("up", F.explode(F.expr(f"sequence(0, level - {STEP}, {STEP})")))
        return wider.withColumn("cube", F.expr("shiftright(key, 3 * (level - up))")).drop("crashes")

    first = F.row_number().over(Window.partitionBy("up", "cube").orderBy("p.t", "p.id"))
    earliest = outwards(leaves.withColumn("p", F.explode(F.expr(f"slice(array_sort(crashes), 1, {FIRST * k})"))))
    earliest = earliest.select("up", "cube", "p").withColumn("nth", first).where(F.col("nth") <= FIRST * k)
    cubes = earliest.groupBy("up", "cube").agg(F.collect_list("p").alias("first")).where(F.size("first") >= k)
    return outwards(leaves).join(cubes, ["up", "cube"]).groupBy("level", "key").agg(F.collect_list("first").alias("around"))


def _depth(reach: Column, most: Column) -> Column:
    """The level of the smallest cubes at least twice as wide as ``reach``, ``most`` at most."""
    return F.least(most, F.greatest(F.lit(0), F.floor(-F.log2(reach) / STEP) * STEP)).cast("int")


def _cubes_in_reach(searches: DataFrame) -> DataFrame:
    """One row for each cube (near, cube) that a search from low to high must look into.

    Cubes at least as wide as the search: two per axis cover it. Leaves lie in
    one of them (``whole`` false) or are themselves a larger cube (``whole`` true)."""
    half = F.greatest(*[F.col(f"to_{c}") - F.col(f"from_{c}") for c in "xyz"]) / 2 * (1 + 1e-9)
    ends = {f"{c}{i}": _spread(F.col(f"{end}_{c}")) for c in "xyz" for i, end in enumerate(("from", "to"))}
    corners = [F.col(f"x{i}") + 2 * F.col(f"y{j}") + 4 * F.col(f"z{m}") for i in (0, 1) for j in (0, 1) for m in (0, 1)]
    searches = searches.withColumn("deepest", _depth(half, F.lit(BITS))).withColumns(ends).withColumn("corners", F.array(*corners))
    cubes = F.expr(
        f"array_distinct(flatten(transform(corners, c -> transform(sequence(0, deepest, {STEP}), l -> "
        f"struct(l AS near, shiftright(c, 3 * ({BITS} - l)) AS cube, l < deepest AS whole)))))"
    )
    return searches.withColumn("c", F.explode(cubes)).select("*", "c.*").drop("c", "corners", "deepest", *ends)


def _visits(own: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each crash once for every block within its radius, but the first of its own leaf, that holds an earlier crash."""
    reach = F.sqrt("radius2") * (1 + 1e-9) + 1e-15
    searches = own.drop("best").withColumn("depth", _depth(reach, F.col("level")))
    alike = searches.groupBy("level", "key", "depth").agg(
        F.max("t").alias("last"), *[F.min(F.col(c) - reach).alias(f"from_{c}") for c in "xyz"],
        *[F.max(F.col(c) + reach).alias(f"to_{c}") for c in "xyz"],
    )
    box = blocks.drop("crashes").withColumnsRenamed({"level": "leaf_level", "key": "leaf_key"})
    inside = F.expr(f"transform(sequence(0, leaf_level, {STEP}), l -> struct(l AS near, false AS whole))")
    itself = F.expr("array(struct(leaf_level AS near, true AS whole))")
    tree = box.select("*", F.inline(F.concat(inside, itself))).withColumn(
        "cube", F.expr("shiftright(leaf_key, 3 * (leaf_level - near))")
    )
    meet = [(F.col(f"low_{c}") <= F.col(f"to_{c}")) & (F.col(f"high_{c}") >= F.col(f"from_{c}")) for c in "xyz"]
    other = (F.col("leaf_level") != F.col("level")) | (F.col("leaf_key") != F.col("key")) | (F.col("part") > 0)
    pairs = _cubes_in_reach(alike).join(tree, ["near", "cube", "whole"]).where(
        (F.col("first") < F.col("last")) & meet[0] & meet[1] & meet[2] & other
    ).select("level", "key", "depth", *box.columns)
    gap = [F.greatest(F.col(f"low_{c}") - F.col(c), F.col(c) - F.col(f"high_{c}"), F.lit(0.0)) for c in "xyz"]
    return searches.join(pairs, ["level", "key", "depth"]).where(
        (F.col("first") < F.col("t")) & (sum(g * g for g in gap) <= F.col("radius2"))
    ).select("id", "t", "x", "y", "z", "radius2", F.col("leaf_level").alias("level"), F.col("leaf_key").alias("key"), "part")


def nearest_earlier_crashes(crashes: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest crashes with a smaller CRASH_TS for each crash, or all if there are fewer.

    One row per crash and earlier crash: CRASH_ID, position (1 is the nearest;
    equal distances by id), earlier_crash_id and distance_km along the ground.
    Crashes without a time or a usable place take no part. CRASH_ID is unique."""
    points = _points(crashes)
    candidates = kept(_candidates(points, k))
    crowded = kept(_crowded(candidates))
    nth = F.row_number().over(Window.partitionBy("level", "key").orderBy("t", "id"))
    blocks = kept(
        _in_leaves(candidates, crowded).withColumn("part", F.floor((nth - 1) / LEAF)).groupBy("level", "key", "part").agg(
            F.collect_list(F.struct("t", "x", "y", "z", "id")).alias("crashes"), F.min("t").alias("first"),
            *[f(c).alias(f"{name}_{c}") for name, f in (("low", F.min), ("high", F.max)) for c in "xyz"],
        )
    )

    leaves = blocks.where("part = 0").select("level", "key", "crashes")
    leaves = leaves.join(_first_in_cubes(leaves, k), ["level", "key"], "left")
    # As near are k earlier crashes of a cube around the leaf; if none has so many, all crashes are in reach.
    reach = f"try_element_at(array_sort(transform(filter(c, p -> p.t < t), p -> {_d2('p')})), {k})"
    wide = F.expr(f"coalesce(array_min(transform(around, c -> {reach})), 4.1D)")
    own = _in_leaves(points, crowded).join(leaves, ["level", "key"]).withColumn("best", _nearest_in_block(k, "4.1"))
    own = own.withColumn("radius2", F.when(F.size("best") == k, F.expr(f"try_element_at(best, {k}).d2")).otherwise(wide))
    own = kept(own.drop("crashes", "around"))

    others = _visits(own, blocks).join(blocks.select("level", "key", "part", "crashes"), ["level", "key", "part"]).select(
        "id", _nearest_in_block(k, "radius2").alias("best")
    )
    found = own.select("id", "best").unionByName(others).where(F.size("best") > 0)
    best = found.groupBy("id").agg(F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k).alias("best"))
    return best.select(F.col("id").alias("CRASH_ID"), F.posexplode("best").alias("at", "e")).select(
        "CRASH_ID", (F.col("at") + 1).alias("position"), F.col("e.id").alias("earlier_crash_id"),
        (2 * EARTH_KM * F.asin(F.least(F.lit(1.0), F.sqrt("e.d2") / 2))).alias("distance_km"),
    )


def nearest_earlier_crashes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_earlier_crashes(read_table(spark, data_dir, "crashes"))
