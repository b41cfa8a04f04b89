"""Where crashes cluster: map cells, hotspot centres and chains of crashes
close in place and time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.graph import connected_components
from crashlens.operators.ranking import top_k
from crashlens.plans.current import write_table
from crashlens.sources.storage import materialize, run_dir
from crashlens.sources.tables import read_table


def _has_location():
    lat, lon = F.col("LATITUDE"), F.col("LONGITUDE")
    return lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))


def located(crashes: DataFrame) -> DataFrame:
    """Crashes with both coordinates and not the (0, 0) junk point."""
    return crashes.where(_has_location())


# Missing locations ---------------------------------------------------------
def crash_location_repair(crashes: DataFrame) -> DataFrame:
    """Every crash with a location: its own, or else the mean of the located
    crashes of its city, or else of its county. Only crashes without a location
    are joined to the means, one row per city and county."""
    known = located(crashes)

    def means(keys: list[str], lat: str, lon: str) -> DataFrame:
        return known.dropna(subset=keys).groupBy(*keys).agg(F.avg("LATITUDE").alias(lat), F.avg("LONGITUDE").alias(lon))

    estimated = (
        crashes.where(~_has_location()).select("CRASH_ID", "CNTY_ID", "CITY_ID")
        .join(means(["CNTY_ID", "CITY_ID"], "city_lat", "city_lon"), ["CNTY_ID", "CITY_ID"], "left")
        .join(means(["CNTY_ID"], "county_lat", "county_lon"), "CNTY_ID", "left")
    )
    source = (
        F.when(F.col("city_lat").isNotNull(), "CITY").when(F.col("county_lat").isNotNull(), "COUNTY").otherwise("NONE")
    )
    return known.select(
        "CRASH_ID", F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
        F.lit("REPORTED").alias("location_source"),
    ).unionByName(estimated.select(
        "CRASH_ID", F.coalesce("city_lat", "county_lat").alias("latitude"),
        F.coalesce("city_lon", "county_lon").alias("longitude"), source.alias("location_source"),
    ))


def crash_location_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash_location_repair(read_table(spark, data_dir, "crashes"))


# Grid cells ----------------------------------------------------------------
def grid_hotspot_counts(crashes: DataFrame, k: int = 100, cells_per_degree: int = 100) -> DataFrame:
    cells = located(crashes).select(
        F.floor(F.col("LATITUDE") * cells_per_degree).cast("int").alias("cell_lat"),
        F.floor(F.col("LONGITUDE") * cells_per_degree).cast("int").alias("cell_lon"),
    )
    counts = cells.groupBy("cell_lat", "cell_lon").agg(F.count(F.lit(1)).alias("crashes"))
    return top_k(counts, "crashes", ["cell_lat", "cell_lon"], k)


# Hotspot centres -----------------------------------------------------------
def _distances(centres: list[tuple[float, float]]):
    """Squared Euclidean distances (in degrees) to every centre."""
    return F.array(
        *[
            (F.col("lat") - F.lit(a)) * (F.col("lat") - F.lit(a)) + (F.col("lon") - F.lit(b)) * (F.col("lon") - F.lit(b))
            for a, b in centres
        ]
    )


def _nearest(centres: list[tuple[float, float]]):
    """Index of the nearest centre (ties to the lower index)."""
    d = _distances(centres)
    return (F.array_position(d, F.array_min(d)) - 1).cast("int")


def _lloyd_step(points: DataFrame, centres: list[tuple[float, float]]):
    stats = points.groupBy(_nearest(centres).alias("cluster_id")).agg(
        (F.sum(F.col("lat") * F.col("n")) / F.sum("n")).alias("lat"),
        (F.sum(F.col("lon") * F.col("n")) / F.sum("n")).alias("lon"), F.sum("n").alias("n"),
    ).collect()
    return {r["cluster_id"]: (r["lat"], r["lon"], r["n"]) for r in stats}


def kmeans_fixed_point(points: DataFrame, k: int, seed: int = 7) -> DataFrame:
    """Cluster (lat, lon) points into ``k`` clusters and refine to a Lloyd
    fixed point: every centre is the mean of the points nearest to it.

    Spark ML's k-means|| seeds and runs the bulk of the iterations; the
    refinement rounds then run Lloyd steps as plain aggregations until no
    centre moves. Only the ``k`` centres reach the driver.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    # Points at one place count as one with a weight.
    places = points.select(F.col("lat").cast("double"), F.col("lon").cast("double")).groupBy("lat", "lon")
    pts = places.agg(F.count(F.lit(1)).cast("double").alias("n")).cache()
    vec = VectorAssembler(inputCols=["lat", "lon"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features", weightCol="n").fit(vec)
    centres = [(float(c[0]), float(c[1])) for c in model.clusterCenters()]
    while True:
        stats = _lloyd_step(pts, centres)
        empty = [i for i in range(len(centres)) if i not in stats]
        if empty:
            # Re-seed an empty cluster with the point farthest from its centre.
            far = pts.withColumn("d", F.array_min(_distances(centres))).orderBy(F.desc("d"), "lat", "lon").first()
            if far and far["d"] > 0:
                centres[empty[0]] = (far["lat"], far["lon"])
                continue
            # Fewer places than clusters: the rest stay empty.
        new = [stats[i][:2] if i in stats else c for i, c in enumerate(centres)]
        moved = max(abs(a - c) + abs(b - d) for (a, b), (c, d) in zip(new, centres))
        centres = new
        # Distributed averages may differ in the last bits between rounds
        # (partial sums merge in any order), so "no move" allows 1e-12.
        if moved <= 1e-12:
            break
    final = _lloyd_step(pts, centres)
    pts.unpersist()
    spark = points.sparkSession
    rows = [(i, centres[i][0], centres[i][1], int(final.get(i, (0, 0, 0))[2])) for i in range(len(centres))]
    return spark.createDataFrame(rows, "cluster_id int, center_lat double, center_lon double, crashes long")


def crash_hotspot_kmeans(crashes: DataFrame, k: int = 25, seed: int = 7) -> DataFrame:
    pts = located(crashes).select(F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"))
    return kmeans_fixed_point(pts, k, seed)


# Chains of crashes ---------------------------------------------------------
# A cell's neighbours in (time bucket, latitude cell, longitude cell), one of
# each opposite pair, and the cell itself.
_OFFSETS = [(t, a, o) for t in (-1, 0, 1) for a in (-1, 0, 1) for o in (-1, 0, 1) if (t, a, o) >= (0, 0, 0)]


def crash_links(crashes: DataFrame, minutes: int = 30, degrees: float = 0.01) -> DataFrame:
    """Links (src < dst) that connect all crashes of a county that chain
    together: crashes within ``minutes`` and ``degrees`` in both latitude and
    longitude. Every link is such a pair, but not every pair is a link, so
    their number follows the crashes however crowded a place is.

    Cells are as wide as the limits. All crashes of a cell link to the one
    nearest its middle. Two neighbouring cells then need a single link: sought
    first between these two crashes, then between those that lie farthest
    towards each other. Only where they are too far apart as well are crashes
    of both cells compared.
    """
    window_us = minutes * 60 * 1_000_000
    width = degrees * (1 + 1e-6)  # a little wider, so that rounding never puts a pair two cells apart

    def near(p: Column, q: Column) -> Column:
        return (
            (F.abs(p["t"] - q["t"]) <= window_us)
            & (F.abs(p["lat"] - q["lat"]) <= degrees)
            & (F.abs(p["lon"] - q["lon"]) <= degrees)
        )

    def touch(low: Column, high: Column, other_low: Column, other_high: Column) -> Column:
        """Whether two boxes come within the limits of each other."""
        gap = lambda c: F.greatest(other_low[c] - high[c], low[c] - other_high[c])
        return (gap("t") <= window_us) & (gap("lat") <= degrees) & (gap("lon") <= degrees)

    point = F.struct(
        F.col("CRASH_ID").alias("id"), F.unix_micros("CRASH_TS").alias("t"),
        F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon"),
    )
    p = F.col("p")
    points = located(crashes).where(F.col("CNTY_ID").isNotNull() & F.col("CRASH_TS").isNotNull()).select(
        "CNTY_ID", point.alias("p")
    ).select(
        F.struct(
            "CNTY_ID", F.floor(p["t"] / window_us).alias("t"), F.floor(p["lat"] / width).alias("lat"),
            F.floor(p["lon"] / width).alias("lon"),
        ).alias("cell"),
        "p",
    )
    off_middle = F.greatest(*[F.abs(p[c] / width - F.col("cell")[c] - 0.5) for c in ("lat", "lon")])
    corner = lambda f: F.struct(*[f(p[c]).alias(c) for c in ("t", "lat", "lon")])
    cells = points.groupBy("cell").agg(
        F.min_by("p", off_middle).alias("hub"), corner(F.min).alias("low"), corner(F.max).alias("high")
    )
    hub = F.col("hub")
    # Only a cell whose crashes all lie on its very rim can fail to be whole.
    cells = materialize(cells.withColumn("whole", near(hub, F.col("low")) & near(hub, F.col("high"))), "crash_cells")
    inside = points.join(cells.select("cell", "hub"), "cell").where((p["id"] != hub["id"]) & near(p, hub)).select(
        hub["id"].alias("a"), p["id"].alias("b")
    )

    offsets = F.array(*[F.struct(*[F.lit(x).alias(c) for c, x in zip(("t", "lat", "lon"), o)]) for o in _OFFSETS])
    cell, off = F.col("cell"), F.col("off")
    first = cells.select("*", F.explode(offsets).alias("off")).select(
        cell.alias("first"), "off", *[F.col(c).alias(f"{c}1") for c in ("hub", "low", "high", "whole")],
        F.struct(cell["CNTY_ID"].alias("CNTY_ID"), *[(cell[c] + off[c]).alias(c) for c in ("t", "lat", "lon")]).alias("second"),
    )
    second = cells.select(cell.alias("second"), *[F.col(c).alias(f"{c}2") for c in ("hub", "low", "high", "whole")])
    pairs = first.join(second, "second").where(
        ((F.col("first") != F.col("second")) | ~F.col("whole1"))
        & touch(F.col("low1"), F.col("high1"), F.col("low2"), F.col("high2"))
    )
    both_whole = F.col("whole1") & F.col("whole2")
    single = (F.col("low1") == F.col("high1")) & (F.col("low2") == F.col("high2"))
    pairs = pairs.withColumn("linked", near(F.col("hub1"), F.col("hub2")))
    pairs = materialize(pairs.where(F.col("linked") | ~single), "crash_cells")
    links = inside.unionByName(pairs.where("linked").select(F.col("hub1.id").alias("a"), F.col("hub2.id").alias("b")))
    pairs = pairs.where(~(F.col("linked") & both_whole)).drop("linked")
    if not pairs.isEmpty():
        links = links.unionByName(_links_between(pairs, points, near, touch, window_us, degrees))
    return links.where("a <> b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))


def _links_between(pairs: DataFrame, points: DataFrame, near, touch, window_us: int, degrees: float) -> DataFrame:
    """Links (a, b) between the crashes of each pair of cells: one is enough for whole cells."""
    cell, off, p, q = (F.col(c) for c in ("cell", "off", "p", "q"))
    both_whole = F.col("whole1") & F.col("whole2")
    ahead = off["t"] * p["t"] / window_us + off["lat"] * p["lat"] / degrees + off["lon"] * p["lon"] / degrees
    ends = pairs.select(
        "first", "second", "off",
        F.explode(F.array(F.struct(F.col("first").alias("cell"), F.lit(1).alias("way")),
                          F.struct(F.col("second").alias("cell"), F.lit(-1).alias("way")))).alias("end"),
    ).select("first", "second", "off", "end.cell", "end.way")
    farthest = lambda way: F.max_by("p", F.when(F.col("way") == way, ahead * way))
    closest = ends.join(points, "cell").groupBy("first", "second").agg(farthest(1).alias("x"), farthest(-1).alias("y"))
    closest = materialize(closest.withColumn("linked", near(F.col("x"), F.col("y"))), "crash_cells")
    between = closest.where("linked").select(F.col("x.id").alias("a"), F.col("y.id").alias("b"))

    open_pairs = pairs.join(closest.select("first", "second", "linked"), ["first", "second"]).where(
        ~F.col("linked") | ~both_whole
    )
    compared = (
        open_pairs.join(points.select(cell.alias("first"), "p"), "first").where(touch(p, p, F.col("low2"), F.col("high2")))
        .join(points.select(cell.alias("second"), p.alias("q")), "second").where(touch(q, q, F.col("low1"), F.col("high1")))
        .where(near(p, q))
        .groupBy("first", "second", F.when(~both_whole, F.struct(p["id"], q["id"])).alias("each"))
        .agg(F.min(F.struct(p["id"].alias("a"), q["id"].alias("b"))).alias("link")).select("link.a", "link.b")
    )
    return between.unionByName(compared)


def secondary_crash_groups(crashes: DataFrame) -> DataFrame:
    """Crashes in chained groups of at least two: CRASH_ID, group_id (the
    smallest CRASH_ID of the group) and group_size."""
    comp = connected_components(crash_links(crashes))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("CRASH_ID"), F.col("component").alias("group_id"), "group_size"
    )


def grid_hotspot_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return grid_hotspot_counts(read_table(spark, data_dir, "crashes"))


def crash_hotspot_kmeans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash_hotspot_kmeans(read_table(spark, data_dir, "crashes"))


def secondary_crash_groups_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Find the groups and write the crash-to-group table; return it."""
    out = out or run_dir(spark, "crash_groups")
    return write_table(secondary_crash_groups(read_table(spark, data_dir, "crashes")), out)


def crash_chain_summary_by_county(crashes: DataFrame) -> DataFrame:
    """Per county: crashes, crashes that belong to a chain of at least two,
    the number of chains, the largest chain and the share of crashes in
    chains (chains never cross counties)."""
    groups = secondary_crash_groups(crashes)
    per = crashes.where(F.col("CNTY_ID").isNotNull()).select("CRASH_ID", "CNTY_ID").join(groups, "CRASH_ID", "left")
    g = per.groupBy("CNTY_ID").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count("group_id").alias("chained_crashes"),
        F.count_distinct("group_id").alias("chains"),
        F.coalesce(F.max("group_size"), F.lit(0)).cast("long").alias("largest_chain"),
    )
    return g.withColumn("chained_share", F.col("chained_crashes") / F.col("crashes"))


def crash_chain_summary_by_county_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash_chain_summary_by_county(read_table(spark, data_dir, "crashes"))
