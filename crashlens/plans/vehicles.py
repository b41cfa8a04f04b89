"""Vehicles followed through their crashes by identification number."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.labels import damage_level
from crashlens.functions.time import utc_date
from crashlens.operators.graph import connected_components
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_table, read_tables


def clean_vin(vin: str | Column = "VIN") -> Column:
    """The number trimmed and in capitals; null unless it has 17 letters and digits, no
    I, O or Q, and not only one of them."""
    text = F.upper(F.trim(vin))
    usable = text.rlike("^[A-HJ-NPR-Z0-9]{17}$") & ~text.rlike(r"^(.)\1*$")
    return F.when(usable, text)


def vin_rows(vehicle_ids: DataFrame) -> DataFrame:
    """(VIN, CRASH_ID, UNIT_NBR) of usable numbers, repeated rows included."""
    return vehicle_ids.select(clean_vin().alias("VIN"), "CRASH_ID", "UNIT_NBR").where(F.col("VIN").isNotNull())


def vehicle_crash_histories(vehicle_ids: DataFrame, crashes: DataFrame, units: DataFrame) -> DataFrame:
    """Every crash of each vehicle with at least two, in order of time, with the days
    since the one before and the worst damage level reported for the vehicle."""
    damage = units.groupBy("CRASH_ID", "UNIT_NBR").agg(F.max(damage_level("VEH_DMAG_SCL_1_ID")).alias("damage_level"))
    seen = vin_rows(vehicle_ids).distinct().join(damage, ["CRASH_ID", "UNIT_NBR"], "left")
    per_crash = seen.groupBy("VIN", "CRASH_ID").agg(F.max("damage_level").alias("damage_level"))
    vehicle = Window.partitionBy("VIN")
    in_time = vehicle.orderBy(F.col("CRASH_TS").asc_nulls_last(), "CRASH_ID")
    day = utc_date("CRASH_TS")
    return (
        per_crash.join(crashes.select("CRASH_ID", "CRASH_TS"), "CRASH_ID")
        .withColumn("crashes", F.count("*").over(vehicle)).where("crashes > 1")
        .select(
            "VIN", "CRASH_ID", F.row_number().over(in_time).alias("crash_number"), "CRASH_TS",
            F.datediff(day, F.lag(day).over(in_time)).alias("days_since_previous"), "damage_level",
        )
    )


def staged_crash_rings(vehicle_ids: DataFrame, together: int = 2) -> DataFrame:
    """Vehicles that crashed with each other at least ``together`` times, in rings of
    such links: VIN, ring_id (the ring's smallest VIN), its vehicles and the crashes that
    at least two of them were in.

    Only vehicles with that many crashes can be linked, so all others leave before the
    vehicles of a crash are paired."""
    seen = vin_rows(vehicle_ids).select("VIN", "CRASH_ID").distinct()
    often = seen.groupBy("VIN").agg(F.count("*").alias("crashes")).where(F.col("crashes") >= together)
    seen = materialize(seen.join(often.select("VIN"), "VIN", "left_semi"), "crash_rings")
    links = (
        seen.withColumnRenamed("VIN", "a").join(seen.withColumnRenamed("VIN", "b"), "CRASH_ID").where("a < b")
        .groupBy("a", "b").agg(F.count("*").alias("crashes")).where(F.col("crashes") >= together)
    )
    rings = materialize(
        connected_components(links, "a", "b").select(F.col("vertex").alias("VIN"), F.col("component").alias("ring_id")), "crash_rings"
    )
    vehicles = rings.groupBy("ring_id").agg(F.count("*").alias("ring_vehicles"))
    crashes = (
        seen.join(rings, "VIN").groupBy("ring_id", "CRASH_ID").agg(F.count("*").alias("members")).where("members > 1")
        .groupBy("ring_id").agg(F.count("*").alias("ring_crashes"))
    )
    return rings.join(vehicles, "ring_id").join(crashes, "ring_id").select("VIN", "ring_id", "ring_vehicles", "ring_crashes")


def vehicle_crash_histories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicle_crash_histories(*read_tables(spark, data_dir, "vehicle_ids", "crashes", "units"))


def staged_crash_rings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_crash_rings(read_table(spark, data_dir, "vehicle_ids"))
