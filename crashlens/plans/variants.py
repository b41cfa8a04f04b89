"""The documented questions of the report, answered as documented.

The report analyses count unit-person pairs of a crash; these variants
count crashes, unit records or vehicles, and the ``*_own_*`` / ``*_drivers``
forms link each person to their own unit by (CRASH_ID, UNIT_NBR).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import converts_to_int32, damage_level, licensed
from crashlens.operators.pairs import expand_counts, pair_counts, side_counts
from crashlens.operators.ranking import keep_values, rank_order, top_k
from crashlens.plans.analyses import alcohol_factor, colours_ranked
from crashlens.schema import (
    AIRBAG_NOT_DEPLOYED,
    INSURED_LABEL,
    KILLED,
    NO_PROPERTY_DAMAGE,
    OWN_DRIVER_TYPES,
)
from crashlens.sources.tables import read_table

ON = ["CRASH_ID"]
VEHICLE = ["CRASH_ID", "UNIT_NBR"]


def _not_null(*cols):
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def _valid_make():
    return F.col("VEH_MAKE_ID").isNotNull() & (F.col("VEH_MAKE_ID") != "NA")


def crash_ids(df: DataFrame) -> DataFrame:
    """Distinct non-null crash ids of ``df``."""
    return df.select("CRASH_ID").where(F.col("CRASH_ID").isNotNull()).distinct()


def crashes_by_male_deaths(person: DataFrame, min_deaths_exclusive: int = 2) -> DataFrame:
    """Crashes whose male person rows together report more than two deaths."""
    sums = (
        person.where(F.col("PRSN_GNDR_ID") == "MALE")
        .groupBy("CRASH_ID")
        .agg(F.sum("DEATH_CNT").cast("long").alias("male_deaths"))
    )
    return sums.where(F.col("male_deaths") > min_deaths_exclusive)


def fatal_no_airbag_crashes(person: DataFrame) -> DataFrame:
    return crash_ids(
        person.where(
            (F.col("PRSN_INJRY_SEV_ID") == KILLED) & (F.col("PRSN_AIRBAG_ID") == AIRBAG_NOT_DEPLOYED)
        )
    )


def top_makes_fatal_no_airbag_by_unit(units: DataFrame, person: DataFrame, k: int = 5) -> DataFrame:
    """Top makes by unit rows of crashes with a killed person whose airbag
    did not deploy; each unit row counts once."""
    per_crash = side_counts(units.where(_valid_make()), ON, ["VEH_MAKE_ID"], "__n")
    kept = per_crash.join(fatal_no_airbag_crashes(person), ON, "left_semi")
    counts = kept.groupBy("VEH_MAKE_ID").agg(F.sum("__n").alias("unit_count"))
    return top_k(counts, "unit_count", ["VEH_MAKE_ID"], k)


def licensed_crashes(person: DataFrame) -> DataFrame:
    return crash_ids(person.where(licensed()))


def licensed_hit_and_run_units(units: DataFrame, person: DataFrame) -> DataFrame:
    """Hit-and-run unit rows of crashes with a licensed person, each once."""
    per_crash = side_counts(units.where(F.col("VEH_HNR_FL") == "Y"), ON, [], "__n")
    kept = per_crash.join(licensed_crashes(person), ON, "left_semi")
    return expand_counts(kept, "__n").select("CRASH_ID", F.lit("Y").alias("VEH_HNR_FL"))


STATES_WITHOUT_FEMALES_ORDER = ("crash_count", ["DRVR_LIC_STATE_ID"])


def states_without_females(person: DataFrame) -> DataFrame:
    """Distinct female-free crashes per driver licence state."""
    female = crash_ids(person.where(F.col("PRSN_GNDR_ID") == "FEMALE"))
    crash_states = person.select("CRASH_ID", "DRVR_LIC_STATE_ID").distinct()
    free = crash_states.join(female, ON, "left_anti")
    counts = free.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crash_count"))
    return counts.orderBy(*rank_order(*STATES_WITHOUT_FEMALES_ORDER))


def alcohol_crashes(units: DataFrame) -> DataFrame:
    return crash_ids(units.where(alcohol_factor()))


def top_alcohol_zips_by_crash(units: DataFrame, person: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIPs by distinct crashes where a unit lists alcohol."""
    zips = person.where(F.col("DRVR_ZIP").isNotNull()).select("CRASH_ID", "DRVR_ZIP").distinct()
    kept = zips.join(alcohol_crashes(units), ON, "left_semi")
    counts = kept.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("crash_count"))
    return top_k(counts, "crash_count", ["DRVR_ZIP"], k)


def insured_severe_damage_by_level(damages: DataFrame, units: DataFrame, min_level_exclusive: int = 4) -> DataFrame:
    """Crashes with an insured unit at a numeric damage level above 4 and no
    damage to other property (a crash without damages rows has none)."""
    severe = units.where(
        (F.col("FIN_RESP_TYPE_ID") == INSURED_LABEL)
        & (
            F.coalesce(damage_level("VEH_DMAG_SCL_1_ID") > min_level_exclusive, F.lit(False))
            | F.coalesce(damage_level("VEH_DMAG_SCL_2_ID") > min_level_exclusive, F.lit(False))
        )
    )
    property_damage = crash_ids(
        damages.where(
            F.col("DAMAGED_PROPERTY").isNotNull() & (F.col("DAMAGED_PROPERTY") != NO_PROPERTY_DAMAGE)
        )
    )
    return crash_ids(severe).join(property_damage, ON, "left_anti")


def top_speeding_makes_by_unit(
    charges: DataFrame, person: DataFrame, units: DataFrame, k: int = 5,
    n_states: int = 25, n_colours: int = 10,
) -> DataFrame:
    """Top makes by unit rows (each once) with a top colour and a plate state
    among those with most charges against their crashes, in crashes with a
    speed charge and a licensed person."""
    state_pairs = pair_counts(
        [(units.where(~converts_to_int32("VEH_LIC_STATE_ID")), ["VEH_LIC_STATE_ID"]), (charges, [])],
        ON,
        ["VEH_LIC_STATE_ID"],
        "__pairs",
    )
    states = top_k(state_pairs, "__pairs", ["VEH_LIC_STATE_ID"], n_states).select("VEH_LIC_STATE_ID")
    colours = colours_ranked(units, n_colours)
    chosen = keep_values(keep_values(units, colours, "VEH_COLOR_ID"), states, "VEH_LIC_STATE_ID")
    per_crash = side_counts(chosen, ON, ["VEH_MAKE_ID"], "__n")
    speed = crash_ids(charges.where(F.col("CHARGE").contains("SPEED")))
    kept = per_crash.join(speed, ON, "left_semi").join(licensed_crashes(person), ON, "left_semi")
    counts = kept.groupBy("VEH_MAKE_ID").agg(F.sum("__n").alias("unit_count"))
    return top_k(counts, "unit_count", ["VEH_MAKE_ID"], k)


def fatal_driver_no_airbag_makes(units: DataFrame, person: DataFrame, k: int = 5) -> DataFrame:
    """Top makes by distinct vehicles whose own driver was killed with the
    airbag not deployed (person linked to unit by CRASH_ID and UNIT_NBR)."""
    fatal_vehicles = (
        person.where(
            F.col("PRSN_TYPE_ID").isin(*OWN_DRIVER_TYPES)
            & (F.col("PRSN_INJRY_SEV_ID") == KILLED)
            & (F.col("PRSN_AIRBAG_ID") == AIRBAG_NOT_DEPLOYED)
            & _not_null(*VEHICLE)
        )
        .select(*VEHICLE)
        .distinct()
    )
    vehicle_makes = (
        units.where(_not_null(*VEHICLE) & _valid_make()).select(*VEHICLE, "VEH_MAKE_ID").distinct()
    )
    counted = vehicle_makes.join(fatal_vehicles, VEHICLE, "left_semi")
    counts = counted.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("vehicles"))
    return top_k(counts, "vehicles", ["VEH_MAKE_ID"], k)


def licensed_hit_and_run_drivers(units: DataFrame, person: DataFrame) -> DataFrame:
    """Hit-and-run vehicles whose own driver held a valid licence type."""
    hnr = units.where((F.col("VEH_HNR_FL") == "Y") & _not_null(*VEHICLE)).select(*VEHICLE).distinct()
    drivers = (
        person.where(F.col("PRSN_TYPE_ID").startswith("DRIVER") & licensed() & _not_null(*VEHICLE))
        .select(*VEHICLE)
        .distinct()
    )
    return hnr.join(drivers, VEHICLE, "left_semi")


def speeding_charges_by_own_make(charges: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct speed-related charges per make of the charged person's own
    vehicle (a charge counts once per distinct make of that vehicle)."""
    speed = (
        charges.where(F.upper(F.col("CHARGE")).contains("SPEED") & _not_null(*VEHICLE)).distinct()
    )
    makes = units.where(_not_null(*VEHICLE) & F.col("VEH_MAKE_ID").isNotNull()).select(
        *VEHICLE, "VEH_MAKE_ID"
    ).distinct()
    per_vehicle = speed.groupBy(*VEHICLE).agg(F.count(F.lit(1)).alias("__n"))
    joined = per_vehicle.join(makes, VEHICLE)
    return joined.groupBy("VEH_MAKE_ID").agg(F.sum("__n").alias("speeding_charges"))


# Jobs over a dataset folder ------------------------------------------------
def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def crashes_by_male_deaths_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crashes_by_male_deaths(*_t(spark, data_dir, "primary_person"))


def top_makes_fatal_no_airbag_by_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_makes_fatal_no_airbag_by_unit(*_t(spark, data_dir, "units", "primary_person"))


def licensed_hit_and_run_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return licensed_hit_and_run_units(*_t(spark, data_dir, "units", "primary_person"))


def states_without_females_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return states_without_females(*_t(spark, data_dir, "primary_person"))


def top_alcohol_zips_by_crash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_alcohol_zips_by_crash(*_t(spark, data_dir, "units", "primary_person"))


def insured_severe_damage_by_level_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insured_severe_damage_by_level(*_t(spark, data_dir, "damages", "units"))


def top_speeding_makes_by_unit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_speeding_makes_by_unit(*_t(spark, data_dir, "charges", "primary_person", "units"))


def fatal_driver_no_airbag_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatal_driver_no_airbag_makes(*_t(spark, data_dir, "units", "primary_person"))


def licensed_hit_and_run_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return licensed_hit_and_run_drivers(*_t(spark, data_dir, "units", "primary_person"))


def speeding_charges_by_own_make_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speeding_charges_by_own_make(*_t(spark, data_dir, "charges", "units"))
