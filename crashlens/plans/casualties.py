"""Casualty, vehicle and driver breakdowns over current records.

"Current" records are the latest version per key (see
:mod:`crashlens.operators.versions`); only the columns a query needs are
carried through the de-duplicating shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.labels import contains_ci, damage_level, strip_ws
from crashlens.functions.time import utc_year
from crashlens.operators.versions import current_columns
from crashlens.plans.current import write_table
from crashlens.schema import COMMERCIAL_LICENSE, KILLED, PERSON_KEY, UNIT_KEY
from crashlens.sources.storage import run_dir
from crashlens.sources.tables import read_table


def _cur_units(units: DataFrame, *cols: str) -> DataFrame:
    return current_columns(units, UNIT_KEY, cols)


def _cur_persons(person: DataFrame, *cols: str) -> DataFrame:
    return current_columns(person, PERSON_KEY, cols)


def _nonneg(c: str):
    return F.when(F.col(c) >= 0, F.col(c))


def _count():
    return F.count(F.lit(1))


# Vehicle age ---------------------------------------------------------------
def casualties_by_vehicle_age(crashes: DataFrame, units: DataFrame) -> DataFrame:
    cur = _cur_units(units, "VEH_MOD_YEAR", "TOT_INJRY_CNT", "DEATH_CNT")
    hdr = crashes.select("CRASH_ID", utc_year("CRASH_TS").alias("__yr"))
    j = cur.join(hdr, "CRASH_ID", "left")
    age = F.col("__yr") - F.col("VEH_MOD_YEAR")
    unknown = (
        F.col("__yr").isNull()
        | F.col("VEH_MOD_YEAR").isNull()
        | (F.col("VEH_MOD_YEAR") < 1950)
        | (F.col("VEH_MOD_YEAR") > F.col("__yr") + 1)
    )
    band = (
        F.when(unknown, "UNKNOWN")
        .when(age < 5, "0-4")
        .when(age < 10, "5-9")
        .when(age < 15, "10-14")
        .when(age < 20, "15-19")
        .otherwise("20+")
    )
    return j.groupBy(band.alias("age_band")).agg(
        _count().alias("units"),
        F.sum(_nonneg("TOT_INJRY_CNT")).cast("long").alias("injuries"),
        F.sum("DEATH_CNT").cast("long").alias("deaths"),
    )


# Person age and severity -----------------------------------------------------
def injury_severity_by_age_band(person: DataFrame) -> DataFrame:
    cur = _cur_persons(person, "PRSN_AGE", "PRSN_INJRY_SEV_ID")
    a = F.col("PRSN_AGE")
    band = (
        F.when(a.isNull() | (a < 0) | (a > 120), "UNKNOWN")
        .when(a <= 15, "0-15")
        .when(a <= 24, "16-24")
        .when(a <= 44, "25-44")
        .when(a <= 64, "45-64")
        .otherwise("65+")
    )
    return cur.groupBy(band.alias("age_band"), F.col("PRSN_INJRY_SEV_ID").alias("severity")).agg(
        _count().alias("persons")
    )


def airbag_outcome_matrix(person: DataFrame) -> DataFrame:
    cur = _cur_persons(person, "PRSN_TYPE_ID", "PRSN_AIRBAG_ID", "PRSN_INJRY_SEV_ID")
    drivers = cur.where(F.col("PRSN_TYPE_ID").startswith("DRIVER"))
    cells = drivers.groupBy(
        F.upper(strip_ws("PRSN_AIRBAG_ID")).alias("airbag"), F.col("PRSN_INJRY_SEV_ID").alias("severity")
    ).agg(_count().alias("drivers"))
    w = Window.partitionBy("airbag")
    killed = F.sum(F.when(F.col("severity") == KILLED, F.col("drivers")).otherwise(0)).over(w)
    return cells.withColumn("killed_share_of_airbag", killed / F.sum("drivers").over(w))


# Charges ---------------------------------------------------------------------
def charge_category(c: str = "CHARGE"):
    t = F.upper(strip_ws(c))
    return (
        F.when(F.col(c).isNull() | (t == ""), "MISSING")
        .when(t.contains("SPEED"), "SPEED")
        .when(t.contains("INTOXICATED") | (t == "DWI"), "ALCOHOL")
        .when(t.contains("LICENSE"), "LICENSE")
        .when(t.contains("INSURANCE") | t.contains("FINANCIAL"), "INSURANCE")
        .otherwise("OTHER")
    )


def charges_by_category(charges: DataFrame) -> DataFrame:
    distinct = charges.distinct()
    return distinct.groupBy(charge_category().alias("category")).agg(
        _count().alias("charges"), F.count_distinct("CRASH_ID").alias("crashes")
    )


def repeat_offender_charges(charges: DataFrame, citations: DataFrame) -> DataFrame:
    """Charges per category of people charged in at least two crashes.

    The citation register names the person; numbers repeat by chance, so a
    citation is met by crash and number together."""
    people = citations.where(F.col("PERSON_ID").isNotNull()).select("PERSON_ID", "CRASH_ID", "CITATION_NBR").distinct()
    per_crash = (
        charges.distinct().join(people, ["CRASH_ID", "CITATION_NBR"])
        .groupBy("PERSON_ID", "CRASH_ID", charge_category().alias("category")).agg(_count().alias("charges"))
    )
    repeated = per_crash.groupBy("PERSON_ID").agg(F.count_distinct("CRASH_ID").alias("person_crashes")).where("person_crashes > 1")
    per_category = per_crash.groupBy("PERSON_ID", "category").agg(F.sum("charges").alias("charges"))
    return per_category.join(repeated, "PERSON_ID")


# Makes -------------------------------------------------------------------------
def top3_makes_per_state(units: DataFrame, n: int = 3) -> DataFrame:
    cur = _cur_units(units, "VEH_LIC_STATE_ID", "VEH_MAKE_ID")
    kept = cur.where(
        F.col("VEH_LIC_STATE_ID").isNotNull() & F.col("VEH_MAKE_ID").isNotNull() & (F.col("VEH_MAKE_ID") != "NA")
    )
    counts = kept.groupBy("VEH_LIC_STATE_ID", "VEH_MAKE_ID").agg(_count().alias("units"))
    w = Window.partitionBy("VEH_LIC_STATE_ID").orderBy(F.col("units").desc())
    ranked = counts.withColumn("rank", F.dense_rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n)


def make_casualty_pareto(units: DataFrame) -> DataFrame:
    cur = _cur_units(units, "VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT")
    kept = cur.where(F.col("VEH_MAKE_ID").isNotNull() & (F.col("VEH_MAKE_ID") != "NA"))
    cas = F.coalesce(_nonneg("TOT_INJRY_CNT"), F.lit(0)) + F.coalesce(_nonneg("DEATH_CNT"), F.lit(0))
    per_make = kept.groupBy("VEH_MAKE_ID").agg(F.sum(cas).cast("long").alias("casualties"))
    # One row per make: the global window runs over the (small) per-make table.
    order = Window.orderBy(F.col("casualties").desc(), F.col("VEH_MAKE_ID").asc())
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("casualties").over(Window.partitionBy(F.lit(1)))
    return per_make.select(
        "VEH_MAKE_ID",
        "casualties",
        F.row_number().over(order).cast("int").alias("rank"),
        F.when(total != 0, F.sum("casualties").over(running) / total).alias("cumulative_share"),
    )


def uninsured_units_by_make(units: DataFrame) -> DataFrame:
    cur = _cur_units(units, "VEH_MAKE_ID", "FIN_RESP_TYPE_ID").where(F.col("VEH_MAKE_ID").isNotNull())
    unins = F.col("FIN_RESP_TYPE_ID").isNull() | (F.col("FIN_RESP_TYPE_ID") == "NA")
    g = cur.groupBy("VEH_MAKE_ID").agg(_count().alias("units"), F.count(F.when(unins, 1)).alias("uninsured_units"))
    return g.withColumn("uninsured_share", F.col("uninsured_units") / F.col("units"))


# Body styles and damage --------------------------------------------------------
def damage_level_histogram(units: DataFrame) -> DataFrame:
    cur = _cur_units(units, "VEH_DMAG_SCL_1_ID")
    return cur.groupBy(damage_level("VEH_DMAG_SCL_1_ID").alias("damage_level")).agg(_count().alias("units"))


def fatality_rate_by_body_style(units: DataFrame) -> DataFrame:
    cur = _cur_units(units, "VEH_BODY_STYL_ID", "DEATH_CNT").where(F.col("VEH_BODY_STYL_ID").isNotNull())
    g = cur.groupBy("VEH_BODY_STYL_ID").agg(
        _count().alias("units"), F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("long").alias("deaths")
    )
    return g.withColumn("deaths_per_100_units", F.lit(100.0) * F.col("deaths") / F.col("units"))


def deaths_pivot_body_style_by_year(crashes: DataFrame, units: DataFrame, years=(2023, 2024)) -> DataFrame:
    cur = _cur_units(units, "VEH_BODY_STYL_ID", "DEATH_CNT")
    hdr = crashes.where(F.col("CRASH_TS").isNotNull()).select("CRASH_ID", utc_year("CRASH_TS").alias("year"))
    j = cur.join(hdr, "CRASH_ID")
    wide = j.groupBy("VEH_BODY_STYL_ID").pivot("year", list(years)).agg(F.sum("DEATH_CNT"))
    return wide.select(
        "VEH_BODY_STYL_ID",
        *[F.coalesce(F.col(str(y)), F.lit(0)).cast("long").alias(f"deaths_{y}") for y in years],
    )


def casualties_rollup_county_city(crashes: DataFrame, units: DataFrame) -> DataFrame:
    cur = _cur_units(units, "TOT_INJRY_CNT", "DEATH_CNT")
    j = cur.join(crashes.select("CRASH_ID", "CNTY_ID", "CITY_ID"), "CRASH_ID")
    g = j.rollup("CNTY_ID", "CITY_ID").agg(
        (F.grouping("CNTY_ID") + F.grouping("CITY_ID")).cast("int").alias("grouping_level"),
        F.sum(_nonneg("DEATH_CNT")).cast("long").alias("deaths"),
        F.sum(_nonneg("TOT_INJRY_CNT")).cast("long").alias("injuries"),
    )
    return g.select("CNTY_ID", "CITY_ID", "grouping_level", "deaths", "injuries")


# Crash-level facts -------------------------------------------------------------
def crash_unit_facts(units: DataFrame) -> DataFrame:
    """Per crash, from all unit rows: distinct unit numbers and flags."""
    return units.groupBy("CRASH_ID").agg(
        F.count_distinct("UNIT_NBR").alias("unit_count"),
        F.max(F.coalesce(F.upper(strip_ws("VEH_HNR_FL")) == "Y", F.lit(False))).alias("has_hit_and_run"),
        F.max(
            F.coalesce(contains_ci("CONTRIB_FACTR_1_ID", "ALCOHOL"), F.lit(False))
            | F.coalesce(contains_ci("CONTRIB_FACTR_2_ID", "ALCOHOL"), F.lit(False))
        ).alias("has_alcohol"),
        F.max(F.coalesce(contains_ci("VEH_BODY_STYL_ID", "MOTORCYCLE"), F.lit(False))).alias("has_motorcycle"),
    )


def crash_person_counts(person: DataFrame) -> DataFrame:
    """Per crash: distinct (UNIT_NBR, PRSN_NBR) among its person rows."""
    return person.select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().groupBy("CRASH_ID").agg(
        _count().alias("person_count")
    )


def crash_fact_table(crashes: DataFrame, units: DataFrame, person: DataFrame, charges: DataFrame) -> DataFrame:
    """One wide row per crash. Every child table is reduced to one row per
    CRASH_ID first, so each join is one-to-one on the key."""
    cur = _cur_units(units, "TOT_INJRY_CNT", "DEATH_CNT").groupBy("CRASH_ID").agg(
        F.sum(_nonneg("DEATH_CNT")).alias("death_count"), F.sum(_nonneg("TOT_INJRY_CNT")).alias("injury_count")
    )
    charge_n = charges.distinct().groupBy("CRASH_ID").agg(_count().alias("charge_count"))
    out = (
        crashes.select("CRASH_ID", "CRASH_TS", "CNTY_ID")
        .join(crash_unit_facts(units), "CRASH_ID", "left")
        .join(crash_person_counts(person), "CRASH_ID", "left")
        .join(cur, "CRASH_ID", "left")
        .join(charge_n, "CRASH_ID", "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        "CRASH_ID",
        "CRASH_TS",
        "CNTY_ID",
        F.coalesce(F.col("unit_count"), zero).cast("long").alias("unit_count"),
        F.coalesce(F.col("person_count"), zero).cast("long").alias("person_count"),
        F.coalesce(F.col("death_count"), zero).cast("long").alias("death_count"),
        F.coalesce(F.col("injury_count"), zero).cast("long").alias("injury_count"),
        F.coalesce(F.col("charge_count"), zero).cast("long").alias("charge_count"),
        F.coalesce(F.col("has_hit_and_run"), F.lit(False)).alias("has_hit_and_run"),
        F.coalesce(F.col("has_alcohol"), F.lit(False)).alias("has_alcohol"),
        F.coalesce(F.col("has_motorcycle"), F.lit(False)).alias("has_motorcycle"),
    )


def multi_unit_crash_profile(crashes: DataFrame, units: DataFrame, person: DataFrame) -> DataFrame:
    units_n = units.groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR").alias("unit_count"))
    per_crash = (
        crashes.select("CRASH_ID")
        .join(units_n, "CRASH_ID", "left")
        .join(crash_person_counts(person), "CRASH_ID", "left")
        .select(
            F.coalesce(F.col("unit_count"), F.lit(0)).cast("long").alias("unit_count"),
            F.coalesce(F.col("person_count"), F.lit(0)).alias("persons"),
        )
    )
    return per_crash.groupBy("unit_count").agg(_count().alias("crashes"), F.avg("persons").alias("avg_persons"))


# Licences ----------------------------------------------------------------------
def commercial_driver_endorsements(person: DataFrame, endorse: DataFrame) -> DataFrame:
    cur = _cur_persons(person, "PRSN_TYPE_ID", "DRVR_LIC_TYPE_ID", "PRSN_INJRY_SEV_ID")
    drivers = cur.where(
        F.col("PRSN_TYPE_ID").startswith("DRIVER") & (F.col("DRVR_LIC_TYPE_ID") == COMMERCIAL_LICENSE)
    )
    held = endorse.where(F.col("DRVR_LIC_ENDORS_ID").isNotNull()).select(
        "CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID"
    ).distinct()
    j = drivers.join(held, ["CRASH_ID", "UNIT_NBR"], "left")
    return j.groupBy(F.coalesce(F.col("DRVR_LIC_ENDORS_ID"), F.lit("NO RECORD")).alias("endorsement")).agg(
        _count().alias("drivers"), F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == KILLED, 1)).alias("killed_drivers")
    )


def restricted_driver_casualty_units(restrictions: DataFrame, units: DataFrame) -> DataFrame:
    cur = _cur_units(units, "TOT_INJRY_CNT", "DEATH_CNT")
    held = restrictions.where(F.col("DRVR_LIC_RESTRIC_ID").isNotNull()).select(
        "CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID"
    ).distinct()
    j = held.join(cur, ["CRASH_ID", "UNIT_NBR"])
    casualty = (F.col("DEATH_CNT") > 0) | (F.col("TOT_INJRY_CNT") > 0)
    return j.groupBy("DRVR_LIC_RESTRIC_ID").agg(
        _count().alias("units"), F.count(F.when(casualty, 1)).alias("casualty_units")
    )


# Jobs ----------------------------------------------------------------------------
def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def casualties_by_vehicle_age_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return casualties_by_vehicle_age(*_t(spark, data_dir, "crashes", "units"))


def injury_severity_by_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return injury_severity_by_age_band(*_t(spark, data_dir, "primary_person"))


def airbag_outcome_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return airbag_outcome_matrix(*_t(spark, data_dir, "primary_person"))


def charges_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return charges_by_category(*_t(spark, data_dir, "charges"))


def repeat_offender_charges_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeat_offender_charges(*_t(spark, data_dir, "charges", "citations"))


def top3_makes_per_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top3_makes_per_state(*_t(spark, data_dir, "units"))


def damage_level_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return damage_level_histogram(*_t(spark, data_dir, "units"))


def casualties_rollup_county_city_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return casualties_rollup_county_city(*_t(spark, data_dir, "crashes", "units"))


def deaths_pivot_body_style_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return deaths_pivot_body_style_by_year(*_t(spark, data_dir, "crashes", "units"))


def make_casualty_pareto_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return make_casualty_pareto(*_t(spark, data_dir, "units"))


def crash_fact_table_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build and write the crash fact table; return the written table."""
    out = out or run_dir(spark, "crash_facts")
    return write_table(crash_fact_table(*_t(spark, data_dir, "crashes", "units", "primary_person", "charges")), out)


def fatality_rate_by_body_style_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatality_rate_by_body_style(*_t(spark, data_dir, "units"))


def uninsured_units_by_make_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return uninsured_units_by_make(*_t(spark, data_dir, "units"))


def commercial_driver_endorsements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return commercial_driver_endorsements(*_t(spark, data_dir, "primary_person", "endorse"))


def restricted_driver_casualty_units_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return restricted_driver_casualty_units(*_t(spark, data_dir, "restrictions", "units"))


def multi_unit_crash_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_unit_crash_profile(*_t(spark, data_dir, "crashes", "units", "primary_person"))


def driver_alcohol_by_age_band(person: DataFrame, units: DataFrame) -> DataFrame:
    """Current drivers by age band, with how many drove a vehicle whose
    current record lists alcohol or drinking as a contributing factor (each
    driver linked to their own vehicle by CRASH_ID and UNIT_NBR)."""
    drivers = _cur_persons(person, "PRSN_TYPE_ID", "PRSN_AGE").where(F.col("PRSN_TYPE_ID").startswith("DRIVER"))
    f1, f2 = F.upper(F.col("CONTRIB_FACTR_1_ID")), F.upper(F.col("CONTRIB_FACTR_2_ID"))
    veh = _cur_units(units, "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID").select(
        "CRASH_ID", "UNIT_NBR",
        F.coalesce(f1.contains("ALCOHOL") | f1.contains("DRINKING")
                   | f2.contains("ALCOHOL") | f2.contains("DRINKING"), F.lit(False)).alias("__alc"),
    )
    j = drivers.join(veh, ["CRASH_ID", "UNIT_NBR"], "left")
    a = F.col("PRSN_AGE")
    band = (
        F.when(a.isNull() | (a < 0) | (a > 120), "UNKNOWN")
        .when(a <= 15, "0-15")
        .when(a <= 24, "16-24")
        .when(a <= 44, "25-44")
        .when(a <= 64, "45-64")
        .otherwise("65+")
    )
    g = j.groupBy(band.alias("age_band")).agg(
        _count().alias("drivers"), F.count(F.when(F.col("__alc"), 1)).alias("alcohol_drivers")
    )
    return g.withColumn("alcohol_share", F.col("alcohol_drivers") / F.col("drivers"))


def driver_alcohol_by_age_band_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return driver_alcohol_by_age_band(*_t(spark, data_dir, "primary_person", "units"))
