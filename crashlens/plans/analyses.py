"""The ten crash analyses of the batch report.

Counts are over raw rows, repeats and re-sent corrections included, and the
people of a crash are paired with every unit of that crash (there is no
person-to-vehicle key in these analyses). Pair counts are computed from
per-crash counts (see :mod:`crashlens.operators.pairs`), which gives the same
numbers without materialising the pairs.

Each analysis has a DataFrame function and a job function ``*_job(spark,
data_dir, out)``, which writes the result to the folder ``out`` as one file with a
header row, replacing old content, and returns what it wrote. Ranked analyses also expose their rank order (``*_ORDER``, a measure
and tie-break keys for :func:`rank_order`) so the report job can write files
in rank order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import converts_to_int32, licensed
from crashlens.operators.pairs import expand_counts, pair_counts, side_counts
from crashlens.operators.ranking import (
    exclude_sentinels,
    keep_values,
    rank_order,
    rank_slice,
    top_k,
    top_per_group,
)
from crashlens.schema import (
    AIRBAG_NOT_DEPLOYED,
    BODY_STYLE_SENTINELS,
    DAMAGE_SENTINELS,
    DAMAGE_THRESHOLD_LABEL,
    ETHNICITY_SENTINELS,
    INSURED_LABEL,
    KILLED,
    NO_PROPERTY_DAMAGE,
)
from crashlens.sources.sinks import write_and_read_back
from crashlens.sources.storage import run_dir
from crashlens.sources.tables import read_tables

ON = ["CRASH_ID"]


def _truthy(c):
    """Three-valued condition where unknown counts as false."""
    return F.coalesce(c, F.lit(False))


# 1 -------------------------------------------------------------------------
def male_fatality_records(person: DataFrame, min_deaths_exclusive: int = 2) -> DataFrame:
    """Person rows of males whose own DEATH_CNT exceeds the threshold."""
    return person.where(
        (F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") > min_deaths_exclusive)
    ).select("CRASH_ID", "PRSN_GNDR_ID", "DEATH_CNT")


# 2 -------------------------------------------------------------------------
def two_wheeler_units(units: DataFrame, label: str = "MOTORCYCLE") -> DataFrame:
    """Unit rows whose body style contains the label (case-sensitive)."""
    return units.where(F.col("VEH_BODY_STYL_ID").contains(label)).select(
        "CRASH_ID", "VEH_BODY_STYL_ID"
    )


# 3 -------------------------------------------------------------------------
TOP_MAKES_FATAL_NO_AIRBAG_ORDER = ("CRASH_COUNT", ["VEH_MAKE_ID"])


def _valid_make():
    return F.col("VEH_MAKE_ID").isNotNull() & (F.col("VEH_MAKE_ID") != "NA")


def top_makes_fatal_no_airbag(units: DataFrame, person: DataFrame, k: int = 5) -> DataFrame:
    """Top makes by unit-person pairs of crashes where the person was killed
    and the airbag did not deploy."""
    fatal = person.where(
        (F.col("PRSN_INJRY_SEV_ID") == KILLED) & (F.col("PRSN_AIRBAG_ID") == AIRBAG_NOT_DEPLOYED)
    )
    makes = units.where(_valid_make())
    counts = pair_counts([(makes, ["VEH_MAKE_ID"]), (fatal, [])], ON, ["VEH_MAKE_ID"], "CRASH_COUNT")
    return top_k(counts, "CRASH_COUNT", ["VEH_MAKE_ID"], k)


# 4 -------------------------------------------------------------------------
def licensed_hit_and_run(units: DataFrame, person: DataFrame) -> DataFrame:
    """Unit-person pairs of hit-and-run units and licensed people of the same
    crash, one row per pair.

    Both sides are reduced to counts per crash (and licence type), and each
    count product is emitted as rows in evenly spread slices.
    """
    hnr = side_counts(units.where(F.col("VEH_HNR_FL") == "Y"), ON, [], "__u")
    lic = side_counts(person.where(licensed()), ON, ["DRVR_LIC_TYPE_ID"], "__p")
    pairs = lic.join(hnr, ON).select(
        "CRASH_ID", "DRVR_LIC_TYPE_ID", (F.col("__u") * F.col("__p")).alias("__n")
    )
    return expand_counts(pairs, "__n").select(
        "CRASH_ID", F.lit("Y").alias("VEH_HNR_FL"), "DRVR_LIC_TYPE_ID"
    )


# 5 -------------------------------------------------------------------------
FEMALE_INVOLVEMENT_ORDER = ("FEMALE_CRASH_COUNT", ["DRVR_LIC_STATE_ID"])


def female_involvement_by_state(person: DataFrame) -> DataFrame:
    """Female person rows per driver licence state, largest first, all states."""
    counts = (
        person.where(F.col("PRSN_GNDR_ID") == "FEMALE")
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(F.count(F.lit(1)).alias("FEMALE_CRASH_COUNT"))
    )
    return counts.orderBy(*rank_order(*FEMALE_INVOLVEMENT_ORDER))


# 6 -------------------------------------------------------------------------
MAKES_BY_CASUALTY_ORDER = ("TOTAL_CASUALTIES_COUNT", ["VEH_MAKE_ID"])


def makes_by_casualty_rank(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes ranked ``first`` to ``last`` by summed injuries plus deaths.
    A row with a null in either count contributes nothing."""
    sums = (
        units.where(_valid_make())
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum(F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("TOTAL_CASUALTIES_COUNT"))
    )
    return rank_slice(sums, "TOTAL_CASUALTIES_COUNT", ["VEH_MAKE_ID"], first, last)


# 7 -------------------------------------------------------------------------
TOP_ETHNICITY_ORDER = (None, ["VEH_BODY_STYL_ID"])


def top_ethnicity_by_body_style(units: DataFrame, person: DataFrame) -> DataFrame:
    """For each body style, the ethnicity with most unit-person pairs."""
    styles = exclude_sentinels(units, "VEH_BODY_STYL_ID", BODY_STYLE_SENTINELS)
    people = exclude_sentinels(person, "PRSN_ETHNICITY_ID", ETHNICITY_SENTINELS)
    counts = pair_counts(
        [(styles, ["VEH_BODY_STYL_ID"]), (people, ["PRSN_ETHNICITY_ID"])],
        ON,
        ["VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID"],
        "__pairs",
    )
    best = top_per_group(
        counts,
        ["VEH_BODY_STYL_ID"],
        [F.col("__pairs").desc(), F.col("PRSN_ETHNICITY_ID").asc()],
    )
    return best.select("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID")


# 8 -------------------------------------------------------------------------
TOP_ALCOHOL_ZIPS_ORDER = ("crash_count", ["DRVR_ZIP"])


def alcohol_factor():
    """A contributing factor names alcohol (case-sensitive; null is false)."""
    return _truthy(F.col("CONTRIB_FACTR_1_ID").contains("ALCOHOL")) | _truthy(
        F.col("CONTRIB_FACTR_2_ID").contains("ALCOHOL")
    )


def top_alcohol_zips(units: DataFrame, person: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIPs by unit-person pairs where the unit lists alcohol."""
    alcohol = units.where(alcohol_factor())
    zips = person.where(F.col("DRVR_ZIP").isNotNull())
    counts = pair_counts([(zips, ["DRVR_ZIP"]), (alcohol, [])], ON, ["DRVR_ZIP"], "crash_count")
    return top_k(counts, "crash_count", ["DRVR_ZIP"], k)


# 9 -------------------------------------------------------------------------
INSURED_SEVERE_DAMAGE_ORDER = (None, ["CRASH_ID"])


def _severe_label(c: str):
    return (F.col(c) > F.lit(DAMAGE_THRESHOLD_LABEL)) & ~F.col(c).isin(*DAMAGE_SENTINELS)


def insured_severe_damage_crashes(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct crashes with a 'NONE' property-damage row and an insured unit
    whose damage label sorts above 'DAMAGED 4' as text."""
    insured = units.where(
        (F.col("FIN_RESP_TYPE_ID") == INSURED_LABEL)
        & (_truthy(_severe_label("VEH_DMAG_SCL_1_ID")) | _truthy(_severe_label("VEH_DMAG_SCL_2_ID")))
    )
    none_rows = damages.where(F.col("DAMAGED_PROPERTY") == NO_PROPERTY_DAMAGE)
    ids = insured.select("CRASH_ID").where(F.col("CRASH_ID").isNotNull()).distinct()
    return ids.join(none_rows.select("CRASH_ID").distinct(), ON, "left_semi")


# 10 ------------------------------------------------------------------------
TOP_SPEEDING_MAKES_ORDER = ("violation_count", ["VEH_MAKE_ID"])


def state_colour_counts(units: DataFrame) -> DataFrame:
    """Unit rows per (plate state, colour). Both top lists of the speeding
    analysis are read from this one small table, so Spark scans and shuffles
    the units once for both (the identical exchange is reused)."""
    return units.groupBy("VEH_LIC_STATE_ID", "VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("__n"))


def _ranked_from_counts(counts: DataFrame, col: str, keep, k: int) -> DataFrame:
    # The condition sits inside the sum (not in a filter that the optimizer
    # would push below the shared aggregate), so both lists read the same
    # shuffle; values failing it get a null sum and drop out.
    per_value = counts.groupBy(col).agg(F.sum(F.when(keep, F.col("__n"))).alias("__n"))
    return top_k(per_value.where(F.col("__n").isNotNull()), "__n", [col], k).select(col)


def plate_states_ranked(units: DataFrame, k: int = 25, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent plate states among values that are not
    integer codes (null competes but never matches later)."""
    c = counts if counts is not None else state_colour_counts(units)
    return _ranked_from_counts(c, "VEH_LIC_STATE_ID", ~converts_to_int32("VEH_LIC_STATE_ID"), k)


def colours_ranked(units: DataFrame, k: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The ``k`` most frequent colours other than null and 'NA'."""
    c = counts if counts is not None else state_colour_counts(units)
    keep = F.col("VEH_COLOR_ID").isNotNull() & (F.col("VEH_COLOR_ID") != "NA")
    return _ranked_from_counts(c, "VEH_COLOR_ID", keep, k)


def top_speeding_makes(
    charges: DataFrame, person: DataFrame, units: DataFrame, k: int = 5,
    n_states: int = 25, n_colours: int = 10,
) -> DataFrame:
    """Top makes by charge-person-unit triples of a crash with a speed charge,
    a licensed person, a top colour and a top plate state."""
    counts = state_colour_counts(units)
    states = plate_states_ranked(units, n_states, counts)
    colours = colours_ranked(units, n_colours, counts)
    chosen = keep_values(keep_values(units, colours, "VEH_COLOR_ID"), states, "VEH_LIC_STATE_ID")
    speed = charges.where(F.col("CHARGE").contains("SPEED"))
    people = person.where(licensed())
    counts = pair_counts(
        [(chosen, ["VEH_MAKE_ID"]), (people, []), (speed, [])], ON, ["VEH_MAKE_ID"], "violation_count"
    )
    return top_k(counts, "violation_count", ["VEH_MAKE_ID"], k)


# Jobs over a dataset folder ------------------------------------------------
def _written(result: DataFrame, name: str, out: str | None, order: tuple | None = None) -> DataFrame:
    folder = out or run_dir(result.sparkSession, name)
    return write_and_read_back(result, folder, order_by=rank_order(*order) if order else None)


def male_fatality_records_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = male_fatality_records(*read_tables(spark, data_dir, "primary_person"))
    return _written(result, "male_fatality_records", out)


def two_wheeler_units_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = two_wheeler_units(*read_tables(spark, data_dir, "units"))
    return _written(result, "two_wheeler_units", out)


def top_makes_fatal_no_airbag_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = top_makes_fatal_no_airbag(*read_tables(spark, data_dir, "units", "primary_person"))
    return _written(result, "top_makes_fatal_no_airbag", out, TOP_MAKES_FATAL_NO_AIRBAG_ORDER)


def licensed_hit_and_run_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = licensed_hit_and_run(*read_tables(spark, data_dir, "units", "primary_person"))
    return _written(result, "licensed_hit_and_run", out)


def female_involvement_by_state_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = female_involvement_by_state(*read_tables(spark, data_dir, "primary_person"))
    return _written(result, "female_involvement_by_state", out, FEMALE_INVOLVEMENT_ORDER)


def makes_by_casualty_rank_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = makes_by_casualty_rank(*read_tables(spark, data_dir, "units"))
    return _written(result, "makes_by_casualty_rank", out, MAKES_BY_CASUALTY_ORDER)


def top_ethnicity_by_body_style_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = top_ethnicity_by_body_style(*read_tables(spark, data_dir, "units", "primary_person"))
    return _written(result, "top_ethnicity_by_body_style", out, TOP_ETHNICITY_ORDER)


def top_alcohol_zips_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = top_alcohol_zips(*read_tables(spark, data_dir, "units", "primary_person"))
    return _written(result, "top_alcohol_zips", out, TOP_ALCOHOL_ZIPS_ORDER)


def insured_severe_damage_crashes_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = insured_severe_damage_crashes(*read_tables(spark, data_dir, "damages", "units"))
    return _written(result, "insured_severe_damage_crashes", out, INSURED_SEVERE_DAMAGE_ORDER)


def top_speeding_makes_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    result = top_speeding_makes(*read_tables(spark, data_dir, "charges", "primary_person", "units"))
    return _written(result, "top_speeding_makes", out, TOP_SPEEDING_MAKES_ORDER)
