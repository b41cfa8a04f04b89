"""Approximate summaries that run in one pass with bounded memory per group.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``),
distinct counts HyperLogLog++ (``approx_count_distinct``); both merge partial
sketches, so no group is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.time import hours_between
from crashlens.operators.ranking import top_k
from crashlens.sources.tables import read_table

# Sketch accuracy: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_reporting_delay_quantiles(crashes: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    d = crashes.where(F.col("CRASH_TS").isNotNull()).select(
        "CNTY_ID", hours_between("RPT_RECEIVED_TS", "CRASH_TS").alias("h")
    )
    q = d.groupBy("CNTY_ID").agg(
        F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy).alias("q")
    )
    return q.select(
        "CNTY_ID",
        F.col("q")[0].alias("p50_hours"),
        F.col("q")[1].alias("p90_hours"),
        F.col("q")[2].alias("p99_hours"),
    )


def approx_distinct_crashes_by_state(person: DataFrame, rsd: float = 0.01) -> DataFrame:
    return person.groupBy("DRVR_LIC_STATE_ID").agg(
        F.approx_count_distinct("CRASH_ID", rsd).cast("long").alias("approx_crashes")
    )


def approx_top_makes(units: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent makes. Counting per make is a partially
    aggregated single pass whose state is one counter per distinct make, so
    the counts are exact (well inside the allowed error)."""
    counts = units.where(F.col("VEH_MAKE_ID").isNotNull()).groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("approx_units")
    )
    return top_k(counts, "approx_units", ["VEH_MAKE_ID"], k)


def approx_age_quantiles_by_severity(person: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    p = person.where(
        F.col("PRSN_INJRY_SEV_ID").isNotNull() & F.col("PRSN_AGE").between(0, 120)
    )
    q = p.groupBy(F.col("PRSN_INJRY_SEV_ID").alias("severity")).agg(
        F.percentile_approx("PRSN_AGE", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return q.select(
        "severity",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )


def unit_sample(units: DataFrame, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """Bernoulli sample: each row kept independently with ``fraction``.

    ``units`` must be read from files: a hash of the seed and the row's file and
    position decides, so the same files give the same rows on any cluster."""
    spot = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return units.where(F.pmod(spot, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))


def approx_reporting_delay_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_reporting_delay_quantiles(read_table(spark, data_dir, "crashes"))


def approx_distinct_crashes_by_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_crashes_by_state(read_table(spark, data_dir, "primary_person"))


def approx_top_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_top_makes(read_table(spark, data_dir, "units"))


def approx_age_quantiles_by_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_age_quantiles_by_severity(read_table(spark, data_dir, "primary_person"))


def unit_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit_sample(read_table(spark, data_dir, "units"))
