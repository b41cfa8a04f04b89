"""Crash counts with noise that hides whether any single crash is in the data.

Noise is added to the counts of cities only, and a county is the sum of its
cities. So a crash changes one noisy count, and the rows always add up. What a
release gives away (its epsilon) is written to a ledger first; once the table's
budget is spent, nothing more is released.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.current import write_table
from crashlens.sources.storage import path_exists, run_dir
from crashlens.sources.tables import read_table

#: Most that all releases of a table may give away together.
BUDGET = 3.0


class BudgetSpent(Exception):
    """A release would give away more than the table's budget."""


def spend(spark: SparkSession, ledger: str, epsilon: float, budget: float = BUDGET) -> None:
    """Enter ``epsilon`` in the ledger, or raise ``BudgetSpent`` and leave it as it is.

    Every entry is a numbered file that only one release can make; one that comes second
    reads the ledger again."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while True:
        spent = [float(r["value"]) for r in spark.read.text(ledger).collect()] if path_exists(spark, ledger) else []
        if not epsilon > 0 or sum(spent) + epsilon > budget + 1e-9:
            raise BudgetSpent(f"{sum(spent)} of {budget} is spent, {epsilon} more was asked for")
        entry = jvm.org.apache.hadoop.fs.Path(f"{ledger}/{len(spent):06d}")
        try:
            out = entry.getFileSystem(conf).create(entry, False)
        except Py4JJavaError as e:
            if "AlreadyExists" in str(e.java_exception):
                continue
            raise
        out.write(bytearray(str(epsilon).encode()))
        out.close()
        return


def noisy_counts(crashes: DataFrame, epsilon: float) -> DataFrame:
    """(CNTY_ID, CITY_ID, noisy_crashes): the difference of two geometric draws is added,
    which changes the chance of any result by a factor of at most e ** epsilon per crash."""
    draw = lambda: F.floor(-F.ln(1 - F.rand()) / epsilon)
    counts = crashes.groupBy("CNTY_ID", "CITY_ID").agg(F.count("*").alias("crashes"))
    return counts.select("CNTY_ID", "CITY_ID", (F.col("crashes") + draw() - draw()).cast("long").alias("noisy_crashes"))


def private_crash_counts(crashes: DataFrame, out: str, ledger: str, epsilon: float = 1.0) -> DataFrame:
    """Release noisy counts per city and county to the new folder ``out`` and return them:
    level, CNTY_ID, CITY_ID (null for a county) and noisy_crashes, which may be negative.

    The noise is drawn once and stored; reading the release again gives nothing more away."""
    spend(crashes.sparkSession, ledger, epsilon)
    cities = write_table(noisy_counts(crashes, epsilon), f"{out}/cities")
    counties = cities.groupBy("CNTY_ID").agg(F.sum("noisy_crashes").alias("noisy_crashes"))
    return cities.select(F.lit("CITY").alias("level"), "CNTY_ID", "CITY_ID", "noisy_crashes").unionByName(
        counties.select(F.lit("COUNTY").alias("level"), "CNTY_ID", F.lit(None).cast("string").alias("CITY_ID"), "noisy_crashes")
    )


def private_crash_counts_job(spark: SparkSession, data_dir: str, out: str | None = None, ledger: str | None = None) -> DataFrame:
    """One release; without a ledger it starts one of its own."""
    out = out or run_dir(spark, "private_crash_counts")
    return private_crash_counts(read_table(spark, data_dir, "crashes"), f"{out}/release", ledger or f"{out}/ledger")
