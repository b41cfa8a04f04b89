"""Weekly crashes per county for the coming weeks, and final death tolls of months whose
reports are still arriving; both are compared with what happened."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.time import utc_date
from crashlens.plans.current import write_table
from crashlens.plans.history import fatality_reporting_triangle
from crashlens.sources.storage import run_dir
from crashlens.sources.tables import read_table, read_tables

WEEKS_AHEAD = 8
WEEKS_LEARNED = 26
MONTHS_LEARNED = 12


def weekly_crashes(crashes: DataFrame) -> DataFrame:
    """Crashes per county and week (from Monday, UTC); weeks without any have no row."""
    dated = crashes.where(F.col("CNTY_ID").isNotNull() & F.col("CRASH_TS").isNotNull())
    return dated.groupBy("CNTY_ID", F.trunc(utc_date("CRASH_TS"), "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("crashes")
    )


def county_crash_forecast(weekly: DataFrame, learned: int = WEEKS_LEARNED) -> DataFrame:
    """Eight held-out and eight future weeks per county. A forecast is the
    county's mean over the ``learned`` weeks before the first week it forecasts
    (fewer where the table starts later). ``repeated_crashes`` is the
    county's count eight weeks earlier, the simplest forecast to compare with."""
    span = weekly.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last"))
    # Weeks are counted back from the last, incomplete one, which has number 0.
    ages = weekly.withColumn("age", F.floor(F.datediff(span.select("last").scalar(), "week_start") / 7).cast("int"))
    weeks = F.floor(F.datediff(span.select("last").scalar(), span.select("first").scalar()) / 7)

    def mean_before(age: int) -> Column:
        counted = F.sum(F.when(F.col("age").between(age + 1, age + learned), F.col("crashes")).otherwise(0))
        return counted / F.greatest(F.least(F.lit(learned), F.first("weeks") - age), F.lit(1))

    recent = F.map_from_entries(F.collect_list(F.when(F.col("age") <= 2 * WEEKS_AHEAD, F.struct("age", "crashes"))))
    counties = ages.withColumn("weeks", weeks).groupBy("CNTY_ID").agg(
        mean_before(WEEKS_AHEAD).alias("for_holdout"), mean_before(0).alias("for_future"),
        recent.alias("recent"), F.max("age").alias("oldest"),
    ).where(F.col("oldest") > WEEKS_AHEAD)
    rows = counties.withColumn("last", span.select("last").scalar()).select(
        "*", F.explode(F.sequence(F.lit(1 - WEEKS_AHEAD), F.lit(WEEKS_AHEAD))).alias("age")
    )
    held_out = F.col("age") > 0
    return rows.select(
        "CNTY_ID", F.date_sub("last", F.col("age") * 7).alias("week_start"), held_out.alias("is_holdout"),
        F.when(held_out, F.coalesce(F.try_element_at("recent", F.col("age")), F.lit(0))).alias("crashes"),
        F.when(held_out, F.col("for_holdout")).otherwise(F.col("for_future")).alias("forecast_crashes"),
        F.when(held_out, F.coalesce(F.try_element_at("recent", F.col("age") + WEEKS_AHEAD), F.lit(0))).alias("repeated_crashes"),
    )


def county_crash_forecast_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the forecasts to ``out/weeks`` and the squared errors over the
    held-out weeks, beside those of repeated counts, to ``out/errors``."""
    out = out or run_dir(spark, "county_crash_forecast")
    weekly = write_table(weekly_crashes(read_table(spark, data_dir, "crashes")), f"{out}/counts")
    weeks = write_table(county_crash_forecast(weekly), f"{out}/weeks")
    write_table(
        weeks.where("is_holdout").agg(
            F.sum(F.pow(F.col("forecast_crashes") - F.col("crashes"), 2)).alias("forecast_error"),
            F.sum(F.pow(F.col("repeated_crashes") - F.col("crashes"), 2)).alias("repeated_error"),
        ),
        f"{out}/errors",
    )
    return weeks.drop("repeated_crashes")


# Death tolls still being reported ---------------------------------------------
def expected_final_deaths(triangle: DataFrame, learned: int = MONTHS_LEARNED) -> DataFrame:
    """The final toll to expect of each crash month, from its deaths as known at the
    end of a later month.

    ``triangle`` has (crash_month, as_of_month, deaths). From one age in months to the
    next, tolls grow by a factor that earlier crash months have shown by then; the
    expected toll is the reported one times all factors still to come. So an estimate
    uses nothing that was reported after its as_of_month. The first ``learned`` months
    of the table only serve to learn from. All steps work on one row per pair of months."""
    age = F.months_between("as_of_month", "crash_month").cast("int")
    tolls = triangle.withColumn("age", age)
    by_crash_month = Window.partitionBy("crash_month").orderBy("as_of_month")
    so_far = Window.partitionBy("age").orderBy("crash_month").rowsBetween(Window.unboundedPreceding, 0)
    steps = tolls.withColumn("next", F.lead("deaths").over(by_crash_month)).where(F.col("next").isNotNull())
    before, after = F.sum("deaths").over(so_far), F.sum("next").over(so_far)
    growth = steps.select(
        F.add_months("as_of_month", 1).alias("as_of_month"), "age",
        F.when((before > 0) & (after > 0), F.ln(after / before)).otherwise(0.0).alias("growth"),
    )
    to_come = Window.partitionBy("as_of_month").orderBy(F.desc("age"))
    factors = growth.select("as_of_month", "age", F.exp(F.sum("growth").over(to_come)).alias("factor"))
    first = triangle.agg(F.min("crash_month")).scalar()
    return tolls.where(F.col("as_of_month") >= F.add_months(first, learned)).join(factors, ["as_of_month", "age"], "left").select(
        "crash_month", "as_of_month", F.col("deaths").alias("reported_deaths"),
        (F.col("deaths") * F.coalesce("factor", F.lit(1.0))).alias("expected_deaths"),
    )


def toll_errors(estimates: DataFrame, recent: int = 3) -> DataFrame:
    """One row: how far expected and reported tolls of the ``recent`` latest crash months
    were from the tolls as known now, summed over all months they were estimated in."""
    now = estimates.groupBy("crash_month").agg(F.max_by("reported_deaths", "as_of_month").alias("final_deaths"))
    last = estimates.agg(F.max("crash_month")).scalar()
    compared = estimates.join(now, "crash_month").where(
        (F.col("as_of_month") <= last) & (F.col("crash_month") > F.add_months("as_of_month", -recent))
    )
    off = lambda c: F.sum(F.abs(F.col(c) - F.col("final_deaths")))
    return compared.agg(
        F.sum("final_deaths").alias("final_deaths"), off("expected_deaths").alias("expected_error"), off("reported_deaths").alias("reported_error")
    )


def expected_final_deaths_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the estimates to ``out/estimates`` and their error, beside that of the
    tolls as reported, to ``out/errors``; return the estimates."""
    out = out or run_dir(spark, "expected_final_deaths")
    triangle = write_table(fatality_reporting_triangle(*read_tables(spark, data_dir, "units", "crashes")), f"{out}/triangle")
    estimates = write_table(expected_final_deaths(triangle), f"{out}/estimates")
    write_table(toll_errors(estimates), f"{out}/errors")
    return estimates
