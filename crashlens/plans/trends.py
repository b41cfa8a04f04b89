"""Crash counts over time, place, road and weather, from the crash header.

Calendar parts are UTC (see :mod:`crashlens.functions.time`). Per-crash
flags from child tables are reduced to one row per CRASH_ID before they meet
the crash header, so every join is one-to-one on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.labels import contains_ci, strip_ws
from crashlens.functions.time import utc_date, utc_hour, utc_month_start, utc_year, utc_years_between
from crashlens.operators.quantiles import kth_smallest
from crashlens.operators.versions import current_columns
from crashlens.schema import INJURY_SEVERITIES, KILLED, PERSON_KEY, UNIT_KEY
from crashlens.sources.tables import read_table


def _count():
    return F.count(F.lit(1))


def _flag_crashes(df: DataFrame, cond, name: str) -> DataFrame:
    """One row per CRASH_ID: whether any of its rows meets ``cond``."""
    return df.groupBy("CRASH_ID").agg(F.max(F.coalesce(cond, F.lit(False))).alias(name))


def fatal_crashes(units: DataFrame) -> DataFrame:
    """Per crash: a current unit reports a death."""
    cur = current_columns(units, UNIT_KEY, ["DEATH_CNT"])
    return _flag_crashes(cur, F.col("DEATH_CNT") > 0, "__fatal")


def _share_by(crashes: DataFrame, units: DataFrame, key: str) -> DataFrame:
    j = crashes.select("CRASH_ID", key).join(fatal_crashes(units), "CRASH_ID", "left")
    g = j.groupBy(key).agg(
        _count().alias("crashes"), F.count(F.when(F.col("__fatal"), 1)).alias("fatal_crashes")
    )
    return g.withColumn("fatal_share", F.col("fatal_crashes") / F.col("crashes"))


def speed_limit_fatality_share(crashes: DataFrame, units: DataFrame) -> DataFrame:
    limit = F.when(F.col("CRASH_SPEED_LIMIT") > 0, F.col("CRASH_SPEED_LIMIT")).cast("int")
    c = crashes.select("CRASH_ID", limit.alias("speed_limit"))
    return _share_by(c, units, "speed_limit")


def weather_fatality_share(crashes: DataFrame, units: DataFrame) -> DataFrame:
    return _share_by(crashes, units, "WTHR_COND_ID")


def alcohol_crashes_by_county(crashes: DataFrame, units: DataFrame) -> DataFrame:
    alc = _flag_crashes(
        units,
        F.coalesce(contains_ci("CONTRIB_FACTR_1_ID", "ALCOHOL"), F.lit(False))
        | F.coalesce(contains_ci("CONTRIB_FACTR_2_ID", "ALCOHOL"), F.lit(False)),
        "__alc",
    )
    j = crashes.select("CRASH_ID", "CNTY_ID").join(alc, "CRASH_ID", "left")
    g = j.groupBy("CNTY_ID").agg(_count().alias("crashes"), F.count(F.when(F.col("__alc"), 1)).alias("alcohol_crashes"))
    return g.withColumn("alcohol_share", F.col("alcohol_crashes") / F.col("crashes"))


def hit_and_run_by_hour(crashes: DataFrame, units: DataFrame) -> DataFrame:
    hnr = _flag_crashes(units, F.upper(strip_ws("VEH_HNR_FL")) == "Y", "__hnr")
    c = crashes.where(F.col("CRASH_TS").isNotNull()).select("CRASH_ID", utc_hour("CRASH_TS").alias("hour"))
    g = c.join(hnr, "CRASH_ID", "left").groupBy("hour").agg(
        _count().alias("crashes"), F.count(F.when(F.col("__hnr"), 1)).alias("hit_and_run_crashes")
    )
    return g


def severity_by_county_month(crashes: DataFrame, person: DataFrame) -> DataFrame:
    cur = current_columns(person, PERSON_KEY, ["PRSN_INJRY_SEV_ID"])
    sev = cur.groupBy("CRASH_ID").agg(
        F.max(F.coalesce(F.col("PRSN_INJRY_SEV_ID") == KILLED, F.lit(False))).alias("__fatal"),
        F.max(F.coalesce(F.col("PRSN_INJRY_SEV_ID").isin(*INJURY_SEVERITIES), F.lit(False))).alias("__inj"),
    )
    c = crashes.where(F.col("CRASH_TS").isNotNull()).select(
        "CRASH_ID", "CNTY_ID", utc_month_start("CRASH_TS").alias("crash_month")
    )
    j = c.join(sev, "CRASH_ID", "left")
    fatal = F.coalesce(F.col("__fatal"), F.lit(False))
    injury = ~fatal & F.coalesce(F.col("__inj"), F.lit(False))
    return j.groupBy("CNTY_ID", "crash_month").agg(
        _count().alias("crashes"),
        F.count(F.when(fatal, 1)).alias("fatal_crashes"),
        F.count(F.when(injury, 1)).alias("injury_crashes"),
    )


def county_daily_anomalies(crashes: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """County days whose crash count exceeds mean + ``sigmas`` * sd of that
    county's daily counts over the whole date span, zero days included.

    Zero days are not materialised: they add nothing to the sums, and the
    span length (a scalar from the whole table) fixes the denominator.
    """
    dated = crashes.where(F.col("CRASH_TS").isNotNull())
    span = dated.agg(
        (F.datediff(F.max(utc_date("CRASH_TS")), F.min(utc_date("CRASH_TS"))) + 1).cast("double")
    ).scalar()
    daily = (
        dated.where(F.col("CNTY_ID").isNotNull())
        .groupBy("CNTY_ID", utc_date("CRASH_TS").alias("crash_date"))
        .agg(_count().alias("crashes"))
    )
    w = Window.partitionBy("CNTY_ID")
    mean = F.sum("crashes").over(w) / span
    sq = F.sum(F.col("crashes") * F.col("crashes")).over(w) / span
    stats = daily.withColumn("mean_daily", mean).withColumn(
        "sd_daily", F.sqrt(F.greatest(sq - F.col("mean_daily") * F.col("mean_daily"), F.lit(0.0)))
    )
    return stats.where(F.col("crashes") > F.col("mean_daily") + sigmas * F.col("sd_daily")).select(
        "CNTY_ID", "crash_date", "crashes", "mean_daily", "sd_daily"
    )


def daily_crashes_moving_average(crashes: DataFrame, days: int = 7) -> DataFrame:
    """Crashes per UTC day over the whole span (zero days included) with a
    trailing ``days``-day average. The calendar holds one row per day, so the
    ordered window runs over a table bounded by the span, not the data."""
    daily = (
        crashes.where(F.col("CRASH_TS").isNotNull())
        .groupBy(utc_date("CRASH_TS").alias("crash_date"))
        .agg(_count().alias("crashes"))
    )
    calendar = daily.agg(F.min("crash_date").alias("a"), F.max("crash_date").alias("b")).select(
        F.explode(F.sequence("a", "b")).alias("crash_date")
    )
    filled = calendar.join(daily, "crash_date", "left").select(
        "crash_date", F.coalesce(F.col("crashes"), F.lit(0)).cast("long").alias("crashes")
    )
    w = Window.orderBy("crash_date").rowsBetween(-(days - 1), Window.currentRow)
    return filled.withColumn("avg_7d", F.avg("crashes").over(w))


def county_year_over_year(crashes: DataFrame, base: int = 2023, target: int = 2024) -> DataFrame:
    c = crashes.where(
        F.col("CNTY_ID").isNotNull() & utc_years_between("CRASH_TS", min(base, target), max(base, target))
    ).select("CNTY_ID", utc_year("CRASH_TS").alias("yr")).where(F.col("yr").isin(base, target))
    g = c.groupBy("CNTY_ID").agg(
        F.count(F.when(F.col("yr") == base, 1)).alias(f"crashes_{base}"),
        F.count(F.when(F.col("yr") == target, 1)).alias(f"crashes_{target}"),
    )
    b, t = F.col(f"crashes_{base}"), F.col(f"crashes_{target}")
    return g.withColumn("change_pct", F.when(b != 0, F.lit(100.0) * (t - b) / b))


def report_delay_us(crashes: DataFrame) -> DataFrame:
    return crashes.where(F.col("CRASH_TS").isNotNull()).select(
        "CNTY_ID", (F.unix_micros("RPT_RECEIVED_TS") - F.unix_micros("CRASH_TS")).alias("delay_us")
    )


def reporting_delay_profile(crashes: DataFrame, late_hours: float = 720.0) -> DataFrame:
    """Per county: reports, exact lower median delay, maximum delay and the
    count of reports later than ``late_hours``."""
    d = report_delay_us(crashes)
    hours = F.col("delay_us") / F.lit(3_600_000_000.0)
    stats = d.groupBy("CNTY_ID").agg(
        _count().alias("reports"),
        F.max(hours).alias("max_delay_hours"),
        F.count(F.when(hours > late_hours, 1)).alias("late_reports"),
    )
    median = kth_smallest(d, ["CNTY_ID"], "delay_us", lambda n: F.ceil(n / 2), few_groups=True).select(
        F.col("CNTY_ID").alias("__c"), (F.col("delay_us") / F.lit(3_600_000_000.0)).alias("median_delay_hours")
    )
    j = stats.join(median, stats["CNTY_ID"].eqNullSafe(median["__c"]), "left")
    return j.select("CNTY_ID", "reports", "median_delay_hours", "max_delay_hours", "late_reports")


# Jobs ------------------------------------------------------------------------
def _t(spark, d, *names):
    return [read_table(spark, d, n) for n in names]


def speed_limit_fatality_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return speed_limit_fatality_share(*_t(spark, data_dir, "crashes", "units"))


def weather_fatality_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weather_fatality_share(*_t(spark, data_dir, "crashes", "units"))


def alcohol_crashes_by_county_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return alcohol_crashes_by_county(*_t(spark, data_dir, "crashes", "units"))


def hit_and_run_by_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_and_run_by_hour(*_t(spark, data_dir, "crashes", "units"))


def severity_by_county_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return severity_by_county_month(*_t(spark, data_dir, "crashes", "primary_person"))


def county_daily_anomalies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_daily_anomalies(*_t(spark, data_dir, "crashes"))


def daily_crashes_moving_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_crashes_moving_average(*_t(spark, data_dir, "crashes"))


def county_year_over_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_year_over_year(*_t(spark, data_dir, "crashes"))


def reporting_delay_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting_delay_profile(*_t(spark, data_dir, "crashes"))


def monthly_fatality_trend_by_county(crashes: DataFrame, person: DataFrame, months: int = 12) -> DataFrame:
    """Per county and UTC month with crashes: crashes, people killed (current
    person records), and the people killed over the trailing ``months``
    calendar months of that county (months without crashes count as zero).

    Persons are reduced to killed counts per crash before meeting the crash
    header; the trailing window runs over one row per county and month.
    """
    cur = current_columns(person, PERSON_KEY, ["PRSN_INJRY_SEV_ID"])
    killed = cur.where(F.col("PRSN_INJRY_SEV_ID") == KILLED).groupBy("CRASH_ID").agg(_count().alias("__k"))
    c = crashes.where(F.col("CNTY_ID").isNotNull() & F.col("CRASH_TS").isNotNull()).select(
        "CRASH_ID", "CNTY_ID", utc_month_start("CRASH_TS").alias("crash_month")
    )
    monthly = c.join(killed, "CRASH_ID", "left").groupBy("CNTY_ID", "crash_month").agg(
        _count().alias("crashes"), F.coalesce(F.sum("__k"), F.lit(0)).cast("long").alias("killed")
    )
    idx = (F.year("crash_month") * 12 + F.month("crash_month")).cast("long")
    w = Window.partitionBy("CNTY_ID").orderBy(idx).rangeBetween(-(months - 1), 0)
    return monthly.withColumn("killed_trailing_12m", F.sum("killed").over(w).cast("long"))


def monthly_fatality_trend_by_county_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_fatality_trend_by_county(*_t(spark, data_dir, "crashes", "primary_person"))
