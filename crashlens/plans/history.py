"""How records changed over time: versions of vehicles, monthly storage of the
crash tables, and the growth of each month's death toll."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.time import utc_month_start
from crashlens.plans.current import write_table
from crashlens.schema import CRASH_TABLES, UNIT_KEY, VERSION_COL
from crashlens.sources.storage import run_dir
from crashlens.sources.tables import read_table


def _vehicles(units: DataFrame) -> DataFrame:
    return units.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())


def unit_version_history(units: DataFrame) -> DataFrame:
    """Every different row of each vehicle with its version number and the
    time the next version replaced it (null for the current one).

    Only load times are ordered per vehicle; the wide rows are joined to them."""
    rows = _vehicles(units).distinct()
    by_time = Window.partitionBy(*UNIT_KEY).orderBy(VERSION_COL)
    versions = rows.select(*UNIT_KEY, VERSION_COL).distinct().select(
        *UNIT_KEY, VERSION_COL,
        F.row_number().over(by_time).alias("version"),
        F.lead(VERSION_COL).over(by_time).alias("valid_to"),
    )
    return rows.join(versions, [*UNIT_KEY, VERSION_COL], "left").select(*units.columns, "version", "valid_to")


def unit_version_history_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the version history and return it."""
    out = out or run_dir(spark, "unit_version_history")
    return write_table(unit_version_history(read_table(spark, data_dir, "units")), out)


def crash_months(crashes: DataFrame) -> DataFrame:
    """The UTC month of each crash that has an id and a time."""
    known = crashes.where(F.col("CRASH_ID").isNotNull() & F.col("CRASH_TS").isNotNull())
    return known.groupBy("CRASH_ID").agg(F.min(utc_month_start("CRASH_TS")).alias("crash_month"))


def store_by_month(tables: Mapping[str, DataFrame], out: str) -> DataFrame:
    """Write each table to ``out/<table>``, one folder per month of the crash,
    replacing what a former run stored. Rows without a known crash time get a
    folder of their own. Returns the rows stored per table and month."""
    months = crash_months(tables["crashes"])
    counts = []
    for name, table in tables.items():
        # Rebalancing gives each month few files and splits busy months over several tasks.
        dated = table.join(months, "CRASH_ID", "left").select(*table.columns, "crash_month").hint("rebalance", "crash_month")
        dated.write.partitionBy("crash_month").mode("overwrite").parquet(f"{out}/{name}")
        stored = table.sparkSession.read.schema(dated.schema).parquet(f"{out}/{name}")
        counts.append(stored.groupBy("crash_month").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "crash_month", "row_count"
        ))
    return reduce(DataFrame.unionByName, counts)


def crash_tables_by_month_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store the seven crash tables by month of the crash; return the rows per month."""
    tables = {name: read_table(spark, data_dir, name) for name in CRASH_TABLES}
    return store_by_month(tables, out or run_dir(spark, "crash_tables_by_month"))


def fatality_reporting_triangle(units: DataFrame, crashes: DataFrame) -> DataFrame:
    """Each crash month's deaths as known at the end of that and every later
    month, up to the last month in which units were loaded.

    A vehicle adds only the change that each load month made to its count, so
    the tolls are running sums over one row per pair of months."""
    deaths = F.greatest(F.coalesce("DEATH_CNT", F.lit(0)), F.lit(0))
    monthly = _vehicles(units).groupBy(*UNIT_KEY, utc_month_start(VERSION_COL).alias("load_month")).agg(
        F.max(F.struct(VERSION_COL, deaths.alias("deaths")))["deaths"].alias("deaths")
    )
    by_month = Window.partitionBy(*UNIT_KEY).orderBy("load_month")
    change = F.col("deaths") - F.lag("deaths", 1, 0).over(by_month)
    changes = (
        monthly.withColumn("change", change).where("change <> 0").join(crash_months(crashes), "CRASH_ID")
        .groupBy("crash_month", F.greatest("load_month", "crash_month").alias("as_of_month"))
        .agg(F.sum("change").alias("change"))
    )
    last = units.agg(F.max(utc_month_start(VERSION_COL)))
    months = crashes.where(F.col("CRASH_TS").isNotNull()).select(utc_month_start("CRASH_TS").alias("crash_month")).distinct()
    grid = months.withColumn("last_month", last.scalar()).where("crash_month <= last_month").select(
        "crash_month", F.explode(F.expr("sequence(crash_month, last_month, interval 1 month)")).alias("as_of_month")
    )
    so_far = Window.partitionBy("crash_month").orderBy("as_of_month").rowsBetween(Window.unboundedPreceding, 0)
    toll = F.sum(F.coalesce("change", F.lit(0))).over(so_far).cast("long")
    return grid.join(changes, ["crash_month", "as_of_month"], "left").select("crash_month", "as_of_month", toll.alias("deaths"))


def fatality_reporting_triangle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return fatality_reporting_triangle(read_table(spark, data_dir, "units"), read_table(spark, data_dir, "crashes"))
