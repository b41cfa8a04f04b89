"""Person records fit for publication: coarse attributes, no identifiers, and
nobody in a group smaller than a chosen size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.labels import strip_ws
from crashlens.operators.pairs import expand_counts
from crashlens.plans.current import write_table
from crashlens.schema import PERSON_KEY, VERSION_COL
from crashlens.sources.storage import run_dir
from crashlens.sources.tables import read_table

SMALLEST_GROUP = 5
GROUP = ("age_band", "gender", "ethnicity", "zip3")
PUBLISHED = (*GROUP, "severity")


def public_attributes(person: DataFrame) -> DataFrame:
    """Each person's published values, from the latest row; of rows loaded at
    the same time the one whose values sort first."""
    age = F.col("PRSN_AGE")
    band = (
        F.when(age.isNull() | (age < 0) | (age > 120), "UNKNOWN")
        .when(age <= 15, "0-15").when(age <= 24, "16-24").when(age <= 44, "25-44").when(age <= 64, "45-64")
        .otherwise("65+")
    )
    values = person.select(
        *PERSON_KEY, VERSION_COL,
        band.alias("age_band"),
        F.upper(strip_ws("PRSN_GNDR_ID")).alias("gender"),
        F.upper(strip_ws("PRSN_ETHNICITY_ID")).alias("ethnicity"),
        F.when(F.col("DRVR_ZIP").rlike("^[0-9]{5}"), F.substring("DRVR_ZIP", 1, 3)).alias("zip3"),
        F.upper(strip_ws("PRSN_INJRY_SEV_ID")).alias("severity"),
    )
    latest = Window.partitionBy(*PERSON_KEY).orderBy(
        F.col(VERSION_COL).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in PUBLISHED]
    )
    return values.withColumn("rank", F.row_number().over(latest)).where("rank = 1").select(*PUBLISHED)


def group_sizes(person: DataFrame) -> DataFrame:
    """People per combination of published values, with the size of their group."""
    counts = public_attributes(person).groupBy(*PUBLISHED).agg(F.count(F.lit(1)).alias("people"))
    return counts.withColumn("group_size", F.sum("people").over(Window.partitionBy(*GROUP)))


def public_person_release_job(
    spark: SparkSession, data_dir: str, out: str | None = None, smallest_group: int = SMALLEST_GROUP
) -> DataFrame:
    """Write the released people to ``out/people`` and the numbers of released
    and withheld people to ``out/counts``; return the released people."""
    out = out or run_dir(spark, "public_person_release")
    sizes = write_table(group_sizes(read_table(spark, data_dir, "primary_person")), f"{out}/groups")
    large = F.col("group_size") >= smallest_group
    write_table(
        sizes.agg(
            F.coalesce(F.sum(F.when(large, F.col("people"))), F.lit(0)).alias("released"),
            F.coalesce(F.sum(F.when(~large, F.col("people"))), F.lit(0)).alias("withheld"),
        ),
        f"{out}/counts",
    )
    return write_table(expand_counts(sizes.where(large), "people").select(*PUBLISHED), f"{out}/people")
