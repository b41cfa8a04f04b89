"""How long people stay free of a further charge."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.time import utc_date
from crashlens.sources.tables import read_tables


def charge_dates(charges: DataFrame, citations: DataFrame, crashes: DataFrame) -> DataFrame:
    """(PERSON_ID, day): the different dates of the crashes that each person is charged in."""
    days = crashes.where(F.col("CRASH_TS").isNotNull()).select("CRASH_ID", utc_date("CRASH_TS").alias("day"))
    charged = charges.select("CRASH_ID", "CITATION_NBR").distinct()
    people = citations.where(F.col("PERSON_ID").isNotNull()).select("CRASH_ID", "CITATION_NBR", "PERSON_ID")
    return people.join(charged, ["CRASH_ID", "CITATION_NBR"]).join(days, "CRASH_ID").select("PERSON_ID", "day").distinct()


def time_to_next_charge(charges: DataFrame, citations: DataFrame, crashes: DataFrame) -> DataFrame:
    """For each number of days after which someone was charged again: the people followed
    that long, those charged again then, and the share not charged again until after it.

    People are followed from their first charge to their second, or to the last crash in
    the table if there is none; these count as long as they were followed. The last steps
    work on one row per number of days."""
    first_two = Window.partitionBy("PERSON_ID").orderBy("day")
    people = (
        charge_dates(charges, citations, crashes).withColumn("n", F.row_number().over(first_two)).where("n <= 2")
        .groupBy("PERSON_ID").agg(F.min("day").alias("first"), F.max("day").alias("second"), F.max("n").alias("n"))
    )
    again = F.col("n") == 2
    end = crashes.agg(F.max(utc_date("CRASH_TS"))).scalar()
    followed = people.select(F.datediff(F.when(again, F.col("second")).otherwise(end), "first").alias("days"), again.alias("again"))
    counts = followed.groupBy("days").agg(F.count("*").alias("people"), F.count_if("again").alias("charged_again"))
    at_risk = counts.withColumn("at_risk", F.sum("people").over(Window.orderBy(F.desc("days")))).where("charged_again > 0")
    share = F.product(1 - F.col("charged_again") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "charged_again", share.alias("share_not_charged"))


def time_to_next_charge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return time_to_next_charge(*read_tables(spark, data_dir, "charges", "citations", "crashes"))
