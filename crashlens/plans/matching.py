"""The effect of a deployed airbag, between people in similar situations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.versions import current_persons, current_units
from crashlens.plans.current import write_table
from crashlens.plans.models import SEVERE_CLASSES, SEVERITY_CLASSES
from crashlens.sources.storage import materialize, run_dir
from crashlens.sources.tables import read_tables

#: What pairs are to have in common. Who finds nobody alike in all of it is paired without
#: the last trait, then without the last two, and so on.
TRAITS = ("age_band", "gender", "role", "body_style", "speed_limit")


def airbag_people(persons: DataFrame, units: DataFrame, crashes: DataFrame) -> DataFrame:
    """(deployed, person, severe, traits) of current persons with a known airbag state and severity."""
    state = F.upper(F.trim("PRSN_AIRBAG_ID"))
    deployed = F.when(state.startswith("DEPLOYED"), True).when(state == "NOT DEPLOYED", False)
    known = current_persons(persons).where(F.col("PRSN_INJRY_SEV_ID").isin(*SEVERITY_CLASSES)).withColumn("deployed", deployed)
    return (
        known.where(F.col("deployed").isNotNull())
        .join(current_units(units).select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"), ["CRASH_ID", "UNIT_NBR"], "left")
        .join(crashes.select("CRASH_ID", "CRASH_SPEED_LIMIT"), "CRASH_ID", "left")
        .select(
            "deployed", F.struct("CRASH_ID", "UNIT_NBR", "PRSN_NBR").alias("person"),
            F.col("PRSN_INJRY_SEV_ID").isin(*SEVERE_CLASSES).alias("severe"),
            F.struct(
                F.floor(F.col("PRSN_AGE") / 10).cast("string").alias("age_band"), F.col("PRSN_GNDR_ID").alias("gender"),
                F.col("PRSN_TYPE_ID").alias("role"), F.col("VEH_BODY_STYL_ID").alias("body_style"),
                F.col("CRASH_SPEED_LIMIT").cast("string").alias("speed_limit"),
            ).alias("traits"),
        )
    )


def ranked(people: DataFrame, traits: tuple[str, ...]) -> DataFrame:
    """Numbers the people of each side and kind in a random order that repeats. A kind
    may hold any share of all people: it is sorted by many tasks, and only its number
    of people per task is added up."""
    kind = F.xxhash64(*(F.coalesce(f"traits.{t}", F.lit("\0")) for t in traits))
    keys = ["deployed", "kind"]
    order = [*keys, F.xxhash64("person"), "person"]
    rows = materialize(
        people.withColumn("kind", kind).repartitionByRange(*order).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
        .withColumn("position", F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)),
        "matching",
    )
    spans = rows.groupBy(*keys, "part").agg(F.min("position").alias("first"), F.count("*").alias("number"))
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("number").over(earlier), F.lit(0)) - F.col("first")
    return rows.join(spans.select(*keys, "part", shift.alias("shift")), [*keys, "part"]).select(
        *people.columns, "kind", (F.col("position") + F.col("shift")).alias("rank")
    )


def matched_pairs(people: DataFrame) -> DataFrame:
    """(deployed, other): pairs of one person from each side, nobody in two of them.
    Severity plays no part."""
    pairs = []
    for n in range(len(TRAITS), 0, -1):
        numbered = ranked(people, TRAITS[:n])
        side = lambda deployed, name: numbered.where(F.col("deployed") == deployed).select(
            "kind", "rank", F.struct(*people.columns).alias(name)
        )
        met = materialize(side(True, "deployed").join(side(False, "other"), ["kind", "rank"], "full"), "matching")
        pairs.append(met.where("deployed IS NOT NULL AND other IS NOT NULL").select("deployed", "other"))
        people = met.where("deployed IS NULL OR other IS NULL").select(F.coalesce("deployed", "other").alias("p")).select("p.*")
    return reduce(DataFrame.unionByName, pairs)


def airbag_effect(pairs: DataFrame) -> DataFrame:
    """Severe share with airbag minus severe share without, with its 95% confidence interval."""
    severe = lambda side: F.col(f"{side}.severe").cast("int")
    difference = severe("deployed") - severe("other")
    found = pairs.agg(
        F.count("*").alias("pairs"), F.avg(severe("deployed")).alias("deployed_severe"),
        F.avg(severe("other")).alias("other_severe"), F.avg(difference).alias("effect"),
        (1.96 * F.stddev(difference) / F.sqrt(F.count("*"))).alias("margin"),
    )
    return found.withColumns({"low": F.col("effect") - F.col("margin"), "high": F.col("effect") + F.col("margin")}).drop("margin")


def trait_shares(people: DataFrame) -> DataFrame:
    """(trait, value, deployed_share, other_share): how alike the two sides are."""
    values = F.explode(F.array(*(F.struct(F.lit(t).alias("trait"), F.col(f"traits.{t}").alias("value")) for t in TRAITS)))
    counts = people.select("deployed", values.alias("v")).groupBy("v.trait", "v.value").agg(
        F.count_if("deployed").alias("d"), F.count_if(~F.col("deployed")).alias("o")
    )
    every = Window.partitionBy("trait")
    return counts.select(
        "trait", "value", (F.col("d") / F.sum("d").over(every)).alias("deployed_share"),
        (F.col("o") / F.sum("o").over(every)).alias("other_share"),
    )


def paired_people(pairs: DataFrame) -> DataFrame:
    """Both people of every pair."""
    return pairs.select(F.explode(F.array("deployed", "other")).alias("p")).select("p.*")


def matched_airbag_effect_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Pairs people with and without a deployed airbag. Writes the effect to
    ``out/effect`` and the sides' traits to ``out/before`` and ``out/after``; returns the pairs."""
    out = out or run_dir(spark, "matched_airbag_effect")
    people = materialize(airbag_people(*read_tables(spark, data_dir, "primary_person", "units", "crashes")), "matching")
    pairs = matched_pairs(people)
    write_table(airbag_effect(pairs), f"{out}/effect")
    write_table(trait_shares(people), f"{out}/before")
    write_table(trait_shares(paired_people(pairs)), f"{out}/after")
    key = lambda side: [
        F.col(f"{side}.person.{c}").alias(f"{side}_{c.lower()}") for c in ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")
    ]
    return pairs.select(
        *key("deployed"), *key("other"), F.col("deployed.severe").alias("deployed_severe"),
        F.col("other.severe").alias("other_severe"),
    )
