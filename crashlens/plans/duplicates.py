"""Crashes that were reported twice, under different crash ids.

Two reports are compared if they lie close in place and time and agree in all of
one part of their records: what the vehicles are, what happened to them, or who
was in them. One mistake spoils one part, so a second report still shares the
others. Every field that both reports fill in then speaks for or against one
event, by how much likelier it is to agree in reports of one crash than by chance.
Chance comes from how often each value occurs; how reliably a field is repeated
is learnt from the reports that already match.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.operators.graph import connected_components
from crashlens.operators.versions import current_persons, current_units
from crashlens.plans.current import write_table
from crashlens.plans.spatial import located
from crashlens.sources.storage import materialize, run_dir
from crashlens.sources.tables import read_tables

VEHICLE_FIELDS = ("UNIT_DESC_ID", "VEH_BODY_STYL_ID", "VEH_MAKE_ID", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_LIC_STATE_ID")
OUTCOME_FIELDS = (
    "VEH_HNR_FL", "FIN_RESP_TYPE_ID", "CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID",
    "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "TOT_INJRY_CNT", "DEATH_CNT",
)
PERSON_FIELDS = (
    "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_AGE", "PRSN_ETHNICITY_ID", "PRSN_INJRY_SEV_ID", "PRSN_AIRBAG_ID", "DRVR_ZIP",
)
#: Each report is compared with so many that follow it among those that agree in a
#: part. Reports of one event form a chain, so they need not all be compared.
NEXT_REPORTS = 3
#: Times that the reliability of the fields is learnt anew.
LEARNING_TURNS = 3


def _marks(rows: DataFrame, **parts: tuple[str, ...]) -> DataFrame:
    """One mark per crash and part of its records. Repeated rows leave it as it is."""
    marks = []
    for name, columns in parts.items():
        row = F.xxhash64(F.lit(name), *columns)
        marks.append(F.xxhash64(F.min(row), F.max(row)).alias(name))
    return rows.groupBy("CRASH_ID").agg(*marks)


def candidate_pairs(
    crashes: DataFrame, units: DataFrame, persons: DataFrame, minutes: float = 10, degrees: float = 0.003
) -> DataFrame:
    """(a, b), a < b: reports within the limits that agree in a part of their records.

    Places and times are cut into boxes four limits wide. A crash belongs to every
    box within its reach, so two close crashes share one. Within a box, only reports
    with the same mark meet, each with the next few in order of time."""
    marks = _marks(units, vehicles=("UNIT_NBR", *VEHICLE_FIELDS), outcome=("UNIT_NBR", *OUTCOME_FIELDS)).join(
        _marks(persons, people=("UNIT_NBR", "PRSN_NBR", *PERSON_FIELDS)), "CRASH_ID", "full"
    )
    reach = {"t": minutes * 60 * 1_000_000, "lat": degrees * (1 + 1e-6), "lon": degrees * (1 + 1e-6)}
    points = located(crashes).where(F.col("CRASH_TS").isNotNull()).select(
        "CRASH_ID", F.unix_micros("CRASH_TS").alias("t"), F.col("LATITUDE").alias("lat"), F.col("LONGITUDE").alias("lon")
    )
    points = points.join(marks, "CRASH_ID").select(
        "CRASH_ID", *reach, F.explode(F.array_compact(F.array("vehicles", "outcome", "people"))).alias("mark")
    )
    for c, r in reach.items():
        edge = lambda way, c=c, r=r: F.floor((F.col(c) + way * r) / (4 * r))
        points = points.withColumn(f"box_{c}", F.explode(F.sequence(edge(-1), edge(1))))
    box = Window.partitionBy("mark", *[f"box_{c}" for c in reach]).orderBy("t", "CRASH_ID")
    point = F.struct("CRASH_ID", *reach)
    later = F.array(*[F.lead(point, n).over(box) for n in range(1, NEXT_REPORTS + 1)])
    pairs = points.select(point.alias("p"), later.alias("later")).select("p", F.explode(F.array_compact("later")).alias("q"))
    close = reduce(lambda x, y: x & y, [F.abs(F.col(f"p.{c}") - F.col(f"q.{c}")) <= r for c, r in reach.items()])
    ids = F.col("p.CRASH_ID"), F.col("q.CRASH_ID")
    return pairs.where(close).select(F.least(*ids).alias("a"), F.greatest(*ids).alias("b")).distinct()


def _facts(rows: DataFrame, place: list[str], columns: tuple[str, ...]) -> DataFrame:
    """(CRASH_ID, place, field, value) for every filled-in field."""
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("value")) for c in columns])
    facts = rows.select("CRASH_ID", F.concat_ws("/", *place).alias("place"), F.inline(fields))
    return facts.where(F.col("value").isNotNull())


def _all_facts(units: DataFrame, persons: DataFrame) -> DataFrame:
    return _facts(units, ["UNIT_NBR"], VEHICLE_FIELDS + OUTCOME_FIELDS).unionByName(
        _facts(persons, ["UNIT_NBR", "PRSN_NBR"], PERSON_FIELDS)
    )


def match_weights(pairs: DataFrame, units: DataFrame, persons: DataFrame) -> DataFrame:
    """(a, b, weight): how many times likelier, as a power of two, the fields of both
    reports agree and differ as they do if they tell of one crash."""
    ids = materialize(pairs.select(F.explode(F.array("a", "b")).alias("CRASH_ID")).distinct(), "duplicates")
    facts = _all_facts(
        current_units(units.join(ids, "CRASH_ID", "left_semi")), current_persons(persons.join(ids, "CRASH_ID", "left_semi"))
    )
    both = pairs.join(facts.withColumnRenamed("CRASH_ID", "a"), "a").join(
        facts.withColumnsRenamed({"CRASH_ID": "b", "value": "other"}), ["b", "place", "field"]
    )
    compared = materialize(both.select("a", "b", "field", (F.col("value") == F.col("other")).alias("agree")), "duplicates")

    # One row per field from here on.
    counts = _all_facts(units, persons).groupBy("field", "value").agg(F.count("*").cast("double").alias("n"))
    chance = materialize(counts.groupBy("field").agg((F.sum(F.col("n") * F.col("n")) / F.pow(F.sum("n"), 2)).alias("chance")), "duplicates")
    chance = chance.withColumn("chance", F.least(F.col("chance"), F.lit(0.99)))
    reliable = chance.select("field", F.lit(0.9).alias("reliable"))
    for turn in range(LEARNING_TURNS):
        fields = F.broadcast(chance.join(reliable, "field"))
        ratio = F.when(F.col("agree"), F.col("reliable") / F.col("chance")).otherwise((1 - F.col("reliable")) / (1 - F.col("chance")))
        scored = compared.join(fields, "field").groupBy("a", "b").agg(F.sum(F.log2(ratio)).alias("weight"))
        if turn + 1 < LEARNING_TURNS:
            matched = compared.join(scored.where("weight > 0"), ["a", "b"])
            learnt = matched.groupBy("field").agg(((F.count_if("agree") + 9) / (F.count("*") + 10)).alias("learnt"))
            reliable = materialize(
                chance.join(learnt, "field", "left").select("field", F.coalesce("learnt", F.lit(0.9)).alias("reliable")), "duplicates"
            )
    return scored


def duplicate_crash_reports(
    crashes: DataFrame, units: DataFrame, persons: DataFrame, minutes: float = 10, degrees: float = 0.003, least_weight: float = 10
) -> DataFrame:
    """(CRASH_ID, event_id) of crashes that share their event with another report;
    event_id is the smallest crash id of the event.

    ``least_weight`` is the power of two by which one event must explain the fields
    better than two. Reports without place or time, or without vehicles and people,
    match nothing."""
    pairs = materialize(candidate_pairs(crashes, units, persons, minutes, degrees), "duplicates")
    matches = match_weights(pairs, units, persons).where(F.col("weight") >= least_weight)
    return connected_components(matches, "a", "b").select(F.col("vertex").alias("CRASH_ID"), F.col("component").alias("event_id"))


def duplicate_crash_reports_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the table of crashes reported more than once and their events; return it."""
    tables = read_tables(spark, data_dir, "crashes", "units", "primary_person")
    return write_table(duplicate_crash_reports(*tables), out or run_dir(spark, "duplicate_crash_reports"))
