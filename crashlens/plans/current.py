"""Current records, validation and incremental merge of the re-sent feeds.

Jobs here persist tables. Output folders default to a fresh run folder under
the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime
from functools import reduce
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.operators.versions import latest_versions
from crashlens.schema import PERSON_KEY, UNIT_KEY, VERSION_COL
from crashlens.sources.storage import path_exists, run_dir
from crashlens.sources.tables import read_table


# Current versions -----------------------------------------------------------
def latest_unit_versions(units: DataFrame) -> DataFrame:
    """One row per vehicle (non-null CRASH_ID, UNIT_NBR): its latest row."""
    return latest_versions(units, UNIT_KEY)


def latest_person_versions(person: DataFrame) -> DataFrame:
    """One row per person (CRASH_ID, UNIT_NBR, PRSN_NBR): its latest row."""
    return latest_versions(person, PERSON_KEY)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to the new folder ``path`` (an existing folder
    is an error, never replaced) and return the written table, which cuts
    the lineage for later steps."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def latest_unit_versions_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the current units table and return it."""
    out = out or run_dir(spark, "current_units")
    return write_table(latest_unit_versions(read_table(spark, data_dir, "units")), out)


def latest_person_versions_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the current person table and return it."""
    out = out or run_dir(spark, "current_persons")
    return write_table(latest_person_versions(read_table(spark, data_dir, "primary_person")), out)


# Validation -----------------------------------------------------------------
UNIT_RULES: list[tuple[str, str]] = [
    ("R1", "CRASH_ID IS NOT NULL"),
    ("R2", "UNIT_NBR IS NOT NULL AND UNIT_NBR >= 1"),
    ("R3", "TOT_INJRY_CNT IS NULL OR TOT_INJRY_CNT >= 0"),
    ("R4", "DEATH_CNT IS NULL OR DEATH_CNT >= 0"),
    ("R5", "VEH_MOD_YEAR IS NULL OR (VEH_MOD_YEAR > 1900 AND VEH_MOD_YEAR <= 2026)"),
]

PERSON_RULES: list[tuple[str, str]] = [
    ("P1", "CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL AND PRSN_NBR IS NOT NULL "
           "AND UNIT_NBR >= 1 AND PRSN_NBR >= 1"),
    ("P2", "PRSN_AGE IS NULL OR (PRSN_AGE >= 0 AND PRSN_AGE <= 120)"),
    ("P3", "DEATH_CNT IS NULL OR DEATH_CNT IN (0, 1)"),
    ("P4", "DEATH_CNT IS NULL OR DEATH_CNT <> 1 OR "
           "coalesce(PRSN_INJRY_SEV_ID = 'KILLED', false)"),
]


def first_broken_rule(rules: Sequence[tuple[str, str]]) -> Column:
    """The code of the first rule a row breaks, null when it breaks none.
    A rule whose test is unknown (null) counts as broken."""
    expr = None
    for code, cond in reversed(list(rules)):
        ok = F.coalesce(F.expr(cond), F.lit(False))
        expr = F.when(~ok, F.lit(code)).otherwise(expr if expr is not None else F.lit(None).cast("string"))
    return expr


def tag_rejects(df: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    return df.withColumn("reject_reason", first_broken_rule(rules))


def split_by_rules(df: DataFrame, rules, out: str) -> tuple[DataFrame, DataFrame]:
    """Validate ``df`` in one pass and write clean rows to ``out/clean`` and
    rejected rows (with ``reject_reason``) to ``out/rejected``.

    Both tables come from a single partitioned write, so the input is read
    once. Returns (clean, rejected) read back from the written tables.
    """
    tagged = tag_rejects(df, rules).withColumn(
        "outcome", F.when(F.col("reject_reason").isNull(), "clean").otherwise("rejected")
    )
    tagged.write.partitionBy("outcome").parquet(out)
    spark = df.sparkSession
    clean = spark.read.schema(df.schema).parquet(f"{out}/outcome=clean") if path_exists(spark, f"{out}/outcome=clean") else spark.createDataFrame([], df.schema)
    rejected_schema = tag_rejects(df, rules).schema
    rejected = (
        spark.read.schema(rejected_schema).parquet(f"{out}/outcome=rejected")
        if path_exists(spark, f"{out}/outcome=rejected")
        else spark.createDataFrame([], rejected_schema)
    )
    return clean, rejected


def split_counts(clean: DataFrame, rejected: DataFrame) -> DataFrame:
    """Counts of clean and rejected rows in one row."""
    tags = clean.select(F.lit(1).alias("c"), F.lit(0).alias("r")).unionByName(
        rejected.select(F.lit(0).alias("c"), F.lit(1).alias("r"))
    )
    return tags.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("clean_rows"),
        F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("rejected_rows"),
    )


def quarantine(df: DataFrame, rules: Sequence[tuple[str, str]], out: str) -> DataFrame:
    """Write clean and rejected rows below ``out/rows`` and their numbers to
    ``out/counts``; return the rejected rows."""
    clean, rejected = split_by_rules(df, rules, f"{out}/rows")
    write_table(split_counts(clean, rejected), f"{out}/counts")
    return rejected


def units_quarantine_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate unit rows; write clean and quarantined tables; return the
    quarantined rows with the first rule each breaks."""
    return quarantine(read_table(spark, data_dir, "units"), UNIT_RULES, out or run_dir(spark, "units_quarantine"))


def person_quarantine_job(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate person rows; write clean and quarantined tables; return the
    quarantined rows with the first rule each breaks."""
    return quarantine(read_table(spark, data_dir, "primary_person"), PERSON_RULES, out or run_dir(spark, "person_quarantine"))


# Load-date upsert -------------------------------------------------------------
def _load_date():
    from crashlens.functions.time import utc_date

    return utc_date(VERSION_COL)


def units_daily_upsert(
    spark: SparkSession,
    units: DataFrame,
    root: str,
    dates_per_commit: int | None = None,
    max_commits: int | None = None,
    compact_every: int = 30,
) -> DataFrame:
    """Merge the unit feed into a current-units table one load date at a time.

    Batches are the rows of one UTC load date; a row replaces the current row
    of its key only with a greater ``LOAD_TS``. The commit log
    (``root/applied``) records every applied date with its number of rows and
    their checksum, so a date that arrives late, or changed since it was applied,
    is applied on the next run. The target is merge-on-read: a commit writes only its dates, each
    reduced to the latest row per key, and readers resolve the latest row per
    key over the committed batches. Every ``compact_every`` commits the
    new batches are merged, so a commit costs its batches, not the whole table. A stopped run resumes at the first unapplied date; an interrupted
    commit is redone and its unrecorded folders are ignored (nothing is
    deleted). Rows with a null key go to a quarantine folder per commit, also
    recorded in the log.

    One job writes all pending dates, or ``dates_per_commit`` of them at a
    time. ``max_commits`` stops early (a later call resumes).
    """
    from crashlens.streaming.batchlog import compact, write_batch

    log_path = f"{root}/applied"
    keys = list(UNIT_KEY)
    applied = _applied(spark, root)
    done = {r["load_date"]: (r["rows"], r["checksum"]) for r in sorted(applied, key=lambda r: r["commit"])}
    commit = max((r["commit"] for r in applied), default=-1) + 1
    # One row per calendar day, bounded by the feed's span.
    dates = units.groupBy(_load_date().alias("d")).agg(F.count("*"), F.sum(F.hash(*units.columns).cast("long"))).collect()
    found = {d: (rows, checksum) for d, rows, checksum in dates}
    pending = sorted(d for d, content in found.items() if done.get(d) != content)
    dates_per_commit = dates_per_commit or max(1, len(pending))
    commits = 0
    for i in range(0, len(pending), dates_per_commit):
        if max_commits is not None and commits >= max_commits:
            break
        chunk = pending[i : i + dates_per_commit]
        # The LOAD_TS range reaches the Parquet scan; the dates pick its rows.
        batch = units.where(
            (F.col(VERSION_COL) >= _utc_midnight(chunk[0]))
            & (F.col(VERSION_COL) < _utc_midnight(chunk[-1] + datetime.timedelta(days=1)))
            & _load_date().isin(chunk)
        )
        ok = F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()
        quarantine = write_batch(batch.where(~ok), f"{root}/quarantine", commit)
        by_date = latest_versions(batch.where(ok).withColumn("__date", _load_date()), [*keys, "__date"])
        target = write_batch(by_date.drop("__date"), f"{root}/target", commit)
        spark.createDataFrame(
            [(d, target, quarantine, commit, *found[d]) for d in chunk],
            "load_date date, target string, quarantine string, commit int, rows long, checksum long",
        ).write.mode("append").parquet(log_path)
        if (commit + 1) % compact_every == 0:
            compact(
                spark, f"{root}/target", units.schema, lambda rows: latest_versions(rows, keys),
                attempts=_committed(spark, root, "target"),
            )
        commit += 1
        commits += 1
    return units_upsert_target(spark, root, units.schema)


def _utc_midnight(day: datetime.date):
    epoch = datetime.date(1970, 1, 1)
    return F.timestamp_micros(F.lit((day - epoch).days * 86_400_000_000))


def _applied(spark: SparkSession, root: str) -> list:
    log_path = f"{root}/applied"
    if not path_exists(spark, log_path):
        return []
    # One row per applied load date: bounded by the calendar.
    return spark.read.parquet(log_path).collect()


def _committed(spark: SparkSession, root: str, part: str) -> dict[int, str]:
    return {r["commit"]: r[part] for r in _applied(spark, root)}


def units_upsert_target(spark: SparkSession, root: str, schema) -> DataFrame:
    """The current-units table: the latest committed row per key."""
    from crashlens.streaming.batchlog import BATCH_COL, read_log

    rows = read_log(spark, f"{root}/target", schema, attempts=_committed(spark, root, "target"))
    return latest_versions(rows.drop(BATCH_COL), list(UNIT_KEY))


def units_upsert_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows set aside by committed upserts (null CRASH_ID or UNIT_NBR). Of a
    date that was applied again, the last commit counts."""
    last = {r["load_date"]: r["quarantine"] for r in sorted(_applied(spark, root), key=lambda r: r["commit"])}
    folders = sorted(set(last.values()))
    parts = [
        spark.read.parquet(f).where(_load_date().isin([d for d, own in last.items() if own == f])) for f in folders
    ]
    return reduce(DataFrame.unionByName, parts)


def units_daily_upsert_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    root = root or run_dir(spark, "units_daily_upsert")
    return units_daily_upsert(spark, read_table(spark, data_dir, "units"), root)
