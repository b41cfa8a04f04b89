"""Batch logs: exactly-once per-micro-batch writes, resolved on read.

Micro-batch ``n`` writes its rows to a fresh folder
``<log>/since=<r>/_batch=n/attempt=<id>``; Spark marks a finished write with a
``_SUCCESS`` file. A re-run of batch ``n`` (after a failure) writes another
attempt and never deletes the first. Readers take, for every batch, one
finished attempt (all finished attempts of a batch hold the same rows, as a
batch re-runs over the same input). Keyed results keep, per key, the row of
the latest batch (or of the greatest ordering column). Writes cost only the
batch itself, never a rewrite of the whole target.

From time to time the new batches are merged into a run, numbered from 1. A run
takes earlier runs along only if they cover no more than it does itself, so a row
is rewritten about log2(runs) times in all, and as many runs are live at most.
Each run names the one before it, and batches lie below the number of the newest
run, so readers list the batches since then and a few runs, however long the
stream has been going. Old folders are left in place.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from crashlens.operators.versions import latest_versions

BATCH_COL = "_batch"


class Run(NamedTuple):
    """Merged batches: those after run ``after``, up to batch ``upto``."""

    number: int
    after: int
    upto: int
    path: str


def _finished(spark: SparkSession, folder: str) -> list[str]:
    """Finished writes below ``folder``, which need not exist."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    paths = [s.getPath() for s in fs.listStatus(root)]
    return sorted(p.toString() for p in paths if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")))


def _run(spark: SparkSession, log: str, number: int) -> Run | None:
    for path in _finished(spark, f"{log}/run={number}"):
        after, upto = re.search(r"after=(\d+)_upto=(\d+)_[0-9a-f]+$", path).groups()
        return Run(number, int(after), int(upto), path)
    return None


def live_runs(spark: SparkSession, log: str) -> list[Run]:
    """The runs that together cover all merged batches, newest first."""
    # Runs are numbered without gaps: double the number until there is none, then halve the range.
    missing = 1
    while _run(spark, log, missing):
        missing *= 2
    newest = missing // 2
    while missing - newest > 1:
        middle = (newest + missing) // 2
        newest, missing = (middle, missing) if _run(spark, log, middle) else (newest, middle)
    runs = []
    while newest:
        runs.append(_run(spark, log, newest))
        newest = runs[-1].after
    return runs


def write_batch(df: DataFrame, log: str, batch_id: int) -> str:
    """Write one batch as a new attempt folder and return its path."""
    runs = live_runs(df.sparkSession, log)
    path = f"{log}/since={runs[0].number if runs else 0}/{BATCH_COL}={batch_id}/attempt={uuid.uuid4().hex}"
    df.write.parquet(path)
    return path


def new_batches(spark: SparkSession, log: str, runs: list[Run]) -> dict[int, str]:
    """Batch id -> folder of one finished attempt, for batches that no run covers."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(f"{log}/since={runs[0].number if runs else 0}")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    batches = [s.getPath() for s in fs.listStatus(root)] if fs.exists(root) else []
    done = {int(b.getName().split("=")[1]): _finished(spark, b.toString()) for b in batches}
    return {n: attempts[0] for n, attempts in done.items() if attempts}


def _rows(spark: SparkSession, schema: StructType, runs: list[Run], batches: dict[int, str]) -> DataFrame:
    full = StructType([*schema.fields, StructField(BATCH_COL, LongType())])
    parts = [spark.read.schema(full).parquet(*(r.path for r in runs))] if runs else []
    if batches:
        batch_of_file = F.regexp_extract(F.input_file_name(), rf"{BATCH_COL}=([0-9]+)/attempt=", 1).cast("long")
        parts.append(spark.read.schema(schema).parquet(*batches.values()).withColumn(BATCH_COL, batch_of_file))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], full)


def _live(spark: SparkSession, log: str, attempts: dict[int, str] | None) -> tuple[list[Run], dict[int, str]]:
    runs = live_runs(spark, log)
    batches = new_batches(spark, log, runs) if attempts is None else attempts
    return runs, {n: path for n, path in batches.items() if not runs or n > runs[0].upto}


def read_log(
    spark: SparkSession, log: str, schema: StructType, attempts: dict[int, str] | None = None
) -> DataFrame:
    """All live rows of the log with their ``_batch`` id: the live runs and the
    batches after them. An empty or missing log reads as no rows. ``attempts``
    names the batch folders to read (e.g. those a commit log recorded) instead
    of listing finished attempts."""
    return _rows(spark, schema, *_live(spark, log, attempts))


def compact(
    spark: SparkSession, log: str, schema: StructType, resolve: Callable[[DataFrame], DataFrame],
    attempts: dict[int, str] | None = None,
) -> int:
    """Merge the new batches into a run and return the last batch that runs
    cover (-1 when the log is empty). ``resolve`` maps log rows (with ``_batch``)
    to the rows to keep, ``_batch`` included. Run it while no batch is being
    written."""
    runs, batches = _live(spark, log, attempts)
    if not batches:
        return runs[0].upto if runs else -1
    number = runs[0].number + 1 if runs else 1
    after, along = number - 1, []
    for run in runs:
        if run.number - run.after > number - after:
            break
        along.append(run)
        after = run.after
    upto = max(batches)
    resolve(_rows(spark, schema, along, batches)).write.parquet(
        f"{log}/run={number}/after={after}_upto={upto}_{uuid.uuid4().hex}"
    )
    return upto


def latest_per_key(log_rows: DataFrame, keys: Sequence[str], order_col: str = BATCH_COL) -> DataFrame:
    """One row per key: the one with the greatest ``order_col`` (the latest
    batch by default)."""
    return latest_versions(log_rows, keys, order_col=order_col).drop(BATCH_COL)


def rows_of_latest_version(log_rows: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """All rows that carry their key's greatest ``version_col``."""
    top = log_rows.groupBy(*keys).agg(F.max(version_col).alias(version_col))
    return log_rows.join(top, [*keys, version_col], "left_semi")
