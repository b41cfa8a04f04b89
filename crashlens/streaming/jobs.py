"""The streaming jobs.

Every job has a ``start_*`` function that starts the query (returning the
``StreamingQuery``) and a ``*_result`` function that reads the current result
from the job's output folder. ``run_*`` starts the query with an
available-now trigger, waits for it to drain the source, and returns the
result; calling it again with the same folders resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql import Window

from crashlens.deploy import ship_package
from crashlens.operators.versions import latest_versions
from crashlens.sources.storage import path_exists
from crashlens.streaming.batchlog import (
    BATCH_COL,
    compact,
    latest_per_key,
    read_log,
    rows_of_latest_version,
    write_batch,
)

US_PER_MINUTE = 60_000_000

#: Micro-batches between two merges of an output log.
COMPACT_EVERY = 100

#: State that grows with the stream lies on the executors' disks, with only its
#: changes saved per batch, instead of in their heaps.
STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t) for n, t in fields])

US_PER_DAY = 86_400_000_000


def read_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1) -> DataFrame:
    """A stream over the Parquet files arriving in folder ``source``."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)


def _start(
    df: DataFrame, checkpoint: str, handler, mode: str = "update", available_now: bool = True,
    state_partitions: int = 8, state_on_disk: bool = False,
) -> StreamingQuery:
    """Start a query that hands its batches to ``handler`` or, if that is a
    folder, appends them there as files. The number of state partitions of a
    stateful query is fixed when it first starts (and kept in its checkpoint);
    choose it for the largest feed and cluster the stream is to grow to."""
    spark = df.sparkSession
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.format("parquet").option("path", handler) if isinstance(handler, str) else w.foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    settings = {"spark.sql.shuffle.partitions": str(state_partitions), **(STATE_ON_DISK if state_on_disk else {})}
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        return w.start()
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _drain(q: StreamingQuery) -> None:
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _appended(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows that a stream has appended to ``folder`` so far."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


def _compact_in_turn(batch: DataFrame, batch_id: int, log: str, schema: StructType, resolve) -> None:
    """Before every ``COMPACT_EVERY``-th batch, merge those since the last time."""
    if batch_id and batch_id % COMPACT_EVERY == 0:
        compact(batch.sparkSession, log, schema, resolve)


def _log_writer(log: str, schema: StructType, resolve):
    def handle(batch: DataFrame, batch_id: int) -> None:
        _compact_in_turn(batch, batch_id, log, schema, resolve)
        write_batch(batch, log, batch_id)

    return handle


# Hourly counts, late reports update earlier hours -------------------------
HOURLY_SCHEMA = _schema(("window_start", TimestampType()), ("window_end", TimestampType()), ("crashes", LongType()))


def _latest_hours(rows: DataFrame) -> DataFrame:
    return latest_versions(rows, ["window_start"], BATCH_COL)


def hourly_counts(stream: DataFrame) -> DataFrame:
    return (
        stream.where(F.col("CRASH_TS").isNotNull())
        .groupBy(F.window("CRASH_TS", "1 hour"))
        .agg(F.count(F.lit(1)).alias("crashes"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "crashes")
    )


def start_hourly_crash_counts(
    spark, source: str, schema: StructType, out: str, files_per_batch: int = 1, **kw
) -> StreamingQuery:
    """Counts per UTC hour of crash time; no report is dropped, so every hour
    stays updatable and each micro-batch publishes the hours it changed."""
    return _start(hourly_counts(read_stream(spark, source, schema, files_per_batch)), f"{out}/checkpoint",
                  _log_writer(f"{out}/log", HOURLY_SCHEMA, _latest_hours), **kw)


def hourly_crash_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_log(spark, f"{out}/log", HOURLY_SCHEMA), ["window_start"]).select(
        "window_start", "window_end", "crashes"
    )


def compact_hourly_crash_counts(spark: SparkSession, out: str) -> int:
    """Merge the updates published since the last merge (one row per hour)."""
    return compact(spark, f"{out}/log", HOURLY_SCHEMA, _latest_hours)


def run_hourly_crash_counts(spark, source: str, schema: StructType, out: str) -> DataFrame:
    _drain(start_hourly_crash_counts(spark, source, schema, out))
    return hourly_crash_counts_result(spark, out)


# Hourly counts that drop reports behind a watermark ------------------------
def start_late_report_drop(
    spark, source: str, schema: StructType, out: str, delay: str = "2 days", files_per_batch: int = 1, **kw
) -> StreamingQuery:
    """Hourly counts that stop accepting reports whose crash time is more
    than ``delay`` behind the latest crash time seen; their state is freed."""
    s = read_stream(spark, source, schema, files_per_batch).withWatermark("CRASH_TS", delay)
    return _start(hourly_counts(s), f"{out}/checkpoint", _log_writer(f"{out}/log", HOURLY_SCHEMA, _latest_hours), **kw)


def run_late_report_drop(spark, source: str, schema: StructType, out: str, delay: str = "2 days") -> DataFrame:
    _drain(start_late_report_drop(spark, source, schema, out, delay))
    return hourly_crash_counts_result(spark, out)


# Sliding 24-hour windows per county ----------------------------------------
SLIDING_SCHEMA = _schema(
    ("CNTY_ID", StringType()), ("window_start", TimestampType()), ("window_end", TimestampType()), ("crashes", LongType())
)


def start_county_sliding_counts(
    spark, source: str, schema: StructType, out: str, files_per_batch: int = 1, **kw
) -> StreamingQuery:
    s = read_stream(spark, source, schema, files_per_batch).where(F.col("CNTY_ID").isNotNull() & F.col("CRASH_TS").isNotNull())
    agg = s.groupBy("CNTY_ID", F.window("CRASH_TS", "24 hours", "6 hours")).agg(F.count(F.lit(1)).alias("crashes"))
    agg = agg.select("CNTY_ID", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "crashes")
    latest = lambda rows: latest_versions(rows, ["CNTY_ID", "window_start"], BATCH_COL)
    return _start(agg, f"{out}/checkpoint", _log_writer(f"{out}/log", SLIDING_SCHEMA, latest), **kw)


def county_sliding_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_log(spark, f"{out}/log", SLIDING_SCHEMA), ["CNTY_ID", "window_start"]).select(
        "CNTY_ID", "window_start", "window_end", "crashes"
    )


def run_county_sliding_counts(spark, source: str, schema: StructType, out: str) -> DataFrame:
    _drain(start_county_sliding_counts(spark, source, schema, out))
    return county_sliding_counts_result(spark, out)


# County crash sessions -----------------------------------------------------
SESSION_GAP_US = 30 * US_PER_MINUTE
SESSION_STATE = _schema(
    ("starts", ArrayType(LongType())), ("lasts", ArrayType(LongType())), ("counts", ArrayType(LongType())),
    ("version", LongType()),
)
SESSION_ROWS = _schema(
    ("CNTY_ID", StringType()), ("day", LongType()), ("version", LongType()),
    ("session_start", LongType()), ("session_last", LongType()), ("crashes", LongType()),
)


def merge_intervals(starts, lasts, counts, gap: int):
    """Merge (start, last, count) intervals whose gap is below ``gap``."""
    if not len(starts):
        return starts, lasts, counts
    order = np.argsort(starts, kind="stable")
    starts, lasts, counts = starts[order], lasts[order], counts[order]
    reach = np.maximum.accumulate(lasts)
    first = np.flatnonzero(np.concatenate([[True], starts[1:] - reach[:-1] >= gap]))
    return starts[first], np.maximum.reduceat(lasts, first), np.add.reduceat(counts, first)


def _fold_sessions(key, batches: Iterator[pd.DataFrame], state: GroupState) -> pd.DataFrame:
    """Fold new crash times of one (county, day) into its sessions, store
    them, and return the day's full, versioned session list."""
    county, day = key
    if state.exists:
        *known, version = state.get
    else:
        known, version = [[], [], []], 0
    sessions = [np.array(x, np.int64) for x in known]
    for pdf in batches:
        t = pdf["t"].to_numpy(np.int64)
        new = (t, t, np.ones(len(t), np.int64))
        sessions = merge_intervals(*map(np.concatenate, zip(sessions, new)), SESSION_GAP_US)
    starts, lasts, counts = (x.tolist() for x in sessions)
    version += 1
    state.update((starts, lasts, counts, version))
    return pd.DataFrame(
        {
            "CNTY_ID": [county] * len(starts),
            "day": [day] * len(starts),
            "version": [version] * len(starts),
            "session_start": starts,
            "session_last": lasts,
            "crashes": counts,
        }
    )


def _session_update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State kept for every day: late reports of any age are folded in."""
    yield _fold_sessions(key, batches, state)


def _session_update_bounded(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """State of a day is dropped once the watermark passes the end of the
    day; its sessions were already published."""
    if state.hasTimedOut:
        state.remove()
        return
    out = _fold_sessions(key, batches, state)
    state.setTimeoutTimestamp(int((key[1] + 1) * US_PER_DAY // 1000))
    yield out


def start_county_crash_sessions(
    spark, source: str, schema: StructType, out: str, horizon: str | None = None, files_per_batch: int = 1, **kw
) -> StreamingQuery:
    """Sessions of each county's crashes (gap below 30 minutes).

    State is kept per (county, UTC day of the crash), so a busy county is
    spread over many keys; sessions crossing midnight are stitched when the
    result is read. Without ``horizon``, late reports of any age update their
    day and state is kept for every day. With ``horizon`` (e.g. "400 days"),
    reports whose crash time is more than ``horizon`` behind the latest crash
    time are dropped and a day's state is freed once it falls behind.
    """
    ship_package(spark)
    s = read_stream(spark, source, schema, files_per_batch).where(F.col("CNTY_ID").isNotNull() & F.col("CRASH_TS").isNotNull())
    if horizon is not None:
        s = s.withWatermark("CRASH_TS", horizon)
    keyed = s.select(
        "CNTY_ID",
        "CRASH_TS",
        F.floor(F.unix_micros("CRASH_TS") / US_PER_DAY).alias("day"),
        F.unix_micros("CRASH_TS").alias("t"),
    )
    if horizon is None:
        fn, timeout = _session_update, GroupStateTimeout.NoTimeout
    else:
        fn, timeout = _session_update_bounded, GroupStateTimeout.EventTimeTimeout
    sessions = keyed.groupBy("CNTY_ID", "day").applyInPandasWithState(
        fn, SESSION_ROWS, SESSION_STATE, "update", timeout
    )
    latest = lambda rows: rows_of_latest_version(rows, ["CNTY_ID", "day"], "version")
    return _start(sessions, f"{out}/checkpoint", _log_writer(f"{out}/log", SESSION_ROWS, latest), **kw)


def stitch_sessions(rows: DataFrame, gap: int = SESSION_GAP_US) -> DataFrame:
    """Join per-day sessions into the county's sessions.

    Only sessions within ``gap`` of a day boundary can join a session of the
    neighbouring day; the rest pass through. Boundary sessions (at most two
    per county and day) are merged with an ordered window per county.
    """
    day_start = F.col("day") * US_PER_DAY
    edge = (F.col("session_start") < day_start + gap) | (F.col("session_last") > day_start + US_PER_DAY - gap)
    inner = rows.where(~edge).select("CNTY_ID", "session_start", "session_last", "crashes")
    w = Window.partitionBy("CNTY_ID").orderBy("session_start", "session_last")
    prev_last = F.max("session_last").over(w.rowsBetween(Window.unboundedPreceding, -1))
    edges = rows.where(edge).withColumn(
        "__new", F.when(prev_last.isNull() | (F.col("session_start") - prev_last >= gap), 1).otherwise(0)
    )
    edges = edges.withColumn("__grp", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    joined = edges.groupBy("CNTY_ID", "__grp").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_last").alias("session_last"),
        F.sum("crashes").alias("crashes"),
    ).drop("__grp")
    return inner.unionByName(joined)


def county_crash_sessions_result(spark: SparkSession, out: str, min_crashes: int = 3, gap: int = SESSION_GAP_US) -> DataFrame:
    log = read_log(spark, f"{out}/log", SESSION_ROWS)
    current = rows_of_latest_version(log, ["CNTY_ID", "day"], "version")
    s = stitch_sessions(current, gap).where(F.col("crashes") >= min_crashes)
    return s.select(
        "CNTY_ID",
        F.timestamp_micros("session_start").alias("session_start"),
        F.timestamp_micros(F.col("session_last") + gap).alias("session_end"),
        F.col("crashes").cast("long").alias("crashes"),
    )


def run_county_crash_sessions(spark, source: str, schema: StructType, out: str) -> DataFrame:
    _drain(start_county_crash_sessions(spark, source, schema, out))
    return county_crash_sessions_result(spark, out)


# First death alert per vehicle ---------------------------------------------
ALERT_SCHEMA = _schema(
    ("CRASH_ID", LongType()), ("UNIT_NBR", IntegerType()), ("LOAD_TS", TimestampType()), ("DEATH_CNT", IntegerType())
)


def first_death_rows(batch: DataFrame) -> DataFrame:
    """Per vehicle, its earliest row reporting a death (largest DEATH_CNT on
    a tie), from one micro-batch."""
    deaths = batch.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull() & (F.col("DEATH_CNT") > 0))
    first = deaths.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.min(F.struct(F.col("LOAD_TS"), (-F.col("DEATH_CNT")).alias("neg"))).alias("f")
    )
    return first.select("CRASH_ID", "UNIT_NBR", F.col("f.LOAD_TS").alias("LOAD_TS"), (-F.col("f.neg")).cast("int").alias("DEATH_CNT"))


def start_fatal_unit_alerts(
    spark, source: str, schema: StructType, out: str, files_per_batch: int = 1, **kw
) -> StreamingQuery:
    """One alert per vehicle, the first time a loaded unit row reports a
    death. The stream's state remembers alerted vehicles, so a batch costs
    its own rows, however many alerts there were before."""
    deaths = read_stream(spark, source, schema, files_per_batch).where(
        F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull() & (F.col("DEATH_CNT") > 0)
    )
    # The time is the same for all rows of a batch, also when the batch runs again.
    seen = deaths.select(
        "CRASH_ID", "UNIT_NBR", F.struct("LOAD_TS", (-F.col("DEATH_CNT")).alias("neg")).alias("death"),
        F.current_timestamp().alias("batch_ts"),
    )
    first = seen.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.min("death").alias("f"), F.min("batch_ts").alias("first_batch"), F.max("batch_ts").alias("this_batch")
    ).where(F.col("first_batch") == F.col("this_batch"))
    alerts = first.select("CRASH_ID", "UNIT_NBR", F.col("f.LOAD_TS").alias("LOAD_TS"), (-F.col("f.neg")).cast("int").alias("DEATH_CNT"))
    return _start(alerts, f"{out}/checkpoint", _log_writer(f"{out}/log", ALERT_SCHEMA, lambda rows: rows), state_on_disk=True, **kw)


def fatal_unit_alerts_result(spark: SparkSession, out: str) -> DataFrame:
    return read_log(spark, f"{out}/log", ALERT_SCHEMA).drop(BATCH_COL)


def run_fatal_unit_alerts(spark, source: str, schema: StructType, out: str) -> DataFrame:
    _drain(start_fatal_unit_alerts(spark, source, schema, out))
    return fatal_unit_alerts_result(spark, out)


# Current units, merged from the stream ---------------------------------------
def start_units_upsert(
    spark, source: str, schema: StructType, out: str, files_per_batch: int = 1, **kw
) -> StreamingQuery:
    """Merge streamed unit rows into a current-units table by (CRASH_ID,
    UNIT_NBR): a row replaces the current one only with a greater LOAD_TS.
    Each batch is reduced to its latest row per key and appended; rows with a
    null key go to the quarantine log."""
    target, quarantine = f"{out}/target", f"{out}/quarantine"
    keys = ["CRASH_ID", "UNIT_NBR"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        ok = F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()
        _compact_in_turn(batch, batch_id, target, schema, lambda rows: latest_versions(rows, keys))
        _compact_in_turn(batch, batch_id, quarantine, schema, lambda rows: rows)
        batch.persist()  # two tables come from one read
        try:
            write_batch(batch.where(~ok), quarantine, batch_id)
            write_batch(latest_versions(batch.where(ok), keys), target, batch_id)
        finally:
            batch.unpersist()

    return _start(read_stream(spark, source, schema, files_per_batch), f"{out}/checkpoint", handle, mode="append", **kw)


def units_upsert_result(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    rows = read_log(spark, f"{out}/target", schema).drop(BATCH_COL)
    return latest_versions(rows, ["CRASH_ID", "UNIT_NBR"])


def units_upsert_quarantine(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    return read_log(spark, f"{out}/quarantine", schema).drop(BATCH_COL)


def compact_units_upsert(spark: SparkSession, out: str, schema: StructType) -> int:
    """Merge the batches written since the last merge (one row per vehicle)."""
    return compact(spark, f"{out}/target", schema, lambda rows: latest_versions(rows, ["CRASH_ID", "UNIT_NBR"]))


def run_units_upsert(spark, source: str, schema: StructType, out: str) -> DataFrame:
    _drain(start_units_upsert(spark, source, schema, out))
    return units_upsert_result(spark, out, schema)


# Charges and their crash reports -------------------------------------------
MATCH_SCHEMA = _schema(
    ("CRASH_ID", LongType()), ("UNIT_NBR", IntegerType()), ("PRSN_NBR", IntegerType()), ("CHARGE", StringType()),
    ("CITATION_NBR", StringType()), ("CRASH_TS", TimestampType()), ("CNTY_ID", StringType()), ("matched_ts", TimestampType()),
)
CHARGE_SCHEMA = _schema(*[(f.name, f.dataType) for f in MATCH_SCHEMA[:5]], ("LOAD_TS", TimestampType()))


def start_charge_crash_match(
    spark, charges: str, charge_schema: StructType, crashes: str, crash_schema: StructType, out: str,
    files_per_batch: int = 1, spread: int = 1, **kw,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Attach each charge to its crash report, whichever arrives first.

    Both sides stay in the stream's state, on disk, for as long as it runs, so
    nothing is dropped. Where one placeholder crash holds a large share of the
    charges, ``spread`` deals them out over so many keys; each takes a copy of
    every report, so the state grows with it. The second query keeps a table of all charges that arrived."""
    arrived = read_stream(spark, charges, charge_schema, files_per_batch).where(F.col("CRASH_ID").isNotNull())
    arrived = arrived.select(*CHARGE_SCHEMA.names)
    reports = read_stream(spark, crashes, crash_schema, files_per_batch).where(F.col("CRASH_ID").isNotNull()).select(
        "CRASH_ID", "CRASH_TS", "CNTY_ID", "RPT_RECEIVED_TS",
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("part"),
    )
    part = F.pmod(F.xxhash64(*CHARGE_SCHEMA.names), F.lit(spread)).alias("part")
    matches = arrived.select("*", part).join(reports, ["CRASH_ID", "part"]).select(
        *MATCH_SCHEMA.names[:-1], F.greatest("LOAD_TS", "RPT_RECEIVED_TS").alias("matched_ts")
    )
    return (
        _start(matches, f"{out}/checkpoint", f"{out}/matches", mode="append", state_on_disk=True, **kw),
        _start(arrived, f"{out}/charges_checkpoint", f"{out}/charges", mode="append", **kw),
    )


def charge_crash_match_result(spark: SparkSession, out: str) -> DataFrame:
    return _appended(spark, f"{out}/matches", MATCH_SCHEMA)


def waiting_charges(spark: SparkSession, out: str) -> DataFrame:
    """Charges that arrived before their crash report, which is still to come."""
    matched = _appended(spark, f"{out}/matches", MATCH_SCHEMA).select("CRASH_ID").distinct()
    return _appended(spark, f"{out}/charges", CHARGE_SCHEMA).join(matched, "CRASH_ID", "left_anti")


def run_charge_crash_match(
    spark, charges: str, charge_schema: StructType, crashes: str, crash_schema: StructType, out: str
) -> DataFrame:
    for query in start_charge_crash_match(spark, charges, charge_schema, crashes, crash_schema, out):
        _drain(query)
    return charge_crash_match_result(spark, out)
