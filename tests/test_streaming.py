"""Streaming jobs: a stream that stops half way and resumes from its
checkpoint gives the same final result as the table at rest."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from crashlens.functions.time import hour_start
from crashlens.operators.versions import latest_versions
from crashlens.sources.tables import read_table
from crashlens.streaming import jobs
from crashlens.streaming.batchlog import compact, latest_per_key, live_runs, new_batches, read_log, write_batch


def _arrive(df, order_col, folder, n_files):
    """Write ``df`` as files arriving in ``order_col`` order (modification
    times follow the order), returning the file paths in order."""
    df.repartitionByRange(n_files, order_col).sortWithinPartitions(order_col).write.parquet(folder)
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted(s.getPath().toString() for s in fs.listStatus(root) if s.getPath().getName().startswith("part-"))
    for i, p in enumerate(parts):
        fs.setTimes(jvm.org.apache.hadoop.fs.Path(p), 1_600_000_000_000 + i * 1000, -1)
    return fs, jvm, parts


def _two_phase(spark, df, order_col, scratch, start, n_files=6, between=None):
    """Feed half the files, drain, stop; add the rest, resume, drain.
    ``between`` runs after the first stop (e.g. a compaction)."""
    staged = f"{scratch}/staged"
    fs, jvm, parts = _arrive(df, order_col, staged, n_files)
    src = f"{scratch}/source"
    fs.mkdirs(jvm.org.apache.hadoop.fs.Path(src))
    half = len(parts) // 2
    for batch in (parts[:half], parts[half:]):
        for p in batch:
            path = jvm.org.apache.hadoop.fs.Path(p)
            fs.rename(path, jvm.org.apache.hadoop.fs.Path(f"{src}/{path.getName()}"))
        q = start(spark, src, df.schema, f"{scratch}/out")
        q.awaitTermination()
        assert q.exception() is None
        if between is not None and batch is parts[:half]:
            between(f"{scratch}/out")
    return f"{scratch}/out"


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_hourly_counts_resume_without_loss_or_double_count(spark, root, scratch_dir):
    crashes = read_table(spark, f"{root}/odd", "crashes")
    out = _two_phase(spark, crashes, "RPT_RECEIVED_TS", scratch_dir, jobs.start_hourly_crash_counts,
                     between=lambda o: jobs.compact_hourly_crash_counts(spark, o))
    got = jobs.hourly_crash_counts_result(spark, out)
    expected = (
        crashes.where(F.col("CRASH_TS").isNotNull())
        .groupBy(hour_start("CRASH_TS").alias("window_start"))
        .agg(F.count(F.lit(1)).alias("crashes"))
        .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "crashes")
    )
    _same(got, expected)


def test_units_upsert_resume_matches_latest_versions(spark, root, scratch_dir):
    units = read_table(spark, f"{root}/odd", "units")
    out = _two_phase(spark, units, "LOAD_TS", scratch_dir, jobs.start_units_upsert,
                     between=lambda o: jobs.compact_units_upsert(spark, o, units.schema))
    _same(jobs.units_upsert_result(spark, out, units.schema), latest_versions(units, ["CRASH_ID", "UNIT_NBR"]))
    nulls = units.where(F.col("CRASH_ID").isNull() | F.col("UNIT_NBR").isNull())
    _same(jobs.units_upsert_quarantine(spark, out, units.schema), nulls)


def test_fatal_alerts_once_per_vehicle_across_restart(spark, root, scratch_dir):
    units = read_table(spark, f"{root}/odd", "units")
    out = _two_phase(spark, units, "LOAD_TS", scratch_dir, jobs.start_fatal_unit_alerts)
    got = jobs.fatal_unit_alerts_result(spark, out)
    assert got.count() == got.select("CRASH_ID", "UNIT_NBR").distinct().count()
    _same(got, jobs.first_death_rows(units))
    assert glob.glob(f"{out}/checkpoint/state/**/*.changelog", recursive=True)  # alerted vehicles lie on disk


def test_charges_meet_their_reports_across_restart(spark, scratch_dir):
    # Made-up charges: one before its report, one after, a repeated one, one without report, one without crash.
    at = lambda hour: dt.datetime(2024, 3, 1, hour)
    charges = [(1, 1, 1, "SPEEDING", "a", at(1)), (2, 1, 1, None, "b", at(9)), (2, 1, 1, None, "b", at(9)),
               (3, 1, 1, "RACING", None, at(2)), (None, 1, 1, "RACING", "c", at(3))]
    reports = [(1, at(0), "X", at(8)), (2, None, "Y", at(3)), (4, at(0), "Z", at(4))]
    sides = {
        "charges": (charges, "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, CHARGE string, CITATION_NBR string, LOAD_TS timestamp"),
        "crashes": (reports, "CRASH_ID long, CRASH_TS timestamp, CNTY_ID string, RPT_RECEIVED_TS timestamp"),
    }
    out = f"{scratch_dir}/out"
    waiting = []
    for early in (True, False):
        args = []
        for name, (rows, schema) in sides.items():
            own = spark.createDataFrame([r for r in rows if (r[-1] < at(5)) == early], schema)
            own.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")
            args += [f"{scratch_dir}/{name}", own.schema]
        got = jobs.run_charge_crash_match(spark, *args, out).collect()
        waiting.append(sorted(r.CRASH_ID for r in jobs.waiting_charges(spark, out).collect()))
    assert waiting == [[1, 3], [3]]
    assert sorted(map(tuple, got)) == [
        (1, 1, 1, "SPEEDING", "a", at(0), "X", at(8)), *[(2, 1, 1, None, "b", None, "Y", at(9))] * 2
    ]
    assert glob.glob(f"{out}/checkpoint/state/**/*.changelog", recursive=True)  # both sides lie on disk


def test_logs_are_compacted_in_turn(spark, root, scratch_dir, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_EVERY", 2)
    units = read_table(spark, f"{root}/odd", "units")
    out = _two_phase(spark, units, "LOAD_TS", scratch_dir, jobs.start_units_upsert)
    assert live_runs(spark, f"{out}/target")[0].upto == 3
    _same(jobs.units_upsert_result(spark, out, units.schema), latest_versions(units, ["CRASH_ID", "UNIT_NBR"]))


def test_a_long_log_rewrites_and_lists_little(spark, scratch_dir):
    log, seen, written = f"{scratch_dir}/log", 34, 0
    for n in range(seen):
        if n and n % 2 == 0:
            compact(spark, log, spark.range(1).schema, lambda rows: rows)
            written += spark.read.parquet(live_runs(spark, log)[0].path).count()
        write_batch(spark.range(n, n + 1), log, n)
    write_batch(spark.range(n, n + 1), log, n)  # the last batch is done again
    runs = live_runs(spark, log)
    assert [(r.number, r.after, r.upto) for r in runs] == [(16, 0, 31)]
    assert list(new_batches(spark, log, runs)) == [32, 33]
    assert written <= seen * 4  # a copy at every merge would write 272 rows
    assert sorted(map(tuple, read_log(spark, log, spark.range(1).schema).collect())) == [(n, n) for n in range(seen)]


def test_runs_keep_the_latest_row_of_a_key(spark, scratch_dir):
    log, schema = f"{scratch_dir}/log", "k long, v long"
    rows = lambda n: spark.createDataFrame([(n % 3, n), (9, n)], schema)
    for n in range(7):
        write_batch(rows(n), log, n)
        compact(spark, log, rows(0).schema, lambda found: latest_versions(found, ["k"], "_batch"))
    assert len(live_runs(spark, log)) == 3
    got = latest_per_key(read_log(spark, log, rows(0).schema), ["k"]).collect()
    assert sorted(map(tuple, got)) == [(0, 6), (1, 4), (2, 5), (9, 6)]


def test_sessions_stitch_across_midnight(spark, scratch_dir):
    # Made-up county bursts: one crossing midnight, one short, one isolated.
    base = dt.datetime(2024, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    times = [base + dt.timedelta(minutes=m) for m in (0, 20, 40, 55, 80)]
    times += [base + dt.timedelta(hours=5, minutes=m) for m in (0, 10)]
    rows = [(i, t, t + dt.timedelta(days=1 + (i % 3)), "X") for i, t in enumerate(times)]
    crashes = spark.createDataFrame(rows, "CRASH_ID long, CRASH_TS timestamp, RPT_RECEIVED_TS timestamp, CNTY_ID string")
    out = _two_phase(spark, crashes, "RPT_RECEIVED_TS", scratch_dir, jobs.start_county_crash_sessions, n_files=4)
    got = [tuple(r) for r in jobs.county_crash_sessions_result(spark, out, min_crashes=1).orderBy("session_start").collect()]
    naive = lambda t: t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    assert [(r[0], naive(r[1]) if r[1].tzinfo else r[1], r[3]) for r in got] == [
        ("X", naive(times[0]), 5),
        ("X", naive(times[5]), 2),
    ]


@pytest.mark.parametrize("delay", ["2 days"])
def test_watermarked_counts_never_exceed_full_counts(spark, root, scratch_dir, delay):
    crashes = read_table(spark, f"{root}/odd", "crashes")
    out = _two_phase(spark, crashes, "RPT_RECEIVED_TS", scratch_dir,
                     lambda s, src, sch, o: jobs.start_late_report_drop(s, src, sch, o, delay))
    got = {r[0]: r[2] for r in jobs.hourly_crash_counts_result(spark, out).collect()}
    full = {
        r[0]: r[1]
        for r in crashes.where(F.col("CRASH_TS").isNotNull())
        .groupBy(hour_start("CRASH_TS")).agg(F.count(F.lit(1))).collect()
    }
    assert got and all(got[k] <= full[k] for k in got)
    assert sum(got.values()) < sum(full.values())


def test_sessions_with_state_horizon_match_without(spark, root, scratch_dir):
    crashes = read_table(spark, f"{root}/odd", "crashes")
    plain = _two_phase(spark, crashes, "RPT_RECEIVED_TS", f"{scratch_dir}/a", jobs.start_county_crash_sessions)
    bounded = _two_phase(
        spark, crashes, "RPT_RECEIVED_TS", f"{scratch_dir}/b",
        lambda s, src, sch, o: jobs.start_county_crash_sessions(s, src, sch, o, horizon="400 days"),
    )
    _same(jobs.county_crash_sessions_result(spark, plain), jobs.county_crash_sessions_result(spark, bounded))
