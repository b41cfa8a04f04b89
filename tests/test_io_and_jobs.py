"""Sources, sinks and the jobs that write: round trips, replacement of old
output, empty results, configuration errors, the report run and resumable
upserts."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from crashlens.plans import current, report
from crashlens.plans import analyses as A
from crashlens.operators.ranking import rank_order
from crashlens.sources.sinks import write_and_read_back, write_result
from crashlens.sources.tables import crash_tables_load, csv_scan, dataset_paths, load_crash_tables, read_table


def _data_files(folder):
    return [f for f in glob.glob(f"{folder}/part-*") if not f.endswith(".crc")]


def test_round_trip_keeps_blanks_and_rank_order(spark, scratch_dir):
    # Made-up ranked rows with blanks at either end of the text.
    df = spark.createDataFrame(
        [(" M1", 9), ("M2 ", 7), ("NA", 7), (None, 1)], "VEH_MAKE_ID string, CRASH_COUNT long"
    )
    folder = f"{scratch_dir}/out"
    # An older, made-up result that the write must replace.
    write_result(spark.createDataFrame([("OLD", 1)] * 20, df.schema), folder)
    back = write_and_read_back(df, folder, order_by=rank_order("CRASH_COUNT", ["VEH_MAKE_ID"]))
    assert [tuple(r) for r in back.collect()] == [(" M1", 9), ("M2 ", 7), ("NA", 7), (None, 1)]
    files = _data_files(folder)
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0] == "VEH_MAKE_ID,CRASH_COUNT" and lines[1] == " M1,9" and "OLD" not in "".join(lines)


def test_empty_result_replaces_folder_with_header_only_file(spark, scratch_dir):
    folder = f"{scratch_dir}/out"
    schema = "VEH_MAKE_ID string, CRASH_COUNT long"
    # A made-up older result.
    write_result(spark.createDataFrame([("OLD", 3)], schema), folder)
    back = write_and_read_back(spark.createDataFrame([], schema), folder)
    assert back.count() == 0
    files = _data_files(folder)
    assert len(files) == 1
    assert open(files[0]).read().splitlines() == ["VEH_MAKE_ID,CRASH_COUNT"]


def test_csv_scan_infers_types(spark, scratch_dir):
    path = f"{scratch_dir}/t.csv"
    # Made-up raw export lines for the test.
    with open(path, "w") as f:
        f.write("CRASH_ID,VEH_MAKE_ID,DEATH_CNT\n1,M1,0\n2,NA,\n")
    df = csv_scan(spark, path)
    assert dict(df.dtypes) == {"CRASH_ID": "int", "VEH_MAKE_ID": "string", "DEATH_CNT": "int"}
    assert [tuple(r) for r in df.collect()] == [(1, "M1", 0), (2, "NA", None)]


def test_table_load_checks_names_and_columns(spark, root):
    paths = dataset_paths(f"{root}/odd")
    counts = {r[0]: r[1] for r in crash_tables_load(spark, paths, "parquet").collect()}
    assert set(counts) == {"Charges", "Damages", "Endorse", "Primary_Person", "Units", "Restrict"}
    assert counts["Units"] == read_table(spark, f"{root}/odd", "units").count()
    broken = dict(paths)
    del broken["Damages"]
    with pytest.raises(ValueError, match="Damages"):
        load_crash_tables(spark, broken, "parquet")
    wrong = dict(paths, Charges=paths["Damages"])
    with pytest.raises(ValueError, match="CHARGE"):
        load_crash_tables(spark, wrong, "parquet")
    kept = load_crash_tables(spark, paths, "parquet")["units"]
    assert "LOAD_TS" in kept.columns


def test_report_run_writes_ten_folders_and_is_repeatable(spark, root, scratch_dir):
    d = f"{root}/sf0.01"
    outputs = {str(n): f"{scratch_dir}/{n}" for n in range(1, 11)}
    first = {r[0]: r[1] for r in report.run_report(spark, dataset_paths(d), outputs, "csv", "parquet").collect()}
    again = {r[0]: r[1] for r in report.run_report(spark, dataset_paths(d), outputs, "csv", "parquet").collect()}
    assert first == again and sorted(first) == list(range(1, 11))
    for n in range(1, 11):
        files = _data_files(outputs[str(n)])
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert len(lines) == first[n] + 1
    ranked = open(_data_files(outputs["3"])[0]).read().splitlines()[1:]
    expected = [f"{r[0]},{r[1]}" for r in A.top_makes_fatal_no_airbag_job(spark, d).collect()]
    assert ranked == expected


def test_report_run_fails_before_work_on_missing_keys(spark, root, scratch_dir):
    paths = dataset_paths(f"{root}/odd")
    outputs = {str(n): f"{scratch_dir}/{n}" for n in range(1, 10)}
    with pytest.raises(ValueError, match="10"):
        report.run_report(spark, paths, outputs, "csv", "parquet")
    assert not os.path.exists(f"{scratch_dir}/1")


def test_report_run_stops_at_first_failure(spark, root, scratch_dir):
    d = f"{root}/odd"
    paths = dataset_paths(d)
    outputs = {str(n): f"{scratch_dir}/{n}" for n in range(1, 11)}
    # Output 3 is a plain file, so writing analysis 3 fails.
    os.makedirs(scratch_dir, exist_ok=True)
    with open(f"{scratch_dir}/blocker", "w") as f:
        f.write("x")
    outputs["3"] = f"{scratch_dir}/blocker/3"
    with pytest.raises(Exception):
        report.run_report(spark, paths, outputs, "csv", "parquet")
    assert _data_files(outputs["1"]) and _data_files(outputs["2"])
    assert not os.path.exists(outputs["4"])


def test_daily_upsert_resumes_and_matches_latest_versions(spark, root, scratch_dir):
    units = read_table(spark, f"{root}/odd", "units")
    partial = current.units_daily_upsert(spark, units, scratch_dir, dates_per_commit=100, max_commits=3, compact_every=2)
    assert partial.count() > 0
    applied = spark.read.parquet(f"{scratch_dir}/applied").count()
    final = current.units_daily_upsert(spark, units, scratch_dir, dates_per_commit=100, compact_every=2)
    assert spark.read.parquet(f"{scratch_dir}/applied").count() > applied
    expected = current.latest_unit_versions(units)
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    again = current.units_daily_upsert(spark, units, scratch_dir, dates_per_commit=100, compact_every=2)
    assert again.exceptAll(final).count() == 0 and final.exceptAll(again).count() == 0
    nulls = units.where(F.col("CRASH_ID").isNull() | F.col("UNIT_NBR").isNull()).count()
    assert current.units_upsert_quarantine(spark, scratch_dir).count() == nulls


def test_daily_upsert_applies_earlier_and_grown_dates(spark, root, scratch_dir):
    units = read_table(spark, f"{root}/odd", "units")
    day = F.to_date("LOAD_TS")
    days = [r[0] for r in units.select(day.alias("d")).distinct().orderBy("d").collect()]
    # First run: one early date is missing and another one has only half its rows.
    part = units.where((day != days[3]) & ((day != days[5]) | (F.col("CRASH_ID") % 2 == 0) | F.col("CRASH_ID").isNull()))
    current.units_daily_upsert(spark, part, scratch_dir)
    final = current.units_daily_upsert(spark, units, scratch_dir)
    expected = current.latest_unit_versions(units)
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    nulls = units.where(F.col("CRASH_ID").isNull() | F.col("UNIT_NBR").isNull()).count()
    assert current.units_upsert_quarantine(spark, scratch_dir).count() == nulls


def test_daily_upsert_applies_dates_whose_rows_were_replaced(spark, root, scratch_dir):
    units = read_table(spark, f"{root}/odd", "units")
    current.units_daily_upsert(spark, units.withColumn("LOAD_TS", F.date_trunc("day", "LOAD_TS")), scratch_dir)
    final = current.units_daily_upsert(spark, units, scratch_dir)
    expected = current.latest_unit_versions(units)
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_csv_result_reads_back_every_text(spark, scratch_dir):
    # Made-up values that CSV readers tend to change.
    values = ["", None, "a\nb", "a\r\nb", ' "quoted" ', "\\", "a,b", "  ", "NULL", '"', "x\\"]
    df = spark.createDataFrame(list(enumerate(values)), "n int, text string")
    back = write_and_read_back(df, f"{scratch_dir}/texts")
    assert {r.n: r.text for r in back.collect()} == dict(enumerate(values))


def test_quarantine_splits_input_exactly(spark, root, scratch_dir):
    units = read_table(spark, f"{root}/odd", "units")
    clean, rejected = current.split_by_rules(units, current.UNIT_RULES, f"{scratch_dir}/q")
    assert clean.count() + rejected.count() == units.count()
    assert clean.unionByName(rejected.drop("reject_reason")).exceptAll(units).count() == 0
    counts = current.split_counts(clean, rejected).collect()[0]
    assert counts["clean_rows"] + counts["rejected_rows"] == units.count()


def test_command_line_runs_report_and_query(spark, root, scratch_dir):
    from crashlens.__main__ import main

    d = f"{root}/odd"
    assert main(["report", "--data", d, "--out", f"{scratch_dir}/report"]) == 0
    assert all(_data_files(f"{scratch_dir}/report/{n}") for n in range(1, 11))
    assert main(["query", "two_wheeler_units", "--data", d, "--out", f"{scratch_dir}/q"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/q").count() == A.two_wheeler_units_job(spark, d).count()


def test_report_from_csv_exports_matches_parquet(spark, root, scratch_dir):
    from crashlens.schema import CONFIG_TABLE_NAMES

    d = f"{root}/odd"
    csv_paths = {}
    for config_name, table in CONFIG_TABLE_NAMES.items():
        path = f"{scratch_dir}/csv/{table}"
        (read_table(spark, d, table).write.option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
        csv_paths[config_name] = path
    loaded = load_crash_tables(spark, csv_paths, "csv")
    assert dict(loaded["units"].dtypes)["DEATH_CNT"] == "int"
    assert dict(loaded["primary_person"].dtypes)["DRVR_ZIP"] == "string"
    from_csv = {r[0]: r[1] for r in report.run_report(
        spark, csv_paths, {str(n): f"{scratch_dir}/a/{n}" for n in range(1, 11)}, "csv", "csv").collect()}
    from_parquet = {r[0]: r[1] for r in report.run_report(
        spark, dataset_paths(d), {str(n): f"{scratch_dir}/b/{n}" for n in range(1, 11)}, "csv", "parquet").collect()}
    assert from_csv == from_parquet
    for n in range(1, 11):
        a = open(_data_files(f"{scratch_dir}/a/{n}")[0]).read().splitlines()
        b = open(_data_files(f"{scratch_dir}/b/{n}")[0]).read().splitlines()
        assert sorted(a) == sorted(b)
