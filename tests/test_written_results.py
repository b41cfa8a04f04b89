"""Forecasts, combinations of circumstances, configured reports and the tables
that jobs write beside their result."""

import glob
import json
from itertools import combinations
from math import prod

import pytest

from crashlens.__main__ import main
from crashlens.plans import analyses, current, factors, forecast, release, report
from crashlens.schema import CONFIG_TABLE_NAMES
from crashlens.sources.tables import dataset_paths, read_table


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeated_counts(spark, root, scratch_dir, folder):
    rows = forecast.county_crash_forecast_job(spark, f"{root}/{folder}", f"{scratch_dir}/out").collect()
    errors = spark.read.parquet(f"{scratch_dir}/out/errors").first()
    assert errors["forecast_error"] <= 0.9 * errors["repeated_error"]
    counties = {r["CNTY_ID"] for r in rows}
    assert len(rows) == 16 * len(counties) and all(r["forecast_crashes"] >= 0 for r in rows)
    weekly = {(r[0], r[1]): r[2] for r in forecast.weekly_crashes(read_table(spark, f"{root}/{folder}", "crashes")).collect()}
    for r in rows:
        assert r["week_start"].weekday() == 0
        assert r["crashes"] == (weekly.get((r["CNTY_ID"], r["week_start"]), 0) if r["is_holdout"] else None)
    assert max(r["week_start"] for r in rows if r["is_holdout"]) < max(week for _, week in weekly)


def test_factor_combinations_equal_brute_force(spark, root):
    d = f"{root}/odd"
    crashes, units = read_table(spark, d, "crashes"), read_table(spark, d, "units")
    sets = [frozenset(r[0]) for r in factors.crash_items(crashes, units).collect()]
    assert len(sets) == crashes.count()

    def support(items):
        return sum(set(items) <= s for s in sets)

    frequent = [(i,) for i in sorted(set().union(*sets)) if support((i,)) * 100 >= len(sets)]
    single, expected = {i[0]: support(i) / len(sets) for i in frequent}, {}
    while frequent:
        # A larger combination is frequent only if the one without its last item is.
        larger = [c + (i,) for c in frequent for i in single if i > c[-1]]
        frequent = [c for c in larger if support(c) * 100 >= len(sets)]
        expected |= {" | ".join(c): (len(c), support(c), support(c) / len(sets) / prod(single[i] for i in c)) for c in frequent}
    found = {r[0]: (r[1], r[2], r[3]) for r in factors.crash_factor_combinations(crashes, units).collect()}
    assert found.keys() == expected.keys() and len(found) > 10
    for items, values in expected.items():
        assert found[items] == pytest.approx(values)


def _config(root, scratch_dir, **changes):
    config = {
        "INPUT_FILENAME": dataset_paths(f"{root}/odd"),
        "OUTPUT_PATH": {str(n): f"{scratch_dir}/{n}" for n in range(1, 11)},
    } | changes
    path = f"{scratch_dir}/config.yaml"
    with open(path, "w") as f:
        json.dump(config, f)
    return path


def test_configured_report_answers_equal_the_summary(spark, root, scratch_dir):
    answers = [tuple(r) for r in report.report_from_config(spark, _config(root, scratch_dir)).collect()]
    assert sorted(answers, key=str) == sorted((tuple(r) for r in report.report_summary_job(spark, f"{root}/odd").collect()), key=str)
    for n in range(1, 11):
        assert len(glob.glob(f"{scratch_dir}/{n}/part-*.csv")) == 1


def test_configuration_names_what_is_missing(spark, root, scratch_dir):
    with pytest.raises(FileNotFoundError, match="nowhere.yaml"):
        report.report_from_config(spark, f"{scratch_dir}/nowhere.yaml")
    with pytest.raises(ValueError, match="OUTPUT_PATH"):
        report.report_from_config(spark, _config(root, scratch_dir, OUTPUT_PATH=None))
    inputs = dataset_paths(f"{root}/odd") | {"Units": f"{scratch_dir}/gone.parquet"}
    with pytest.raises(FileNotFoundError, match="Units.*gone.parquet"):
        report.report_from_config(spark, _config(root, scratch_dir, INPUT_FILENAME=inputs))
    assert not glob.glob(f"{scratch_dir}/1")


def test_command_line_needs_a_configuration_or_folders():
    with pytest.raises(SystemExit):
        main(["report", "--data", "only"])


@pytest.mark.parametrize("number", range(10))
def test_each_analysis_writes_its_folder(spark, root, scratch_dir, number):
    analysis = report.ANALYSES[number]
    job = getattr(analyses, f"{analysis.name}_job")
    returned = [tuple(r) for r in job(spark, f"{root}/odd", f"{scratch_dir}/out").collect()]
    tables = {t: read_table(spark, f"{root}/odd", t) for t in CONFIG_TABLE_NAMES.values()}
    assert sorted(returned, key=str) == sorted((tuple(r) for r in analysis.build(tables).collect()), key=str)
    (file,) = glob.glob(f"{scratch_dir}/out/part-*.csv")
    with open(file) as f:
        assert len(f.read().splitlines()) == len(returned) + 1


def test_quarantine_reports_its_counts(spark, root, scratch_dir):
    rejected = current.units_quarantine_job(spark, f"{root}/odd", f"{scratch_dir}/out").count()
    counts = spark.read.parquet(f"{scratch_dir}/out/counts").first()
    assert (counts["clean_rows"] + rejected, counts["rejected_rows"]) == (read_table(spark, f"{root}/odd", "units").count(), rejected)


def test_release_reports_released_and_withheld_people(spark, root, scratch_dir):
    released = release.public_person_release_job(spark, f"{root}/odd", f"{scratch_dir}/out").count()
    counts = spark.read.parquet(f"{scratch_dir}/out/counts").first()
    people = read_table(spark, f"{root}/odd", "primary_person").select("CRASH_ID", "UNIT_NBR", "PRSN_NBR").distinct().count()
    assert counts["released"] == released > 0 and counts["released"] + counts["withheld"] == people
