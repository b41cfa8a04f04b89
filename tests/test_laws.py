"""Queries without one fixed answer, checked against the laws they promise:
approximate summaries within their error bounds, the random sample, the
hotspot clustering fixed point and the held-out quality of the models."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.plans import approx, models, spatial
from crashlens.sources.tables import read_table

FOLDERS = ["odd", "sf0.01"]


def _rank_range_ok(sorted_vals, value, q, slack):
    n = len(sorted_vals)
    lo = math.floor((q - slack) * n)
    hi = math.ceil((q + slack) * n)
    first = sorted_vals.index(value) + 1
    last = n - sorted_vals[::-1].index(value)
    return first <= hi and last >= lo


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles_within_rank_error(spark, root, folder):
    crashes = read_table(spark, f"{root}/{folder}", "crashes")
    got = approx.approx_reporting_delay_quantiles(crashes).collect()
    delays = (
        crashes.where(F.col("CRASH_TS").isNotNull())
        .select("CNTY_ID", ((F.unix_micros("RPT_RECEIVED_TS") - F.unix_micros("CRASH_TS")) / 3600000000.0).alias("h"))
        .collect()
    )
    groups = {}
    for r in delays:
        groups.setdefault(r["CNTY_ID"], []).append(r["h"])
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[r["CNTY_ID"]])
        for q, v in ((0.5, r["p50_hours"]), (0.9, r["p90_hours"]), (0.99, r["p99_hours"])):
            assert v in vals and _rank_range_ok(vals, v, q, 0.005)


@pytest.mark.parametrize("folder", FOLDERS)
def test_age_quartiles_within_rank_error(spark, root, folder):
    person = read_table(spark, f"{root}/{folder}", "primary_person")
    got = approx.approx_age_quantiles_by_severity(person).collect()
    rows = person.where(F.col("PRSN_INJRY_SEV_ID").isNotNull() & F.col("PRSN_AGE").between(0, 120)).collect()
    groups = {}
    for r in rows:
        groups.setdefault(r["PRSN_INJRY_SEV_ID"], []).append(r["PRSN_AGE"])
    assert {r["severity"] for r in got} == set(groups)
    for r in got:
        vals = sorted(groups[r["severity"]])
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert v in vals and _rank_range_ok(vals, v, q, 0.01)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_crashes_by_state_within_error(spark, root, folder):
    person = read_table(spark, f"{root}/{folder}", "primary_person")
    got = {r[0]: r[1] for r in approx.approx_distinct_crashes_by_state(person).collect()}
    exact = {
        r[0]: r[1]
        for r in person.groupBy("DRVR_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID")).collect()
    }
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (5 if n <= 100 else 0.05 * n)


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_makes_bounds(spark, root, folder):
    units = read_table(spark, f"{root}/{folder}", "units")
    got = approx.approx_top_makes(units).collect()
    counts = Counter(r[0] for r in units.select("VEH_MAKE_ID").collect() if r[0] is not None)
    n = sum(counts.values())
    tenth = sorted(counts.values(), reverse=True)[min(9, len(counts) - 1)]
    assert len(got) == min(10, len(counts))
    names = {r[0] for r in got}
    for make, c in counts.items():
        if c > tenth + 0.002 * n:
            assert make in names
    for r in got:
        assert abs(r[1] - counts[r[0]]) <= 0.001 * n
        assert counts[r[0]] >= tenth - 0.002 * n


def test_unit_sample_size_and_reproducible(spark, root):
    units = read_table(spark, f"{root}/sf0.01", "units")
    n = units.count()
    a = approx.unit_sample(units, 0.01, 42).collect()
    splits = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(splits)
    spark.conf.set(splits, "20000")  # other scan tasks, same rows
    b = approx.unit_sample(read_table(spark, f"{root}/sf0.01", "units"), 0.01, 42).collect()
    spark.conf.set(splits, before)
    s = math.sqrt(0.0099 * n)
    assert 0.01 * n - 5 * s <= len(a) <= 0.01 * n + 5 * s
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))
    population = Counter(map(tuple, units.collect()))
    assert not Counter(map(tuple, a)) - population


@pytest.mark.parametrize("folder", FOLDERS)
def test_hotspot_kmeans_is_a_fixed_point(spark, root, folder):
    crashes = read_table(spark, f"{root}/{folder}", "crashes")
    got = sorted(spatial.crash_hotspot_kmeans(crashes).collect(), key=lambda r: r["cluster_id"])
    assert [r["cluster_id"] for r in got] == list(range(25))
    centres = [(r["center_lat"], r["center_lon"]) for r in got]
    pts = [(r[0], r[1]) for r in spatial.located(crashes).select("LATITUDE", "LONGITUDE").collect()]
    assigned = {i: [] for i in range(25)}
    for p in pts:
        d = [(p[0] - a) ** 2 + (p[1] - b) ** 2 for a, b in centres]
        assigned[d.index(min(d))].append(p)
    assert sum(r["crashes"] for r in got) == len(pts)
    for r in got:
        members = assigned[r["cluster_id"]]
        assert len(members) == r["crashes"] >= 1
        assert abs(sum(p[0] for p in members) / len(members) - r["center_lat"]) <= 1e-6
        assert abs(sum(p[1] for p in members) / len(members) - r["center_lon"]) <= 1e-6


@pytest.mark.parametrize("folder", FOLDERS)
def test_models_beat_quality_bar_on_held_out_rows(spark, root, folder, scratch_dir):
    d = f"{root}/{folder}"
    unit = models.unit_fatality_model(read_table(spark, d, "units"), read_table(spark, d, "crashes"), f"{scratch_dir}/u")
    person = models.person_severity_model(
        read_table(spark, d, "primary_person"), read_table(spark, d, "units"), f"{scratch_dir}/p"
    )
    assert unit.holdout_auc >= 0.62 and person.holdout_auc >= 0.62
    for scored, col in ((unit.scores, "fatal_probability"), (person.scores, "severe_probability")):
        bad = scored.where(~F.col(col).between(0.0, 1.0) | F.col(col).isNull()).count()
        assert bad == 0
        held = scored.where(F.col("is_holdout") != (F.pmod("CRASH_ID", F.lit(5)) == 0)).count()
        assert held == 0
    again = models.score_units(f"{scratch_dir}/u", read_table(spark, d, "units"), read_table(spark, d, "crashes"))
    joined = unit.scores.join(again.withColumnRenamed("fatal_probability", "p2"), ["CRASH_ID", "UNIT_NBR"])
    assert joined.count() == unit.scores.count()
    assert joined.where(F.abs(F.col("fatal_probability") - F.col("p2")) > 1e-12).count() == 0
    assert spark.read.json(f"{scratch_dir}/u_metrics").first()["holdout_auc"] == pytest.approx(unit.holdout_auc)
