"""Plan checks: batch queries stay in the JVM, never form Cartesian products
or nested-loop joins, push filters into the Parquet scan, and give the same
rows whatever the number of shuffle partitions."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from crashlens.catalog import QUERIES
from crashlens.plans import analyses, profiles, trends, variants
from crashlens.plans.report import ANALYSES
from crashlens.schema import CONFIG_TABLE_NAMES
from crashlens.sources.tables import read_table

# Jobs that write tables or train models are checked elsewhere.
SKIP = {
    "crash_report_run", "units_daily_upsert", "unit_fatality_model", "person_severity_model",
    "crash_hotspot_kmeans", "secondary_crash_groups", "latest_unit_versions", "latest_person_versions",
    "units_quarantine", "person_quarantine", "crash_fact_table", "crash_chain_summary_by_county",
    "unit_version_history", "crash_tables_by_month", "public_person_release", "crash_factor_combinations",
    "county_crash_forecast", "duplicate_crash_reports", "expected_final_deaths", "dangerous_road_segments",
    "ranked_narrative_search", "staged_crash_rings", "private_crash_counts",
}


def _unwritten(analysis):
    def build(spark, data_dir):
        return analysis.build({t: read_table(spark, data_dir, t) for t in CONFIG_TABLE_NAMES.values()})

    return build


# The report analyses write their results; their plans are checked before that.
LAZY = {n: q for n, q in QUERIES.items() if n not in SKIP} | {a.name: _unwritten(a) for a in ANALYSES}
BATCH = sorted(LAZY)
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH)
def test_plan_has_no_cartesian_or_python(spark, root, name):
    plan = _plan(LAZY[name](spark, f"{root}/odd"))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_filters_reach_the_scan(spark, root):
    df = LAZY["top_makes_fatal_no_airbag"](spark, f"{root}/odd")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(PRSN_INJRY_SEV_ID), IsNotNull(PRSN_AIRBAG_ID), EqualTo(PRSN_INJRY_SEV_ID,KILLED)" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,VEH_MAKE_ID:string>" in plan


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: analyses.top_speeding_makes(read_table(s, d, "charges"), read_table(s, d, "primary_person"), read_table(s, d, "units")),
        lambda s, d: analyses.licensed_hit_and_run(read_table(s, d, "units"), read_table(s, d, "primary_person")),
        lambda s, d: analyses.top_ethnicity_by_body_style(read_table(s, d, "units"), read_table(s, d, "primary_person")),
        lambda s, d: variants.states_without_females(read_table(s, d, "primary_person")),
        lambda s, d: QUERIES["reporting_delay_profile"](s, d),
        lambda s, d: QUERIES["airbag_outcome_matrix"](s, d),
    ],
)
def test_results_do_not_depend_on_partitioning(spark, root, build):
    d = f"{root}/odd"
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        out = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            out.append(Counter(tuple(r) for r in build(spark, d).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert out[0] == out[1]


@pytest.fixture(scope="module")
def opened_tables(spark, root):
    """The odd-sample tables, opened once (opening a Parquet file runs a
    small schema-discovery job)."""
    from crashlens.schema import CRASH_TABLES

    d = f"{root}/odd"
    return {f"{d}/{t}.parquet": spark.read.parquet(f"{d}/{t}.parquet") for t in (*CRASH_TABLES, "citations", "vehicle_ids")}


@pytest.mark.parametrize("name", BATCH)
def test_building_a_query_starts_no_job(spark, root, name, opened_tables, monkeypatch):
    from pyspark.sql.readwriter import DataFrameReader

    original = DataFrameReader.parquet

    def opened(self, *paths, **options):
        if len(paths) == 1 and paths[0] in opened_tables:
            return opened_tables[paths[0]]
        return original(self, *paths, **options)

    monkeypatch.setattr(DataFrameReader, "parquet", opened)
    sc = spark.sparkContext
    group = f"build-{name}"
    sc.setJobGroup(group, "building only")
    try:
        LAZY[name](spark, f"{root}/odd")
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert list(sc.statusTracker().getJobIdsForGroup(group)) == []


def test_speeding_top_lists_share_one_shuffle(spark, root):
    old = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(LAZY["top_speeding_makes"](spark, f"{root}/odd"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", old)
    assert "ReusedExchange" in plan
    assert plan.count("units.parquet") == 2


def test_county_medians_and_repeated_rows_move_no_wide_rows(spark, root):
    """Delays stay in place until they are counted; long texts are hashed before rows are compared."""
    crashes = spark.read.parquet(f"{root}/sf0.01/crashes.parquet")
    delays = trends.reporting_delay_profile(crashes)._jdf.queryExecution().optimizedPlan().toString()
    assert delays.count("strategy=broadcast") == 4
    repeats = profiles.duplicate_counts(crashes, "crashes")._jdf.queryExecution().optimizedPlan().toString()
    assert "sha2(" in repeats.split("Aggregate")[2]


def test_training_rows_are_dealt_out_by_number(spark):
    """Rows that are alike make one small file, however many they are."""
    from crashlens.plans.models import in_even_tasks

    rows = spark.range(0, 10_000, 1, 1)
    held = in_even_tasks(rows, 500).groupBy(F.spark_partition_id()).count().collect()
    assert len(held) >= 20 and max(r["count"] for r in held) <= 600
    assert in_even_tasks(rows, 10_000) is rows
