"""Double reports, search index, road segments, vehicle rings and tolls on made-up rows."""

import datetime as dt
import math
import random
from collections import defaultdict
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashlens.plans import duplicates, forecast, roads, search_index, vehicles
from crashlens.plans.spatial import located
from crashlens.sources.tables import read_tables

COPY = 500_000_000_000


def test_copied_reports_are_found_and_no_others(spark, root):
    """One crash in twenty is reported again: moved a little, one field lost, no narrative."""
    crashes, units, persons = read_tables(spark, f"{root}/odd", "crashes", "units", "primary_person")
    chosen = located(crashes).where("CRASH_TS IS NOT NULL AND pmod(xxhash64(CRASH_ID), 20) = 0")
    shift = lambda k: F.pmod(F.xxhash64("CRASH_ID", F.lit(k)), F.lit(2001)) / 1000 - 1  # from -1 to 1
    copies = chosen.withColumns({
        "CRASH_TS": F.timestamp_micros((F.unix_micros("CRASH_TS") + shift(1) * 600_000_000).cast("long")),
        "LATITUDE": F.col("LATITUDE") + shift(2) * 0.003, "LONGITUDE": F.col("LONGITUDE") + shift(3) * 0.003,
        "NARRATIVE": F.lit(None).cast("string"),
    })
    lost = [c for c in units.columns if c not in ("CRASH_ID", "UNIT_NBR", "LOAD_TS")]
    pick = F.pmod(F.xxhash64("CRASH_ID", F.lit(4)), F.lit(len(lost)))
    own_units = units.join(chosen.select("CRASH_ID"), "CRASH_ID", "left_semi").withColumns(
        {c: F.when(pick != i, F.col(c)) for i, c in enumerate(lost)}
    )
    own_persons = persons.join(chosen.select("CRASH_ID"), "CRASH_ID", "left_semi")
    renamed = lambda df: df.withColumn("CRASH_ID", F.col("CRASH_ID") + COPY)
    found = duplicates.duplicate_crash_reports(
        crashes.unionByName(renamed(copies)), units.unionByName(renamed(own_units)).unionByName(units.limit(500)),
        persons.unionByName(renamed(own_persons)),
    )
    event = {r.CRASH_ID: r.event_id for r in found.collect()}
    ids = {r.CRASH_ID for r in chosen.select("CRASH_ID").collect()}
    assert sum(event.get(i) == event.get(i + COPY) == i for i in ids) >= 0.97 * len(ids) > 100
    assert len([i for i in event if i < COPY and i not in ids]) <= crashes.count() / 1000


def test_many_reports_of_one_crash_give_few_pairs(spark):
    n = 3000
    crashes = spark.range(n).selectExpr("id AS CRASH_ID", "timestamp_micros(id) AS CRASH_TS", "30.0 AS LATITUDE", "-97.0 AS LONGITUDE")
    units = spark.range(n).select(
        F.col("id").alias("CRASH_ID"), F.lit(1).alias("UNIT_NBR"),
        *[F.lit("x").alias(c) for c in duplicates.VEHICLE_FIELDS + duplicates.OUTCOME_FIELDS],
    )
    persons = units.limit(0).select("CRASH_ID", "UNIT_NBR", F.lit(1).alias("PRSN_NBR"), *[F.lit("x").alias(c) for c in duplicates.PERSON_FIELDS])
    assert n - 1 <= duplicates.candidate_pairs(crashes, units, persons).count() <= n * duplicates.NEXT_REPORTS


def test_expected_tolls_use_only_what_was_known(spark):
    """Every toll doubles in its second month and then stays."""
    month = lambda i: dt.date(2020 + i // 12, i % 12 + 1, 1)
    rows = [(month(c), month(a), 10 * (c + 1) * (1 if a == c else 2)) for c in range(19) for a in range(c, 20)]
    schema = "crash_month date, as_of_month date, deaths long"
    full = forecast.expected_final_deaths(spark.createDataFrame(rows, schema))
    got = {(r.crash_month, r.as_of_month): r.expected_deaths for r in full.collect()}
    assert got == {(c, a): pytest.approx(20 * ((c.year - 2020) * 12 + c.month)) for c, a, _ in rows if a >= month(12)}
    early = forecast.expected_final_deaths(spark.createDataFrame([r for r in rows if r[1] <= month(15)], schema))
    assert {(r.crash_month, r.as_of_month): r.expected_deaths for r in early.collect()} == {k: v for k, v in got.items() if k[1] <= month(15)}
    errors = forecast.toll_errors(full).first()
    assert errors.expected_error == pytest.approx(0) and errors.reported_error > 0


def test_index_takes_up_new_crashes_and_reads_only_its_words(spark, scratch_dir):
    texts = ["Driver fled", "driver DRIVER asleep", "deer on road", None, "...", "alcohol, driver fled - alcohol", "road wet"]
    crashes = spark.createDataFrame(list(enumerate(texts)), "CRASH_ID long, NARRATIVE string")
    whole, grown = f"{scratch_dir}/whole", f"{scratch_dir}/grown"
    search_index.update_index(crashes, whole)
    for part in (crashes.where("CRASH_ID < 3"), crashes.where("CRASH_ID < 6"), crashes, crashes):
        search_index.update_index(part, grown)
    one, more = (search_index.search_index(spark, i).collect() for i in (whole, grown))
    assert one == more and [r.CRASH_ID for r in one] == [5, 0, 1]
    n, mean = 5, 14 / 5  # crashes with words and their mean number of words
    weight = lambda k: math.log(1 + (n - k + 0.5) / (k + 0.5))
    part = lambda uses, length: 2.2 * uses / (uses + 1.2 * (0.25 + 0.75 * length / mean))
    assert one[2].score == pytest.approx(weight(3) * part(2, 3), abs=1e-6)
    plan = search_index.search_index(spark, whole, "deer")._jdf.queryExecution().executedPlan().toString()
    assert "bucket" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    assert search_index.search_index(spark, whole, " - ").count() == search_index.search_index(spark, f"{scratch_dir}/none").count() == 0


def test_dangerous_segments_match_a_plain_count(spark):
    r = random.Random(2)
    segments = [(i, i // 4, float(i % 4), i % 4 + 1.0, 100 + 10 * (i % 7)) for i in range(200)]
    segments += [(900, None, 0.0, 1.0, 5), (901, 1, 2.0, 2.0, 5), (902, 1, 0.0, 1.0, 0), (903, 1, 0.0, float("nan"), 9), (904, 1, 0.0, 9.0, None)]
    places = [(k, r.randrange(50), round(r.random() * 4, 2)) for k in range(1500)] + [(5000 + k, 7, 1.5) for k in range(25)]
    places += places[:40] + [(1, None, 1.0), (2, 3, None), (3, 3, 999.0)]
    got = roads.dangerous_road_segments(
        spark.createDataFrame(segments, "SEGMENT_ID long, ROAD_ID long, FROM_MILE double, TO_MILE double, DAILY_VEHICLES int"),
        spark.createDataFrame(places, "CRASH_ID long, ROAD_ID long, MILEPOST double"),
    ).collect()
    count = {s[0]: len({c for c, road, m in places if road == s[1] and m is not None and s[2] <= m < s[3]}) for s in segments[:200]}
    total, travel = sum(count.values()), sum(s[4] for s in segments[:200])
    expected = {s[0]: total * s[4] / travel for s in segments[:200]}
    tail = {i: 1 - sum(math.exp(-m + k * math.log(m) - math.lgamma(k + 1)) for k in range(count[i])) for i, m in expected.items()}
    ranked = sorted(tail.values())
    bound = max((0.05 * k / 200 for k in range(1, 201) if ranked[k - 1] <= 0.05 * k / 200), default=-1)
    assert {x.SEGMENT_ID: (x.crashes, x.is_dangerous) for x in got} == {i: (count[i], tail[i] <= bound) for i in count}
    assert all(x.expected_crashes == pytest.approx(expected[x.SEGMENT_ID]) for x in got)
    assert 1 <= sum(x.is_dangerous for x in got) < 5
    none = spark.createDataFrame([], "CRASH_ID long, ROAD_ID long, MILEPOST double")
    flat = roads.dangerous_road_segments(spark.createDataFrame(segments[:3], "SEGMENT_ID long, ROAD_ID long, FROM_MILE double, TO_MILE double, DAILY_VEHICLES int"), none)
    assert not any(x.is_dangerous for x in flat.collect())


def test_small_tails_are_exact():
    assert roads.poisson_tail(pd.Series([60, 1, 0, 5]), pd.Series([5.0, 0.0, 0.0, 9.0])).tolist() == pytest.approx(
        [math.exp(-5) * sum(5.0**k / math.factorial(k) for k in range(60, 120)), 0, 1, 1], rel=1e-12
    )


def test_rings_match_all_pairs(spark):
    r = random.Random(6)
    letters = "ABCDEFGHJKLMNPRSTUVWXYZ"
    vins = ["1" * 12 + "".join(r.choice(letters) for _ in range(5)) for _ in range(60)]
    rows = [(c, u, r.choice([v, v.lower(), f" {v} "])) for c in range(120) for u, v in enumerate(r.sample(vins[: 20 if c % 3 else 60], 3))]
    rows += rows[:50] + [(1, 9, "UNKNOWN"), (2, 9, "UNKNOWN"), (1, 8, "0" * 17), (2, 8, "0" * 17), (3, 1, None)]
    shared = defaultdict(set)
    seen = {(c, v.strip().upper()) for c, _, v in rows if v and v.strip().upper() in vins}
    for c in range(120):
        for pair in combinations(sorted(v for k, v in seen if k == c), 2):
            shared[pair].add(c)
    ring = {}
    for a, b in (p for p, crashes in shared.items() if len(crashes) > 1):
        joined = ring.get(a, {a}) | ring.get(b, {b})
        ring.update(dict.fromkeys(joined, joined))
    expected = {
        v: (min(m), len(m), len({c for p, crashes in shared.items() if set(p) <= m for c in crashes})) for v, m in ring.items()
    }
    got = vehicles.staged_crash_rings(spark.createDataFrame(rows, "CRASH_ID long, UNIT_NBR int, VIN string")).collect()
    assert {x.VIN: tuple(x)[1:] for x in got} == expected and len(got) == len(expected) > 5
