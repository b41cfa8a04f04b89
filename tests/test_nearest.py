"""Nearest earlier crashes against a scan of all pairs."""

import math
import random

import numpy as np
import pytest

from crashlens.plans import nearest

SCHEMA = "CRASH_ID long, CRASH_TS timestamp, LATITUDE double, LONGITUDE double"


def _table(spark, rows):
    """Crashes from (id, seconds, latitude, longitude)."""
    raw = spark.createDataFrame(rows, "CRASH_ID long, s long, LATITUDE double, LONGITUDE double")
    return raw.selectExpr("CRASH_ID", "timestamp_seconds(s) AS CRASH_TS", "LATITUDE", "LONGITUDE")


def _scan(rows, k=5):
    """{id: ([(distance in km, earlier id)], distances of all ids)}, all pairs compared by the haversine formula."""
    ids, t, lat, lon = (np.array(c, float) for c in zip(*rows))
    lat, lon, found = np.radians(lat), np.radians(lon), {}
    for i in range(len(rows)):
        a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * np.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        km = 2 * 6371 * np.arcsin(np.sqrt(np.minimum(a, 1)))
        before = np.flatnonzero(t < t[i])
        order = before[np.lexsort((ids[before], np.round(km[before], 7)))][:k]
        if len(order):
            found[int(ids[i])] = [(km[j], int(ids[j])) for j in order], dict(zip(ids.astype(int).tolist(), km))
    return found


def _check(spark, rows, ties=True):
    """``ties`` says whether equal distances are free of rounding, so that the order by id can be compared."""
    got = {}
    for r in nearest.nearest_earlier_crashes(_table(spark, rows)).orderBy("CRASH_ID", "position").collect():
        got.setdefault(r.CRASH_ID, []).append((r.distance_km, r.earlier_crash_id))
        assert r.position == len(got[r.CRASH_ID])
    expected = _scan(rows)
    assert got.keys() == expected.keys()
    for crash, (near, km) in expected.items():
        assert len({e for _, e in got[crash]}) == len(near)
        assert not ties or [e for _, e in got[crash]] == [e for _, e in near], crash
        assert [d for d, _ in got[crash]] == pytest.approx([km[e] for _, e in got[crash]], abs=1e-6)
        assert [d for d, _ in got[crash]] == pytest.approx([d for d, _ in near], abs=1e-6)


def test_crowded_and_empty_areas_equal_a_scan_of_all_pairs(spark):
    # Made-up crashes: a dense town, a wide country, both sides of the date line and the poles.
    rnd = random.Random(5)
    places = [lambda: (30 + rnd.gauss(0, 0.01), -97 + rnd.gauss(0, 0.01))] * 12
    places += [lambda: (rnd.uniform(25, 36), rnd.uniform(-106, -93))] * 4
    places += [lambda: (rnd.uniform(-1, 1), rnd.choice([-180, 180, -179.9, 179.9])),
               lambda: (rnd.choice([-90, 90, 89.9]), rnd.uniform(-180, 180)), lambda: (52.5, 13.4)]
    rows = [(i, rnd.randrange(1500), *map(float, rnd.choice(places)())) for i in range(2500)]
    rows += [(9001, 800, 0.5, 180.0), (9002, 900, 0.5, -180.0)]
    _check(spark, rows, ties=False)


def test_many_crashes_at_one_place_come_by_id(spark):
    # Made-up crashes: ids fall with time in one place, and are in no order in the other.
    rnd = random.Random(6)
    rows = [(2000 - i, i, 31.0, -98.0) for i in range(400)]
    rows += [(5000 + i, rnd.randrange(300), 31.0, -98.5) for i in range(800)]
    _check(spark, rows)


def test_unusable_crashes_and_empty_tables_give_no_rows(spark):
    odd = [(1, 0, None, 1.0), (2, None, 1.0, 1.0), (3, 5, 0.0, 0.0), (4, 6, 91.0, 1.0), (5, 7, 1.0, math.nan), (6, 8, 2.0, 2.0)]
    assert nearest.nearest_earlier_crashes(_table(spark, odd)).count() == 0
    assert nearest.nearest_earlier_crashes(spark.createDataFrame([], SCHEMA)).count() == 0
    pair = nearest.nearest_earlier_crashes(_table(spark, odd + [(7, 9, 2.0, 2.0), (8, 9, 2.0, 2.0)])).collect()
    assert sorted(tuple(r) for r in pair) == [(7, 1, 6, 0.0), (8, 1, 6, 0.0)]


def test_small_leaves_and_places_split_in_blocks_equal_a_scan_of_all_pairs(spark, monkeypatch):
    # Made-up crashes: many at one place, many within some metres and a few far away.
    monkeypatch.setattr(nearest, "LEAF", 8)
    rnd = random.Random(7)
    rows = [(i, rnd.randrange(400), 31.0, -98.0) for i in range(300)]
    rows += [(1000 + i, rnd.randrange(400), 32 + rnd.randrange(9) / 1e5, -98.0) for i in range(300)]
    rows += [(2000 + i, rnd.randrange(400), rnd.uniform(25, 36), rnd.uniform(-106, -93)) for i in range(300)]
    _check(spark, rows, ties=False)


def test_thinning_out_a_place_moves_each_crash_twice(spark):
    points = spark.range(9).selectExpr("id", "id AS t", "id % 2D AS x", "id % 3D AS y", "id % 5D AS z", "id AS code")
    plan = nearest._candidates(points, 5)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
