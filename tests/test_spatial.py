"""Crash links against a brute-force pair scan."""

import datetime as dt
import random
from collections import defaultdict

from crashlens.plans import spatial


def test_links_equal_brute_force_pairs(spark):
    # Made-up crashes packed around cell and time-bucket edges, in two
    # counties, with some exact-threshold distances.
    rnd = random.Random(11)
    base = dt.datetime(2024, 5, 1, 0, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(400):
        minutes = rnd.choice([0, 15, 29, 30, 31, 45, 60, 89, 90]) + rnd.random() * 3
        lat = 30.0 + rnd.choice([0.0, 0.01, 0.02, 0.05]) + rnd.random() * 0.012
        lon = -97.0 + rnd.choice([0.0, 0.01, 0.02]) + rnd.random() * 0.012
        rows.append((i, base + dt.timedelta(minutes=minutes), rnd.choice(["A", "B"]), lat, lon))
    rows.append((1000, base, "A", 30.0, -97.0))
    rows.append((1001, base + dt.timedelta(minutes=30), "A", 30.005, -97.005))
    crashes = spark.createDataFrame(rows, "CRASH_ID long, CRASH_TS timestamp, CNTY_ID string, LATITUDE double, LONGITUDE double")
    expected = set()
    for a in rows:
        for b in rows:
            if a[0] < b[0] and a[2] == b[2]:
                close_t = abs((a[1] - b[1]).total_seconds()) * 1_000_000 <= 30 * 60 * 1_000_000
                if close_t and abs(a[3] - b[3]) <= 0.01 and abs(a[4] - b[4]) <= 0.01:
                    expected.add((a[0], b[0]))
    links = {(r[0], r[1]) for r in spatial.crash_links(crashes).collect()}
    assert links <= expected
    assert (1000, 1001) in expected  # exactly 30 minutes apart, 0.005 degrees
    assert _groups(links) == _groups(expected)
    got = defaultdict(set)
    for r in spatial.secondary_crash_groups(crashes).collect():
        got[r.group_id].add(r.CRASH_ID)
    assert {frozenset(g) for g in got.values()} == _groups(expected)
    assert all(k == min(g) for k, g in got.items())


def test_links_in_a_crowded_place_follow_the_number_of_crashes(spark):
    # Made-up crashes: thousands within minutes on both sides of a cell's corner.
    n = 6000
    crashes = spark.range(n).selectExpr(
        "id AS CRASH_ID", "timestamp_micros(1714521600000000 + (id % 1200) * 1000000) AS CRASH_TS", "'A' AS CNTY_ID",
        "30.0 + (id % 70) * 0.0001 AS LATITUDE", "-97.0 + (id % 90) * 0.0001 AS LONGITUDE",
    )
    assert spatial.crash_links(crashes).count() < 2 * n
    assert [(r[0], r[1]) for r in spatial.secondary_crash_groups(crashes).select("group_id", "group_size").distinct().collect()] == [(0, n)]


def _groups(pairs):
    """Sets of ids that pairs connect."""
    group = {}
    for a, b in pairs:
        joined = group.get(a, frozenset([a])) | group.get(b, frozenset([b]))
        group.update(dict.fromkeys(joined, joined))
    return set(group.values())
