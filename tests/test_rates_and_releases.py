"""Changes of crash rates and noisy counts on made-up crashes."""

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlens.plans import private_counts, rates


def test_split_has_the_least_cost_of_all_splits():
    r = np.random.default_rng(8)

    def cost(counts, starts):
        periods = [counts[a:b] for a, b in zip(starts, [*starts[1:], len(counts)])]
        steady = sum(-2 * p.sum() * math.log(p.sum() / len(p)) for p in periods if p.sum())
        return steady + 2 * math.log(len(counts)) * (len(periods) - 1)

    for n in (1, 5, 6, 17, 22):
        for _ in range(5):
            counts = r.poisson(np.where(np.arange(n) < r.integers(n + 1), 1, 6))
            splits = [[0, *c] for k in range(4) for c in combinations(range(3, n - 2), k) if all(b - a >= 3 for a, b in zip(c, c[1:]))]
            got = rates.split_days(counts, least=3, price=2)
            assert cost(counts, got) == pytest.approx(min(cost(counts, s) for s in splits), abs=1e-9)
            assert got in splits


def test_planted_change_is_found_within_days(spark):
    r = np.random.default_rng(9)
    first = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for day in range(300):
        rows += [("busy", first + dt.timedelta(days=day, hours=5))] * r.poisson(4 if day < 120 else 9)
        rows += [("steady", first + dt.timedelta(days=day, hours=23))] * r.poisson(5)
    rows += [("rare", first + dt.timedelta(days=299)), (None, first), ("steady", None)]
    crashes = spark.createDataFrame(rows, "CNTY_ID string, CRASH_TS timestamp")
    found = sorted(rates.county_rate_changes(crashes).collect())
    assert [x.CNTY_ID for x in found] == ["busy", "busy", "rare", "steady"]
    assert abs((found[1].period_start - dt.date(2023, 5, 1)).days) <= 5
    assert found[0].period_end + dt.timedelta(days=1) == found[1].period_start
    assert {x.CNTY_ID: (x.crashes, x.period_end) for x in found[2:]} == {
        "rare": (1, dt.date(2023, 10, 27)), "steady": (sum(c == "steady" and t is not None for c, t in rows), dt.date(2023, 10, 27)),
    }
    assert rates.county_rate_changes(crashes.limit(0)).count() == 0


def test_releases_add_up_and_stop_when_the_budget_is_spent(spark, scratch_dir):
    crashes = spark.range(20000).select(
        F.concat(F.lit("c"), F.col("id") % 40).alias("CNTY_ID"), F.when(F.col("id") % 7 > 0, F.col("id") % 280).cast("string").alias("CITY_ID")
    )
    ledger, releases = f"{scratch_dir}/ledger", []
    for i in range(3):
        rows = private_counts.private_crash_counts(crashes, f"{scratch_dir}/{i}", ledger).collect()
        sums = Counter()
        for x in rows:
            sums[x.CNTY_ID] += x.noisy_crashes if x.level == "CITY" else 0
        counties = {x.CNTY_ID: x.noisy_crashes for x in rows if x.level == "COUNTY"}
        assert counties == dict(sums) and len(counties) == 40
        assert sum(abs(n - 500) <= 15 for n in counties.values()) >= 38
        releases.append(counties)
    assert releases[0] != releases[1] != releases[2]
    with pytest.raises(private_counts.BudgetSpent):
        private_counts.private_crash_counts(crashes, f"{scratch_dir}/more", ledger)
    assert not private_counts.path_exists(spark, f"{scratch_dir}/more")


def test_noise_has_the_shape_that_hides_a_crash(spark):
    one_each = spark.range(40000).select(F.col("id").alias("CNTY_ID"), F.lit("x").alias("CITY_ID"))
    noise = Counter(r[0] - 1 for r in private_counts.noisy_counts(one_each, 1.0).select("noisy_crashes").collect())
    for k in range(-2, 3):  # neighbouring results differ by a factor of e
        expected = (1 - math.exp(-1)) / (1 + math.exp(-1)) * math.exp(-abs(k))
        assert noise[k] / 40000 == pytest.approx(expected, rel=0.1)
