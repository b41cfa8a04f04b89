"""People with and without a deployed airbag, paired by what they have in common."""

import pytest
from pyspark.sql import functions as F

from crashlens.plans import matching
from crashlens.sources.tables import read_tables


@pytest.mark.parametrize("fewer_young", [False, True])
def test_pairs_are_alike_and_show_a_planted_effect(spark, root, fewer_young):
    people = matching.airbag_people(*read_tables(spark, f"{root}/sf0.1", "primary_person", "units", "crashes"))
    chance = lambda k: F.pmod(F.xxhash64("person", F.lit(k)), F.lit(100))
    if fewer_young:
        young = F.coalesce(F.col("traits.age_band").isin("0", "1", "2"), F.lit(False))
        people = people.where(~(F.col("deployed") & young & (chance(1) < 75)))
    # Made-up outcome: severe for 20 in 100 with an airbag, for 30 without.
    people = people.withColumn("severe", chance(2) < F.when(F.col("deployed"), 20).otherwise(30)).cache()
    sides = [r["count"] for r in people.groupBy("deployed").count().collect()]
    pairs = matching.matched_pairs(people).cache()
    effect = matching.airbag_effect(pairs).first()
    assert effect.pairs >= 0.8 * min(sides) and effect.pairs >= 1000
    assert effect.low <= -0.1 <= effect.high and effect.high < 0
    both = matching.paired_people(pairs)
    assert both.select("person").distinct().count() == both.count() == 2 * effect.pairs
    apart = [abs(r.deployed_share - r.other_share) for r in matching.trait_shares(both).collect()]
    assert max(apart) <= 0.05
