"""Road segments with more crashes than their traffic explains."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.deploy import ship_package
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_tables


def poisson_tail(crashes: pd.Series, expected: pd.Series) -> pd.Series:
    """Probability of at least so many crashes where ``expected`` are expected.

    Not more than expected is no surprise: it counts as 1. Otherwise the terms of the
    tail are added up from its first one, so that very small results are exact too."""
    n, mean = crashes.to_numpy(float), expected.to_numpy(float)
    more = n > mean
    n, mean = n[more], mean[more]
    term = total = np.ones(len(n))
    k = n.copy()
    while (term > 1e-17 * total).any():
        k = k + 1
        term = term * mean / k
        total = total + term
    first = np.exp([a * math.log(m) - m - math.lgamma(a + 1) if m > 0 else -math.inf for a, m in zip(n, mean, strict=True)])
    out = np.ones(len(more))
    out[more] = first * total
    return pd.Series(out)


def crashes_per_segment(segments: DataFrame, crash_roads: DataFrame) -> DataFrame:
    """Usable segments with their travel and the number of different crashes on them."""
    finite = lambda c: F.abs(c) < float("inf")
    usable = segments.where(
        F.col("ROAD_ID").isNotNull() & finite("FROM_MILE") & finite("TO_MILE")
        & (F.col("FROM_MILE") < F.col("TO_MILE")) & (F.col("DAILY_VEHICLES") > 0)
    )
    on = (F.col("MILEPOST") >= F.col("FROM_MILE")) & (F.col("MILEPOST") < F.col("TO_MILE"))
    counts = (
        crash_roads.join(usable.select("ROAD_ID", "SEGMENT_ID", "FROM_MILE", "TO_MILE"), "ROAD_ID").where(on)
        .select("SEGMENT_ID", "CRASH_ID").distinct().groupBy("SEGMENT_ID").agg(F.count("*").alias("crashes"))
    )
    travel = F.col("DAILY_VEHICLES") * (F.col("TO_MILE") - F.col("FROM_MILE"))
    return usable.select("SEGMENT_ID", "ROAD_ID", travel.alias("travel")).join(counts, "SEGMENT_ID", "left").fillna(0, ["crashes"])


def dangerous_road_segments(segments: DataFrame, crash_roads: DataFrame, false_share: float = 0.05) -> DataFrame:
    """Usable segments with crashes, the crashes to expect from their share of all
    travel, and whether they are dangerous.

    Among many segments some have many crashes by chance. The bound on the probability
    is therefore set so that at most ``false_share`` of the dangerous ones are expected
    to be chance findings. It is found by counting: from all segments down, until as
    many lie within the bound as the bound is made for."""
    ship_package(segments.sparkSession)
    counted = materialize(crashes_per_segment(segments, crash_roads), "road_segments")
    total = counted.agg(F.count("*").alias("n"), F.sum("crashes").alias("crashes"), F.sum("travel").alias("travel")).first()
    expected = F.col("travel") * ((total["crashes"] or 0) / (total["travel"] or 1))
    chance = F.pandas_udf(poisson_tail, "double")
    judged = materialize(
        counted.withColumn("expected_crashes", expected).withColumn("p", chance("crashes", "expected_crashes")), "road_segments"
    )
    found, within = None, total["n"]
    while found != within:
        found = within
        within = judged.where(F.col("p") <= false_share * found / max(total["n"], 1)).count()
    dangerous = (F.col("p") <= false_share * found / max(total["n"], 1)) & F.lit(found > 0)
    return judged.select("SEGMENT_ID", "ROAD_ID", "crashes", "expected_crashes", dangerous.alias("is_dangerous"))


def dangerous_road_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return dangerous_road_segments(*read_tables(spark, data_dir, "road_segments", "crash_roads"))
