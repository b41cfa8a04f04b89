"""Dates at which a county's crash rate changed lastingly."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.deploy import ship_package
from crashlens.functions.time import utc_date
from crashlens.sources.tables import read_table

#: Days that a rate must hold to count as lasting.
LEAST_DAYS = 14
#: Price of a change, in logarithms of the number of days.
CHANGE_PRICE = 3


def split_days(counts: np.ndarray, least: int = LEAST_DAYS, price: float = CHANGE_PRICE) -> list[int]:
    """First days of the periods that together explain daily counts at the least cost.

    A period costs what its counts deviate from one steady rate, every further period
    ``price * ln(days)`` more. The best split up to each day is built from those up to
    earlier days, so no split is missed."""
    n = len(counts)
    sums = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost, origin = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = -price * np.log(n)  # the first period is free
    for end in range(min(least, n), n + 1):
        start = np.arange(max(end - least, 0) + 1)
        crashes, days = sums[end] - sums[start], end - start
        steady = -2 * crashes * np.log(np.where(crashes > 0, crashes, 1) / np.where(crashes > 0, days, 1))
        total = cost[start] + steady + price * np.log(n)
        origin[end] = int(np.argmin(total))
        cost[end] = total[origin[end]]
    starts = [origin[n]]
    while starts[-1]:
        starts.append(origin[starts[-1]])
    return [int(s) for s in starts[::-1]]


def _periods(days: pd.DataFrame) -> pd.DataFrame:
    """The periods of one county from its days with crashes."""
    first, last = days["first"].iloc[0], days["last"].iloc[0]
    counts = np.zeros((last - first).days + 1, np.int64)
    counts[[(d - first).days for d in days["day"]]] = days["crashes"]
    starts = split_days(counts)
    rows = []
    for start, end in zip(starts, [*starts[1:], len(counts)], strict=True):
        crashes = int(counts[start:end].sum())
        day = lambda i: first + dt.timedelta(days=i)
        rows.append((days["CNTY_ID"].iloc[0], day(start), day(end - 1), crashes, crashes / (end - start)))
    return pd.DataFrame(rows, columns=["CNTY_ID", "period_start", "period_end", "crashes", "daily_crashes"])


def county_rate_changes(crashes: DataFrame) -> DataFrame:
    """Each county's periods of a steady crash rate; a county without a change has one.

    Crashes are counted per day first, so a county is as large as the calendar."""
    ship_package(crashes.sparkSession)
    day = utc_date("CRASH_TS")
    span = crashes.agg(F.min(day).alias("first"), F.max(day).alias("last"))
    daily = crashes.where(F.col("CNTY_ID").isNotNull() & F.col("CRASH_TS").isNotNull()).groupBy("CNTY_ID", day.alias("day")).agg(
        F.count("*").alias("crashes")
    )
    dated = daily.withColumns({c: span.select(c).scalar() for c in ("first", "last")})
    return dated.groupBy("CNTY_ID").applyInPandas(
        _periods, "CNTY_ID string, period_start date, period_end date, crashes long, daily_crashes double"
    )


def county_rate_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_rate_changes(read_table(spark, data_dir, "crashes"))
