"""Circumstances that occur together in crashes more often than by chance."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import strip_ws
from crashlens.sources.storage import materialize
from crashlens.sources.tables import read_table

MIN_PERCENT = 1


def _item(prefix: str, c: str) -> Column:
    label = F.upper(strip_ws(c))
    return F.when(~label.isin("NA", "UNKNOWN"), F.concat(F.lit(f"{prefix}: "), label))


def crash_items(crashes: DataFrame, units: DataFrame) -> DataFrame:
    """The circumstances of each crash: weather, factors, body styles, deaths."""
    of_units = units.select(
        "CRASH_ID",
        F.explode(F.array(
            _item("FACTOR", "CONTRIB_FACTR_1_ID"), _item("FACTOR", "CONTRIB_FACTR_2_ID"),
            _item("BODY", "VEH_BODY_STYL_ID"), F.when(F.col("DEATH_CNT") > 0, "FATAL"),
        )).alias("item"),
    ).where(F.col("item").isNotNull() & F.col("CRASH_ID").isNotNull())
    # Items are a short list of labels, so a crash's set stays small however many units it has.
    sets = of_units.groupBy("CRASH_ID").agg(F.collect_set("item").alias("unit_items"))
    weather = F.array_compact(F.array(_item("WEATHER", "WTHR_COND_ID")))
    empty = F.array().cast("array<string>")
    return crashes.select("CRASH_ID", weather.alias("weather")).join(sets, "CRASH_ID", "left").select(
        F.concat("weather", F.coalesce("unit_items", empty)).alias("items")
    )


def crash_factor_combinations(crashes: DataFrame, units: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Combinations of two or more circumstances that at least ``min_percent``
    of all crashes share, with the lift over independent circumstances."""
    baskets = materialize(crash_items(crashes, units), "crash_items")
    total = baskets.count()
    # The share is set a little lower and tested exactly below, as it is a rounded fraction.
    found = FPGrowth(itemsCol="items", minSupport=min_percent / 100 * (1 - 1e-9)).fit(baskets).freqItemsets
    found = materialize(found.where(F.col("freq") * 100 >= total * min_percent), "crash_factor_combinations")
    alone = found.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("share"))
    combined = found.where(F.size("items") > 1).select(
        F.array_join(F.array_sort("items"), " | ").alias("items"), F.size("items").alias("item_count"),
        F.col("freq").alias("crashes"), F.explode("items").alias("item"),
    )
    return combined.join(alone, "item").groupBy("items", "item_count", "crashes").agg(
        (F.col("crashes") / total / F.product("share")).alias("lift")
    )


def crash_factor_combinations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash_factor_combinations(read_table(spark, data_dir, "crashes"), read_table(spark, data_dir, "units"))
