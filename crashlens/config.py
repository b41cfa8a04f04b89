"""Session settings the crash jobs are designed for.

Adaptive execution re-plans joins from runtime sizes (broadcasting only what
turns out small) and splits skewed join partitions, which protects the few
joins that meet a hot crash on raw rows. All settings are runtime SQL
settings, so they can be applied to an existing session.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    # Broadcast only sides measured at run time below this size.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def cluster_settings(total_cores: int) -> dict[str, str]:
    """Shuffle width for a cluster: about three partitions per core, so
    each shuffle partition stays near the advisory size on large inputs;
    adaptive execution coalesces the partitions of small shuffles."""
    return {"spark.sql.shuffle.partitions": str(max(200, 3 * total_cores))}


def apply_recommended(spark: SparkSession, overrides: dict[str, str] | None = None) -> None:
    for k, v in {**RECOMMENDED, **(overrides or {})}.items():
        spark.conf.set(k, v)
