"""Where jobs keep the tables they write for themselves.

Jobs that persist intermediate or target tables (stream state, upsert targets,
lineage cuts) put them under the shared folder the cluster names in
``spark.checkpoint.dir``. Each run takes a fresh sub-folder and never deletes
anything it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    When the setting is absent and Spark runs in local mode (a single machine),
    a fresh local folder is created and registered; on a cluster an absent
    setting is an error, because a machine-local folder is not visible to
    executors.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="crashlens-"))
    return sc.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared folder and read back.

    Cuts the lineage like a checkpoint, and later plans know the table's real
    size. An empty result keeps its columns."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once, when its rows are first needed, and kept on the
    executors' disks until the session ends.

    The mark makes each call's plan its own: Spark would otherwise return the
    rows of an earlier call, even if files of its tables have changed since."""
    return df.where(F.lit(uuid.uuid4().hex).isNotNull()).persist(StorageLevel.DISK_ONLY)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
