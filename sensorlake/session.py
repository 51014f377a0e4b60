"""Session settings and shared-storage helpers used by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# A log of more splits than this is never dealt out anew.
MOST_SPREAD_SPLITS = 16


REPEATED_KEYS = "sensorlake.json.repeatedKeys"


def use_utc(spark: SparkSession) -> None:
    """Settings that results depend on.

    All event times are UTC; hour buckets and date partitions assume it. A JSON
    object that repeats a key is malformed, but for sessions of ``with_repeated_keys``.
    """
    repeated = spark.conf.get(REPEATED_KEYS, "false")
    for key, value in (("spark.sql.session.timeZone", "UTC"), ("spark.sql.variant.allowDuplicateKeys", repeated)):
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def with_repeated_keys(spark: SparkSession) -> SparkSession:
    """A session beside ``spark`` whose JSON parser keeps the last value of a repeated key.

    Spark has this as a setting of a whole session. Message payloads must not
    repeat a key, configuration documents may.
    """
    other = spark.newSession()
    other.conf.set(REPEATED_KEYS, "true")
    use_utc(other)
    return other


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and checkpoints go there so that they survive the loss of any
    executor. A local session without the setting gets a private folder, which
    is only acceptable because everything then runs on one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not spark.conf.get("spark.master", "").startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        path = tempfile.mkdtemp(prefix="sensorlake-")
        spark.conf.set("spark.checkpoint.dir", path)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(path)
    except Exception:
        pass  # sessions without a local SparkContext read the setting from the configuration
    return path.rstrip("/")


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    base = shared_dir(spark)
    path = f"{base}/sensorlake/{label}-{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a frame over all cores when it was read into only a few splits.

    A small log in one Parquet row group is read by a single task; parsing is
    CPU-bound, so it is spread first. At most ``MOST_SPREAD_SPLITS`` splits are
    moved, so a large log is never shuffled, however many cores there are.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        return df  # without RDD access the scan's own splits are used
    if partitions < min(cores, MOST_SPREAD_SPLITS + 1):
        return df.repartition(cores)
    return df
