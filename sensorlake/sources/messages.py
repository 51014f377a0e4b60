"""The landed message log, as a batch or as a stream.

The log is a folder of Parquet files ``(msg_id, topic, payload, received_at)``.
The same files can be replayed from the start as a batch or followed as a
stream; both use the declared schema, never inference.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import MESSAGES
from sensorlake.session import use_utc


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The whole log as a batch, rows exactly as stored."""
    use_utc(spark)
    return spark.read.schema(MESSAGES).parquet(path)


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
               file_pattern: str | None = None) -> DataFrame:
    """The log as a stream. ``path`` is a folder, whatever its name, or one file inside a folder.

    New files in the folder become new micro-batches; ``max_files_per_trigger``
    bounds the size of one batch.
    """
    use_utc(spark)
    reader = spark.readStream.schema(MESSAGES)
    folder = path
    if _is_file(spark, path):
        folder, file_pattern = posixpath.dirname(path), posixpath.basename(path)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether the path's own file system holds a single file there."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getFileStatus(location).isFile()


def from_broker_frames(frames: DataFrame) -> DataFrame:
    """Maps frames of a Kafka-shaped feed to the log schema.

    The feed carries the broker topic in ``key`` and the payload in ``value``;
    ``msg_id`` combines the partition (high bits) and offset, which is unique per
    frame and stable when a partition is replayed.
    """
    return frames.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
        F.col("key").cast("string").alias("topic"),
        F.col("value").cast("binary").alias("payload"),
        F.col("timestamp").cast("timestamp").alias("received_at"),
    )
