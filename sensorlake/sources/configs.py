"""Gateway configuration documents kept as files in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_config_directory(spark: SparkSession, directory: str, pattern: str = "*") -> DataFrame:
    """``(config_key, body)``: one row per file, keyed by its file name, with its whole text.

    Files are read whole (``wholetext``), so a document is never split across
    rows; file names keep their case.
    """
    docs = spark.read.option("pathGlobFilter", pattern).text(directory, wholetext=True)
    return docs.select(F.col("_metadata.file_name").alias("config_key"), F.col("value").alias("body"))
