"""Sinks: the partitioned measurement table, time-series points, line protocol, JDBC."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from sensorlake.schemas import MEASUREMENT_COLUMNS, MEASUREMENTS
from sensorlake.sources.tables import read_written

# Rows per JDBC insert batch and concurrent connections when exporting.
JDBC_BATCH_ROWS = 100
JDBC_CONNECTIONS = 5


def by_date(df: DataFrame, ts_col: str) -> DataFrame:
    """Adds ``ts_date``, the UTC date of ``ts_col``, and brings the rows of a date together for writing.

    Without that, every task would write a file for every date. Large dates are split.
    """
    return df.withColumn("ts_date", F.to_date(ts_col)).hint("rebalance", F.col("ts_date"))


def append_measurements(measurements: DataFrame, table_path: str, batch_id: Column | int | str) -> None:
    """Append one delivery batch to the fact table, partitioned by UTC date and batch.

    Dynamic partition overwrite replaces only the partitions this batch writes,
    so writing the same batch again (a retry, or a replayed micro-batch) replaces
    its rows instead of adding them. No natural key is enforced.
    """
    batch = batch_id if isinstance(batch_id, Column) else F.lit(str(batch_id))
    (by_date(measurements.withColumn("batch_id", batch.cast("string")), "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ts_date", "batch_id").parquet(table_path))


def read_measurements(spark, table_path: str) -> DataFrame:
    """The fact table without its partition columns."""
    parts = {"ts_date": T.DateType(), "batch_id": T.StringType()}
    return read_written(spark, table_path, MEASUREMENTS, parts).select(*MEASUREMENT_COLUMNS)


def write_by_batch(df: DataFrame, path: str, batch_id: int | str) -> None:
    """Write a batch's rows into their own partition, replacing an earlier attempt."""
    (df.withColumn("batch_id", F.lit(str(batch_id))).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))


def write_line_protocol(lines: DataFrame, path: str) -> None:
    """Line-protocol text files, one line per point, ready for a bulk load."""
    lines.select("line").write.mode("overwrite").text(path)


def export_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                mode: str = "append") -> None:
    """Deliver rows to an external SQL database in multi-row batches over a few connections."""
    props = {"batchsize": str(JDBC_BATCH_ROWS), "numPartitions": str(JDBC_CONNECTIONS)}
    props.update(properties or {})
    df.write.mode(mode).jdbc(url, table, properties=props)
