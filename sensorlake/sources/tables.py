"""Reading stored tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorlake import schemas
from sensorlake.session import use_utc

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "gateway_messages": schemas.MESSAGES,
    "tag_names": schemas.NAME_MAP,
    "gateway_names": schemas.NAME_MAP,
    "known_devices": schemas.DEVICES,
    "hourly_archive": schemas.HOURLY,
    "gateway_configs": schemas.CONFIG_DOCUMENTS,
    "config_requests": schemas.CONFIG_REQUESTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table_path(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parquet read with a declared schema; no inference, so column pruning and pushdown apply."""
    use_utc(spark)
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One of the named tables stored as ``<base_dir>/<name>.parquet``."""
    return read_table_path(spark, table_path(base_dir, name), TABLE_SCHEMAS[name])


def read_written(spark: SparkSession, path: str, schema: T.StructType,
                 partitions: dict[str, T.DataType] | None = None) -> DataFrame:
    """Reads back a table this package wrote, with its known schema.

    A partitioned write of no rows leaves no files, so the schema cannot be
    inferred; declaring it returns an empty table instead of failing.
    """
    fields = list(schema.fields) + [T.StructField(n, t) for n, t in (partitions or {}).items()]
    return spark.read.schema(T.StructType(fields)).parquet(path)
