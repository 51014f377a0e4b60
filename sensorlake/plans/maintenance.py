"""Scheduled maintenance: hourly rollup, raw purge and both retentions.

Tables are partitioned by UTC date. A step replaces or drops only the dates that
it changes; the files of all other dates stay as they are. One ``as_of`` applies
to every step.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators import maintenance as M
from sensorlake.operators.rollup import hourly_rollup_of, pending_rows
from sensorlake.plans.sinks import by_date
from sensorlake.schemas import HOURLY_KEY, MEASUREMENT_COLUMNS
from sensorlake.session import fresh_workspace
from sensorlake.sources.tables import read_written


def write_dated(df: DataFrame, path: str, ts_col: str) -> DataFrame:
    """Writes a table partitioned by the UTC date of ``ts_col`` and reads it back."""
    by_date(df, ts_col).write.mode("overwrite").partitionBy("ts_date").parquet(path)
    return read_written(df.sparkSession, path, df.schema, {"ts_date": T.DateType()}).drop("ts_date")


def create_dated_table(df: DataFrame, name: str, path: str, ts_col: str = "ts") -> None:
    """Stores ``df`` under ``path``, partitioned by UTC date, as the external table ``name``.

    An overwriting insert into the table replaces only the dates that it brings.
    """
    (by_date(df, ts_col).write.format("parquet").option("path", path).option("partitionOverwriteMode", "dynamic")
     .partitionBy("ts_date").saveAsTable(name))


@contextmanager
def dated_table(df: DataFrame, label: str, ts_col: str = "ts") -> Iterator[str]:
    """The name of a new dated table of ``df``; afterwards it leaves the catalogue, while its files stay."""
    spark, name = df.sparkSession, f"{label}_{uuid.uuid4().hex}"
    create_dated_table(df, name, f"{fresh_workspace(spark, label)}/{label}", ts_col)
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def dates(spark: SparkSession, name: str) -> list[str]:
    """Dates that a dated table holds, as text."""
    return sorted(r[0].removeprefix("ts_date=") for r in spark.sql(f"SHOW PARTITIONS {name}").collect())


def rows_of(spark: SparkSession, name: str) -> DataFrame:
    """Rows of a dated table, read from its folders, so they stay readable when it leaves the catalogue."""
    table = spark.table(name)
    place = spark.sql(f"DESCRIBE EXTENDED {name}").where("col_name = 'Location'").first()["data_type"]
    folders = [f"{place}/ts_date={d}" for d in dates(spark, name)]
    if not folders:
        return spark.createDataFrame([], table.drop("ts_date").schema)
    return spark.read.schema(table.schema).option("basePath", place).parquet(*folders).drop("ts_date")


def drop_dates(spark: SparkSession, name: str, gone: list[str]) -> None:
    """Takes dates out of the table. It is external, so their files stay until the store's own clean-up."""
    if gone:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS " + ", ".join(f"PARTITION (ts_date = DATE'{d}')" for d in gone))


def replace_dates(spark: SparkSession, name: str, left: DataFrame, changed: list[str]) -> None:
    """Makes ``left`` the content of the ``changed`` dates; those without a row leave the table."""
    # Stored first, as a table cannot be overwritten with rows that are still read from it.
    path = f"{fresh_workspace(spark, 'dates')}/rows"
    left.write.parquet(path)
    staged = spark.read.schema(left.schema).parquet(path)
    held = {r[0].isoformat() for r in staged.select("ts_date").distinct().collect()}
    if held:
        (staged.select(*spark.table(name).columns).hint("rebalance", F.col("ts_date"))
         .write.mode("overwrite").insertInto(name))
    drop_dates(spark, name, [d for d in changed if d not in held])


def delete_hours(spark: SparkSession, name: str, hours: DataFrame) -> None:
    """Deletes the raw rows of the device-hours in ``hours``, which should be a stored table."""
    changed = [r[0].isoformat() for r in hours.select(F.to_date("ts_hour")).distinct().collect()]
    if not changed:
        return
    rows = spark.table(name).where(F.col("ts_date").isin([dt.date.fromisoformat(d) for d in changed]))
    left = (rows.withColumn("ts_hour", F.date_trunc("hour", "ts"))
            .join(hours.select(*HOURLY_KEY), HOURLY_KEY, "left_anti").select(*rows.columns))
    replace_dates(spark, name, left, changed)


def expire_dates(spark: SparkSession, name: str, as_of: dt.datetime | str | None = None,
                 days: int = M.DEFAULT_RAW_RETENTION_DAYS, ts_col: str = "ts") -> None:
    """Retention on a dated table: rows older than ``days`` leave it.

    Whole dates go by dropping their partitions, without reading them. Only the
    date that the cutoff falls on is rewritten.
    """
    boundary = M.cutoff_time(as_of, days).date().isoformat()
    stored = dates(spark, name)
    if boundary in stored:
        left = spark.table(name).where((F.col("ts_date") == F.lit(boundary).cast("date")) & (F.col(ts_col) >= M.cutoff(as_of, days)))
        replace_dates(spark, name, left, [boundary])
    drop_dates(spark, name, [d for d in stored if d < boundary])


def count_expired(spark: SparkSession, name: str, as_of: dt.datetime | str | None, days: int, ts_col: str) -> int:
    """Rows that ``expire_dates`` will delete; later dates are not read."""
    last = F.lit(M.cutoff_time(as_of, days).date().isoformat()).cast("date")
    return spark.table(name).where((F.col("ts_date") <= last) & (F.col(ts_col) < M.cutoff(as_of, days))).count()


def maintenance_pass(spark: SparkSession, raw_table: str, hourly_table: str, as_of: dt.datetime | str | None = None,
                     downsample: bool = True, delete_raw: bool = True, retention: bool = True,
                     raw_days: int = M.DEFAULT_RAW_RETENTION_DAYS,
                     hourly_days: int = M.DEFAULT_HOURLY_RETENTION_DAYS) -> DataFrame:
    """Runs the enabled steps on two dated tables and returns ``(step, rows)`` for each step that ran.

    * ``hourly_incremental``  rows inserted into the hourly table
    * ``raw_purge``           raw rows deleted because this run rolled them up
    * ``raw_retention``       raw rows older than ``raw_days`` deleted (after the purge)
    * ``hourly_retention``    hourly rows older than ``hourly_days`` deleted (after the insert)

    A pass that stops between two steps can be run again: hours that the hourly
    table holds are never counted twice, and their raw rows stay as late ones.
    """
    steps: list[tuple[str, int]] = []
    if downsample:
        raw = spark.table(raw_table).select(*MEASUREMENT_COLUMNS)
        path = f"{fresh_workspace(spark, 'hourly')}/new"
        hourly_rollup_of(pending_rows(raw, spark.table(hourly_table), as_of)).write.parquet(path)
        new = spark.read.parquet(path)
        hours, rows = new.agg(F.count(F.lit(1)), F.coalesce(F.sum("sample_count"), F.lit(0))).first()
        by_date(new, "ts_hour").write.insertInto(hourly_table)
        steps.append(("hourly_incremental", hours))
        if delete_raw:
            delete_hours(spark, raw_table, new)
            steps.append(("raw_purge", rows))
    if retention:
        steps.append(("raw_retention", count_expired(spark, raw_table, as_of, raw_days, "ts")))
        expire_dates(spark, raw_table, as_of, raw_days)
        if downsample and hourly_days > 0:
            steps.append(("hourly_retention", count_expired(spark, hourly_table, as_of, hourly_days, "ts_hour")))
            expire_dates(spark, hourly_table, as_of, hourly_days, "ts_hour")
    return spark.createDataFrame(steps, "step string, rows bigint")
