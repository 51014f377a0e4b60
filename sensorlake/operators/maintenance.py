"""Hourly-table and raw-table maintenance as DataFrame transformations.

Each function returns the table as it is after the step; the jobs in
``sensorlake.plans.maintenance`` write those results as new table versions.
Every step takes an explicit ``as_of`` so a pass can be replayed and checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.rollup import DEFAULT_AS_OF, hour_start, hourly_rollup_of, pending_rows
from sensorlake.schemas import HOURLY_COLUMNS, HOURLY_KEY, MEASUREMENT_COLUMNS

DEFAULT_RAW_RETENTION_DAYS = 730
DEFAULT_HOURLY_RETENTION_DAYS = 1095
DEFAULT_MAX_DELETE_ROWS = 5000
# Value columns the stored upsert never refreshes on a key clash.
UPSERT_KEEPS = ["movement_counter_delta", "absolute_humidity", "absolute_humidity_min",
                "absolute_humidity_max"]


def _as_of(as_of: dt.datetime | str | None) -> dt.datetime:
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.timezone.utc)


def cutoff_time(as_of: dt.datetime | str | None, days: int) -> dt.datetime:
    return _as_of(as_of).astimezone(dt.timezone.utc) - dt.timedelta(days=days)


def cutoff(as_of: dt.datetime | str | None, days: int):
    return F.lit(cutoff_time(as_of, days)).cast("timestamp")


def hourly_incremental_rows(hourly: DataFrame, measurements: DataFrame,
                            as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rollups of the closed device-hours that the hourly table does not hold yet."""
    return hourly_rollup_of(pending_rows(measurements, hourly, as_of))


def hourly_incremental(hourly: DataFrame, measurements: DataFrame,
                       as_of: dt.datetime | str | None = None) -> DataFrame:
    """The hourly table with the new device-hours added; stored rows stay as they are."""
    return hourly.select(*HOURLY_COLUMNS).unionByName(hourly_incremental_rows(hourly, measurements, as_of))


def _merge(hourly: DataFrame, fresh: DataFrame, keep: list[str]) -> DataFrame:
    old = hourly.select(*HOURLY_COLUMNS).alias("o")
    new = fresh.select(*HOURLY_COLUMNS).alias("n")
    joined = old.join(new, [F.col(f"o.{k}") == F.col(f"n.{k}") for k in HOURLY_KEY], "full_outer")
    both = F.col("o.device_fk").isNotNull() & F.col("n.device_fk").isNotNull()
    only_new = F.col("o.device_fk").isNull()

    def pick(c: str):
        if c in HOURLY_KEY:
            return F.coalesce(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c)
        if c == "id" or c in keep:
            return F.when(only_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)
        return F.when(both | only_new, F.col(f"n.{c}")).otherwise(F.col(f"o.{c}")).alias(c)

    return joined.select(*[pick(c) for c in HOURLY_COLUMNS])


def affected_dates(fresh: DataFrame) -> DataFrame:
    """UTC dates that a recomputed rollup touches."""
    return fresh.select(F.to_date("ts_hour").alias("ts_date")).distinct()


def merge_affected(hourly: DataFrame, fresh: DataFrame, keep: list[str]) -> DataFrame:
    """Merged rows of only the dates the rollup touches, ready to replace those date partitions.

    Hours on other dates are neither read into the join nor rewritten. ``fresh``
    is used twice, so it should be a stored table.
    """
    dates = affected_dates(fresh)
    stored = hourly.withColumn("ts_date", F.to_date("ts_hour")).join(dates, "ts_date", "left_semi").drop("ts_date")
    return _merge(stored, fresh, keep)


def hourly_upsert(hourly: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows refreshed from a recomputed rollup, except id and the four never-updated columns."""
    return _merge(hourly, fresh, UPSERT_KEEPS)


def hourly_refresh_all(hourly: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored rows refreshed from a recomputed rollup in every value column; id is kept."""
    return _merge(hourly, fresh, [])


def with_rollup_state(measurements: DataFrame, hourly: DataFrame,
                      as_of: dt.datetime | str | None = None) -> DataFrame:
    """Adds ``ts_hour`` and ``state`` to raw rows.

    ``open``: the hour still runs. ``late``: the hourly table held the device-hour
    already, so no rollup counts the row. ``pending``: the next rollup counts it.
    """
    stored = hourly.select(*HOURLY_KEY).withColumn("_stored", F.lit(True))
    rows = measurements.withColumn("ts_hour", F.date_trunc("hour", "ts")).join(stored, HOURLY_KEY, "left")
    state = F.when(F.col("ts") >= hour_start(as_of), "open").when(F.col("_stored"), "late").otherwise("pending")
    return rows.select(*MEASUREMENT_COLUMNS, "ts_hour", state.alias("state"))


def raw_purge(measurements: DataFrame, hourly: DataFrame,
              as_of: dt.datetime | str | None = None) -> DataFrame:
    """Raw rows left after deleting those the incremental rollup counts.

    Late rows of device-hours that were already stored survive, because no
    rollup has counted them.
    """
    return with_rollup_state(measurements, hourly, as_of).filter("state <> 'pending'").select(*MEASUREMENT_COLUMNS)


def raw_purge_by_hour(measurements: DataFrame, hourly: DataFrame,
                      as_of: dt.datetime | str | None = None) -> DataFrame:
    """Raw rows left after deleting closed hours present in the hourly table for any device.

    The stored hours are few, 24 for each day that the table spans.
    """
    hours = hourly.select("ts_hour").distinct().withColumn("_stored", F.lit(True))
    rows = measurements.withColumn("ts_hour", F.date_trunc("hour", "ts"))
    kept = rows.join(hours, "ts_hour", "left").filter(
        (F.col("ts") >= hour_start(as_of)) | F.col("_stored").isNull())
    return kept.select(*MEASUREMENT_COLUMNS)


def raw_retention(measurements: DataFrame, as_of: dt.datetime | str | None = None,
                  days: int = DEFAULT_RAW_RETENTION_DAYS) -> DataFrame:
    """Raw rows at or after ``as_of - days``."""
    return measurements.filter(F.col("ts") >= cutoff(as_of, days))


def raw_retention_capped(measurements: DataFrame, as_of: dt.datetime | str | None = None,
                         days: int = DEFAULT_RAW_RETENTION_DAYS,
                         max_rows: int = DEFAULT_MAX_DELETE_ROWS) -> DataFrame:
    """Raw retention deleting at most ``max_rows`` expired rows, oldest first by (ts, id).

    Only the boundary of the deletion is computed: a distributed top-``max_rows``
    of the expired rows gives the last deleted (ts, id) and how many of its
    copies go. Everything else is a plain filter; only the copies of that one
    message are numbered.
    """
    expired = F.col("ts") < cutoff(as_of, days)
    top = (measurements.filter(expired).select("ts", "id")
           .orderBy("ts", "id").limit(max_rows))
    boundary = top.groupBy().agg(F.max(F.struct("ts", "id")).alias("b"), F.count(F.lit(1)).alias("n")).first()
    if boundary is None or boundary["n"] == 0:
        return measurements
    b_ts, b_id = boundary["b"]["ts"], boundary["b"]["id"]
    taken_at_boundary = top.filter((F.col("ts") == F.lit(b_ts)) & (F.col("id") == F.lit(b_id))).count()
    before = (F.col("ts") < F.lit(b_ts)) | ((F.col("ts") == F.lit(b_ts)) & (F.col("id") < F.lit(b_id)))
    at = (F.col("ts") == F.lit(b_ts)) & (F.col("id") == F.lit(b_id))
    rest = measurements.filter(~(expired & (before | at)))
    copies = (measurements.filter(expired & at)
              .withColumn("_copy", F.row_number().over(Window.partitionBy("ts", "id").orderBy("id")))
              .filter(F.col("_copy") > taken_at_boundary).drop("_copy"))
    return rest.unionByName(copies)


def hourly_retention(hourly: DataFrame, as_of: dt.datetime | str | None = None,
                     days: int = DEFAULT_HOURLY_RETENTION_DAYS) -> DataFrame:
    """Hourly rows at or after ``as_of - days``; zero or fewer days keeps everything."""
    if days <= 0:
        return hourly
    return hourly.filter(F.col("ts_hour") >= cutoff(as_of, days))
