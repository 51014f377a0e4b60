"""Hourly rollup per device and floored hour, and the incremental bookkeeping around it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import climate as C
from sensorlake.functions.mac import hourly_key
from sensorlake.functions.numeric import exact_avg, round_decimal, unscaled
from sensorlake.schemas import HOURLY_COLUMNS, HOURLY_KEY

# Time the maintenance reports are replayed at unless told otherwise.
DEFAULT_AS_OF = dt.datetime(2025, 6, 9, 12, 0, 0, tzinfo=dt.timezone.utc)

# Stored decimal metrics: (input scale, stored type of the triple).
DECIMAL_TRIPLES = [
    ("rssi", 0, 2, "decimal(6,2)"),
    ("temperature", 4, 4, "decimal(7,4)"),
    ("humidity", 4, 4, "decimal(7,4)"),
    ("pressure", 0, 4, "decimal(10,4)"),
    ("acceleration_x", 4, 4, "decimal(7,4)"),
    ("acceleration_y", 4, 4, "decimal(7,4)"),
    ("acceleration_z", 4, 4, "decimal(7,4)"),
]
# Derived double metrics rounded to 4 decimals: (name, stored type of the triple).
DOUBLE_TRIPLES = [
    ("acceleration_total", "decimal(7,4)"),
    ("absolute_humidity", "decimal(8,4)"),
    ("dew_point", "decimal(7,4)"),
    ("frost_point", "decimal(7,4)"),
    ("vapor_pressure_deficit", "decimal(8,5)"),
]


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    if as_of is None:
        as_of = DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return F.lit(as_of.astimezone(dt.timezone.utc)).cast("timestamp")


def hour_start(as_of: dt.datetime | str | None) -> Column:
    return F.date_trunc("hour", as_of_literal(as_of))


def closed_hours(measurements: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Rows before the start of the as-of hour, with their ``ts_hour``."""
    return (measurements.filter(F.col("ts") < hour_start(as_of))
            .withColumn("ts_hour", F.date_trunc("hour", "ts")))


def rollup_inputs(measurements: DataFrame) -> DataFrame:
    """Per-row inputs of the rollup: stored values and derived doubles."""
    t, h = F.col("temperature"), F.col("humidity")
    x, y, z = F.col("acceleration_x"), F.col("acceleration_y"), F.col("acceleration_z")
    cols = [F.col(c) for c in ("device_fk", "ts_hour", "battery_voltage", "movement_counter", *[t[0] for t in DECIMAL_TRIPLES])]
    cols += [
        C.acceleration_total(x, y, z).alias("acceleration_total"),
        C.absolute_humidity(t, h).alias("absolute_humidity"),
        C.dew_point(t, h).alias("dew_point"),
        C.frost_point(t, h).alias("frost_point"),
        C.vapor_pressure_deficit(t, h).alias("vapor_pressure_deficit"),
        C.battery_percentage_unscaled(F.col("battery_voltage")).cast("bigint").alias("_u_battery_percentage"),
    ]
    return measurements.select(*cols)


def hourly_rollup_of(rows: DataFrame) -> DataFrame:
    """Aggregate rows that carry ``ts_hour`` into hourly rows (43 columns).

    ``ts_hour`` is the hour's start or, for streams, its event-time window.

    One hash aggregate keyed by (device_fk, ts_hour), with map-side partial
    aggregation; every statistic is a sum, count, min or max, so hot devices are
    combined inside each task before the shuffle.
    """
    inputs = rollup_inputs(rows)
    aggs = [F.count(F.lit(1)).alias("sample_count")]
    for name, _, _, _ in DECIMAL_TRIPLES:
        aggs += [F.sum(name).alias(f"_s_{name}"), F.count(name).alias(f"_n_{name}"),
                 F.min(name).alias(f"{name}_min"), F.max(name).alias(f"{name}_max")]
    aggs += [F.sum("battery_voltage").alias("_s_battery_voltage"),
             F.count("battery_voltage").alias("_n_battery_voltage"),
             (F.max("movement_counter") - F.min("movement_counter")).alias("movement_counter_delta"),
             F.sum("_u_battery_percentage").alias("_s_battery_percentage")]
    for name, _ in DOUBLE_TRIPLES:
        aggs += [F.avg(name).alias(f"_a_{name}"), F.min(name).alias(f"_lo_{name}"),
                 F.max(name).alias(f"_hi_{name}")]
    grouped = inputs.groupBy(*HOURLY_KEY).agg(*aggs)
    if isinstance(rows.schema["ts_hour"].dataType, T.StructType):
        grouped = grouped.withColumn("ts_hour", F.col("ts_hour.start"))

    out = {
        "id": hourly_key(F.col("device_fk"), F.col("ts_hour")),
        "ts_hour": F.col("ts_hour"),
        "device_fk": F.col("device_fk"),
        "sample_count": F.col("sample_count"),
    }
    for name, in_scale, out_scale, dtype in DECIMAL_TRIPLES:
        out[name] = exact_avg(unscaled(F.col(f"_s_{name}"), in_scale), F.col(f"_n_{name}"), in_scale, out_scale, dtype)
        out[f"{name}_min"] = F.col(f"{name}_min").cast(dtype)
        out[f"{name}_max"] = F.col(f"{name}_max").cast(dtype)
    for name, dtype in DOUBLE_TRIPLES:
        out[name] = round_decimal(F.col(f"_a_{name}"), 4, dtype)
        out[f"{name}_min"] = round_decimal(F.col(f"_lo_{name}"), 4, dtype)
        out[f"{name}_max"] = round_decimal(F.col(f"_hi_{name}"), 4, dtype)
    out["battery_voltage"] = exact_avg(unscaled(F.col("_s_battery_voltage"), 3), F.col("_n_battery_voltage"), 3, 3,
                                       "decimal(5,3)")
    out["movement_counter_delta"] = F.col("movement_counter_delta").cast("int")
    # Average percentage rounded to 3 decimals, then stored at 2.
    pct3 = exact_avg(F.col("_s_battery_percentage"), F.col("sample_count"), 3, 3, "decimal(12,3)")
    out["battery_percentage"] = F.round(pct3, 2).cast("decimal(5,2)")
    return grouped.select(*[out[c].alias(c) for c in HOURLY_COLUMNS])


def hourly_rollup(measurements: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Hourly rows of every closed hour of the measurements."""
    return hourly_rollup_of(closed_hours(measurements, as_of))


def movement_delta(measurements: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Movement counter change per device and closed hour, ignoring counter wrap."""
    return (closed_hours(measurements, as_of).groupBy(*HOURLY_KEY)
            .agg((F.max("movement_counter") - F.min("movement_counter")).cast("int")
                 .alias("movement_counter_delta")))


def _hourly_keys(hourly: DataFrame) -> DataFrame:
    return hourly.select(*HOURLY_KEY)


def pending_rows(measurements: DataFrame, hourly: DataFrame,
                 as_of: dt.datetime | str | None = None) -> DataFrame:
    """Closed-hour rows whose (device, hour) is not yet in the hourly table.

    An anti join on (device_fk, ts_hour): both keys hash together, so a busy
    device is spread over its many hours rather than landing in one task.
    """
    return closed_hours(measurements, as_of).join(_hourly_keys(hourly), HOURLY_KEY, "left_anti")


def late_rows(measurements: DataFrame, hourly: DataFrame,
              as_of: dt.datetime | str | None = None) -> DataFrame:
    """Closed-hour rows whose (device, hour) is already rolled up; the rollup never counts them."""
    return closed_hours(measurements, as_of).join(_hourly_keys(hourly), HOURLY_KEY, "left_semi")


def pending_hours(measurements: DataFrame, hourly: DataFrame,
                  as_of: dt.datetime | str | None = None) -> DataFrame:
    return pending_rows(measurements, hourly, as_of).select("id", "device_fk", "ts", "ts_hour")


def late_readings(measurements: DataFrame, hourly: DataFrame,
                  as_of: dt.datetime | str | None = None) -> DataFrame:
    return late_rows(measurements, hourly, as_of).select("id", "device_fk", "ts", "ts_hour")


def hourly_dew_point_range(hourly: DataFrame, registry: DataFrame) -> DataFrame:
    """Each sensor's hourly temperature range and average dew point, with names."""
    from sensorlake.operators.calculated import registry_labels
    return (hourly.join(registry_labels(registry), "device_fk", "inner")
            .select("device_fk", "ts_hour", "device_id", "device_name", "gateway_id", "gateway_name",
                    "temperature_min", "temperature_max", "dew_point"))
