"""Storage conformance: typed measurement rows and the quarantine of rejected rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.mac import device_key
from sensorlake.operators.messages import fence
from sensorlake.schemas import MEASUREMENT_COLUMNS

# Longest MAC and name the registry stores, in characters.
MAX_MAC_CHARS = 17
MAX_NAME_CHARS = 100

# Stored column: (scale to round to, inclusive range, Spark type).
COLUMN_LIMITS = {
    "rssi": (0, (-32768, 32767), "int"),
    "temperature": (4, (-999.9999, 999.9999), "decimal(7,4)"),
    "humidity": (4, (-999.9999, 999.9999), "decimal(7,4)"),
    "pressure": (0, (0, 4294967295), "bigint"),
    "acceleration_x": (4, (-999.9999, 999.9999), "decimal(7,4)"),
    "acceleration_y": (4, (-999.9999, 999.9999), "decimal(7,4)"),
    "acceleration_z": (4, (-999.9999, 999.9999), "decimal(7,4)"),
    "battery_voltage": (3, (-99.999, 99.999), "decimal(5,3)"),
    "tx_power": (0, (-128, 127), "int"),
    "movement_counter": (0, (0, 65535), "int"),
    "measurement_sequence_number": (0, (0, 16777215), "int"),
    "data_format": (0, (0, 255), "int"),
}


def _rounded(name: str) -> Column:
    scale = COLUMN_LIMITS[name][0]
    return F.round(F.col(name), scale)


def _in_range(name: str) -> Column:
    lo, hi = COLUMN_LIMITS[name][1]
    # Rounding is slow and can't take a value out of the range, so only values outside are rounded.
    value = F.col(name)
    return value.isNull() | value.between(F.lit(lo), F.lit(hi)) | _rounded(name).between(F.lit(lo), F.lit(hi))


def reject_reasons() -> Column:
    """Sorted reasons a reading cannot be stored; empty when it can."""
    checks = [
        ("missing_ts", F.col("ts").isNull()),
        ("bad_device_id", (F.col("device_id") == "") | (F.length("device_id") > MAX_MAC_CHARS)),
        ("bad_gateway_id", (F.col("gateway_id") == "") | (F.length("gateway_id") > MAX_MAC_CHARS)),
        ("long_name", (F.length("device_name") > MAX_NAME_CHARS) | (F.length("gateway_name") > MAX_NAME_CHARS)),
    ] + [(f"range:{name}", ~_in_range(name)) for name in COLUMN_LIMITS]
    return F.array_sort(F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(r))
                                                  for r, c in checks])))


def with_reasons(readings: DataFrame) -> DataFrame:
    return readings.withColumn("reasons", reject_reasons())


def measurement_row(readings_with_reasons: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed measurement columns plus ``reasons``; callers split on ``size(reasons)``."""
    safe = [F.when(_in_range(name), _rounded(name).cast(COLUMN_LIMITS[name][2]))
            for name in COLUMN_LIMITS]
    key = (F.col("device_fk") if "device_fk" in readings_with_reasons.columns
           else device_key(F.col("device_id"), F.col("gateway_id")))
    return readings_with_reasons.select(
        F.col("msg_id").alias("id"), "ts", key.alias("device_fk"),
        *[s.alias(n) for s, n in zip(safe, COLUMN_LIMITS)],
        "reasons", *keep,
    )


def accepted_readings(readings: DataFrame) -> DataFrame:
    """Readings that fit the storage limits, with their reading columns."""
    return with_reasons(readings).filter(F.size("reasons") == 0).drop("reasons")


def fitting_rows(readings: DataFrame, keep: tuple[str, ...] = (), columns: Sequence[str] = MEASUREMENT_COLUMNS) -> DataFrame:
    """Measurement ``columns`` of the readings that fit the storage limits, with the reading columns ``keep`` added.

    All limits count, whichever columns are asked for. The fence keeps whatever the readings are computed from out of the filter,
    which would work it out anew for each limit.
    """
    rows = fence(measurement_row(with_reasons(readings), keep=keep).select(*columns, "reasons", *keep))
    return rows.filter(F.size("reasons") == 0).drop("reasons")


def storage_conform(readings: DataFrame) -> DataFrame:
    """Measurement rows of the readings that fit the storage limits."""
    return fitting_rows(readings).select(*MEASUREMENT_COLUMNS)


def ingest_rejects(classified: DataFrame, readings: DataFrame) -> DataFrame:
    """Quarantine: schema-invalid messages and readings that break storage limits."""
    schema_rejects = (classified.filter(F.col("outcome") == "invalid_schema")
                      .select("msg_id", F.lit("schema").alias("stage"), F.col("errors").alias("reasons")))
    storage_rejects = (with_reasons(readings).filter(F.size("reasons") > 0)
                       .select("msg_id", F.lit("storage").alias("stage"), "reasons"))
    return schema_rejects.unionByName(storage_rejects)
