"""Declared schemas of the stored tables. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

MESSAGES = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("payload", T.BinaryType()),
    T.StructField("received_at", T.TimestampType()),
])

NAME_MAP = T.StructType([
    T.StructField("mac", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("position", T.IntegerType()),
])

DEVICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("device_name", T.StringType()),
    T.StructField("gateway_id", T.StringType()),
    T.StructField("gateway_name", T.StringType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
])

MEASUREMENTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("device_fk", T.LongType()),
    T.StructField("rssi", T.IntegerType()),
    T.StructField("temperature", T.DecimalType(7, 4)),
    T.StructField("humidity", T.DecimalType(7, 4)),
    T.StructField("pressure", T.LongType()),
    T.StructField("acceleration_x", T.DecimalType(7, 4)),
    T.StructField("acceleration_y", T.DecimalType(7, 4)),
    T.StructField("acceleration_z", T.DecimalType(7, 4)),
    T.StructField("battery_voltage", T.DecimalType(5, 3)),
    T.StructField("tx_power", T.IntegerType()),
    T.StructField("movement_counter", T.IntegerType()),
    T.StructField("measurement_sequence_number", T.IntegerType()),
    T.StructField("data_format", T.IntegerType()),
])
MEASUREMENT_COLUMNS = [f.name for f in MEASUREMENTS.fields]


def _triple(name: str, dtype: T.DataType) -> list[T.StructField]:
    return [T.StructField(name, dtype), T.StructField(f"{name}_min", dtype),
            T.StructField(f"{name}_max", dtype)]


HOURLY = T.StructType(
    [T.StructField("id", T.LongType()), T.StructField("ts_hour", T.TimestampType()),
     T.StructField("device_fk", T.LongType()), T.StructField("sample_count", T.LongType())]
    + _triple("rssi", T.DecimalType(6, 2))
    + _triple("temperature", T.DecimalType(7, 4))
    + _triple("humidity", T.DecimalType(7, 4))
    + _triple("pressure", T.DecimalType(10, 4))
    + _triple("acceleration_x", T.DecimalType(7, 4))
    + _triple("acceleration_y", T.DecimalType(7, 4))
    + _triple("acceleration_z", T.DecimalType(7, 4))
    + _triple("acceleration_total", T.DecimalType(7, 4))
    + [T.StructField("battery_voltage", T.DecimalType(5, 3)),
       T.StructField("movement_counter_delta", T.IntegerType())]
    + _triple("absolute_humidity", T.DecimalType(8, 4))
    + _triple("dew_point", T.DecimalType(7, 4))
    + _triple("frost_point", T.DecimalType(7, 4))
    + _triple("vapor_pressure_deficit", T.DecimalType(8, 5))
    + [T.StructField("battery_percentage", T.DecimalType(5, 2))]
)
HOURLY_COLUMNS = [f.name for f in HOURLY.fields]
HOURLY_KEY = ["device_fk", "ts_hour"]
# The value columns are everything after the key and id.
HOURLY_VALUE_COLUMNS = [c for c in HOURLY_COLUMNS if c not in ("id", "ts_hour", "device_fk")]

CONFIG_DOCUMENTS = T.StructType([
    T.StructField("config_key", T.StringType()),
    T.StructField("body", T.StringType()),
])

CONFIG_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("header_mac", T.StringType()),
    T.StructField("url_segment", T.StringType()),
])

READING_METRICS = [
    "rssi", "temperature", "humidity", "pressure", "acceleration_x", "acceleration_y",
    "acceleration_z", "battery_voltage", "tx_power", "movement_counter",
    "measurement_sequence_number", "data_format",
]
