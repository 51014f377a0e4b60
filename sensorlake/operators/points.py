"""Time-series points and their line-protocol text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measurement name of every point.
MEASUREMENT = "ruuvi"
# Point tag -> reading column, in line order.
TAGS = [("device", "device_id"), ("device_name", "device_name"), ("gateway", "gateway_id"),
        ("gateway_name", "gateway_name")]
# Point field -> reading column. The data format is never a field.
FIELDS = [("temperature", "temperature"), ("humidity", "humidity"), ("pressure", "pressure"),
          ("accX", "acceleration_x"), ("accY", "acceleration_y"), ("accZ", "acceleration_z"),
          ("batteryVoltage", "battery_voltage"), ("txPower", "tx_power"),
          ("movementCounter", "movement_counter"),
          ("measurementSequenceNumber", "measurement_sequence_number"), ("rssi", "rssi")]


def timeseries_points(readings: DataFrame) -> DataFrame:
    """One point per reading with a time and at least one present field."""
    tags = F.create_map(*[x for tag, c in TAGS for x in (F.lit(tag), F.col(c))])
    fields = F.map_filter(
        F.create_map(*[x for name, c in FIELDS for x in (F.lit(name), F.col(c).cast("double"))]),
        lambda k, v: v.isNotNull())
    return (readings.filter(F.col("ts").isNotNull())
            .select("msg_id", F.lit(MEASUREMENT).alias("measurement"), tags.alias("tags"),
                    fields.alias("fields"), F.unix_millis("ts").alias("time_ms"))
            .filter(F.size("fields") > 0))


def timeseries_points_long(points: DataFrame) -> DataFrame:
    """One row per point and present field."""
    return points.select("msg_id", F.col("tags")["device"].alias("device"),
                         F.col("tags")["gateway"].alias("gateway"),
                         F.explode("fields").alias("field", "value"), "time_ms")


def escape_tag(value: Column) -> Column:
    """Backslash before each comma, equals sign and space of a tag value."""
    return F.regexp_replace(value, "([,= ])", r"\\$1")


def plain_double(d: Column) -> Column:
    """Shortest round-trip digits of a double as a plain decimal, '.0' on whole numbers."""
    s = d.cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pattern, 1)
    digits = F.concat(F.regexp_extract(s, pattern, 2),
                      F.regexp_replace(F.regexp_extract(s, pattern, 3), "0+$", ""))
    exp = F.regexp_extract(s, pattern, 4).try_cast("int")
    n = F.length(digits)
    int_len = exp + 1
    positive = F.when(
        n <= int_len,
        F.concat(digits, F.repeat(F.lit("0"), int_len - n), F.lit(".0")),
    ).otherwise(F.concat(F.substr(digits, F.lit(1), int_len), F.lit("."),
                         F.substr(digits, int_len + 1, n - int_len)))
    negative = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.concat(sign, F.when(exp >= 0, positive).otherwise(negative))
    return F.when(s.contains("E"), plain).otherwise(s)


def line_protocol(points: DataFrame) -> DataFrame:
    """One line per point: measurement, tags, sorted fields, millisecond time."""
    tag_parts = [F.when(F.col("tags")[tag] != "", F.concat(F.lit(f",{tag}="), escape_tag(F.col("tags")[tag])))
                 .otherwise(F.lit("")) for tag, _ in TAGS]
    entries = F.array_sort(F.map_entries("fields"))
    field_text = F.array_join(
        F.transform(entries, lambda e: F.concat(e["key"], F.lit("="), plain_double(e["value"]))), ",")
    line = F.concat(F.col("measurement"), *tag_parts, F.lit(" "), field_text, F.lit(" "),
                    F.col("time_ms").cast("string"))
    return points.select("msg_id", line.alias("line"))
