"""The calculated views: measurements with registry labels and derived metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import climate as C
from sensorlake.schemas import HOURLY_COLUMNS, MEASUREMENT_COLUMNS

LABEL_COLUMNS = ["device_id", "device_name", "gateway_id", "gateway_name"]
VALUE_COLUMNS = MEASUREMENT_COLUMNS[3:]
DERIVED_COLUMNS = [
    "equilibrium_vapor_pressure", "pressure_hectopascals", "pressure_millimeters_of_mercury",
    "pressure_inches_of_mercury", "vapor_pressure_deficit", "temperature_fahrenheit",
    "temperature_kelvin", "dew_point", "frost_point", "absolute_humidity", "air_density",
    "acceleration_total", "acceleration_angle_x", "acceleration_angle_y", "acceleration_angle_z",
    "battery_percentage",
]
CALCULATED_COLUMNS = ["id", "ts", "device_fk"] + LABEL_COLUMNS + VALUE_COLUMNS + DERIVED_COLUMNS


def derived_metrics() -> list[Column]:
    """The sixteen derived columns over stored measurement columns, in view order."""
    t, h, p = F.col("temperature"), F.col("humidity"), F.col("pressure")
    x, y, z = F.col("acceleration_x"), F.col("acceleration_y"), F.col("acceleration_z")
    return [
        C.vapor_pressure(t).alias("equilibrium_vapor_pressure"),
        C.pressure_in(p, C.PA_PER_HPA).alias("pressure_hectopascals"),
        C.pressure_in(p, C.PA_PER_MMHG).alias("pressure_millimeters_of_mercury"),
        C.pressure_in(p, C.PA_PER_INHG).alias("pressure_inches_of_mercury"),
        C.vapor_pressure_deficit(t, h).alias("vapor_pressure_deficit"),
        C.temperature_fahrenheit(t).alias("temperature_fahrenheit"),
        C.temperature_kelvin(t).alias("temperature_kelvin"),
        C.dew_point(t, h).alias("dew_point"),
        C.frost_point(t, h).alias("frost_point"),
        C.absolute_humidity(t, h).alias("absolute_humidity"),
        C.air_density(t, h, p).alias("air_density"),
        C.acceleration_total(x, y, z).alias("acceleration_total"),
        C.acceleration_angle(x, x, y, z).alias("acceleration_angle_x"),
        C.acceleration_angle(y, x, y, z).alias("acceleration_angle_y"),
        C.acceleration_angle(z, x, y, z).alias("acceleration_angle_z"),
        C.battery_percentage(F.col("battery_voltage")).alias("battery_percentage"),
    ]


def with_derived(measurements: DataFrame) -> DataFrame:
    """Measurement columns followed by the derived metrics (no registry join)."""
    return measurements.select(*MEASUREMENT_COLUMNS, *derived_metrics())


def registry_labels(registry: DataFrame) -> DataFrame:
    """``(device_fk, labels)`` of the registry."""
    return registry.select(F.col("id").alias("device_fk"), *LABEL_COLUMNS)


def measurements_calculated(measurements: DataFrame, registry: DataFrame) -> DataFrame:
    """Inner join of measurements and registry plus every derived metric."""
    joined = measurements.join(registry_labels(registry), "device_fk", "inner")
    return joined.select("id", "ts", "device_fk", *LABEL_COLUMNS, *VALUE_COLUMNS, *derived_metrics())


def device_latest_ts(measurements: DataFrame) -> DataFrame:
    """Newest timestamp per device key."""
    return measurements.groupBy("device_fk").agg(F.max("ts").alias("max_ts"))


def latest_measurements(measurements: DataFrame, registry: DataFrame) -> DataFrame:
    """Calculated rows at each device's newest timestamp, matched on the tag MAC as the stored view does.

    A tag heard by several gateways can therefore return another gateway's row,
    or one row several times. The newest-timestamp table has one row per device
    and is joined on (tag, ts), which spreads even the busiest tag across tasks.
    Metrics are computed for the rows that remain.
    """
    labels = registry_labels(registry)
    latest = (device_latest_ts(measurements).join(labels.select("device_fk", "device_id"), "device_fk")
              .select(F.upper("device_id").alias("_tag"), F.col("max_ts").alias("ts")))
    keyed = measurements.join(labels, "device_fk").withColumn("_tag", F.upper("device_id"))
    return keyed.join(latest, ["_tag", "ts"]).select(
        "id", "ts", "device_fk", *LABEL_COLUMNS, *VALUE_COLUMNS, *derived_metrics())


def latest_per_device(measurements: DataFrame, registry: DataFrame) -> DataFrame:
    """Calculated rows at the newest timestamp of their own device key; ties all kept."""
    latest = device_latest_ts(measurements).withColumnRenamed("max_ts", "ts")
    return measurements_calculated(measurements.join(latest, ["device_fk", "ts"]), registry)


def hourly_calculated(hourly: DataFrame, registry: DataFrame) -> DataFrame:
    """Hourly rows labelled with the device's MACs and names."""
    return (hourly.join(registry_labels(registry), "device_fk", "inner")
            .select(*HOURLY_COLUMNS, *LABEL_COLUMNS))
