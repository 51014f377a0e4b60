"""Reports on how sensors' batteries and gateways' clocks behave over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions import climate as C
from sensorlake.functions.mac import normalize_mac
from sensorlake.functions.numeric import exact_avg, unscaled
from sensorlake.operators import conform, frames
from sensorlake.operators.readings import normalized_name_map

CLOCK_NOT_SET = "7 days"  # a reading further than this from its arrival counts when it arrived
WARM_LIMIT = 8.0  # °C that chilled food must not exceed
NEW_BATTERY_RISE = 0.2  # volts from one day to the next
EMPTY_BATTERY = 2.0  # volts
LEAST_SLOPE = 1e-7  # volts a day


def contact_time() -> Column:
    """A reading's event time, or its arrival where the clock was not set."""
    span = F.expr(f"INTERVAL {CLOCK_NOT_SET}")
    near = F.col("ts").between(F.col("received_at") - span, F.col("received_at") + span)
    return F.when(near, F.col("ts")).otherwise(F.col("received_at"))


def battery_trend(readings: DataFrame) -> DataFrame:
    """Average voltage and charge of every sensor and UTC day with a voltage, all its gateways together.

    Metrics missing in a reading are filled from its raw frame first, and rows
    that break storage limits are left out. The charge is the average of the
    readings' own percentages.
    """
    rows = conform.fitting_rows(frames.backfilled_readings(readings), keep=("device_id", "received_at")).where(
        F.col("battery_voltage").isNotNull())
    percentage = C.battery_percentage(F.col("battery_voltage")).cast("decimal(9,3)")
    return (rows.groupBy(normalize_mac(F.col("device_id")).alias("tag"),
                         F.to_date(contact_time()).alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("battery_voltage").alias("_v"), F.sum(percentage).alias("_p"))
            .select("tag", "day", "readings", (F.col("_v").cast("double") / F.col("readings")).alias("battery_voltage"),
                    (F.col("_p").cast("double") / F.col("readings")).alias("battery_percentage")))


def battery_forecast(trend: DataFrame) -> DataFrame:
    """When each sensor's battery will be empty, by a straight line through its days since the last new battery.

    ``trend`` comes from ``battery_trend``. ``days_left`` is null where the voltage
    does not fall, and ``volts_per_day`` with a single day.
    """
    days = Window.partitionBy("tag").orderBy("day")
    rise = F.round(F.col("battery_voltage") - F.lag("battery_voltage").over(days), 6)
    marked = trend.select("tag", "day", "battery_voltage", F.when(rise > NEW_BATTERY_RISE, F.col("day")).alias("changed"))
    sensor = Window.partitionBy("tag")
    own = marked.withColumns({"changed": F.max("changed").over(sensor), "last_day": F.max("day").over(sensor)}).where(
        F.col("changed").isNull() | (F.col("day") >= F.col("changed")))
    x = F.datediff("day", "last_day")
    line = own.groupBy("tag").agg(
        F.count(F.lit(1)).alias("days"), F.max("last_day").alias("last_day"), F.regr_slope("battery_voltage", x).alias("slope"),
        F.coalesce(F.regr_intercept("battery_voltage", x), F.max("battery_voltage")).alias("battery_voltage"))
    slope = F.when(F.abs("slope") < LEAST_SLOPE, 0.0).otherwise(F.col("slope"))
    left = F.when(F.col("battery_voltage") <= EMPTY_BATTERY, 0.0).when(
        F.col("volts_per_day") < 0, (F.col("battery_voltage") - EMPTY_BATTERY) / -F.col("volts_per_day"))
    return line.withColumn("volts_per_day", slope).select(
        "tag", "days", "last_day", "battery_voltage", "volts_per_day", left.alias("days_left"))


def clock_skew_report(readings: DataFrame) -> DataFrame:
    """Per gateway, how far event times lie from arrival times, in whole seconds.

    Counts all messages, those without an event time and those from before 1971,
    whose clocks count from boot. Percentiles are occurring values: the smallest
    that the given share of the gateway's skews doesn't exceed.
    """
    skew = F.floor((F.unix_micros("ts") - F.unix_micros("received_at")) / 1_000_000).cast("bigint")
    counted = (readings.groupBy(normalize_mac(F.col("gateway_id")).alias("gateway"), skew.alias("skew"))
               .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.year("ts") < 1971).alias("boot")))
    gateway = Window.partitionBy("gateway")
    timed = F.when(F.col("skew").isNotNull(), F.col("n"))
    ranked = counted.withColumns({"_up": F.sum(timed).over(gateway.orderBy("skew")), "_all": F.sum(timed).over(gateway)})

    def percentile(share: int):
        return F.min(F.when(F.col("_up") * 100 >= F.col("_all") * share, F.col("skew")))

    return ranked.groupBy("gateway").agg(
        F.sum("n").alias("messages"), F.sum(F.when(F.col("skew").isNull(), F.col("n")).otherwise(0)).alias("untimed"),
        F.sum("boot").alias("from_boot"), F.min("skew").alias("skew_min"), percentile(5).alias("skew_p05"),
        percentile(50).alias("skew_median"), percentile(95).alias("skew_p95"), F.max("skew").alias("skew_max"))


def cold_chain_report(hourly: DataFrame, registry: DataFrame, tag_names: DataFrame, limit: float = WARM_LIMIT) -> DataFrame:
    """Per sensor and UTC day: temperature range and average, hours recorded, and hours warmer than ``limit``.

    All gateways of a sensor count together. Hourly rows of devices outside the
    registry, or without a temperature, are left out. The average is weighted by
    the hours' sample counts, and null where those are all zero.
    """
    known = hourly.join(registry.select(F.col("id").alias("device_fk"), "device_id"), "device_fk").where(
        F.col("temperature").isNotNull() & F.col("temperature_min").isNotNull() & F.col("temperature_max").isNotNull())
    hours = known.groupBy(normalize_mac(F.col("device_id")).alias("tag"), "ts_hour").agg(
        F.min("temperature_min").alias("low"), F.max("temperature_max").alias("high"),
        F.sum(F.col("temperature") * F.col("sample_count")).alias("total"), F.sum("sample_count").alias("samples"))
    days = hours.groupBy("tag", F.to_date("ts_hour").alias("day")).agg(
        F.count(F.lit(1)).alias("hours_recorded"), F.count_if(F.col("high") > limit).alias("hours_above"),
        F.sum("total").alias("total"), F.sum("samples").alias("samples"),
        F.min("low").alias("temperature_min"), F.max("high").alias("temperature_max"))
    names = normalized_name_map(tag_names).select(F.col("mac").alias("tag"), "name")
    return days.join(names, "tag", "left").select(
        "tag", "day", F.coalesce("name", "tag").alias("name"), "hours_recorded", "hours_above",
        exact_avg(unscaled(F.col("total"), 4), F.col("samples"), 4, 4, "decimal(7,4)").alias("temperature"),
        "temperature_min", "temperature_max")


def sensor_timeline(readings: DataFrame) -> DataFrame:
    """One row per measurement of a sensor, however many gateways heard it and however often it was delivered.

    Readings with equal metrics and sequence number are copies of one measurement;
    without a sequence number, their times must be equal too. Metrics missing in a
    reading are filled from its raw frame first. Time, gateway and signal come from
    the copy with the strongest signal, the one of smallest id among equals.
    """
    rows = conform.fitting_rows(frames.backfilled_readings(readings), keep=("device_id", "gateway_id"))
    gateway = normalize_mac(F.col("gateway_id"))
    moment = F.when(F.col("measurement_sequence_number").isNull(), F.col("ts"))
    merged = rows.groupBy(normalize_mac(F.col("device_id")).alias("tag"), moment.alias("moment"), *frames.METRICS).agg(
        F.max_by(F.struct("id", "ts", gateway.alias("gateway"), "rssi"), F.struct("rssi", -F.col("id"))).alias("best"),
        F.count_distinct(gateway).alias("gateways"), F.count(F.lit(1)).alias("copies"))
    return merged.select(F.col("best.id").alias("msg_id"), "tag", "best.ts", "best.gateway", "best.rssi", "gateways", "copies",
                         *frames.METRICS)
