"""Canonical readings: identity from the topic, names, event time and raw metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.mac import normalize_mac, reduce_topic_mac
from sensorlake.operators.messages import with_event_time

# Constant provider label carried on every reading.
PROVIDER_ID = "ruuvi-gateway"
# Payload key -> reading column, for the numeric metrics.
METRIC_KEYS = [
    ("rssi", "rssi"), ("temperature", "temperature"), ("humidity", "humidity"),
    ("pressure", "pressure"), ("accelX", "acceleration_x"), ("accelY", "acceleration_y"),
    ("accelZ", "acceleration_z"), ("voltage", "battery_voltage"), ("txPower", "tx_power"),
    ("movementCounter", "movement_counter"),
    ("measurementSequenceNumber", "measurement_sequence_number"), ("dataFormat", "data_format"),
]
READING_COLUMNS = ["msg_id", "received_at", "coordinates", "device_id", "device_name", "gateway_id",
                   "gateway_name", "provider_id", "raw_data", "rssi", "ts", "temperature", "humidity",
                   "pressure", "acceleration_x", "acceleration_y", "acceleration_z", "battery_voltage",
                   "tx_power", "movement_counter", "measurement_sequence_number", "data_format"]


def exact_name_map(names: DataFrame) -> DataFrame:
    """``(mac, name)`` keyed by the MAC exactly as typed; the latest entry wins."""
    return names.groupBy("mac").agg(F.max_by("name", "position").alias("name"))


def normalized_name_map(names: DataFrame) -> DataFrame:
    """``(mac, name)`` keyed by the normalised MAC; empty keys dropped, the latest entry wins."""
    return (names.withColumn("mac", normalize_mac(F.col("mac")))
            .filter(F.col("mac") != "")
            .groupBy("mac").agg(F.max_by("name", "position").alias("name")))


def add_names(df: DataFrame, tag_names: DataFrame, gateway_names: DataFrame,
              normalized: bool = False) -> DataFrame:
    """Adds ``device_name`` and ``gateway_name``, falling back to the MAC itself.

    Spark broadcasts the name maps where their size allows it.
    """
    build = normalized_name_map if normalized else exact_name_map
    tags = build(tag_names).withColumnRenamed("mac", "_tag_key").withColumnRenamed("name", "_tag_name")
    gws = build(gateway_names).withColumnRenamed("mac", "_gw_key").withColumnRenamed("name", "_gw_name")
    tag_key = normalize_mac(F.col("device_id")) if normalized else F.col("device_id")
    gw_key = normalize_mac(F.col("gateway_id")) if normalized else F.col("gateway_id")
    out = (df.withColumn("_tk", tag_key).withColumn("_gk", gw_key)
           .join(tags, F.col("_tk") == F.col("_tag_key"), "left")
           .join(gws, F.col("_gk") == F.col("_gw_key"), "left"))
    return (out.withColumn("device_name", F.coalesce("_tag_name", "device_id"))
            .withColumn("gateway_name", F.coalesce("_gw_name", "gateway_id"))
            .drop("_tk", "_gk", "_tag_key", "_tag_name", "_gw_key", "_gw_name"))


def identified(classified: DataFrame, processed_only: bool = True) -> DataFrame:
    """Messages with ``device_id`` and ``gateway_id`` from the topic.

    With ``processed_only=False`` no row is filtered, and the identity columns are
    only meaningful where ``outcome`` is ``processed``. Filtering on the outcome
    later, on a stored table, keeps the parse expressions out of pushed-down filters.
    """
    seg = F.split("topic", "/")
    rows = classified.filter(F.col("outcome") == "processed") if processed_only else classified
    return (rows.withColumn("gateway_id", reduce_topic_mac(F.get(seg, 1)))
            .withColumn("device_id", reduce_topic_mac(F.get(seg, 2))))


def readings(classified: DataFrame, tag_names: DataFrame, gateway_names: DataFrame,
             offset_seconds: float = 0.0, normalized_names: bool = False,
             processed_only: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """One canonical reading per processed message; absent metrics stay NULL."""
    base = with_event_time(identified(classified, processed_only), offset_seconds)
    v = F.col("value")
    metrics = [F.try_variant_get(v, f"$.{key}", "double").alias(col) for key, col in METRIC_KEYS]
    projected = base.select(
        "msg_id", "received_at", "device_id", "gateway_id",
        F.coalesce(F.try_variant_get(v, "$.coords", "string"), F.lit("")).alias("coordinates"),
        F.lit(PROVIDER_ID).alias("provider_id"),
        F.coalesce(F.try_variant_get(v, "$.data", "string"), F.lit("")).alias("raw_data"),
        "ts",
        *metrics,
        *keep,
    )
    return add_names(projected, tag_names, gateway_names, normalized_names).select(*READING_COLUMNS, *keep)


def name_lookup(identities: DataFrame, tag_names: DataFrame, gateway_names: DataFrame,
                normalized: bool = False) -> DataFrame:
    """Names of each message's tag and gateway, given ``msg_id, device_id, gateway_id``."""
    base = identities.select("msg_id", "device_id", "gateway_id")
    return add_names(base, tag_names, gateway_names, normalized).select(
        "msg_id", "device_id", "device_name", "gateway_id", "gateway_name")
