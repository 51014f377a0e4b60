"""Device registry: one row per (tag, gateway) pair, keyed by a deterministic hash."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.mac import device_key

REGISTRY_COLUMNS = ["id", "device_id", "device_name", "gateway_id", "gateway_name",
                    "first_seen", "last_seen"]


def stored_readings(accepted: DataFrame) -> DataFrame:
    """Readings that passed storage conformance, with their device key."""
    if "device_fk" in accepted.columns:
        return accepted
    return accepted.withColumn("device_fk", device_key(F.col("device_id"), F.col("gateway_id")))


def pair_activity(stored: DataFrame) -> DataFrame:
    """Per device key: first spelling, newest names and the arrival span.

    A plain hash aggregate with map-side partial aggregation, so a device that
    sends a large share of all messages is combined inside each task first.
    """
    order = F.struct("received_at", "msg_id")
    return stored.groupBy("device_fk").agg(
        F.min_by(F.struct("device_id", "gateway_id"), order).alias("first_ids"),
        F.min(order).alias("first_key"),
        F.max_by(F.struct("device_name", "gateway_name"), order).alias("newest_names"),
        F.max(order).alias("newest_key"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )


def merge_activity(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Combines two activity tables as if their readings had been aggregated together.

    Every field is a min or max keyed by (received_at, msg_id), so batches can be
    folded in any order and a stream ends with the batch job's registry.
    """
    both = earlier.unionByName(later)
    return both.groupBy("device_fk").agg(
        F.min_by("first_ids", "first_key").alias("first_ids"),
        F.min("first_key").alias("first_key"),
        F.max_by("newest_names", "newest_key").alias("newest_names"),
        F.max("newest_key").alias("newest_key"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def upsert_registry(known: DataFrame, activity: DataFrame) -> DataFrame:
    """Registry after the upsert: new pairs inserted, names and last_seen refreshed."""
    k = known.alias("k")
    a = activity.alias("a")
    joined = k.join(a, F.col("k.id") == F.col("a.device_fk"), "full_outer")
    stored = F.col("k.id").isNotNull()
    seen = F.col("a.device_fk").isNotNull()
    return joined.select(
        F.coalesce("k.id", "a.device_fk").alias("id"),
        F.when(stored, F.col("k.device_id")).otherwise(F.col("a.first_ids.device_id")).alias("device_id"),
        F.when(seen, F.col("a.newest_names.device_name")).otherwise(F.col("k.device_name")).alias("device_name"),
        F.when(stored, F.col("k.gateway_id")).otherwise(F.col("a.first_ids.gateway_id")).alias("gateway_id"),
        F.when(seen, F.col("a.newest_names.gateway_name")).otherwise(F.col("k.gateway_name")).alias("gateway_name"),
        F.when(stored, F.col("k.first_seen")).otherwise(F.col("a.first_received")).alias("first_seen"),
        F.when(stored & seen, F.greatest("k.last_seen", "a.last_received"))
        .when(stored, F.col("k.last_seen")).otherwise(F.col("a.last_received")).alias("last_seen"),
    )


def device_registry(known: DataFrame, accepted: DataFrame) -> DataFrame:
    """Registry after upserting the pairs of the accepted readings into ``known``."""
    return upsert_registry(known, pair_activity(stored_readings(accepted)))


def device_keys(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Device key of every reading and whether the registry holds it."""
    ids = registry.select(F.col("id").alias("device_fk"), F.lit(True).alias("_registered"))
    return (readings.select("msg_id", device_key(F.col("device_id"), F.col("gateway_id")).alias("device_fk"))
            .join(ids, "device_fk", "left")
            .select("msg_id", "device_fk", F.coalesce("_registered", F.lit(False)).alias("registered")))


def device_orphans(accepted: DataFrame, known: DataFrame) -> DataFrame:
    """Device keys with measurements but no row in the stored registry."""
    per_device = (stored_readings(accepted).groupBy("device_fk")
                  .agg(F.min(F.upper("device_id")).alias("device_id"),
                       F.min(F.upper("gateway_id")).alias("gateway_id"),
                       F.count(F.lit(1)).alias("measurements")))
    return (per_device.join(known.select(F.col("id").alias("device_fk")), "device_fk", "left_anti")
            .select("device_fk", "device_id", "gateway_id", "measurements"))
