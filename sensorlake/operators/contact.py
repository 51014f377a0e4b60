"""When gateways were offline and when sensors were not heard."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.json import strict_parse
from sensorlake.functions.mac import normalize_mac
from sensorlake.operators import conform
from sensorlake.operators.messages import fence, guard_label
from sensorlake.operators.readings import normalized_name_map
from sensorlake.operators.trends import contact_time

DEFAULT_SILENCE = "1 hour"
DEFAULT_SILENCE_AS_OF = dt.datetime(2025, 6, 9, tzinfo=dt.timezone.utc)


def seconds_between(start: Column, end: Column) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1e6)


def gateway_states(messages: DataFrame) -> DataFrame:
    """``online`` or ``offline`` of every readable gateway status message; others are set aside."""
    segments = F.split("topic", "/")
    text = F.col("payload").cast("string")
    status = messages.where((guard_label(F.col("topic"), F.col("payload")) == "gateway_status") & (F.size(segments) >= 3))
    parsed = status.select("msg_id", "received_at", normalize_mac(F.get(segments, 1)).alias("gateway"),
                           F.when(F.is_valid_utf8(text), strict_parse(text)).alias("p"))
    return fence(parsed.select("msg_id", "received_at", "gateway", F.try_variant_get("p.value", "$.state", "string").alias("state"))
                 ).where(F.col("state").isin("online", "offline"))


def gateway_outages(messages: DataFrame) -> DataFrame:
    """One row per outage: from a gateway's first ``offline`` message to its next ``online`` one.

    ``online_at`` and ``seconds`` are null while the outage lasts. Repeated states
    are dropped within each day first, so that a gateway's whole history is only
    ordered by its changes.
    """
    def changes(rows: DataFrame, *keys: str | Column) -> DataFrame:
        before = F.lag("state").over(Window.partitionBy(*keys).orderBy("received_at", "msg_id"))
        return rows.withColumn("_before", before).where(~F.col("state").eqNullSafe(F.col("_before"))).drop("_before")

    changed = changes(changes(gateway_states(messages), "gateway", F.to_date("received_at")), "gateway")
    then = F.lead("received_at").over(Window.partitionBy("gateway").orderBy("received_at", "msg_id"))
    return (changed.withColumn("online_at", then).where("state = 'offline'")
            .select("msg_id", "gateway", F.col("received_at").alias("offline_from"), "online_at",
                    seconds_between(F.col("received_at"), F.col("online_at")).alias("seconds")))


def device_silence(readings: DataFrame, known_devices: DataFrame, interval: str = DEFAULT_SILENCE,
                   as_of: dt.datetime = DEFAULT_SILENCE_AS_OF) -> DataFrame:
    """Stretches longer than ``interval`` in which no gateway heard a sensor.

    ``silent_until`` is null for a stretch that lasts until ``as_of``. Time is cut
    into slots as long as ``interval``. No silence fits between two contacts of one
    slot, so each slot is first reduced to its first and last contact, and only
    those are ordered over a sensor's whole history.
    """
    contacts = readings.select(normalize_mac(F.col("device_id")).alias("tag"), contact_time().alias("t")).union(
        known_devices.select(normalize_mac(F.col("device_id")), "last_seen"))
    length = F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {interval}"))
    moment = F.unix_micros("t")
    slots = contacts.groupBy("tag", (moment - F.pmod(moment, length)).alias("slot")).agg(
        F.min("t").alias("first"), F.max("t").alias("silent_from"))
    then = F.lead("first").over(Window.partitionBy("tag").orderBy("slot"))
    end = F.coalesce("silent_until", F.lit(as_of).cast("timestamp"))
    return (slots.withColumn("silent_until", then)
            .where(end > F.col("silent_from") + F.expr(f"INTERVAL {interval}"))
            .select("tag", "silent_from", "silent_until", seconds_between(F.col("silent_from"), end).alias("seconds")))


def sensor_locations(readings: DataFrame, gateway_names: DataFrame, slot: str = "15 minutes") -> DataFrame:
    """Stays of each sensor near a gateway, to follow sensors that travel with goods.

    In each ``slot`` of time a sensor is at the gateway that hears it loudest, the
    alphabetically first among equals. A stay lasts until another gateway takes
    over; slots without readings don't end it.
    """
    accepted = conform.fitting_rows(readings, keep=("device_id", "gateway_id", "received_at")).where(F.col("rssi").isNotNull())
    length = F.unix_micros(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {slot}"))
    moment, gateway = F.unix_micros(contact_time()), normalize_mac(F.col("gateway_id"))
    # One row per sensor and slot, so that a history is ordered by slots and not by readings.
    places = accepted.groupBy(normalize_mac(F.col("device_id")).alias("tag"), (moment - F.pmod(moment, length)).alias("slot")).agg(
        F.min_by(gateway, F.struct(-F.col("rssi"), gateway)).alias("gateway"))
    history = Window.partitionBy("tag").orderBy("slot")
    moves = (places.withColumns({"came_from": F.lag("gateway").over(history), "left": F.lag("slot").over(history),
                                 "latest": F.max("slot").over(Window.partitionBy("tag"))})
             .where(F.col("came_from").isNull() | (F.col("came_from") != F.col("gateway"))))
    stays = moves.select("tag", "gateway", F.timestamp_micros("slot").alias("arrived_at"),
                         F.timestamp_micros(F.coalesce(F.lead("left").over(history), "latest")).alias("last_at"),
                         F.timestamp_micros(F.lead("slot").over(history)).alias("moved_at"))
    names = normalized_name_map(gateway_names).select(F.col("mac").alias("gateway"), "name")
    return stays.join(names, "gateway", "left").select(
        "tag", "arrived_at", "last_at", "moved_at", "gateway", F.coalesce("name", "gateway").alias("gateway_name"))
