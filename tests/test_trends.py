"""Battery and clock reports on made-up readings, and their sums over the stored log."""

from __future__ import annotations

import collections
import math

from pyspark.sql import functions as F

from sensorlake.operators.trends import clock_skew_report
from sensorlake.plans import queries as Q


def test_skew_percentiles_are_occurring_values(spark):
    rows = [("aa:0b", s) for s in (-9, -1, 0, 2)] + [("AA0B", None), ("cc", None)]
    readings = spark.createDataFrame(rows, "gateway_id string, skew int").select(
        "gateway_id", F.timestamp_seconds(F.lit(1_749_000_000)).alias("received_at"),
        F.timestamp_seconds(F.lit(1_749_000_000) + F.col("skew")).alias("ts"))
    found = {r.gateway: tuple(r)[1:] for r in clock_skew_report(readings).collect()}
    assert found == {"AA0B": (5, 1, 0, -9, -9, -1, 2, 2), "CC": (1, 1, 0, None, None, None, None, None)}


def test_skews_of_the_log(spark, small):
    skews, messages = collections.defaultdict(list), collections.Counter()
    for r in Q.readings(spark, small).select("gateway_id", F.unix_micros("ts").alias("t"), F.unix_micros("received_at").alias("a")).collect():
        gateway = "".join(c for c in r.gateway_id.upper() if c in "0123456789ABCDEF")
        messages[gateway] += 1
        if r.t is not None:
            skews[gateway].append((r.t - r.a) // 1_000_000)
    for r in Q.clock_skew_report(spark, small).collect():
        own = sorted(skews[r.gateway])
        assert r.messages == messages.pop(r.gateway) and r.untimed == r.messages - len(own)
        assert (r.skew_p05, r.skew_median, r.skew_p95) == tuple(own[math.ceil(len(own) * p / 100) - 1] for p in (5, 50, 95))
    assert not messages


def test_battery_days(spark, small):
    rows = Q.battery_trend(spark, small).collect()
    assert len({(r.tag, r.day) for r in rows}) == len(rows) > 0
    assert all(1.5 < r.battery_voltage < 4 and 0 <= r.battery_percentage <= 100 for r in rows)
    assert sum(r.readings for r in rows) >= Q.storage_conform(spark, small).where("battery_voltage IS NOT NULL").count()
