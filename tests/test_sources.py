"""Configuration directories and broker-frame adaptation."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from sensorlake.sources.messages import from_broker_frames


def test_broker_frames_map_to_log(spark):
    ts = dt.datetime(2025, 6, 2, 1, 2, 3)
    frames = spark.createDataFrame([(b"ruuvi/GW/TAG", b'{"rssi":-60}', "telemetry", 2, 7, ts)],
                                   "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    row = from_broker_frames(frames).first()
    assert (row.msg_id, row.topic, bytes(row.payload), row.received_at) == ((2 << 40) + 7, "ruuvi/GW/TAG",
                                                                         b'{"rssi":-60}', ts)
