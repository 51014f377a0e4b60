"""Format-5 frame decoding on the published example frames."""

from __future__ import annotations

import pytest

from sensorlake.operators.frames import frame_backfill, frame_decode

FRAME_A = "0201061BFF99040517F3216DB9630010FFF003E89DD60F6F9FDEC2770C314D"
FRAME_B = "0201061BFF99040515AE4C6DC6D7000CFFF803F4ADB6AD697FF41F0C28CBD6"


def _readings(spark, frames, temperature=None):
    cols = ("msg_id long, raw_data string, temperature double, humidity double, pressure double, "
            "acceleration_x double, acceleration_y double, acceleration_z double, battery_voltage double, "
            "tx_power double, movement_counter double, measurement_sequence_number double, data_format double")
    return spark.createDataFrame([(i, f, temperature) + (None,) * 10 for i, f in enumerate(frames)], cols)


def test_decode_examples(spark):
    rows = frame_decode(_readings(spark, [FRAME_A, FRAME_B])).orderBy("msg_id").collect()
    a, b = rows
    assert (a.data_format, a.temperature, a.humidity, a.pressure) == (5.0, 30.655, 21.3925, 97459.0)
    assert (a.acceleration_x, a.acceleration_y, a.acceleration_z) == (0.016, -0.016, 1.0)
    assert (a.battery_voltage, a.tx_power, a.movement_counter, a.measurement_sequence_number) == \
        (2.862, 4.0, 15.0, 28575.0)
    assert (b.temperature, b.humidity, b.pressure, b.battery_voltage, b.movement_counter) == \
        (27.75, 48.9125, 100903.0, 2.989, 173.0)
    assert (b.acceleration_x, b.acceleration_y, b.acceleration_z, b.measurement_sequence_number) == \
        (0.012, -0.008, 1.012, 27007.0)


@pytest.mark.parametrize("frame", [FRAME_A[:40], "0201061BFF99040317F3216DB9630010FFF003E89DD60F6F9FDEC27", "XYZ",
                                   "0FF99040517F3216DB9630010FFF003E89DD60F6F9FDEC2770C314D00"])
def test_undecodable_frames_give_nulls(spark, frame):
    row = frame_decode(_readings(spark, [frame])).first()
    assert all(row[c] is None for c in row.asDict() if c != "msg_id")


def test_not_available_values(spark):
    body = "05" + "8000" + "FFFF" + "FFFF" + "8000" * 3 + "FFFF" + "FF" + "FFFF" + "00" * 6
    row = frame_decode(_readings(spark, ["FF9904" + body])).first()
    assert row.data_format == 5.0
    assert all(row[c] is None for c in row.asDict() if c not in ("msg_id", "data_format"))


def test_backfill_keeps_gateway_values(spark):
    row = frame_backfill(_readings(spark, [FRAME_A], temperature=21.5)).first()
    assert row.temperature == 21.5 and row.humidity == 21.3925
