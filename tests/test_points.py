"""Time-series points and their line-protocol text."""

from __future__ import annotations

import datetime as dt

from sensorlake.operators import points as P

COLS = ("msg_id long, device_id string, device_name string, gateway_id string, gateway_name string, ts timestamp, "
        "temperature double, humidity double, pressure double, acceleration_x double, acceleration_y double, "
        "acceleration_z double, battery_voltage double, tx_power double, movement_counter double, "
        "measurement_sequence_number double, rssi double, data_format double")


def test_points_and_lines(spark):
    ts = dt.datetime(2025, 6, 2, 0, 0, 1, 234000)
    rows = [(1, "AA:01", "Living room, 2=x", "GW", "GW", ts, 21.5, 0.0001, 101325.0, None, None, -0.016, 2.862,
             4.0, None, 12345678.0, -65.0, 5.0),
            (2, "AA:02", "AA:02", "GW", "", ts, *([None] * 11), 5.0),
            (3, "AA:03", "AA:03", "GW", "GW", None, 1.0, *([None] * 11))]
    readings = spark.createDataFrame(rows, COLS)
    pts = P.timeseries_points(readings)
    got = {r.msg_id: r for r in pts.collect()}
    assert set(got) == {1}
    p = got[1]
    assert p.measurement == "ruuvi" and p.time_ms == 1748822401234
    assert p.tags == {"device": "AA:01", "device_name": "Living room, 2=x", "gateway": "GW", "gateway_name": "GW"}
    assert "data_format" not in p.fields and "accX" not in p.fields and p.fields["rssi"] == -65.0
    line = P.line_protocol(pts).first().line
    assert line == ("ruuvi,device=AA:01,device_name=Living\\ room\\,\\ 2\\=x,gateway=GW,gateway_name=GW "
                    "accZ=-0.016,batteryVoltage=2.862,humidity=0.0001,measurementSequenceNumber=12345678.0,"
                    "pressure=101325.0,rssi=-65.0,temperature=21.5,txPower=4.0 1748822401234")
    long = P.timeseries_points_long(pts).collect()
    assert len(long) == len(p.fields)


def test_plain_double_formatting(spark):
    values = [1e-7, 1.5e-5, 0.001, 1e7, 1.2345e10, -2.5e-4, 123.0, 1e21]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.s for r in df.select(P.plain_double(df.d).alias("s")).collect()]
    assert got == ["0.0000001", "0.000015", "0.001", "10000000.0", "12345000000.0", "-0.00025", "123.0",
                   "1000000000000000000000.0"]
