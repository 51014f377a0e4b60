"""Decoding of archived raw Bluetooth advertisement frames (data format 5).

The frame body follows the manufacturer marker ``FF9904`` (company 0x0499,
format byte follows) and is 24 bytes, big-endian:

======  ==========================  =========================================
Bytes   Field                       Decoding
======  ==========================  =========================================
0       data format                 must be 5
1-2     temperature                 signed 16 bit x 0.005 °C
3-4     humidity                    unsigned 16 bit x 0.0025 %
5-6     pressure                    unsigned 16 bit + 50000 Pa
7-12    acceleration x, y, z        signed 16 bit / 1000 g
13-14   power info                  top 11 bits + 1600 mV; low 5 bits x 2 - 40 dBm
15      movement counter            unsigned 8 bit
16-17   measurement sequence        unsigned 16 bit
======  ==========================  =========================================

"Not available" is 0x8000 for signed fields and all ones for unsigned fields and
bit groups; those decode to NULL. Everything is column arithmetic, no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKER = "FF9904"
BODY_HEX_DIGITS = 48
FRAME_FORMAT = 5
METRICS = ["temperature", "humidity", "pressure", "acceleration_x", "acceleration_y", "acceleration_z",
           "battery_voltage", "tx_power", "movement_counter", "measurement_sequence_number", "data_format"]


def frame_body(data: Column) -> Column:
    """The 48 hex digits after the first marker at an even offset, else NULL."""
    rest = F.regexp_extract(data, f"(?s)^(?:..)*?(?i:{MARKER})(.*)$", 1)
    body = F.substr(rest, F.lit(1), F.lit(BODY_HEX_DIGITS))
    return F.when(body.rlike(f"^[0-9A-Fa-f]{{{BODY_HEX_DIGITS}}}$"), body)


def _unsigned(body: Column, first_byte: int, n_bytes: int) -> Column:
    return F.conv(F.substr(body, F.lit(2 * first_byte + 1), F.lit(2 * n_bytes)), 16, 10).cast("int")


def _signed16(body: Column, first_byte: int) -> Column:
    u = _unsigned(body, first_byte, 2)
    return F.when(u != 0x8000, F.when(u >= 0x8000, u - 0x10000).otherwise(u))


def _scaled(value: Column, factor: str) -> Column:
    return (value.cast("decimal(12,0)") * F.lit(factor).cast("decimal(10,4)")).cast("double")


def decode_columns(body: Column) -> list[Column]:
    """The eleven metrics of a frame body, NULL unless it is a format-5 body."""
    fmt = _unsigned(body, 0, 1)
    ok = body.isNotNull() & (fmt == FRAME_FORMAT)
    humidity = _unsigned(body, 3, 2)
    pressure = _unsigned(body, 5, 2)
    power = _unsigned(body, 13, 2)
    volts = F.shiftright(power, 5)
    tx = power.bitwiseAND(F.lit(0x1F))
    movement = _unsigned(body, 15, 1)
    sequence = _unsigned(body, 16, 2)
    values = {
        "temperature": _scaled(_signed16(body, 1), "0.005"),
        "humidity": F.when(humidity != 0xFFFF, _scaled(humidity, "0.0025")),
        "pressure": F.when(pressure != 0xFFFF, (pressure + 50000).cast("double")),
        "acceleration_x": _scaled(_signed16(body, 7), "0.001"),
        "acceleration_y": _scaled(_signed16(body, 9), "0.001"),
        "acceleration_z": _scaled(_signed16(body, 11), "0.001"),
        "battery_voltage": F.when(volts != 0x7FF, _scaled(volts + 1600, "0.001")),
        "tx_power": F.when(tx != 0x1F, (tx * 2 - 40).cast("double")),
        "movement_counter": F.when(movement != 0xFF, movement.cast("double")),
        "measurement_sequence_number": F.when(sequence != 0xFFFF, sequence.cast("double")),
        "data_format": fmt.cast("double"),
    }
    return [F.when(ok, values[m]).alias(m) for m in METRICS]


def frame_decode(readings: DataFrame) -> DataFrame:
    """Decoded metrics of every reading that carries a non-empty raw frame."""
    with_body = readings.filter(F.col("raw_data") != "").withColumn("_body", frame_body(F.col("raw_data")))
    return with_body.select("msg_id", *decode_columns(F.col("_body")))


def backfilled_readings(readings: DataFrame) -> DataFrame:
    """Full reading rows with each missing metric filled from the decoded frame; gateway values win."""
    with_body = readings.withColumn("_body", F.when(F.col("raw_data") != "", frame_body(F.col("raw_data"))))
    decoded = with_body.select("*", *[c.alias(f"_d_{m}") for c, m in zip(decode_columns(F.col("_body")), METRICS)])
    return decoded.withColumns({m: F.coalesce(F.col(m), F.col(f"_d_{m}")) for m in METRICS}) \
        .drop("_body", *[f"_d_{m}" for m in METRICS])


def filled_metrics(backfilled: DataFrame) -> DataFrame:
    """The eleven metrics of every reading of :func:`backfilled_readings`."""
    return backfilled.select("msg_id", *METRICS)


def frame_backfill(readings: DataFrame) -> DataFrame:
    """The eleven metrics of every reading after filling gaps from its raw frame."""
    return filled_metrics(backfilled_readings(readings))
