"""Derived-metric formulas on worked values."""

from __future__ import annotations

from decimal import Decimal

import pytest

from sensorlake.operators.calculated import with_derived
from sensorlake.schemas import MEASUREMENTS


def _measure(spark, rows):
    full = []
    for i, (t, h, p, v, acc) in enumerate(rows):
        full.append((i, None, 1, None, None if t is None else Decimal(str(t)), None if h is None else Decimal(str(h)),
                     p, *(Decimal(str(a)) for a in acc), None if v is None else Decimal(str(v)), 4, 0, 0, 5))
    return with_derived(spark.createDataFrame(full, MEASUREMENTS)).orderBy("id").collect()


# (T, H, P) -> E, dew point, frost point, absolute humidity, air density, VPD
VECTORS = [
    ((20, 60, 101325), (2334.433674, 11.999895, 11.999895, 10.353119, 1.197793, 0.933773)),
    ((21.5, 55.3, 101325), (2560.258647, 12.163499, 12.163499, 10.411920, 1.191628, 1.144436)),
    ((0, 100, 101325), (611.2, 0.0, 0.0, 4.848534, 1.289301, 0.0)),
    ((15, 0, 101325), (1702.707134, None, None, 0.0, 1.224978, 1.702707)),
    ((-10, 80, 101325), (286.895004, None, -12.487883, 1.889896, 1.340206, 0.057379)),
    ((-25.5, 70, 95000), (77.433916, None, -29.006497, 0.474263, 1.336048, 0.023230)),
]


def test_climate_vectors(spark):
    rows = _measure(spark, [(t, h, p, 3.0, (0, 0, 1)) for (t, h, p), _ in VECTORS])
    for row, (_, expected) in zip(rows, VECTORS):
        got = (row.equilibrium_vapor_pressure, row.dew_point, row.frost_point, row.absolute_humidity,
               row.air_density, row.vapor_pressure_deficit)
        for g, e in zip(got, expected):
            assert (g is None) == (e is None)
            if e is not None:
                assert g == pytest.approx(e, abs=1e-5)


def test_units_angles_battery(spark):
    rows = _measure(spark, [(20, 50, 101325, 2.95, (3, 4, 0)), (None, None, None, None, (0, 0, 0)),
                            (1, 1, 100000, 2.862, (0, 0, 1)), (1, 1, 99999, 2.6, (0, -1, 0)),
                            (1, 1, 1, 2.25, (1, 0, 0)), (1, 1, 1, 1.9, (1, 1, 1)), (1, 1, 1, 3.1, (1, 1, 1))])
    a = rows[0]
    assert a.temperature_fahrenheit == 68.0 and a.temperature_kelvin == pytest.approx(293.15)
    assert a.pressure_hectopascals == 1013.25
    assert a.pressure_millimeters_of_mercury == 760.0021 and a.pressure_inches_of_mercury == 29.9212
    assert a.acceleration_total == 5.0
    assert (round(a.acceleration_angle_x, 6), round(a.acceleration_angle_y, 6), a.acceleration_angle_z) == \
        (53.130102, 36.869898, 90.0)
    assert a.battery_percentage == 87.5
    z = rows[1]
    assert z.acceleration_total == 0.0 and z.acceleration_angle_x is None and z.battery_percentage == 0.0
    assert z.temperature_fahrenheit is None and z.pressure_hectopascals is None
    assert [r.battery_percentage for r in rows[2:]] == [70.25, 37.5, 12.5, 0.0, 100.0]
    assert rows[2].acceleration_angle_z == 0.0 and rows[3].acceleration_angle_y == 180.0
