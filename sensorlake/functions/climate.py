"""Derived climate, motion and battery metrics as column expressions.

T is temperature in °C, H relative humidity in %, P pressure in Pa. Inputs are the
stored decimals; transcendental results are doubles and never NaN.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.functions.numeric import finite, round_ratio, unscaled

# Magnus coefficients over water (dew point) and over ice (frost point).
WATER_A, WATER_B = 17.625, 243.04
ICE_A, ICE_B = 22.587, 273.86
# Saturation pressure at 0 °C in Pa, gas constants of water vapour and dry air in J/(kg·K).
E0 = 611.2
R_VAPOUR, R_DRY_AIR = 461.5, 287.058
ZERO_CELSIUS_K = 273.15
# Pressure unit divisors: Pa per hPa, per mmHg, per inHg.
PA_PER_HPA, PA_PER_MMHG, PA_PER_INHG = "100", "133.322", "3386.39"
# Battery discharge curve: (volts, percent) points, linear between them, flat outside.
BATTERY_CURVE = [("2.0", 0), ("2.5", 25), ("2.7", 50), ("2.9", 75), ("3.0", 100)]


def _d(c: Column) -> Column:
    return c.cast("double")


def vapor_pressure(t: Column) -> Column:
    """Saturation (equilibrium) vapour pressure in Pa."""
    t = _d(t)
    return finite(F.lit(E0) * F.exp(F.try_divide(F.lit(WATER_A) * t, F.lit(WATER_B) + t)))


def _magnus(t: Column, h: Column, a: float, b: float) -> Column:
    t, h = _d(t), _d(h)
    alpha = F.ln(h / 100.0) + F.try_divide(F.lit(a) * t, F.lit(b) + t)
    return finite(F.try_divide(F.lit(b) * alpha, F.lit(a) - alpha))


def dew_point(t: Column, h: Column, below_freezing: bool = False) -> Column:
    """Dew point in °C; NULL below 0 °C unless ``below_freezing``; NULL when H <= 0."""
    value = _magnus(t, h, WATER_A, WATER_B)
    return value if below_freezing else F.when(t >= 0, value)


def frost_point(t: Column, h: Column) -> Column:
    """Frost point below 0 °C, the dew point otherwise."""
    return F.when(t < 0, _magnus(t, h, ICE_A, ICE_B)).otherwise(_magnus(t, h, WATER_A, WATER_B))


def absolute_humidity(t: Column, h: Column) -> Column:
    """Water vapour density in g/m³."""
    pv = _d(h) / 100.0 * vapor_pressure(t)
    return finite(F.try_divide(pv, F.lit(R_VAPOUR) * (_d(t) + ZERO_CELSIUS_K)) * 1000.0)


def air_density(t: Column, h: Column, p: Column) -> Column:
    """Density of moist air in kg/m³."""
    pv = _d(h) / 100.0 * vapor_pressure(t)
    k = _d(t) + ZERO_CELSIUS_K
    return finite(F.try_divide(_d(p) - pv, F.lit(R_DRY_AIR) * k) + F.try_divide(pv, F.lit(R_VAPOUR) * k))


def vapor_pressure_deficit(t: Column, h: Column) -> Column:
    """Vapour pressure deficit in kPa, not clamped."""
    return finite(vapor_pressure(t) * (1.0 - _d(h) / 100.0) / 1000.0)


def temperature_fahrenheit(t: Column) -> Column:
    return (t * 9 / 5 + 32).cast("double")


def temperature_kelvin(t: Column) -> Column:
    return (t + F.lit(ZERO_CELSIUS_K).cast("decimal(5,2)")).cast("double")


def pressure_in(p: Column, pascals_per_unit: str) -> Column:
    """Pressure divided by a unit, rounded half away from zero to 4 decimals (exactly)."""
    digits = len(pascals_per_unit.split(".")[1]) if "." in pascals_per_unit else 0
    unit_unscaled = int(pascals_per_unit.replace(".", ""))
    # p / (u / 10^d) * 10^4 = p * 10^(d+4) / u
    q = round_ratio(p.cast("decimal(38,0)") * F.lit(10 ** (digits + 4)), F.lit(unit_unscaled))
    return F.when(p.isNotNull(), (q / F.lit(10_000)).cast("double"))


def acceleration_total(x: Column, y: Column, z: Column) -> Column:
    """Length of the acceleration vector in g."""
    return F.sqrt((x * x + y * y + z * z).cast("double"))


def acceleration_angle(axis: Column, x: Column, y: Column, z: Column) -> Column:
    """Angle in degrees between the vector and one axis; NULL for a zero vector."""
    total = acceleration_total(x, y, z)
    ratio = F.try_divide(_d(axis), F.nullif(total, F.lit(0.0)))
    clamped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), ratio))
    return F.when(ratio.isNotNull(), F.degrees(F.acos(clamped)))


def battery_percentage_exact(v: Column) -> Column:
    """Battery charge in % as an exact decimal(9,3); a NULL voltage gives 0."""
    (v0, p0), (v1, p1), (v2, p2), (v3, p3), (v4, p4) = BATTERY_CURVE

    def seg(lo: str, hi: str, p_lo: int, p_hi: int) -> Column:
        slope = (p_hi - p_lo) / (float(hi) - float(lo))
        return F.lit(p_lo) + (v - F.lit(lo).cast("decimal(5,3)")) * F.lit(round(slope, 6)).cast("decimal(10,3)")

    pct = (F.when(v >= F.lit(v4).cast("decimal(5,3)"), F.lit(p4))
           .when(v >= F.lit(v3).cast("decimal(5,3)"), seg(v3, v4, p3, p4))
           .when(v >= F.lit(v2).cast("decimal(5,3)"), seg(v2, v3, p2, p3))
           .when(v >= F.lit(v1).cast("decimal(5,3)"), seg(v1, v2, p1, p2))
           .when(v >= F.lit(v0).cast("decimal(5,3)"), seg(v0, v1, p0, p1))
           .otherwise(F.lit(0)))
    return pct.cast("decimal(9,3)")


def battery_percentage(v: Column) -> Column:
    return battery_percentage_exact(v).cast("double")


def battery_percentage_unscaled(v: Column) -> Column:
    """Battery percentage times 1000 as an integral decimal, for exact averaging."""
    return unscaled(battery_percentage_exact(v), 3)
