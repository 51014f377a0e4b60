"""Hourly rollup, latest-row and maintenance semantics on small invented tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from sensorlake.operators import maintenance as M
from sensorlake.operators import rollup as R
from sensorlake.operators.calculated import latest_measurements, latest_per_device
from sensorlake.schemas import DEVICES, HOURLY, MEASUREMENTS

UTC = dt.timezone.utc


def _t(h, m=0, s=0, us=0, day=9):
    return dt.datetime(2025, 6, day, h, m, s, us)


def _m(i, ts, device=1, t=None, mc=None, v=None, h=None):
    return (i, ts, device, -60, None if t is None else Decimal(str(t)), None if h is None else Decimal(str(h)),
            100000, Decimal("0"), Decimal("0"), Decimal("1"), None if v is None else Decimal(str(v)), 4, mc, 1, 5)


def test_hour_boundaries_and_as_of(spark):
    df = spark.createDataFrame([_m(1, _t(10, 59, 59, 999000), t=20), _m(2, _t(11), t=21)], MEASUREMENTS)
    rows = R.hourly_rollup(df, dt.datetime(2025, 6, 9, 11, 30, tzinfo=UTC)).collect()
    assert len(rows) == 1 and rows[0].ts_hour == _t(10) and rows[0].sample_count == 1


def test_movement_wrap_and_battery(spark):
    df = spark.createDataFrame([_m(1, _t(3, 1), mc=254, v=3.0), _m(2, _t(3, 2), mc=255, v=None),
                                _m(3, _t(3, 3), mc=0, v=None), _m(4, _t(3, 4), mc=1, v=None)], MEASUREMENTS)
    row = R.hourly_rollup(df).first()
    assert row.movement_counter_delta == 255
    assert row.sample_count == 4 and row.battery_voltage == Decimal("3.000")
    assert row.battery_percentage == Decimal("25.00")
    two = spark.createDataFrame([_m(1, _t(3, 1), v=3.0), _m(2, _t(3, 2), v=None)], MEASUREMENTS)
    assert R.hourly_rollup(two).first().battery_percentage == Decimal("50.00")


def test_exact_decimal_average(spark):
    temps = ["0.0001", "0.0002"] + ["0"] * 2
    df = spark.createDataFrame([_m(i, _t(4, i), t=x) for i, x in enumerate(temps)], MEASUREMENTS)
    row = R.hourly_rollup(df).first()
    assert row.temperature == Decimal("0.0001")
    assert row.temperature_min == Decimal("0") and row.temperature_max == Decimal("0.0002")
    neg = spark.createDataFrame([_m(1, _t(4), t="-0.0001"), _m(2, _t(4, 1), t="-0.0002")], MEASUREMENTS)
    assert R.hourly_rollup(neg).first().temperature == Decimal("-0.0002")
    assert R.hourly_rollup(neg).first().dew_point is None


def _tags(spark):
    return spark.createDataFrame(
        [(10, "T", "T", "A", "A", _t(0, day=1), _t(0, day=1)), (11, "T", "T", "B", "B", _t(0, day=1), _t(0, day=1)),
         (20, "U", "U", "A", "A", _t(0, day=1), _t(0, day=1)), (21, "U", "U", "B", "B", _t(0, day=1), _t(0, day=1))],
        DEVICES)


def test_latest_views_reproduce_tag_join(spark):
    rows = [_m(1, _t(1, 0, 0), device=10), _m(2, _t(1, 0, 5), device=10), _m(3, _t(1, 0, 0), device=11),
            _m(4, _t(1, 0, 7), device=20), _m(5, _t(1, 0, 7), device=21)]
    meas = spark.createDataFrame(rows, MEASUREMENTS)
    reg = _tags(spark)
    assert sorted(r.id for r in latest_measurements(meas, reg).collect()) == [1, 2, 3, 4, 4, 5, 5]
    assert sorted(r.id for r in latest_per_device(meas, reg).collect()) == [2, 3, 4, 5]


def _hourly_row(spark, device, hour):
    return spark.createDataFrame([(99, hour, device, 1) + (None,) * (len(HOURLY.fields) - 4)], HOURLY)


def test_incremental_purge_and_late_rows(spark):
    as_of = dt.datetime(2025, 6, 9, 12, tzinfo=UTC)
    meas = spark.createDataFrame([_m(1, _t(5, 10), device=1), _m(2, _t(5, 20), device=2),
                                  _m(3, _t(6, 0), device=1), _m(4, _t(12, 5), device=1)], MEASUREMENTS)
    stored = _hourly_row(spark, 1, _t(5))
    new = M.hourly_incremental_rows(stored, meas, as_of).collect()
    assert sorted((r.device_fk, r.ts_hour) for r in new) == [(1, _t(6)), (2, _t(5))]
    after = M.hourly_incremental(stored, meas, as_of)
    assert M.hourly_incremental_rows(after, meas, as_of).count() == 0
    assert sorted(r.id for r in M.raw_purge(meas, stored, as_of).collect()) == [1, 4]
    assert sorted(r.id for r in M.raw_purge_by_hour(meas, stored, as_of).collect()) == [3, 4]
    assert [r.id for r in R.late_readings(meas, stored, as_of).collect()] == [1]
    keys = after.groupBy("device_fk", "ts_hour").count()
    assert keys.filter(F.col("count") > 1).count() == 0


def test_retention_boundaries(spark):
    as_of = dt.datetime(2025, 6, 9, 12, tzinfo=UTC)
    cut = dt.datetime(2023, 6, 10, 12)
    rows = [_m(1, cut), _m(2, cut - dt.timedelta(microseconds=1)), _m(3, dt.datetime(1970, 1, 1)),
            _m(3, dt.datetime(1970, 1, 1)), _m(5, dt.datetime(2035, 1, 1))]
    meas = spark.createDataFrame(rows, MEASUREMENTS)
    assert sorted(r.id for r in M.raw_retention(meas, as_of, 730).collect()) == [1, 5]
    capped = sorted(r.id for r in M.raw_retention_capped(meas, as_of, 730, max_rows=1).collect())
    assert capped == [1, 2, 3, 5]
    capped2 = sorted(r.id for r in M.raw_retention_capped(meas, as_of, 730, max_rows=2).collect())
    assert capped2 == [1, 2, 5]
    hourly = _hourly_row(spark, 1, dt.datetime(2020, 1, 1))
    assert M.hourly_retention(hourly, as_of, 0).count() == 1
    assert M.hourly_retention(hourly, as_of, 1095).count() == 0


def test_upsert_keeps_four_columns(spark):
    stored = spark.createDataFrame([(7, _t(5), 1, 3) + (None,) * 25 + (9, Decimal("1.0"), None, None)
                                    + (None,) * 10], HOURLY)
    fresh = spark.createDataFrame([(8, _t(5), 1, 5) + (None,) * 25 + (2, Decimal("2.0"), None, None)
                                   + (None,) * 10], HOURLY)
    up = M.hourly_upsert(stored, fresh).first()
    assert (up.id, up.sample_count, up.movement_counter_delta, up.absolute_humidity) == (7, 5, 9, Decimal("1.0000"))
    full = M.hourly_refresh_all(stored, fresh).first()
    assert (full.id, full.sample_count, full.movement_counter_delta) == (7, 5, 2)
