"""Reports over sensors' series, and the alarms stream, against plain Python versions on a week of readings."""

from __future__ import annotations

import bisect
import collections
import datetime as dt
import random
import statistics
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import climate as C
from sensorlake.operators import conform, contact, frames, series, trends
from sensorlake.plans import queries as Q
from sensorlake.sources.tables import read_table
from sensorlake.streaming import alarms

MINUTE = 60_000_000


def _hex(mac: str) -> str:
    return "".join(c for c in mac.upper() if c in "0123456789ABCDEF")


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def readings(spark, folder):
    return Q.ingest_run(spark, folder, "series-test").readings()


@pytest.fixture(scope="module")
def measured(readings):
    """Measurement rows with ``tag`` and ``t``, the microsecond that each counts at."""
    kept = conform.measurement_row(conform.with_reasons(frames.backfilled_readings(readings)),
                                   keep=("device_id", "gateway_id", "received_at")).where("size(reasons) = 0")
    deficit = C.vapor_pressure_deficit(F.col("temperature"), F.col("humidity"))
    rows = kept.select("*", F.unix_micros("ts").alias("us"), F.unix_micros("received_at").alias("arrival"), deficit.alias("deficit")).collect()
    week = 7 * 24 * 60 * MINUTE
    return [(_hex(r.device_id), r.us if abs(r.us - r.arrival) <= week else r.arrival, r) for r in rows]


def _series(measured, column: str) -> dict[str, list]:
    """Per sensor, its times in order with the highest value of each."""
    highest = collections.defaultdict(dict)
    for tag, t, r in measured:
        if r[column] is not None:
            highest[tag][t] = max(r[column], highest[tag].get(t, r[column]))
    return {tag: sorted(values.items()) for tag, values in highest.items()}


def _us(moment: dt.datetime | None) -> int | None:
    return None if moment is None else (moment - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)


def _runs(temperatures, limit=8, gap=60 * MINUTE) -> set:
    found = set()
    for tag, points in temperatures.items():
        run = []
        for t, value in [*points, (None, None)]:
            near = run and t is not None and t - run[-1][0] <= gap
            if run and not (near and value > limit):
                found.add((tag, run[0][0], run[-1][0], max(v for _, v in run), len(run), bool(near)))
                run = []
            if t is not None and value > limit:
                run.append((t, value))
    return found


def _alarms(rows) -> list:
    return [(r.tag, _us(r.started_at), _us(r.last_at), r.peak, r.readings, r.recovered) for r in rows.collect()]


def test_alarms_of_the_log(spark, folder, measured):
    found = _alarms(Q.stream_temperature_alarms(spark, folder))
    assert len(found) == len(set(found)) > 0 and set(found) == _runs(_series(measured, "temperature"))


def test_alarms_do_not_depend_on_order_or_batches(spark, tmp_path):
    """Made-up temperatures around the limit, some of them twice, in shuffled batches of which one runs again."""
    draw = random.Random(5)
    rows = [(tag, draw.randrange(0, 30 * 60, 7) * MINUTE, Decimal(draw.choice(["7.5", "8", "8.0001", "9", "12.25"])))
            for tag in ("A1", "B2") for _ in range(150)]
    best = collections.defaultdict(dict)
    for tag, t, value in rows:
        best[tag][t] = max(value, best[tag].get(t, value))
    wanted = _runs({tag: sorted(v.items()) for tag, v in best.items()})
    for case, sizes in enumerate(((300,), (100, 7, 193))):
        draw.shuffle(rows)
        start = 0
        for batch, size in enumerate(sizes):
            part = spark.createDataFrame(rows[start:start + size], "tag string, t long, temperature decimal(7,4)")
            for _ in range(1 + (batch == 1)):
                alarms.add_readings(part, batch, f"{tmp_path}/{case}")
            start += size
        found = _alarms(alarms.read_alarms(spark, f"{tmp_path}/{case}"))
        assert len(found) == len(set(found)) and set(found) == wanted


def test_greenhouse_days(readings, measured):
    day, wanted = 24 * 60 * MINUTE, collections.defaultdict(lambda: [0, 0, 0, 0.0])
    for tag, points in _series(measured, "deficit").items():
        for (t, value), (then, _) in zip(points, points[1:]):
            if then - t <= 15 * MINUTE:
                while t < then:
                    end = min(then, (t // day + 1) * day)
                    row = wanted[tag, dt.date(1970, 1, 1) + dt.timedelta(t // day)]
                    row[0 if value < 0.8 else 1 if value <= 1.2 else 2] += end - t
                    row[3] += value * (end - t)
                    t = end
    found = {(r.tag, r.day): r for r in series.greenhouse_report(readings).collect()}
    assert found.keys() == wanted.keys() and found
    for key, (humid, ideal, dry, total) in wanted.items():
        r = found[key]
        assert (r.too_humid, r.ideal, r.too_dry) == pytest.approx((humid / 1e6, ideal / 1e6, dry / 1e6))
        assert r.vapor_pressure_deficit == pytest.approx(total / (humid + ideal + dry))


def test_regular_series(readings, measured):
    step, gap, wanted = 5 * MINUTE, 30 * MINUTE, collections.defaultdict(dict)
    for metric in ("temperature", "humidity", "pressure"):
        for tag, points in _series(measured, metric).items():
            times = [t for t, _ in points]
            for g in {g for t in times for g in range(t - t % step - gap, t + gap, step)}:
                i = bisect.bisect_left(times, g)
                if i < len(times) and times[i] == g:
                    value = Fraction(points[i][1])
                elif 0 < i < len(times) and times[i] - times[i - 1] <= gap:
                    (t0, a), (t1, b) = points[i - 1], points[i]
                    value = Fraction(a) + (Fraction(b) - Fraction(a)) * (g - t0) / (t1 - t0)
                else:
                    continue
                scaled = abs(value) * 10_000
                rounded = (scaled.numerator * 2 + scaled.denominator) // (scaled.denominator * 2)
                wanted[tag, g][metric] = Decimal(rounded if value >= 0 else -rounded) / 10_000
    found = {(r.tag, _us(r.grid_time)): {m: r[m] for m in ("temperature", "humidity", "pressure") if r[m] is not None}
             for r in series.regular_series(readings).collect()}
    assert found == wanted and found


def test_outliers(readings, measured):
    wanted = set()
    for metric, least in (("temperature", 1), ("humidity", 5), ("pressure", 500)):
        ids = collections.defaultdict(dict)
        for tag, t, r in measured:
            if r[metric] is not None:
                ids[tag][t, Decimal(r[metric])] = min(r.id, ids[tag].get((t, Decimal(r[metric])), r.id))
        for tag, own in ids.items():
            points = sorted(own)
            for i, (t, value) in enumerate(points):
                near = [v for u, v in points[max(0, i - 5):i + 6] if abs(u - t) <= 60 * MINUTE]
                middle = statistics.median(near)
                if abs(value - middle) > max(5 * statistics.median([abs(v - middle) for v in near]), least):
                    wanted.add((tag, metric, t, value, middle, own[t, value]))
    found = [(r.tag, r.metric, _us(r.measured_at), r.value, r.expected, r.msg_id) for r in series.sensor_outliers(readings).collect()]
    assert len(found) == len(set(found)) > 0 and set(found) == wanted


def test_limits_are_checked_once(readings, capsys):
    """Filters on what the raw frames fill in would decode the frames again for every limit."""
    series.sensor_outliers(readings).explain()
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and max(map(len, filters)) < 2000


def test_stays_near_gateways(spark, readings, folder):
    slot, heard = 15 * MINUTE, collections.defaultdict(dict)
    kept = conform.measurement_row(conform.with_reasons(readings), keep=("device_id", "gateway_id", "received_at")).where("size(reasons) = 0")
    for r in kept.collect():
        if r.rssi is not None:
            t = _us(r.ts) if abs(_us(r.ts) - _us(r.received_at)) <= 7 * 24 * 60 * MINUTE else _us(r.received_at)
            tag = _hex(r.device_id)
            heard[tag][t - t % slot] = min((-r.rssi, _hex(r.gateway_id)), heard[tag].get(t - t % slot, (999, "")))
    wanted = set()
    for tag, slots in heard.items():
        stays = []
        for t, (_, gateway) in sorted(slots.items()):
            if stays and stays[-1][2] == gateway:
                stays[-1][1] = t
            else:
                stays.append([t, t, gateway])
        wanted |= {(tag, *stay, then[0]) for stay, then in zip(stays, [*stays[1:], (None,)])}
    names = read_table(spark, folder, "gateway_names")
    rows = contact.sensor_locations(readings, names).collect()
    found = [(r.tag, _us(r.arrived_at), _us(r.last_at), r.gateway, _us(r.moved_at)) for r in rows]
    assert len(found) == len(set(found)) > 0 and set(found) == wanted
    known = {_hex(r.mac): r.name for r in sorted(names.collect(), key=lambda r: r.position)}
    assert all(r.gateway_name == (known.get(r.gateway) or r.gateway) for r in rows)


def test_battery_forecasts(spark):
    """Made-up voltages: a falling line, a new battery, a single day, an empty battery and a steady one."""
    volts = {"falls": [3.0, 2.9, 2.8], "new": [2.2, 2.1, 3.0, 2.9], "single": [2.7], "empty": [2.1, 1.9], "steady": [2.5, 2.5]}
    rows = [(tag, dt.date(2025, 6, 2) + dt.timedelta(i), v) for tag, own in volts.items() for i, v in enumerate(own)]
    trend = spark.createDataFrame(rows, "tag string, day date, battery_voltage double")
    found = {r.tag: (r.days, r.battery_voltage, r.volts_per_day, r.days_left) for r in trends.battery_forecast(trend).collect()}
    wanted = {"falls": (3, 2.8, -0.1, 8.0), "new": (2, 2.9, -0.1, 9.0), "single": (1, 2.7, None, None), "empty": (2, 1.9, -0.2, 0.0),
              "steady": (2, 2.5, 0.0, None)}
    assert found.keys() == wanted.keys()
    for tag, row in wanted.items():
        assert all(a == b if b is None else a == pytest.approx(b) for a, b in zip(found[tag], row)), tag


def test_battery_trend_averages(readings, measured):
    days = collections.defaultdict(list)
    for tag, t, r in measured:
        if r.battery_voltage is not None:
            days[tag, dt.date(1970, 1, 1) + dt.timedelta(t // (24 * 60 * MINUTE))].append(r.battery_voltage)
    found = {(r.tag, r.day): r for r in trends.battery_trend(readings).collect()}
    assert found.keys() == days.keys()
    for key, volts in days.items():
        assert found[key].readings == len(volts)
        assert found[key].battery_voltage == pytest.approx(float(sum(volts)) / len(volts))
