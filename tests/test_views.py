"""The registered relations, names under other spellings, and hourly labels, each against the rows they stand for."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import climate as C
from sensorlake.operators import calculated, maintenance, readings, rollup
from sensorlake.plans import catalog
from sensorlake.plans import queries as Q
from sensorlake.sources.tables import read_table


def _hex(mac: str) -> str:
    return "".join(c for c in mac.upper() if c in "0123456789ABCDEF")


def _rows(df) -> collections.Counter:
    return collections.Counter(map(repr, df.collect()))


@pytest.fixture(scope="module")
def run(spark, small):
    return Q.ingest_run(spark, small, "views-test")


def test_relations_hold_the_rows_they_are_named_for(spark, small, run):
    rows, devices = run.measurements(), run.registry()
    path = f"{run.workdir}/hourly"
    maintenance.hourly_incremental(read_table(spark, small, "hourly_archive"), rows).write.parquet(path)
    hourly = spark.read.parquet(path)
    for _ in range(2):  # registering again changes nothing
        relations = [tuple(r) for r in catalog.register_views(spark, rows, devices, hourly).collect()]
    assert relations == [("measurements", "table", 15), ("devices", "table", 7), ("measurements_hourly", "table", 43),
                         ("measurements_calculated", "view", 35), ("latest_measurements", "view", 35),
                         ("measurements_hourly_calculated", "view", 47)]
    wanted = {"measurements": rows, "devices": devices, "measurements_hourly": hourly,
              "measurements_calculated": calculated.measurements_calculated(rows, devices),
              "latest_measurements": calculated.latest_measurements(rows, devices),
              "measurements_hourly_calculated": calculated.hourly_calculated(hourly, devices)}
    for name, _, _ in relations:
        found = _rows(spark.sql(f"SELECT * FROM {name}"))
        assert found == _rows(wanted[name]) and found, name


def test_names_under_another_spelling(spark, small, run):
    maps = [read_table(spark, small, t) for t in ("tag_names", "gateway_names")]
    tags, gateways = ({_hex(r.mac): r.name for r in sorted(m.collect(), key=lambda r: r.position) if _hex(r.mac)} for m in maps)
    exact = {r.msg_id: r.device_name for r in readings.name_lookup(run.readings(), *maps).collect()}
    found = readings.name_lookup(run.readings(), *maps, normalized=True).collect()
    for r in found:
        assert r.device_name == (tags.get(_hex(r.device_id)) or r.device_id)
        assert r.gateway_name == (gateways.get(_hex(r.gateway_id)) or r.gateway_id)
    assert any(exact[r.msg_id] != r.device_name for r in found)


def test_dew_points_below_freezing_follow_the_water_formula(spark):
    """Values of the Magnus formula over water, computed apart from the library."""
    rows = spark.createDataFrame([(-10.0, 100.0), (-5.0, 50.0), (-0.5, 80.0), (12.0, 60.0)], "t double, h double")
    found = rows.select("t", "h", C.dew_point(F.col("t"), F.col("h"), below_freezing=True).alias("below"),
                        C.dew_point(F.col("t"), F.col("h")).alias("plain")).collect()
    for r in found:
        x = math.log(r.h / 100) + 17.62 * r.t / (243.12 + r.t)
        assert abs(r.below - 243.12 * x / (17.62 - x)) < 0.1
        assert r.plain == (r.below if r.t >= 0 else None)


def test_hourly_ranges_carry_names(run):
    hourly = rollup.hourly_rollup(run.measurements())
    hours = {(r.device_fk, r.ts_hour): r for r in hourly.collect()}
    devices = {r.id: r for r in run.registry().collect()}
    found = rollup.hourly_dew_point_range(hourly, run.registry()).collect()
    assert len(found) == sum(fk in devices for fk, _ in hours) > 0
    for r in found:
        hour, device = hours[r.device_fk, r.ts_hour], devices[r.device_fk]
        assert (r.temperature_min, r.temperature_max, r.dew_point) == (hour.temperature_min, hour.temperature_max, hour.dew_point)
        assert (r.device_id, r.device_name, r.gateway_id, r.gateway_name) == (
            device.device_id, device.device_name, device.gateway_id, device.gateway_name)
