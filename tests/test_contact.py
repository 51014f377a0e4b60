"""Outages, silences, the food-safety report and merged timelines against plain Python versions."""

from __future__ import annotations

import collections
import datetime as dt
import json

from pyspark.sql import functions as F

from sensorlake.operators import contact
from sensorlake.plans import queries as Q
from sensorlake.schemas import DEVICES, MESSAGES
from sensorlake.sources.tables import read_table

START = dt.datetime(2025, 6, 3, 22, tzinfo=dt.timezone.utc)


def _hex(mac: str) -> str:
    return "".join(c for c in mac.upper() if c in "0123456789ABCDEF")


def test_outages_of_made_up_status_messages(spark):
    states = [("online", 0), ("offline", 1), ("offline", 2), ("junk", 3), ("offline", 150), ("online", 180), ("offline", 200)]
    rows = [(i, f"ruuvi/{'aa:0B' if i % 2 else 'AA-0b'}/gw_status", json.dumps({"state": s}).encode(), START + dt.timedelta(minutes=m))
            for i, (s, m) in enumerate(states)]
    rows += [rows[1], (50, "ruuvi/AA0B/gw_status", b'{"state":"online"', START + dt.timedelta(minutes=160)),
             (51, "ruuvi/gw_status", b'{"state":"online"}', START + dt.timedelta(minutes=161))]
    found = sorted(tuple(r) for r in contact.gateway_outages(spark.createDataFrame(rows, MESSAGES)).select(
        "msg_id", "gateway", "seconds").collect())
    assert found == [(1, "AA0B", 179 * 60.0), (6, "AA0B", None)]


def test_silences_of_the_log(spark, small):
    contacts = collections.defaultdict(set)
    week, hour = dt.timedelta(days=7), dt.timedelta(hours=1)
    for r in Q.readings(spark, small).select("device_id", "ts", "received_at").collect():
        contacts[_hex(r.device_id)].add(r.ts if r.ts and abs(r.ts - r.received_at) <= week else r.received_at)
    for r in read_table(spark, small, "known_devices").collect():
        contacts[_hex(r.device_id)].add(r.last_seen)
    as_of = spark.range(1).select(F.lit(contact.DEFAULT_SILENCE_AS_OF).cast("timestamp")).first()[0]
    wanted = set()
    for tag, times in contacts.items():
        times = sorted(times)
        wanted |= {(tag, a, b) for a, b in zip(times, times[1:]) if b - a > hour}
        if as_of - times[-1] > hour:
            wanted.add((tag, times[-1], None))
    found = [(r.tag, r.silent_from, r.silent_until) for r in Q.device_silence(spark, small).collect()]
    assert len(found) == len(set(found)) and set(found) == wanted


def test_repeated_contacts_at_the_edge_of_a_day(spark):
    times = [START, START + dt.timedelta(hours=5), START + dt.timedelta(hours=5)]
    readings = spark.createDataFrame([("A1", t, t) for t in times * 2], "device_id string, ts timestamp, received_at timestamp")
    silent = contact.device_silence(readings, spark.createDataFrame([], DEVICES), as_of=times[-1] + dt.timedelta(hours=1))
    assert [(r.tag, r.seconds) for r in silent.collect()] == [("A1", 5 * 3600.0)]


def test_timeline_merges_every_reading_once(spark, small):
    rows = Q.sensor_timeline(spark, small).collect()
    assert len({r.msg_id for r in rows}) == len(rows) > 0
    assert sum(r.copies for r in rows) == Q.storage_conform(spark, small).count()
    assert all(1 <= r.gateways <= r.copies for r in rows)


def test_food_safety_days(spark, small):
    hourly = Q.hourly_incremental(spark, small).collect()
    tags = {r.id: _hex(r.device_id) for r in Q.device_registry(spark, small).collect()}
    days = collections.defaultdict(list)
    for r in hourly:
        if r.device_fk in tags and None not in (r.temperature, r.temperature_min, r.temperature_max):
            days[tags[r.device_fk], r.ts_hour.date()].append(r)
    report = {(r.tag, r.day): r for r in Q.cold_chain_report(spark, small).collect()}
    assert report.keys() == days.keys()
    for key, rows in days.items():
        r, samples = report[key], sum(x.sample_count for x in rows)
        assert r.hours_recorded == len({x.ts_hour for x in rows})
        assert r.hours_above == len({x.ts_hour for x in rows if x.temperature_max > 8})
        assert (r.temperature_min, r.temperature_max) == (min(x.temperature_min for x in rows), max(x.temperature_max for x in rows))
        assert abs(r.temperature * samples - sum(x.temperature * x.sample_count for x in rows)) <= samples * 5e-5
