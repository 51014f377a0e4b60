"""The Spark ingest against a row-at-a-time model of the same rules."""

from __future__ import annotations

import collections
import os

import pyarrow.parquet as pq
import pytest

import brute_force as B
from sensorlake.plans import queries as Q


def _model(folder):
    msgs = pq.read_table(f"{folder}/gateway_messages.parquet").to_pylist()
    tags = B.name_map([(r["mac"], r["name"], r["position"]) for r in pq.read_table(f"{folder}/tag_names.parquet").to_pylist()])
    gws = B.name_map([(r["mac"], r["name"], r["position"]) for r in pq.read_table(f"{folder}/gateway_names.parquet").to_pylist()])
    outcomes, reads, meas, rejects = collections.Counter(), [], collections.Counter(), collections.Counter()
    for m in msgs:
        o, v, e = B.classify(m["topic"], m["payload"])
        outcomes[o] += 1
        if o == "invalid_schema":
            rejects[(m["msg_id"], "schema", tuple(e))] += 1
        if o == "processed":
            r = B.reading(m["msg_id"], m["topic"], m["received_at"], v, tags, gws)
            reads.append(r)
            row, reasons = B.conform(r)
            if row:
                meas[tuple(sorted(row.items()))] += 1
            else:
                rejects[(m["msg_id"], "storage", tuple(reasons))] += 1
    return outcomes, reads, meas, rejects


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.exists(f"{path}/gateway_messages.parquet"):
        pytest.skip(f"no {request.param} tables")
    return path


def test_outcomes_match_model(spark, folder):
    outcomes, _, _, _ = _model(folder)
    got = {r.outcome: r.messages for r in Q.ingest_outcomes(spark, folder).collect()}
    assert set(got) == set(B.OUTCOMES)
    assert all(got[k] == outcomes.get(k, 0) for k in B.OUTCOMES)
    assert sum(got.values()) == pq.read_metadata(f"{folder}/gateway_messages.parquet").num_rows


def test_readings_match_model(spark, folder):
    _, reads, _, _ = _model(folder)
    cols = ["msg_id", "device_id", "gateway_id", "device_name", "gateway_name", "coordinates", "raw_data", "ts_ms"] \
        + [c for _, c in B.METRICS]
    expected = collections.Counter(tuple(r[c] for c in cols) for r in reads)
    got = collections.Counter()
    for s in Q.readings(spark, folder).collect():
        d = s.asDict()
        d["ts_ms"] = None if d["ts"] is None else B.to_utc_ms(d["ts"])
        got[tuple(d[c] for c in cols)] += 1
    assert got == expected


def test_measurements_and_rejects_match_model(spark, folder):
    _, _, meas, rejects = _model(folder)
    got = collections.Counter()
    for s in Q.storage_conform(spark, folder).collect():
        d = s.asDict()
        d["ts_ms"] = B.to_utc_ms(d.pop("ts"))
        got[tuple(sorted(d.items()))] += 1
    assert got == meas
    got_rejects = collections.Counter((r.msg_id, r.stage, tuple(r.reasons))
                                      for r in Q.ingest_rejects(spark, folder).collect())
    assert got_rejects == rejects


def _accepted(folder):
    msgs = pq.read_table(f"{folder}/gateway_messages.parquet").to_pylist()
    tags = B.name_map([(r["mac"], r["name"], r["position"]) for r in pq.read_table(f"{folder}/tag_names.parquet").to_pylist()])
    gws = B.name_map([(r["mac"], r["name"], r["position"]) for r in pq.read_table(f"{folder}/gateway_names.parquet").to_pylist()])
    acc, meas = [], []
    for m in msgs:
        o, v, _ = B.classify(m["topic"], m["payload"])
        if o == "processed":
            r = B.reading(m["msg_id"], m["topic"], m["received_at"], v, tags, gws)
            row, _ = B.conform(r)
            if row:
                acc.append(r)
                meas.append(row)
    return acc, meas


def _naive(v):
    return v.replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v


def test_registry_matches_model(spark, folder):
    acc, _ = _accepted(folder)
    known = pq.read_table(f"{folder}/known_devices.parquet").to_pylist()
    expected = {k: {c: _naive(v) for c, v in row.items()} for k, row in B.registry(known, acc).items()}
    got = {r.id: r.asDict() for r in Q.device_registry(spark, folder).collect()}
    assert got == expected


def test_hourly_rollup_matches_model(spark, folder):
    import datetime as dt
    _, meas = _accepted(folder)
    expected = B.hourly_rollup(meas, B.to_utc_ms(dt.datetime(2025, 6, 9, 12)))
    got = {(r.device_fk, B.to_utc_ms(r.ts_hour)): r.asDict() for r in Q.hourly_rollup(spark, folder).collect()}
    assert set(got) == set(expected)
    for key, row in expected.items():
        assert {c: got[key][c] for c in row} == row
