"""Streaming jobs end where the batch jobs end, and restarts add nothing."""

from __future__ import annotations

import collections
import datetime as dt
import json
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from sensorlake.plans import queries as Q
from sensorlake.sources.messages import stream_log
from sensorlake.sources.tables import read_table
from sensorlake.streaming import ingest as S
from sensorlake.streaming import monitors


def _split_log(src: str, parts: int) -> str:
    """Copies the log into several files so the stream sees several micro-batches."""
    folder = tempfile.mkdtemp(prefix="log-")
    table = pq.read_table(src)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _hashable(v):
    if isinstance(v, list):
        return tuple(_hashable(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _hashable(x)) for k, x in v.items()))
    return v


def _multiset(df):
    return collections.Counter(tuple(_hashable(v) for v in r) for r in df.collect())


def test_stream_ingest_equals_batch_and_survives_restart(spark, small):
    log = _split_log(f"{small}/gateway_messages.parquet", 4)
    out, ck = tempfile.mkdtemp(prefix="stream-out-"), tempfile.mkdtemp(prefix="stream-ck-")
    args = (spark, log, read_table(spark, small, "tag_names"), read_table(spark, small, "gateway_names"),
            read_table(spark, small, "known_devices"), out, ck)
    first = S.start_stream_ingest(*args, available_now=True, max_files_per_trigger=1)
    first.awaitTermination()
    tables = S.StreamTables(out)
    assert _multiset(tables.measurements(spark)) == _multiset(Q.storage_conform(spark, small))
    # A restart from the same checkpoint finds nothing new and writes nothing twice.
    again = S.start_stream_ingest(*args, available_now=True, max_files_per_trigger=2)
    again.awaitTermination()
    assert _multiset(tables.measurements(spark)) == _multiset(Q.storage_conform(spark, small))
    cols = ["id", "device_id", "device_name", "gateway_id", "gateway_name", "first_seen", "last_seen"]
    assert _multiset(tables.registry(spark).select(*cols)) == _multiset(Q.device_registry(spark, small).select(*cols))
    assert _multiset(tables.rejects(spark)) == _multiset(Q.ingest_rejects(spark, small))
    assert sorted(os.listdir(tables.path("devices"))) == sorted(os.listdir(tables.path("activity"))) == ["0", "1"]
    assert _multiset(tables.outcomes(spark)) == _multiset(Q.ingest_outcomes(spark, small))
    assert _multiset(tables.points(spark).select("msg_id")) == _multiset(Q.timeseries_points(spark, small).select("msg_id"))


def test_repeated_batch_leaves_the_same_registry(spark, small):
    """A batch that ran before a failure runs again, also when its version of the registry was already written."""
    tables = S.StreamTables(tempfile.mkdtemp(prefix="stream-out-"))
    log = read_table(spark, small, "gateway_messages")
    names = [read_table(spark, small, t) for t in ("tag_names", "gateway_names", "known_devices")]
    for batch_id in (0, 1, 1, 2, 2):
        S.process_batch(spark, log.where(f"pmod(msg_id, 3) = {batch_id}"), batch_id, tables, *names)
    assert _multiset(tables.registry(spark)) == _multiset(Q.device_registry(spark, small).select(*tables.registry(spark).columns))
    assert _multiset(tables.measurements(spark)) == _multiset(Q.storage_conform(spark, small))


def test_stream_monitors_equal_batch(spark, small):
    assert _multiset(Q.stream_outcomes(spark, small)) == _multiset(Q.ingest_outcomes(spark, small))
    assert _multiset(Q.stream_ingest_rates(spark, small)) == _multiset(Q.ingest_rates(spark, small))


def test_folder_named_like_a_file_streams_like_a_batch(spark, small):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(small):
        os.symlink(f"{small}/{name}", f"{folder}/{name}")
    os.unlink(f"{folder}/gateway_messages.parquet")
    spark.read.parquet(f"{small}/gateway_messages.parquet").repartition(3).write.parquet(f"{folder}/gateway_messages.parquet")
    assert _multiset(Q.stream_outcomes(spark, folder)) == _multiset(Q.ingest_outcomes(spark, small))
    assert _multiset(Q.stream_ingest_rates(spark, folder)) == _multiset(Q.ingest_rates(spark, small))
    assert Q.stream_ingest(spark, folder).count() == Q.stream_ingest(spark, small).count() > 0
    assert Q.stream_hourly(spark, folder).count() > 0


def test_stream_hourly_emits_whole_hours_once(spark, small):
    """One hour over six files, then a reading of the next hour, one of a clock far ahead, and a late one."""
    folder, out = tempfile.mkdtemp(prefix="log-"), tempfile.mkdtemp(prefix="hourly-")
    start = dt.datetime(2025, 6, 3, 10, tzinfo=dt.timezone.utc)
    minutes = [1, 11, 21, 31, 41, 59, 62, 6000, 5, 63]
    for i, minute in enumerate(minutes):
        ts = start + dt.timedelta(minutes=minute)
        arrival = ts if minute != 6000 else start + dt.timedelta(minutes=62)
        payload = json.dumps({"gw_mac": "C0:11:5A:07:9B:E4", "ts": int(ts.timestamp()), "gwts": int(ts.timestamp()), "temperature": 20 + i}).encode()
        rows = pa.table({"msg_id": [i], "topic": ["ruuvi/C0:11:5A:07:9B:E4/A4:7E:20:D1:66:0F"], "payload": [payload],
                         "received_at": pa.array([arrival], pa.timestamp("us", "UTC"))})
        pq.write_table(rows, f"{folder}/part-{i}.parquet")
        os.utime(f"{folder}/part-{i}.parquet", (1_700_000_000 + i, 1_700_000_000 + i))
    names = [read_table(spark, small, t) for t in ("tag_names", "gateway_names")]
    for start_stream, name in ((monitors.start_hourly_stream, "hours"), (monitors.start_clock_ahead_stream, "ahead")):
        start_stream(stream_log(spark, folder, max_files_per_trigger=1), *names, f"{out}/{name}", f"{out}/{name}-ck",
                     available_now=True).awaitTermination()
    hours = spark.read.parquet(f"{out}/hours").collect()
    assert [(r.ts_hour.hour, r.sample_count) for r in hours] == [(10, 6)]
    assert spark.read.parquet(f"{out}/ahead").count() == 1
