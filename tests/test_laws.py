"""Relations that must hold between the queries on the sample tables."""

from __future__ import annotations

import collections
import tempfile

from pyspark.sql import functions as F

from sensorlake.plans import queries as Q
from sensorlake.sources.messages import read_log, stream_log
from sensorlake.sources.tables import table_path


def test_stream_read_equals_batch_read(spark, small):
    path = table_path(small, "gateway_messages")
    ck = tempfile.mkdtemp(prefix="src-ck-")
    q = (stream_log(spark, path).writeStream.format("memory").queryName("log_copy")
         .option("checkpointLocation", ck).trigger(availableNow=True).start())
    q.awaitTermination()
    got = collections.Counter(tuple(r) for r in spark.table("log_copy").collect())
    assert got == collections.Counter(tuple(r) for r in read_log(spark, path).collect())


def test_pending_and_late_partition_closed_rows(spark, small):
    meas = Q.storage_conform(spark, small)
    closed = meas.filter(F.col("ts") < F.lit("2025-06-09 12:00:00").cast("timestamp")).count()
    pending, late = Q.pending_hours(spark, small).count(), Q.late_readings(spark, small).count()
    assert pending + late == closed
    assert Q.raw_purge(spark, small).count() + pending == meas.count()


def test_every_reading_is_registered(spark, small):
    keys = Q.device_key(spark, small)
    assert keys.count() == Q.readings(spark, small).count()
    assert keys.filter(~F.col("registered")).count() == 0


def test_orphans_are_unregistered_pairs(spark, small):
    known = {r.id for r in spark.read.parquet(table_path(small, "known_devices")).collect()}
    per_device = collections.Counter(r.device_fk for r in Q.storage_conform(spark, small).collect())
    orphans = {r.device_fk: r.measurements for r in Q.device_orphans(spark, small).collect()}
    assert orphans == {k: n for k, n in per_device.items() if k not in known}


def test_rates_sum_to_outcomes(spark, small):
    outcomes = {r.outcome: r.messages for r in Q.ingest_outcomes(spark, small).collect()}
    rates = Q.ingest_rates(spark, small).agg(F.sum("processed"), F.sum("invalid")).first()
    assert (rates[0], rates[1]) == (outcomes["processed"], outcomes["invalid_schema"])


def test_guard_law_and_points(spark, small):
    outcomes = {r.outcome: r.messages for r in Q.ingest_outcomes(spark, small).collect()}
    guarded = Q.message_guard(spark, small).count()
    total = spark.read.parquet(table_path(small, "gateway_messages")).count()
    assert guarded + outcomes["oversize"] + outcomes["foreign_topic"] + outcomes["gateway_status"] == total
    points = Q.timeseries_points(spark, small)
    assert points.filter(F.size("fields") == 0).count() == 0
    assert Q.timeseries_points_long(spark, small).count() == points.agg(F.sum(F.size("fields"))).first()[0]
    lines = Q.line_protocol_export(spark, small)
    assert lines.count() == points.count()


def test_maintenance_steps_and_idempotent_incremental(spark, small):
    steps = [(r.step, r.rows) for r in Q.maintenance_pass(spark, small).collect()]
    assert [s for s, _ in steps] == ["hourly_incremental", "raw_purge", "raw_retention", "hourly_retention"]
    assert dict(steps)["raw_purge"] == Q.pending_hours(spark, small).count()
    table = Q.hourly_incremental(spark, small)
    assert table.groupBy("device_fk", "ts_hour").count().filter("count > 1").count() == 0
    archive = spark.read.parquet(table_path(small, "hourly_archive")).count()
    assert table.count() == archive + dict(steps)["hourly_incremental"]
