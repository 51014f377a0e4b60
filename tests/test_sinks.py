"""Sinks: backend selection, rerun idempotency and retried batches."""

from __future__ import annotations

import collections
import datetime as dt
import os
import pathlib

from sensorlake.operators import maintenance as M
from sensorlake.plans import batch, maintenance
from sensorlake.plans import queries as Q
from sensorlake.plans.sinks import read_measurements
from sensorlake.schemas import HOURLY, MEASUREMENTS
from sensorlake.session import shared_dir
from sensorlake.sources.tables import read_table


def _rows(df):
    return collections.Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_backend_selection(spark, small):
    run = Q.ingest_run(spark, small, "sink-test")
    points_only = batch.run_batch_ingest(run, f"{run.workdir}/points_only", backend="influxdb")
    assert not os.path.exists(points_only.measurements) and os.path.exists(points_only.points)
    counts = {r.sink: r.rows for r in batch.sink_counts(None, spark.read.parquet(points_only.points)).collect()}
    assert counts == {"points": Q.timeseries_points(spark, small).count()}
    table_only = batch.run_batch_ingest(run, f"{run.workdir}/table_only", backend="mariadb")
    assert os.path.exists(table_only.measurements) and not os.path.exists(table_only.points)


def test_rerun_leaves_tables_unchanged(spark, small):
    run = Q.ingest_run(spark, small, "rerun-test")
    out = batch.run_batch_ingest(run, f"{run.workdir}/out")
    first = (_rows(read_measurements(spark, out.measurements)), _rows(spark.read.parquet(out.devices)),
             _rows(spark.read.parquet(out.rejects)), _rows(spark.read.parquet(out.outcomes)))
    batch.run_batch_ingest(run, f"{run.workdir}/out")
    again = (_rows(read_measurements(spark, out.measurements)), _rows(spark.read.parquet(out.devices)),
             _rows(spark.read.parquet(out.rejects)), _rows(spark.read.parquet(out.outcomes)))
    assert first == again
    assert first[0] == _rows(Q.storage_conform(spark, small))


def test_retried_batch_replaces_its_rows(spark, small):
    appended = Q.measurements_append(spark, small)
    assert _rows(appended) == _rows(Q.storage_conform(spark, small))


def test_queries_with_one_output_store_nothing(spark, small):
    shared = pathlib.Path(shared_dir(spark))
    before = set(shared.rglob("*.parquet"))
    for query in (Q.dew_point, Q.event_time, Q.payload_validate, Q.ingest_outcomes, Q.ingest_rates):
        assert query(spark, small).count() > 0
    assert set(shared.rglob("*.parquet")) == before


def test_stream_writes_only_enabled_sinks(spark, small):
    rows = {"table": Q.storage_conform(spark, small).count(), "points": Q.timeseries_points(spark, small).count()}
    for backend, sinks in (("both", ("table", "points")), ("mariadb", ("table",)), ("influxdb", ("points",))):
        assert {r.sink: r.rows for r in Q.sink_fanout(spark, small, backend).collect()} == {s: rows[s] for s in sinks}
    empty = spark.createDataFrame([], "id int")
    assert [tuple(r) for r in batch.sink_counts(empty, None).collect()] == [("table", 0)]


def test_retention_drops_dates_and_rewrites_the_boundary(spark, tmp_path):
    rows = spark.createDataFrame([(1, "1970-01-02 00:00:00"), (2, "2023-06-09 12:00:00"), (3, "2023-06-10 11:59:59"),
                                  (4, "2023-06-10 12:00:00"), (5, "2025-06-01 00:00:00")], "id int, t string")
    name = f"retention_{os.getpid()}"
    maintenance.create_dated_table(rows.selectExpr("id", "cast(t as timestamp) ts"), name, str(tmp_path / "raw"))
    kept = next((tmp_path / "raw" / "ts_date=2025-06-01").glob("*.parquet"))
    for as_of, left in (("2025-06-08 12:00:00", [2, 3, 4, 5]), ("2025-06-09 12:00:00", [4, 5]), ("2025-06-09 12:00:01", [5])):
        maintenance.expire_dates(spark, name, as_of, 730)
        assert sorted(r.id for r in spark.table(name).collect()) == left
    assert kept.exists()


def test_maintenance_leaves_other_dates_alone(spark, tmp_path):
    """Raw rows of four dates: rolled up now, rolled up before, still open, expired. The rows are made up."""
    def at(text: str) -> dt.datetime:
        return dt.datetime.fromisoformat(text)

    raw_rows = [(1, at("2025-06-07 10:05:00"), 7), (2, at("2025-06-07 11:05:00"), 7), (3, at("2025-06-08 10:05:00"), 7),
                (4, at("2025-06-09 12:05:00"), 7), (5, at("2020-01-01 00:00:00"), 7), (6, at("2020-01-01 00:00:00"), 8)]
    raw = spark.createDataFrame([r + (None,) * (len(MEASUREMENTS) - 3) for r in raw_rows], MEASUREMENTS)
    hours = [(at("2025-06-07 11:00:00"), 7), (at("2025-06-08 10:00:00"), 7), (at("2020-01-01 00:00:00"), 7),
             (at("2020-01-01 00:00:00"), 8), (at("2025-06-01 00:00:00"), 7)]
    hourly = spark.createDataFrame([(i, h, d, 1) + (None,) * (len(HOURLY) - 4) for i, (h, d) in enumerate(hours)], HOURLY)
    names = f"raw_{os.getpid()}", f"hourly_{os.getpid()}"
    maintenance.create_dated_table(raw, names[0], str(tmp_path / "raw"))
    maintenance.create_dated_table(hourly, names[1], str(tmp_path / "hourly"), "ts_hour")
    files = {p: p.stat().st_mtime_ns for p in tmp_path.rglob("*.parquet")}
    steps = maintenance.maintenance_pass(spark, *names, as_of="2025-06-09 12:30:00")
    assert [tuple(r) for r in steps.collect()] == [("hourly_incremental", 1), ("raw_purge", 1), ("raw_retention", 2), ("hourly_retention", 2)]
    assert sorted(r.id for r in maintenance.rows_of(spark, names[0]).collect()) == [2, 3, 4]
    assert maintenance.rows_of(spark, names[1]).count() == spark.table(names[1]).count() == 4
    changed = {p.parent.name for p, t in files.items() if not p.exists() or p.stat().st_mtime_ns != t}
    assert changed == {"ts_date=2025-06-07"}
    for name in names:
        spark.sql(f"DROP TABLE {name}")


def test_purge_leaves_no_table_behind(spark, small):
    before = {t.name for t in spark.catalog.listTables()}
    assert Q.raw_purge(spark, small).count() + Q.pending_hours(spark, small).count() == Q.storage_conform(spark, small).count()
    assert {t.name for t in spark.catalog.listTables()} == before


def test_refreshed_hours_replace_their_dates(spark, small):
    """The stored table after a refresh equals the archive merged with the recomputed hours, row by row."""
    archive, fresh = read_table(spark, small, "hourly_archive"), Q.hourly_rollup(spark, small)
    found, wanted = Q.hourly_upsert(spark, small), M.hourly_upsert(archive, fresh)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, wanted.collect()))
