"""Named queries over a folder of stored tables.

Each function takes a session and the folder holding the tables
(``gateway_messages``, ``tag_names``, ``gateway_names``, ``known_devices``,
``hourly_archive``, ``gateway_configs``, ``config_requests``, one Parquet file
each) and returns a DataFrame. Jobs that write tables do so in a fresh folder
under the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import climate as C
from sensorlake.operators import calculated as calc
from sensorlake.operators import conform, contact, devices, frames, maintenance, messages, points, rollup, series, trends
from sensorlake.operators import readings as readings_ops
from sensorlake.plans import batch, catalog, sinks
from sensorlake.plans import maintenance as maintenance_job
from sensorlake.plans.ingest import Ingest
from sensorlake.schemas import HOURLY, HOURLY_COLUMNS, HOURLY_KEY
from sensorlake.session import fresh_workspace, use_utc, with_repeated_keys
from sensorlake.sources.messages import stream_log
from sensorlake.sources.tables import read_table, read_written, table_path
from sensorlake.streaming import ingest as stream_ingest_job
from sensorlake.streaming import alarms, monitors


def _log(spark: SparkSession, sf_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, sf_dir, "gateway_messages")


def _readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings of the whole log, computed as they are read; nothing is stored."""
    return ingest_run(spark, sf_dir, store=False).readings()


def _measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurement rows of the whole log, computed as they are read; nothing is stored."""
    return ingest_run(spark, sf_dir, store=False).measurements()


def ingest_run(spark: SparkSession, sf_dir: str, label: str = "ingest", store: bool = True) -> Ingest:
    """An ingest run over the folder's log; with ``store`` it is staged in a fresh workspace."""
    use_utc(spark)
    return Ingest(spark=spark, messages=_log(spark, sf_dir),
                  tag_names=read_table(spark, sf_dir, "tag_names"),
                  gateway_names=read_table(spark, sf_dir, "gateway_names"),
                  known_devices=read_table(spark, sf_dir, "known_devices"),
                  workdir=fresh_workspace(spark, label) if store else "", store=store)


# Derived metrics over measurement rows ----------------------------------------

def _metric(spark: SparkSession, sf_dir: str, *cols) -> DataFrame:
    return _measurements(spark, sf_dir).select("id", *cols)


def equilibrium_vapor_pressure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Saturation vapour pressure (Pa) of every measurement."""
    return _metric(spark, sf_dir, C.vapor_pressure(F.col("temperature")).alias("equilibrium_vapor_pressure"))


def dew_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dew point (°C) of every measurement, defined at or above 0 °C."""
    return _metric(spark, sf_dir, C.dew_point(F.col("temperature"), F.col("humidity")).alias("dew_point"))


def dew_point_below_freezing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Dew point (°C) of every measurement with the water formula below 0 °C as well."""
    return _metric(spark, sf_dir, C.dew_point(F.col("temperature"), F.col("humidity"),
                                              below_freezing=True).alias("dew_point"))


def frost_point(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frost point below 0 °C, the dew point otherwise."""
    return _metric(spark, sf_dir, C.frost_point(F.col("temperature"), F.col("humidity")).alias("frost_point"))


def absolute_humidity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Absolute humidity (g/m³) of every measurement."""
    return _metric(spark, sf_dir, C.absolute_humidity(F.col("temperature"), F.col("humidity"))
                   .alias("absolute_humidity"))


def air_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Density of moist air (kg/m³) of every measurement."""
    return _metric(spark, sf_dir, C.air_density(F.col("temperature"), F.col("humidity"), F.col("pressure"))
                   .alias("air_density"))


def vapor_pressure_deficit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Vapour pressure deficit (kPa), not clamped."""
    return _metric(spark, sf_dir, C.vapor_pressure_deficit(F.col("temperature"), F.col("humidity"))
                   .alias("vapor_pressure_deficit"))


def acceleration_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length of each measurement's acceleration vector (g)."""
    x, y, z = F.col("acceleration_x"), F.col("acceleration_y"), F.col("acceleration_z")
    return _metric(spark, sf_dir, C.acceleration_total(x, y, z).alias("acceleration_total"))


def acceleration_angles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Angle between the acceleration vector and each axis (degrees)."""
    x, y, z = F.col("acceleration_x"), F.col("acceleration_y"), F.col("acceleration_z")
    return _metric(spark, sf_dir, C.acceleration_angle(x, x, y, z).alias("acceleration_angle_x"),
                   C.acceleration_angle(y, x, y, z).alias("acceleration_angle_y"),
                   C.acceleration_angle(z, x, y, z).alias("acceleration_angle_z"))


def battery_percentage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Battery charge estimate (%) from the voltage."""
    return _metric(spark, sf_dir, C.battery_percentage(F.col("battery_voltage")).alias("battery_percentage"))


def temperature_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Temperature in Fahrenheit and Kelvin."""
    t = F.col("temperature")
    return _metric(spark, sf_dir, C.temperature_fahrenheit(t).alias("temperature_fahrenheit"),
                   C.temperature_kelvin(t).alias("temperature_kelvin"))


def pressure_units(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pressure in hPa, mmHg and inHg, rounded to 4 decimals."""
    p = F.col("pressure")
    return _metric(spark, sf_dir, C.pressure_in(p, C.PA_PER_HPA).alias("pressure_hectopascals"),
                   C.pressure_in(p, C.PA_PER_MMHG).alias("pressure_millimeters_of_mercury"),
                   C.pressure_in(p, C.PA_PER_INHG).alias("pressure_inches_of_mercury"))


# Messages --------------------------------------------------------------------

def message_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The landed message log exactly as stored."""
    return _log(spark, sf_dir)


def topic_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages matching the default subscription ``ruuvi/#``."""
    return messages.topic_filter(_log(spark, sf_dir))


def message_guard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages that pass the size and topic guard."""
    return messages.message_guard(_log(spark, sf_dir))


def payload_parse(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each guarded payload is one well-formed JSON text, and its root type."""
    return messages.payload_parse(_log(spark, sf_dir))


def payload_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule violations of each well-formed payload."""
    return messages.payload_validate(ingest_run(spark, sf_dir, store=False).outcome_rows())


def topic_identity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gateway and tag MAC from each guarded message's topic."""
    return messages.topic_identity(_log(spark, sf_dir))


def event_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Event time of each processed message."""
    return _readings(spark, sf_dir).select("msg_id", "ts")


def ingest_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Messages per ingest outcome."""
    return ingest_run(spark, sf_dir, store=False).outcomes()


def ingest_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Processed and invalid messages per minute of arrival."""
    return messages.ingest_rates(ingest_run(spark, sf_dir, store=False).outcome_rows())


# Readings and storage ----------------------------------------------------------

def readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Canonical reading of every processed message."""
    return _readings(spark, sf_dir)


def name_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag and gateway names by exact MAC."""
    return readings_ops.name_lookup(_readings(spark, sf_dir), read_table(spark, sf_dir, "tag_names"),
                          read_table(spark, sf_dir, "gateway_names"))


def name_lookup_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tag and gateway names by normalised MAC."""
    return readings_ops.name_lookup(_readings(spark, sf_dir), read_table(spark, sf_dir, "tag_names"),
                          read_table(spark, sf_dir, "gateway_names"), normalized=True)


def storage_conform(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Typed measurement rows of the readings that fit the storage limits."""
    return _measurements(spark, sf_dir)


def ingest_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantined messages with their reasons."""
    return ingest_run(spark, sf_dir, store=False).rejects()


# Devices -------------------------------------------------------------------------

def device_registry(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registry after upserting the log's device pairs."""
    return ingest_run(spark, sf_dir, "registry").registry()


def device_key(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Device key of every reading and whether the upserted registry holds it."""
    run = ingest_run(spark, sf_dir, "device-key")
    return devices.device_keys(run.readings(), run.registry())


def device_orphans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Device pairs with measurements but no stored registry row."""
    return devices.device_orphans(ingest_run(spark, sf_dir, store=False).accepted(),
                                  read_table(spark, sf_dir, "known_devices"))


def device_latest_ts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Newest measurement time per device."""
    return calc.device_latest_ts(_measurements(spark, sf_dir))


# Views -----------------------------------------------------------------------------

def measurements_calculated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements with registry labels and every derived metric."""
    run = ingest_run(spark, sf_dir, "calculated")
    return calc.measurements_calculated(run.measurements(), run.registry())


def latest_measurements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calculated rows at each device's newest time, matched on tag MAC."""
    run = ingest_run(spark, sf_dir, "latest")
    return calc.latest_measurements(run.measurements(), run.registry())


def latest_per_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Calculated rows at the newest time of their own device key."""
    run = ingest_run(spark, sf_dir, "latest-device")
    return calc.latest_per_device(run.measurements(), run.registry())


def hourly_calculated(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stored hourly rows labelled with the stored registry."""
    return calc.hourly_calculated(read_table(spark, sf_dir, "hourly_archive"),
                                  read_table(spark, sf_dir, "known_devices"))


# Rollups ---------------------------------------------------------------------------

def hourly_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly rows of every closed hour of the log."""
    return rollup.hourly_rollup(_measurements(spark, sf_dir))


def movement_delta(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Movement counter change per device and closed hour."""
    return rollup.movement_delta(_measurements(spark, sf_dir))


def pending_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closed-hour rows not yet rolled up in the stored hourly table."""
    return rollup.pending_hours(ingest_run(spark, sf_dir).measurements(), read_table(spark, sf_dir, "hourly_archive"))


def late_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Closed-hour rows whose device-hour is already stored, so never counted."""
    return rollup.late_readings(ingest_run(spark, sf_dir).measurements(), read_table(spark, sf_dir, "hourly_archive"))


def hourly_dew_point_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly temperature range and average dew point of each sensor, with names."""
    run = ingest_run(spark, sf_dir, "dew-range")
    return rollup.hourly_dew_point_range(rollup.hourly_rollup(run.measurements()), run.registry())


# Frames ------------------------------------------------------------------------------

def frame_decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Metrics decoded from each processed message's raw format-5 frame."""
    return frames.frame_decode(_readings(spark, sf_dir))


def frame_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings' metrics with gaps filled from their raw frames; the filled table is rewritten."""
    workdir = fresh_workspace(spark, "backfill")
    # Stored once filled, so that each payload is parsed and each frame decoded only once for both tables.
    frames.backfilled_readings(_readings(spark, sf_dir)).drop("raw_data", "coordinates", "provider_id", "received_at").write.parquet(
        f"{workdir}/readings")
    filled = spark.read.parquet(f"{workdir}/readings")
    conform.storage_conform(filled).write.parquet(f"{workdir}/measurements_backfilled")
    return frames.filled_metrics(filled)


def battery_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Average battery voltage and charge per sensor and day, to plan battery replacements."""
    return trends.battery_trend(_readings(spark, sf_dir))


def battery_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each sensor's battery will be empty, from the trend since the last new battery."""
    return trends.battery_forecast(battery_trend(spark, sf_dir))


def greenhouse_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How long each day the air at every sensor was too humid, ideal or too dry for plants."""
    return series.greenhouse_report(_readings(spark, sf_dir))


def regular_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every sensor's temperature, humidity and pressure at each full five minutes."""
    return series.regular_series(_readings(spark, sf_dir))


def sensor_outliers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Readings that can't be true, judged by what the sensor measured just before and after."""
    return series.sensor_outliers(_readings(spark, sf_dir))


def sensor_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stay of a sensor near a gateway, by the strongest signal."""
    return contact.sensor_locations(_readings(spark, sf_dir), read_table(spark, sf_dir, "gateway_names"))


def clock_skew_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distribution of event time minus arrival time per gateway, to find clocks that drift or count from boot."""
    return trends.clock_skew_report(_readings(spark, sf_dir))


def cold_chain_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily food-safety record of every sensor over the stored hours and the log's closed ones."""
    run = ingest_run(spark, sf_dir, "cold-chain")
    hourly_now = maintenance.hourly_incremental(_archive(spark, sf_dir), run.measurements())
    return trends.cold_chain_report(hourly_now, run.registry(), read_table(spark, sf_dir, "tag_names"))


def sensor_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One series per sensor, with what several gateways heard and what was delivered twice merged."""
    return trends.sensor_timeline(_readings(spark, sf_dir))


def gateway_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each gateway went offline and came back, from its status messages."""
    return contact.gateway_outages(_log(spark, sf_dir))


def device_silence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stretches of more than an hour in which no gateway heard a sensor."""
    return contact.device_silence(_readings(spark, sf_dir), read_table(spark, sf_dir, "known_devices"))


# Points and sinks ----------------------------------------------------------------------

def timeseries_points(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Time-series point of every reading with a time and at least one field."""
    return points.timeseries_points(_readings(spark, sf_dir))


def timeseries_points_long(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per point and field."""
    return points.timeseries_points_long(points.timeseries_points(_readings(spark, sf_dir)))


def line_protocol_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Points written as line-protocol text files; returns each point's line."""
    run = ingest_run(spark, sf_dir, "line-protocol")
    path = f"{run.workdir}/points"
    points.timeseries_points(run.readings()).write.mode("overwrite").parquet(path)
    lines = points.line_protocol(spark.read.parquet(path))
    sinks.write_line_protocol(lines, f"{run.workdir}/line_protocol")
    return lines


def measurements_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fact table after appending the log's rows in daily batches, with one batch retried."""
    run = ingest_run(spark, sf_dir, "append")
    return batch.measurements_in_batches(run, f"{run.workdir}/measurements")


def sink_fanout(spark: SparkSession, sf_dir: str, backend: str = "both") -> DataFrame:
    """Rows that the continuous ingest writes to each sink enabled by ``backend``."""
    tables = _stream_tables(spark, sf_dir, "fanout", backend)
    return batch.sink_counts(tables.measurements(spark) if backend != "influxdb" else None,
                             tables.points(spark) if backend != "mariadb" else None)


def batch_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The whole ingest job; returns the measurement table it wrote."""
    run = ingest_run(spark, sf_dir, "batch")
    out = batch.run_batch_ingest(run, f"{run.workdir}/out")
    return sinks.read_measurements(spark, out.measurements)


# Streaming -----------------------------------------------------------------------------

def _log_path(sf_dir: str) -> str:
    return table_path(sf_dir, "gateway_messages")


def _stream_tables(spark: SparkSession, sf_dir: str, label: str, backend: str = "both",
                   max_files_per_trigger: int = 1000) -> stream_ingest_job.StreamTables:
    """Tables of the continuous ingest after it has consumed the log."""
    use_utc(spark)
    ws = fresh_workspace(spark, label)
    stream_ingest_job.start_stream_ingest(
        spark, _log_path(sf_dir), read_table(spark, sf_dir, "tag_names"),
        read_table(spark, sf_dir, "gateway_names"), read_table(spark, sf_dir, "known_devices"),
        f"{ws}/tables", f"{ws}/checkpoint", available_now=True, max_files_per_trigger=max_files_per_trigger,
        backend=backend).awaitTermination()
    return stream_ingest_job.StreamTables(f"{ws}/tables")


def stream_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Continuous ingest of the log run until it is consumed; returns the measurement table."""
    return _stream_tables(spark, sf_dir, "stream-ingest").measurements(spark)


def stream_outcomes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Running outcome counts of the message stream, after consuming the log."""
    ws = fresh_workspace(spark, "stream-outcomes")
    monitors.start_outcome_monitor(stream_log(spark, _log_path(sf_dir)), f"{ws}/counts",
                                   f"{ws}/checkpoint", available_now=True).awaitTermination()
    return monitors.read_outcomes(spark, f"{ws}/counts")


def stream_ingest_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-minute processed and invalid counts maintained over the message stream."""
    ws = fresh_workspace(spark, "stream-rates")
    monitors.start_rate_monitor(stream_log(spark, _log_path(sf_dir)), f"{ws}/rates",
                                f"{ws}/checkpoint", available_now=True).awaitTermination()
    return monitors.read_rates(spark, f"{ws}/rates")


def stream_hourly(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly rows emitted by the streaming rollup once event time closed their hour."""
    ws = fresh_workspace(spark, "stream-hourly")
    monitors.start_hourly_stream(stream_log(spark, _log_path(sf_dir)), read_table(spark, sf_dir, "tag_names"),
                                 read_table(spark, sf_dir, "gateway_names"), f"{ws}/hourly",
                                 f"{ws}/checkpoint", available_now=True).awaitTermination()
    return spark.read.schema(HOURLY).parquet(f"{ws}/hourly")


def stream_temperature_alarms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stretches in which a sensor was warmer than 8 °C, kept up to date over the message stream."""
    ws = fresh_workspace(spark, "alarms")
    alarms.start_temperature_alarms(stream_log(spark, _log_path(sf_dir)), read_table(spark, sf_dir, "tag_names"),
                                    read_table(spark, sf_dir, "gateway_names"), f"{ws}/tables", f"{ws}/checkpoint",
                                    available_now=True).awaitTermination()
    return alarms.read_alarms(spark, f"{ws}/tables")


# Maintenance ------------------------------------------------------------------------------

def _archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "hourly_archive")


def _read_hourly(spark: SparkSession, path: str) -> DataFrame:
    return read_written(spark, path, HOURLY, {"ts_date": T.DateType()}).select(*HOURLY_COLUMNS)


def hourly_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The hourly table after appending rollups of the not-yet-aggregated closed hours."""
    table = f"{fresh_workspace(spark, 'hourly-incremental')}/measurements_hourly"
    stored = maintenance_job.write_dated(_archive(spark, sf_dir), table, "ts_hour")
    new_rows = maintenance.hourly_incremental_rows(stored, _measurements(spark, sf_dir))
    sinks.by_date(new_rows, "ts_hour").write.mode("append").partitionBy("ts_date").parquet(table)
    return _read_hourly(spark, table)


def _refresh(spark: SparkSession, sf_dir: str, label: str, keep: list[str]) -> DataFrame:
    workdir = fresh_workspace(spark, label)
    table = f"{workdir}/measurements_hourly"
    stored = maintenance_job.write_dated(_archive(spark, sf_dir), table, "ts_hour")
    fresh = maintenance_job.write_dated(hourly_rollup(spark, sf_dir), f"{workdir}/rollup", "ts_hour")
    merged = maintenance.merge_affected(stored, fresh, keep)
    # Merged rows are staged before they replace partitions of the table that they were read from.
    staged = maintenance_job.write_dated(merged, f"{workdir}/refresh_staged", "ts_hour")
    (sinks.by_date(staged, "ts_hour").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ts_date").parquet(table))
    return _read_hourly(spark, table)


def hourly_upsert(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly table refreshed from a full recomputation, keeping the never-updated columns."""
    return _refresh(spark, sf_dir, "hourly-upsert", maintenance.UPSERT_KEEPS)


def hourly_refresh_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly table refreshed from a full recomputation in every value column."""
    return _refresh(spark, sf_dir, "hourly-refresh", [])


def _rewrite_raw(run: Ingest, result: DataFrame, label: str) -> DataFrame:
    return maintenance_job.write_dated(result, f"{run.workdir}/{label}", "ts")


def raw_purge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw table after the dates with rows that this run rolls up were rewritten; late rows are kept."""
    with maintenance_job.dated_table(_measurements(spark, sf_dir), "measurements") as raw:
        path = f"{fresh_workspace(spark, 'raw-purge')}/hours"
        rollup.pending_rows(spark.table(raw), _archive(spark, sf_dir)).select(*HOURLY_KEY).distinct().write.parquet(path)
        maintenance_job.delete_hours(spark, raw, spark.read.parquet(path))
        return maintenance_job.rows_of(spark, raw)


def raw_purge_by_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw table without closed hours present in the hourly table for any device."""
    run = ingest_run(spark, sf_dir, "raw-purge-hour")
    meas = run.measurements()
    hourly_now = _archive(spark, sf_dir).unionByName(
        maintenance.hourly_incremental_rows(_archive(spark, sf_dir), meas))
    return _rewrite_raw(run, maintenance.raw_purge_by_hour(meas, hourly_now), "measurements")


def raw_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw table after its dates older than 730 days were dropped and the boundary date rewritten."""
    with maintenance_job.dated_table(_measurements(spark, sf_dir), "measurements") as raw:
        maintenance_job.expire_dates(spark, raw)
        return maintenance_job.rows_of(spark, raw)


def raw_retention_capped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw retention deleting at most 5,000 expired rows, oldest first."""
    run = ingest_run(spark, sf_dir, "raw-retention-capped")
    return _rewrite_raw(run, maintenance.raw_retention_capped(run.measurements()), "measurements")


def hourly_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hourly table (after the incremental rollup) without rows older than 1,095 days."""
    run = ingest_run(spark, sf_dir, "hourly-retention")
    hourly_now = maintenance.hourly_incremental(_archive(spark, sf_dir), run.measurements())
    with maintenance_job.dated_table(hourly_now, "measurements_hourly", "ts_hour") as hourly:
        maintenance_job.expire_dates(spark, hourly, days=maintenance.DEFAULT_HOURLY_RETENTION_DAYS, ts_col="ts_hour")
        return maintenance_job.rows_of(spark, hourly)


def maintenance_pass(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One maintenance pass with every step enabled; rows affected per step."""
    with (maintenance_job.dated_table(_measurements(spark, sf_dir), "measurements") as raw,
          maintenance_job.dated_table(_archive(spark, sf_dir), "measurements_hourly", "ts_hour") as hourly):
        return maintenance_job.maintenance_pass(spark, raw, hourly)


def sql_views(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Registers the three tables and three views; one row per relation."""
    run = ingest_run(spark, sf_dir, "views")
    meas = run.measurements()
    hourly_now = maintenance.hourly_incremental(_archive(spark, sf_dir), meas)
    return catalog.register_views(spark, meas, run.registry(), hourly_now)


# Gateway configuration ---------------------------------------------------------------------
