"""Continuous ingest of the message log in micro-batches.

Each micro-batch runs the batch ingest on its own rows and writes:

* measurements, partitioned by UTC date and batch id,
* rejects, points and outcome counts, partitioned by batch id,
* a new version of the pair activity and of the device registry.

Every write replaces only the partitions of its own batch, so when a batch is
replayed after a failure (Spark re-runs the last uncommitted batch from the
checkpoint) it overwrites its earlier attempt: nothing is lost and nothing is
written twice. Of the activity and the registry two versions exist at most: a
batch reads the newest earlier one and overwrites the other. Empty batches write
nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import devices, points as pts
from sensorlake.plans.batch import BACKENDS
from sensorlake.plans.ingest import Ingest
from sensorlake.plans.sinks import append_measurements, read_measurements, write_by_batch
from sensorlake.schemas import DEVICES
from sensorlake.sources.messages import stream_log
from sensorlake.sources.tables import read_written

# Micro-batch interval of the continuous job.
DEFAULT_TRIGGER = "5 seconds"


@dataclass
class StreamTables:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def measurements(self, spark: SparkSession) -> DataFrame:
        return read_measurements(spark, self.path("measurements"))

    def rejects(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("stage", T.StringType()),
                               T.StructField("reasons", T.ArrayType(T.StringType()))])
        return read_written(spark, self.path("rejects"), schema, {"batch_id": T.StringType()}).drop("batch_id")

    def points(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("measurement", T.StringType()),
                               T.StructField("tags", T.MapType(T.StringType(), T.StringType())),
                               T.StructField("fields", T.MapType(T.StringType(), T.DoubleType())),
                               T.StructField("time_ms", T.LongType())])
        return read_written(spark, self.path("points"), schema, {"batch_id": T.StringType()}).drop("batch_id")

    def registry(self, spark: SparkSession) -> DataFrame:
        newest, _ = newest_version(spark, self.path("devices"))
        return spark.createDataFrame([], DEVICES) if newest is None else newest

    def outcomes(self, spark: SparkSession) -> DataFrame:
        from sensorlake.operators.messages import OUTCOMES
        schema = T.StructType([T.StructField("outcome", T.StringType()), T.StructField("messages", T.LongType())])
        counts = read_written(spark, self.path("outcomes"), schema, {"batch_id": T.StringType()})
        zeros = spark.createDataFrame([(o, 0, i) for i, o in enumerate(OUTCOMES)], "outcome string, messages long, _o int")
        return (counts.select("outcome", "messages", F.lit(None).cast("int").alias("_o")).unionByName(zeros)
                .groupBy("outcome").agg(F.sum("messages").alias("messages"), F.min("_o").alias("_o"))
                .coalesce(1).sortWithinPartitions("_o").drop("_o"))


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> tuple[DataFrame | None, str]:
    """The newest stored version (optionally older than ``before``) and the folder that the next one may overwrite."""
    found = []
    for slot in (0, 1):
        try:
            table = spark.read.parquet(f"{path}/{slot}")
        except AnalysisException:
            continue
        version = table.agg(F.max("version")).first()[0]
        if version is not None and (before is None or version < before):
            found.append((version, slot, table))
    if not found:
        return None, f"{path}/0"
    _, slot, table = max(found, key=lambda f: f[0])
    return table.drop("version"), f"{path}/{1 - slot}"


def _write_version(df: DataFrame, folder: str, version: int) -> DataFrame:
    df.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.parquet(folder).drop("version")


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, tables: StreamTables,
                  tag_names: DataFrame, gateway_names: DataFrame, known_devices: DataFrame,
                  backend: str = "both") -> None:
    """The ingest of one micro-batch; safe to run again for the same ``batch_id``.

    The batch is parsed once, into a staging folder that the next batch reuses,
    and every enabled sink reads it from there.
    """
    if batch.isEmpty():
        return
    run = Ingest(spark=spark, messages=batch, tag_names=tag_names, gateway_names=gateway_names,
                 known_devices=known_devices, workdir=tables.path("_staged"))
    write_by_batch(run.rejects(), tables.path("rejects"), batch_id)
    counts = run.outcome_rows().groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    write_by_batch(counts, tables.path("outcomes"), batch_id)
    if backend in ("both", "influxdb"):
        write_by_batch(pts.timeseries_points(run.readings()), tables.path("points"), batch_id)
    if backend not in ("both", "mariadb"):
        return
    append_measurements(run.measurements(), tables.path("measurements"), batch_id)
    activity = devices.pair_activity(devices.stored_readings(run.accepted()))
    earlier, free = newest_version(spark, tables.path("activity"), before=batch_id)
    if earlier is not None:
        activity = devices.merge_activity(earlier, activity)
    merged = _write_version(activity, free, batch_id)
    _, free = newest_version(spark, tables.path("devices"), before=batch_id)
    _write_version(devices.upsert_registry(known_devices, merged), free, batch_id)


def start_stream_ingest(spark: SparkSession, log_path: str, tag_names: DataFrame, gateway_names: DataFrame,
                        known_devices: DataFrame | None, out_dir: str, checkpoint: str,
                        available_now: bool = False, trigger: str = DEFAULT_TRIGGER,
                        max_files_per_trigger: int | None = None, backend: str = "both") -> StreamingQuery:
    """Starts the continuous ingest; with ``available_now`` it stops once the log is consumed.

    ``backend`` names the sinks: ``mariadb`` for the measurement table and the
    registry, ``influxdb`` for the points, or ``both``.
    """
    if backend not in BACKENDS:
        raise ValueError(f"backend must be one of {BACKENDS}")
    tables = StreamTables(out_dir)
    known = known_devices if known_devices is not None else spark.createDataFrame([], DEVICES)
    stream = stream_log(spark, log_path, max_files_per_trigger)
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, bid: process_batch(spark, df, bid, tables, tag_names, gateway_names, known, backend))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start()
