"""The whole ingest job over a landed log, as one batch.

Outputs, each a folder under the job's output folder:

* ``measurements``  fact table partitioned by UTC date (and delivery batch)
* ``devices``       device registry after the upsert
* ``rejects``       quarantined messages with reasons
* ``points``        time-series points; ``line_protocol`` their text form
* ``outcomes``      message count per ingest outcome

Every table is overwritten as a whole, so running the job again on the same
input leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators import points as pts
from sensorlake.plans.ingest import Ingest
from sensorlake.plans.sinks import append_measurements, by_date, read_measurements, write_line_protocol

BACKENDS = ("both", "mariadb", "influxdb")


@dataclass
class BatchOutputs:
    root: str

    @property
    def measurements(self) -> str:
        return f"{self.root}/measurements"

    @property
    def devices(self) -> str:
        return f"{self.root}/devices"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def points(self) -> str:
        return f"{self.root}/points"

    @property
    def line_protocol(self) -> str:
        return f"{self.root}/line_protocol"

    @property
    def outcomes(self) -> str:
        return f"{self.root}/outcomes"


def run_batch_ingest(run: Ingest, out_dir: str, backend: str = "both", batch_id: str = "0") -> BatchOutputs:
    """Write every output of one ingest run; returns where they are."""
    if backend not in BACKENDS:
        raise ValueError(f"backend must be one of {BACKENDS}")
    out = BatchOutputs(out_dir)
    spark = run.spark
    if backend in ("both", "mariadb"):
        (by_date(run.measurements().withColumn("batch_id", F.lit(batch_id)), "ts")
         .write.mode("overwrite").partitionBy("ts_date", "batch_id").parquet(out.measurements))
        run.registry().write.mode("overwrite").parquet(out.devices)
    run.rejects().write.mode("overwrite").parquet(out.rejects)
    if backend in ("both", "influxdb"):
        points = pts.timeseries_points(run.readings())
        points.write.mode("overwrite").parquet(out.points)
        write_line_protocol(pts.line_protocol(spark.read.parquet(out.points)), out.line_protocol)
    run.outcomes().write.mode("overwrite").parquet(out.outcomes)
    return out


def sink_counts(measurements: DataFrame | None, points: DataFrame | None) -> DataFrame:
    """Rows written per enabled sink, 0 for one that got none; a disabled sink is None."""
    tables = [(name, t) for name, t in (("table", measurements), ("points", points)) if t is not None]
    counts = [t.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("sink"), "rows") for name, t in tables]
    return counts[0] if len(counts) == 1 else counts[0].unionByName(counts[1])


def measurements_in_batches(run: Ingest, table_path: str, retry_first: bool = True) -> DataFrame:
    """Append the run's measurement rows in delivery batches (one per arrival day).

    All batches are written by one job, each into its own partitions; the first
    batch is then written again, as a retry would, which replaces rather than
    duplicates its rows. Returns the table read back.
    """
    accepted = run.measurements(keep=("received_at",)).withColumn(
        "_batch", F.date_format("received_at", "yyyyMMdd")).drop("received_at")
    (by_date(accepted.withColumnRenamed("_batch", "batch_id"), "ts")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ts_date", "batch_id").parquet(table_path))
    if retry_first:
        first = accepted.agg(F.min("_batch")).first()[0]
        if first is not None:
            append_measurements(accepted.filter(F.col("_batch") == first).drop("_batch"), table_path, first)
    return read_measurements(run.spark, table_path)
