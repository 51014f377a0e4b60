"""The ingest job: one parse of the message log feeding every table.

Parsing JSON is the expensive step. A run with several outputs (measurements,
registry, rejects, points, outcome counts) therefore classifies the log once,
writes the readings as a staged table in the run's folder, and reads every output
from that table. Writing it also cuts the lineage: a lost executor costs a
re-read of the staged files, not a re-parse of the log. A run with one output
sets ``store`` to false and writes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.mac import device_key
from sensorlake.operators import conform, devices, messages, readings as rd
from sensorlake.schemas import MEASUREMENT_COLUMNS
from sensorlake.session import spread, use_utc


@dataclass
class Ingest:
    """Inputs and lazily materialised stages of one ingest run under ``workdir``."""

    spark: SparkSession
    messages: DataFrame
    tag_names: DataFrame
    gateway_names: DataFrame
    known_devices: DataFrame | None
    workdir: str
    offset_seconds: float = 0.0
    normalized_names: bool = False
    store: bool = True
    _cache: dict = field(default_factory=dict)

    def __post_init__(self) -> None:
        use_utc(self.spark)

    def classified(self) -> DataFrame:
        return messages.classify_messages(spread(self.messages))

    def plan(self) -> DataFrame:
        """Every message with its outcome; processed ones with reading columns and reject reasons."""
        # No filter sits above the parse: outcome-dependent columns use CASE instead,
        # so the optimizer never copies the parse into a pushed-down predicate.
        rows = rd.readings(self.classified(), self.tag_names, self.gateway_names,
                           self.offset_seconds, self.normalized_names,
                           processed_only=False, keep=("outcome", "errors"))
        processed = F.col("outcome") == "processed"
        return conform.with_reasons(rows).select(
            *[F.when(processed, F.col(c)).alias(c) if c not in ("msg_id", "received_at") else F.col(c)
              for c in rd.READING_COLUMNS],
            F.when(processed, device_key(F.col("device_id"), F.col("gateway_id"))).alias("device_fk"),
            "outcome", "errors", F.when(processed, F.col("reasons")).alias("reasons"))

    def rows(self, *columns: str) -> DataFrame:
        """The plan's ``columns``, from the staged table if the run stores one."""
        if not self.store:
            return messages.fence(self.plan().select(*columns))
        if "staged" not in self._cache:
            path = f"{self.workdir}/staged"
            self.plan().write.mode("overwrite").parquet(path)
            self._cache["staged"] = self.spark.read.parquet(path)
        return self._cache["staged"].select(*columns)

    # Outputs ----------------------------------------------------------------
    def readings(self) -> DataFrame:
        return self.rows(*rd.READING_COLUMNS, "outcome").filter(F.col("outcome") == "processed").drop("outcome")

    def accepted(self) -> DataFrame:
        """Readings that were stored as measurements, with their device key."""
        return (self.rows(*rd.READING_COLUMNS, "device_fk", "outcome", "reasons")
                .filter((F.col("outcome") == "processed") & (F.size("reasons") == 0)).drop("outcome", "reasons"))

    def measurements(self, keep: tuple[str, ...] = ()) -> DataFrame:
        """Measurement rows, with the reading columns ``keep`` added."""
        rows = self.rows("msg_id", "ts", "device_fk", *conform.COLUMN_LIMITS, "outcome", "reasons", *keep)
        accepted = rows.filter((F.col("outcome") == "processed") & (F.size("reasons") == 0))
        return conform.measurement_row(accepted, keep=keep).select(*MEASUREMENT_COLUMNS, *keep)

    def outcome_rows(self) -> DataFrame:
        columns = ("msg_id", "received_at", "outcome", "errors")
        return self.rows(*columns) if self.store else messages.fence(self.classified().select(*columns))

    def registry(self) -> DataFrame:
        """Registry after the upsert, written once and read back."""
        if "registry" not in self._cache:
            known = self.known_devices
            if known is None:
                from sensorlake.schemas import DEVICES
                known = self.spark.createDataFrame([], DEVICES)
            reg = devices.device_registry(known, self.accepted())
            path = f"{self.workdir}/devices"
            reg.write.mode("overwrite").parquet(path)
            self._cache["registry"] = self.spark.read.parquet(path)
        return self._cache["registry"]

    def rejects(self) -> DataFrame:
        invalid = F.col("outcome") == "invalid_schema"
        return (self.rows("msg_id", "outcome", "errors", "reasons")
                .filter(invalid | ((F.col("outcome") == "processed") & (F.size("reasons") > 0)))
                .select("msg_id", F.when(invalid, "schema").otherwise("storage").alias("stage"),
                        F.when(invalid, F.col("errors")).otherwise(F.col("reasons")).alias("reasons")))

    def outcomes(self) -> DataFrame:
        return messages.ingest_outcomes(self.outcome_rows())
