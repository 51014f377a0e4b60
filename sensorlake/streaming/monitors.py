"""Streaming monitors: running outcome counts, per-minute rates, event-time hourly rollup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators import conform, messages, readings as rd
from sensorlake.operators.messages import fence
from sensorlake.operators.rollup import hourly_rollup_of
from sensorlake.schemas import MEASUREMENT_COLUMNS

# A device clock more than this far ahead of arrival cannot close hours for everyone.
DEFAULT_MAX_CLOCK_AHEAD = "1 hour"


def _overwrite_sink(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def start_outcome_monitor(stream: DataFrame, out_path: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Running message count per outcome, rewritten after every micro-batch.

    The counts live in the query's state store, so a restart from the checkpoint
    neither loses nor double-counts messages.
    """
    counts = messages.classify_messages(stream).groupBy("outcome").agg(F.count(F.lit(1)).alias("messages"))
    w = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_overwrite_sink(out_path)))
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_outcomes(spark: SparkSession, out_path: str) -> DataFrame:
    """The monitored counts with every outcome present."""
    zeros = spark.createDataFrame([(o, 0) for o in messages.OUTCOMES], "outcome string, _z long")
    counts = spark.read.schema("outcome string, messages long").parquet(out_path)
    return (zeros.join(counts, "outcome", "left")
            .select("outcome", F.coalesce("messages", "_z").cast("bigint").alias("messages")))


def start_rate_monitor(stream: DataFrame, out_path: str, checkpoint: str,
                       available_now: bool = False) -> StreamingQuery:
    """Per-minute processed and invalid counts; late rows still count in their own minute."""
    classified = messages.classify_messages(stream)
    rates = (classified.groupBy(F.date_trunc("minute", "received_at").alias("minute"))
             .agg(F.count_if(F.col("outcome") == "processed").alias("processed"),
                  F.count_if(F.col("outcome") == "invalid_schema").alias("invalid")))
    w = (rates.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_overwrite_sink(out_path)))
    return (w.trigger(availableNow=True) if available_now else w).start()


def read_rates(spark: SparkSession, out_path: str) -> DataFrame:
    r = spark.read.schema("minute timestamp, processed long, invalid long").parquet(out_path)
    return r.select("minute", "processed", "invalid", (F.col("processed") / 60.0).alias("processed_per_second"),
                    (F.col("invalid") / 60.0).alias("invalid_per_second"))


def _stored_rows(stream: DataFrame, tag_names: DataFrame, gateway_names: DataFrame) -> DataFrame:
    """Measurement rows of the stream that pass every rule, with their arrival time."""
    classified = messages.classify_messages(stream)
    rows = rd.readings(classified, tag_names, gateway_names, processed_only=False, keep=("outcome",))
    typed = fence(conform.measurement_row(conform.with_reasons(rows), keep=("outcome", "received_at")))
    return typed.filter((F.col("outcome") == "processed") & (F.size("reasons") == 0))


def _ahead(max_clock_ahead: str) -> Column:
    return F.col("ts") > F.col("received_at") + F.expr(f"INTERVAL {max_clock_ahead}")


def hourly_stream(stream: DataFrame, tag_names: DataFrame, gateway_names: DataFrame,
                  lateness: str = "0 seconds", max_clock_ahead: str = DEFAULT_MAX_CLOCK_AHEAD) -> DataFrame:
    """Streaming hourly rollup: each device-hour is emitted once, whole, after event time has left it.

    The watermark follows the newest reading, less ``lateness``, so an hour closes
    when a reading of a later hour has come. Rows arriving for a closed hour are
    ignored here and left to the incremental batch rollup. Readings whose clock
    runs more than ``max_clock_ahead`` ahead of their arrival do not take part,
    so one broken clock cannot close every device's hour; ``clock_ahead_stream``
    has them.
    """
    accepted = _stored_rows(stream, tag_names, gateway_names).filter(~_ahead(max_clock_ahead))
    hours = (accepted.select(*MEASUREMENT_COLUMNS).withWatermark("ts", lateness)
             .withColumn("ts_hour", F.window("ts", "1 hour")))
    return hourly_rollup_of(hours)


def clock_ahead_stream(stream: DataFrame, tag_names: DataFrame, gateway_names: DataFrame,
                       max_clock_ahead: str = DEFAULT_MAX_CLOCK_AHEAD) -> DataFrame:
    """Measurement rows that the streaming rollup sets aside, as their clock runs too far ahead of their arrival."""
    return (_stored_rows(stream, tag_names, gateway_names).filter(_ahead(max_clock_ahead))
            .select(*MEASUREMENT_COLUMNS, "received_at"))


def start_hourly_stream(stream: DataFrame, tag_names: DataFrame, gateway_names: DataFrame, out_path: str,
                        checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Appends each closed device-hour to a Parquet table exactly once."""
    return _append(hourly_stream(stream, tag_names, gateway_names), out_path, checkpoint, available_now)


def start_clock_ahead_stream(stream: DataFrame, tag_names: DataFrame, gateway_names: DataFrame, out_path: str,
                             checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Appends the readings that the hourly stream sets aside to a Parquet table of their own."""
    return _append(clock_ahead_stream(stream, tag_names, gateway_names), out_path, checkpoint, available_now)


def _append(rows: DataFrame, out_path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    w = (rows.writeStream.outputMode("append").format("parquet").option("path", out_path)
         .option("checkpointLocation", checkpoint))
    return (w.trigger(availableNow=True) if available_now else w).start()
