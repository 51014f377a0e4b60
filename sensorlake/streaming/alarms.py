"""Live alarms for fridges and freezers: stretches in which a sensor is too warm.

A reading may arrive hours late and then extend, join or split stretches that
were already reported. The stream therefore keeps two tables, both in folders by
hour of measurement:

* ``temperatures``  the highest temperature of each sensor and time, as each
  batch brought it,
* ``stretches``     the warm stretches of each sensor within one hour.

A batch adds its readings to the first and works out anew only the hours that it
touches in the second. ``read_alarms`` joins stretches over the hours' edges. As
the highest temperature doesn't depend on order or repetition, neither does the
result, and a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.operators.series import micros, timed_measurements
from sensorlake.plans.ingest import Ingest

WARM_LIMIT = 8.0  # °C
MAX_GAP = "1 hour"
TEMPERATURES = "tag string, t bigint, temperature decimal(7,4)"
STRETCHES = ("tag string, warm boolean, started bigint, last bigint, peak decimal(7,4), readings bigint, after bigint, "
             "opens boolean")


def stretches(temperatures: DataFrame, limit: float = WARM_LIMIT, max_gap: str = MAX_GAP) -> DataFrame:
    """Warm stretches of each sensor within each ``hour``.

    ``after`` is the hour's next reading, null for a stretch that closes the hour;
    ``opens`` marks the one that starts with the hour's first reading. An hour that
    starts cool has a row for that reading too, as it ends what the hour before left open.
    """
    order = Window.partitionBy("tag", "hour").orderBy("t")
    rows = temperatures.groupBy("tag", "hour", "t").agg(F.max("temperature").alias("temperature")).withColumn(
        "warm", F.col("temperature") > F.lit(limit))
    rows = rows.withColumns({"before": F.lag("t").over(order), "after": F.lead("t").over(order), "was": F.lag("warm").over(order)})
    new = F.when(F.col("warm") & F.col("was") & (F.col("t") - F.col("before") <= micros(max_gap)), 0).otherwise(1)
    runs = rows.withColumn("run", F.sum(new).over(order)).where(F.col("warm") | F.col("before").isNull())
    return runs.groupBy("tag", "hour", "warm", "run").agg(
        F.min("t").alias("started"), F.max("t").alias("last"), F.max("temperature").alias("peak"),
        F.count(F.lit(1)).alias("readings"), F.max_by("after", "t").alias("after"),
        F.bool_or(F.col("before").isNull()).alias("opens")).drop("run")


def add_readings(temperatures: DataFrame, batch_id: int, root: str, limit: float = WARM_LIMIT, max_gap: str = MAX_GAP) -> None:
    """Brings the tables under ``root`` up to date with one batch of ``tag``, ``t`` and ``temperature``."""
    spark = temperatures.sparkSession
    hour = F.date_format(F.timestamp_micros("t"), "yyyy-MM-dd-HH")
    staged = f"{root}/batch"
    (temperatures.groupBy("tag", "t").agg(F.max("temperature").alias("temperature")).withColumn("hour", hour)
     .write.mode("overwrite").parquet(staged))
    batch = spark.read.schema(f"{TEMPERATURES}, hour string").parquet(staged)
    touched = [r.hour for r in batch.select("hour").distinct().collect()]
    if not touched:
        return
    by_hour = {"partitionOverwriteMode": "dynamic"}
    (batch.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", F.col("hour"))
     .write.mode("overwrite").options(**by_hour).partitionBy("hour", "batch_id").parquet(f"{root}/temperatures"))
    known = (spark.read.schema(f"{TEMPERATURES}, hour string, batch_id int").option("basePath", f"{root}/temperatures")
             .parquet(*[f"{root}/temperatures/hour={h}" for h in touched]))
    (stretches(known, limit, max_gap).hint("rebalance", F.col("hour"))
     .write.mode("overwrite").options(**by_hour).partitionBy("hour").parquet(f"{root}/stretches"))


def read_alarms(spark: SparkSession, root: str, max_gap: str = MAX_GAP) -> DataFrame:
    """One row per stretch in which a sensor was too warm, as the readings so far have it.

    ``recovered`` is false where the next reading is missing or late. Only the
    first and last stretches of an hour are ordered over a sensor's history.
    """
    gap = micros(max_gap)
    rows = spark.read.schema(f"{STRETCHES}, hour string").parquet(f"{root}/stretches").drop("hour")
    edge = F.col("opens") | F.col("after").isNull()
    inner = rows.where(~edge).withColumn("alarm", F.lit(None).cast("bigint"))
    order = Window.partitionBy("tag").orderBy("started")
    left_open = F.lag(F.col("warm") & F.col("after").isNull()).over(order)
    goes_on = F.col("warm") & F.col("opens") & left_open & (F.col("started") - F.lag("last").over(order) <= gap)
    edges = rows.where(edge).withColumns({"new": F.when(goes_on, 0).otherwise(1), "then": F.lead("started").over(order)})
    edges = edges.withColumns({"alarm": F.sum("new").over(order), "after": F.coalesce("after", "then")})
    return (edges.select(*inner.columns).union(inner).where("warm")
            .groupBy("tag", F.coalesce("alarm", -F.col("started")).alias("alarm"))
            .agg(F.min("started").alias("started"), F.max("last").alias("last"), F.max("peak").alias("peak"),
                 F.sum("readings").alias("readings"), F.max_by("after", "last").alias("after"))
            .select("tag", F.timestamp_micros("started").alias("started_at"), F.timestamp_micros("last").alias("last_at"), "peak",
                    "readings", F.coalesce(F.col("after") - F.col("last") <= gap, F.lit(False)).alias("recovered")))


def start_temperature_alarms(stream: DataFrame, tag_names: DataFrame, gateway_names: DataFrame, root: str, checkpoint: str,
                             available_now: bool = False, limit: float = WARM_LIMIT, max_gap: str = MAX_GAP) -> StreamingQuery:
    """Follows the message log and keeps the tables that ``read_alarms`` reads up to date."""
    def update(batch: DataFrame, batch_id: int) -> None:
        readings = Ingest(batch.sparkSession, batch, tag_names, gateway_names, None, "", store=False).readings()
        warmth = timed_measurements(readings, "temperature").where("temperature IS NOT NULL")
        add_readings(warmth, batch_id, root, limit, max_gap)

    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return (w.trigger(availableNow=True) if available_now else w).start()
